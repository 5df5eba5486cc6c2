"""Streaming ingest of incident reports into the fact table, with live summaries.

Both report layouts are read as file streams and conformed into one stream. Each micro-batch is
handled by ``foreachBatch`` and written to folders keyed by its batch id, so a batch replayed
after a failure overwrites exactly what it wrote before; together with the query checkpoint this
gives exactly-once results. Per batch:

* rows that cannot become facts go to the quarantine table with their reason;
* the batch's (type, subtype) label pairs are added to the label table;
* the batch's fact candidates are stored, and their facts are resolved against all labels seen so
  far; a subtype label first seen in this batch also adds its facts to earlier stored candidates
  carrying that label (the batch load resolves every row against the whole taxonomy);
* candidates whose subtype label has no (type, subtype) pair yet are kept as pending; the fact
  table shows them as facts without type until a pair for their label arrives.

Lateness does not matter: every fact counts in the year of its own date whenever it arrives, so
nothing is dropped and no watermark is needed. The optional summaries (crime statistics and
subway-buffer counts) keep running counts: each batch adds its own to those of the batch before. They
are small, bounded by zones (or stations) times years.

The last thing that a batch writes is its row in ``batches``. Readers leave out a batch without one.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vigia.operators.broadcast import broadcast_if_small
from vigia.plans import analytics as A
from vigia.plans import quality as Q
from vigia.plans import warehouse as W
from vigia.plans.warehouse import Warehouse
from vigia.session import exists, is_file, scratch_location
from vigia.sources.schemas import CRIME_REPORTS_A, CRIME_REPORTS_B
from vigia.sources.tables import RawTables, table_path, write_table

FACTS = ("fact_id long, layout string, source_id string, fecha date, hour int, longitude double, latitude double, "
         "crime_type string, crime_subtype string, batch_id int, year int")


def stream_path(spark: SparkSession, base: str, name: str) -> str:
    """A file-stream source for table ``name`` under ``base``: its folder, or its file as a glob."""
    path = table_path(spark, base, name)
    return path + "*" if is_file(spark, path) else path


def report_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both layouts as one stream of conformed report rows."""
    def read(name, schema):
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(stream_path(spark, base, name))

    return W.conformed_reports(read("crime_reports_a", CRIME_REPORTS_A), read("crime_reports_b", CRIME_REPORTS_B))


class IncidentStream:
    """Batch handler of the report stream; all state lives in tables under ``location``."""

    def __init__(self, spark: SparkSession, zones: Warehouse, location: str,
                 statistics: bool = False, stations: bool = False):
        self.spark = spark
        self.zones = zones
        self.out = location.rstrip("/")
        self.statistics = statistics
        self.stations = stations

    def path(self, table: str, batch_id: int | None = None) -> str:
        p = f"{self.out}/{table}"
        return p if batch_id is None else f"{p}/batch_id={batch_id}"

    def read(self, table: str, upto: int) -> DataFrame | None:
        """Rows written by batches up to ``upto`` (later folders may be leftovers of a stopped run)."""
        if not exists(self.spark, self.path(table)):
            return None
        reader = self.spark.read.schema(FACTS) if table == "facts" else self.spark.read
        return reader.parquet(self.path(table)).where(F.col("batch_id") <= upto)

    def finished(self, upto: int = 2**31 - 1) -> Row | None:
        """The last finished batch up to ``upto``, with the highest ids that facts and candidates have by then."""
        batches = self.read("batches", upto)
        return batches and batches.orderBy(F.desc("batch_id")).first()

    # -- per batch ---------------------------------------------------------------------------

    def handle(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.withColumn("reason", Q.quarantine_reason()).cache()
        try:
            self._handle(rows, batch_id)
        finally:
            rows.unpersist()

    def _handle(self, rows: DataFrame, batch_id: int) -> None:
        before = self.finished(batch_id - 1) or Row(batch_id=None, facts_upto=0, candidates_upto=0)
        write_table(rows.where(F.col("reason").isNotNull()).select(
            "layout", "source_id", "fecha", "franja_horaria", "reason"), self.path("quarantine", batch_id))
        clean = rows.where(~W.hour_not_digits() & ~W.coordinate_sd())
        write_table(clean.select("tipo_delito", "subtipo_delito").distinct(), self.path("labels", batch_id))
        candidates = W.fact_candidates(clean.select(*W.CLEAN_COLUMNS)).withColumn(
            "_cid", F.monotonically_increasing_id() + F.lit(before.candidates_upto + 1))
        write_table(candidates, self.path("candidates", batch_id))

        labels = self.read("labels", batch_id)
        pairs = labels.where(F.col("tipo_delito").isNotNull() & F.col("subtipo_delito").isNotNull()).select(
            F.col("tipo_delito").alias("crime_type"), F.col("subtipo_delito").alias("crime_subtype"), "batch_id")
        first_seen = pairs.groupBy("crime_type", "crime_subtype").agg(F.min("batch_id").alias("_first"))
        current = first_seen.select("crime_type", "crime_subtype").cache()
        new_pairs = first_seen.where(F.col("_first") == batch_id).select("crime_type", "crime_subtype")

        this_batch = self.spark.read.parquet(self.path("candidates", batch_id))
        # Only a label pair that is new can change what earlier reports became.
        earlier = None if before.batch_id is None or new_pairs.isEmpty() else self.read("candidates", batch_id - 1).drop("batch_id")

        typed = this_batch.where(F.col("subtipo_delito").isNull()).select(
            "*", F.col("tipo_delito").alias("crime_type"), F.lit(None).cast("string").alias("crime_subtype"))
        by_label = this_batch.where(F.col("subtipo_delito").isNotNull()).join(
            broadcast_if_small(current.withColumnRenamed("crime_subtype", "subtipo_delito")), "subtipo_delito")
        by_label = by_label.withColumn("crime_subtype", F.col("subtipo_delito"))
        added = typed.unionByName(by_label)
        if earlier is not None:
            late = earlier.where(F.col("subtipo_delito").isNotNull()).join(
                broadcast_if_small(new_pairs.withColumnRenamed("crime_subtype", "subtipo_delito")), "subtipo_delito")
            added = added.unionByName(late.withColumn("crime_subtype", F.col("subtipo_delito")))
        fact_id = F.monotonically_increasing_id() + F.lit(before.facts_upto + 1)
        facts = added.select(fact_id.alias("fact_id"), *[c for c in W.FACT_COLUMNS if c not in ("fact_id", "year")],
                             F.year("fecha").alias("year"))
        write_table(facts, self.path("facts", batch_id), partition_by=["year"])
        facts = self.spark.read.schema(FACTS).parquet(self.path("facts", batch_id))

        if self.statistics or self.stations:
            # Pending rows of this batch become untyped facts; earlier pending rows whose label
            # now has a pair stop being untyped facts.
            labels_of = lambda pairs: broadcast_if_small(pairs.select(F.col("crime_subtype").alias("subtipo_delito")).distinct())
            signed = lambda rows, sign: rows.select("longitude", "latitude", F.year("fecha").alias("year"), F.lit(sign).alias("_sign"))
            labelled = this_batch.where(F.col("subtipo_delito").isNotNull())
            changes = signed(facts, 1).unionByName(signed(labelled.join(labels_of(current), "subtipo_delito", "left_anti"), 1))
            if earlier is not None:
                known = first_seen.where(F.col("_first") < batch_id)
                pending = earlier.where(F.col("subtipo_delito").isNotNull()).join(labels_of(known), "subtipo_delito", "left_anti")
                changes = changes.unionByName(signed(pending.join(labels_of(new_pairs), "subtipo_delito", "left_semi"), -1))
            if self.statistics:
                inside = W.polygon_join(changes, None, "longitude", "latitude", cover=self.zones.cover)
                counts = self._add_counts("statistics_counts", inside, ["neighborhood", "year"], batch_id, before.batch_id)
                write_table(W.statistics_from_counts(counts, self.zones.neighborhoods), self.path("crime_statistics"))
            if self.stations:
                sites = self.zones.subway_stations.select(
                    "station", "line", "neighborhood", F.col("longitude").alias("_sx"), F.col("latitude").alias("_sy"))
                hits = A.buffer_join(changes, sites, "longitude", "latitude", "_sx", "_sy", A.SUBWAY_RADIUS)
                counts = self._add_counts("station_counts", hits, ["station", "year", "line", "neighborhood"], batch_id, before.batch_id)
                area = A.buffer_area_m2(A.SUBWAY_RADIUS)
                write_table(counts.withColumnRenamed("n", "crimes_count").withColumn(
                    "crimes_per_square_meter", F.col("crimes_count") / F.lit(area)), self.path("subway_buffer_density"))
        current.unpersist()
        self._finish(batch_id, facts, this_batch, before)

    def _add_counts(self, table: str, changes: DataFrame, keys: list[str], batch_id: int, before: int | None) -> DataFrame:
        """Counts of all batches so far: those up to the batch ``before`` and the signed rows of this one."""
        counts = changes.groupBy(*keys).agg(F.sum("_sign").alias("n"))
        if before is not None:
            counts = counts.unionByName(self.spark.read.parquet(self.path(table, before)))
        write_table(counts.groupBy(*keys).agg(F.sum("n").alias("n")).where(F.col("n") != 0), self.path(table, batch_id))
        return self.spark.read.parquet(self.path(table, batch_id))

    def _finish(self, batch_id: int, facts: DataFrame, candidates: DataFrame, before: Row) -> None:
        last = facts.agg(F.coalesce(F.max("fact_id"), F.lit(before.facts_upto)).alias("facts_upto")).join(
            candidates.agg(F.coalesce(F.max("_cid"), F.lit(before.candidates_upto)).alias("candidates_upto")))
        write_table(last.select(F.col("facts_upto").cast("long"), F.col("candidates_upto").cast("long")), self.path("batches", batch_id))

    # -- results -----------------------------------------------------------------------------

    def fact_table(self) -> DataFrame:
        """Facts after the last finished batch: resolved facts plus still-untyped pending rows."""
        upto = self.finished().batch_id
        facts = self.read("facts", upto).select(*W.FACT_COLUMNS)
        known = self.read("labels", upto).where(F.col("tipo_delito").isNotNull() & F.col("subtipo_delito").isNotNull()).select(
            "subtipo_delito").distinct()
        pending = self.read("candidates", upto).where(F.col("subtipo_delito").isNotNull()).join(
            broadcast_if_small(known), "subtipo_delito", "left_anti")
        untyped = pending.select(
            (-F.col("_cid")).alias("fact_id"),
            "layout", "source_id", "fecha", "hour", F.year("fecha").alias("year"), "longitude", "latitude",
            F.lit(None).cast("string").alias("crime_type"), F.lit(None).cast("string").alias("crime_subtype"))
        return facts.unionByName(untyped)


def run_stream(spark: SparkSession, base: str, location: str, statistics: bool = False, stations: bool = False,
               max_files_per_trigger: int | None = None, checkpoint: str | None = None) -> IncidentStream:
    """Process every report available under ``base`` and stop; resumes from its checkpoint."""
    zones = Warehouse.from_raw(spark, base)
    handler = IncidentStream(spark, zones, location, statistics=statistics, stations=stations)
    query = (
        report_stream(spark, base, max_files_per_trigger)
        .writeStream.foreachBatch(handler.handle)
        .option("checkpointLocation", checkpoint or f"{location.rstrip('/')}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return handler


def _location(spark: SparkSession, kind: str, base: str) -> str:
    from vigia.plans.jobs import default_location

    return default_location(spark, kind, base)


def stream_incident_reports(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Stream both report layouts into the fact table; returns the facts once all input is read."""
    location = location or _location(spark, "stream_incidents", base)
    return run_stream(spark, base, location).fact_table()


def stream_crime_statistics(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Keep the crime statistics summary current while reports stream in; returns the summary."""
    location = location or _location(spark, "stream_statistics", base)
    handler = run_stream(spark, base, location, statistics=True)
    return spark.read.parquet(handler.path("crime_statistics"))


def stream_subway_buffer_counts(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Maintain per-station yearly buffer counts while reports stream in; returns the counts."""
    location = location or _location(spark, "stream_stations", base)
    handler = run_stream(spark, base, location, stations=True)
    return spark.read.parquet(handler.path("subway_buffer_density")).select(
        "station", "year", "line", "neighborhood", "crimes_count", "crimes_per_square_meter")
