"""Data-quality jobs: schema validation, key and reference checks, quarantine and profiling.

The feeds are dirty by nature, so constraints are reported as tables rather than enforced at
write time; only a raw schema that does not match the declared one stops a build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.functions import calendar as cal
from vigia.operators.keys import key_violations, orphans
from vigia.operators.polygon_join import polygon_join
from vigia.plans.warehouse import coordinate_sd, conformed_reports, hour_not_digits
from vigia.sources.schemas import RAW_SCHEMAS
from vigia.sources.tables import RawTables


class SchemaMismatch(RuntimeError):
    """A raw input does not have its declared columns and types."""


def validate_raw_schemas(spark: SparkSession, raw: RawTables, tables: list[str] | None = None) -> DataFrame:
    """One row per declared column (ok, missing or type_mismatch) and per undeclared stored column."""
    rows = []
    for name in tables or list(RAW_SCHEMAS):
        declared = RAW_SCHEMAS[name]
        stored = {f.name: f.dataType.simpleString() for f in raw.table(name).schema.fields}
        for f in declared.fields:
            want = f.dataType.simpleString()
            found = stored.get(f.name)
            status = "missing" if found is None else ("ok" if found == want else "type_mismatch")
            rows.append((name, f.name, want, found, status))
        names = {f.name for f in declared.fields}
        for col, found in stored.items():
            if col not in names:
                rows.append((name, col, None, found, "unexpected"))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
        T.StructField("declared_type", T.StringType()), T.StructField("found_type", T.StringType()),
        T.StructField("status", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)


def require_valid_schemas(spark: SparkSession, raw: RawTables) -> None:
    """Stop the build when any raw input deviates from its declared schema."""
    report = validate_raw_schemas(spark, raw)
    bad = report.where(F.col("status") != "ok").collect()
    if bad:
        detail = ", ".join(f"{r.table_name}.{r.column_name}: {r.status}" for r in bad[:20])
        raise SchemaMismatch(f"raw inputs do not match their declared schemas: {detail}")


def check_primary_keys(raw: RawTables) -> DataFrame:
    checks = [
        (raw.commune_shapes, "commune_shapes", ["commune"], True),
        (raw.neighborhood_shapes, "neighborhood_shapes", ["neighborhood"], True),
        (raw.subway_stops, "subway_stops", ["id"], True),
        (raw.police_posts, "police_posts", ["id"], True),
        (raw.police_posts, "police_posts", ["nombre"], True),
        (raw.school_paths, "school_paths", ["cue", "name"], False),
    ]
    out = None
    for df, table, cols, primary in checks:
        part = key_violations(df, table, cols, primary)
        out = part if out is None else out.unionByName(part)
    return out


def check_foreign_keys(raw: RawTables) -> DataFrame:
    nb = raw.neighborhood_shapes
    return (
        orphans(nb, "neighborhood_shapes", "commune", raw.commune_shapes, "commune")
        .unionByName(orphans(raw.police_posts, "police_posts", "barrio", nb, "neighborhood"))
        .unionByName(orphans(raw.school_paths, "school_paths", "barrio", nb, "neighborhood"))
    )


def check_type_subtype_rule(crimes: DataFrame) -> DataFrame:
    """Stored facts with both a type key and a subtype key (a correct load has none)."""
    return crimes.agg(
        F.count_if(F.col("type_key").isNotNull() & F.col("subtype_key").isNotNull()).alias("violations"),
        F.count(F.lit(1)).alias("facts"),
    )


def quarantine_reason() -> F.Column:
    """The first rule that keeps a conformed report row from becoming a fact, else NULL."""
    hour = F.col("franja_horaria")
    coords_missing = (
        F.col("latitude").isNull() & F.when(F.col("layout") == "B", F.coalesce(F.col("lat_text"), F.lit("")) == "")
        .otherwise(F.lit(True))
    ) | (
        F.col("longitude").isNull() & F.when(F.col("layout") == "B", F.coalesce(F.col("long_text"), F.lit("")) == "")
        .otherwise(F.lit(True))
    )
    return (
        F.when(hour_not_digits(), "hour_not_digits")
        .when(coordinate_sd(), "coordinate_sd")
        .when(hour.isNull(), "hour_missing")
        .when(~F.coalesce(hour.try_cast("int").between(0, cal.HOURS_PER_DAY - 1), F.lit(False)), "hour_out_of_range")
        .when(~cal.in_calendar("fecha"), "date_outside_calendar")
        .when(coords_missing, "coordinates_missing")
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), "coordinates_unparseable")
    )


def incident_quarantine(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    rows = conformed_reports(raw_a, raw_b).withColumn("reason", quarantine_reason())
    return rows.where(F.col("reason").isNotNull()).select("layout", "source_id", "fecha", "franja_horaria", "reason")


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("layout", "reason").agg(F.count(F.lit(1)).alias("rows"))


def subtype_label_collisions(subtypes: DataFrame, facts: DataFrame) -> DataFrame:
    """Subtype labels under two or more types, with the reports that thereby count several times."""
    shared = subtypes.groupBy(F.col("description").alias("subtype")).agg(
        F.array_sort(F.collect_set("type_description")).alias("types"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    per_label = facts.where(F.col("crime_subtype").isNotNull()).groupBy(F.col("crime_subtype").alias("subtype")).agg(
        F.count(F.lit(1)).alias("_facts"))
    return shared.join(per_label, "subtype", "left").select(
        "subtype", "types", (F.coalesce(F.col("_facts"), F.lit(0)) / F.col("_n")).cast("long").alias("affected_reports"))


def declared_zone_mismatch(police: DataFrame, schools: DataFrame, cover: DataFrame) -> DataFrame:
    """Sites whose declared neighborhood is NULL or not one whose polygon holds their point."""
    sites = police.select(F.lit("police").alias("kind"), F.col("name").alias("site"),
                          F.col("neighborhood").alias("declared"), "longitude", "latitude").unionByName(
        schools.select(F.lit("school").alias("kind"),
                       F.concat(F.coalesce(F.col("cue").cast("string"), F.lit("")), F.lit("|"), F.col("name")).alias("site"),
                       F.col("neighborhood").alias("declared"), "longitude", "latitude"))
    sites = sites.withColumn("_sid", F.monotonically_increasing_id())
    hits = polygon_join(sites, None, "longitude", "latitude", how="left", cover=cover)
    per_site = hits.groupBy("_sid", "kind", "site", "declared").agg(
        F.min("neighborhood").alias("contained"),
        F.count_if(F.col("neighborhood") == F.col("declared")).alias("_match"),
    )
    return per_site.where(F.col("declared").isNull() | (F.col("_match") == 0)).select(
        "kind", "site", "declared", "contained")


def raw_report_profile(raw_a: DataFrame, raw_b: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count, NULL count and approximate distinct count of every raw incident column.

    One aggregation pass per table computes all columns together.
    """
    out = None
    for table, df in (("crime_reports_a", raw_a), ("crime_reports_b", raw_b)):
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in df.columns:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
            aggs.append(F.approx_count_distinct(F.col(c), rsd).alias(f"d_{c}"))
        wide = df.agg(*aggs)
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("null_count"),
                     F.col(f"d_{c}").cast("double").alias("distinct_estimate"))
            for c in df.columns
        ])).alias("_c")
        part = wide.select(F.col("_rows").alias("row_count"), stack).select(
            F.lit(table).alias("table_name"), "_c.column_name", "row_count", "_c.null_count", "_c.distinct_estimate")
        out = part if out is None else out.unionByName(part)
    return out


def repeated_report_rows(raw_a: DataFrame, raw_b: DataFrame) -> DataFrame:
    """Raw report rows identical in every column that occur two or more times."""
    def repeats(df: DataFrame, layout: str, source: F.Column) -> DataFrame:
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
        return counted.select(F.lit(layout).alias("layout"), source.alias("source_id"), "fecha", "occurrences")

    return repeats(raw_a, "A", F.col("id").cast("string")).unionByName(repeats(raw_b, "B", F.col("id_mapa")))


def report_year_mismatch(raw_b: DataFrame) -> DataFrame:
    """Layout-B rows whose incident year differs from the year they were filed under."""
    rows = raw_b.where(F.col("anio").isNotNull() & F.col("fecha").isNotNull()).select(
        F.col("anio").cast("int").alias("filed_year"), F.year("fecha").alias("event_year"), "fecha")
    return rows.where(F.col("filed_year") != F.col("event_year")).groupBy("filed_year", "event_year").agg(
        F.count(F.lit(1)).alias("reports"), F.min("fecha").alias("earliest"), F.max("fecha").alias("latest"))

