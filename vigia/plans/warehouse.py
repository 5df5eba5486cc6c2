"""The warehouse build: dimensions, the incident fact table and the statistics summary.

Each function maps input DataFrames to one warehouse table, lazily. ``Warehouse`` wires them
together over the raw feeds (or over stored tables) so every analysis can ask for what it needs
and Catalyst sees one plan from the scans to the result.

Scale notes. The facts are the only large table. They are built with one broadcast lookup of the
small label dimensions (no fact shuffle), carry ``year`` for partition pruning, and are joined to
zones through a broadcast grid cover, so the first shuffle of the statistics is the partial
aggregate of (neighborhood, year) counts. The subtotal levels are computed from those counts,
never from the facts.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions import calendar as cal
from vigia.functions.geometry import parse_polygon_text
from vigia.functions.text import decimal_or_null, is_all_digits, whole_number_or_null
from vigia.operators.broadcast import broadcast_if_small
from vigia.operators.keys import with_sequential_id
from vigia.operators.polygon_join import polygon_join, zone_cover
from vigia.sources.tables import RawTables, read_table, stored

FACT_COLUMNS = [
    "fact_id", "layout", "source_id", "fecha", "hour", "year", "longitude", "latitude",
    "crime_type", "crime_subtype",
]
CLEAN_COLUMNS = [
    "layout", "source_id", "fecha", "franja_horaria", "tipo_delito", "subtipo_delito", "latitude", "longitude",
]
STATISTICS_COLUMNS = ["neighborhood", "year", "crimes_count", "crimes_per_square_km", "crimes_per_square_meter"]


# ---------------------------------------------------------------------------------------------
# Zones and sites


def load_communes(raw: DataFrame) -> DataFrame:
    """Commune dimension: commune number, parsed polygon, perimeter and declared area."""
    commune = F.when(F.col("commune").isNull(), F.raise_error(F.lit("commune without number"))).otherwise(
        F.col("commune")
    )
    return raw.select(
        commune.cast("long").alias("commune"),
        parse_polygon_text("multipolygon").alias("polygon"),
        F.col("perimeter").cast("double").alias("perimeter"),
        F.col("area").cast("double").alias("area"),
    )


def load_neighborhoods(raw: DataFrame) -> DataFrame:
    """Neighborhood dimension: name as given, commune number, parsed polygon, perimeter, area."""
    return raw.select(
        F.col("neighborhood"),
        F.col("commune").cast("long").alias("commune"),
        parse_polygon_text("multipolygon").alias("polygon"),
        F.col("perimeter").cast("double").alias("perimeter"),
        F.col("area").cast("double").alias("area"),
    )


def neighborhood_cover(neighborhoods: DataFrame) -> DataFrame:
    """Grid cover of the neighborhoods keyed by name, for point-in-neighborhood joins."""
    return zone_cover(neighborhoods.select("neighborhood", "polygon"))


def load_subway_stations(raw: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Subway stations with the neighborhood whose polygon contains them; stops in none drop."""
    stops = raw.select(
        F.col("estacion").alias("station"), F.col("linea").alias("line"),
        F.col("long").alias("longitude"), F.col("lat").alias("latitude"),
    )
    located = polygon_join(stops, None, "longitude", "latitude", cover=neighborhood_cover(neighborhoods))
    keyed = with_sequential_id(located, "station_id", ["station", "line", "neighborhood", "longitude", "latitude"],
                               dtype="long")
    return keyed.select("station_id", "station", "line", "neighborhood", "longitude", "latitude")


def load_police_stations(raw: DataFrame) -> DataFrame:
    """Police stations with the neighborhood declared in the feed, not the containing one."""
    located = F.col("long").isNotNull() & F.col("lat").isNotNull()
    return raw.select(
        F.col("nombre").alias("name"),
        F.col("barrio").alias("neighborhood"),
        F.when(located, F.col("long")).alias("longitude"),
        F.when(located, F.col("lat")).alias("latitude"),
    )


# ---------------------------------------------------------------------------------------------
# Calendar


def build_calendar(spark: SparkSession, start: dt.date = cal.CALENDAR_START, end: dt.date = cal.CALENDAR_END) -> DataFrame:
    """One row per date and hour from ``start`` to ``end``, with its attributes."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date"))
    rows = days.select("date", F.explode(F.sequence(F.lit(0), F.lit(cal.HOURS_PER_DAY - 1))).alias("time_range"))
    d = F.col("date")
    return rows.select(
        cal.date_key(d, F.col("time_range"), start).alias("date_key"),
        F.col("time_range"),
        d.alias("date"),
        F.dayofmonth(d).alias("daynbmonth"),
        F.month(d).alias("month"),
        cal.month_name(d).alias("month_name"),
        cal.iso_weekday(d).alias("daynbweek"),
        cal.day_name(d).alias("daynameweek"),
        cal.is_weekend(d).alias("is_weekend"),
        F.year(d).alias("year"),
    )


# ---------------------------------------------------------------------------------------------
# Incident reports


def conformed_reports(raw_a: DataFrame, raw_b: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Both raw layouts in one shape, before any row is removed.

    ``lat_text``/``long_text`` keep layout B's coordinate text for the cleaning rules; layout A's
    coordinates are numbers already. ``extra`` columns of layout B are NULL in layout A.
    """
    a = raw_a.select(
        F.lit("A").alias("layout"), F.col("id").cast("string").alias("source_id"), "fecha", "franja_horaria",
        "tipo_delito", "subtipo_delito",
        F.col("lat").cast("double").alias("latitude"), F.col("long").cast("double").alias("longitude"),
        F.lit(None).cast("string").alias("lat_text"), F.lit(None).cast("string").alias("long_text"),
        *[F.lit(None).cast(raw_b.schema[c].dataType).alias(c) for c in extra],
    )
    b = raw_b.select(
        F.lit("B").alias("layout"), F.col("id_mapa").alias("source_id"), "fecha", "franja_horaria",
        "tipo_delito", "subtipo_delito",
        decimal_or_null("lat").alias("latitude"), decimal_or_null("long").alias("longitude"),
        F.col("lat").alias("lat_text"), F.col("long").alias("long_text"), *extra,
    )
    return a.unionByName(b)


def hour_not_digits() -> F.Column:
    return F.col("franja_horaria").isNotNull() & ~is_all_digits("franja_horaria")


def coordinate_sd() -> F.Column:
    return (F.col("layout") == "B") & (
        F.coalesce(F.col("lat_text") == "SD", F.lit(False)) | F.coalesce(F.col("long_text") == "SD", F.lit(False))
    )


def clean_reports(raw_a: DataFrame, raw_b: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Report rows kept by cleaning: hour NULL or all digits, and no 'SD' coordinate in layout B."""
    rows = conformed_reports(raw_a, raw_b, extra)
    return rows.where(~hour_not_digits() & ~coordinate_sd()).select(*CLEAN_COLUMNS, *extra)


def label_pairs(clean: DataFrame) -> DataFrame:
    """Distinct (type, subtype) label pairs of the cleaned rows, NULLs included.

    One pass over the reports; both label dimensions derive from this small table, which is stored
    because the fact build and both dimensions read it. A later run stores its own.
    """
    return stored(clean.select("tipo_delito", "subtipo_delito").distinct())


def build_crime_types(pairs: DataFrame) -> DataFrame:
    """Distinct type labels of the cleaned rows, compared exactly; NULL is a label too."""
    labels = pairs.select(F.col("tipo_delito").alias("description")).distinct()
    return with_sequential_id(labels, "type_id", ["description"]).select("type_id", "description")


def build_crime_subtypes(pairs: DataFrame, types: DataFrame) -> DataFrame:
    """Distinct (type, subtype) label pairs with both set, linked to the parent type's key."""
    both = pairs.where(F.col("tipo_delito").isNotNull() & F.col("subtipo_delito").isNotNull()).select(
        F.col("tipo_delito").alias("type_description"), F.col("subtipo_delito").alias("description"))
    linked = both.join(
        broadcast_if_small(types.where(F.col("description").isNotNull()).select(
            "type_id", F.col("description").alias("type_description"))),
        "type_description",
    )
    return with_sequential_id(linked, "subtype_id", ["type_description", "description"]).select(
        "subtype_id", "type_id", "type_description", "description"
    )


def keep_keys(labels: DataFrame, known: DataFrame, key: str) -> tuple[DataFrame, int]:
    """``labels`` with the keys that ``known`` has for them, and the highest of those; new labels get higher ones."""
    texts = [c for c in labels.columns if c.endswith("description")]
    last = known.agg(F.max(key)).first()[0] or 0
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in texts]
    found = labels.drop(key).alias("new").join(known.alias("old"), same, "left").select("new.*", f"old.{key}")
    added = with_sequential_id(found.where(F.col(key).isNull()).drop(key), key, texts).withColumn(key, (F.col(key) + last).cast("int"))
    return stored(found.where(F.col(key).isNotNull()).unionByName(added)), last


def fact_candidates(clean: DataFrame) -> DataFrame:
    """Cleaned rows that become facts: located, hour 0..23 and dated inside the calendar."""
    hour = whole_number_or_null("franja_horaria")
    return (
        clean.withColumn("hour", hour)
        .where(
            F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
            & F.col("hour").between(0, cal.HOURS_PER_DAY - 1)
            & cal.in_calendar("fecha")
        )
    )


def label_lookup(types: DataFrame, subtypes: DataFrame) -> DataFrame:
    """How a report's label resolves: a subtype label to each of its (type, subtype) rows, a bare
    type label to its type row."""
    by_subtype = subtypes.select(
        F.lit(True).alias("_by_subtype"), F.col("description").alias("_label"),
        F.col("type_description").alias("crime_type"), F.col("description").alias("crime_subtype"),
        F.lit(None).cast("int").alias("type_key"), F.col("subtype_id").alias("subtype_key"),
    )
    by_type = types.where(F.col("description").isNotNull()).select(
        F.lit(False).alias("_by_subtype"), F.col("description").alias("_label"),
        F.col("description").alias("crime_type"), F.lit(None).cast("string").alias("crime_subtype"),
        F.col("type_id").alias("type_key"), F.lit(None).cast("int").alias("subtype_key"),
    )
    return by_subtype.unionByName(by_type)


def yearly_id(row: F.Column, year: F.Column) -> F.Column:
    """An id that no other row of any year has, also when one year is rebuilt on its own.

    The year of the calendar, below 8, takes the lowest bits, so any number of tasks may count rows.
    """
    return row * F.lit(8).cast("long") + (year - cal.CALENDAR_START.year).cast("long")


def resolve_facts(candidates: DataFrame, lookup: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Facts of the candidate rows with type and subtype resolved and keys attached.

    A row with a subtype gets one fact per subtype row carrying that label (whatever the row's own
    type), or one fact with both NULL; a row without one keeps its type label when it is a type.
    """
    keyed = candidates.withColumn("_by_subtype", F.col("subtipo_delito").isNotNull()).withColumn(
        "_label", F.coalesce(F.col("subtipo_delito"), F.col("tipo_delito"))
    )
    joined = keyed.join(broadcast_if_small(lookup), ["_by_subtype", "_label"], "left")
    fact_id = yearly_id(F.monotonically_increasing_id(), F.year("fecha"))
    return joined.select(
        fact_id.alias("fact_id"),
        "layout", "source_id", "fecha", "hour",
        F.year("fecha").alias("year"),
        "longitude", "latitude", "crime_type", "crime_subtype",
        cal.date_key("fecha", "hour").alias("date_key"),
        "type_key", "subtype_key", *extra,
    )


def build_statistics(facts: DataFrame, neighborhoods: DataFrame, cover: DataFrame | None = None) -> DataFrame:
    """Counts and densities by (neighborhood, year), by neighborhood and by year.

    Only facts strictly inside a neighborhood count, once per neighborhood holding them. Year rows
    divide by the declared area of all neighborhoods. There is no grand total.
    """
    return statistics_from_counts(zone_counts(facts, neighborhoods, cover), neighborhoods)


def zone_counts(facts: DataFrame, neighborhoods: DataFrame, cover: DataFrame | None = None) -> DataFrame:
    """Facts strictly inside each neighborhood by year: ``neighborhood``, ``year`` and ``n``."""
    cov = cover if cover is not None else neighborhood_cover(neighborhoods)
    inside = polygon_join(facts.select("longitude", "latitude", "year"), None, "longitude", "latitude", cover=cov)
    return inside.groupBy("neighborhood", "year").agg(F.count(F.lit(1)).alias("n"))


def statistics_from_counts(counts: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """The three summary levels from (neighborhood, year, n) counts."""
    areas = neighborhoods.groupBy("neighborhood").agg(F.first("area").alias("area"))
    city_area = neighborhoods.agg(F.sum("area")).scalar()
    levels = counts.groupingSets(
        [["neighborhood", "year"], ["neighborhood"], ["year"]], "neighborhood", "year"
    ).agg(F.sum("n").alias("crimes_count"), F.grouping_id().alias("_level"))
    with_area = levels.join(F.broadcast(areas), "neighborhood", "left")
    area = F.when(F.col("_level") == 2, city_area).otherwise(F.col("area"))
    count = F.col("crimes_count").cast("long")
    return with_area.select(
        "neighborhood", F.col("year").cast("int").alias("year"), count.alias("crimes_count"),
        (count / (area / 1e6)).alias("crimes_per_square_km"),
        (count / area).alias("crimes_per_square_meter"),
    )


# ---------------------------------------------------------------------------------------------
# Schools and paths


def load_schools(raw: DataFrame) -> DataFrame:
    """One school per distinct (cue, name, barrio, lat, long) of the school-path feed."""
    distinct = raw.select("cue", "name", "barrio", "lat", "long").distinct()
    keyed = with_sequential_id(distinct, "school_id", ["cue", "name", "barrio", "lat", "long"])
    located = F.col("long").isNotNull() & F.col("lat").isNotNull()
    return keyed.select(
        "school_id", F.col("cue").cast("long").alias("cue"), "name", F.col("barrio").alias("neighborhood"),
        F.when(located, F.col("long")).alias("longitude"), F.when(located, F.col("lat")).alias("latitude"),
    )


def link_school_paths(raw: DataFrame, schools: DataFrame) -> DataFrame:
    """Each school-path row's path linked to its school by (cue, name); fails on an ambiguous pair."""
    lookup = schools.where(F.col("cue").isNotNull() & F.col("name").isNotNull()).groupBy("cue", "name").agg(
        F.count(F.lit(1)).alias("_n"), F.min("school_id").alias("_sid")
    )
    sid = F.when(F.col("_n") > 1, F.raise_error(F.lit("two schools share one (cue, name)"))).otherwise(F.col("_sid"))
    return raw.select("path_id", F.col("cue").cast("long").alias("cue"), "name").join(
        broadcast_if_small(lookup), ["cue", "name"], "left"
    ).select("path_id", "cue", "name", sid.cast("int").alias("school_id"))


# ---------------------------------------------------------------------------------------------
# Wiring


class Warehouse:
    """The warehouse tables, derived lazily from the raw feeds or read from stored tables."""

    TABLES = [
        "communes", "neighborhoods", "subway_stations", "police_stations", "calendar", "crime_type",
        "crime_subtype", "crimes", "schools", "paths", "crime_statistics",
    ]

    def __init__(self, spark: SparkSession, raw: RawTables | None = None, stored: str | None = None):
        self.spark = spark
        self.raw = raw
        self.stored = stored

    @classmethod
    def from_raw(cls, spark: SparkSession, base: str) -> "Warehouse":
        return cls(spark, raw=RawTables(spark, base))

    @classmethod
    def from_tables(cls, spark: SparkSession, location: str) -> "Warehouse":
        return cls(spark, stored=location)

    def _stored(self, name: str) -> DataFrame | None:
        return read_table(self.spark, self.stored, name) if self.stored else None

    def use(self, name: str, df: DataFrame) -> None:
        """Serve table ``name`` from ``df`` (for example a table just written) from now on."""
        self.__dict__[name] = df

    def _pick(self, name: str, build) -> DataFrame:
        stored = self._stored(name)
        return stored if stored is not None else build()

    @cached_property
    def communes(self) -> DataFrame:
        return self._pick("communes", lambda: load_communes(self.raw.commune_shapes))

    @cached_property
    def neighborhoods(self) -> DataFrame:
        return self._pick("neighborhoods", lambda: load_neighborhoods(self.raw.neighborhood_shapes))

    @cached_property
    def cover(self) -> DataFrame:
        return neighborhood_cover(self.neighborhoods)

    @cached_property
    def subway_stations(self) -> DataFrame:
        return self._pick("subway_stations",
                          lambda: stored(load_subway_stations(self.raw.subway_stops, self.neighborhoods)))

    @cached_property
    def police_stations(self) -> DataFrame:
        return self._pick("police_stations", lambda: load_police_stations(self.raw.police_posts))

    @cached_property
    def calendar(self) -> DataFrame:
        return self._pick("calendar", lambda: build_calendar(self.spark))

    @cached_property
    def reports(self) -> DataFrame:
        return conformed_reports(self.raw.crime_reports_a, self.raw.crime_reports_b)

    @cached_property
    def clean(self) -> DataFrame:
        return clean_reports(self.raw.crime_reports_a, self.raw.crime_reports_b)

    @cached_property
    def label_pairs(self) -> DataFrame:
        return label_pairs(self.clean)

    @cached_property
    def crime_type(self) -> DataFrame:
        return self._pick("crime_type", lambda: stored(build_crime_types(self.label_pairs)))

    @cached_property
    def crime_subtype(self) -> DataFrame:
        return self._pick("crime_subtype", lambda: stored(build_crime_subtypes(self.label_pairs, self.crime_type)))

    @cached_property
    def crimes(self) -> DataFrame:
        """The stored fact table, with date, type and subtype keys."""
        stored = self._stored("crimes")
        if stored is not None:
            return stored
        return resolve_facts(fact_candidates(self.clean), label_lookup(self.crime_type, self.crime_subtype))

    def layout_b_facts(self, *extra: str) -> DataFrame:
        """Facts of layout B with further columns of the very report rows that they come from."""
        clean = clean_reports(self.raw.crime_reports_a, self.raw.crime_reports_b, extra).where("layout = 'B'")
        return resolve_facts(fact_candidates(clean), label_lookup(self.crime_type, self.crime_subtype), extra)

    @property
    def facts(self) -> DataFrame:
        """Facts in their published columns."""
        return self.crimes.select(*FACT_COLUMNS)

    @cached_property
    def schools(self) -> DataFrame:
        return self._pick("schools", lambda: load_schools(self.raw.school_paths))

    @cached_property
    def paths(self) -> DataFrame:
        return self._pick("paths", lambda: link_school_paths(self.raw.school_paths, self.schools))

    @cached_property
    def crime_statistics(self) -> DataFrame:
        return self._pick("crime_statistics", lambda: build_statistics(self.crimes, self.neighborhoods, self.cover))
