"""Entry points: each job takes a session and the location of the raw tables.

Report jobs derive what they need from the raw feeds in one lazy plan. Build jobs write tables:
``rebuild_warehouse`` writes the eleven warehouse tables, ``analysis_report_suite`` writes the
fourteen reports from a stored warehouse, and ``replace_incident_year`` rewrites one year of facts.
Output locations are parameters; when omitted, they default to folders under the session's
shared checkpoint location, so a re-run replaces the same tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigia.plans import analytics as A
from vigia.plans import planning as P
from vigia.plans import quality as Q
from vigia.plans import rollups as R
from vigia.plans import warehouse as W
from vigia.plans.warehouse import Warehouse
from vigia.session import exists, scratch_location
from vigia.sources.tables import RawTables, read_table, write_table
from vigia.sources.versions import use_version, version_in_use, version_to_write

#: State of a warehouse whose tables belong together.
COMPLETE = "complete"


def _wh(spark: SparkSession, base: str) -> Warehouse:
    return Warehouse.from_raw(spark, base)


def default_location(spark: SparkSession, kind: str, base: str) -> str:
    """A stable output folder for the tables derived from ``base``."""
    tag = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return scratch_location(spark, "vigia", kind, tag)


# ---------------------------------------------------------------------------------------------
# Warehouse tables, each written by its own job


def _written(spark: SparkSession, base: str, location: str | None, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as table ``name``, replacing the one before; returns the stored table."""
    location = location or default_location(spark, "tables", base)
    write_table(df, f"{location}/{name}", partition_by=partition_by)
    return spark.read.schema(df.schema).parquet(f"{location}/{name}").select(df.columns)


def load_communes(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    return _written(spark, base, location, "communes", _wh(spark, base).communes)


def load_neighborhoods(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    return _written(spark, base, location, "neighborhoods", _wh(spark, base).neighborhoods)


def load_subway_stations(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    return _written(spark, base, location, "subway_stations", _wh(spark, base).subway_stations)


def load_police_stations(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    return _written(spark, base, location, "police_stations", _wh(spark, base).police_stations)


def build_calendar(spark: SparkSession, base: str) -> DataFrame:
    return _wh(spark, base).calendar


def clean_incident_reports(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """The reports that cleaning keeps; how many it removed, by layout and reason, goes to ``removed_reports``."""
    wh = _wh(spark, base)
    reasons = wh.reports.select("layout", Q.quarantine_reason().alias("reason"))
    removed = reasons.where(F.col("reason").isin("hour_not_digits", "coordinate_sd"))
    _written(spark, base, location, "removed_reports", Q.quarantine_counts(removed))
    return wh.clean


def build_crime_types(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    return _written(spark, base, location, "crime_type", _wh(spark, base).crime_type)


def build_crime_subtypes(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    return _written(spark, base, location, "crime_subtype", _wh(spark, base).crime_subtype)


def load_incident_facts(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    return _written(spark, base, location, "crimes", _wh(spark, base).facts, partition_by=["year"])


def load_schools(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    return _written(spark, base, location, "schools", _wh(spark, base).schools)


def link_school_paths(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    return _written(spark, base, location, "paths", _wh(spark, base).paths)


def build_crime_statistics(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    return _written(spark, base, location, "crime_statistics", _wh(spark, base).crime_statistics)


# ---------------------------------------------------------------------------------------------
# Analyses


def zone_area_audit(spark: SparkSession, base: str) -> DataFrame:
    return A.zone_area_audit(_wh(spark, base).neighborhoods)


def commune_area_audit(spark: SparkSession, base: str) -> DataFrame:
    return A.commune_area_audit(_wh(spark, base).communes)


def commune_year_density(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.commune_year_density(wh.crime_statistics, wh.neighborhoods)


def peak_year_by_type(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.peak_year_by_type(wh.crime_statistics, wh.facts)


def year_over_year_change(spark: SparkSession, base: str) -> DataFrame:
    return A.year_over_year_change(_wh(spark, base).crime_statistics)


def monthly_deviation(spark: SparkSession, base: str) -> DataFrame:
    return A.monthly_deviation(_wh(spark, base).facts)


def monthly_counts_by_year(spark: SparkSession, base: str) -> DataFrame:
    return A.monthly_counts_by_year(_wh(spark, base).facts)


def crime_type_year_counts(spark: SparkSession, base: str) -> DataFrame:
    return A.crime_type_year_counts(_wh(spark, base).facts)


def weekday_hour_counts(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.weekday_hour_counts(wh.facts, wh.calendar)


def peak_hours(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.peak_hours(wh.facts, wh.cover)


def neighborhood_hour_profile(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.neighborhood_hour_profile(wh.facts, wh.cover)


def incident_zone_assignment(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.incident_zone_assignment(wh.facts, wh.cover)


def incidents_outside_neighborhoods(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.incidents_outside_neighborhoods(wh.facts, wh.cover)


def commune_polygon_density(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.commune_polygon_density(wh.facts, wh.communes)


def incident_grid_cells(spark: SparkSession, base: str) -> DataFrame:
    return A.incident_grid_cells(_wh(spark, base).facts)


def subway_buffer_density(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.subway_buffer_density(wh.facts, wh.subway_stations)


def subway_vs_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.subway_vs_neighborhood(A.subway_buffer_density(wh.facts, wh.subway_stations), wh.crime_statistics)


def subway_line_vs_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    cmp = A.subway_vs_neighborhood(A.subway_buffer_density(wh.facts, wh.subway_stations), wh.crime_statistics)
    return A.subway_line_vs_neighborhood(cmp)


def subway_station_pareto(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.subway_station_pareto(A.subway_buffer_density(wh.facts, wh.subway_stations))


def subway_line_pareto(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.subway_line_pareto(A.subway_buffer_density(wh.facts, wh.subway_stations))


def subway_buffer_overlaps(spark: SparkSession, base: str) -> DataFrame:
    return A.subway_buffer_overlaps(RawTables(spark, base).subway_stops)


def police_buffer_density(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.police_buffer_density(wh.facts, wh.police_stations)


def police_vs_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.police_vs_neighborhood(A.police_buffer_density(wh.facts, wh.police_stations), wh.crime_statistics)


def incident_nearest_police(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.incident_nearest_police(wh.facts, wh.police_stations)


def nearest_police_distance(spark: SparkSession, base: str) -> DataFrame:
    return A.nearest_police_distance(incident_nearest_police(spark, base))


def nearest_police_distance_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return A.nearest_police_distance_quantiles(incident_nearest_police(spark, base))


def police_station_workload(spark: SparkSession, base: str) -> DataFrame:
    return A.police_station_workload(incident_nearest_police(spark, base))


def site_buffer_polygons(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.site_buffer_polygons(wh.subway_stations, wh.police_stations, wh.schools)


def incident_buffer_pairs(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.incident_buffer_pairs(wh.facts, wh.subway_stations, wh.police_stations)


def path_buffer_union_area(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.path_buffer_union_area(wh.paths, wh.schools)


def school_path_buffer_density(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.school_path_buffer_density(wh.facts, wh.paths, wh.schools)


def path_safety_scores(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return A.path_safety_scores(A.school_path_buffer_density(wh.facts, wh.paths, wh.schools), wh.crime_statistics)


def path_safety_classes(spark: SparkSession, base: str) -> DataFrame:
    return A.path_safety_classes(path_safety_scores(spark, base))


def commune_statistics(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return R.commune_statistics(wh.crime_statistics, wh.neighborhoods)


def station_year_rank(spark: SparkSession, base: str) -> DataFrame:
    return R.station_year_rank(subway_buffer_density(spark, base))


def weapon_use_share(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return R.weapon_use_share(wh.layout_b_facts("uso_armas"), wh.cover)


def victims_by_type(spark: SparkSession, base: str) -> DataFrame:
    return R.victims_by_type(_wh(spark, base).layout_b_facts("victimas"))


def hotspot_scores(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return R.hotspot_scores(wh.facts, wh.cover)


def site_crime_correlation(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    sites = {"subway": wh.subway_stations, "police": wh.police_stations, "school": wh.schools}
    return R.site_crime_correlation(wh.crime_statistics, wh.neighborhoods, sites)


def crime_cube(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Write the cube of crime counts, replacing the one before; returns the stored table."""
    wh = _wh(spark, base)
    return _written(spark, base, location, "crime_cube", R.crime_cube(wh.facts, wh.cover, wh.neighborhoods))


def incident_analysis_table(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Write one flat table of all crimes for analysts, replacing the one before; returns the stored table."""
    wh = _wh(spark, base)
    table = P.incident_analysis_table(wh.facts, wh.cover, wh.neighborhoods, wh.calendar, wh.police_stations, wh.subway_stations, wh.schools)
    return _written(spark, base, location, "incident_analysis", table)


def police_post_proposals(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return P.police_post_proposals(wh.facts, wh.cover, wh.police_stations)


def neighborhood_crime_forecast(spark: SparkSession, base: str, year: int = 2021) -> DataFrame:
    wh = _wh(spark, base)
    return P.neighborhood_crime_forecast(wh.facts, wh.cover, wh.neighborhoods, year)


# ---------------------------------------------------------------------------------------------
# Quality


def validate_raw_schemas(spark: SparkSession, base: str) -> DataFrame:
    return Q.validate_raw_schemas(spark, RawTables(spark, base))


def check_primary_keys(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_primary_keys(RawTables(spark, base))


def check_foreign_keys(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_foreign_keys(RawTables(spark, base))


def check_type_subtype_rule(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_type_subtype_rule(_wh(spark, base).crimes)


def incident_quarantine(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Write the rejected reports, and their number by layout and reason to ``quarantine_counts``."""
    raw = RawTables(spark, base)
    rows = _written(spark, base, location, "quarantine", Q.incident_quarantine(raw.crime_reports_a, raw.crime_reports_b))
    _written(spark, base, location, "quarantine_counts", Q.quarantine_counts(rows))
    return rows


def load_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """What became of every report row: rejected for a reason, or loaded."""
    wh = _wh(spark, base)
    return R.load_reconciliation(wh.reports.select("layout", Q.quarantine_reason().alias("reason")), wh.facts)


def subtype_label_collisions(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return Q.subtype_label_collisions(wh.crime_subtype, wh.facts)


def declared_zone_mismatch(spark: SparkSession, base: str) -> DataFrame:
    wh = _wh(spark, base)
    return Q.declared_zone_mismatch(wh.police_stations, wh.schools, wh.cover)


def raw_report_profile(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables(spark, base)
    return Q.raw_report_profile(raw.crime_reports_a, raw.crime_reports_b)


def repeated_report_rows(spark: SparkSession, base: str) -> DataFrame:
    raw = RawTables(spark, base)
    return Q.repeated_report_rows(raw.crime_reports_a, raw.crime_reports_b)


def report_year_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return Q.report_year_mismatch(RawTables(spark, base).crime_reports_b)


# ---------------------------------------------------------------------------------------------
# Build jobs


def _counts(spark: SparkSession, location: str, names: list[str], key: str) -> DataFrame:
    rows = [(n, read_table(spark, location, n).count()) for n in names]
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(rows, schema)


def _mark(spark: SparkSession, tables: str, state: str) -> None:
    """Note whether the tables of a warehouse version belong together."""
    write_table(spark.range(1).select(F.lit(state).alias("state")), f"{tables}/build_state")


def _state(spark: SparkSession, location: str) -> str | None:
    tables = version_in_use(spark, location)
    if tables is None or not exists(spark, f"{tables}/build_state/_SUCCESS"):
        return None
    return read_table(spark, tables, "build_state").first().state


def is_complete(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` has a warehouse, and no replacement of a year in it stopped half-way."""
    return _state(spark, location) == COMPLETE


def stored_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """The tables of the current version of a complete warehouse."""
    if not is_complete(spark, location):
        raise ValueError(f"no complete warehouse at {location}: run rebuild_warehouse first")
    return Warehouse.from_tables(spark, version_in_use(spark, location))


def _write_statistics(spark: SparkSession, tables: str, neighborhoods: DataFrame) -> None:
    """Add up the stored counts of each year, so that a replaced year needs no facts of the others."""
    counts = spark.read.schema("neighborhood string, n long, year int").parquet(f"{tables}/zone_counts")
    write_table(W.statistics_from_counts(counts, neighborhoods), f"{tables}/crime_statistics")


def write_warehouse(spark: SparkSession, base: str, location: str) -> None:
    """Write the eleven warehouse tables in dependency order, as a new version of the warehouse.

    Dimensions come first, then facts (partitioned by year), then the statistics, which are
    computed from the stored facts. Reports read the version before until all are written. A run that
    stopped part-way is simply run again.
    """
    Q.require_valid_schemas(spark, RawTables(spark, base))
    wh = _wh(spark, base)
    out = version_to_write(spark, location)
    write_table(wh.communes, f"{out}/communes")
    write_table(wh.neighborhoods, f"{out}/neighborhoods")
    stored = Warehouse.from_tables(spark, out)
    # Later tables read the stored zones, so the polygons are parsed once.
    wh.use("neighborhoods", read_table(spark, out, "neighborhoods"))
    write_table(wh.subway_stations, f"{out}/subway_stations")
    write_table(wh.police_stations, f"{out}/police_stations")
    write_table(wh.calendar, f"{out}/calendar")
    write_table(wh.crime_type, f"{out}/crime_type")
    wh.use("crime_type", read_table(spark, out, "crime_type"))
    write_table(wh.crime_subtype, f"{out}/crime_subtype")
    wh.use("crime_subtype", read_table(spark, out, "crime_subtype"))
    write_table(wh.crimes, f"{out}/crimes", partition_by=["year"])
    write_table(wh.schools, f"{out}/schools")
    wh.use("schools", read_table(spark, out, "schools"))
    write_table(wh.paths, f"{out}/paths")
    write_table(W.zone_counts(stored.crimes, stored.neighborhoods), f"{out}/zone_counts", partition_by=["year"])
    _write_statistics(spark, out, stored.neighborhoods)
    _mark(spark, out, COMPLETE)
    use_version(spark, location, out)


def rebuild_warehouse(spark: SparkSession, base: str, location: str | None = None) -> DataFrame:
    """Build every warehouse table from the raw feeds; returns (table_name, row_count)."""
    location = location or default_location(spark, "warehouse", base)
    write_warehouse(spark, base, location)
    return _counts(spark, version_in_use(spark, location), Warehouse.TABLES, "table_name")


REPORTS = [
    "zone_area_audit", "commune_year_density", "peak_year_by_type", "subway_buffer_density",
    "subway_vs_neighborhood", "subway_line_vs_neighborhood", "subway_station_pareto", "subway_line_pareto",
    "year_over_year_change", "monthly_deviation", "peak_hours", "nearest_police_distance",
    "police_vs_neighborhood", "path_safety_classes",
]


def report_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The fourteen analyses over a (stored) warehouse, sharing the station-buffer counts."""
    stats = wh.crime_statistics
    facts = wh.facts
    station = A.subway_buffer_density(facts, wh.subway_stations)
    compared = A.subway_vs_neighborhood(station, stats)
    nearest = A.incident_nearest_police(facts, wh.police_stations)
    police = A.police_buffer_density(facts, wh.police_stations)
    scores = A.path_safety_scores(A.school_path_buffer_density(facts, wh.paths, wh.schools), stats)
    return {
        "zone_area_audit": A.zone_area_audit(wh.neighborhoods),
        "commune_year_density": A.commune_year_density(stats, wh.neighborhoods),
        "peak_year_by_type": A.peak_year_by_type(stats, facts),
        "subway_buffer_density": station,
        "subway_vs_neighborhood": compared,
        "subway_line_vs_neighborhood": A.subway_line_vs_neighborhood(compared),
        "subway_station_pareto": A.subway_station_pareto(station),
        "subway_line_pareto": A.subway_line_pareto(station),
        "year_over_year_change": A.year_over_year_change(stats),
        "monthly_deviation": A.monthly_deviation(facts),
        "peak_hours": A.peak_hours(facts, wh.cover),
        "nearest_police_distance": A.nearest_police_distance(nearest),
        "police_vs_neighborhood": A.police_vs_neighborhood(police, stats),
        "path_safety_classes": A.path_safety_classes(scores),
    }


def write_reports(spark: SparkSession, warehouse_location: str, location: str) -> None:
    """Write each analysis of a stored warehouse as its own table, replacing earlier runs.

    The station-buffer counts feed four reports, so they are written first and read back.
    """
    wh = stored_warehouse(spark, warehouse_location)
    out = location.rstrip("/")
    station = A.subway_buffer_density(wh.facts, wh.subway_stations)
    write_table(station, f"{out}/subway_buffer_density")
    station = read_table(spark, out, "subway_buffer_density")
    tables = report_tables(wh)
    compared = A.subway_vs_neighborhood(station, wh.crime_statistics)
    tables.update({
        "subway_buffer_density": station,
        "subway_vs_neighborhood": compared,
        "subway_line_vs_neighborhood": A.subway_line_vs_neighborhood(compared),
        "subway_station_pareto": A.subway_station_pareto(station),
        "subway_line_pareto": A.subway_line_pareto(station),
    })
    for name in REPORTS:
        if name != "subway_buffer_density":
            write_table(tables[name], f"{out}/{name}")


def analysis_report_suite(spark: SparkSession, base: str, warehouse_location: str | None = None,
                          location: str | None = None) -> DataFrame:
    """Run the fourteen analyses over the stored warehouse; returns (report_name, row_count).

    A warehouse given by its location must be complete. Without a location, the one that ``rebuild_warehouse``
    wrote for these feeds is read, and built only if there is none.
    """
    if warehouse_location is None:
        warehouse_location = default_location(spark, "warehouse", base)
        if not is_complete(spark, warehouse_location):
            write_warehouse(spark, base, warehouse_location)
    location = location or default_location(spark, "reports", base)
    write_reports(spark, warehouse_location, location)
    return _counts(spark, location, REPORTS, "report_name")


def _add_labels(spark: SparkSession, location: str, name: str, key: str, labels: DataFrame) -> DataFrame:
    """``labels`` with the keys of the stored table ``name``, to which new ones are added."""
    known = read_table(spark, location, name)
    keyed, last = W.keep_keys(labels, known, key)
    new = keyed.where(F.col(key) > last).select(known.columns)
    if not new.isEmpty():
        write_table(new, f"{location}/{name}", mode="append")
    return keyed


def replace_incident_year(spark: SparkSession, base: str, warehouse_location: str | None = None, year: int = 2021) -> DataFrame:
    """Rebuild the facts of ``year`` in a stored warehouse, leaving other years untouched.

    Only that year's folder of the fact table is overwritten. Types and subtypes are resolved against
    the whole of both report tables and keep their stored keys; the statistics follow. Returns the
    resulting fact table. Without a location, the job's own warehouse is used, and built if incomplete. No report reads
    the warehouse if the job stopped half-way, until it ran again for the same year.
    """
    location = warehouse_location or default_location(spark, "warehouse", base)
    replacing = f"replacing {year}"
    if _state(spark, location) not in (COMPLETE, replacing):
        if warehouse_location is not None:
            raise ValueError(f"no complete warehouse at {location}: run rebuild_warehouse first")
        write_warehouse(spark, base, location)
    out = version_in_use(spark, location)
    wh = _wh(spark, base)
    _mark(spark, out, replacing)
    types = _add_labels(spark, out, "crime_type", "type_id", wh.crime_type)
    wh.use("crime_type", types)
    wh.use("crime_subtype", _add_labels(spark, out, "crime_subtype", "subtype_id", wh.crime_subtype))
    # Written to the year's own folder, so that a year without facts ends empty.
    write_table(wh.crimes.where(F.col("year") == year).drop("year"), f"{out}/crimes/year={year}")
    kept = Warehouse.from_tables(spark, out)
    counts = W.zone_counts(kept.crimes.where(F.col("year") == year), kept.neighborhoods)
    write_table(counts.drop("year"), f"{out}/zone_counts/year={year}")
    _write_statistics(spark, out, kept.neighborhoods)
    _mark(spark, out, COMPLETE)
    return kept.facts
