"""Analyses over the warehouse: density, peaks, time patterns, sites and school paths.

Each function takes warehouse tables (DataFrames) and returns one report. They read the stored
statistics summary where one exists rather than recounting facts, and share the station-buffer
counts, which several reports compare, through ``subway_buffer_density``.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions.geometry import SQ_DEGREE_M2, buffer_area_m2, grid_cell, polygon_area
from vigia.operators.buffer_counts import merged_buffer_counts
from vigia.operators.buffer_join import buffer_join
from vigia.operators.nearest import nearest_site
from vigia.operators.pareto import pareto_cut
from vigia.operators.polygon_join import polygon_join, zone_cover
from vigia.operators.union_area import union_area

SUBWAY_RADIUS = 0.001
POLICE_RADIUS = 0.005
SCHOOL_RADIUS = 0.001
PARETO_SHARE = 0.5
PEAK_FACTOR = 1.8
UNSAFE_LIMIT = -1e-3
GRID_CELL = 0.005


def _zone_stats(stats: DataFrame) -> DataFrame:
    """Statistics rows of one neighborhood in one year."""
    return stats.where(F.col("neighborhood").isNotNull() & F.col("year").isNotNull())


# ---------------------------------------------------------------------------------------------
# Areas


def zone_area_audit(neighborhoods: DataFrame) -> DataFrame:
    """Declared area in km² beside the polygon's planar area in m²."""
    return neighborhoods.select(
        "neighborhood", "commune", "perimeter", "area",
        (F.col("area") / 1e6).alias("area_km2"),
        (polygon_area("polygon") * SQ_DEGREE_M2).alias("computed_area_m2"),
    )


def commune_area_audit(communes: DataFrame) -> DataFrame:
    return communes.select(
        "commune", "perimeter", "area",
        (F.col("area") / 1e6).alias("area_km2"),
        (polygon_area("polygon") * SQ_DEGREE_M2).alias("computed_area_m2"),
    )


# ---------------------------------------------------------------------------------------------
# Historical trends


def commune_year_density(stats: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Per commune and year: summed counts and the unweighted mean of neighborhood densities."""
    zones = neighborhoods.select("neighborhood", "commune")
    return (
        _zone_stats(stats).join(F.broadcast(zones), "neighborhood")
        .groupBy("commune", "year")
        .agg(F.sum("crimes_count").cast("long").alias("crimes_count"),
             F.avg("crimes_per_square_km").alias("crimes_per_square_km"))
        .orderBy(F.desc_nulls_first("crimes_per_square_km"))
    )


def peak_year(stats: DataFrame) -> DataFrame:
    """The year of highest city-wide density (earliest on a tie), one row."""
    city = stats.where(F.col("neighborhood").isNull() & F.col("year").isNotNull())
    return city.orderBy(F.desc("crimes_per_square_km"), F.asc("year")).limit(1).select("year")


def peak_year_by_type(stats: DataFrame, facts: DataFrame) -> DataFrame:
    """That year's facts (inside a zone or not) counted by top-level type."""
    year = peak_year(stats)
    return (
        facts.join(F.broadcast(year), "year", "left_semi")
        .where(F.col("crime_type").isNotNull())
        .groupBy(F.col("crime_type").alias("type"))
        .agg(F.count(F.lit(1)).alias("crimes_amount"))
    )


def year_over_year_change(stats: DataFrame) -> DataFrame:
    """Per year, the mean change of neighborhood counts from the previous calendar year."""
    cur = _zone_stats(stats).select("neighborhood", "year", "crimes_count")
    prev = cur.select("neighborhood", (F.col("year") + 1).alias("year"), F.col("crimes_count").alias("_prev"))
    return (
        cur.join(prev, ["neighborhood", "year"], "left")
        .groupBy("year")
        .agg(F.avg(F.col("crimes_count") - F.col("_prev")).alias("avg_change"))
        .orderBy("year")
    )


def monthly_deviation(facts: DataFrame) -> DataFrame:
    """Facts per month of the year, all years pooled, and the mean month minus each month."""
    months = facts.groupBy(F.month("fecha").alias("month")).agg(F.count(F.lit(1)).alias("crimes_amount"))
    mean = F.avg("crimes_amount").over(Window.partitionBy())
    return months.withColumn("difference", mean - F.col("crimes_amount"))


def monthly_counts_by_year(facts: DataFrame) -> DataFrame:
    """Facts per month of each year and that year's mean month minus the month."""
    months = facts.groupBy("year", F.month("fecha").alias("month")).agg(F.count(F.lit(1)).alias("crimes_amount"))
    mean = F.avg("crimes_amount").over(Window.partitionBy("year"))
    return months.withColumn("difference", mean - F.col("crimes_amount"))


def crime_type_year_counts(facts: DataFrame) -> DataFrame:
    return facts.groupBy("year", "crime_type", "crime_subtype").agg(F.count(F.lit(1)).alias("crimes_count"))


def weekday_hour_counts(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Facts by ISO weekday and hour, with the calendar's day name and weekend flag."""
    counts = facts.groupBy("fecha", "hour").agg(F.count(F.lit(1)).alias("_n"))
    days = calendar.select(F.col("date").alias("fecha"), F.col("time_range").alias("hour"),
                           "daynbweek", "daynameweek", "is_weekend")
    return (
        counts.join(days, ["fecha", "hour"])
        .groupBy("daynbweek", "daynameweek", F.col("hour").alias("time_range"), "is_weekend")
        .agg(F.sum("_n").cast("long").alias("crimes_count"))
    )


# ---------------------------------------------------------------------------------------------
# Neighborhoods and hours


def facts_in_neighborhoods(facts: DataFrame, cover: DataFrame, cols: list[str]) -> DataFrame:
    return polygon_join(facts.select("longitude", "latitude", *cols), None, "longitude", "latitude", cover=cover)


def neighborhood_hours(facts: DataFrame, cover: DataFrame) -> DataFrame:
    """(hour, neighborhood) fact counts over all years, facts strictly inside neighborhoods."""
    inside = facts_in_neighborhoods(facts, cover, ["hour"])
    return inside.groupBy(F.col("hour").alias("time_range"), "neighborhood").agg(
        F.count(F.lit(1)).alias("total_crimes"))


def peak_hours(facts: DataFrame, cover: DataFrame, factor: float = PEAK_FACTOR) -> DataFrame:
    """Hours whose count is strictly above ``factor`` times the neighborhood's mean hourly count.

    Compared exactly: with the factor as the fraction p/q of its decimal text,
    ``total * hours_present * q > p * neighborhood_total`` in whole numbers.
    """
    ratio = Fraction(str(factor))
    hours = neighborhood_hours(facts, cover)
    w = Window.partitionBy("neighborhood")
    hours = hours.withColumn("_hours", F.count(F.lit(1)).over(w)).withColumn("_total", F.sum("total_crimes").over(w))
    whole = "decimal(38,0)"
    lhs = F.col("total_crimes").cast(whole) * F.col("_hours").cast(whole) * F.lit(ratio.denominator).cast(whole)
    rhs = F.lit(ratio.numerator).cast(whole) * F.col("_total").cast(whole)
    return hours.where(lhs > rhs).select("time_range", "neighborhood", "total_crimes").orderBy(
        "neighborhood", "time_range")


def neighborhood_hour_profile(facts: DataFrame, cover: DataFrame) -> DataFrame:
    hours = neighborhood_hours(facts, cover)
    total = F.sum("total_crimes").over(Window.partitionBy("neighborhood"))
    return hours.select("neighborhood", "time_range", "total_crimes", (F.col("total_crimes") / total).alias("share"))


def incident_zone_assignment(facts: DataFrame, cover: DataFrame) -> DataFrame:
    """Each fact with every neighborhood holding it, or once with NULL when none does."""
    pts = facts.select("layout", "source_id", "fecha", "longitude", "latitude")
    return polygon_join(pts, None, "longitude", "latitude", how="left", cover=cover).select(
        "layout", "source_id", "fecha", "longitude", "latitude", "neighborhood")


def incidents_outside_neighborhoods(facts: DataFrame, cover: DataFrame) -> DataFrame:
    """Per year and layout: facts, facts in no neighborhood, and their share."""
    pts = facts.select("year", "layout", "longitude", "latitude")
    hits = polygon_join(pts, None, "longitude", "latitude", how="left", cover=cover)
    # A fact in no neighborhood has exactly one row here, so counts are all that moves.
    outside = hits.where(F.col("neighborhood").isNull()).groupBy("year", "layout").agg(F.count(F.lit(1)).alias("_outside"))
    return (
        pts.groupBy("year", "layout").agg(F.count(F.lit(1)).alias("facts"))
        .join(outside, ["year", "layout"], "left")
        .select("year", "layout", "facts", F.coalesce("_outside", F.lit(0)).alias("outside"))
        .withColumn("share", F.col("outside") / F.col("facts"))
    )


def commune_polygon_density(facts: DataFrame, communes: DataFrame) -> DataFrame:
    """Per commune and year: facts strictly inside the commune polygon, per km² of declared area."""
    cover = zone_cover(communes.select("commune", "polygon"))
    inside = polygon_join(facts.select("longitude", "latitude", "year"), None, "longitude", "latitude", cover=cover)
    areas = communes.select("commune", "area")
    return (
        inside.groupBy("commune", "year").agg(F.count(F.lit(1)).alias("crimes_count"))
        .join(F.broadcast(areas), "commune")
        .select("commune", "year", "crimes_count", (F.col("crimes_count") / (F.col("area") / 1e6)).alias(
            "crimes_per_square_km"))
    )


def incident_grid_cells(facts: DataFrame, cell: float = GRID_CELL) -> DataFrame:
    return facts.groupBy(
        grid_cell(F.col("longitude"), cell).alias("cell_x"), grid_cell(F.col("latitude"), cell).alias("cell_y"), "year"
    ).agg(F.count(F.lit(1)).alias("crimes_count"))


# ---------------------------------------------------------------------------------------------
# Subway stations


def subway_buffer_density(facts: DataFrame, stations: DataFrame, radius: float = SUBWAY_RADIUS) -> DataFrame:
    """Per (station, line, neighborhood) group and year: (fact, station) pairs in the buffers."""
    sites = stations.select("station", "line", "neighborhood", F.col("longitude").alias("_sx"),
                            F.col("latitude").alias("_sy"))
    pairs = buffer_join(facts.select("longitude", "latitude", "year"), sites, "longitude", "latitude", "_sx", "_sy",
                        radius)
    area = buffer_area_m2(radius)
    return (
        pairs.groupBy("station", "year", "line", "neighborhood").agg(F.count(F.lit(1)).alias("crimes_count"))
        .withColumn("crimes_per_square_meter", F.col("crimes_count") / F.lit(area))
        .orderBy("crimes_per_square_meter")
    )


def subway_vs_neighborhood(station_density: DataFrame, stats: DataFrame) -> DataFrame:
    zone = _zone_stats(stats).select("neighborhood", "year", F.col("crimes_per_square_meter").alias("_zone"))
    return (
        station_density.join(zone, ["neighborhood", "year"])
        .select("station", "year", "line", "neighborhood",
                (F.col("_zone") - F.col("crimes_per_square_meter")).alias("difference"))
        .orderBy(F.desc("difference"))
    )


def subway_line_vs_neighborhood(comparison: DataFrame) -> DataFrame:
    return comparison.groupBy("line", "year").agg(F.avg("difference").alias("average")).orderBy(F.desc("average"))


def subway_station_pareto(station_density: DataFrame, share: float = PARETO_SHARE) -> DataFrame:
    cut = pareto_cut(station_density, ["year"], "crimes_count", ["line", "station", "neighborhood"], share)
    return cut.orderBy("year", "running").select("station", "line", "neighborhood", "year",
                                                 F.col("percent").alias("crimes_percent"))


def subway_line_pareto(station_density: DataFrame, share: float = PARETO_SHARE) -> DataFrame:
    lines = station_density.groupBy("line", "year").agg(F.sum("crimes_count").alias("line_total"))
    cut = pareto_cut(lines, ["year"], "line_total", ["line"], share)
    return cut.orderBy("year", "running").select("line", "year", F.col("percent").alias("crimes_percent"))


def subway_buffer_overlaps(stops: DataFrame, radius: float = SUBWAY_RADIUS) -> DataFrame:
    """Pairs of stops whose buffers share interior points: the offset lies inside the 2r 32-gon."""
    sites = stops.select(F.col("id").cast("long").alias("id_b"), F.col("estacion").alias("station_b"),
                         F.col("linea").alias("line_b"), F.col("long").alias("_bx"), F.col("lat").alias("_by"))
    pts = stops.select(F.col("id").cast("long").alias("id_a"), F.col("estacion").alias("station_a"),
                       F.col("linea").alias("line_a"), F.col("long").alias("_ax"), F.col("lat").alias("_ay"))
    pairs = buffer_join(pts, sites, "_ax", "_ay", "_bx", "_by", 2 * radius)
    dx, dy = F.col("_bx") - F.col("_ax"), F.col("_by") - F.col("_ay")
    return pairs.where(F.col("id_a") < F.col("id_b")).select(
        "id_a", "station_a", "line_a", "id_b", "station_b", "line_b", F.sqrt(dx * dx + dy * dy).alias("distance"))


# ---------------------------------------------------------------------------------------------
# Police stations


def police_sites(police: DataFrame) -> DataFrame:
    return police.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


def police_buffer_density(facts: DataFrame, police: DataFrame, radius: float = POLICE_RADIUS) -> DataFrame:
    sites = police_sites(police).select("name", "neighborhood", F.col("longitude").alias("_sx"),
                                        F.col("latitude").alias("_sy"))
    pairs = buffer_join(facts.select("longitude", "latitude", "year"), sites, "longitude", "latitude", "_sx", "_sy",
                        radius)
    area = buffer_area_m2(radius)
    return pairs.groupBy("name", "neighborhood", "year").agg(F.count(F.lit(1)).alias("crimes_count")).withColumn(
        "crimes_per_square_meter", F.col("crimes_count") / F.lit(area))


def police_vs_neighborhood(police_density: DataFrame, stats: DataFrame) -> DataFrame:
    zone = _zone_stats(stats).select("neighborhood", "year", F.col("crimes_per_square_meter").alias("_zone"))
    return (
        police_density.join(zone, ["neighborhood", "year"])
        .groupBy("name", "neighborhood")
        .agg(F.avg(F.col("_zone") - F.col("crimes_per_square_meter")).alias("average"))
        .orderBy(F.desc("average"))
    )


def incident_nearest_police(facts: DataFrame, police: DataFrame) -> DataFrame:
    """Each fact with its nearest located police station (ties to the smallest name)."""
    sites = police_sites(police).select("name", F.col("neighborhood").alias("police_neighborhood"),
                                        "longitude", "latitude")
    sites = sites.select(F.col("longitude").alias("_plon"), F.col("latitude").alias("_plat"), "name",
                         "police_neighborhood")
    near = nearest_site(facts.select("layout", "source_id", "fecha", "longitude", "latitude"), sites,
                        "longitude", "latitude", "_plon", "_plat", ["name"], ["police_neighborhood"])
    return near.select("layout", "source_id", "fecha", F.col("nearest.name").alias("police_name"),
                       F.col("nearest.police_neighborhood").alias("police_neighborhood"),
                       F.col("nearest.distance").alias("distance"))


def nearest_police_distance(nearest: DataFrame) -> DataFrame:
    return nearest.groupBy(F.col("police_neighborhood").alias("neighborhood")).agg(
        F.avg("distance").alias("distance")).orderBy("distance")


def nearest_police_distance_quantiles(nearest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and p90 per group (relative error about 1/accuracy), exact count and mean."""
    return nearest.groupBy(F.col("police_neighborhood").alias("neighborhood")).agg(
        F.count(F.lit(1)).alias("facts"),
        F.avg("distance").alias("mean_distance"),
        F.percentile_approx("distance", 0.5, accuracy).alias("median"),
        F.percentile_approx("distance", 0.9, accuracy).alias("p90"),
    )


def police_station_workload(nearest: DataFrame) -> DataFrame:
    return nearest.groupBy(F.col("police_name").alias("name"), F.col("police_neighborhood").alias("neighborhood")).agg(
        F.count(F.lit(1)).alias("crimes_count"), F.avg("distance").alias("mean_distance"))


# ---------------------------------------------------------------------------------------------
# Sites and buffers


def site_rows(stations: DataFrame, police: DataFrame, schools: DataFrame | None) -> DataFrame:
    """All buffered sites: kind, site label, radius and centre."""
    subway = stations.select(
        F.lit("subway").alias("kind"), F.concat_ws("|", "station", "line", "neighborhood").alias("site"),
        F.lit(SUBWAY_RADIUS).alias("radius"), F.col("longitude").alias("_sx"), F.col("latitude").alias("_sy"))
    pol = police_sites(police).select(
        F.lit("police").alias("kind"), F.col("name").alias("site"), F.lit(POLICE_RADIUS).alias("radius"),
        F.col("longitude").alias("_sx"), F.col("latitude").alias("_sy"))
    out = subway.unionByName(pol)
    if schools is not None:
        sch = schools.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull()).select(
            F.lit("school").alias("kind"),
            F.concat(F.coalesce(F.col("cue").cast("string"), F.lit("")), F.lit("|"), F.col("name")).alias("site"),
            F.lit(SCHOOL_RADIUS).alias("radius"), F.col("longitude").alias("_sx"), F.col("latitude").alias("_sy"))
        out = out.unionByName(sch)
    return out


def site_buffer_polygons(stations: DataFrame, police: DataFrame, schools: DataFrame) -> DataFrame:
    from vigia.functions.geometry import BUFFER_AREA_FACTOR, buffer_ring

    sites = site_rows(stations, police, schools)
    return sites.select(
        "kind", "site", "radius", buffer_ring(F.col("_sx"), F.col("_sy"), F.col("radius")).alias("ring"),
        (F.lit(BUFFER_AREA_FACTOR) * F.col("radius") * F.col("radius") * SQ_DEGREE_M2).alias("area_m2"))


def incident_buffer_pairs(facts: DataFrame, stations: DataFrame, police: DataFrame) -> DataFrame:
    pts = facts.select("layout", "source_id", "fecha", "longitude", "latitude")
    sites = site_rows(stations, police, None)
    out = None
    for kind, radius in (("subway", SUBWAY_RADIUS), ("police", POLICE_RADIUS)):
        s = sites.where(F.col("kind") == kind).drop("radius")
        pairs = buffer_join(pts, s, "longitude", "latitude", "_sx", "_sy", radius)
        dx, dy = F.col("longitude") - F.col("_sx"), F.col("latitude") - F.col("_sy")
        part = pairs.select("kind", "site", "layout", "source_id", "fecha", F.sqrt(dx * dx + dy * dy).alias("distance"))
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------------------------------------
# School paths


def path_units(paths: DataFrame, schools: DataFrame) -> DataFrame:
    """(path_id, neighborhood, school) memberships of path rows linked to a school."""
    return paths.where(F.col("school_id").isNotNull()).select("path_id", "school_id").distinct().join(
        schools.select("school_id", "neighborhood", "longitude", "latitude"), "school_id")


def path_buffer_union_area(paths: DataFrame, schools: DataFrame, radius: float = SCHOOL_RADIUS) -> DataFrame:
    units = path_units(paths, schools)
    located = units.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    unit_key = F.to_json(F.struct("path_id", "neighborhood"))
    counts = located.groupBy("path_id", "neighborhood").agg(F.countDistinct("school_id").alias("schools")) \
        .withColumn("_unit", unit_key)
    areas = union_area(located, ["path_id", "neighborhood"], "longitude", "latitude", radius) \
        .withColumn("_unit", unit_key).drop("path_id", "neighborhood")
    return counts.join(areas, "_unit").select("path_id", "neighborhood", "schools", "union_area_m2")


def school_path_buffer_density(facts: DataFrame, paths: DataFrame, schools: DataFrame,
                               radius: float = SCHOOL_RADIUS) -> DataFrame:
    """Per unit and year: facts inside the union of its school buffers, per m² of it."""
    units = path_units(paths, schools).where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())
    unit_key = F.to_json(F.struct("path_id", "neighborhood"))
    sites = units.select(unit_key.alias("_unit"), F.col("longitude").alias("_sx"), F.col("latitude").alias("_sy")) \
        .distinct()
    counts = merged_buffer_counts(facts.select("year", "longitude", "latitude"), sites, "_unit", "year", "longitude", "latitude",
                                  "_sx", "_sy", radius).withColumnRenamed("n", "crimes_amount")
    areas = union_area(units, ["path_id", "neighborhood"], "longitude", "latitude", radius).withColumn(
        "_unit", unit_key)
    return counts.join(areas.drop("path_id", "neighborhood"), "_unit").join(
        units.select(unit_key.alias("_unit"), "path_id", "neighborhood").distinct(), "_unit").select(
        "path_id", "neighborhood", "year", "crimes_amount", "union_area_m2",
        (F.col("crimes_amount") / F.col("union_area_m2")).alias("crimes_per_square_meter"))


def path_safety_scores(unit_density: DataFrame, stats: DataFrame, limit: float = UNSAFE_LIMIT) -> DataFrame:
    zone = _zone_stats(stats).select("neighborhood", "year", F.col("crimes_per_square_meter").alias("_zone"))
    avg = (
        unit_density.join(zone, ["neighborhood", "year"])
        .groupBy("path_id", "neighborhood")
        .agg(F.avg(F.col("_zone") - F.col("crimes_per_square_meter")).alias("average"))
    )
    a = F.col("average")
    cls = (F.when(a >= 0, "safe").when((a < 0) & (a > limit), "unsafe").when(a < limit, "dangerous"))
    return avg.withColumn("class", cls).orderBy(F.desc("average"))


def path_safety_classes(scores: DataFrame) -> DataFrame:
    """One row of class counts, or no row when there are no units."""
    return scores.agg(
        F.count_if(F.col("class") == "safe").alias("safe_paths"),
        F.count_if(F.col("class") == "unsafe").alias("unsafe_paths"),
        F.count_if(F.col("class") == "dangerous").alias("dangerous_paths"),
        F.count(F.lit(1)).alias("_units"),
    ).where(F.col("_units") > 0).drop("_units")
