"""Summaries built on the facts and the statistics: roll-ups, rankings, the cube, hotspots."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigia.functions.geometry import grid_cell
from vigia.operators.polygon_join import polygon_join
from vigia.plans.analytics import GRID_CELL, facts_in_neighborhoods


def commune_statistics(stats: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Counts by commune and year over the declared area of all its neighborhoods."""
    zones = neighborhoods.select("neighborhood", "commune", F.sum("area").over(Window.partitionBy("commune")).alias("area"))
    yearly = stats.where(F.col("neighborhood").isNotNull() & F.col("year").isNotNull()).join(zones, "neighborhood")
    total = yearly.groupBy("commune", "year").agg(F.sum("crimes_count").alias("crimes_count"), F.first("area").alias("area"))
    return total.select("*", (F.col("crimes_count") / (F.col("area") / 1e6)).alias("crimes_per_square_km"),
                        (F.col("crimes_count") / F.col("area")).alias("crimes_per_square_meter"))


def station_year_rank(station_density: DataFrame) -> DataFrame:
    """Each station's place by crimes in its buffer, and its change from the calendar year before."""
    station = ["station", "line", "neighborhood"]
    place = F.rank().over(Window.partitionBy("year").orderBy(F.desc("crimes_count")))
    ranked = station_density.select(*station, "year", "crimes_count", place.alias("rank"))
    history = Window.partitionBy(*station).orderBy("year")
    before = F.when(F.lag("year").over(history) == F.col("year") - 1, F.lag("rank").over(history))
    return ranked.withColumn("rank_change", F.col("rank") - before)


def weapon_use_share(facts: DataFrame, cover: DataFrame) -> DataFrame:
    """Share of crimes reported with weapons; ``facts`` has ``uso_armas``. Only 'SI' counts as a report."""
    inside = facts_in_neighborhoods(facts, cover, ["year", "uso_armas"])
    counts = inside.groupBy("neighborhood", "year").agg(
        F.count("*").alias("crimes_count"), F.count_if(F.coalesce(F.col("uso_armas") == "SI", F.lit(False))).alias("weapon_crimes"))
    return counts.withColumn("share", F.col("weapon_crimes") / F.col("crimes_count"))


def victims_by_type(facts: DataFrame) -> DataFrame:
    """Incidents and victims by type and year; ``facts`` has ``victimas``. Unknown numbers aren't zero."""
    return facts.groupBy("crime_type", "year").agg(F.count("*").alias("incidents"), F.sum("victimas").alias("victims"))


def load_reconciliation(reports: DataFrame, facts: DataFrame) -> DataFrame:
    """What became of all report rows; ``reports`` has layout and ``reason``, NULL for those loaded."""
    outcome = F.coalesce("reason", F.lit("loaded")).alias("outcome")
    loaded = facts.groupBy("layout").agg(F.count("*").alias("facts")).withColumn("outcome", F.lit("loaded"))
    return reports.groupBy("layout", outcome).agg(F.count("*").alias("reports")).join(loaded, ["layout", "outcome"], "left").select(
        "layout", "outcome", "reports", F.coalesce("facts", F.lit(0)).alias("facts"))


#: The levels of each dimension of the cube from the top, with the column that each one adds.
PLACE = [("city", None), ("commune", "commune"), ("neighborhood", "neighborhood")]
TIME = [("all", None), ("year", "year"), ("month", "month")]
CRIME = [("all", None), ("type", "crime_type"), ("subtype", "crime_subtype")]


def _level(dimension: list[tuple[str, str | None]]) -> Column:
    """The lowest level of the row; NULL labels are groups too, so only the grouping tells it."""
    (top, _), (middle, a), (low, b) = dimension
    return F.when(F.grouping(b) == 0, low).when(F.grouping(a) == 0, middle).otherwise(top)


def crime_cube(facts: DataFrame, cover: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Crimes at every combination of place, time and type levels.

    The facts are counted once at the lowest levels; all others add up those counts.
    """
    inside = facts_in_neighborhoods(facts, cover, ["year", F.month("fecha").alias("month"), "crime_type", "crime_subtype"])
    columns = [c for d in (PLACE, TIME, CRIME) for _, c in d if c]
    lowest = inside.groupBy(*[c for c in columns if c != "commune"]).agg(F.count("*").alias("n"))
    lowest = lowest.join(neighborhoods.select("neighborhood", "commune"), "neighborhood")
    upto = lambda d: [[c for _, c in d[:k] if c] for k in (1, 2, 3)]
    sets = [sum(s, []) for s in product(upto(PLACE), upto(TIME), upto(CRIME))]
    levels = {"place_level": PLACE, "time_level": TIME, "crime_level": CRIME}
    cube = lowest.groupingSets(sets, *columns).agg(
        F.sum("n").alias("crimes_count"), *[_level(d).alias(name) for name, d in levels.items()])
    return cube.select(*levels, *columns, "crimes_count")


def hotspot_scores(facts: DataFrame, cover: DataFrame, cell: float = GRID_CELL) -> DataFrame:
    """How far crime in and around each grid cell exceeds chance: the Getis-Ord Gi* statistic by year.

    Compared are all cells with a crime in any year; a cell and its eight neighbours weigh the same.
    """
    inside = polygon_join(facts.select("longitude", "latitude", "year"), None, "longitude", "latitude", how="left_semi", cover=cover)
    place = [grid_cell(F.col("longitude"), cell).alias("cell_x"), grid_cell(F.col("latitude"), cell).alias("cell_y")]
    counts = inside.groupBy(*place, "year").agg(F.count("*").alias("n"))
    # Each cell gets a 0 for the years that it lacks; there are as many years as the calendar has.
    years = counts.agg(F.collect_set("year").alias("years"))
    every = counts.select("cell_x", "cell_y").distinct().join(F.broadcast(years), F.lit(True)).select("cell_x", "cell_y", F.explode("years").alias("year"))
    grid = every.join(counts, ["cell_x", "cell_y", "year"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    near = lambda c: F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1))
    around = grid.withColumn("cell_x", near("cell_x")).withColumn("cell_y", near("cell_y")).groupBy("cell_x", "cell_y", "year").agg(
        F.sum("n").alias("s"), F.count("*").cast("double").alias("m"))
    city = grid.groupBy("year").agg(F.count("*").cast("double").alias("cells"), F.avg("n").alias("mean"), F.stddev_pop("n").alias("spread"))
    m, cells = F.col("m"), F.col("cells")
    width = F.col("spread") * F.sqrt(F.try_divide(cells * m - m * m, cells - 1))
    return grid.join(around, ["cell_x", "cell_y", "year"]).join(F.broadcast(city), "year").select(
        "cell_x", "cell_y", "year", F.col("n").alias("crimes_count"), F.try_divide(F.col("s") - m * F.col("mean"), width).alias("score"))


def site_crime_correlation(stats: DataFrame, neighborhoods: DataFrame, sites: dict[str, DataFrame]) -> DataFrame:
    """Correlation, over all neighborhoods, of the density of each kind of site with that of crimes, by year."""
    area = neighborhoods.select("neighborhood", (F.col("area") / 1e6).alias("km2"))
    yearly = stats.where(F.col("neighborhood").isNotNull() & F.col("year").isNotNull())
    crimes = yearly.groupBy("neighborhood").agg(F.map_from_entries(F.collect_list(F.struct("year", "crimes_per_square_km"))).alias("crimes"))
    years = stats.where("year is not null").agg(F.collect_set("year").alias("years"))
    out = None
    for kind, rows in sites.items():
        placed = rows.groupBy("neighborhood").agg(F.count("*").alias("n"))
        both = area.join(placed, "neighborhood", "left").join(crimes, "neighborhood", "left").join(F.broadcast(years), F.lit(True))
        both = both.select("*", F.explode("years").alias("year")).select(
            "year", (F.coalesce("n", F.lit(0)) / F.col("km2")).alias("a"), F.coalesce(F.try_element_at("crimes", F.col("year")), F.lit(0.0)).alias("b"))
        part = both.groupBy("year").agg(F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b")).alias("correlation"))
        part = part.select(F.lit(kind).alias("kind"), "year", "correlation")
        out = part if out is None else out.unionByName(part)
    return out
