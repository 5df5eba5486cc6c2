"""Analyses on small tables with answers worked out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vigia.functions.geometry import parse_polygon_text
from vigia.operators.keys import key_violations, orphans
from vigia.operators.polygon_join import zone_cover
from vigia.plans import analytics as A
from vigia.plans import jobs
from vigia.plans import rollups as R
from vigia.plans.warehouse import build_statistics, link_school_paths, load_schools, yearly_id
from vigia.sources.versions import version_in_use


def rows(df, *columns):
    return [tuple(r) for r in df.select(*columns).collect()]


@pytest.fixture(scope="module")
def stats(spark):
    zones = [("N", 2016, 10, 2.0), ("N", 2017, 16, 3.0), ("S", 2016, 5, 1.0), ("S", 2017, 3, 0.5), ("W", 2018, 7, 9.0)]
    city = [(None, 2016, 15, 4.0), (None, 2017, 19, 4.0), (None, 2018, 7, 1.0), ("N", None, 26, 5.0)]
    return spark.createDataFrame([(z, y, n, d, d / 1e6) for z, y, n, d in zones + city], "neighborhood string, year int, crimes_count long, crimes_per_square_km double, crimes_per_square_meter double")


@pytest.fixture(scope="module")
def stations(spark):
    counts = [("a", "A", 6), ("b", "A", 3), ("c", "B", 8), ("d", "C", 3)]
    return spark.createDataFrame([(s, 2016, line, "N", n, n * 1e-6) for s, line, n in counts], "station string, year int, line string, neighborhood string, crimes_count long, crimes_per_square_meter double")


def test_commune_density_is_the_plain_mean(spark, stats):
    zones = spark.createDataFrame([("N", 1), ("S", 1), ("W", 2)], "neighborhood string, commune int")
    assert rows(A.commune_year_density(stats, zones), "commune", "year", "crimes_count", "crimes_per_square_km") == [(2, 2018, 7, 9.0), (1, 2017, 19, 1.75), (1, 2016, 15, 1.5)]


def test_first_of_equal_peak_years(spark, stats):
    facts = spark.createDataFrame([(2016, "theft"), (2016, "theft"), (2016, None), (2017, "theft")], "year int, crime_type string")
    assert rows(A.peak_year_by_type(stats, facts), "type", "crimes_amount") == [("theft", 2)]


def test_yearly_change_skips_missing_years(stats):
    assert rows(A.year_over_year_change(stats), "year", "avg_change") == [(2016, None), (2017, 2.0), (2018, None)]


def test_months_below_the_mean(spark):
    facts = spark.createDataFrame([(dt.date(y, m, 1),) for y, m in ((2016, 1), (2017, 1), (2016, 1), (2016, 5))], "fecha date")
    assert sorted(rows(A.monthly_deviation(facts), "month", "crimes_amount", "difference")) == [(1, 3, -1.0), (5, 1, 1.0)]


def test_stations_beside_their_neighborhoods(stations, stats):
    compared = A.subway_vs_neighborhood(stations, stats)
    assert dict(rows(compared, "station", "difference")) == pytest.approx({"a": -4e-6, "b": -1e-6, "c": -6e-6, "d": -1e-6})
    assert dict(rows(A.subway_line_vs_neighborhood(compared), "line", "average")) == pytest.approx({"A": -2.5e-6, "B": -6e-6, "C": -1e-6})


def test_half_of_all_crimes_includes_the_one_that_crosses(stations):
    assert rows(A.subway_station_pareto(stations), "station") == [("c",), ("a",)]  # 8 and 14 of 20
    assert rows(A.subway_line_pareto(stations), "line") == [("A",), ("B",)]  # 9 and 17 of 20


@pytest.fixture(scope="module")
def squares(spark):
    text = lambda x: f"MULTIPOLYGON ((({x} 0, {x + 1} 0, {x + 1} 1, {x} 1, {x} 0)))"
    zones = spark.createDataFrame([("N", text(0)), ("S", text(1))], "neighborhood string, shape string")
    return zone_cover(zones.select("neighborhood", parse_polygon_text(F.col("shape")).alias("polygon")))


def test_outside_counts_and_peak_hours(spark, squares):
    at = [(0.5, 8)] * 9 + [(0.5, h) for h in (1, 2, 3)] + [(1.5, 4), (1.5, 5), (7.0, 8), (1.0, 8)]
    facts = spark.createDataFrame([(x, 0.5, h, 2016, "A") for x, h in at], "longitude double, latitude double, hour int, year int, layout string")
    assert rows(A.incidents_outside_neighborhoods(facts, squares), "year", "layout", "facts", "outside", "share") == [(2016, "A", 16, 2, 0.125)]
    assert rows(A.peak_hours(facts, squares), "time_range", "neighborhood", "total_crimes") == [(8, "N", 9)]


def test_fact_ids_of_any_number_of_tasks(spark):
    parts = [(p << 33) + r for p in (0, 1, 32767, 32768, 32769, 5_000_000) for r in (0, 1)]
    ids = spark.createDataFrame([(p, y) for p in parts for y in range(2016, 2022)], "row long, year int").select(yearly_id(F.col("row"), F.col("year")).alias("id"))
    assert ids.distinct().count() == ids.count() == 72


def test_replaced_year(spark, sf0001, tmp_path):
    jobs.write_warehouse(spark, sf0001, str(tmp_path))
    table = f"{version_in_use(spark, str(tmp_path))}/crimes"
    counts = lambda: dict(spark.read.parquet(table).groupBy("year").count().collect())
    before = counts()
    statistics = lambda: sorted(map(tuple, jobs.stored_warehouse(spark, str(tmp_path)).crime_statistics.collect()), key=str)
    whole = statistics()
    for _ in range(2):
        jobs.replace_incident_year(spark, sf0001, str(tmp_path), 2021)
        assert counts() == before and statistics() == whole
    raw = tmp_path / "raw"  # the same feeds without 2021
    for name in ("crime_reports_a", "crime_reports_b"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").where("year(fecha) < 2021").write.parquet(f"{raw}/{name}")
    jobs.replace_incident_year(spark, str(raw), str(tmp_path), 2021)
    assert counts() == {y: n for y, n in before.items() if y != 2021}
    left = jobs.stored_warehouse(spark, str(tmp_path))
    anew = build_statistics(left.crimes, left.neighborhoods)
    assert statistics() == sorted(map(tuple, anew.collect()), key=str) and 2021 not in {r[1] for r in statistics()}


def test_stopped_replacement_can_run_again(spark, sf0001, tmp_path, monkeypatch):
    jobs.write_warehouse(spark, sf0001, str(tmp_path))
    with monkeypatch.context() as m:
        m.setattr(jobs.W, "statistics_from_counts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.replace_incident_year(spark, sf0001, str(tmp_path), 2021)
        assert not jobs.is_complete(spark, str(tmp_path))
        with pytest.raises(ValueError):
            jobs.replace_incident_year(spark, sf0001, str(tmp_path), 2020)
        # A rebuild that stops leaves the state of the version in use.
        with pytest.raises(ZeroDivisionError):
            jobs.write_warehouse(spark, sf0001, str(tmp_path))
    jobs.replace_incident_year(spark, sf0001, str(tmp_path), 2021)
    before = jobs.stored_warehouse(spark, str(tmp_path))
    assert before.crime_statistics.count() > 0
    with monkeypatch.context() as m:
        m.setattr(jobs.W, "statistics_from_counts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.write_warehouse(spark, sf0001, str(tmp_path))
    assert jobs.stored_warehouse(spark, str(tmp_path)).crime_statistics.count() == before.crime_statistics.count()


def test_new_labels_in_a_long_session(spark, sf0001, tmp_path):
    for name in ("crime_reports_a", "crime_reports_b"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}")
    old = {r.description for r in jobs.build_crime_types(spark, str(tmp_path)).collect()}
    changed = spark.read.parquet(f"{sf0001}/crime_reports_a.parquet").withColumn("tipo_delito", F.lit("new label"))
    changed.write.mode("overwrite").parquet(f"{tmp_path}/crime_reports_a")
    new = {r.description for r in jobs.build_crime_types(spark, str(tmp_path)).collect()}
    assert "new label" in new - old


# School paths


def test_path_scores_and_classes(spark, stats):
    """The zone N has 2e-6 crimes per m² in 2016 and 3e-6 in 2017, S has 1e-6 and 0.5e-6."""
    density = [("p", "N", 2016, 1e-6), ("p", "N", 2017, 2e-6), ("q", "N", 2016, 3e-6), ("r", "S", 2016, 2e-3), ("s", "S", 2016, 1e-6), ("t", "none", 2016, 1.0), ("u", "N", 2018, 1.0)]
    scores = A.path_safety_scores(spark.createDataFrame(density, "path_id string, neighborhood string, year int, crimes_per_square_meter double"), stats)
    got = {r.path_id: (r.average, r["class"]) for r in scores.collect()}
    assert {k: v[1] for k, v in got.items()} == {"p": "safe", "q": "unsafe", "r": "dangerous", "s": "safe"}
    assert [got[k][0] for k in "pqrs"] == pytest.approx([1e-6, -1e-6, 1e-6 - 2e-3, 0.0])
    assert rows(A.path_safety_classes(scores), "safe_paths", "unsafe_paths", "dangerous_paths") == [(2, 1, 1)]
    assert A.path_safety_classes(scores.limit(0)).count() == 0


def test_a_score_at_the_limit_has_no_class(spark, stats):
    at = spark.createDataFrame([("p", "N", 2016, 1.0 + 2e-6)], "path_id string, neighborhood string, year int, crimes_per_square_meter double")
    average = A.path_safety_scores(at, stats).first().average
    scores = A.path_safety_scores(at, stats, limit=average)
    assert scores.first()["class"] is None
    assert rows(A.path_safety_classes(scores), "safe_paths", "unsafe_paths", "dangerous_paths") == [(0, 0, 0)]


PATHS = "cue double, name string, barrio string, lat double, long double, path_id string"


def test_schools_and_their_paths(spark):
    raw = spark.createDataFrame([
        (1.0, "a", "N", 0.0, 0.0, "p"), (1.0, "a", "N", 0.0, 0.0, "p"), (1.0, "a", "N", 0.0, 0.0, "q"),
        (None, "b", None, 1.0, None, "p"), (2.0, None, "N", 0.0, 0.0, "p")], PATHS)
    schools = load_schools(raw)
    by_name = {r.name: r for r in schools.collect()}
    assert schools.count() == 3 and {r.school_id for r in by_name.values()} == {1, 2, 3}
    assert (by_name["b"].longitude, by_name["b"].latitude) == (None, None)  # half a place is none
    linked = link_school_paths(raw, schools)
    one = by_name["a"].school_id
    assert sorted(rows(linked, "path_id", "name", "school_id"), key=str) == sorted(
        [("p", "a", one), ("p", "a", one), ("q", "a", one), ("p", "b", None), ("p", None, None)], key=str)


def test_paths_of_two_schools_with_one_name_fail(spark):
    raw = spark.createDataFrame([(1.0, "a", "N", 0.0, 0.0, "p"), (1.0, "a", "S", 0.0, 0.0, "p")], PATHS)
    with pytest.raises(Exception, match="two schools share one"):
        link_school_paths(raw, load_schools(raw)).collect()


def test_crimes_around_a_path_count_once(spark):
    """The buffers of both schools hold the first crime; the second school's holds the second one."""
    schools = spark.createDataFrame([(1, "N", 0.0, 0.0), (2, "N", 0.001, 0.0), (3, "S", 5.0, 5.0), (4, "N", None, None)], "school_id int, neighborhood string, longitude double, latitude double")
    paths = spark.createDataFrame([("p", 1), ("p", 1), ("p", 2), ("p", 3), ("p", 4), ("p", None)], "path_id string, school_id int")
    facts = spark.createDataFrame([(2016, 0.0005, 0.0), (2016, 0.0015, 0.0), (2017, 0.0005, 0.0), (2016, 1.0, 1.0)], "year int, longitude double, latitude double")
    got = {(r.neighborhood, r.year): r for r in A.school_path_buffer_density(facts, paths, schools).collect()}
    assert {k: r.crimes_amount for k, r in got.items()} == {("N", 2016): 2, ("N", 2017): 1}
    assert got["N", 2016].crimes_per_square_meter == pytest.approx(2 / got["N", 2016].union_area_m2)
    areas = {r.neighborhood: (r.schools, r.union_area_m2) for r in A.path_buffer_union_area(paths, schools).collect()}
    assert areas["S"] == (1, pytest.approx(3.121445152e4)) and areas["N"][0] == 2 and areas["S"][1] < areas["N"][1] < 2 * areas["S"][1]


# Police stations, areas and keys


def test_police_stations_beside_their_neighborhoods(spark, stats):
    density = spark.createDataFrame([("a", "N", 2016, 1e-6), ("a", "N", 2017, 1e-6), ("b", "S", 2016, 4e-6), ("c", None, 2016, 1.0)], "name string, neighborhood string, year int, crimes_per_square_meter double")
    assert dict(rows(A.police_vs_neighborhood(density, stats), "name", "average")) == pytest.approx({"a": 1.5e-6, "b": -3e-6})


def test_declared_and_computed_areas(spark):
    shapes = [("N", "MULTIPOLYGON (((0 0, 2 0, 2 1, 0 1, 0 0), (0.5 0.5, 1 0.5, 1 1, 0.5 1, 0.5 0.5)))"), ("S", "MULTIPOLYGON (((0 0, 1 0, 0 1, 0 0)), ((5 5, 6 5, 6 6, 5 6, 5 5)))")]
    zones = spark.createDataFrame([(n, 1, 4.0, 3e6, s) for n, s in shapes], "neighborhood string, commune int, perimeter double, area double, shape string")
    zones = zones.withColumn("polygon", parse_polygon_text(F.col("shape")))
    for audit in (A.zone_area_audit(zones), A.commune_area_audit(zones)):
        assert [r.computed_area_m2 for r in audit.collect()] == pytest.approx([1.75e10, 1.5e10])
        assert {r.area_km2 for r in audit.collect()} == {3.0}


def test_repeated_missing_and_orphaned_keys(spark):
    table = spark.createDataFrame([(1.0, "a"), (1.0, "a"), (1.0, "b"), (None, "a"), (None, "a"), (2.0, None)], "k double, name string")
    found = lambda *a: sorted(rows(key_violations(table, "t", *a), "violation", "key_value", "row_count"), key=str)
    assert found(["k"], True) == [("duplicate", "1", 3), ("null", None, 2)]
    assert found(["k"], False) == [("duplicate", "1", 3)]
    assert found(["k", "name"], True) == [("duplicate", "1|a", 2), ("null", None, 3)]
    parents = spark.createDataFrame([("a",), (None,)], "name string")
    assert rows(orphans(table, "t", "name", parents, "name"), "child_table", "child_column", "value", "row_count") == [("t", "name", "b", 1)]


# Roll-ups


def test_cube_levels_add_up(spark, squares):
    at = [(0.5, 1, "theft", "bag"), (0.5, 1, "theft", None), (0.5, 2, "fraud", None), (1.5, 1, "theft", "bag"), (9.0, 1, "theft", "bag")]
    facts = spark.createDataFrame([(x, 0.5, 2016, dt.date(2016, m, 3), t, s) for x, m, t, s in at], "longitude double, latitude double, year int, fecha date, crime_type string, crime_subtype string")
    zones = spark.createDataFrame([("N", 1), ("S", 1)], "neighborhood string, commune int")
    cube = {tuple(r)[:-1]: r.crimes_count for r in R.crime_cube(facts, squares, zones).collect()}
    assert cube["city", "all", "all", *[None] * 6] == 4
    assert cube["neighborhood", "all", "type", 1, "N", None, None, "theft", None] == 2
    assert cube["commune", "month", "all", 1, None, 2016, 1, None, None] == 3
    assert cube["city", "all", "subtype", None, None, None, None, "theft", None] == 1  # a missing label is a group of its own
    for levels in {k[:3] for k in cube}:
        assert sum(n for k, n in cube.items() if k[:3] == levels) == 4


def test_hotspot_scores(spark, squares):
    at = [(0.5025, 0.5025)] * 8 + [(0.5075, 0.5025), (0.9025, 0.1025), (0.1025, 0.9025), (0.3025, 0.3025)]
    facts = spark.createDataFrame([(x, y, 2016) for x, y in at], "longitude double, latitude double, year int")
    got = {(r.cell_x, r.cell_y): (r.crimes_count, r.score) for r in R.hotspot_scores(facts, squares).collect()}
    counts, cells = [8, 1, 1, 1, 1], 5
    mean, spread = sum(counts) / cells, (sum(n * n for n in counts) / cells - (sum(counts) / cells) ** 2) ** 0.5
    score = lambda total, near: (total - near * mean) / (spread * ((cells * near - near**2) / (cells - 1)) ** 0.5)
    assert got[100, 100] == (8, pytest.approx(score(9, 2))) and got[101, 100] == (1, pytest.approx(score(9, 2)))
    assert got[180, 20] == (1, pytest.approx(score(1, 1)))
