"""The flat table, further police posts and the forecast, against plain Python over all pairs."""

import math

import pytest
from pyspark.sql import functions as F

from vigia.functions.geometry import BUFFER_APOTHEM, BUFFER_STEP
from vigia.plans import jobs
from vigia.plans.warehouse import Warehouse, keep_keys


def within(dx, dy, r):
    """Whether a point lies inside all 32 edges of the buffer."""
    angles = [(k + 0.5) * BUFFER_STEP for k in range(32)]
    return all(dx * math.cos(a) + dy * math.sin(a) < r * BUFFER_APOTHEM for a in angles)


def test_flat_table_has_the_nearest_sites(spark, sf0001, tmp_path):
    wh = Warehouse.from_raw(spark, sf0001)
    found = jobs.incident_analysis_table(spark, sf0001, str(tmp_path))
    zoned = jobs.incident_zone_assignment(spark, sf0001)
    assert found.count() == zoned.count()
    assert found.where("month <> month(fecha) or daynbweek <> weekday(fecha) + 1 or (commune is null) <> (neighborhood is null)").count() == 0
    sites = lambda df, *c: [tuple(r) for r in df.where("longitude is not null and latitude is not null").select("longitude", "latitude", *c).collect()]
    police, stations, schools = sites(wh.police_stations, "name"), sites(wh.subway_stations, "station", "line"), sites(wh.schools)
    for r in found.where(F.xxhash64("source_id") % 20 == 0).collect():
        near = lambda s: min((math.hypot(r.longitude - x, r.latitude - y), *names) for x, y, *names in s)
        assert near(police)[0] == pytest.approx(r.police_distance) and near(police)[1] == r.police_name
        assert near(stations)[0] == pytest.approx(r.subway_distance) and near(stations)[1:] == (r.subway_station, r.subway_line)
        assert near(schools)[0] == pytest.approx(r.school_distance)


def test_each_further_post_covers_most(spark, sf0001):
    wh = Warehouse.from_raw(spark, sf0001)
    ids = jobs.incident_zone_assignment(spark, sf0001).where("neighborhood is not null").select("layout", "source_id", "longitude", "latitude", "neighborhood")
    facts = [(r.longitude, r.latitude) for r in ids.collect()]  # the sample's neighborhoods don't overlap
    posts = [(r.longitude, r.latitude) for r in wh.police_stations.where("longitude is not null").collect()]
    cell = lambda v: math.floor(v / 0.005)
    cells = {(cell(x), cell(y)) for x, y in facts}
    near = lambda x, y, px, py: abs(x - px) < 0.005 and abs(y - py) < 0.005 and within(x - px, y - py, 0.005)
    left = [(x, y) for x, y in facts if not any(near(x, y, *p) for p in posts)]
    for r in jobs.police_post_proposals(spark, sf0001).collect():
        gain = dict.fromkeys(cells, 0)
        for x, y in left:
            for c in ((cell(x) + i, cell(y) + j) for i in (-1, 0, 1) for j in (-1, 0, 1)):
                if c in gain and near(x, y, (c[0] + 0.5) * 0.005, (c[1] + 0.5) * 0.005):
                    gain[c] += 1
        best = min(gain, key=lambda c: (-gain[c], c))
        assert (r.cell_x, r.cell_y, r.newly_covered) == (*best, gain[best])
        left = [(x, y) for x, y in left if not near(x, y, r.longitude, r.latitude)]
        assert r.covered_share == pytest.approx(1 - len(left) / len(facts))
    assert r.step == 10


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_forecast_is_better_than_last_year(spark, data_dir, size):
    rows = jobs.neighborhood_crime_forecast(spark, f"{data_dir}/{size}")
    errors = rows.agg(F.count("*"), F.avg(F.abs(F.col("predicted") - F.col("crimes_count"))), F.avg(F.abs(F.col("last_year") - F.col("crimes_count")))).first()
    assert errors[0] == 48 * 12 and errors[1] < errors[2]


def test_labels_keep_their_keys(spark):
    """Labels are made up for the test."""
    types = lambda *rows: spark.createDataFrame(rows, "type_id int, description string")
    found, last = keep_keys(types((1, "c"), (2, None), (3, "a")), types((7, "a"), (4, None), (9, "gone")), "type_id")
    assert last == 9 and {r.description: r.type_id for r in found.collect()} == {"a": 7, None: 4, "c": 10}


def test_reports_refuse_an_unfinished_warehouse(spark, sf0001, tmp_path, monkeypatch):
    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(jobs.W, "statistics_from_counts", stop)
        with pytest.raises(InterruptedError):
            jobs.write_warehouse(spark, sf0001, str(tmp_path))
    with pytest.raises(ValueError, match="no complete warehouse"):
        jobs.analysis_report_suite(spark, sf0001, str(tmp_path), str(tmp_path / "reports"))
