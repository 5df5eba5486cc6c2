"""Roll-ups and the import of files on small tables. All rows are made up for the tests."""

import pytest

from vigia.plans import rollups as R
from vigia.sources.feeds import import_feeds


def test_station_ranks_share_places_and_skip_missing_years(spark):
    rows = [("a", 2016, 5), ("b", 2016, 5), ("c", 2016, 1), ("a", 2017, 1), ("c", 2017, 9), ("b", 2018, 2)]
    density = spark.createDataFrame([(s, "A", "N", y, n) for s, y, n in rows], "station string, line string, neighborhood string, year int, crimes_count long")
    found = {(r.station, r.year): (r["rank"], r.rank_change) for r in R.station_year_rank(density).collect()}
    assert found == {("a", 2016): (1, None), ("b", 2016): (1, None), ("c", 2016): (3, None), ("a", 2017): (2, 1), ("c", 2017): (1, -2), ("b", 2018): (1, None)}


def test_unknown_victims_are_not_zero(spark):
    facts = spark.createDataFrame([("x", 2020, 1.0), ("x", 2020, None), (None, 2020, None)], "crime_type string, year int, victimas double")
    assert {tuple(r) for r in R.victims_by_type(facts).collect()} == {("x", 2020, 2, 1.0), (None, 2020, 1, None)}


def test_files_keep_every_value(spark, tmp_path):
    first, second = tmp_path / "a.csv", tmp_path / "b.csv"
    first.write_text('long,lat,id,estacion,linea\n-58.5,-34.6,1.0,"Uno, ""dos""\n tres",A\n,,2.0,"",\n')
    second.write_text("long,lat,id,estacion,linea\n1,2,3, x ,B\n")
    import_feeds(spark, {"subway_stops": [str(first), str(second)]}, str(tmp_path / "raw"))
    found = {tuple(r) for r in spark.read.parquet(str(tmp_path / "raw" / "subway_stops")).collect()}
    assert found == {(-58.5, -34.6, 1.0, 'Uno, "dos"\n tres', "A"), (None, None, 2.0, "", None), (1.0, 2.0, 3.0, " x ", "B")}
    second.write_text("long,lat,id,estacion,linea\nwest,2,3,x,B\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        import_feeds(spark, {"subway_stops": str(second)}, str(tmp_path / "raw"))
