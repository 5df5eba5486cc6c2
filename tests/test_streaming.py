"""Streaming ingest: split into batches and restarted, it ends equal to the batch load."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import bag
from vigia.plans import jobs
from vigia.streaming import ingest

FIXED = ["commune_shapes", "neighborhood_shapes", "subway_stops", "police_posts", "school_paths"]


def split_copy(spark, src, dst, parts, start, stop):
    """Copy the zone tables once, and parts ``start``..``stop - 1`` of each report table split
    into ``parts`` files by a hash of the date, so every file mixes years and arrives out of order."""
    if start == 0:
        for t in FIXED:
            spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{dst}/{t}")
    for t in ("crime_reports_a", "crime_reports_b"):
        df = spark.read.parquet(f"{src}/{t}.parquet").withColumn("_part", F.abs(F.xxhash64("fecha")) % parts)
        for i in range(start, stop):
            df.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
                f"{dst}/{t}/part={i}")


def facts_bag(df):
    return bag([tuple(r) for r in df.select(*[c for c in df.columns if c != "fact_id"]).collect()])


def test_stream_split_and_restarted_equals_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = os.path.join(work, "raw")
    out = os.path.join(work, "out")
    split_copy(spark, sf0001, raw, parts=4, start=0, stop=2)
    ingest.run_stream(spark, raw, out, statistics=True, stations=True, max_files_per_trigger=1)
    # More files arrive; the restarted query resumes from its checkpoint.
    split_copy(spark, sf0001, raw, parts=4, start=2, stop=4)
    handler = ingest.run_stream(spark, raw, out, statistics=True, stations=True, max_files_per_trigger=1)
    # A third run over unchanged input neither loses nor repeats a row.
    handler = ingest.run_stream(spark, raw, out, statistics=True, stations=True, max_files_per_trigger=1)

    assert facts_bag(handler.fact_table()) == facts_bag(jobs.load_incident_facts(spark, raw))
    stats = spark.read.parquet(handler.path("crime_statistics"))
    assert bag([tuple(r) for r in stats.collect()], digits=9) == bag(
        [tuple(r) for r in jobs.build_crime_statistics(spark, raw).collect()], digits=9)
    stations = spark.read.parquet(handler.path("subway_buffer_density")).select(
        "station", "year", "line", "neighborhood", "crimes_count", "crimes_per_square_meter")
    assert bag([tuple(r) for r in stations.collect()]) == bag(
        [tuple(r) for r in jobs.subway_buffer_density(spark, raw).collect()])
    ids = handler.fact_table().select("fact_id")
    assert ids.count() == ids.distinct().count()


def test_subtype_arriving_later_adds_facts(spark, sf0001, monkeypatch):
    """A report whose subtype label has no (type, subtype) pair yet is an untyped fact until a
    later report brings a pair for the label. Rows are made up for the test."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = os.path.join(work, "raw")
    for t in FIXED:
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{raw}/{t}")
    a = spark.read.parquet(f"{sf0001}/crime_reports_a.parquet").limit(0)
    b = spark.read.parquet(f"{sf0001}/crime_reports_b.parquet").limit(0)
    import datetime as dt
    # One layout-B report with an unusable hour, so that layout has a file but no fact.
    spark.createDataFrame([dict(id_mapa="M-1", anio=2020.0, mes="ENERO", dia="LUNES", fecha=dt.date(2020, 1, 6),
                                franja_horaria="S/D", tipo_delito="Robo", subtipo_delito=None, uso_armas="NO",
                                barrio="X", comuna="1", lat="-34.6", long="-58.45", victimas=1.0)],
                          b.schema).write.parquet(f"{raw}/crime_reports_b/part=0")
    row = dict(fecha=None, franja_horaria="10", cantidad_registrada="1", comuna="1", barrio="X",
               lat=-34.6, long=-58.45)
    first = [dict(row, id=1, fecha=dt.date(2017, 3, 1), tipo_delito=None, subtipo_delito="Nuevo")]
    second = [dict(row, id=2, fecha=dt.date(2016, 3, 1), tipo_delito="Robo", subtipo_delito="Nuevo"),
              dict(row, id=3, fecha=dt.date(2018, 3, 1), tipo_delito="Hurto", subtipo_delito="Nuevo")]
    spark.createDataFrame(first, a.schema).write.parquet(f"{raw}/crime_reports_a/part=0")
    out = os.path.join(work, "out")
    h = ingest.run_stream(spark, raw, out, statistics=True)
    assert [(r.source_id, r.crime_type, r.crime_subtype) for r in h.fact_table().collect()] == [("1", None, None)]
    spark.createDataFrame(second, a.schema).write.parquet(f"{raw}/crime_reports_a/part=1")
    # A batch that fails after it has written its facts does not show in the fact table.
    with monkeypatch.context() as m:
        m.setattr(ingest.IncidentStream, "_finish", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            ingest.run_stream(spark, raw, out, statistics=True)
    assert h.fact_table().count() == 1
    h = ingest.run_stream(spark, raw, out, statistics=True)
    assert facts_bag(h.fact_table()) == facts_bag(jobs.load_incident_facts(spark, raw))
    assert h.fact_table().count() == 6
