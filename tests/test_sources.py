"""Delimited files and stored tables. All contents are made up for the tests."""

import csv
import random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import types as T

from vigia.sources.schemas import RAW_SCHEMAS
from vigia.sources.feeds import import_feeds
from vigia.sources.tables import read_delimited, write_table

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("note", T.StringType()), T.StructField("day", T.DateType()), T.StructField("size", T.DoubleType())])


@pytest.fixture
def small_blocks(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    spark.conf.set("spark.sql.files.openCostInBytes", "100b")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_files_with_line_breaks_in_fields_are_split(spark, tmp_path, small_blocks, end):
    rnd = random.Random(1)
    pieces = ["a", "é", ",", '"', "\n", "\n\n", " ", "\r\n", '""', "x" * 40]
    notes = ["".join(rnd.choices(pieces, k=rnd.randrange(12))) for _ in range(400)] + ["line\n" * 800, None]
    rows = []
    for part in range(2):
        with open(tmp_path / f"{part}.csv", "w", newline="", encoding="utf-8") as f:
            f.write(f"id,note,day,size{end}")
            for i, note in list(enumerate(notes))[part::2]:
                text = "" if note is None else '"' + note.replace('"', '""') + '"'
                f.write(f"{i},{text},2020-01-{i % 28 + 1:02d},{'' if i % 5 else i / 4}{end}")
                rows.append((i, note, i % 28 + 1, None if i % 5 else i / 4))
    read = read_delimited(spark, [str(tmp_path / "0.csv"), str(tmp_path / "1.csv")], SCHEMA)
    assert sorted((r.id, r.note, r.day.day, r.size) for r in read.collect()) == sorted(rows)
    assert read.columns == SCHEMA.names and spark.read.text(str(tmp_path / "0.csv")).rdd.getNumPartitions() > 5
    with open(tmp_path / "0.csv", newline="", encoding="utf-8") as f:
        assert len(list(csv.reader(f))) - 1 == len(notes) // 2


def test_values_that_do_not_fit_fail(spark, tmp_path):
    (tmp_path / "bad.csv").write_text('id,note,day,size\n1,"a\nb",2020-01-01,x\n')
    with pytest.raises(Exception):
        read_delimited(spark, str(tmp_path / "bad.csv"), SCHEMA).collect()


def test_zone_files_and_other_column_orders(spark, tmp_path):
    names = RAW_SCHEMAS["neighborhood_shapes"].names
    order = names[::-1]
    values = {"multipolygon": "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)))", "neighborhood": "N,1", "commune": "1.0", "perimeter": "4.0", "area": "2.5", "object": ""}
    (tmp_path / "zones.csv").write_text(";".join(order) + "\n" + ";".join(values[c] for c in order) + "\n")
    import_feeds(spark, {"neighborhood_shapes": str(tmp_path / "zones.csv")}, str(tmp_path / "raw"), {"neighborhood_shapes": order})
    row = spark.read.parquet(str(tmp_path / "raw" / "neighborhood_shapes")).first()
    assert row.asDict() == {"multipolygon": values["multipolygon"], "neighborhood": "N,1", "commune": 1.0, "perimeter": 4.0, "area": 2.5, "object": None}


def test_partitions_are_written_without_sorting(spark, tmp_path, monkeypatch):
    name, seen, parquet = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: (seen.append(int(spark.conf.get(name))), parquet(self, path)))
    before = spark.conf.get(name)
    rows = spark.range(0, 500, 1, 1).selectExpr("id", "id % 40 AS year")
    write_table(rows, f"{tmp_path}/t", partition_by=["year"])
    assert seen[0] > 1 and spark.conf.get(name) == before
    assert sorted(tuple(r) for r in spark.read.parquet(f"{tmp_path}/t").collect()) == [(i, i % 40) for i in range(500)]
