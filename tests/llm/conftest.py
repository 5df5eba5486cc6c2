import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    """Sample documents, with rows that are null, empty, white space, very long, repeated or in other columns null."""
    rows = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    long = " ".join(f"w{i % 5000}" for i in range(60000))
    # Made up for the test.
    odd = [(900001, None, "en", "src0", None), (900002, "", None, None, 0), (900003, " \n\t ", "en", "src0", 4), (900004, long, "en", None, 1), (900005, long, "en", "src0", 1), (900006, "one", "", "src0", 3), (900007, "x" * 50000, "en", "src0", 50000), (900008, "ONE!", "en", "src0", 4), (900009, "so " * 300 + long[:900], "en", "src0", 1), (900010, long[900:1500] + " so" * 200, "en", "src0", 1), (900011, "la di " * 40, "en", "src0", 1), (900012, "x la di" + " la di" * 70, "en", "src0", 1)]
    return rows.unionByName(spark.createDataFrame(odd, rows.schema)).withColumn("extra", rows.doc_id * 0)
