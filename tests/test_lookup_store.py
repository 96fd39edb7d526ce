"""The bucketed lookup store answers like the table it was written from."""

import pytest
from pyspark.sql import functions as F

from hostalerts.operators.lookup_store import LookupStoreClient, bucket_of, write_lookup_store


def test_bucket_matches_spark_hash(spark):
    keys = ["host-1", "dbcore-hot-01.dc0.example", "", "É été", "trailing "]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r.k: r.b for r in df.select("k", F.pmod(F.xxhash64("k"), F.lit(13)).alias("b")).collect()}
    assert got == {k: bucket_of(k, 13) for k in keys}


def test_store_round_trip(spark, tmp_path):
    # Host names and thresholds made up for the test; case and spaces matter.
    rows = [(f"h{i}", i) for i in range(300)] + [("H1", 77), ("h1 ", 78), ("zero", None)]
    table = spark.createDataFrame(rows, "hostname string, threshold int")
    path = write_lookup_store(table, "hostname", "threshold", 8, str(tmp_path / "store"))
    for place in (path, f"file:{path}", f"file://{path}"):
        with LookupStoreClient(place, 8, default=85) as client:
            for name, value in rows:
                assert client.lookup(name) == value
            assert client.lookup("missing") == 85
            assert client.lookup(None) == 85
            assert len(client.loaded) <= 8
    with pytest.raises(FileNotFoundError):
        LookupStoreClient(f"{path}-gone", 8).__enter__()
