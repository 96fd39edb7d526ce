"""Upserts into the current-threshold table."""

import datetime as dt
import glob
import os

from hostalerts.operators.merge import read_current, upsert_current

SCHEMA = "threshold_id long, hostname string, threshold int, updated_at timestamp_ntz"


def _t(h):
    return dt.datetime(2026, 3, 2, h)


def test_upsert_keeps_newest_and_rewrites_only_touched_buckets(spark, tmp_path):
    # Threshold rows made up for the test.
    table = str(tmp_path / "current")
    first = [(i, f"host-{i}", 80, _t(1)) for i in range(200)] + [(500, None, 70, _t(1)), (501, "Host-1", 60, _t(1))]
    upsert_current(spark, table, spark.createDataFrame(first, SCHEMA), buckets=16)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{table}/bucket=*/*.parquet")}

    later = [(600, "host-1", 90, _t(5)), (601, "host-2", None, _t(5)), (602, "host-3", 10, _t(0)), (603, "host-4", 95, _t(1))]
    upsert_current(spark, table, spark.createDataFrame(later, SCHEMA), buckets=16)
    upsert_current(spark, table, spark.createDataFrame(later, SCHEMA), buckets=16)

    got = {r.hostname: (r.threshold, r.threshold_id) for r in read_current(spark, table).collect()}
    assert len(got) == 201 and None not in got
    assert got["host-1"] == (90, 600)
    assert got["host-2"] == (None, 601)
    assert got["host-3"] == (80, 3)
    assert got["host-4"] == (95, 603)
    assert got["Host-1"] == (60, 501)
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{table}/bucket=*/*.parquet")}
    kept = [f for f in before if f in after and after[f] == before[f]]
    assert kept, "untouched buckets must keep their files"
