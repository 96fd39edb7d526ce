"""What the external lookup guarantees: one row per input, order, bounded calls in
flight, deadlines, and one client per task.  The clients are in-process fakes
made up for the test."""

import threading
import time

import pytest
from pyspark.sql import types as T

from hostalerts.operators import external
from hostalerts.operators.external import _calls, external_lookup


class CountingClient:
    """Fake service: squares its request after a short, uneven delay and
    records the most calls it ever saw at once."""

    lock = threading.Lock()

    def __init__(self, delay=0.002, slow_every=0, slow=0.0):
        self.delay, self.slow_every, self.slow = delay, slow_every, slow
        self.active = 0
        self.peak = 0

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False

    def lookup(self, req, deadline):
        with self.lock:
            self.active += 1
            self.peak = max(self.peak, self.active)
        try:
            pause = self.delay * (1 + (req % 3))
            if self.slow_every and req % self.slow_every == 0:
                pause = self.slow
            time.sleep(pause)
            if self.peak > 4:
                raise RuntimeError("more than 4 calls in flight")
            return req * req
        finally:
            with self.lock:
                self.active -= 1


def _df(spark, n=200, parts=4):
    return spark.range(n).repartition(parts).selectExpr("CAST(id AS INT) AS k")


def test_ordered_keeps_partition_order_and_bounds_calls(spark):
    df = _df(spark).sortWithinPartitions("k")
    out = external_lookup(df, lambda: CountingClient(), "k", T.StructField("sq", T.LongType()), capacity=4, ordered=True)
    rows = out.collect()
    assert sorted((r.k, r.sq) for r in rows) == [(i, i * i) for i in range(200)]
    per_part = out.rdd.glom().map(lambda rs: [r.k for r in rs]).collect()
    assert all(p == sorted(p) for p in per_part)
    assert {r.lookup_status for r in rows} == {"ok"}


def test_unordered_returns_every_row_once(spark):
    out = external_lookup(_df(spark), lambda: CountingClient(), "k", T.StructField("sq", T.LongType()), capacity=4, ordered=False)
    assert sorted((r.k, r.sq) for r in out.collect()) == [(i, i * i) for i in range(200)]


def test_timeout_fallback(spark):
    def factory():
        return CountingClient(slow_every=50, slow=0.5)

    out = external_lookup(
        _df(spark, 100, 2), factory, "k", T.StructField("sq", T.LongType()),
        capacity=4, timeout=0.1, on_timeout="fallback", fallback=-1,
    )
    got = {r.k: (r.sq, r.lookup_status) for r in out.collect()}
    assert len(got) == 100
    assert got[0] == (-1, "timeout") and got[50] == (-1, "timeout")
    assert got[7] == (49, "ok")


@pytest.mark.parametrize("ordered", [True, False])
def test_calls_that_hang_keep_their_place(ordered):
    """Made-up calls outlast their deadline and hold every place for a while; the
    others wait for one, and never are more than four calls in flight."""
    client = CountingClient(delay=0, slow_every=5, slow=0.6)
    calls = list(_calls(client, list(range(24)), 4, ordered, 0.2, "fallback", -1))
    assert sorted(calls) == [(i, -1, "timeout") if i % 5 == 0 else (i, i * i, "ok") for i in range(24)]
    assert client.peak <= 4


def test_a_service_that_never_answers_fails(monkeypatch):
    monkeypatch.setattr(external, "PATIENCE", 0.2)
    client = CountingClient(slow_every=1, slow=1.5)
    with pytest.raises(TimeoutError, match="hold every place"):
        list(_calls(client, list(range(24)), 4, True, 0.1, "fallback", -1))
    assert client.peak == 4


def test_timeout_fails_job(spark):
    def factory():
        return CountingClient(slow_every=50, slow=0.5)

    out = external_lookup(_df(spark, 100, 2), factory, "k", T.StructField("sq", T.LongType()), capacity=4, timeout=0.1)
    with pytest.raises(Exception, match="overran"):
        out.collect()


class MarkingClient:
    """Fake client that leaves a marker file when opened and when closed."""

    def __init__(self, folder):
        self.folder = folder
        self.token = None

    def __enter__(self):
        import uuid

        self.token = uuid.uuid4().hex
        open(f"{self.folder}/open-{self.token}", "w").close()
        return self

    def __exit__(self, *exc):
        open(f"{self.folder}/close-{self.token}", "w").close()
        return False

    def lookup(self, req, deadline):
        return req + 1


def test_one_client_per_task_closed_at_end(spark, tmp_path):
    import os

    folder = str(tmp_path)
    df = spark.range(1000).repartition(5).selectExpr("CAST(id AS INT) AS k")
    out = external_lookup(df, lambda: MarkingClient(folder), "k", T.StructField("k1", T.LongType()), capacity=3)
    assert sorted(r.k1 for r in out.collect()) == list(range(1, 1001))
    names = os.listdir(folder)
    opened = {n[5:] for n in names if n.startswith("open-")}
    closed = {n[6:] for n in names if n.startswith("close-")}
    assert len(opened) == 5 and opened == closed
