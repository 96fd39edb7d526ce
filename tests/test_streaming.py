"""Count windows on a stream: windows span micro-batches, repeats of an
already-seen record add nothing, and a restart resumes from the checkpoint.
The rows are made up for the test."""

import datetime as dt
import json
import shutil
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hostalerts.constants import ARRIVAL_ORDER, HOST_TOPIC, OFFSET_KEY
from hostalerts.operators.count_window import SkewSplit
from hostalerts.plans.alerts import AlertSpec
from hostalerts.schemas import LINE_SCHEMA, MESSAGE_SCHEMA
from hostalerts.sources.lines import line_stream
from hostalerts.sources.messages import message_stream, topic_records
from hostalerts.streaming import jobs
from hostalerts.streaming.jobs import (
    alert_runs_batch,
    alert_runs_stream,
    enrich_batch,
    line_threshold_batch,
    read_folder,
    run_to_folder,
    topic_stream,
    windows_batch,
)
from tests import model

def _message(offset, sid, host, value, partition=0, second=None):
    """A made-up record of the host topic."""
    body = json.dumps({"oracle_sid": sid, "hostname": host, "metric_type": "cpu_usage", "metric_value": value, "metric_tm": "t"})
    at = dt.datetime(2026, 3, 2, 10) + dt.timedelta(seconds=offset if second is None else second)
    return {"topic": HOST_TOPIC, "msg_partition": partition, "msg_offset": offset, "value": body, "ingest_ts": at}


@pytest.mark.parametrize("hot", [False, True])
def test_windows_span_batches_and_restarts(spark, tmp_path, hot):
    """Repeats add nothing, late records follow what earlier batches held, a key's single
    sample is remembered, and keys that are split in each batch get the same windows."""
    batches = [
        [_message(1, "a", "h", 10), _message(2, "a", "h", 20), _message(3, "x", "h", 5), _message(3, "x", "h", 5)],
        [_message(4, "a", "h", 30), _message(5, "x", "h", 6), _message(2, "a", "h", 20), _message(1, "a", "h", 1, 1, second=-50)],
        [_message(6, "a", "h", 40), _message(7, "b", "", 1), _message(8, "a", "h", 50), _message(9, "x", "h", 7)],
        [_message(n, "a", "h", n) for n in range(10, 30)],
    ]
    skew = SkewSplit(max_group_rows=3, sample_fraction=1.0) if hot else None
    (tmp_path / "landing").mkdir()
    want, seen, of_key = {}, set(), {}
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / f"staged{n}"))
        shutil.copy2(next((tmp_path / f"staged{n}").glob("*.parquet")), tmp_path / "landing" / f"{n}.parquet")
        records = topic_stream(message_stream(spark, str(tmp_path / "landing")))
        step = windows_batch(AlertSpec(size=3, slide=2, skew=skew))
        run_to_folder(records, str(tmp_path / "sink"), str(tmp_path / "ckpt"), per_batch=step).awaitTermination()
        for row in sorted(rows, key=lambda r: (r["ingest_ts"], r["msg_partition"], r["msg_offset"])):
            place, body = (row["msg_partition"], row["msg_offset"]), json.loads(row["value"])
            if place not in seen:
                seen.add(place)
                values = of_key.setdefault((body["oracle_sid"], body["hostname"]), [])
                values.append(body["metric_value"])
                want[place] = (values[-3:], len(values))
    found = read_folder(spark, str(tmp_path / "sink")).collect()
    assert {(r.msg_partition, r.msg_offset): ([w.v for w in r.win], r.pos) for r in found} == want and len(found) == len(want)
    marks = spark.read.parquet(str(tmp_path / "ckpt" / "handover" / "last-offsets" / "turn=1"))
    assert sorted(map(tuple, marks.collect())) == [(0, 29), (1, 1)]


def test_late_partitions_lose_no_record(spark, sf0001, tmp_path):
    """Topic partitions land one after another, so most records are late."""
    messages = spark.read.parquet(f"{sf0001}/metric_messages.parquet")
    thresholds = spark.read.parquet(f"{sf0001}/host_threshold.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    jobs = {"enriched": enrich_batch(thresholds), "windows": windows_batch()}
    for turn in range(4):
        part = messages.where(F.col("msg_partition") % 4 == turn)
        part.coalesce(1).write.parquet(str(tmp_path / f"staged{turn}"))
        file = next((tmp_path / f"staged{turn}").glob("*.parquet"))
        shutil.copy2(file, landing / f"{turn}.parquet")
        for name, job in jobs.items():  # each turn restarts from the checkpoint
            stream = topic_stream(message_stream(spark, str(landing), max_files_per_trigger=1))
            run_to_folder(stream, str(tmp_path / name), str(tmp_path / f"{name}-ckpt"), per_batch=job).awaitTermination()
    sent = topic_records(messages, HOST_TOPIC).select(*OFFSET_KEY).distinct()
    for name in jobs:
        found = read_folder(spark, str(tmp_path / name)).select(*OFFSET_KEY)
        assert found.count() == sent.count() and found.exceptAll(sent).isEmpty()


def replay(spark, folder, table, order, pieces, start):
    """Land ``table`` as ``pieces`` files in ``order``, one after another, and run the
    query that ``start`` gives anew for each, so that every file follows a restart."""
    staged, landing = folder / "staged", folder / "landing"
    landing.mkdir(parents=True)
    table.repartitionByRange(pieces, *order).write.parquet(str(staged))
    for n, file in enumerate(sorted(staged.glob("part-*.parquet"))):
        shutil.copy(file, landing / f"{n}.parquet")
        start(str(landing), str(folder / "sink"), str(folder / "ckpt")).awaitTermination()
    return read_folder(spark, str(folder / "sink"))


def ended_runs(folder):
    """Runs of alerting samples that a later sample of their key has ended."""
    open_runs, ended = {}, {}
    for s in model.alerting(folder):
        key = s["oracle_sid"], s["hostname"]
        if s["alerts"]:
            open_runs.setdefault(key, []).append(s)
        elif run := open_runs.pop(key, None):
            a, z = run[0], run[-1]
            ends = (z["msg_partition"], z["msg_offset"], a["ingest_ts"], z["ingest_ts"])
            ended[a["msg_partition"], a["msg_offset"]] = (*key, *ends, len(run), max(s["v"] for s in run))
    return ended


@pytest.mark.parametrize("pieces", [2, 5])
def test_alert_runs_end_once_across_batches_and_restarts(spark, odd, tmp_path, pieces):
    thresholds = spark.read.parquet(f"{odd}/host_threshold.parquet")

    def start(landing, sink, ckpt):
        return run_to_folder(alert_runs_stream(message_stream(spark, landing), thresholds), sink, ckpt)

    found = replay(spark, tmp_path, spark.read.parquet(f"{odd}/metric_messages.parquet"), ARRIVAL_ORDER, pieces, start).collect()
    got = {
        (r.first_partition, r.first_offset): (
            r.oracle_sid, r.hostname, r.last_partition, r.last_offset, r.first_ts, r.last_ts, r.alerts, r.peak
        )
        for r in found
    }
    assert got == ended_runs(odd) and len(found) == len(got) > 10


@pytest.mark.parametrize("rows_per_key,pieces", [(None, 5), (30, 3)])
def test_alert_runs_of_split_keys_go_on_across_batches(spark, odd, tmp_path, rows_per_key, pieces):
    """Runs found by micro-batch, without a call per key, whether keys are split or not."""
    thresholds = spark.read.parquet(f"{odd}/host_threshold.parquet")
    spec = AlertSpec(skew=SkewSplit(max_group_rows=rows_per_key, sample_fraction=1.0) if rows_per_key else None)

    def start(landing, sink, ckpt):
        records = topic_stream(message_stream(spark, landing))
        return run_to_folder(records, sink, ckpt, per_batch=alert_runs_batch(thresholds, spec))

    found = replay(spark, tmp_path, spark.read.parquet(f"{odd}/metric_messages.parquet"), ARRIVAL_ORDER, pieces, start).collect()
    got = {
        (r.first_partition, r.first_offset): (
            r.oracle_sid, r.hostname, r.last_partition, r.last_offset, r.first_ts, r.last_ts, r.alerts, r.peak
        )
        for r in found
    }
    assert got == ended_runs(odd) and len(found) == len(got) > 10


def test_lines_get_their_hosts_threshold_once(spark, odd, tmp_path):
    thresholds = spark.read.parquet(f"{odd}/host_threshold.parquet")

    def start(landing, sink, ckpt):
        return run_to_folder(line_stream(spark, landing), sink, ckpt, per_batch=line_threshold_batch(thresholds))

    found = replay(spark, tmp_path, spark.read.parquet(f"{odd}/agent_lines.parquet"), ["line_no"], 3, start).collect()
    known, want = model.thresholds(odd), {}
    for line in model.rows(odd, "agent_lines"):
        words = line["line"].replace("\t", " ").split(" ")
        host = next((w for w in words if w and w in known), None)
        want[line["line_no"]] = (host, known.get(host, 85))
    assert {r.line_no: (r.hostname, r.threshold) for r in found} == want and len(found) == len(want)


def test_a_slow_call_fails_the_stream_which_then_resumes(spark, tmp_path, monkeypatch):
    """A made-up client hangs in the first run only; no line is lost or doubled."""
    lines = spark.createDataFrame([(i, dt.datetime(2026, 3, 2), f"load h{i % 3}") for i in range(30)], LINE_SCHEMA)
    lines.coalesce(1).write.parquet(str(tmp_path / "landing"))
    thresholds = spark.createDataFrame([(1, "h1", 70, dt.datetime(2026, 3, 1))], "threshold_id long, hostname string, threshold int, updated_at timestamp_ntz")

    def start():
        stream = line_stream(spark, str(tmp_path / "landing"))
        return run_to_folder(stream, str(tmp_path / "sink"), str(tmp_path / "ckpt"), per_batch=line_threshold_batch(thresholds, timeout=0.3))

    with monkeypatch.context() as patch:
        patch.setattr(jobs, "threshold_store", lambda known: SleepingClient)
        with pytest.raises(StreamingQueryException, match="overran"):
            start().awaitTermination()
    start().awaitTermination()
    found = read_folder(spark, str(tmp_path / "sink")).collect()
    assert sorted((r.line_no, r.threshold) for r in found) == [(i, 70 if i % 3 == 1 else 85) for i in range(30)]


class SleepingClient:
    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False

    def lookup(self, host, deadline):
        time.sleep(1)
