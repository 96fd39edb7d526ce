"""Usage reports against plain Python over the same rows."""

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from hostalerts.operators.count_window import SkewSplit
from hostalerts.plans import databases, jobs, usage
from hostalerts.plans.alerts import AlertSpec
from hostalerts.sources.tables import read_table
from tests import model

HOUR = {"minute": 0, "second": 0, "microsecond": 0}


def well_formed(folder):
    return [s for s in model.samples(folder) if not s["malformed"]]


def series(sample):
    return sample["oracle_sid"], sample["hostname"], sample["metric_type"]


def test_usage_hourly(spark, odd):
    groups = defaultdict(list)
    for s in well_formed(odd):
        groups[(*series(s), s["produced_ts"].replace(**HOUR))].append(s)
    want = {}
    for key, group in groups.items():
        read = sorted((s["produced_ts"], s["msg_partition"], s["msg_offset"], s["v"]) for s in group if s["v"] is not None)
        values = [r[3] for r in read]
        figures = (min(values), max(values), pytest.approx(sum(values) / len(values)), values[-1]) if values else (None,) * 4
        want[key] = (len(group), len(group) - len(values), *figures)
    found = jobs.usage_hourly(spark, odd).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in found} == want
    assert len(found) == len(want)


def test_late_samples_and_repeated_runs_replace_whole_hours(spark, odd, tmp_path):
    messages = read_table(spark, odd, "metric_messages")
    noon = dt.datetime(2026, 3, 5, 12)
    table = str(tmp_path / "usage")
    usage.refresh_usage(messages.where(F.col("ingest_ts") < F.lit(noon.isoformat()).cast("timestamp_ntz")), table)
    for _ in range(2):
        usage.refresh_usage(messages, table, since=noon)
    usage.refresh_usage(messages, table, since=dt.datetime(2030, 1, 1))
    rows = lambda df: Counter(map(tuple, df.drop("hour_part").collect()))
    assert rows(spark.read.parquet(table)) == rows(usage.usage_hourly(messages))


@pytest.mark.parametrize("skew", [SkewSplit(), SkewSplit(max_group_rows=60, sample_fraction=0.5, seed=3)])
def test_usage_anomalies(spark, odd, skew):
    past, want = defaultdict(list), {}
    for s in well_formed(odd):
        if s["v"] is None:
            continue
        before = past[series(s)][-20:]
        past[series(s)].append(s["v"])
        if len(before) == 20:
            mean = Fraction(sum(before), 20)
            variance = sum((b - mean) ** 2 for b in before) / 20
            if (s["v"] - mean) ** 2 > 9 * variance:
                want[s["msg_partition"], s["msg_offset"]] = (s["v"], pytest.approx(float(mean)), pytest.approx(float(variance) ** 0.5))
    found = usage.usage_anomalies(read_table(spark, odd, "metric_messages"), spec=AlertSpec(skew=skew)).collect()
    assert want and {(r.msg_partition, r.msg_offset): (r.v, r["mean"], r.sd) for r in found} == want
    assert len(found) == len(want)


def test_anomaly_at_the_very_limit_is_not_flagged(spark):
    """Made-up readings: 10 and 12 in turn have mean 11 and deviation 1."""
    big = 2**31 - 1
    body = '{"oracle_sid":"s","hostname":"%s","metric_type":"m","metric_value":"%d","metric_tm":"t"}'
    runs = {"at": [10, 12] * 10 + [14], "over": [10, 12] * 10 + [15], "flat": [7] * 20 + [8], "same": [7] * 21, "wide": [-big, big] * 10 + [big]}
    rows = [
        ("osmonitor", 0, 100 * h + i, dt.datetime(2026, 3, 2, 0, 0, i), body % (host, v))
        for h, (host, values) in enumerate(runs.items())
        for i, v in enumerate(values)
    ]
    messages = spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset long, ingest_ts timestamp_ntz, value string")
    found = usage.usage_anomalies(messages, spec=AlertSpec(skew=None)).collect()
    assert {r.hostname: (r.v, r["mean"], r.sd) for r in found} == {"over": (15, 11.0, 1.0), "flat": (8, 7.0, 0.0)}


def test_threshold_backtest(spark, odd):
    want = Counter()
    for s in model.alerting(odd):
        if s["hostname"] is not None:
            for candidate in range(50, 101):
                full = len(s["window"]) == 3
                want[s["hostname"], candidate] += full and min(s["window"]) >= candidate + model.night(s["ingest_ts"])
    found = jobs.threshold_backtest(spark, odd).collect()
    assert {(r.hostname, r.candidate): r.alerts for r in found} == want
    assert len(found) == len(want)


def test_threshold_coverage(spark, odd):
    fold = lambda name: name.strip(" ").translate({c: c + 32 for c in range(65, 91)})
    seen = Counter(s["hostname"] for s in well_formed(odd) if s["hostname"] is not None)
    listed = Counter(r["hostname"] for r in model.rows(odd, "host_threshold") if r["hostname"] is not None)
    limits = model.thresholds(odd)
    want = {
        h: (seen[h], listed[h], limits.get(h, 85), sorted(o for o in listed if o != h and fold(o) == fold(h)))
        for h in {*seen, *listed}
    }
    found = jobs.threshold_coverage(spark, odd).collect()
    assert {r.hostname: tuple(r[1:]) for r in found} == want
    assert len(found) == len(want) and any(w[3] for w in want.values())


def test_db_stats_hourly(spark, odd):
    newest = {}
    for r in model.records(odd, "dbmetric"):
        body = model.json_object(r["value"])
        if valid_statistic(body) and body["stat"] in databases.STATISTICS:
            key = body["db"], r["produced_ts"].replace(**HOUR), body["stat"]
            newest[key] = max(newest.get(key, ()), (r["produced_ts"], r["msg_partition"], r["msg_offset"], int(body["val"])))
    want = {k[:2]: tuple(newest.get((*k[:2], s), (None,) * 4)[3] for s in databases.STATISTICS) for k in newest}
    found = jobs.db_stats_hourly(spark, odd).collect()
    assert {(r.db, r.hour): tuple(r[2:]) for r in found} == want
    assert len(found) == len(want)


def valid_statistic(body):
    if not body or not isinstance(body.get("val"), model.Number) or set(body["val"]) & set(".eE"):
        return False
    names = [body.get("db"), body.get("stat")]
    return all(type(n) is str for n in names) and -(2**63) <= int(body["val"]) < 2**63


def test_db_records_take_whole_numbers_only(spark):
    """Bodies made up for the test."""
    body = '{"db":"d","stat":"tps","val":%s}'
    good = [body % v for v in ("5", "-0", str(2**63 - 1))] + [' {"val":7,"x":[1.5],"stat":"a","db":""}\n']
    bad = [body % v for v in ("5.0", "5e0", '"5"', "null", "true", "[5]", str(2**63))] + [
        body % "5" + "x", body % "5" + body % "6", body % "5" + '],"body":[{}', "[" + body % "5" + "]",
        '{"db":1,"stat":"tps","val":5}', '{"db":"d","val":5}', '{"DB":"d","stat":"tps","val":5}', "", None,
    ]
    rows = [("dbmetric", 0, i, dt.datetime(2026, 3, 2), b) for i, b in enumerate(good + bad)]
    messages = spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset long, produced_ts timestamp_ntz, value string")
    found = databases.db_records(messages).collect()
    assert {r.msg_offset: r.val for r in found} == {0: 5, 1: 0, 2: 2**63 - 1, 3: 7}


def test_alert_context(spark, odd):
    lines = defaultdict(list)
    for line in model.rows(odd, "agent_lines"):
        for word in set(line["line"].replace("\t", " ").split(" ")) - {""}:
            lines[word].append((line["received_at"], line["line_no"], line["line"]))
    want = {}
    for s in model.alerting(odd):
        if s["alerts"]:
            at, number, text = max((x for x in lines[s["hostname"]] if x[0] <= s["ingest_ts"]), default=(None,) * 3)
            want[s["msg_partition"], s["msg_offset"]] = (s["hostname"], number, at, text)
    found = jobs.alert_context(spark, odd).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == want
    assert len(found) == len(want) and any(w[3] for w in want.values())
