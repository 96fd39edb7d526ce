"""Count windows and alerts: hand-worked cases, and the hot-key split path
against the plain window over the same rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hostalerts.constants import ARRIVAL_ORDER, SAMPLE_KEY
from hostalerts.operators.alerts import alert_tuples, full_breach_windows
from hostalerts.operators.count_window import SkewSplit, count_windows, segment_bounds
from hostalerts.plans import alerts as A
from hostalerts.plans import jobs
from hostalerts.sources.tables import read_table

SCHEMA = "msg_partition int, msg_offset long, ingest_ts timestamp_ntz, oracle_sid string, hostname string, v int, lim int, metric_tm string"


def _rows(spark, values, limits=None, hours=None, sids=None):
    rows = []
    for i, v in enumerate(values):
        hour = 12 if hours is None else hours[i]
        lim = 85 if limits is None else limits[i]
        night = 1 if hour >= 20 or hour < 7 else 0
        sid = "a" if sids is None else sids[i]
        rows.append((0, i, dt.datetime(2026, 3, 2, hour, 0, i), sid, "h", v, lim + night, f"t{i}"))
    return spark.createDataFrame(rows, SCHEMA)


def _alert_positions(df):
    w = count_windows(df, SAMPLE_KEY, ARRIVAL_ORDER, ("v",), 3, dedupe_on=("msg_partition", "msg_offset"))
    return sorted(r.msg_offset + 1 for r in full_breach_windows(w).collect())


@pytest.mark.parametrize(
    "values,kw,expected",
    [
        ([90, 90], {}, []),
        ([85, 85, 85], {}, [3]),
        ([90, 91, 92, 93], {}, [3, 4]),
        ([90, 90, 10, 90, 90, 90], {}, [6]),
        ([85, 85, 85], {"hours": [20, 20, 20]}, []),
        ([85, 85, 85], {"hours": [6, 6, 6]}, []),
        ([85, 85, 85], {"hours": [19, 19, 19]}, [3]),
        ([85, 85, 85], {"hours": [6, 6, 7]}, [3]),
        ([60, 60, 60], {"limits": [85, 85, 50]}, [3]),
        ([90, 90, 99], {"limits": [85, 85, 95]}, []),
        ([0, 0, 0], {"limits": [0, 0, 0]}, [3]),
        ([90, 90, 90, 90], {"sids": ["a", "b", "a", "b"]}, []),
    ],
)
def test_alert_cases(spark, values, kw, expected):
    assert _alert_positions(_rows(spark, values, **kw)) == expected


def test_repeats_take_no_window_position(spark):
    df = _rows(spark, [90, 90, 90])
    doubled = df.unionByName(df.where(F.col("msg_offset") == 1))
    assert _alert_positions(doubled) == [3]


def test_alert_tuple_values(spark):
    df = _rows(spark, [90, 91, 92])
    w = count_windows(df, SAMPLE_KEY, ARRIVAL_ORDER, ("v",), 3)
    (t,) = alert_tuples(full_breach_windows(w)).collect()
    assert (t.sample_value, t.sample_tm, t.last_value, t.level) == ("92", "t2", 92, 3)


def test_hot_key_split_equals_plain(spark, sf001):
    """With a tiny group limit every sizeable key is cut into segments; the
    windows (and positions) must equal the unsplit ones row for row."""
    messages = read_table(spark, sf001, "metric_messages")
    thresholds = read_table(spark, sf001, "host_threshold")
    split = SkewSplit(max_group_rows=40, sample_fraction=0.5, seed=3)
    plain = A.windowed_samples(messages, thresholds, A.AlertSpec(skew=None), with_position=True)
    bounds = A.hot_key_bounds(messages, A.AlertSpec(skew=split))
    assert bounds is not None and bounds.count() > 10
    split_rows = A.windowed_samples(messages, thresholds, A.AlertSpec(skew=split), with_position=True)
    cols = ["msg_partition", "msg_offset", "win", "pos"]
    a = sorted(tuple(r) for r in plain.select(*cols).collect())
    b = sorted(tuple(r) for r in split_rows.select(*cols).collect())
    assert a == b


def test_hot_key_split_alerts_equal(spark, sf001):
    spec = A.AlertSpec(skew=SkewSplit(max_group_rows=30, sample_fraction=0.5, seed=5))
    m = read_table(spark, sf001, "metric_messages")
    t = read_table(spark, sf001, "host_threshold")
    assert sorted(A.cpu_alerts(m, t, spec).collect()) == sorted(jobs.cpu_alerts(spark, sf001).collect())
    custom = A.AlertSpec(size=5, slide=2, skew=SkewSplit(max_group_rows=30, sample_fraction=0.5, seed=5))
    assert sorted(A.cpu_alerts(m, t, custom).collect()) == sorted(jobs.cpu_alerts_custom_window(spark, sf001).collect())


def test_daily_runs_add_up_to_full_job(spark, sf0001):
    m = read_table(spark, sf0001, "metric_messages")
    t = read_table(spark, sf0001, "host_threshold")
    days = [r.d.isoformat() for r in m.select(F.to_date("ingest_ts").alias("d")).distinct().collect()]
    union = []
    for d in days:
        union.extend(tuple(r) for r in A.daily_alerts(m, t, d).drop("day").collect())
    assert sorted(union) == sorted(tuple(r) for r in A.cpu_alerts(m, t).collect())
    assert len(union) == len(set(union))


def test_segment_bounds_none_when_no_hot_key(spark, sf0001):
    keyed = A._samples(A._records(read_table(spark, sf0001, "metric_messages"), A.AlertSpec()), A.AlertSpec())
    assert segment_bounds(keyed.select(*SAMPLE_KEY, "ingest_ts"), SAMPLE_KEY, "ingest_ts", SkewSplit()) is None


def test_daily_chain_with_carry(spark, sf0001, tmp_path):
    """Days run in order, each reading only its own rows and the previous
    day's carry, add up to the full job."""
    m = read_table(spark, sf0001, "metric_messages")
    t = read_table(spark, sf0001, "host_threshold")
    days = sorted(r.d for r in m.select(F.to_date("ingest_ts").alias("d")).distinct().collect() if r.d is not None)
    carry = None
    union = []
    for d in days:
        alerts, carry_out = A.daily_increment(m, t, d, carry)
        A.write_day(alerts, carry_out, str(tmp_path), d)
        union.extend(tuple(r) for r in alerts.drop("day").collect())
        carry = spark.read.parquet(f"{tmp_path}/carry/day={d.isoformat()}")
    assert sorted(union) == sorted(tuple(r) for r in A.cpu_alerts(m, t).collect())


def test_results_do_not_depend_on_session_zone(spark, sf0001):
    """All times are stored wall-clock values: another session zone must not
    move day bounds, the night rule or arrival order."""
    m = read_table(spark, sf0001, "metric_messages")
    t = read_table(spark, sf0001, "host_threshold")
    day = "2026-03-04"
    utc = sorted(tuple(r) for r in A.daily_alerts(m, t, day).collect())
    full_utc = sorted(tuple(r) for r in A.cpu_alerts(m, t, A.AlertSpec(thresholds="as_of")).collect())
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert sorted(tuple(r) for r in A.daily_alerts(m, t, day).collect()) == utc
        assert sorted(tuple(r) for r in A.cpu_alerts(m, t, A.AlertSpec(thresholds="as_of")).collect()) == full_utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_alert_runs_split_equals_plain(spark, sf001):
    m = read_table(spark, sf001, "metric_messages")
    t = read_table(spark, sf001, "host_threshold")
    plain = sorted(tuple(r) for r in A.alert_runs(m, t, A.AlertSpec(skew=None)).collect())
    split = A.AlertSpec(skew=SkewSplit(max_group_rows=30, sample_fraction=0.5, seed=11))
    assert sorted(tuple(r) for r in A.alert_runs(m, t, split).collect()) == plain
    assert sum(r[6] for r in plain) == jobs.cpu_alerts(spark, sf001).count()


def test_hot_group_of_copies_is_deduplicated_first(spark, sf0001):
    """One offset captured thousands of times (a made-up capture fault): the
    plan drops repeats before the window shuffle, and alerts do not change."""
    m = read_table(spark, sf0001, "metric_messages")
    t = read_table(spark, sf0001, "host_threshold")
    one = m.where(F.col("topic") == "osmonitor").orderBy("ingest_ts", "msg_partition", "msg_offset").limit(1)
    copies = one.select("*", F.explode(F.sequence(F.lit(1), F.lit(3000))).alias("_n")).drop("_n")
    flooded = m.unionByName(copies)
    spec = A.AlertSpec(skew=SkewSplit(max_group_rows=500, sample_fraction=0.5, seed=2))
    plan = A.skew_plan(flooded, spec)
    assert plan.dedupe_first
    assert plan.bounds is not None
    got = sorted(tuple(r) for r in A.cpu_alerts(flooded, t, spec).collect())
    assert got == sorted(tuple(r) for r in A.cpu_alerts(m, t).collect())


def test_file_sampling_keeps_results(spark, sf001, tmp_path):
    """An input of many files is sampled a file at a time; alerts do not change."""
    from hostalerts.plans.alerts import MIN_FILES_FOR_FILE_SAMPLING

    path = str(tmp_path / "messages")
    read_table(spark, sf001, "metric_messages").repartition(MIN_FILES_FOR_FILE_SAMPLING * 2).write.parquet(path)
    many = spark.read.schema(read_table(spark, sf001, "metric_messages").schema).parquet(path)
    assert len(many.inputFiles()) >= MIN_FILES_FOR_FILE_SAMPLING
    t = read_table(spark, sf001, "host_threshold")
    spec = A.AlertSpec(skew=SkewSplit(max_group_rows=40, sample_fraction=0.5, seed=4))
    plan = A.skew_plan(many, spec)
    assert plan.bounds is not None
    assert sorted(A.cpu_alerts(many, t, spec).collect()) == sorted(jobs.cpu_alerts(spark, sf001).collect())


def test_silent_hosts_split_equals_plain(spark, sf001):
    m = read_table(spark, sf001, "metric_messages")
    plain = sorted(tuple(r) for r in A.silent_hosts(m, spec=A.AlertSpec(skew=None)).collect())
    spec = A.AlertSpec(skew=SkewSplit(max_group_rows=30, sample_fraction=0.5, seed=6))
    assert A.host_bounds(m, None, spec) is not None
    assert sorted(tuple(r) for r in A.silent_hosts(m, spec=spec).collect()) == plain
    assert plain


def test_threshold_edit_effect_split_equals_plain(spark, sf001):
    m = read_table(spark, sf001, "metric_messages")
    t = read_table(spark, sf001, "host_threshold")
    plain = sorted(tuple(r) for r in A.threshold_edit_effect(m, t, A.AlertSpec(skew=None)).collect())
    spec = A.AlertSpec(skew=SkewSplit(max_group_rows=30, sample_fraction=0.5, seed=8))
    assert A.host_bounds(m, t, spec) is not None
    assert sorted(tuple(r) for r in A.threshold_edit_effect(m, t, spec).collect()) == plain
    assert any(r[4] or r[5] for r in plain)


def test_hot_keys_are_found_in_a_table_partitioned_by_topic(spark, sf001, tmp_path):
    path = str(tmp_path / "messages")
    messages = read_table(spark, sf001, "metric_messages")
    messages.repartition(A.MIN_FILES_FOR_FILE_SAMPLING).write.partitionBy("topic").parquet(path)
    parted = spark.read.parquet(path)
    assert len(parted.inputFiles()) > A.MIN_FILES_FOR_FILE_SAMPLING
    spec = A.AlertSpec(skew=SkewSplit(max_group_rows=900, sample_fraction=0.05, seed=4))
    hot = {r["_b_hostname"]: len(r["_bounds"]) for r in A.hot_key_bounds(parted, spec).collect()}
    assert hot.get("dbcore-hot-01.dc0.example", 0) >= 1
    assert sorted(A.cpu_alerts(parted, read_table(spark, sf001, "host_threshold"), spec).collect()) == sorted(jobs.cpu_alerts(spark, sf001).collect())
