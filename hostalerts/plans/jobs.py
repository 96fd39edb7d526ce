"""One function per job, each taking ``(spark, folder)``: the folder holds the
tables as ``<name>.parquet``.  Every job reads whole tables and returns a
DataFrame; ``hostalerts.plans.outputs`` stores results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostalerts.constants import ARRIVAL_ORDER, DB_TOPIC, HOST_TOPIC
from hostalerts.functions.values import effective_limit, plain_int, safe_int, value_delta as _value_delta
from hostalerts.functions.render import alert_json as _alert_json
from hostalerts.operators import alerts as AL
from hostalerts.operators.lookup import attach_threshold, constant_lookup
from hostalerts.operators.lookup import last_match as _last_match
from hostalerts.operators.merge import merge_in_batches
from hostalerts.operators.parse import malformed_messages as _malformed
from hostalerts.operators.parse import parse_samples as _parse
from hostalerts.operators.ranking import with_global_position
from hostalerts.operators import words as W
from hostalerts.plans import alerts as A
from hostalerts.plans import context, databases, usage
from hostalerts.plans.lines import line_thresholds, threshold_store
from hostalerts.session import materialize, scratch_path
from hostalerts.sources.jdbc import select_where_equal
from hostalerts.sources.lines import line_values as _line_values
from hostalerts.sources.messages import distinct_offsets, spread_small_input, topic_records
from hostalerts.sources.messages import topic_values as _topic_values
from hostalerts.sources.tables import read_table


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metric_messages")


def _thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "host_threshold")


def distinct_samples(messages: DataFrame, topic: str = HOST_TOPIC) -> DataFrame:
    """Parsed samples, one per offset.  Parsing comes first so the dedupe
    shuffle carries five short fields instead of the whole body."""
    return distinct_offsets(_parse(spread_small_input(topic_records(messages, topic))))


# ---------------------------------------------------------------- sources


def topic_values(spark: SparkSession, folder: str) -> DataFrame:
    """The host-sample topic as records: partition, offset, timestamp, body."""
    return _topic_values(_messages(spark, folder), HOST_TOPIC)


def line_values(spark: SparkSession, folder: str) -> DataFrame:
    """Received agent lines, one row per line, unchanged."""
    return _line_values(read_table(spark, folder, "agent_lines"))


def person_by_name(spark: SparkSession, folder: str, name: str = "zhe") -> DataFrame:
    """``SELECT name, age FROM person WHERE name = ?`` with ``name`` bound."""
    return select_where_equal(read_table(spark, folder, "person"), "name", name, ["name", "age"])


# ---------------------------------------------------------------- parsing


def parse_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Every host-sample message as a typed sample, fallback rows marked."""
    return distinct_samples(_messages(spark, folder))


def malformed_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Host-sample messages that cannot be read as a sample, raw body kept, as
    written to a quarantine table."""
    found = distinct_offsets(_malformed(spread_small_input(topic_records(_messages(spark, folder)))))
    return materialize(found, "quarantine")


def safe_int_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample's metric value as a 32-bit integer, 120 where not a plain integer."""
    s = distinct_samples(_messages(spark, folder))
    return s.select("msg_partition", "msg_offset", "metric_value", safe_int(F.col("metric_value")).alias("v"))


# ---------------------------------------------------------------- thresholds


def last_match_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """One effective threshold per hostname, as the lookup reads it."""
    return _last_match(_thresholds(spark, folder))


def current_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """The current-threshold table after merging every threshold row, in
    batches and once more as a re-run."""
    return merge_in_batches(spark, _thresholds(spark, folder), scratch_path(spark, "current-thresholds"))


def enrich_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Every host sample with its host's current threshold."""
    s = distinct_samples(_messages(spark, folder))
    out = attach_threshold(s, _thresholds(spark, folder))
    return out.select(*s.columns)


def threshold_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every host sample with the threshold in force when it arrived."""
    messages = _messages(spark, folder)
    out = A.with_thresholds(distinct_samples(messages), _thresholds(spark, folder), A.AlertSpec(thresholds="as_of"), messages)
    return out.select("msg_partition", "msg_offset", "ingest_ts", "hostname", "threshold")


def _limited(spark: SparkSession, folder: str) -> DataFrame:
    s = attach_threshold(distinct_samples(_messages(spark, folder)), _thresholds(spark, folder))
    return s.withColumn("lim", effective_limit(F.col("threshold"), F.col("ingest_ts"))).withColumn(
        "v", safe_int(F.col("metric_value"))
    )


def night_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample's threshold and its limit: one higher from 20:00 to 06:59."""
    return _limited(spark, folder).select("msg_partition", "msg_offset", "ingest_ts", "threshold", "lim")


def breach_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Each sample's value against its own limit, equality breaching."""
    s = _limited(spark, folder)
    return s.select("msg_partition", "msg_offset", "v", "lim", (F.col("v") >= F.col("lim")).alias("breach"))


def ordered_lookup(spark: SparkSession, folder: str, capacity: int = 20) -> DataFrame:
    """Every sample's threshold through a per-record lookup call, at most
    ``capacity`` calls in flight per task, delivered in arrival order with
    its position ``pos``.

    Samples are numbered in arrival order and range-partitioned on that
    number; each task calls the threshold store for its records in order, so
    partitions in order give every row in order.
    """
    from pyspark.sql import types as T

    from hostalerts.operators.external import external_lookup

    samples = distinct_samples(_messages(spark, folder)).select(*ARRIVAL_ORDER, "hostname")
    ranked = with_global_position(samples, [F.col(c).asc() for c in ARRIVAL_ORDER]).orderBy("pos")
    looked = external_lookup(
        ranked, threshold_store(_last_match(_thresholds(spark, folder))), "hostname", T.StructField("threshold", T.IntegerType()),
        capacity=capacity, ordered=True,
    )
    return looked.select("pos", "msg_partition", "msg_offset", "hostname", "threshold")


def unordered_lookup(spark: SparkSession, folder: str, capacity: int = 100) -> DataFrame:
    """Every sample's threshold through a per-record lookup call, at most
    ``capacity`` calls in flight per task, emitted as the calls complete."""
    from pyspark.sql import types as T

    from hostalerts.operators.external import external_lookup

    samples = distinct_samples(_messages(spark, folder)).select("msg_partition", "msg_offset", "hostname")
    looked = external_lookup(
        samples, threshold_store(_last_match(_thresholds(spark, folder))), "hostname", T.StructField("threshold", T.IntegerType()),
        capacity=capacity, ordered=False,
    )
    return looked.select("msg_partition", "msg_offset", "hostname", "threshold")


def _line_thresholds(spark: SparkSession, folder: str, **call) -> DataFrame:
    known = _last_match(_thresholds(spark, folder))
    return line_thresholds(read_table(spark, folder, "agent_lines"), known, threshold_store(known), **call)


def line_call_unordered(spark: SparkSession, folder: str) -> DataFrame:
    """The threshold of the host each agent line names, replies as they come."""
    return _line_thresholds(spark, folder, capacity=100, ordered=False)


def lookup_timeout(spark: SparkSession, folder: str) -> DataFrame:
    """The same with five seconds a call; the reply is ``timeout`` where one overruns."""
    looked = _line_thresholds(spark, folder, timeout=5.0, on_timeout="fallback")
    late = F.col("lookup_status") == F.lit("timeout")
    return looked.select("line_no", "hostname", F.when(late, F.lit("timeout")).otherwise(F.col("threshold").cast("string")).alias("reply"))


def lookup_with_resource(spark: SparkSession, folder: str) -> DataFrame:
    """The same through one client a task, opened before its first record and closed
    after its last."""
    return _line_thresholds(spark, folder, timeout=None)


# ---------------------------------------------------------------- windows


def count_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per key, each sample's window of the newest three values."""
    w = A.windowed_samples(_messages(spark, folder), None)
    return w.select(
        "msg_partition",
        "msg_offset",
        "oracle_sid",
        "hostname",
        F.transform(F.col("win"), lambda x: x["v"]).alias("win"),
        F.size(F.col("win")).cast("int").alias("n"),
    )


def window_breach_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per sample, how many window values reach the newest sample's limit."""
    w = AL.window_breaches(A.windowed_samples(_messages(spark, folder), _thresholds(spark, folder)))
    return w.select("msg_partition", "msg_offset", F.col("n").cast("int"), "lim", F.col("breaches").cast("int"))


def alert_tuples(spark: SparkSession, folder: str) -> DataFrame:
    """The alert records before rendering."""
    return AL.alert_tuples(A.alerting_samples(_messages(spark, folder), _thresholds(spark, folder)))


def value_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Per alert, last value minus sample value as text (never put in the alert)."""
    t = AL.alert_tuples(A.alerting_samples(_messages(spark, folder), _thresholds(spark, folder)))
    return t.select("msg_partition", "msg_offset", _value_delta(F.col("last_value"), F.col("sample_value")).alias("delta"))


def alert_json(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample rendered as the seven-key alert JSON."""
    s = distinct_samples(_messages(spark, folder))
    v = safe_int(F.col("metric_value")).cast("string")
    return s.select(
        "msg_partition",
        "msg_offset",
        _alert_json(F.col("oracle_sid"), F.col("hostname"), v, F.col("metric_tm")).alias("json"),
    )


# ---------------------------------------------------------------- alert jobs


def cpu_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alert job: one JSON alert per sample that closes three consecutive
    breaches of its host's threshold, per ``(oracle_sid, hostname)``, as written to
    an output table."""
    return materialize(A.cpu_alerts(_messages(spark, folder), _thresholds(spark, folder)), "alerts")


def cpu_alerts_asof(spark: SparkSession, folder: str) -> DataFrame:
    """The alert job with each sample judged by the threshold in force when it arrived."""
    return A.cpu_alerts(_messages(spark, folder), _thresholds(spark, folder), A.AlertSpec(thresholds="as_of"))


def cpu_alerts_drop_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """The alert job with unreadable messages removed before keying and written
    to a quarantine table."""
    malformed_messages(spark, folder)
    return A.cpu_alerts(_messages(spark, folder), _thresholds(spark, folder), A.AlertSpec(drop_malformed=True))


def cpu_alerts_by_type(spark: SparkSession, folder: str, metric_type: str = "cpu_usage") -> DataFrame:
    """The alert job over one metric type; other types occupy no window position."""
    return A.cpu_alerts(_messages(spark, folder), _thresholds(spark, folder), A.AlertSpec(metric_type=metric_type))


def cpu_alerts_custom_window(spark: SparkSession, folder: str, size: int = 5, slide: int = 2) -> DataFrame:
    """The alert job with a window of ``size`` samples evaluated every ``slide`` samples."""
    return A.cpu_alerts(_messages(spark, folder), _thresholds(spark, folder), A.AlertSpec(size=size, slide=slide))


def cpu_alerts_daily_increment(spark: SparkSession, folder: str, day: str = "2026-03-05") -> DataFrame:
    """Alerts raised by samples arriving on ``day``; windows reach into earlier days.

    The day's alerts and the carry for the next day are written to their date
    partitions, and the alerts read back from there."""
    alerts, carry = A.first_increment(_messages(spark, folder), _thresholds(spark, folder), day)
    root = scratch_path(spark, "daily-alerts")
    A.write_day(alerts, carry, root, day)
    return spark.read.parquet(f"{root}/alerts/day={day}")


def cpu_alerts_live_clock(spark: SparkSession, folder: str) -> DataFrame:
    """The alert job with the night rule read from the wall clock at evaluation."""
    return A.cpu_alerts(_messages(spark, folder), _thresholds(spark, folder), A.AlertSpec(clock="wall"))


# ---------------------------------------------------------------- tables


def sort_values(spark: SparkSession, folder: str) -> DataFrame:
    """``events.value`` sorted ascending (NaN above numbers, nulls last), numbered."""
    values = read_table(spark, folder, "events").select(F.col("value").cast("double").alias("value"))
    return with_global_position(values, [F.col("value").asc_nulls_last()]).select("pos", "value")


def count_suffix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all agent lines plus two appended words, counted if they end in ``e``."""
    return W.count_suffix(read_table(spark, folder, "agent_lines"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Length of every word of the agent lines that is longer than three."""
    return W.token_lengths(read_table(spark, folder, "agent_lines"))


def person_lookup(spark: SparkSession, folder: str, name: str = "zhe") -> DataFrame:
    """Every database-metrics record with the looked-up person name (batch form)."""
    records = distinct_offsets(topic_records(_messages(spark, folder), DB_TOPIC)).select("msg_partition", "msg_offset")
    return constant_lookup(records, read_table(spark, folder, "person"), "name", name)


# ---------------------------------------------------------------- hooks and sinks


def map_records(spark: SparkSession, folder: str) -> DataFrame:
    """A one-to-one user function over every sample: hostnames folded to
    lower case without surrounding spaces, the form an inventory matches on."""
    from hostalerts.operators.hooks import map_records as _map

    samples = distinct_samples(_messages(spark, folder))
    cols = samples.columns

    def normalise(*c):
        named = dict(zip(cols, c))
        return [named["msg_partition"], named["msg_offset"], F.lower(F.trim(named["hostname"])).alias("hostname")]

    return _map(samples, normalise)


def rising_windows(key: dict, window: list[dict]) -> list[dict]:
    """A user window function: one row when a full window strictly rises."""
    values = [w["v"] for w in window]
    if len(values) >= 3 and all(a < b for a, b in zip(values, values[1:])):
        return [{"first": values[0], "last": values[-1], "rise": values[-1] - values[0]}]
    return []


def window_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Each key's count windows through a user function (rising runs of three)."""
    from pyspark.sql import types as T

    from hostalerts.operators.hooks import window_apply as _apply

    schema = T.StructType(
        [T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType()), T.StructField("rise", T.IntegerType())]
    )
    w = A.windowed_samples(_messages(spark, folder), None)
    return _apply(w, rising_windows, schema, keys=("oracle_sid", "hostname"), carry=("msg_partition", "msg_offset"))


def alert_console(spark: SparkSession, folder: str, prefix: str = "cpu alert") -> DataFrame:
    """Print every alert behind ``prefix``; returns the printed lines."""
    from hostalerts.streaming.jobs import console_lines

    lines = console_lines(cpu_alerts(spark, folder), "alert", prefix)
    lines.write.format("console").option("truncate", "false").option("numRows", str(2**31 - 1)).mode("append").save()
    return lines


# ---------------------------------------------------------------- reports


def host_alert_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per host and arrival day: samples, samples at or above their own limit,
    alerts raised, and the largest value, for tuning thresholds.

    Partial aggregates over the windowed samples: each task sends one row per
    (host, day) it saw, whatever the key skew.
    """
    w = A.windowed_samples(_messages(spark, folder), _thresholds(spark, folder))
    values = F.col("win")
    alert = (F.size(values) == F.lit(3)) & F.forall(values, lambda x: x["v"] >= F.col("lim"))
    return (
        w.groupBy("hostname", F.to_date("ingest_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_if(F.col("v") >= F.col("lim")).alias("breaches"),
            F.count_if(alert).alias("alerts"),
            F.max("v").alias("max_value"),
        )
        .select(
            "hostname",
            "day",
            "samples",
            "breaches",
            "alerts",
            F.col("max_value").cast("int").alias("max_value"),
        )
    )


def threshold_suggestions(
    spark: SparkSession, folder: str, quantile: float = 0.95, accuracy: int = 10_000
) -> DataFrame:
    """Per host: readable samples, the current threshold, the value that
    ``quantile`` of its readable samples do not exceed, and a suggested
    threshold one above that value, so about ``1 - quantile`` of samples breach.

    Readable samples are well-formed messages whose value is a plain integer
    (the stand-in value for unreadable ones would distort the percentile).
    The percentile is an approximate quantile sketch merged across tasks:
    its rank error is at most ``1 / accuracy`` of the host's samples, and a
    hot host costs no more than any other.
    """
    samples = distinct_samples(_messages(spark, folder))
    value = plain_int(F.col("metric_value"))
    per_host = (
        samples.where(~F.col("malformed") & value.isNotNull() & F.col("hostname").isNotNull())
        .groupBy("hostname")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.percentile_approx(value, quantile, accuracy).alias("value_at_quantile"),
        )
    )
    current = attach_threshold(per_host, _thresholds(spark, folder), out="current_threshold")
    return current.select(
        "hostname",
        "samples",
        F.col("current_threshold").cast("int"),
        F.col("value_at_quantile").cast("int"),
        (F.col("value_at_quantile") + F.lit(1)).cast("int").alias("suggested_threshold"),
    )


def alert_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per incident: a run of consecutive alerting samples of a key,
    with its first and last alerting record, alert count, peak value and span."""
    return A.alert_runs(_messages(spark, folder), _thresholds(spark, folder))


def silent_hosts(spark: SparkSession, folder: str, gap_seconds: int = 6 * 3600) -> DataFrame:
    """Each stretch of more than ``gap_seconds`` in which a host sent no
    readable sample: a dead agent raises no alert, so silence is reported."""
    return A.silent_hosts(_messages(spark, folder), gap_seconds)


def threshold_edit_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per threshold edit: the host's alerts in the day before and the day
    after it, to show whether edits quiet or flood the alert stream."""
    return A.threshold_edit_effect(_messages(spark, folder), _thresholds(spark, folder))


def usage_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly usage table per host and metric, as written to its output table."""
    table = scratch_path(spark, "usage-hourly")
    usage.refresh_usage(_messages(spark, folder), table)
    return spark.read.parquet(table).drop("hour_part")


def usage_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Readings far above or below the 20 before them in their own series."""
    return usage.usage_anomalies(_messages(spark, folder))


def threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts each host would have raised under every threshold from 50 to 100."""
    return usage.threshold_backtest(_messages(spark, folder))


def threshold_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting hosts reconciled with the threshold table."""
    return usage.threshold_coverage(_messages(spark, folder), _thresholds(spark, folder))


def db_stats_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """The newest value of each database statistic, one row per database and hour."""
    return databases.db_stats_hourly(_messages(spark, folder))


def alert_context(spark: SparkSession, folder: str) -> DataFrame:
    """Each alert with the newest agent line that names its host."""
    return context.alert_context(_messages(spark, folder), _thresholds(spark, folder), read_table(spark, folder, "agent_lines"))
