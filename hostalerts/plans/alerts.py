"""The alert pipeline over stored messages.

    messages --(topic filter, 4 columns)--> records
             --(validate + parse, fallback)--> samples
             --(broadcast join on hostname)--> threshold
             --(safe int, night rule)--> v, lim
             --(one shuffle on key, sort by arrival)--> count windows
             --(all v >= newest lim)--> alerts --> JSON

Only the window shuffles the samples.  Repeated captures of an offset are
dropped inside the window sort.  A sample of the raw records, parsed after
sampling, finds keys that dominate the data (split into ordered segments and
repaired, see ``operators.count_window``) and offsets copied so often that
repeats must be dropped before the window shuffle.  Small inputs are spread
over every core before parsing.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostalerts.constants import (
    ARRIVAL_ORDER,
    HOST_TOPIC,
    OFFSET_KEY,
    SAMPLE_KEY,
    WINDOW_SIZE,
    WINDOW_SLIDE,
)
from hostalerts.functions.values import effective_limit, safe_int
from hostalerts.operators.alerts import alert_tuples, full_breach_windows, render_alerts
from hostalerts.operators.count_window import SkewSplit, count_windows, last_items, segment_bounds
from hostalerts.operators.lookup import (
    MAX_BROADCAST_ROWS,
    as_of_needs_ordered_pass,
    attach_threshold,
    attach_threshold_as_of,
)
from hostalerts.operators.parse import parse_samples
from hostalerts.session import materialize
from hostalerts.sources.messages import distinct_offsets, spread_small_input, topic_records


@dataclass(frozen=True)
class AlertSpec:
    """What an alert job computes.

    ``thresholds``: ``"latest"`` uses each host's newest threshold row;
    ``"as_of"`` the row in force when the sample arrived.
    ``drop_malformed``: remove unreadable messages before keying instead of
    feeding the fallback sample into the windows.
    ``metric_type``: keep only samples of this type before keying.
    ``skew``: hot-key splitting; None turns it off.
    ``clock``: the night rule's clock, ``"arrival"`` (the sample's
    ``ingest_ts``) or ``"wall"`` (the local wall clock when evaluated).
    ``since`` / ``until``: arrival-time bounds, pushed into the scan.  Put
    time bounds here rather than filtering the messages first: the hot-key
    sample of a many-file input re-reads a subset of its files and applies
    only these bounds (an earlier filter would just make it over-estimate).
    """

    size: int = WINDOW_SIZE
    slide: int = WINDOW_SLIDE
    thresholds: str = "latest"
    drop_malformed: bool = False
    metric_type: str | None = None
    topic: str = HOST_TOPIC
    skew: SkewSplit | None = field(default_factory=SkewSplit)
    max_broadcast_rows: int = MAX_BROADCAST_ROWS
    since: datetime | None = None
    until: datetime | None = None
    clock: str = "arrival"


def wall_clock(value: datetime):
    """A zone-free timestamp literal: the same wall-clock time whatever the
    session or process time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def _samples(records: DataFrame, spec: AlertSpec) -> DataFrame:
    samples = parse_samples(records)
    if spec.drop_malformed:
        samples = samples.where(~F.col("malformed"))
    if spec.metric_type is not None:
        samples = samples.where(F.col("metric_type") == F.lit(spec.metric_type))
    return samples


def _records(messages: DataFrame, spec: AlertSpec) -> DataFrame:
    records = topic_records(messages, spec.topic)
    # Both bounds reach the scan: row groups outside them are skipped.
    if spec.since is not None:
        records = records.where(F.col("ingest_ts") >= wall_clock(spec.since))
    if spec.until is not None:
        records = records.where(F.col("ingest_ts") < wall_clock(spec.until))
    return records


def host_bounds(
    messages: DataFrame, thresholds: DataFrame | None, spec: AlertSpec, keys: tuple[str, ...] = ("hostname",)
) -> DataFrame | None:
    """Cut points of ``keys`` that dominate the samples (or the threshold
    history, when given), keyed ``_b_<key>`` on the clock ``_t``; None
    when none can be hot."""
    if spec.skew is None:
        return None
    rows = messages.count() + (thresholds.count() if thresholds is not None else 0)
    if rows <= spec.skew.max_group_rows:
        return None
    sampled, fraction = _sampled_records(messages, spec)
    keyed = _samples(sampled, spec).select(*keys, F.col("ingest_ts").alias("_t"))
    if thresholds is not None:
        from_edits = thresholds.sample(fraction, spec.skew.seed).select("hostname", F.col("updated_at").alias("_t"))
        keyed = keyed.unionByName(from_edits)
    keyed = materialize(keyed, "host-sample")
    return segment_bounds(keyed, keys, "_t", replace(spec.skew, sample_fraction=fraction))


def silent_hosts(messages: DataFrame, gap_seconds: int = 6 * 3600, spec: AlertSpec = AlertSpec()) -> DataFrame:
    """Each silence of a host: two consecutive readable samples of the host,
    in arrival order, more than ``gap_seconds`` apart.

    Columns ``hostname, last_seen, resumed, silent_seconds``.  Unreadable
    messages and samples without a hostname are left out; a host still
    silent at the end of the data is not reported, since it may yet resume.
    Each sample's predecessor comes from a two-sample count window per host,
    so a host holding most of the data is split like any hot key.
    """
    samples = _samples(spread_small_input(_records(messages, spec)), spec)
    readable = samples.where(~F.col("malformed") & F.col("hostname").isNotNull())
    windowed = count_windows(
        readable.select("hostname", *ARRIVAL_ORDER),
        keys=("hostname",),
        order=ARRIVAL_ORDER,
        values=("ingest_ts",),
        size=2,
        dedupe_on=OFFSET_KEY,
        bounds=host_bounds(messages, None, spec),
        clock="ingest_ts",
    )
    previous = F.col("win")[0]["ingest_ts"]
    # Subtracted as wall-clock times, which no session zone's clock change moves.
    gap = F.col("ingest_ts") - previous
    seconds = sum(F.extract(F.lit(unit), gap) * n for unit, n in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))
    return (
        windowed.where(F.size("win") == F.lit(2))
        .select(
            "hostname",
            previous.alias("last_seen"),
            F.col("ingest_ts").alias("resumed"),
            seconds.cast("double").alias("silent_seconds"),
        )
        .where(F.col("silent_seconds") > F.lit(float(gap_seconds)))
    )


def with_thresholds(
    samples: DataFrame, thresholds: DataFrame, spec: AlertSpec, messages: DataFrame | None = None
) -> DataFrame:
    if spec.thresholds == "as_of":
        ordered = as_of_needs_ordered_pass(thresholds, spec.max_broadcast_rows)
        bounds = host_bounds(messages, thresholds, spec) if ordered and messages is not None else None
        return attach_threshold_as_of(samples, thresholds, bounds=bounds, ordered=ordered)
    if spec.thresholds == "latest":
        return attach_threshold(samples, thresholds, max_broadcast_rows=spec.max_broadcast_rows)
    raise ValueError(f"unknown threshold mode {spec.thresholds!r}")


def _clock(spec: AlertSpec):
    if spec.clock == "arrival":
        return F.col("ingest_ts")
    if spec.clock == "wall":
        return F.localtimestamp()
    raise ValueError(f"unknown clock {spec.clock!r}")


@dataclass(frozen=True)
class SkewPlan:
    """How the window step guards against dominant groups.

    ``bounds``: cut points of hot keys (None when no key is hot).
    ``dedupe_first``: some offset is repeated so often that its copies alone
    would overload the task that sorts them; repeats are then dropped before
    the window shuffle, by an aggregate whose map-side step collapses copies
    where they are read.
    """

    bounds: DataFrame | None = None
    dedupe_first: bool = False


# Inputs of at least this many files are sampled a whole file at a time.
MIN_FILES_FOR_FILE_SAMPLING = 64
# Share of files read when sampling by file.
FILE_FRACTION = 0.05


def _sampled_records(messages: DataFrame, spec: AlertSpec) -> tuple[DataFrame, float]:
    """A sample of ``messages`` records and the share of rows it represents.

    An input of many files is sampled by file first (a fixed subset chosen by
    a hash of the path), so only that share of the data is read; rows are then
    sampled within those files.  Other inputs are sampled by row.
    """
    split = spec.skew
    files = messages.inputFiles()
    if len(files) >= MIN_FILES_FOR_FILE_SAMPLING:
        cut = int(FILE_FRACTION * 2**32)
        chosen = [f for f in files if zlib.crc32(f.encode("utf-8")) < cut]
        if chosen:
            share = len(chosen) / len(files)
            within = min(1.0, split.sample_fraction / share)
            reader = messages.sparkSession.read.schema(messages.schema)
            if partitioned := re.match(r"(.*?)/[^/=]+=[^/]*/", chosen[0]):
                # Columns kept in folder names are read relative to the table's folder.
                reader = reader.option("basePath", partitioned[1])
            subset = reader.parquet(*chosen)
            return _records(subset, spec).sample(within, split.seed), share * within
    return _records(messages, spec).sample(split.sample_fraction, split.seed), split.sample_fraction


def skew_plan(messages: DataFrame, spec: AlertSpec) -> SkewPlan:
    """Find hot keys and hot groups of copies from a sample of raw records.

    The sample is taken before parsing, so only the sampled bodies are parsed.
    No key and no group of copies can hold more rows than the whole table, so
    when the table's row count (from file metadata, no scan) is under the
    limit the pass is skipped.
    """
    if spec.skew is None or messages.count() <= spec.skew.max_group_rows:
        return SkewPlan()
    split = spec.skew
    sampled, fraction = _sampled_records(messages, spec)
    # The sample is read three times (copies, key sizes, cut points): write it
    # once; it holds keys, offsets and times for a small share of the rows.
    keyed = materialize(
        _samples(sampled, spec).select(*SAMPLE_KEY, *OFFSET_KEY, "ingest_ts"), "key-sample"
    )
    copies = keyed.groupBy(*OFFSET_KEY).count().agg(F.max("count").alias("top")).first()["top"] or 0
    dedupe_first = copies / fraction > split.max_group_rows
    bounds = segment_bounds(
        keyed.select(*SAMPLE_KEY, "ingest_ts"), SAMPLE_KEY, "ingest_ts", replace(split, sample_fraction=fraction)
    )
    return SkewPlan(bounds=bounds, dedupe_first=dedupe_first)


def hot_key_bounds(messages: DataFrame, spec: AlertSpec) -> DataFrame | None:
    """Cut points for dominant keys (see :func:`skew_plan`)."""
    return skew_plan(messages, spec).bounds


def prepared_samples(messages: DataFrame, thresholds: DataFrame | None, spec: AlertSpec = AlertSpec()) -> DataFrame:
    """Parsed samples (repeats not yet dropped) with ``v`` and, given
    thresholds, ``threshold`` and ``lim``."""
    samples = _samples(spread_small_input(_records(messages, spec)), spec)
    if thresholds is not None:
        samples = with_thresholds(samples, thresholds, spec, messages)
        samples = samples.withColumn("lim", effective_limit(F.col("threshold"), _clock(spec)))
    return samples.withColumn("v", safe_int(F.col("metric_value")))


def windowed_samples(
    messages: DataFrame,
    thresholds: DataFrame | None,
    spec: AlertSpec = AlertSpec(),
    with_position: bool | None = None,
    extra_rows: DataFrame | None = None,
    plan: SkewPlan | None = None,
) -> DataFrame:
    """Every sample (each offset once) with ``v``, ``threshold``, ``lim`` and
    its count window ``win`` of ``struct<v>``.  Without ``thresholds`` the
    threshold and limit columns are left out.  ``extra_rows`` (same columns)
    join the samples before windows are formed."""
    if plan is None:
        plan = skew_plan(messages, spec)
    samples = prepared_samples(messages, thresholds, spec)
    if plan.dedupe_first:
        samples = distinct_offsets(samples)
    if extra_rows is not None:
        samples = samples.unionByName(extra_rows, allowMissingColumns=True)
    if with_position is None:
        with_position = spec.slide > 1
    return count_windows(
        samples,
        keys=SAMPLE_KEY,
        order=ARRIVAL_ORDER,
        values=("v",),
        size=spec.size,
        dedupe_on=OFFSET_KEY,
        bounds=plan.bounds,
        clock="ingest_ts",
        with_position=with_position,
    )


def alerting_samples(messages: DataFrame, thresholds: DataFrame, spec: AlertSpec = AlertSpec()) -> DataFrame:
    """Samples whose full window breaches throughout."""
    windowed = windowed_samples(messages, thresholds, spec)
    return full_breach_windows(windowed, size=spec.size, slide=spec.slide)


def cpu_alerts(messages: DataFrame, thresholds: DataFrame, spec: AlertSpec = AlertSpec()) -> DataFrame:
    """``msg_partition, msg_offset, alert``: one row per alerting sample."""
    return render_alerts(alert_tuples(alerting_samples(messages, thresholds, spec)))


def day_bounds(day: date | str) -> tuple[datetime, datetime]:
    d = date.fromisoformat(day) if isinstance(day, str) else day
    start = datetime(d.year, d.month, d.day)
    return start, start + timedelta(days=1)


def alert_runs(messages: DataFrame, thresholds: DataFrame, spec: AlertSpec = AlertSpec()) -> DataFrame:
    """One row per incident: a run of consecutive alerting samples of a key.

    Samples are numbered per key (``pos``) and alerts ranked per key; within a
    run both rise together, so ``pos - rank`` names the run.  Both numberings
    use the hot-key split, and the runs are partial aggregates, so a key
    holding most of the data, or one endless incident, never lands on one task.
    """
    plan = skew_plan(messages, spec)
    windowed = windowed_samples(messages, thresholds, spec, with_position=True, plan=plan)
    return runs_of_alerts(windowed, spec, plan.bounds).select(
        *SAMPLE_KEY,
        F.col("first.msg_partition").alias("first_partition"),
        F.col("first.msg_offset").alias("first_offset"),
        F.col("last.msg_partition").alias("last_partition"),
        F.col("last.msg_offset").alias("last_offset"),
        "alerts",
        F.col("peak").alias("peak_value"),
        F.col("first.ingest_ts").alias("started_at"),
        F.col("last.ingest_ts").alias("ended_at"),
    )


def runs_of_alerts(windowed: DataFrame, spec: AlertSpec, bounds: DataFrame | None) -> DataFrame:
    """Per key of ``windowed`` samples (with ``lim`` and ``pos``), its runs of alerting samples:
    place and time of the ``first`` and ``last``, their positions, ``alerts`` and ``peak``."""
    alerting = full_breach_windows(windowed, size=spec.size, slide=spec.slide).withColumnRenamed("pos", "sample_pos")
    ranked = count_windows(
        alerting,
        keys=SAMPLE_KEY,
        order=("sample_pos",),
        values=("v",),
        size=1,
        bounds=bounds,
        clock="ingest_ts",
        with_position=True,
    )
    at, pos = F.struct("msg_partition", "msg_offset", "ingest_ts"), F.col("sample_pos")
    runs = ranked.groupBy(*SAMPLE_KEY, (pos - F.col("pos")).alias("_run")).agg(
        F.min_by(at, pos).alias("first"),
        F.max_by(at, pos).alias("last"),
        F.min(pos).alias("first_pos"),
        F.max(pos).alias("last_pos"),
        F.count(F.lit(1)).alias("alerts"),
        F.max("v").cast("int").alias("peak"),
    )
    return runs.drop("_run")


_PLACE = "struct<msg_partition: int, msg_offset: long, ingest_ts: timestamp_ntz>"
#: Runs of alerts that the next sample of their key may still extend.
OPEN_RUNS = f"oracle_sid string, hostname string, first {_PLACE}, last {_PLACE}, alerts long, peak int"


def continued_runs(runs: DataFrame, open_runs: DataFrame, samples: DataFrame) -> DataFrame:
    """``runs`` of new ``samples`` (:func:`runs_of_alerts`) and the ``open_runs`` of earlier
    ones, joined where a key's first new sample goes on with its open run.  ``is_open`` marks
    the runs that the key's next sample may still extend."""
    ends = samples.groupBy(*[F.col(k).alias(f"_{k}") for k in SAMPLE_KEY]).agg(
        F.min("pos").alias("_oldest"), F.max("pos").alias("_newest")
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in SAMPLE_KEY]
    earlier = open_runs.withColumn("first_pos", F.lit(0).cast("long")).withColumn("last_pos", F.lit(0).cast("long"))
    found = runs.unionByName(earlier).join(ends, same[0] & same[1], "left")
    begins = F.when(F.col("first_pos") == F.col("_oldest"), F.lit(0)).otherwise(F.col("first_pos"))
    merged = found.groupBy(*SAMPLE_KEY, begins.alias("_begins")).agg(
        F.min_by("first", "first_pos").alias("first"),
        F.max_by("last", "last_pos").alias("last"),
        F.sum("alerts").alias("alerts"),
        F.max("peak").alias("peak"),
        # A key without new samples has no newest position: its run stays open.
        F.coalesce(F.max("last_pos") == F.max("_newest"), F.lit(True)).alias("is_open"),
    )
    return merged.drop("_begins")


def threshold_edit_effect(
    messages: DataFrame, thresholds: DataFrame, spec: AlertSpec = AlertSpec(), span_seconds: int = 86_400
) -> DataFrame:
    """Per threshold edit: the host's alerts in the ``span_seconds`` before the
    edit and in the ``span_seconds`` from it on.

    Alerts and three query points per edit (one span before, the edit time,
    one span after) are merged per host in time order; the running count of
    alerts at a query point is the number of alerts before it, so the two
    counts are differences of running counts.  Hot hosts are split into time
    segments, each starting from the total of the segments before it.
    """
    alerting = alerting_samples(messages, thresholds, spec)
    alerts = alerting.select(
        "hostname", F.col("ingest_ts").alias("_t"), F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_edit"),
        F.lit(None).cast("int").alias("_q"),
    ).where(F.col("hostname").isNotNull())
    edits = thresholds.where(F.col("hostname").isNotNull())
    span = F.expr(f"INTERVAL {int(span_seconds)} SECONDS")
    queries = edits.select(
        "hostname",
        F.col("threshold_id").alias("_edit"),
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("q"), (F.col("updated_at") - span).alias("t")),
                F.struct(F.lit(1).alias("q"), F.col("updated_at").alias("t")),
                F.struct(F.lit(2).alias("q"), (F.col("updated_at") + span).alias("t")),
            )
        ).alias("_p"),
    ).select("hostname", F.col("_p.t").alias("_t"), F.lit(0).alias("_kind"), "_edit", F.col("_p.q").alias("_q"))
    merged = alerts.unionByName(queries)
    bounds = host_bounds(messages, thresholds, spec)
    if bounds is not None:
        merged = materialize(merged, "alerts-and-edits")  # read for counts and for totals
        merged = merged.join(F.broadcast(bounds), F.col("hostname").eqNullSafe(F.col("_b_hostname")), "left")
        seg = F.coalesce(F.size(F.filter(F.col("_bounds"), lambda b: b <= F.col("_t"))), F.lit(0))
        merged = merged.withColumn("_seg", seg).drop("_bounds", "_b_hostname")
    else:
        merged = merged.withColumn("_seg", F.lit(0))
    # Query points sort before alerts at the same instant: "before" excludes it.
    w = Window.partitionBy("hostname", "_seg").orderBy("_t", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    merged = merged.withColumn("_run", F.sum("_kind").over(w))
    points = merged.where(F.col("_kind") == F.lit(0))
    if bounds is not None:
        totals = merged.groupBy("hostname", "_seg").agg(F.sum("_kind").alias("_n"))
        earlier = Window.partitionBy("hostname").orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(
            F.col("hostname").alias("_o_host"), F.col("_seg").alias("_o_seg"),
            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_o_before"),
        ).where(F.col("_o_seg") > 0)  # hot hosts only: no more rows than there are cuts
        points = points.join(
            F.broadcast(offsets), (F.col("hostname") == F.col("_o_host")) & (F.col("_seg") == F.col("_o_seg")), "left"
        ).withColumn("_run", F.col("_run") + F.coalesce(F.col("_o_before"), F.lit(0)))
    counts = points.groupBy("hostname", "_edit").agg(
        F.max(F.when(F.col("_q") == 0, F.col("_run"))).alias("_c0"),
        F.max(F.when(F.col("_q") == 1, F.col("_run"))).alias("_c1"),
        F.max(F.when(F.col("_q") == 2, F.col("_run"))).alias("_c2"),
    )
    return edits.select("threshold_id", "hostname", "updated_at", "threshold").join(
        counts.select(
            F.col("_edit").alias("threshold_id"),
            (F.col("_c1") - F.col("_c0")).cast("long").alias("alerts_before"),
            (F.col("_c2") - F.col("_c1")).cast("long").alias("alerts_after"),
        ),
        "threshold_id",
    )


def key_carry(windowed: DataFrame, size: int = WINDOW_SIZE, *more: Column) -> DataFrame:
    """Per key, the values of its last ``size - 1`` samples, oldest first (all it has,
    if fewer): what a later run needs to continue the key's windows.  ``more`` are
    further aggregates of the key's samples.

    The last row of a key holds the newest window, so this is one partial
    aggregate per key (``max_by`` on arrival order), never a window over the
    key's history.
    """
    newest = F.max_by(F.col("win"), F.struct(*[F.col(c) for c in ARRIVAL_ORDER]))
    return windowed.groupBy(*SAMPLE_KEY).agg(last_items(newest, size - 1).alias("tail"), *more)


def _carried_rows(carry: DataFrame, before: datetime) -> DataFrame:
    # Carried samples sort before every sample of the day: they take a time
    # before the day and negative offsets in their original order.
    exploded = carry.select(*SAMPLE_KEY, F.posexplode("tail").alias("_i", "_c"))
    return exploded.select(
        *SAMPLE_KEY,
        F.lit(-1).cast("int").alias("msg_partition"),
        (F.col("_i") - F.lit(1_000_000)).cast("long").alias("msg_offset"),
        (wall_clock(before) - F.expr("INTERVAL 1 SECOND")).alias("ingest_ts"),
        F.col("_c.v").alias("v"),
        F.lit(True).alias("_carried"),
    )


#: Per key, its newest values, and the samples seen before them (jobs with a slide only).
WINDOW_TAILS = "oracle_sid string, hostname string, tail array<struct<v: int>>, skipped long"


def continued_windows(
    messages: DataFrame,
    tails: DataFrame,
    spec: AlertSpec = AlertSpec(),
    with_position: bool | None = None,
    plan: SkewPlan | None = None,
) -> DataFrame:
    """The samples of ``messages`` with windows that go on from ``tails``, whatever times
    the samples carry.  Rows that stand for the tails are marked ``carried``."""
    carried = _carried_rows(tails, datetime(1, 1, 2))
    windowed = windowed_samples(messages, None, spec, with_position, extra_rows=carried, plan=plan)
    windowed = windowed.withColumn("carried", F.coalesce("_carried", F.lit(False))).drop("_carried")
    if spec.slide > 1:
        before = tails.select(*[F.col(k).alias(f"_{k}") for k in SAMPLE_KEY], "skipped")
        same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in SAMPLE_KEY]
        windowed = windowed.join(before, same[0] & same[1], "left").drop(*before.columns[:-1])
        windowed = windowed.withColumn("pos", F.col("pos") + F.coalesce("skipped", F.lit(0))).drop("skipped")
    return windowed


def window_tails(windowed: DataFrame, spec: AlertSpec = AlertSpec()) -> DataFrame:
    """What :func:`continued_windows` needs to go on from ``windowed``."""
    if spec.slide == 1:
        return key_carry(windowed, spec.size).withColumn("skipped", F.lit(0).cast("long"))
    return key_carry(windowed, spec.size, F.max("pos").alias("seen")).select(
        *SAMPLE_KEY, "tail", (F.col("seen") - F.size("tail")).alias("skipped")
    )


def daily_increment(
    messages: DataFrame,
    thresholds: DataFrame,
    day: date | str,
    carry: DataFrame | None,
    spec: AlertSpec = AlertSpec(),
) -> tuple[DataFrame, DataFrame]:
    """One day's alert run: ``(alerts, carry_out)``.

    Reads only the day's messages (both time bounds reach the scan) plus
    ``carry``, the previous run's per-key tails (see :func:`key_carry`).
    ``carry_out`` continues the windows into the next day.  Days run in order
    give exactly the full job's alerts, each in the day its newest sample
    arrived.
    """
    if spec.slide != 1:
        raise ValueError("the carry holds values, not positions, so daily runs need a slide of 1")
    start, end = day_bounds(day)
    day_spec = replace(spec, since=start, until=end)
    extra = _carried_rows(carry, start) if carry is not None else None
    windowed = windowed_samples(messages, thresholds, day_spec, extra_rows=extra)
    fresh = windowed.where(F.col("_carried").isNull()) if extra is not None else windowed
    alerts = render_alerts(
        alert_tuples(full_breach_windows(fresh, size=spec.size)).withColumn("day", F.lit(start.date())),
        extra=("day",),
    )
    return alerts, key_carry(windowed, spec.size)


def daily_alerts(
    messages: DataFrame,
    thresholds: DataFrame,
    day: date | str,
    spec: AlertSpec = AlertSpec(),
) -> DataFrame:
    """Alerts of one arrival day, with the carry built from all earlier days.

    This is the first run of a daily chain: later runs take the carry the
    previous run wrote (:func:`daily_increment`).  Adds column ``day``.
    """
    return first_increment(messages, thresholds, day, spec)[0]


def first_increment(
    messages: DataFrame, thresholds: DataFrame, day: date | str, spec: AlertSpec = AlertSpec()
) -> tuple[DataFrame, DataFrame]:
    """:func:`daily_increment` with the carry built from all earlier days."""
    start, _ = day_bounds(day)
    history = windowed_samples(messages, thresholds, replace(spec, until=start))
    return daily_increment(messages, thresholds, day, key_carry(history, spec.size), spec)


def write_day(alerts: DataFrame, carry: DataFrame, root: str, day: date | str) -> None:
    """Write a day's alerts under ``root/alerts/day=<day>`` and its carry under
    ``root/carry/day=<day>``, replacing only that day's partition on re-run."""
    start, _ = day_bounds(day)
    tag = start.date().isoformat()
    alerts.drop("day").write.mode("overwrite").parquet(f"{root}/alerts/day={tag}")
    carry.write.mode("overwrite").parquet(f"{root}/carry/day={tag}")
