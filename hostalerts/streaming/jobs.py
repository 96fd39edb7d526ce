"""The jobs on a live message stream.

``topic_stream`` takes one topic's records from a stream of message rows (the
capture's columns, from files or Kafka).  Each ``*_batch`` function gives what a job
does with a micro-batch of them and with what earlier ones left (``handover.Past``).
``run_to_folder`` runs a stream into an append-only Parquet folder with a checkpoint,
so a stopped query resumes where it stopped with no lost or repeated rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hostalerts.constants import ARRIVAL_ORDER, HOST_TOPIC, OFFSET_KEY, SAMPLE_KEY
from hostalerts.functions.values import effective_limit, safe_int
from hostalerts.operators.alerts import alert_tuples, full_breach_windows, render_alerts
from hostalerts.operators.lookup import (
    MAX_BROADCAST_ROWS,
    attach_threshold,
    attach_threshold_as_of,
    constant_lookup,
    last_match,
)
from hostalerts.operators.parse import parse_samples
from hostalerts.plans.alerts import (
    OPEN_RUNS,
    WINDOW_TAILS,
    AlertSpec,
    continued_runs,
    continued_windows,
    runs_of_alerts,
    skew_plan,
    window_tails,
)
from hostalerts.plans.lines import line_thresholds, threshold_store
from hostalerts.session import materialize
from hostalerts.sources.messages import RECORD_COLUMNS, distinct_offsets, topic_records
from hostalerts.streaming.alert_run_state import breach_runs_stream
from hostalerts.streaming.handover import Past

#: What a job does with a micro-batch and what earlier ones left.
BatchStep = Callable[[DataFrame, Past], DataFrame]


def _clock(spec: AlertSpec):
    if spec.clock == "wall":
        return F.localtimestamp()
    return F.col("ingest_ts")


def static_thresholds(thresholds: DataFrame) -> DataFrame:
    """The threshold table collapsed once for a stream that treats it as
    static: written to the shared scratch folder, so each micro-batch reads a
    small file instead of aggregating the table again."""
    return materialize(last_match(thresholds), "stream-thresholds")


def _attach_static(samples: DataFrame, collapsed: DataFrame, spec: AlertSpec | None = None) -> DataFrame:
    limit = spec.max_broadcast_rows if spec is not None else MAX_BROADCAST_ROWS
    return attach_threshold(samples, collapsed, collapsed=True, bound_rows=collapsed.count(), max_broadcast_rows=limit)


def topic_stream(messages: DataFrame, topic: str = HOST_TOPIC) -> DataFrame:
    """One topic's records as they arrive, repeats included."""
    return topic_records(messages, topic, ("topic", *RECORD_COLUMNS))


def windows_batch(spec: AlertSpec = AlertSpec()) -> BatchStep:
    """Per micro-batch of :func:`topic_stream`, its new samples with ``v`` and their count
    windows, which reach back into earlier micro-batches.

    The windows are those of the stored-table job, so a hot key is split and no row passes
    through Python.  Each key's newest values are left to the next micro-batch."""

    def windows(batch: DataFrame, past: Past) -> DataFrame:
        tails = past.taken("window-tails", WINDOW_TAILS)
        windowed = continued_windows(past.unseen(batch), tails, spec)
        past.leave("window-tails", window_tails(past.held(windowed), spec))
        return windowed.where("NOT carried").drop("carried")

    return windows


def _alerts(windowed: DataFrame, spec: AlertSpec) -> DataFrame:
    limited = windowed.withColumn("lim", effective_limit(F.col("threshold"), _clock(spec)))
    return render_alerts(alert_tuples(full_breach_windows(limited, size=spec.size, slide=spec.slide)))


def alerts_batch(thresholds: DataFrame, spec: AlertSpec = AlertSpec()) -> BatchStep:
    """Per micro-batch of :func:`topic_stream`, its alerts: ``msg_partition, msg_offset,
    alert``.  The threshold table is static for the run; for one being edited, see
    :func:`refreshing_alerts_batch`."""
    known, windows = static_thresholds(thresholds), windows_batch(spec)
    return lambda batch, past: _alerts(_attach_static(windows(batch, past), known, spec), spec)


def alert_runs_batch(thresholds: DataFrame, spec: AlertSpec = AlertSpec()) -> BatchStep:
    """Per micro-batch of :func:`topic_stream`, the incidents that ended in it: runs of
    consecutive alerting samples of a key whose next sample does not alert.

    Windows and runs are those of the stored-table job, so the cost follows the samples,
    however many keys they have, and a hot key is split.  Runs that may still grow are left
    to the next micro-batch.  Every sample closes a window, whatever the slide."""
    known, spec = static_thresholds(thresholds), replace(spec, slide=1)

    def ended_runs(batch: DataFrame, past: Past) -> DataFrame:
        records = past.unseen(batch)
        plan = skew_plan(records, spec)
        windowed = continued_windows(records, past.taken("window-tails", WINDOW_TAILS), spec, with_position=True, plan=plan)
        windowed = past.held(windowed.select(*SAMPLE_KEY, *ARRIVAL_ORDER, "v", "win", "pos", "carried"))
        past.leave("window-tails", window_tails(windowed, spec))
        samples = windowed.where("NOT carried")
        limited = _attach_static(samples.withColumn("threshold", F.lit(None)), known, spec)
        limited = limited.withColumn("lim", effective_limit(F.col("threshold"), _clock(spec)))
        runs = runs_of_alerts(limited, spec, plan.bounds)
        runs = past.held(continued_runs(runs, past.taken("open-runs", OPEN_RUNS), samples))
        past.leave("open-runs", runs.where("is_open").drop("is_open"))
        ends = [
            F.col(f"{end}.{column}").alias(f"{end}_{name}")
            for names in ({"partition": "msg_partition", "offset": "msg_offset"}, {"ts": "ingest_ts"})
            for end in ("first", "last")
            for name, column in names.items()
        ]
        return runs.where("NOT is_open").select(*SAMPLE_KEY, *ends, "alerts", "peak")

    return ended_runs


def alert_runs_stream(messages: DataFrame, thresholds: DataFrame, spec: AlertSpec = AlertSpec()) -> DataFrame:
    """The incidents of :func:`alert_runs_batch` as a stream for any sink.  Each key has
    its own state and a Python call per micro-batch, so it suits up to some thousand keys."""
    samples = parse_samples(topic_records(messages, spec.topic))
    if spec.drop_malformed:
        samples = samples.where(~F.col("malformed"))
    if spec.metric_type is not None:
        samples = samples.where(F.col("metric_type") == F.lit(spec.metric_type))
    samples = _attach_static(samples, static_thresholds(thresholds), spec)
    limit = effective_limit(F.col("threshold"), _clock(spec)).alias("lim")
    samples = samples.select(*SAMPLE_KEY, *ARRIVAL_ORDER, safe_int(F.col("metric_value")).alias("v"), limit)
    return breach_runs_stream(samples, SAMPLE_KEY, size=spec.size)


def enrich_batch(thresholds: DataFrame) -> BatchStep:
    """Per micro-batch of :func:`topic_stream`, its new samples, parsed, with their hosts'
    thresholds."""
    known = static_thresholds(thresholds)

    def enrich(batch: DataFrame, past: Past) -> DataFrame:
        samples = parse_samples(_new_records(batch, past))
        return _attach_static(samples, known).select(*samples.columns)

    return enrich


def _new_records(batch: DataFrame, past: Past) -> DataFrame:
    return distinct_offsets(past.unseen(batch).select(*RECORD_COLUMNS))


def person_lookup_batch(person: DataFrame, name: str = "zhe") -> BatchStep:
    """Per micro-batch of :func:`topic_stream`: every new record with ``name`` if ``person`` holds it, else
    ``default``.  ``person`` is re-read for each batch, so edits apply from the
    next batch on."""

    def lookup(batch: DataFrame, past: Past) -> DataFrame:
        return constant_lookup(past.unseen(batch).select(*OFFSET_KEY).distinct(), person, "name", name)

    return lookup


def line_threshold_batch(
    thresholds: DataFrame, capacity: int = 100, timeout: float = 8.0
) -> BatchStep:
    """Per micro-batch of agent lines: the host each line names and its threshold,
    asked for line by line, at most ``capacity`` calls at once in a task.  A call that
    takes more than ``timeout`` seconds fails the stream, which resumes at its batch."""
    known = static_thresholds(thresholds)
    store = threshold_store(known)

    def lookup(batch: DataFrame, past: Past) -> DataFrame:
        found = line_thresholds(batch, known, store, capacity=capacity, ordered=False, timeout=timeout)
        return found.select("line_no", "hostname", "threshold")

    return lookup


def run_to_folder(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    per_batch: BatchStep | None = None,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append ``stream`` to the Parquet folder ``sink``.

    Without ``per_batch`` this is the file sink, exactly once through its
    commit log.  With it (see :data:`BatchStep`), each micro-batch is transformed and written to its
    own ``batch=<id>`` folder with overwrite, so a replayed batch replaces its
    own output.  ``available_now`` drains what has arrived and stops.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    if per_batch is None:
        return writer.format("parquet").outputMode("append").option("path", sink).start()

    def write(made: DataFrame, batch_id: int) -> None:
        made.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return writer.foreachBatch(_batch_writer(per_batch, checkpoint, write)).start()


def _batch_writer(per_batch: BatchStep, checkpoint: str, write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        past = Past(batch.sparkSession, checkpoint, batch_id)
        try:
            # A step may read the batch more than once; the source is read once.
            write(per_batch(past.held(batch), past), batch_id)
        finally:
            past.release()

    return write_batch


def run_to_kafka(
    stream: DataFrame,
    bootstrap_servers: str,
    topic: str,
    checkpoint: str,
    per_batch: BatchStep,
    value: str = "alert",
    key: tuple[str, ...] = OFFSET_KEY,
) -> StreamingQuery:
    """Append what ``per_batch`` makes of each micro-batch to a Kafka topic: ``value``
    becomes the message body, the values of ``key``, joined by ``-``, its key.  Spark
    writes to Kafka at least once; consumers that need each alert once deduplicate on
    the key.  Needs the Kafka connector on the classpath."""

    def write(made: DataFrame, batch_id: int) -> None:
        named = F.concat_ws("-", *[F.col(c).cast("string") for c in key])
        messages = made.select(F.col(value).cast("string").alias("value"), named.alias("key"))
        messages.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(per_batch, checkpoint, write)).start()


def read_folder(spark: SparkSession, sink: str, like: DataFrame | None = None) -> DataFrame:
    """The rows a sink folder holds (batch folders included)."""
    reader = spark.read
    if like is not None:
        reader = reader.schema(like.schema)
    df = reader.parquet(sink)
    return df.drop("batch") if "batch" in df.columns else df


def console_lines(df: DataFrame, column: str, prefix: str | None = None) -> DataFrame:
    """The text a console sink prints: ``prefix> value`` or the value alone."""
    text = F.col(column).cast("string")
    if prefix:
        text = F.concat(F.lit(f"{prefix}> "), text)
    return df.select(text.alias("line"))


def print_stream(
    df: DataFrame,
    column: str,
    prefix: str | None = None,
    checkpoint: str | None = None,
    available_now: bool = False,
) -> StreamingQuery:
    """Print each record of a stream to standard output, behind ``prefix``.

    Standard output is not replayable, so a restarted query may print a
    micro-batch again; keep a folder or topic sink as the record of alerts.
    """
    writer = (
        console_lines(df, column, prefix)
        .writeStream.format("console")
        .option("truncate", "false")
        .option("numRows", str(2**31 - 1))
        .outputMode("append")
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def refreshing_alerts_batch(load_thresholds: Callable[[], DataFrame], spec: AlertSpec = AlertSpec()) -> BatchStep:
    """Per micro-batch of :func:`topic_stream`, its alerts against a threshold table that
    is being edited.

    Only the newest sample's threshold decides a window, so thresholds are looked up
    after windowing, from the table as ``load_thresholds()`` reads it for this batch
    (Parquet or JDBC).  Each sample takes the row in force when it arrived."""
    windows = windows_batch(spec)
    return lambda batch, past: _alerts(attach_threshold_as_of(windows(batch, past), load_thresholds()), spec)


def refreshing_enrich_batch(load_thresholds: Callable[[], DataFrame]) -> BatchStep:
    """Per micro-batch enrichment against a threshold table that is being edited.

    ``load_thresholds()`` returns the table as it stands when the batch runs (for a
    database, a fresh JDBC read; nothing is cached).  Each record takes the row in
    force when it arrived, so an edit never reaches back, in its own batch either.
    """

    def enrich(batch: DataFrame, past: Past) -> DataFrame:
        samples = parse_samples(_new_records(batch, past))
        return attach_threshold_as_of(samples, load_thresholds()).select(*samples.columns)

    return enrich
