"""Usage reports over the stored samples: hourly figures, readings out of line with
their own past, replayed thresholds and gaps in the threshold table."""

from __future__ import annotations

import math
import string
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostalerts.constants import ARRIVAL_ORDER, DEFAULT_THRESHOLD, HOST_TOPIC, OFFSET_KEY
from hostalerts.functions.times import full_hour
from hostalerts.functions.values import is_night, plain_int
from hostalerts.operators.count_window import count_windows
from hostalerts.operators.lookup import last_match
from hostalerts.operators.parse import parse_samples
from hostalerts.plans.alerts import AlertSpec, host_bounds, wall_clock, windowed_samples
from hostalerts.sources.messages import distinct_offsets, spread_small_input, topic_records

SERIES = ("oracle_sid", "hostname", "metric_type")


def readings(messages: DataFrame, clock: str) -> DataFrame:
    """Well-formed samples with their value ``v``, NULL where it is no plain integer.
    Repeated captures are still there."""
    keep = (*OFFSET_KEY, clock)
    records = spread_small_input(topic_records(messages, HOST_TOPIC, (*keep, "value")))
    samples = parse_samples(records, keep=keep).where(~F.col("malformed"))
    return samples.select(*keep, *SERIES, plain_int(F.col("metric_value")).alias("v"))


# ---------------------------------------------------------------- anomalies


def _spread(gaps: Column, kind: str) -> tuple[Column, Column]:
    """Sum and sum of squares of ``gaps``, computed as ``kind``."""
    zero = F.lit(0).cast(kind)
    total = F.aggregate(gaps, zero, lambda a, x: (a + x).cast(kind))
    squares = F.aggregate(gaps, zero, lambda a, x: (a + x.cast(kind) * x.cast(kind)).cast(kind))
    return total, squares


def usage_anomalies(messages: DataFrame, history: int = 20, limit: int = 3, spec: AlertSpec = AlertSpec()) -> DataFrame:
    """Readings more than ``limit`` standard deviations from the mean of the
    ``history`` readings before them in their series.

    The test runs in whole numbers, so rounding never decides.  With ``d`` the
    distance of an earlier reading from the new one, S the sum of all ``d`` and Q that
    of their squares, it is ``S² > limit² (history · Q - S²)``.  Squares that may not
    fit 64 bits are computed as decimals.
    """
    seen = readings(messages, "ingest_ts").where(F.col("v").isNotNull())
    windowed = count_windows(
        seen, SERIES, ARRIVAL_ORDER, ("v",), history + 1, dedupe_on=OFFSET_KEY,
        bounds=host_bounds(messages, None, spec, SERIES), clock="ingest_ts",
    ).where(F.size("win") == history + 1)
    gaps = F.transform(F.slice("win", 1, history), lambda x: x["v"].cast("long") - F.col("v").cast("long"))
    windowed = windowed.withColumn("gaps", gaps)
    fits = F.lit(math.isqrt(2**61) // (limit * history))

    def compared(kind: str) -> Column:
        total, squares = _spread(F.col("gaps"), kind)
        return total * total > F.lit(limit**2).cast(kind) * (F.lit(history).cast(kind) * squares - total * total)

    near = F.forall("gaps", lambda x: F.abs(x) <= fits)
    flagged = windowed.where(F.when(near, compared("long")).otherwise(compared("decimal(38,0)")))
    total, squares = _spread(F.col("gaps"), "decimal(38,0)")
    variance = F.lit(history).cast("decimal(38,0)") * squares - total * total
    return flagged.select(
        *OFFSET_KEY,
        *SERIES,
        "v",
        ((total + F.col("v") * F.lit(history).cast("long")).cast("double") / history).alias("mean"),
        (F.sqrt(variance.cast("double")) / history).alias("sd"),
    )


# ---------------------------------------------------------------- thresholds


def threshold_backtest(messages: DataFrame, lowest: int = 50, highest: int = 100, spec: AlertSpec = AlertSpec()) -> DataFrame:
    """Per host and candidate threshold, the alerts the host would have raised.

    A window alerts for every candidate up to its least value (less one at night).
    So windows are counted by that value, at most one row per host and candidate in
    each task, and a candidate's alerts are the windows counted at or above it.
    """
    windowed = windowed_samples(messages, None, spec).where(F.col("hostname").isNotNull())
    least = F.array_min(F.transform("win", lambda x: x["v"])).cast("long") - is_night(F.col("ingest_ts")).cast("long")
    reach = F.when(F.size("win") == spec.size, F.greatest(F.least(least, F.lit(highest)), F.lit(lowest - 1)))
    counted = windowed.groupBy("hostname", F.coalesce(reach, F.lit(lowest - 1)).alias("reach")).agg(F.count("*").alias("n"))
    hosts = counted.groupBy("hostname").agg(F.collect_list(F.struct("reach", "n")).alias("counts"))
    candidates = hosts.withColumn("candidate", F.explode(F.sequence(F.lit(lowest), F.lit(highest))))
    reached = F.filter("counts", lambda c: c["reach"] >= F.col("candidate"))
    alerts = F.aggregate(reached, F.lit(0).cast("long"), lambda total, c: total + c["n"])
    return candidates.select("hostname", "candidate", alerts.alias("alerts"))


def folded(name: Column) -> Column:
    """``name`` without surrounding spaces, A to Z in lower case."""
    return F.translate(F.trim(name), string.ascii_uppercase, string.ascii_lowercase)


def threshold_coverage(messages: DataFrame, thresholds: DataFrame, default: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Hosts in the samples, in the threshold table or in both, with the rows of each,
    the threshold in use, and names in the table that differ only in case or spaces."""
    seen = distinct_offsets(readings(messages, "ingest_ts").select(*OFFSET_KEY, "hostname").where("hostname IS NOT NULL"))
    reporting = seen.groupBy("hostname").agg(F.count("*").alias("samples"))
    rows = thresholds.where("hostname IS NOT NULL").groupBy("hostname").agg(F.count("*").alias("threshold_rows"))
    listed = rows.join(last_match(thresholds), "hostname")
    spellings = rows.groupBy(folded(F.col("hostname")).alias("_folded")).agg(F.array_sort(F.collect_list("hostname")).alias("_names"))
    hosts = reporting.join(listed, "hostname", "full").withColumn("_folded", folded(F.col("hostname")))
    others = F.filter("_names", lambda name: name != F.col("hostname"))
    return hosts.join(spellings, "_folded", "left").select(
        "hostname",
        F.coalesce("samples", F.lit(0)).cast("long").alias("samples"),
        F.coalesce("threshold_rows", F.lit(0)).cast("long").alias("threshold_rows"),
        F.coalesce("threshold", F.lit(default)).cast("int").alias("threshold"),
        F.coalesce(others, F.array().cast("array<string>")).alias("spelt_alike"),
    )


# ---------------------------------------------------------------- hourly table


def usage_hourly(messages: DataFrame) -> DataFrame:
    """Per host, metric and hour of production: samples, unreadable ones, and the
    least, greatest, average and latest readable value."""
    samples = distinct_offsets(readings(messages, "produced_ts"))
    at = F.struct("produced_ts", *OFFSET_KEY)
    return samples.groupBy(*SERIES, full_hour(F.col("produced_ts")).alias("hour")).agg(
        F.count("*").alias("samples"),
        F.count_if(F.col("v").isNull()).alias("unreadable"),
        F.min("v").alias("low"),
        F.max("v").alias("high"),
        F.avg("v").alias("mean"),
        F.max_by("v", F.when(F.col("v").isNotNull(), at)).alias("latest"),
    )


def refresh_usage(messages: DataFrame, table: str, since: datetime | None = None) -> None:
    """Bring the hourly table at ``table`` up to date with ``messages``.

    Without ``since`` every hour is computed.  With it, only hours for which samples
    arrived from then on, late ones included; each is computed anew from all its
    samples.  Whole hours are replaced, so a repeated run changes nothing.
    """
    if since is not None:
        hour = full_hour(F.col("produced_ts"))
        fresh = topic_records(messages, HOST_TOPIC, ("ingest_ts", "produced_ts")).where(F.col("ingest_ts") >= wall_clock(since))
        touched = fresh.select(hour.alias("_hour")).distinct()
        first = touched.agg(F.min("_hour")).first()[0]
        if first is None:
            return
        # The bound reaches the scan.  There are few hours, however many samples.
        recent = messages.where(F.col("produced_ts") >= wall_clock(first))
        messages = recent.join(F.broadcast(touched), hour == F.col("_hour"), "left_semi")
    part = F.translate(F.substring(F.col("hour").cast("string"), 1, 13), " ", "T")
    (
        usage_hourly(messages)
        .withColumn("hour_part", part)
        .repartition("hour_part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("hour_part")
        .parquet(table)
    )
