"""Breaches, windows of breaches and alert records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostalerts.constants import ALERT_LEVEL, WINDOW_SIZE
from hostalerts.functions.render import alert_json


def window_breaches(
    windowed: DataFrame,
    win: str = "win",
    value: str = "v",
    limit: str = "lim",
) -> DataFrame:
    """Add ``n`` (window length) and ``breaches``: window values at or above
    the *newest* row's limit.

    Every value is compared with the one limit of the row that closes the
    window, even when older rows had other thresholds or hours; summing
    per-row breach flags would be wrong exactly then.
    """
    values = F.col(win)
    return windowed.withColumn("n", F.size(values)).withColumn(
        "breaches", F.size(F.filter(values, lambda x: x[value] >= F.col(limit)))
    )


def full_breach_windows(
    windowed: DataFrame,
    size: int = WINDOW_SIZE,
    slide: int = 1,
    win: str = "win",
    value: str = "v",
    limit: str = "lim",
) -> DataFrame:
    """Rows whose window holds ``size`` values, all at or above the row's limit.

    With ``slide > 1`` the window is evaluated only at rows whose position
    within their key (column ``pos``) is a multiple of ``slide``.  There is no
    suppression: a run of ``r >= size`` breaches alerts ``r - size + 1`` times.
    """
    values = F.col(win)
    cond = (F.size(values) == F.lit(size)) & F.forall(values, lambda x: x[value] >= F.col(limit))
    if slide > 1:
        cond = cond & (F.col("pos") % F.lit(slide) == F.lit(0))
    return windowed.where(cond)


def alert_tuples(alerting: DataFrame, level: int = ALERT_LEVEL) -> DataFrame:
    """The alert record before rendering: key, newest value and time, level."""
    return alerting.select(
        "msg_partition",
        "msg_offset",
        "oracle_sid",
        "hostname",
        F.col("v").cast("string").alias("sample_value"),
        F.col("metric_tm").alias("sample_tm"),
        F.col("v").cast("int").alias("last_value"),
        F.lit(level).cast("int").alias("level"),
    )


def render_alerts(tuples: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``msg_partition, msg_offset, alert``: the alert as compact JSON text."""
    return tuples.select(
        "msg_partition",
        "msg_offset",
        alert_json(F.col("oracle_sid"), F.col("hostname"), F.col("sample_value"), F.col("sample_tm")).alias("alert"),
        *extra,
    )
