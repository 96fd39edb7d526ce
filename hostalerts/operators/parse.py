"""Host samples from message records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostalerts.constants import DEFAULT_THRESHOLD, FALLBACK_SAMPLE, SAMPLE_FIELDS
from hostalerts.functions.samples import parse_sample_body

PASS_THROUGH = ("msg_partition", "msg_offset", "ingest_ts")


def parse_samples(
    records: DataFrame,
    fallback: Mapping[str, str] = FALLBACK_SAMPLE,
    default_threshold: int = DEFAULT_THRESHOLD,
    keep: tuple[str, ...] = PASS_THROUGH,
) -> DataFrame:
    """Typed samples with the default threshold and a ``malformed`` flag.

    A body that is not a valid sample becomes the ``fallback`` record with
    ``malformed = true``, so callers can filter or quarantine it.  A
    ``threshold`` key in the body is never read.  Output columns: ``keep``,
    the five sample fields, ``threshold`` and ``malformed``.
    """
    parsed = parse_sample_body(records, "value", keep=keep)
    valid = F.col("valid")
    fields = [
        F.when(valid, F.col(name)).otherwise(F.lit(fallback[name])).alias(name)
        for name in SAMPLE_FIELDS
    ]
    return parsed.select(
        *keep,
        *fields,
        F.lit(default_threshold).cast("int").alias("threshold"),
        (~valid).alias("malformed"),
    )


def malformed_messages(records: DataFrame, keep: tuple[str, ...] = PASS_THROUGH) -> DataFrame:
    """Records whose body is not a valid sample, with the raw body kept as is."""
    parsed = parse_sample_body(records, "value", fields=SAMPLE_FIELDS, keep=keep)
    return parsed.where(~F.col("valid")).select(*keep, "value")
