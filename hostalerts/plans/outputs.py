"""Writing job results.

Batch results are written as Parquet folders.  Writes replace the target
folder as a whole (or one date partition), so re-running a job for the same
input gives the same stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hostalerts.operators.parse import malformed_messages
from hostalerts.plans import alerts as A
from hostalerts.sources.messages import distinct_offsets, topic_records


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` as Parquet, replacing what was there.

    With ``partition_by`` only the partitions present in ``df`` are replaced.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def write_alerts_with_quarantine(
    messages: DataFrame,
    thresholds: DataFrame,
    alerts_path: str,
    quarantine_path: str,
    spec: A.AlertSpec = A.AlertSpec(drop_malformed=True),
) -> None:
    """The alert job that quarantines unreadable messages: alerts to one
    table, the unreadable records (raw body kept) to another."""
    write_table(A.cpu_alerts(messages, thresholds, spec), alerts_path)
    quarantine = distinct_offsets(malformed_messages(topic_records(messages, spec.topic)))
    write_table(quarantine, quarantine_path)
