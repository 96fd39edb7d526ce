"""The current-threshold table: newest threshold row per hostname, kept by upsert.

The table is stored partitioned by a hash bucket of hostname.  An upsert reads
only the buckets its updates touch, merges them with the updates, stages the
result in the shared scratch folder and replaces just those buckets, so the
cost of a merge follows the size of the update, not of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from hostalerts.operators.lookup import latest_rows
from hostalerts.session import materialize

CURRENT_COLUMNS = ("hostname", "threshold", "updated_at", "threshold_id")
BUCKETS = 64


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """The merge of ``updates`` into ``current``: per hostname, the row with the
    greatest ``(updated_at, threshold_id)`` of both.

    Rows with a NULL hostname are not merged.  Merging is associative and
    idempotent, so batches may arrive in any number and order, and a re-run
    changes nothing; an older row never replaces a newer one.
    """
    rows = updates.select(*CURRENT_COLUMNS)
    if current is not None:
        rows = current.select(*CURRENT_COLUMNS).unionByName(rows)
    return latest_rows(rows).select(*CURRENT_COLUMNS)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("hostname")), F.lit(buckets)).cast("int")


def _read_existing(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def upsert_current(spark: SparkSession, table: str, updates: DataFrame, buckets: int = BUCKETS) -> None:
    """Merge ``updates`` into the current-threshold table at ``table``."""
    updates = updates.where(F.col("hostname").isNotNull()).select(*CURRENT_COLUMNS).withColumn("bucket", _bucket(buckets))
    existing = _read_existing(spark, table)
    if existing is not None:
        # At most ``buckets`` touched buckets: a bounded broadcast, and only
        # their files are read.
        touched = updates.select("bucket").distinct()
        merged = merge_latest(existing.join(F.broadcast(touched), "bucket"), updates)
    else:
        merged = merge_latest(None, updates)
    staged = materialize(merged.withColumn("bucket", _bucket(buckets)), "threshold-upsert")
    (
        staged.repartition("bucket")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table)
    )


def read_current(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*CURRENT_COLUMNS)


def merge_in_batches(spark: SparkSession, updates: DataFrame, table: str) -> DataFrame:
    """Merge ``updates`` into the table out of order, then again as a re-run.

    The newer half of the edits (by ``updated_at``) is merged first, then the
    older half, which must not displace it, then all edits once more, which
    must change nothing.  Returns the final table.
    """
    middle = updates.agg(F.percentile_approx("updated_at", 0.5).alias("m")).first()["m"]
    if middle is None:
        upsert_current(spark, table, updates)
    else:
        cut = F.lit(middle.isoformat(sep=" ")).cast("timestamp_ntz")
        upsert_current(spark, table, updates.where(F.col("updated_at") >= cut))
        upsert_current(spark, table, updates.where(F.col("updated_at") < cut))
        upsert_current(spark, table, updates)
    return read_current(spark, table)


__all__ = ["merge_in_batches", "merge_latest", "read_current", "upsert_current"]
