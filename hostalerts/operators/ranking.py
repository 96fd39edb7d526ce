"""Global positions over a sorted column, without a single-partition window.

``row_number() OVER (ORDER BY x)`` with no partition moves every row into one
task.  Instead the rows are range-partitioned and sorted in parallel; each
partition then numbers its rows locally, and a partition's offset is the
row count of the partitions before it: a table with one row per partition,
broadcast with a proven bound (the number of partitions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostalerts.session import materialize


def with_global_position(
    df: DataFrame,
    order: list[Column],
    out: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: 1-based position of each row in ``order``.

    Rows that tie in ``order`` take consecutive positions in an arbitrary
    order, and a value repeated in many rows is spread over many partitions.  The sorted rows are written once to the shared scratch folder so
    that counting and numbering read the same partitioning.
    """
    # A random tie-breaker lets the range partitioner split a value that
    # repeats in a large share of the rows; ties may take any order anyway.
    keyed = df.withColumn("_tie", F.rand(17))
    full_order = [*order, F.col("_tie")]
    # Without num_partitions the range count is spark.sql.shuffle.partitions,
    # sized for the data by the cluster's settings.
    ranged = (
        keyed.repartitionByRange(num_partitions, *full_order)
        if num_partitions
        else keyed.repartitionByRange(*full_order)
    )
    ranged = ranged.sortWithinPartitions(*full_order).drop("_tie")
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    tagged = materialize(tagged, "global-position")
    starts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_mid").alias("_first"))
    by_part = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select(
        F.col("_part").alias("_o_part"),
        F.coalesce(F.sum("_rows").over(by_part), F.lit(0)).alias("_offset"),
        "_first",
    )
    joined = tagged.join(F.broadcast(offsets), F.col("_part") == F.col("_o_part"))
    pos = F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return joined.withColumn(out, pos.cast("long")).drop("_part", "_mid", "_o_part", "_offset", "_first", "_rows")
