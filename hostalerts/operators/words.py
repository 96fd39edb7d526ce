"""Word-level views of received text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostalerts.functions.text import split_words


def count_suffix(
    lines: DataFrame,
    appended: Sequence[str] = ("four", "five"),
    suffix: str = "e",
    column: str = "line",
) -> DataFrame:
    """One row ``n``: words of all lines plus ``appended`` that end with ``suffix``.

    Words are split at single spaces (empty words kept, never counted since
    they end with nothing).  Each line contributes a partial count, so the
    words are never exploded or shuffled; only per-task sums travel.
    """
    spark: SparkSession = lines.sparkSession
    extra = spark.createDataFrame([(list(appended),)], T.StructType([T.StructField("_words", T.ArrayType(T.StringType()))]))
    words = lines.select(split_words(F.col(column)).alias("_words")).unionByName(extra)
    per_row = F.size(F.filter(F.col("_words"), lambda w: w.endswith(F.lit(suffix)) & (F.length(w) > 0)))
    return words.agg(F.coalesce(F.sum(per_row), F.lit(0)).cast("long").alias("n"))


def token_lengths(lines: DataFrame, min_exclusive: int = 3, key: str = "line_no", column: str = "line") -> DataFrame:
    """``line_no, pos, len`` for every word longer than ``min_exclusive`` code points."""
    exploded = lines.select(key, F.posexplode(split_words(F.col(column))).alias("_p", "_w"))
    return exploded.select(
        key,
        (F.col("_p") + F.lit(1)).cast("int").alias("pos"),
        F.char_length(F.col("_w")).cast("int").alias("len"),
    ).where(F.col("len") > F.lit(min_exclusive))
