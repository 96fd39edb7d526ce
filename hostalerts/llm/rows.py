"""What the corpus operators share: reading the tables, telling documents apart
and carrying a decision about documents back to their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of a text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def text_mark(text: Column) -> Column:
    """Tells apart rows that share an id but not a text; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_rows(docs: DataFrame, kept: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names by id and text mark (``_id``,
    ``_mark``), each once.  Null ids match null ids."""
    on = docs[id_col].eqNullSafe(kept["_id"]) & (text_mark(docs[text_col]) == kept["_mark"])
    found = docs.join(kept, on, "left_semi").withColumn("_mark", text_mark(F.col(text_col)))
    return found.dropDuplicates([id_col, "_mark"]).select(*docs.columns)
