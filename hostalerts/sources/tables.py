"""Stored tables: one Parquet file or folder per table inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostalerts.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``.

    The project's own tables are read with their declared schema, never an
    inferred one, so a producer that changes a column type fails loudly.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
