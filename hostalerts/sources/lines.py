"""Text lines received from agents: stored tables and live streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hostalerts.schemas import LINE_SCHEMA


def line_values(lines: DataFrame) -> DataFrame:
    """Each received line unchanged, with its line number."""
    return lines.select("line_no", "line")


def line_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of received lines from a landing folder.

    ``fmt="parquet"`` reads files with the ``line_no, received_at, line``
    schema; ``fmt="text"`` reads raw text files, one row per line, numbering
    lines by file and position is then the caller's choice.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "text":
        return reader.text(path).withColumnRenamed("value", "line")
    return reader.schema(LINE_SCHEMA).parquet(path)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket, for development only (no replay on failure)."""
    return (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .load()
        .withColumnRenamed("value", "line")
    )
