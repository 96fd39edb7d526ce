"""The message topic as records: partition, offset, timestamp and body text.

Stored captures of the topic may hold the same ``(topic, partition, offset)``
more than once (capture repeats are identical rows); each offset is one record.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostalerts.constants import HOST_TOPIC
from hostalerts.schemas import MESSAGE_SCHEMA

RECORD_COLUMNS = ("msg_partition", "msg_offset", "ingest_ts", "value")
# An input of more scan tasks than this (128 MB each, by Spark's default) is not spread.
MAX_SPREAD_TASKS = 32


def topic_records(
    messages: DataFrame, topic: str = HOST_TOPIC, columns: tuple[str, ...] = RECORD_COLUMNS
) -> DataFrame:
    """Rows of one topic with the columns the jobs use; the message key is dropped.

    The topic predicate and the column list reach the Parquet scan, so only
    those columns of the matching row groups are read.  Repeats are *not*
    removed here: the window jobs drop them inside their own sort, which saves
    a shuffle; the others call :func:`distinct_offsets`.
    """
    return messages.where(F.col("topic") == F.lit(topic)).select(*columns)


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread a small batch input over every core before CPU-heavy parsing.

    Large inputs split into many more scan tasks than there are cores, and
    are returned unchanged.  A small one may be a single row group that one
    task must then parse alone; a round-robin repartition of a few gigabytes at
    most costs little and lets every core parse.  Streams are left as they are.
    """
    if df.isStreaming:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < min(parallelism, MAX_SPREAD_TASKS):
        return df.repartition(parallelism)
    return df


def distinct_offsets(df: DataFrame) -> DataFrame:
    """One row per ``(msg_partition, msg_offset)``.

    Capture repeats are identical in every column, so a plain ``distinct``
    keeps exactly one row per offset.  It plans as a hash aggregate with a
    map-side partial step (repeats sharing an input split never reach the
    exchange), where keeping the first row per offset would sort every row on
    both sides of the exchange.  The exchange hashes whole rows, which spreads
    evenly whatever the key skew.
    """
    return df.distinct()


def topic_values(messages: DataFrame, topic: str = HOST_TOPIC) -> DataFrame:
    """Records of one topic as ``msg_partition, msg_offset, timestamp, value``."""
    records = distinct_offsets(topic_records(messages, topic))
    return records.select(
        "msg_partition",
        "msg_offset",
        F.col("ingest_ts").alias("timestamp"),
        "value",
    )


def message_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Read stored message files as a stream (a landing folder of Parquet files).

    Files are taken oldest first; with ``max_files_per_trigger=1`` each file is
    one micro-batch, so a folder written in arrival order replays in order.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = HOST_TOPIC,
    options: Mapping[str, str] | None = None,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Read a Kafka topic live as records shaped like the stored capture.

    The message key is ignored.  Read positions live in the query checkpoint,
    so a restarted query resumes where it stopped; consumer-group auto commit
    and ``auto.offset.reset`` are managed by Spark and must not be passed.
    Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return kafka_frame_to_records(reader.load())


def kafka_frame_to_records(kafka: DataFrame) -> DataFrame:
    """Map Kafka source columns onto the capture's columns."""
    return kafka.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("long").alias("msg_offset"),
        F.col("value").cast("string").alias("value"),
        # Kafka's timestamp is zoned; the capture stores the wall clock of
        # the session zone.
        F.col("timestamp").cast("timestamp_ntz").alias("ingest_ts"),
    )
