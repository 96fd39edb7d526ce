"""Reports over the database statistics that agents send beside the host samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostalerts.constants import DB_TOPIC, OFFSET_KEY
from hostalerts.functions.samples import is_single, single_object
from hostalerts.functions.times import full_hour
from hostalerts.sources.messages import spread_small_input, topic_records

STATISTICS = ("sessions", "tps", "locks", "redo_mb", "buffer_hit", "wait_ms")


def db_records(messages: DataFrame) -> DataFrame:
    """Valid records as ``db, stat, val``: one JSON object whose db and stat are strings
    and whose val is written as a whole number of at most 64 bits.  All others are left
    out.  Repeated captures are still there."""
    records = spread_small_input(topic_records(messages, DB_TOPIC, (*OFFSET_KEY, "produced_ts", "value")))
    parsed = records.withColumn("_w", single_object(F.col("value"), "STRUCT<db: VARIANT, stat: VARIANT, val: VARIANT>"))
    single = parsed.where(is_single(F.col("_w"), F.col("value"))).withColumn("_b", F.get("_w.body", F.lit(0)))
    # Only numbers without point and exponent that fit 64 bits are read as BIGINT.
    kinds = {"db": "STRING", "stat": "STRING", "val": "BIGINT"}
    for name, kind in kinds.items():
        single = single.where(F.schema_of_variant(F.col(f"_b.{name}")) == kind)
    return single.select(*OFFSET_KEY, "produced_ts", *[F.col(f"_b.{n}").cast(k).alias(n) for n, k in kinds.items()])


def db_stats_hourly(messages: DataFrame, statistics: tuple[str, ...] = STATISTICS) -> DataFrame:
    """One row per database and hour with the newest value of each statistic.

    Repeated captures cannot change a newest value, so they need no removing."""
    known = db_records(messages).where(F.col("stat").isin(*statistics))
    at = F.struct("produced_ts", *OFFSET_KEY, "val")
    newest = [F.max(F.when(F.col("stat") == name, at))["val"].alias(name) for name in statistics]
    return known.groupBy("db", full_hour(F.col("produced_ts")).alias("hour")).agg(*newest)
