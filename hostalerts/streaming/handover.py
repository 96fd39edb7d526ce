"""What a micro-batch leaves to the next one: tables kept beside the query's checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Past:
    """The tables that earlier micro-batches of a query have left.

    Each table has two folders that take turns: batch n reads what batch n - 1 left
    and replaces what batch n - 2 left.  So a batch that runs again after a stop finds
    what it found the first time, and no table grows with the number of batches."""

    def __init__(self, spark: SparkSession, checkpoint: str, batch_id: int):
        self.spark, self.batch_id = spark, batch_id
        self.folder = f"{checkpoint.rstrip('/')}/handover"
        self._held: list[DataFrame] = []

    def taken(self, name: str, schema: str) -> DataFrame:
        """Table ``name`` as the last batch left it; empty for the first batch."""
        if self.batch_id == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}/turn={(self.batch_id - 1) % 2}")

    def leave(self, name: str, table: DataFrame) -> None:
        """Leave ``table`` to the next batch.  Every batch must leave what the next takes."""
        table.write.mode("overwrite").parquet(f"{self.folder}/{name}/turn={self.batch_id % 2}")

    def held(self, df: DataFrame) -> DataFrame:
        """``df``, computed once for all its uses in this batch."""
        self._held.append(df.persist())
        return df

    def release(self) -> None:
        while self._held:
            self._held.pop().unpersist()

    def unseen(self, records: DataFrame) -> DataFrame:
        """``records`` without those that an earlier batch has had.

        Each topic partition is read in offset order, so only a repeat can be at or below
        the last offset of its own partition, and one row a partition is all that is kept."""
        last = self.taken("last-offsets", "msg_partition int, last_offset long")
        here = records.groupBy("msg_partition").agg(F.max("msg_offset").alias("last_offset"))
        self.leave("last-offsets", last.union(here).groupBy("msg_partition").agg(F.max("last_offset").alias("last_offset")).coalesce(1))
        known = records.join(F.broadcast(last), "msg_partition", "left")
        return known.where("last_offset IS NULL OR msg_offset > last_offset").select(*records.columns)
