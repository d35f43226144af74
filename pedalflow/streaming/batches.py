"""Tables that micro-batches add to, each batch in a folder of its own.

A batch that is processed again after a failure replaces its own folder, so it
neither loses nor repeats anything.  Sums are kept as one small addition per
batch and added up when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.sources import storage
from pedalflow.sources.tables import dates_of, on_dates

COMPACT_EVERY = 64      # batches whose sums are added up into one folder


def save_batch(rows: DataFrame, path: str, batch_id: int, *partition_cols: str) -> None:
    """Write the rows that a batch adds, in place of what it added before."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(*partition_cols).parquet(f"{path}/batch_id={batch_id}"))


def save_new(batch: DataFrame, path: str, batch_id: int, keys: list[str], partition_col: str) -> DataFrame:
    """Add the batch's rows whose ``keys`` no other batch has added, and return them.

    Copies of a row share its partition, so only the partitions of the batch's
    own dates are read.  The new rows are checkpointed first: what is written and
    returned is the same even if the batch's source is read again.
    """
    spark = batch.sparkSession
    fresh = batch.dropDuplicates(keys)
    if storage.exists(spark, path):
        stored = spark.read.schema(T.StructType([*batch.schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)
        others = on_dates(stored, partition_col, dates_of(batch, partition_col)).where(F.col("batch_id") != batch_id)
        fresh = fresh.join(others.select(*keys), keys, "left_anti")
    fresh = fresh.checkpoint()
    save_batch(fresh, path, batch_id, partition_col)
    return fresh


class BatchSums:
    """Sums by ``keys`` that grow with every batch: a folder per batch, and now and then one for all so far."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], sums: list[str], schema: str) -> None:
        self.spark, self.path, self.keys, self.sums, self.schema = spark, path, keys, sums, schema

    def _added_up(self) -> int:
        """The last batch whose sums are part of a complete folder of totals; -1 without one."""
        upto = [int(x.split("=")[1]) for x in storage.list_dirs(self.spark, f"{self.path}/totals")]
        return max((x for x in upto if storage.exists(self.spark, f"{self.path}/totals/upto={x}/_SUCCESS")), default=-1)

    def read(self) -> DataFrame:
        """One row per key with the sums over all batches."""
        done = self._added_up()
        parts = [self.spark.createDataFrame([], self.schema)]
        if done >= 0:
            parts.append(self.spark.read.schema(self.schema).parquet(f"{self.path}/totals/upto={done}"))
        if storage.exists(self.spark, f"{self.path}/batches"):
            parts.append(self.spark.read.schema(f"{self.schema}, batch_id bigint").parquet(f"{self.path}/batches")
                         .where(F.col("batch_id") > done).drop("batch_id"))
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows.groupBy(*self.keys).agg(*(F.sum(x).alias(x) for x in self.sums))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Save what a batch adds; a batch that is added again counts once."""
        if batch_id <= self._added_up():
            return
        save_batch(rows, f"{self.path}/batches", batch_id)
        if (batch_id + 1) % COMPACT_EVERY == 0:
            self.read().write.mode("overwrite").parquet(f"{self.path}/totals/upto={batch_id}")
