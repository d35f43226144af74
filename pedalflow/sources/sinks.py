"""Table writers with replace-whole and replace-partition semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pedalflow.sources import storage


def _replace_folder(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write ``df`` beside ``path`` and then swap the two folders by name.

    However the write ends, ``path`` holds the old rows or the new ones.  The old
    ones stay in the sub-folder ``_previous`` beside it, which Spark leaves out
    when it reads the folder above, until the next write.
    """
    parent, name = path.rstrip("/").rsplit("/", 1)
    staged = f"{parent}/_previous/{name}"
    (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy(*partition_cols).parquet(staged))
    storage.swap(df.sparkSession, staged, path)


def replace_table(df: DataFrame, path: str) -> str:
    """Replace the table at ``path`` by the rows of ``df``, which may read the table itself; return the path.

    A write that fails at any point leaves the old table as it was.
    """
    _replace_folder(df, path)
    return path


def rebuild_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace a whole partitioned table, including partitions that ``df`` has no rows for."""
    _replace_folder(df, path, partition_col)


def replace_partition(df: DataFrame, path: str, partition_col: str, value: str) -> None:
    """Replace one partition by the rows of ``df``, which leaves it empty if there are none."""
    _replace_folder(df.drop(partition_col), f"{path}/{partition_col}={value}")


def replace_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite only the partitions of ``path`` that ``df`` has rows for.

    Uses dynamic partition overwrite: Spark stages the new files and swaps in
    each touched partition at commit; other partitions stay untouched, so a
    rerun for the same partition gives the same table.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(partition_col)
       .parquet(path))


def read_partitioned(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a partitioned table with its declared schema.

    Without a schema Spark infers partition values' types, turning text
    dates such as ``20240501`` into numbers.
    """
    return spark.read.schema(schema).parquet(path)
