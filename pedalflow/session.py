"""Spark session settings and the shared working folder.

Jobs that must persist intermediate or final tables (marts, checkpoints,
streaming state) write under the folder the cluster names in
``spark.checkpoint.dir``.  Library code only reads that setting; callers such
as tests set it when they run locally.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

# Settings that suit every job in the package: adaptive execution re-plans
# joins and shuffle partition counts at runtime and splits skewed join keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    # Rows travel to Python in batches of so many bytes, however long the texts in them are.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # Checkpoint files go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "pedalflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> None:
    """Apply runtime settings the jobs rely on to an existing session."""
    for key in ("spark.sql.sources.partitionOverwriteMode", "spark.sql.session.timeZone",
                "spark.sql.execution.arrow.maxBytesPerBatch"):
        spark.conf.set(key, RECOMMENDED_CONF[key])
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is required: a machine-local folder would lose data when
    executors move or fail.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    prepare_session(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the working folder for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the same run got from :func:`new_work_path` and needs no more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def scratch_tables(spark: SparkSession, name: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Give a function that saves a table on the way of a computation and returns it as read back.

    Use it instead of ``checkpoint()`` in a loop with joins.  A checkpoint keeps
    the optimizer's size estimate, which multiplies with every join until the
    estimate itself takes minutes; a saved table has its real size.  All tables
    lie in a folder of their own that is removed at the end, so results must be
    saved elsewhere before.
    """
    folder, number = new_work_path(spark, name), count()

    def save(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(number)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield save
    finally:
        remove_own_folder(spark, folder)
