"""File-system helpers on the cluster's storage (any Hadoop-compatible URI).

Spark itself writes and reads the data; these helpers only list folders, check
commit markers and rename folders, through the Hadoop FileSystem API of the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, p = _path(spark, source)
    if not fs.rename(p, _path(spark, target)[1]):
        raise OSError(f"{source} could not be renamed to {target}")


def swap(spark: SparkSession, new: str, path: str) -> None:
    """Give the folder ``new`` the name ``path``; what had that name before gets the other one.

    Should the new folder not take the name, the old one gets it back.
    """
    if not exists(spark, path):
        return _rename(spark, new, path)
    aside = f"{new}-{uuid.uuid4().hex[:12]}"
    _rename(spark, path, aside)
    try:
        _rename(spark, new, path)
    except BaseException:
        _rename(spark, aside, path)
        raise
    _rename(spark, aside, new)
