"""De-duplication of repeated landings and repeated records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unique_by(df: DataFrame, *keys: str) -> DataFrame:
    """One row per key, for inputs whose rows sharing a key are identical copies.

    This is a hash shuffle on the key; copies meet in one task and one is kept.
    """
    return df.dropDuplicates(list(keys))


def repeated_count(df: DataFrame, landing_col: str = "batch_dt") -> DataFrame:
    """Per row identity (all columns but the landing date): its number of copies."""
    keys = [c for c in df.columns if c != landing_col]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"),
                                 F.min(landing_col).alias(landing_col))
