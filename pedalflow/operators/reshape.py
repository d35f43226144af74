"""Reshaping operators: hourly wide-to-long unpivot and stacking of layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from pedalflow.functions.timefmt import hour_from_label
from pedalflow.sources.schemas import HOURS


def unpivot_hours(df: DataFrame, ids: list[str], prefix: str, value_name: str) -> DataFrame:
    """Turn 24 columns ``<prefix>HHHH`` into rows ``(ids..., base_tm, value_name)``.

    ``base_tm`` is the two-digit hour text taken from the column name; null
    values are kept, so every input row yields exactly 24 rows.
    """
    cols = [f"{prefix}{h}HH" for h in HOURS]
    long = df.unpivot(ids, cols, "_label", value_name)
    return long.select(*ids, hour_from_label(long["_label"]).alias("base_tm"), value_name)


def concat_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
