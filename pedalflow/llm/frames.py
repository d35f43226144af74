"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000


def broadcast_if_small(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark narrow ``rows`` for a broadcast join if there are at most ``most`` of them; else leave the join to shuffle."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows


def fold(id_column: str = "doc_id") -> Column:
    """A document's fold, 0 to 4: the CRC-32 of its id as text, modulo 5 (fold of the empty string without an id)."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % 5


def with_row(docs: DataFrame, text_column: str = "text", *keep: str) -> DataFrame:
    """Columns ``text`` and ``row``, so that no name in a row can clash with an operator's own.

    ``row`` holds the columns named in ``keep``, by default all of them.
    """
    return docs.select(F.col(text_column).cast("string").alias("text"), F.struct(*(keep or ["*"])).alias("row"))
