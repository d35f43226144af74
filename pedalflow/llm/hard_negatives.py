"""Hard negatives for training embeddings: rows of another label that are close to an anchor, but not too close.

Every vector is rotated at random and stored as one bit per component, beside
its alignment: its inner product with the unit vector that the bits stand for.
The bits and a finely rounded anchor give that unit vector's product with the
anchor by counting bits.  What a vector has besides its code is perpendicular to
it and of known length, so by Cauchy-Schwarz the true inner product lies in an
interval around the estimate.  Rows whose interval can't matter are left out;
the others are scored exactly, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.llm.vector_search import scaled_vectors

POSITIVES = 5
NEGATIVES = 10
LEAST_SHARE, MOST_SHARE = 30, 90    # of the positive's score, in percent
ANCHOR_STEP = 100
BLOCK_ROWS = 8192
ANCHOR_ROWS = 4096
ANCHOR_BITS = 8                     # bits that a rotated anchor's components are rounded to


def rotation(size: int) -> np.ndarray:
    """A random orthogonal matrix, the same for every task."""
    q, r = np.linalg.qr(np.random.default_rng(20240613).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Rows of truth values as rows of 64-bit words, filled up with zeros."""
    packed = np.packbits(bits, axis=-1)
    return np.pad(packed, [(0, 0)] * (bits.ndim - 1) + [(0, -packed.shape[-1] % 8)]).view(np.uint64)


@dataclass
class Codes:
    """One-bit codes of the rows of a matrix."""

    bits: np.ndarray        # signs of the rotated components
    align: np.ndarray       # inner product with the code's unit vector
    rest: np.ndarray        # length of what is perpendicular to it
    size: int

    @classmethod
    def of(cls, vectors: np.ndarray) -> Codes:
        size = vectors.shape[1]
        turned = vectors @ rotation(size)
        align = np.abs(turned).sum(axis=1) / np.sqrt(size)
        return cls(pack_bits(turned > 0), align, np.sqrt(np.maximum((turned ** 2).sum(axis=1) - align ** 2, 0)), size)

    def bounds(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of every row's inner product with ``anchor``."""
        turned = anchor @ rotation(self.size)
        length = np.sqrt((turned ** 2).sum())
        low, steps = turned.min(), 2 ** ANCHOR_BITS - 1
        width = max((turned.max() - low) / steps, 1e-300)
        whole = np.rint((turned - low) / width).astype(np.int64)
        planes = pack_bits(whole[None] >> np.arange(ANCHOR_BITS)[:, None] & 1)
        # Sum of the rounded components where the code's bit is set, one bit plane at a time.
        hits = sum((1 << k) * np.bitwise_count(self.bits & plane).sum(axis=1, dtype=np.int64) for k, plane in enumerate(planes))
        ones = np.bitwise_count(self.bits).sum(axis=1, dtype=np.int64)
        code = ((2 * hits - whole.sum()) * width + (2 * ones - self.size) * low) / np.sqrt(self.size)
        slack = np.sqrt(((turned - low - whole * width) ** 2).sum())
        # The anchor's part beside the code is longest where its part along the code is shortest.
        beside = np.sqrt(np.maximum(length ** 2 - np.maximum(np.abs(code) - slack, 0) ** 2, 0))
        spread = self.rest * beside + self.align * slack
        spread += 1e-9 * (np.abs(self.align * code) + (self.align + self.rest) * length) + 1e-6     # more than any rounding
        return self.align * code - spread, self.align * code + spread


def best(vectors: np.ndarray, ids: np.ndarray, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, able: np.ndarray,
         k: int, least: int | None = None, most: int | None = None) -> list[tuple[int, int]]:
    """(score, id) of the k best ``able`` rows whose score lies from ``least`` to ``most``.

    ``low`` and ``high`` bound the scores.  Only rows that could be among the k best are scored.
    """
    sure = able
    if least is not None:
        able = able & (high >= least) & (low <= most)
        sure = able & (low >= least) & (high <= most)
    certain = low[sure]
    if len(certain) > k:
        able = able & (high >= np.partition(certain, -k)[-k])
    rows = np.flatnonzero(able)
    scores = vectors[rows] @ anchor
    if least is not None:
        inside = (scores >= least) & (scores <= most)
        rows, scores = rows[inside], scores[inside]
    order = np.lexsort((ids[rows], -scores))[:k]
    return list(zip(scores[order].tolist(), ids[rows[order]].tolist()))


def matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors of a table."""
    rows = rows.combine_chunks()
    return (rows["id"].to_numpy(), rows["label"].to_numpy(),
            rows["vector"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1))


def meet(rows: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """Run ``search(block, anchors)`` once for every block of rows and block of anchors with vectors of one length."""
    blocks, asks = (max(1, -(-table.count() // most)) for table, most in ((rows, BLOCK_ROWS), (anchors, ANCHOR_ROWS)))
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ("block", "ask", "size")
    stored = rows.select("*", F.size("vector").alias("size"), spread(blocks).alias("block"), every(asks).alias("ask"))
    fresh = [F.col(name).alias(name) for name in anchors.columns]       # both tables may come from the same one
    asked = anchors.select(*fresh).select("*", F.size("vector").alias("size"), spread(asks).alias("ask"), every(blocks).alias("block"))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        usable = left.num_rows and right.num_rows and left["size"][0].as_py()
        found = list(search(left, right)) if usable else []
        return pa.table([pa.array(column, pa.int64()) for column in (zip(*found) if found else [[]] * len(names))], names)

    names = [column.split()[0] for column in schema.split(", ")]
    return stored.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(run, schema)


def positives(rows: DataFrame, anchors: DataFrame, k: int = POSITIVES) -> DataFrame:
    """Rows (anchor_id, positive_id, positive_score): each anchor's k best other rows of its label."""

    def search(block: pa.Table, asked: pa.Table) -> Iterator[tuple[int, int, int]]:
        ids, labels, vectors = matrix(block)
        codes = Codes.of(vectors)
        for anchor_id, label, anchor in zip(*matrix(asked)):
            found = best(vectors, ids, anchor, *codes.bounds(anchor), (labels == label) & (ids != anchor_id), k)
            yield from ((int(anchor_id), row, score) for score, row in found)

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return (meet(rows, anchors, search, "anchor_id long, positive_id long, positive_score long")
            .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= k).drop("nth"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, k: int = NEGATIVES, of: int = POSITIVES,
                   least: int = LEAST_SHARE, most: int = MOST_SHARE) -> DataFrame:
    """Hard negatives of each anchor and each of its ``of`` best positives.

    Both tables hold (id, label, vector) with whole-number components, no nulls
    and no repeated ids.  For a positive's score p, the k best rows of another
    label that score from ``least`` to ``most`` percent of p are returned as
    (anchor_id, positive_id, rank, negative_id, positive_score, negative_score);
    ties go to the smaller id.  There are no such scores if p is negative.  Each
    block of rows meets each block of anchors twice, once for either search.
    """
    pairs = positives(vectors, anchors, of).checkpoint()
    asked = (anchors.join(pairs.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_set("positive_score")).alias("goals")), "id"))

    def search(block: pa.Table, asked: pa.Table) -> Iterator[tuple[int, int, int, int]]:
        ids, labels, rows = matrix(block)
        codes = Codes.of(rows)
        for anchor_id, label, anchor, goals in zip(*matrix(asked), asked["goals"].to_pylist()):
            low, high = codes.bounds(anchor)
            for goal in goals:
                found = best(rows, ids, anchor, low, high, labels != label, k, -(-least * goal // 100), most * goal // 100)
                yield from ((int(anchor_id), goal, row, score) for score, row in found)

    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    found = (meet(vectors, asked, search, "anchor_id long, positive_score long, negative_id long, negative_score long")
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    return pairs.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def labelled_vectors(table: DataFrame) -> DataFrame:
    """Rows (id, label, vector) of a table (vec_id, label, embedding), with components as whole numbers of 1/256.

    Rows without an id or a label, null vectors and vectors with null or
    non-finite components are left out.  A repeated id counts once, with its
    smallest vector and the smallest label of those rows.
    """
    usable = table.where("label is not null")
    labels = usable.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min("label").cast("long").alias("label"))
    return scaled_vectors(usable).join(labels, "id").select("id", "label", "vector")


def mine(table: DataFrame, step: int = ANCHOR_STEP) -> DataFrame:
    """Hard negatives for every row of a table (vec_id, label, embedding) whose id is divisible by ``step``."""
    rows = labelled_vectors(table).checkpoint()
    return hard_negatives(rows, rows.where(F.col("id") % step == 0))
