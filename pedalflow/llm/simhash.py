"""Near-duplicate groups by SimHash and covering locality-sensitive hashing.

A fingerprint bit is the majority vote of the XXH64 values of a text's word
shingles.  Fingerprints within ``radius`` bits are linked without comparing
all pairs: every bit position gets a vector of radius + 1 bits, and each
non-zero vector v gives a table that keeps the positions with an odd inner
product.  Up to ``radius`` positions leave some v orthogonal to all their
vectors, so two fingerprints that differ there meet in that table for certain.

Only distinct fingerprints are looked at, so exact copies cost nothing.  A
bucket with too many of them for one task is covered again over the bits its
members do not share, until its parts are small; no pair is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.components import connected_components
from pedalflow.session import work_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BUCKET_LIMIT = 1024


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The 64-bit fingerprint of one text, as a signed number; 0 without words."""
    joined = b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split())
    if not joined:
        return 0
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32).tolist()
    starts, ends = [0, *(x + 1 for x in spaces)], [*spaces, len(joined)]
    digest = xxhash.xxh64_intdigest
    if len(starts) < shingle:
        hashes = [digest(joined, seed)]
    else:
        hashes = [digest(joined[a:b], seed) for a, b in zip(starts, ends[shingle - 1:])]
    packed = np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)
    votes = np.zeros(64, np.int64)
    for part in range(0, len(packed), 1 << 16):
        votes += np.unpackbits(packed[part:part + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(packed)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row (id, fingerprint as long) for each row of ``docs``; a null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array([fingerprint(x.as_py(), shingle) for x in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), marks], ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(score, "id long, fingerprint long")


def covering_masks(radius: int, turn: int = 0) -> list[int]:
    """Bit masks such that any two values within ``radius`` bits agree on all bits of one of them."""
    vectors = 2 ** (radius + 1) - 1
    order = np.random.default_rng(turn).permutation(64)
    of = {int(bit): k % vectors + 1 for k, bit in enumerate(order)}
    return [sum(1 << bit for bit, vector in of.items() if (vector & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def _bucket_links(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links within one bucket."""
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
    free = np.ones(len(values), bool)
    for root in range(len(values)):
        if not free[root]:
            continue
        free[root], wave = False, np.array([root])
        while len(wave):
            wave = np.flatnonzero(near[wave].any(axis=0) & free)
            free[wave] = False
            yield from ((int(values[root]), int(values[x])) for x in wave)


def links(values: DataFrame, radius: int = MAX_BITS, bucket_limit: int = BUCKET_LIMIT) -> DataFrame:
    """Links (a, b) that connect the same distinct ``fingerprint`` values as all pairs within ``radius`` bits do."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                found = list(_bucket_links(np.array(members.as_py(), np.int64), radius))
                a, b = zip(*found) if found else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    found, todo, turn = [], values.select("fingerprint", F.lit(0).cast("long").alias("shared")), 0
    while True:
        masks = F.array(*(F.lit(_signed(x)).cast("long") for x in covering_masks(radius, turn)))
        rows = (todo.select("fingerprint", "shared", F.explode(masks).alias("mask"))
                .select("fingerprint", F.col("shared").bitwiseOR(F.col("mask")).alias("shared"))
                .distinct() if turn else
                todo.select("fingerprint", F.explode(masks).alias("shared")))
        rows = rows.withColumn("kept", F.col("fingerprint").bitwiseAND(F.col("shared")))
        sizes = (rows.groupBy("shared", "kept")
                 .agg(F.count("*").alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
                 .where("n > 1").checkpoint())
        found.append(sizes.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))
                     .select("a", "b"))
        crowded = rows.join(sizes.where("n > 2").select("shared", "kept", "n"), ["shared", "kept"])
        found.append(crowded.where(F.col("n") <= bucket_limit).groupBy("shared", "kept")
                     .agg(F.collect_list("fingerprint").alias("members")).select("members")
                     .mapInArrow(pairs, "a long, b long"))
        if sizes.where(F.col("n") > bucket_limit).isEmpty():
            return reduce(DataFrame.union, found).distinct()
        todo = crowded.where(F.col("n") > bucket_limit).select("fingerprint", "shared").checkpoint()
        turn += 1


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Rows (id, fingerprint, component) for each row of ``docs``.

    ``component`` is the smallest id that links of at most ``radius`` differing
    bits reach.  Texts without words have fingerprint 0 and are linked like any
    other.  Repeated rows give repeated results.  Rows without an id take part
    in the linking but never name a group; a group of only such rows has a null
    component.  An empty table gives an empty result.
    """
    work_dir(docs.sparkSession)
    marked = fingerprints(docs, id_column, text_column, shingle).checkpoint()
    values = marked.groupBy("fingerprint").agg(F.min("id").alias("least"))
    groups = connected_components(links(values, radius))
    named = (values.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("root")))
    roots = named.groupBy("root").agg(F.min("least").alias("component"))
    named = named.join(roots, "root").select("fingerprint", "component")
    return marked.join(named, "fingerprint").select("id", "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without all but the smallest ``doc_id`` of each near-duplicate group.

    Of rows that repeat one kept ``doc_id`` a single one stays.  Rows without a
    ``doc_id`` can't be told apart and all stay.
    """
    groups = near_duplicate_groups(docs, shingle=shingle, radius=radius)
    ids = (groups.where("id is not null").groupBy("id")
           .agg(F.min("component").alias("component"), F.count("*").alias("n")).checkpoint())
    gone = ids.where("component <> id or n > 1").select(F.col("id").alias("_gone"))
    kept = docs.join(gone, docs["doc_id"].cast("long") == gone["_gone"], "left_anti")
    repeated = ids.where("component = id and n > 1").select(F.col("id").alias("_again"))
    if repeated.isEmpty():
        return kept
    again = docs.join(repeated, docs["doc_id"].cast("long") == repeated["_again"], "left_semi")
    return kept.union(again.dropDuplicates(["doc_id"]))


def run_near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group's smallest ``doc_id``."""
    found = near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))
