"""Document fingerprints by one-permutation MinHash.

Every five-word shingle of a text is hashed once.  The hash picks one of
``BINS`` bins and a value, and each bin keeps its smallest value.  An empty bin
takes the value of a filled one, picked by a hash of the bin and the number of
the attempt (optimal densification), so that all bins can be compared.  Only the
low-order bits of each value are stored; the share of bins that agree by chance
is taken off again when two fingerprints are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.text import blocks, mix, split_words, word_hashes

SHINGLE_WORDS = 5
BINS = 512
BITS = 4
EMPTY = np.uint64(2**64 - 1)

_STEPS = np.random.default_rng(11).integers(1, 2**63, 64).astype(np.uint64) | np.uint64(1)


def shingle_hashes(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word shingle and the text it is from; a shorter text is one shingle."""
    words = split_words(texts)
    hashes = np.concatenate([word_hashes(words), np.zeros(shingle, np.uint64)])
    first = np.cumsum(words.count) - words.count
    number = np.arange(len(words.doc)) - first[words.doc]
    left = words.count[words.doc] - number          # words from here to the end of the text
    starts = np.flatnonzero((left >= shingle) | (number == 0))
    total = np.zeros(len(starts), np.uint64)
    for k in range(shingle):
        total += np.where(left[starts] > k, hashes[starts + k] * _STEPS[k], np.uint64(0))
    empty = np.flatnonzero(words.count == 0)
    return (mix(np.concatenate([total, np.zeros(len(empty), np.uint64)])),
            np.concatenate([words.doc[starts], empty]))


def fingerprints(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """A row of packed low-order bits for each text; equal texts have equal rows."""
    hashes, doc = shingle_hashes(texts, shingle)
    least = np.full(len(texts) * BINS, EMPTY, np.uint64)
    np.minimum.at(least, doc * BINS + (hashes % np.uint64(BINS)).astype(np.int64), hashes // np.uint64(BINS))
    least = least.reshape(-1, BINS)
    filled = least != EMPTY
    row, bin_ = np.nonzero(~filled)
    attempt = 0
    while len(row):
        attempt += 1
        number = bin_.astype(np.uint64) + np.uint64(attempt * BINS)
        pick = (mix(number * _STEPS[63]) % np.uint64(BINS)).astype(np.int64)
        found = filled[row, pick]
        least[row[found], bin_[found]] = least[row[found], pick[found]]
        row, bin_ = row[~found], bin_[~found]
    # Hashed anew for each bin, so that a value in many bins agrees by chance in a few of them, not in all or none.
    spread = mix(least + np.arange(BINS, dtype=np.uint64) * _STEPS[62])
    low = (spread & np.uint64(2**BITS - 1)).astype(np.uint8)
    return low[:, 0::2] << np.uint8(BITS) | low[:, 1::2]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the shingles behind each two rows, corrected for chance agreement."""
    differ = a ^ b
    same = ((differ >> BITS == 0).sum(axis=1) + (differ & (2**BITS - 1) == 0).sum(axis=1)) / BINS
    return np.clip((same - 0.5**BITS) / (1 - 0.5**BITS), 0.0, 1.0)


def with_next_document(docs: DataFrame) -> DataFrame:
    """``docs`` (id, text) as a table whose partitions are stretches of the id order, each followed by its successor.

    Column ``tail`` marks the row that follows a partition's last document: the
    first one of the next stretch, and of the whole table after the last.  The
    texts move once.  Rows without an id come first; rows of one id are ordered
    by a hash of their text.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.withColumns({"key": F.coalesce("id", F.lit(-2**63)), "same": F.xxhash64("text")})
    cuts = sorted(set(rows.approxQuantile("key", [k / parts for k in range(1, parts)], 0.2 / parts)))
    # One cut at least; what lies at or above a cut belongs to the stretch after it.
    stretches = Bucketizer(splits=[float("-inf"), *(cuts or [0.0]), float("inf")], inputCol="at", outputCol="stretch")
    rows = (stretches.transform(rows.withColumn("at", F.col("key").cast("double")))
            .withColumn("part", F.col("stretch").cast("int")).drop("at", "stretch"))
    firsts = sorted(rows.groupBy("part").agg(F.min(F.struct("key", "same"))).collect())   # one row for each partition
    heads = spark.createDataFrame([(first[0], first[1], firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)],
                                  "key long, same long, follows int")
    own = F.struct("part", F.lit(False).alias("tail"))
    copy = F.struct(F.col("follows").alias("part"), F.lit(True).alias("tail"))
    return (rows.join(F.broadcast(heads), ["key", "same"], "left")
            .select("id", "text", "key", "same", F.explode(
                F.when(F.col("follows").isNull(), F.array(own)).otherwise(F.array(own, copy))).alias("to"))
            .select("id", "text", "key", "same", "to.part", "to.tail")
            .repartitionById(parts, "part").sortWithinPartitions("part", "tail", "key", "same")
            .select("id", "text", "tail"))


def edit(text: str, following: str) -> str:
    """``text`` with its second half replaced by as many characters from the beginning of the ``following`` one."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every ``text`` and of an edited copy, and how alike they are.

    Columns: id, n_chars, edited_sha256, fingerprint, edited_fingerprint (both
    hexadecimal), near_edited and near_next, the likeness to the fingerprint of
    the edited copy and of the next document by id.  A null text counts as
    empty; empty texts are alike.  An empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for block in blocks(batches, each=BINS * 16):
            block = pa.RecordBatch.from_arrays([pa.concat_arrays([x, y]) for x, y in zip(last, block.columns)],
                                               names=block.schema.names) if last else block
            last = block.slice(block.num_rows - 1).columns
            n = block.num_rows - 1
            own = np.flatnonzero(~block.column(2).to_numpy(zero_copy_only=False)[:n])
            if not len(own):
                continue
            texts = block.column(1).to_pylist()
            edited = [edit(texts[k], texts[k + 1]) for k in own]
            marks = fingerprints(block.column(1))
            changed = fingerprints(pa.array(edited, pa.large_string()))
            yield pa.RecordBatch.from_arrays([
                block.column(0).take(pa.array(own)), pa.array([len(texts[k]) for k in own], pa.int64()),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
                pa.array([marks[k].tobytes().hex() for k in own]), pa.array([x.tobytes().hex() for x in changed]),
                pa.array(likeness(marks[own], changed)), pa.array(likeness(marks[own], marks[own + 1])),
            ], ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return with_next_document(rows).mapInArrow(
        run, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def run_document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, that of its edited copy, and their likeness."""
    return (compare_with_edits(spark.read.parquet(f"{root}/documents.parquet")).withColumnRenamed("id", "doc_id"))
