"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Both hold the words most common in ordinary text; the toxic one also holds the
word beginnings that toxic documents use far more often.  A text is cut into windows, each window is compressed with
both, and the bytes that the toxic dictionary saves are turned into a
probability by thresholds calibrated on documents that neither dictionary saw.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalflow.llm.frames import fold, with_row
from pedalflow.session import work_dir

WINDOW_WORDS = 24
COMMON_WORDS = 30
SEGMENTS = 400
CONTRAST = 0.125        # correlation of a word beginning with toxicity from which the toxic dictionary holds it
SEGMENT_CHARS = (4, 10)
SAMPLE_ROWS = 10_000    # labelled documents of each kind at most that a model is fitted on
GAINS = (1, 2, 3, 4, 6)     # bytes saved in a window
FEATURES = len(GAINS) + 3


@dataclass
class ToxicityModel:
    """Contents of the two dictionaries and the calibration of what they tell apart."""

    ordinary: bytes
    toxic: bytes
    weights: np.ndarray

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        """One compressor for each dictionary, set up for short windows."""
        made = []
        for content in (self.ordinary, self.toxic):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            how = zstandard.ZstdCompressionParameters(
                format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_dict_id=0,
                window_log=12, hash_log=10, chain_log=12, search_log=5, min_match=5, target_length=16,
                strategy=zstandard.STRATEGY_BTOPT)
            known.precompute_compress(compression_params=how)
            made.append(zstandard.ZstdCompressor(dict_data=known, compression_params=how))
        return made[0], made[1]


def features(text: str | None, pair: tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]) -> list[float]:
    """What the window lengths of one text say: a constant, the largest gain, windows by gain, all windows."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    ordinary, toxic = pair[0].compress, pair[1].compress
    gains = []
    for begin in range(0, len(words), WINDOW_WORDS):
        window = b" %b " % b" ".join(words[begin:begin + WINDOW_WORDS])
        gains.append(len(ordinary(window)) - len(toxic(window)))
    counts = [len(gains), *(sum(gain >= least for gain in gains) for least in GAINS)]
    return [1.0, float(min(max(gains, default=0), 12)), *map(math.log1p, counts)]


def _segments(text: str | None) -> tuple[set[str], set[str]]:
    words = set((text or "").lower().split())
    low, high = SEGMENT_CHARS
    return words, {w[:k] if len(w) >= low else f"{w} " for w in words for k in range(low, max(low, min(len(w), high)) + 1)}


def count_segments(docs: DataFrame) -> DataFrame:
    """In how many toxic and ordinary texts each word (``whole``) and each word beginning occurs.

    A word too short for a beginning counts as one with the space after it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, starts = _segments(text)
                found.update((x, True, toxic) for x in words)
                found.update((x, False, toxic) for x in starts)
            segment, whole, toxic = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(segment, pa.string()), pa.array(whole, pa.bool_()), pa.array(toxic, pa.int32()),
                 pa.array(found.values(), pa.int64())], ["segment", "whole", "toxic", "n"])

    return (docs.select("text", F.col("toxic").cast("int")).mapInArrow(
                count, "segment string, whole boolean, toxic int, n long")
            .groupBy("segment", "whole").agg(F.sum(F.expr("if(toxic = 1, n, 0)")).alias("toxic"),
                                             F.sum(F.expr("if(toxic = 1, 0, n)")).alias("ordinary")))


def _strongest(rows: list) -> bytes:
    """The telling segments, without those that a longer one nearly always continues, the most frequent last."""
    longest: dict[str, int] = {}
    kept = []
    for row in sorted(rows, key=lambda r: (-len(r["segment"]), r["segment"])):
        if longest.get(row["segment"], 0) < 0.9 * row["toxic"]:
            kept.append(row)
        for k in range(1, len(row["segment"])):
            start = row["segment"][:k]
            longest[start] = max(longest.get(start, 0), row["toxic"])
    kept.sort(key=lambda r: (r["toxic"], r["segment"]))
    return "".join(f" {r['segment']}" for r in kept[-SEGMENTS:]).encode()


def train(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on labelled documents outside fold 0: folds 1 to 3 make the dictionaries, fold 4 calibrates.

    Of each kind at most ``SAMPLE_ROWS`` documents are used, chosen by a hash
    of their id; calibration weighs them by how many labels of their kind each
    stands for, so that scores mean the same however large the corpus is.
    Repeated texts count once.  With only one kind of label, all texts get the
    same score.
    """
    known = (labels.where("toxic is not null and doc_id is not null").withColumn("fold", fold()).where("fold <> 0")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.first("fold").alias("fold")))
    known = known.checkpoint()
    totals = {r["kind"]: r["count"] for r in known.groupBy((F.col("toxic") == 1).alias("kind")).count().collect()}
    order = F.xxhash64("doc_id")
    chosen = (known.where("toxic = 1").orderBy(order, "doc_id").limit(SAMPLE_ROWS)
              .union(known.where("toxic <> 1").orderBy(order, "doc_id").limit(SAMPLE_ROWS)))
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").checkpoint()
    sample = (rows.where("fold < 4").withColumn("same", F.xxhash64("text")).dropDuplicates(["same"]))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_ordinary = sizes.get(1, 0), sum(n for kind, n in sizes.items() if kind != 1)
    if not n_toxic or not n_ordinary:
        rate = n_toxic / max(n_toxic + n_ordinary, 1)
        return ToxicityModel(b"", b"", np.array([math.log((rate + 0.01) / (1.01 - rate))] + [0.0] * (FEATURES - 1)))
    counts = count_segments(sample).checkpoint()
    share = (F.col("toxic") + F.col("ordinary")) / (n_toxic + n_ordinary)
    strength = ((F.col("toxic") / n_toxic - F.col("ordinary") / n_ordinary)
                / F.sqrt(share * (1 - share + 1e-9) * (1 / n_toxic + 1 / n_ordinary)))
    starts = counts.where("not whole and toxic + ordinary > 2").withColumn("strength", strength)
    least = max(4.0, CONTRAST * math.sqrt(n_toxic + n_ordinary))
    telling = (starts.where(F.col("strength") > least).orderBy(F.desc("strength"), "segment")
               .limit(4 * SEGMENTS).collect())
    common = counts.where("whole").orderBy(F.desc("ordinary"), "segment").limit(COMMON_WORDS).collect()
    shared = " ".join(["", *(r["segment"] for r in reversed(common)), ""]).encode()
    own = _strongest(telling)
    # Both of one length, so that common words cost the same.
    model = ToxicityModel(b"\1" * len(own) + shared, own + shared, np.zeros(FEATURES))
    held = with_features(rows.where("fold = 4").select("doc_id", "text", "toxic"), model)
    held = held.select("features", "row.toxic").toArrow()
    if held.num_rows:
        toxic = held["toxic"].to_numpy() == 1
        stands_for = [max(totals.get(kind, 0) / SAMPLE_ROWS, 1.0) for kind in (False, True)]
        model.weights = calibrate(np.array(held["features"].to_pylist()), toxic, np.take(stands_for, toxic.astype(int)))
    return model


def calibrate(x: np.ndarray, y: np.ndarray, times: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression weights by Newton's method; each row counts in proportion to ``times``."""
    weights, times = np.zeros(x.shape[1]), times / times.mean()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (times * (y - p)) - ridge * weights
        step = np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1]), slope)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def with_features(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Columns (row, features) for every row of ``docs``."""
    rows = with_row(docs)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = model.compressors()
        for batch in batches:
            found = [features(x.as_py(), pair) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.list_(pa.float64()))],
                                             ["row", "features"])

    schema = T.StructType([rows.schema["row"], T.StructField("features", T.ArrayType(T.DoubleType()))])
    return rows.mapInArrow(measure, schema)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Columns (row, score) for every row of ``docs``: how likely its ``text`` is toxic, 0 to 1; null counts as empty."""
    total = sum((F.col("features")[k] * float(w) for k, w in enumerate(model.weights)), F.lit(0.0))
    return with_features(docs, model).select("row", (1 / (1 + F.exp(-total))).alias("score"))


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document; ``held_out`` marks those that no model saw."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    work_dir(spark)
    model = train(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return (score(documents, model).select("row.doc_id", "score")
            .select("doc_id", (fold() == 0).alias("held_out"), "score",
                    F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")))
