"""Token counts for every context limit, from one exact histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.llm.byte_bpe import PATTERN, read_ranks
from pedalflow.session import work_dir

SPAN = 1024     # lengths that are summed together before sums over all lengths


def length_histogram(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """Rows (length, documents): how many ``text`` values have each encoded length; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("lengths", pat_str=pattern, mergeable_ranks=shared.value, special_tokens={})
        for batch in batches:
            sizes = [len(coder.encode_to_numpy(x.as_py() or "", allowed_special=set(), disallowed_special=()))
                     for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["length"])

    return (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(measure, "length long")
            .groupBy("length").agg(F.count("*").alias("documents")))


def context_totals(histogram: DataFrame) -> DataFrame:
    """What each length means as a context limit, one row per length of the histogram.

    ``longer_documents`` and ``longer_tokens`` count the documents that are at
    least that long, ``kept_tokens`` all tokens that remain if every document is
    cut at that length, and ``share_within`` the share of documents that are at
    most that long, which answers quantiles.  Sums over longer documents are
    made within spans of lengths first, then over the spans.
    """
    tokens = F.col("length") * F.col("documents")
    rows = histogram.withColumns({"span": F.floor(F.col("length") / SPAN), "tokens": tokens})
    later = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    spans = (rows.groupBy("span").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
             .select("span", *(F.coalesce(F.sum(x).over(later), F.lit(0)).alias(f"later_{x}") for x in "dt"),
                     *(F.sum(x).over(everything).alias(f"all_{x}") for x in "dt")))
    within = Window.partitionBy("span").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.select("span", "length", "documents",
                         F.sum("documents").over(within).alias("d"), F.sum("tokens").over(within).alias("t"))
    return (summed.join(spans, "span")
            .select("length", "documents", (F.col("d") + F.col("later_d")).alias("longer_documents"),
                    (F.col("t") + F.col("later_t")).alias("longer_tokens"), "all_d", "all_t")
            .select("length", "documents", "longer_documents", "longer_tokens",
                    (F.col("all_t") - F.col("longer_tokens") + F.col("length") * F.col("longer_documents"))
                    .alias("kept_tokens"),
                    (1 - (F.col("longer_documents") - F.col("documents")) / F.col("all_d")).alias("share_within")))


def run_token_length_totals(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Totals of the documents' encoded lengths for every context limit that occurs as a length."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    work_dir(spark)
    # Saved, since the totals use the histogram twice and each use would encode all documents.
    return context_totals(length_histogram(documents, read_ranks(tokenizer_dir)).checkpoint())
