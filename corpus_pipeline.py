"""Prepare a training corpus from raw documents.

Text that isn't fluent goes, one document of each group of near-duplicates
stays, secrets are blanked out, sources are mixed to their target weights in
training order, and the result is encoded.  Each stage is saved before the next
one reads it, so that a lost executor costs one stage at most; then the stage
before goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm import byte_bpe, curriculum, kneser_ney, secrets, simhash
from pedalflow.session import new_work_path, remove_own_folder


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the language model of trusted text doesn't reject."""
    return kneser_ney.keep_fluent(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets replaced by a mark."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, each with its ``position`` in training."""
    return curriculum.mixed_documents(docs, "position")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its ``position`` in training."""
    return byte_bpe.encode(docs, byte_bpe.read_ranks(), byte_bpe.PATTERN, "doc_id", "source", "position").select(
        "row.doc_id", "row.source", "row.position", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_fluent),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables, in training order."""
    docs, last = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if last:
            remove_own_folder(spark, last)
        last = path
    return docs.orderBy("position", "doc_id")
