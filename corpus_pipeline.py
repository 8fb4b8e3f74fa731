"""From raw documents to token ids: the stages of a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one
before kept. Between stages the documents are written as Parquet, so a failed
stage starts again from stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlake.llm import bpe, mixing, near_duplicates, pii, quality
from tickerlake.llm.queries import trusted_documents
from tickerlake.session import fresh_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs, trusted_documents(spark, data_dir))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    return pii.without_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in an order that interleaves the sources by weight."""
    return mixing.in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document's token ids and its ``position`` in the mixture."""
    return bpe.encode_documents(mixing.with_stored_position(docs), bpe.vocabulary_path(), keep=("position",))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", one_of_each_group),
    ("personal data", redact_personal_data),
    ("source mixture", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``; return the last one's rows."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
