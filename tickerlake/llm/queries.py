"""The operators applied to a folder of Parquet tables.

Every function takes ``(spark, data_dir)`` and returns a DataFrame over the
whole tables, with the columns that a report or a check needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm import bpe, exact_copies, html, licenses, mixing, near_duplicates, passages, pii, quality, topk, warc
from tickerlake.session import fresh_dir

BEST_MATCHES = 20


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that reviewers labelled as good."""
    return _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: token count, digest of the token ids and of the text decoded from them."""
    return bpe.round_trip_digests(_table(spark, data_dir, "documents"), bpe.vocabulary_path())


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: places of licence phrases, labels of the licences found and how free the terms are."""
    return licenses.license_scan(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the counts behind the quality rules and whether it is kept."""
    return quality.quality_metrics(_table(spark, data_dir, "documents"), trusted_documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every vector whose id is divisible by 20, among all other vectors."""
    vectors = topk.whole_vectors(_table(spark, data_dir, "embeddings"))
    return topk.top_k(vectors.where(F.col("id") % 20 == 0), vectors, BEST_MATCHES)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a mixture of the sources with flattened weights."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(documents)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts of direct identifiers, a digest of their places, and all spans with revealing terms."""
    found = pii.personal_spans(_table(spark, data_dir, "documents").select("doc_id", "text"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *map(count, pii.KINDS), F.sha2(listed(F.col("spans")), 256).alias("base_sha256"), listed(F.concat("spans", "terms")).alias("spans"))


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read these back and report each capture's payload and record type."""
    path = fresh_dir(spark, "warc")
    warc.write_archives(_table(spark, data_dir, "pages"), path)
    return warc.capture_payloads(warc.read_records(spark, path))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html.extract_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that another document repeats, small edits allowed."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its number of shingles and the smallest id among its near duplicates."""
    return near_duplicates.near_duplicate_components(_table(spark, data_dir, "documents"))


def exact_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the newest one with exactly the same text, which stays, and the number of copies."""
    return exact_copies.mark_exact_copies(_table(spark, data_dir, "documents").select("doc_id", "text"), keep="largest")
