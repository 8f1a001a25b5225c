"""One job per corpus operator: a function of the session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.decontamination import find_passages
from rollcall.llm.exact_search import nearest_embeddings
from rollcall.llm.jaccard_join import near_duplicate_classes
from rollcall.llm.language_id import document_languages
from rollcall.llm.license_scan import scan_licenses
from rollcall.llm.main_text import extract_main_text
from rollcall.llm.mixing import mixed_documents
from rollcall.llm.piece_counter import count_tokens
from rollcall.llm.quality import document_quality
from rollcall.llm.secret_scan import document_secrets
from rollcall.llm.token_files import token_file_checksums


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the documents' token ids to coded files; place, length and checksum of each as read back."""
    return token_file_checksums(_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents whose three-word shingles overlap by 90 percent or more."""
    return near_duplicate_classes(_table(spark, root, "documents"), shingle_words=3, percent=90)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in documents, with few edits."""
    return find_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and subword tokens of each document, and whether it exceeds a context window."""
    return count_tokens(_table(spark, root, "documents"))


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """License statements of each document."""
    return scan_licenses(_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth vector."""
    return nearest_embeddings(_table(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    return extract_main_text(_table(spark, root, "pages"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Documents to train on, and how often, for the general mix of forms, languages and sources."""
    return mixed_documents(_table(spark, root, "documents"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of each document."""
    return document_languages(_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document and whether it is good enough to keep."""
    return document_quality(_table(spark, root, "documents"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of each document, open and encoded."""
    return document_secrets(_table(spark, root, "documents"))
