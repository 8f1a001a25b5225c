"""Turn the documents table into token files for training.

Documents of bad quality go, one document of each group of near duplicates
stays, documents with benchmark passages go, the rest is mixed to the target
weights, and the result is written as token ids. Every stage reads what the
one before it wrote, so a run that fails can start again from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.decontamination import without_passages
from rollcall.llm.jaccard_join import keep_one_per_class
from rollcall.llm.mixing import mixed_documents
from rollcall.llm.quality import accepted_documents
from rollcall.llm.token_files import token_file_checksums
from rollcall.session import scratch_dir

# Share of the tokens that the mix keeps; no document is repeated.
MIX_SHARE = 0.8


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return accepted_documents(docs)


def keep_distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_per_class(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    taken = mixed_documents(docs, budget_share=MIX_SHARE, epochs=1)
    return docs.join(taken.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return token_file_checksums(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_distinct_documents),
    ("benchmark decontamination", drop_benchmark_documents),
    ("source mix", mix_to_weights),
    ("token ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the last stage's result."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
