"""All stages of the corpus pipeline on a small table with planted copies and benchmark passages."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir

COPIES, PASSAGES = 10_000, 20_000


def test_each_stage_takes_effect_on_what_the_one_before_kept(spark, scratch):
    folder = f"{data_dir()}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = spark.read.parquet(f"{folder}/benchmark.parquet").where("text is not null")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    # Documents made of four benchmark items each, so that they resemble no other document.
    quoting = items.groupBy((PASSAGES + F.floor(F.col("item_id") / 4)).alias("doc_id")).agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    planted = quoting.select("doc_id", "text", F.lit("en").alias("lang"), F.lit("web").alias("source"), F.length("text").cast("long").alias("n_chars"))
    copies = docs.withColumn("doc_id", F.col("doc_id") + COPIES)
    docs.unionByName(copies).unionByName(planted).write.parquet(f"{scratch}/documents.parquet")

    table = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = [{r.doc_id for r in table.select("doc_id").collect()}]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, table, scratch).write.parquet(f"{scratch}/{number}")
        after = spark.read.parquet(f"{scratch}/{number}")
        if number < len(corpus_pipeline.STAGES) - 1:
            assert after.columns == table.columns
        table = after
        kept.append({r.doc_id for r in table.select("doc_id").collect()})
        assert kept[-1] <= kept[-2]
    everything, good, distinct, clean, mixed, written = kept
    assert len(good) > len(everything) / 2
    assert any(COPIES <= i < PASSAGES for i in good) and not any(COPIES <= i < PASSAGES for i in distinct)
    assert any(i >= PASSAGES for i in distinct) and not any(i >= PASSAGES for i in clean)
    assert len(clean) > len({i for i in distinct if i < COPIES}) * 0.9
    assert written == mixed and 0 < len(mixed) < len(clean)
    assert sorted(corpus_pipeline.run(spark, scratch).collect()) == sorted(table.collect())
