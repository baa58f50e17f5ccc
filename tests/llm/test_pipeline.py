"""The whole corpus pipeline over a small table with planted copies and benchmark passages."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_pipeline_drops_copies_and_benchmark_texts_and_shards_the_rest(spark, scratch):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir('sf0.001')}/benchmark.parquet")
    item = benchmark.where("length(text) > 60").orderBy("item_id").first().text
    good = docs.where(F.length("text") > 600).orderBy("doc_id")
    # Made-up rows: copies of good documents, two that hold a benchmark item, and one without any value but its id.
    copied = good.limit(20).withColumn("doc_id", F.col("doc_id") + 1_000_000)
    leaking = good.limit(2).withColumn("doc_id", F.col("doc_id") + 2_000_000).withColumn("text", F.concat(F.reverse("text"), F.lit(f" {item} "), F.reverse("text")))
    empty = docs.limit(1).select(*(F.lit(3_000_000 if c == "doc_id" else None).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))
    docs.unionByName(copied).unionByName(leaking).unionByName(empty).write.parquet(f"{scratch}/documents.parquet")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")

    made = corpus_pipeline.run(spark, scratch)
    assert made.columns == [*docs.columns, "shard"]
    rows = made.select("doc_id", "text", "shard").collect()
    assert rows and all(0 <= r.shard < 24 for r in rows)
    kept = {r.doc_id: r.text for r in rows}
    assert max(Counter(kept.values()).values()) == 1
    assert not any(item in text for text in kept.values())
    assert 3_000_000 not in kept
    assert len({(r.doc_id, r.shard) for r in rows}) == len(kept)  # repeated rows stay together
