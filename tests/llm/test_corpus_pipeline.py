"""The corpus pipeline: each stage's decisions take effect."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.sources.lake import read_table


def test_stages_pass_documents_on(spark, mid_dir, scratch):
    docs = read_table(spark, f"{mid_dir}/documents.parquet")
    labels = {r["doc_id"]: r["toxic"] for r in read_table(spark, f"{mid_dir}/labels.parquet").collect()}
    toxic, clean = ({d for d, label in labels.items() if label == value} for value in (1, 0))
    columns, rows = docs.columns, docs.count()
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, mid_dir).write.parquet(f"{scratch}/{number}")
        docs = read_table(spark, f"{scratch}/{number}")
        kept[name] = docs.select("doc_id").distinct().count()
        if name != "tokens":
            assert docs.columns == columns
        if name == "toxicity":
            left = {r["doc_id"] for r in docs.select("doc_id").collect()}
            assert len(toxic & left) <= 0.1 * len(toxic)
            assert len(clean & left) >= 0.97 * len(clean)
        if name in ("exact copies", "near copies"):
            assert docs.count() == docs.select("text").distinct().count()
    assert rows > kept["toxicity"] > kept["exact copies"] > kept["near copies"] >= kept["source mix"] == kept["tokens"] > 0
    assert docs.filter("n_tokens != size(ids)").isEmpty()


def test_odd_documents_pass_all_stages(spark, small_dir, scratch):
    """Made up for the test: NULLs, repeated rows, a clashing column, and no documents at all."""
    docs = read_table(spark, f"{small_dir}/documents.parquet").withColumn("toxicity", F.lit("kept"))
    odd = spark.createDataFrame([(900_001, None), (900_002, None), (900_003, ""), (900_004, "one word"), (900_004, "one word")], "doc_id long, text string")
    for case, rows in {"odd": docs.unionByName(odd, allowMissingColumns=True), "empty": docs.limit(0)}.items():
        for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
            stage(spark, rows, small_dir).write.parquet(f"{scratch}/{case}-{number}")
            rows = read_table(spark, f"{scratch}/{case}-{number}")
            if name != "tokens":
                assert rows.columns == docs.columns
            if name == "near copies":
                ids = [r["doc_id"] for r in rows.filter("doc_id > 900000").collect()]
                assert len(ids) == len(set(ids)) and (900_004 in ids) == (case == "odd")
        assert rows.isEmpty() == (case == "empty")


def test_tokens_need_one_python_worker_at_a_time(spark, small_dir):
    docs = read_table(spark, f"{small_dir}/documents.parquet")
    tokens = corpus_pipeline.tokenize(spark, docs, small_dir)
    assert tokens.count() == docs.count()
    assert tokens._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
