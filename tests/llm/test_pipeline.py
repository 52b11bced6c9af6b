"""The pipeline over a small collection, odd rows included."""

import os
from collections import Counter

import corpus_pipeline


def test_stages_only_remove_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.unionAll(spark.createDataFrame([(-1, None, None, None, None), (None, "", None, "", 0)], docs.schema))
    before = {tuple(row) for row in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        after = {tuple(row) for row in docs.collect()}
        assert after <= before and len(after) > 0.5 * len(before), name
        docs = spark.createDataFrame(list(after), docs.schema)
        before = after
    tokens = corpus_pipeline.encode_tokens(spark, docs, data_dir)
    written = docs.selectExpr("doc_id", "sha2(coalesce(text, ''), 256)")
    assert Counter(map(tuple, tokens.select("doc_id", "decoded_sha256").collect())) == Counter(map(tuple, written.collect()))


def test_documents_without_an_id_are_judged_one_by_one(spark, tmp_path):
    """A third of the documents lose their ids for the test, and as many share one."""
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    path = str(tmp_path / "documents")
    docs.selectExpr("case doc_id % 3 when 0 then null when 1 then -1 else doc_id end as doc_id",
                    "text", "doc_id % 3 as part").write.parquet(path)
    unnamed = spark.read.parquet(path)
    before = {row["part"]: row["count"] for row in unnamed.groupBy("part").count().collect()}
    for name in ("quality_classifier", "benchmark_decontamination"):
        left = dict(corpus_pipeline.STAGES)[name](spark, unnamed, data_dir)
        after = {row["part"]: row["count"] for row in left.groupBy("part").count().collect()}
        assert all(0.5 * before[part] < after.get(part, 0) < before[part] for part in before), (name, after)
