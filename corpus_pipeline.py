"""From raw documents to training tokens.

``run`` applies STAGES in order to the table ``documents`` of a folder.  Each
stage takes (spark, docs, data_dir) and returns a table that is written as
Parquet and read again as the ``docs`` of the next one.  All stages but the
last only remove documents and return the columns they were given.

Documents are told apart by doc_id and text together, so rows without an id, or
with the same one, are each judged by their own text.  Only rows that share both
stay or go together.  A null text counts as empty.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import byte_bpe, decontaminate, importance, quality_rules, simhash
from cinerank.session import run_folder


def _told_apart(docs: DataFrame) -> DataFrame:
    """Each row as ``document``, with its text and a ``row`` key; keys without an id sort last."""
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                   F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    return docs.select(F.struct("*").alias("document"), key.alias("row"), "text")


def _without(rows: DataFrame, removed: DataFrame) -> DataFrame:
    """The documents whose keys are not among the removed ones."""
    gone = removed.select(F.col("row").alias("removed")).distinct()
    return rows.join(gone, rows["row"] == gone["removed"], "left_anti").select("document.*")


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop junk and toxic documents: those outside the importance sample."""
    model = importance.fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    rows = _told_apart(docs)
    return _without(rows, importance.resample(rows, model, id_col="row").where("not kept"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the current rule policy."""
    rows = docs.select(F.struct("*").alias("document"), "text")
    return quality_rules.ledger(rows, "document").where(quality_rules.passes("v1")).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    rows = _told_apart(docs)
    return _without(rows, simhash.near_duplicates(rows, "row").where("row <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    rows = _told_apart(docs)
    return _without(rows, decontaminate.find_leaks(rows, benchmark, "row"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, n_tokens, packed token_ids and decoded_sha256.

    The digest is that of the text read back from the ids.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokens = byte_bpe.encode_texts(docs, file.read(), decode=True)
    return tokens.select("doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), "token_ids",
                         F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality_classifier", keep_good_text),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("token_ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, f"pipeline_{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
