"""Continuous merge of the rating change feed into the stored ratings table.

A streaming aggregation keeps, per (user, film) pair, the winning valid
change so far (latest ``changed_at``, then largest ``change_id``) as state.
In update mode each micro-batch emits the pairs it touched with their current
winner, so a change that arrives after a newer one for the same pair can
never override it.  ``foreachBatch`` then applies those winners to the stored
table.

The stored table is partitioned by a hash bucket of the pair, with about two
million rows a bucket; a batch rewrites only the buckets its pairs fall in
(staged first, then swapped in with dynamic partition overwrite).  Applying a winner twice gives the same
rows, so a replayed batch after a restart leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import schemas
from cinerank.operators.merge import BROADCAST_PAIRS_MAX, PAIR, apply_winners, valid_changes
from cinerank.plans.changes import MERGED_RATINGS_DUCKDB
from cinerank.session import run_folder
from cinerank.sources import tables
from cinerank.streaming.common import feed, path_exists, run_available, table_feed

# Rows per pair bucket the stored table aims at; the bucket count follows the
# starting table's size, so one bucket stays a modest rewrite at any scale.
ROWS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 16
# Changed pairs that are merged together.  They stay below the limit up to which they are
# broadcast, so that the stored ratings need no shuffle.
CHANGES_PER_TURN = BROADCAST_PAIRS_MAX * 9 // 10
# Each batch adds a file to the buckets that it touches; after so many they are joined.
BATCHES_PER_COMPACTION = 10
RATING_COLUMNS = ["user_id", "movie_id", "rating", "timestamp"]
MARKER_TYPES = [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "double"),
                ("timestamp", "string")]


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in PAIR]), F.lit(buckets)).cast("int")


def bucket_count(rows: int) -> int:
    """Buckets for a table of ``rows`` rows (at least MIN_BUCKETS)."""
    return max(MIN_BUCKETS, -(-rows // ROWS_PER_BUCKET))


def store_ratings(ratings: DataFrame, path: str) -> int:
    """Write the starting ratings table, bucketed by pair; returns the bucket count.

    Each bucket is written by one task, so a bucket holds about
    ROWS_PER_BUCKET rows at most.
    """
    buckets = bucket_count(ratings.count())
    (ratings.select(*RATING_COLUMNS).withColumn("bucket", _bucket(buckets)).repartition("bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(path))
    return buckets


def stored_ratings(spark: SparkSession, path: str) -> DataFrame:
    """The stored rating rows (bucket markers left out)."""
    return spark.read.parquet(path).filter(F.col("user_id").isNotNull()).select(*RATING_COLUMNS)


def merge_stream(spark: SparkSession, changes: DataFrame, table_path: str, staging: str,
                 checkpoint: str, buckets: int) -> None:
    """Apply every available change to the table at ``table_path``.

    ``buckets`` is the bucket count the table was stored with.
    """
    winners = (valid_changes(changes).groupBy(*PAIR).agg(
        F.max_by(F.struct("op", "rating", "changed_at", "change_id"),
                 F.struct("changed_at", "change_id")).alias("_w"))
        .select(*PAIR, "_w.op", "_w.rating", "_w.changed_at", "_w.change_id"))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("bucket", _bucket(buckets)).repartition("bucket").persist()
        # Buckets are merged in turns, each with so few changes that they can be broadcast.
        changes_in = {row["bucket"]: row["count"] for row in batch.groupBy("bucket").count().collect()}
        turns = min(buckets, -(-sum(changes_in.values()) // CHANGES_PER_TURN))
        for turn in sorted({bucket % turns for bucket in changes_in}):
            # Listed values let Spark skip the folders of all other buckets.
            in_turn = F.col("bucket").isin([bucket for bucket in changes_in if bucket % turns == turn])
            stage = f"{staging}/batch={batch_id}/turn={turn}-of-{turns}"
            # A stop while buckets are swapped in may have removed some of them, so a
            # replay must not read the table again: the finished stage has all rows.
            if not path_exists(spark, f"{stage}/_SUCCESS"):
                merged_buckets(batch.where(in_turn), in_turn).write.mode("overwrite").partitionBy("bucket").parquet(stage)
            rows = spark.read.parquet(stage)
            # Rows are staged by bucket and stay where they are; now and then a bucket's files become one.
            if batch_id % BATCHES_PER_COMPACTION == BATCHES_PER_COMPACTION - 1:
                rows = rows.repartition("bucket")
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket")
             .parquet(table_path))
        batch.unpersist()

    def merged_buckets(batch: DataFrame, in_turn: F.Column) -> DataFrame:
        """All rows of the buckets that the changes touch."""
        current = spark.read.parquet(table_path).where(in_turn & F.col("user_id").isNotNull())
        merged = apply_winners(current.select(*RATING_COLUMNS), batch).withColumn("bucket", _bucket(buckets))
        # A delete leaves a marker row (null ids), so that the partition overwrite also
        # replaces the old rows of a bucket that has no others now.
        markers = batch.where("op = 'delete'").select(
            *[F.lit(None).cast(t).alias(c) for c, t in MARKER_TYPES], "bucket")
        return merged.unionByName(markers)

    run_available(winners.writeStream.outputMode("update").foreachBatch(apply_batch), checkpoint)


def stream_ratings_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start from film_ratings, stream the change feed into it, return the final table."""
    folder = run_folder(spark, "stream_ratings_merge")
    table = f"{folder}/ratings"
    buckets = store_ratings(tables.film_ratings(spark, data_dir), table)
    changes = feed(spark, table_feed(data_dir, "rating_changes"), schemas.RATING_CHANGES)
    merge_stream(spark, changes, table, f"{folder}/staging", f"{folder}/checkpoint", buckets)
    return stored_ratings(spark, table)


# DuckDB check: the final table equals the batch merge of the whole feed.
STREAMED_RATINGS_DUCKDB = MERGED_RATINGS_DUCKDB
