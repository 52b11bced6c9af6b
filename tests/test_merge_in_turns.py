"""Changes merged into the stored ratings in several turns, reading only the buckets they fall in."""

import re

import pytest
from pyspark.sql import functions as F

from cinerank import schemas
from cinerank.operators.merge import merge_changes
from cinerank.sources import tables
from cinerank.streaming import ratings_merge
from cinerank.streaming.common import feed, table_feed
from tests.checking import assert_same_rows


@pytest.mark.parametrize("compaction", [1, 10])
def test_changes_merged_in_turns_equal_one_merge(spark, sf001, scratch, monkeypatch, compaction):
    monkeypatch.setattr(ratings_merge, "CHANGES_PER_TURN", 2000)
    monkeypatch.setattr(ratings_merge, "BATCHES_PER_COMPACTION", compaction)
    ratings = tables.film_ratings(spark, sf001)
    buckets = ratings_merge.store_ratings(ratings, f"{scratch}/table")
    changes = feed(spark, table_feed(sf001, "rating_changes"), schemas.RATING_CHANGES)
    ratings_merge.merge_stream(spark, changes, f"{scratch}/table", f"{scratch}/stage", f"{scratch}/checkpoint", buckets)
    assert_same_rows(ratings_merge.stored_ratings(spark, f"{scratch}/table").collect(),
                     merge_changes(ratings, tables.rating_changes(spark, sf001)).collect())


@pytest.mark.parametrize("changes_per_turn", [1, 1000])
def test_only_buckets_with_changes_are_read(spark, scratch, monkeypatch, changes_per_turn):
    monkeypatch.setattr(ratings_merge, "CHANGES_PER_TURN", changes_per_turn)
    read, merge = [], ratings_merge.apply_winners
    monkeypatch.setattr(ratings_merge, "apply_winners", lambda rows, batch: read.append(rows) or merge(rows, batch))
    ratings = spark.range(600).selectExpr(
        "id % 100 AS user_id", "id % 3 AS movie_id", "3.0D AS rating", "IF(id < 300, NULL, '7') AS timestamp")
    buckets = ratings_merge.store_ratings(ratings, f"{scratch}/table")
    # Three pairs of one bucket change: more turns than buckets when each has one change.
    pairs = ratings.where(ratings_merge._bucket(buckets) == 5).select("user_id", "movie_id").distinct().limit(3)
    pairs.select(F.monotonically_increasing_id().alias("change_id"), "user_id", "movie_id", F.lit(4.5).alias("rating"),
                 F.lit("upsert").alias("op"), F.timestamp_seconds(F.lit(9)).alias("changed_at"),
                 F.timestamp_seconds(F.lit(9)).alias("received_at")).write.parquet(f"{scratch}/feed")
    ratings_merge.merge_stream(spark, feed(spark, f"{scratch}/feed", schemas.RATING_CHANGES), f"{scratch}/table",
                               f"{scratch}/stage", f"{scratch}/checkpoint", buckets)
    assert_same_rows(ratings_merge.stored_ratings(spark, f"{scratch}/table").collect(),
                     merge_changes(ratings, spark.read.parquet(f"{scratch}/feed")).collect())
    (rows,) = read
    (filters,) = re.findall(r"PartitionFilters: \[(.*?)\]", rows._jdf.queryExecution().executedPlan().toString())
    assert re.search(r"bucket#\d+ = 5\b", filters)
