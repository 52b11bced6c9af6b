"""Folder tables as feeds, stops in the middle of a swap, exact CSV text and repeated merges."""

import os
from types import SimpleNamespace

import pytest

from cinerank import schemas, session
from cinerank.operators.merge import merge_changes
from cinerank.sources import tables
from cinerank.streaming import change_ingest, daily_change_counts, ratings_merge, top_rated_stream
from cinerank.streaming.common import feed, table_feed
from tests.checking import assert_same_rows


@pytest.fixture(scope="module")
def folder_tables(spark, tmp_path_factory):
    """The smallest data set with its feeds stored as folders of several part files."""
    source = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    target = str(tmp_path_factory.mktemp("parts"))
    for name in ("films", "film_ratings", "rating_changes"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{target}/{name}.parquet")
    return source, target


@pytest.mark.parametrize("job", [
    change_ingest.stream_change_ingest_job, daily_change_counts.stream_daily_change_counts_job,
    ratings_merge.stream_ratings_merge_job, top_rated_stream.stream_top_rated_job])
def test_streams_read_folder_tables_like_files(spark, folder_tables, job):
    one_file, parts = (job(spark, data_dir).collect() for data_dir in folder_tables)
    assert one_file
    assert_same_rows(one_file, parts)


def test_streamed_merge_survives_a_stop_while_buckets_are_swapped(spark, folder_tables, scratch):
    """A stop after a bucket was removed: the table loses it, and the batch runs again."""
    data_dir = folder_tables[0]
    ratings = tables.film_ratings(spark, data_dir)
    buckets = ratings_merge.store_ratings(ratings, f"{scratch}/table")

    def merge(checkpoint):
        stream = feed(spark, table_feed(data_dir, "rating_changes"), schemas.RATING_CHANGES)
        ratings_merge.merge_stream(spark, stream, f"{scratch}/table", f"{scratch}/stage", checkpoint, buckets)

    merge(f"{scratch}/first")
    kept = spark.read.parquet(f"{scratch}/table").where("bucket <> 1")
    kept.write.partitionBy("bucket").parquet(f"{scratch}/stopped")
    os.rename(f"{scratch}/table", f"{scratch}/whole")
    os.rename(f"{scratch}/stopped", f"{scratch}/table")
    merge(f"{scratch}/second")
    assert_same_rows(ratings_merge.stored_ratings(spark, f"{scratch}/table").collect(),
                     merge_changes(ratings, tables.rating_changes(spark, data_dir)).collect())


def test_a_cluster_needs_shared_folders():
    cluster = SimpleNamespace(sparkContext=SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(RuntimeError, match="shared"):
        session.require_local(cluster, "needs a shared folder")
    session.require_local(SimpleNamespace(sparkContext=SimpleNamespace(master="local[4]")), "")
