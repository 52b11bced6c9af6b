"""Replacing tables, quarantining files, ranking the mart and reading databases in even ranges."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cinerank.operators.relational import join_back_average
from cinerank.plans import from_lines, warehouse
from cinerank.session import ensure_database
from cinerank.sources import tables
from cinerank.sources.published import publish_table


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("partition_by", [[], ["kind"]])
def test_a_failed_write_leaves_the_old_table(spark, partition_by):
    table = f"{ensure_database(spark)}.published_{len(partition_by)}"
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "007")], "id bigint, kind string")
    assert sorted(publish_table(rows, table, partition_by).select("id", "kind").collect()) == sorted(rows.collect())
    broken = rows.select((F.col("id") / F.when(F.col("id") < 3, 1).otherwise(F.raise_error(F.lit("made up")))).cast(
        "long").alias("id"), "kind")
    with pytest.raises(Exception, match="made up"):
        publish_table(broken, table, partition_by)
    assert Counter(spark.table(table).select("id", "kind").collect()) == Counter(rows.collect())
    # New rows may depend on the old ones and have other partitions.
    doubled = spark.table(table).select((F.col("id") * 2).alias("id"), F.concat("kind", "kind").alias("kind"))
    publish_table(doubled.select(*rows.columns), table, partition_by)
    assert Counter(map(tuple, spark.table(table).select("id", "kind").collect())) == Counter(
        [(2, "aa"), (4, None), (6, "007007")])
    assert publish_table(rows.withColumn("more", F.lit(1)), table, partition_by).count() == 3


def test_two_runs_quarantine_each_line_once(spark, sf001, odd):
    first = Counter(from_lines.reject_quarantine_job(spark, odd).collect())
    other = Counter(from_lines.reject_quarantine_job(spark, sf001).collect())
    assert first and other and Counter(from_lines.reject_quarantine_job(spark, sf001).collect()) == other
    table = spark.table("cinerank.quarantine")
    files = tables.film_lines(spark, sf001).select("file_name").union(tables.rating_lines(spark, sf001).select("file_name"))
    assert table.join(files.distinct(), "file_name", "left_semi").count() == other.total()


def test_a_search_for_all_rows_ranks_in_spans(spark, sf001):
    db = ensure_database(spark)
    ranked = warehouse.ranked_mart(tables.films(spark, sf001), tables.film_ratings(spark, sf001))
    warehouse.store_mart(ranked, f"{db}.spans", span_places=7)
    name = warehouse.register_search_function(spark, f"{db}.spans", "search_spans")
    every = warehouse.search_mart(spark, regexp="[a-m]", year_from=1950, name=name)
    rows = every.collect()
    by_genre = {}
    for r in sorted(rows, key=lambda r: (-r.avg_rating, -r.year, r.title, r.movie_id)):
        by_genre.setdefault(r.genre, []).append(r)
    assert rows and all([r["rank"] for r in found] == list(range(1, len(found) + 1)) for found in by_genre.values())
    first = warehouse.search_mart(spark, regexp="[a-m]", year_from=1950, n=3, name=name)
    assert Counter(first.collect()) == Counter(r for r in rows if r["rank"] <= 3)
    windows = [line for line in executed_plan(every).splitlines() if "Window [row_number()" in line]
    assert windows and all("genre" in line and "span" in line for line in windows)
    assert "WindowGroupLimit" in executed_plan(first)


def test_a_hot_film_is_spread_over_several_tasks(spark):
    """Ratings made up for the test: one film has two thirds of them."""
    ratings = spark.range(60_000).select(
        F.col("id").alias("user_id"), F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).cast("long").alias("movie_id"),
        (F.col("id") % 5 + 1).cast("double").alias("rating"), F.sha2(F.col("id").cast("string"), 256).alias("timestamp"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.shuffle.partitions": "16",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert "SortMergeJoin(skew=true)" in executed_plan(join_back_average(ratings))
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
