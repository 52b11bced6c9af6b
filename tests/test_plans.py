"""Plan shapes and cross-route equivalences."""

from __future__ import annotations

import random

from cinerank.params import SearchParams
from cinerank.plans.catalogue import top_rated
from cinerank.plans.film_columns import explode_genres_job, join_theta_positions_job
from cinerank.sources import tables
from tests.checking import assert_same_rows


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_shape(spark, sf001):
    df = top_rated(tables.films(spark, sf001), tables.film_ratings(spark, sf001), SearchParams(n=5))
    plan = executed_plan(df)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "film_ratings" in line]
    initial = plan.split("== Initial Plan ==")[-1]
    assert initial.count("film_ratings.parquet") == 1 and len(scans) >= 1
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "partial_avg" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_exploded_tokens_equal_series_join(spark, sf001):
    a = explode_genres_job(spark, sf001).collect()
    b = join_theta_positions_job(spark, sf001).collect()
    assert_same_rows(a, b)


def test_ratings_scan_prunes_columns_for_means(spark, sf001):
    from cinerank.operators.relational import mean_ratings

    plan = executed_plan(mean_ratings(tables.film_ratings(spark, sf001)))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)" in plan


def test_dataframe_search_agrees_with_mart_function_under_matching_options(spark, sf001):
    from cinerank.plans.warehouse import build_mart_job, register_search_function, search_mart
    from cinerank.session import ensure_database

    build_mart_job(spark, sf001)
    register_search_function(spark, f"{ensure_database(spark)}.mart")
    films, ratings = tables.films(spark, sf001), tables.film_ratings(spark, sf001)
    for pattern, n in (("night", 3), ("the", 2), ("a", 0)):
        params = SearchParams(regexp=pattern, ignore_case=True, n=n, round_to=4, keep_yearless=True)
        a = top_rated(films, ratings, params).select("genre", "title", "year", "avg_rating").collect()
        b = search_mart(spark, regexp=pattern, n=n).select("genre", "title", "year", "avg_rating").collect()
        assert_same_rows(a, b)
