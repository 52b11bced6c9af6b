"""Merging deliveries into the catalogue, and splitting ratings into current and other rows."""

from __future__ import annotations
from cinerank.plans.rating_periods import current_ratings_load_job
from cinerank.sources import tables


def test_every_rating_row_is_current_or_set_aside(spark, odd):
    current = current_ratings_load_job(spark, odd)
    aside = spark.table("cinerank.ratings_set_aside")
    ratings = tables.film_ratings(spark, odd)
    columns = ["user_id", "movie_id", "rating"]
    both = current.select(*columns).unionByName(aside.select(*columns))
    assert both.exceptAll(ratings.select(*columns)).isEmpty()
    assert both.count() == ratings.count()
    assert {r.reason for r in aside.select("reason").distinct().collect()} <= {"bad_rating", "superseded"}
