"""Approximate catalogue statistics from mergeable sketches.

Each estimate is a partial aggregate: map tasks build small sketches, the
shuffle carries sketches instead of ratings, and a hot film or genre costs one
sketch per task.

* distinct raters per genre: one HyperLogLog sketch of user ids per film,
  unioned over the films of each genre;
* median rating per film: Spark's quantile summaries (``percentile_approx``);
* most-rated films: per-film vote counts combined map-side, then the top ten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions import usable_genres
from cinerank.operators.relational import counted_ratings
from cinerank.sources import tables

# HLL sketch size: 2^14 registers, about 0.8% relative standard error.
HLL_LG_K = 14
# Quantile accuracy: rank error at most 1/10,000 of a film's votes.
QUANTILE_ACCURACY = 10_000
MEDIAN_MIN_VOTES = 100


def approx_distinct_raters_per_genre(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """(genre, raters): estimated distinct users who rated a film of the genre."""
    per_film = (counted_ratings(ratings).groupBy("movie_id")
                .agg(F.hll_sketch_agg("user_id", HLL_LG_K).alias("_users")))
    genres = films.select("movie_id", F.explode(usable_genres("genres")).alias("genre"))
    per_genre = genres.join(per_film, "movie_id", "inner").groupBy("genre").agg(
        F.hll_union_agg("_users").alias("_users"))
    return per_genre.select("genre", F.hll_sketch_estimate("_users").cast("double").alias("raters"))


def approx_median_rating_per_film(ratings: DataFrame,
                                  min_votes: int = MEDIAN_MIN_VOTES) -> DataFrame:
    """(movie_id, votes, median) for films with at least ``min_votes`` counted ratings."""
    stats = counted_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("votes"),
        F.percentile_approx("rating", 0.5, QUANTILE_ACCURACY).alias("median"))
    return stats.filter(F.col("votes") >= min_votes).select("movie_id", "votes", "median")


def approx_most_rated_films(ratings: DataFrame, k: int = 10) -> DataFrame:
    """(movie_id, votes): the k films with the most counted ratings.

    Vote counts combine map-side, so the single pass over the ratings ships
    one (film, count) row per task and film; only the final k rows reach the
    driver-facing result.
    """
    votes = counted_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("votes"))
    top = votes.orderBy(F.col("votes").desc(), F.col("movie_id").asc()).limit(k)
    return top.select("movie_id", F.col("votes").cast("double").alias("votes"))


def approx_distinct_raters_per_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_raters_per_genre(tables.films(spark, data_dir),
                                            tables.film_ratings(spark, data_dir))


def approx_median_rating_per_film_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_median_rating_per_film(tables.film_ratings(spark, data_dir))


def approx_most_rated_films_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_most_rated_films(tables.film_ratings(spark, data_dir))
