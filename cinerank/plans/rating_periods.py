"""Ratings over time: the one current rating per user and film, and the full
history with the period in which each rating was valid.

Both jobs work per (user, film) pair.  Winners are aggregates, which combine on
the map side, so repeated rows of a busy film or user never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.functions import event_time, is_counted
from cinerank.operators.merge import PAIR, valid_changes
from cinerank.plans.changes import replace_atomically
from cinerank.session import ensure_database, materialize, run_folder
from cinerank.sources import tables


def split_current(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current, set_aside): one counted rating per pair, and every other row.

    The current rating is the latest one (an unreadable time is the oldest),
    ties going to the higher rating.  Rows set aside carry the reason
    ``bad_rating`` or ``superseded``; together both parts hold each input row once.
    """
    counted = ratings.where(is_counted()).select(*PAIR, "rating", "timestamp", event_time().alias("rated_at"))
    current = counted.groupBy(*PAIR).agg(F.max(F.struct("rated_at", "rating")).alias("latest")).select(
        *PAIR, "latest.rating", "latest.rated_at")

    # Only pairs with several ratings have any to set aside, so only their rows get an id.
    repeated = counted.groupBy(*PAIR).agg(F.count("*").alias("times")).where("times > 1").select(
        *[F.col(c).alias(f"repeated_{c}") for c in PAIR])
    same_pair = [F.col(c).eqNullSafe(F.col(f"repeated_{c}")) for c in PAIR]
    rows = materialize(counted.drop("rated_at").join(repeated, same_pair, "left_semi").withColumns(
        {"rated_at": event_time(), "row_id": F.monotonically_increasing_id()}), "repeated_ratings")
    latest = rows.groupBy(*PAIR).agg(F.max(F.struct("rated_at", "rating", "timestamp", "row_id")).alias("latest"))
    superseded = rows.join(latest.select("latest.row_id"), "row_id", "left_anti")
    bad = ratings.where(~F.coalesce(is_counted(), F.lit(False)))
    set_aside = superseded.select(*PAIR, "rating", "timestamp", F.lit("superseded").alias("reason")).unionByName(
        bad.select(*PAIR, "rating", "timestamp", F.lit("bad_rating").alias("reason")))
    return current, set_aside


def current_ratings_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the table of current ratings and the table of rows set aside."""
    db = ensure_database(spark)
    folder = run_folder(spark, "current_ratings")
    current, set_aside = split_current(tables.film_ratings(spark, data_dir))
    replace_atomically(set_aside, f"{db}.ratings_set_aside", f"{folder}/set_aside")
    return replace_atomically(current, f"{db}.current_ratings", f"{folder}/current")


def rating_history(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating, valid_from, valid_to): every rating and its period.

    Stored ratings and valid changes are the events of a pair.  At one instant
    a change beats stored ratings, the largest change_id beats other changes and
    the highest rating other ratings.  A period ends at the pair's next event.
    """
    stored = ratings.where(is_counted()).select(
        *PAIR, event_time().alias("valid_from"), F.lit(None).cast("bigint").alias("change_id"), "rating")
    changed = valid_changes(changes).select(*PAIR, F.col("changed_at").alias("valid_from"), "change_id", "rating")
    events = stored.where("valid_from IS NOT NULL").unionByName(changed)
    standing = events.groupBy(*PAIR, "valid_from").agg(F.max(F.struct("change_id", "rating")).alias("event"))
    following = F.lead("valid_from").over(Window.partitionBy(*PAIR).orderBy("valid_from"))
    periods = standing.select(*PAIR, "event.rating", "valid_from", following.alias("valid_to"))
    # Only deletes have no rating.
    return periods.where("rating IS NOT NULL")


def rating_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the history, and the counted ratings left out for want of a readable time."""
    db = ensure_database(spark)
    folder = run_folder(spark, "rating_history")
    ratings = tables.film_ratings(spark, data_dir)
    untimed = ratings.where(is_counted() & event_time().isNull())
    replace_atomically(untimed, f"{db}.ratings_without_time", f"{folder}/without_time")
    history = rating_history(ratings, tables.rating_changes(spark, data_dir))
    return replace_atomically(history, f"{db}.rating_history", f"{folder}/history")


# DuckDB statement prefix for checks: counted ratings (s) with the instant of
# their delivered text.
TIMED_RATINGS_DUCKDB = r"""
WITH s AS (
  SELECT user_id, movie_id, rating,
         CASE WHEN regexp_full_match(trim(timestamp), '[0-9]{1,10}')
              THEN make_timestamp(CAST(trim(timestamp) AS BIGINT) * 1000000)
              WHEN regexp_full_match(trim(timestamp), '[0-9]{11,13}')
              THEN make_timestamp(CAST(trim(timestamp) AS BIGINT) * 1000)
              WHEN regexp_full_match(trim(timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN TRY_CAST(trim(timestamp) AS TIMESTAMP) END AS rated_at
  FROM film_ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0)
"""

# The latest counted rating of every user and film.
CURRENT_RATINGS_DUCKDB = TIMED_RATINGS_DUCKDB + """
SELECT user_id, movie_id, rating, rated_at FROM s
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
"""

# Every rating with the period in which it was valid.
RATING_HISTORY_DUCKDB = TIMED_RATINGS_DUCKDB + """
, e AS (
  SELECT user_id, movie_id, rating, rated_at AS since, -1 AS change_id, false AS gone
  FROM s WHERE rated_at IS NOT NULL
  UNION ALL
  SELECT user_id, movie_id, rating, CAST(changed_at AS TIMESTAMP), change_id, lower(trim(op)) = 'delete'
  FROM rating_changes
  WHERE lower(trim(op)) = 'delete'
     OR (lower(trim(op)) = 'upsert' AND rating IS NOT NULL AND NOT isnan(rating)
         AND rating BETWEEN 0.5 AND 5.0)),
one AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, since
                                                   ORDER BY change_id DESC, rating DESC) = 1),
p AS (SELECT *, lead(since) OVER (PARTITION BY user_id, movie_id ORDER BY since) AS until FROM one)
SELECT user_id, movie_id, rating, since, until FROM p WHERE NOT gone
"""
