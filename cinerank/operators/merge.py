"""Merging the rating change feed into the ratings table.

A change is valid when its op (trimmed, any case) is ``delete``, or ``upsert``
with a rating that counts.  For each (user, film) pair the effective change is
the valid one with the latest ``changed_at``, ties broken by the larger
``change_id`` — whatever order the changes arrived in.  Redelivered copies are
identical rows, so they never change that maximum and need no separate
de-duplication pass.

The winner per pair is a ``max_by`` aggregate, which combines partially on
the map side; the merge itself is an anti join of the ratings with the
touched pairs plus one row per winning upsert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions import is_counted

PAIR = ["user_id", "movie_id"]


def normalized_op(op="op") -> Column:
    c = F.col(op) if isinstance(op, str) else op
    return F.lower(F.trim(c))


def change_problem(op="op", rating="rating") -> Column:
    """Why a change is invalid (``bad_op`` or ``bad_rating``), or null when valid."""
    o = normalized_op(op)
    return (F.when(o.isNull() | ~o.isin("upsert", "delete"), F.lit("bad_op"))
            .when((o == "upsert") & ~F.coalesce(is_counted(rating), F.lit(False)), F.lit("bad_rating")))


def valid_changes(changes: DataFrame) -> DataFrame:
    """Valid changes with op normalised and the rating null for deletes."""
    checked = changes.withColumn("_problem", change_problem())
    return checked.filter(F.col("_problem").isNull()).select(
        "change_id", "user_id", "movie_id",
        F.when(normalized_op() == "upsert", F.col("rating")).alias("rating"),
        normalized_op().alias("op"), "changed_at", "received_at")


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Invalid changes, each with its ``reason``."""
    return (changes.withColumn("reason", change_problem())
            .filter(F.col("reason").isNotNull()))


def winning_changes(changes: DataFrame) -> DataFrame:
    """(user_id, movie_id, op, rating, changed_at, change_id): the effective change per pair."""
    valid = valid_changes(changes)
    best = valid.groupBy(*PAIR).agg(
        F.max_by(F.struct("op", "rating", "changed_at", "change_id"),
                 F.struct("changed_at", "change_id")).alias("_w"))
    return best.select(*PAIR, "_w.op", "_w.rating", "_w.changed_at", "_w.change_id")


def upsert_rows(winners: DataFrame) -> DataFrame:
    """Rating rows of winning upserts; the timestamp is changed_at in Unix seconds."""
    return winners.filter(F.col("op") == "upsert").select(
        "user_id", "movie_id", "rating",
        F.unix_seconds("changed_at").cast("string").alias("timestamp"))


# Largest set of touched pairs broadcast to the anti join (16 bytes a pair).
BROADCAST_PAIRS_MAX = 2_000_000


def apply_winners(ratings: DataFrame, winners: DataFrame,
                  broadcast_max: int = BROADCAST_PAIRS_MAX) -> DataFrame:
    """Ratings with every touched pair replaced by its winning upsert (or removed).

    The touched pairs are counted first; a set of at most ``broadcast_max``
    pairs is broadcast, so the ratings are filtered map-side without a
    shuffle.  A larger set goes through a shuffled anti join on the pair.
    """
    touched = winners.select(*PAIR)
    if touched.count() <= broadcast_max:
        touched = F.broadcast(touched)
    kept = ratings.select("user_id", "movie_id", "rating", "timestamp").join(touched, PAIR, "left_anti")
    return kept.unionByName(upsert_rows(winners))


def merge_changes(ratings: DataFrame, changes: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating, timestamp) after applying the change feed."""
    return apply_winners(ratings, winning_changes(changes))
