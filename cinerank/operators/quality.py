"""Quarantine and reconciliation of delivered lines.

Every input line ends up in exactly one of three places: skipped (header or
blank), accepted, or rejected with the first reason that applies.  Film lines
can be rejected as ``malformed``, ``no_year``, ``no_genre`` or ``unrated``
(no well-formed rating line names the film); rating lines only as
``malformed``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import has_genre, release_year
from cinerank.session import materialize
from cinerank.sources.lines import classify_film_lines, classify_rating_lines

REJECT_COLUMNS = ["source", "file_name", "line_no", "raw", "reason"]


def film_line_status(film_lines: DataFrame, rated: DataFrame) -> DataFrame:
    """Film lines with ``skipped`` and the first ``reason`` to reject them, or null.

    ``rated`` has the ``movie_id`` of well-formed rating lines.
    """
    films = classify_film_lines(film_lines)
    rated = rated.select(F.col("movie_id").alias("_rated_id")).distinct()
    # Lines without an id get a negative one each, so that they don't meet in one task.
    key = F.coalesce("movie_id", -1 - F.shiftrightunsigned(F.xxhash64("file_name", "line_no"), 1))
    joined = films.withColumn("_key", key).join(rated, F.col("_key") == F.col("_rated_id"), "left")
    reason = (F.when(~F.col("well_formed"), F.lit("malformed"))
              .when(release_year("title").isNull(), F.lit("no_year"))
              .when(~has_genre("genres"), F.lit("no_genre"))
              .when(F.col("_rated_id").isNull(), F.lit("unrated")))
    return joined.select(
        F.lit("movies").alias("source"), "file_name", "line_no", "raw",
        F.when(F.col("skipped"), F.lit(None).cast("string")).otherwise(reason).alias("reason"),
        F.col("skipped"))


def rating_line_status(rating_lines: DataFrame) -> DataFrame:
    """Rating lines with ``skipped``, ``reason`` (``malformed`` or null) and the ``movie_id`` of sound ones."""
    ratings = classify_rating_lines(rating_lines)
    return ratings.select(
        F.lit("ratings").alias("source"), "file_name", "line_no", "raw",
        F.when(~F.col("skipped") & ~F.col("well_formed"), F.lit("malformed")).alias("reason"),
        F.col("skipped"), "movie_id")


def line_status(film_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """All delivered lines with ``skipped`` and ``reason``.  Each line is parsed once."""
    ratings = materialize(rating_line_status(rating_lines), "rating_line_status")
    films = film_line_status(film_lines, ratings.where("movie_id IS NOT NULL"))
    return films.unionByName(ratings.drop("movie_id"))


def rejected_lines(film_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """(source, file_name, line_no, raw, reason) for every unusable line."""
    return line_status(film_lines, rating_lines).filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def quarantine_summary(film_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """(source, file_name, reason, lines): rejected lines counted per file and reason."""
    return (rejected_lines(film_lines, rating_lines)
            .groupBy("source", "file_name", "reason")
            .agg(F.count(F.lit(1)).alias("lines")))


def load_reconciliation(film_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """(file_name, total, skipped, accepted, rejected) per delivered file."""
    return line_status(film_lines, rating_lines).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(F.col("skipped"), 1)).alias("skipped"),
        F.count(F.when(~F.col("skipped") & F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"))
