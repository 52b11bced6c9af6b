"""How each genre's chart moves once the rating changes are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.merge import merge_changes
from cinerank.params import SearchParams
from cinerank.plans.catalogue import CANDIDATES_DUCKDB, top_rated
from cinerank.plans.changes import MERGED_RATINGS_DUCKDB
from cinerank.sources import tables


def chart_movements(films: DataFrame, ratings: DataFrame, changes: DataFrame, n: int = 10) -> DataFrame:
    """(genre, movie_id, old_rank, new_rank, movement) of every film on either chart.

    The old chart is the top ``n`` of the stored ratings, the new one that of the
    merged ratings; movement is new, out, up, down or same.
    """
    def chart(rows: DataFrame, rank: str) -> DataFrame:
        return top_rated(films, rows, SearchParams(n=n)).select("genre", "movie_id", F.col("rank").alias(rank))

    both = chart(ratings, "old_rank").join(chart(merge_changes(ratings, changes), "new_rank"),
                                           ["genre", "movie_id"], "full")
    movement = (F.when(F.col("old_rank").isNull(), "new").when(F.col("new_rank").isNull(), "out")
                .when(F.col("new_rank") < F.col("old_rank"), "up")
                .when(F.col("new_rank") > F.col("old_rank"), "down").otherwise("same"))
    return both.select("genre", "movie_id", "old_rank", "new_rank", movement.alias("movement"))


def chart_movements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements of every genre's top ten."""
    return chart_movements(tables.films(spark, data_dir), tables.film_ratings(spark, data_dir),
                           tables.rating_changes(spark, data_dir))


# DuckDB check: both top tens, from the stored and from the merged ratings.
CHART_MOVEMENTS_DUCKDB = CANDIDATES_DUCKDB + f"""
, merged AS ({MERGED_RATINGS_DUCKDB}),
m AS (SELECT movie_id, avg(rating) AS avg_rating FROM merged
      WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0 GROUP BY movie_id),
d AS (SELECT movie_id, title, year, avg_rating, unnest(toks) AS genre
      FROM f JOIN m USING (movie_id) WHERE year IS NOT NULL),
a AS (SELECT genre, movie_id, row_number() OVER (PARTITION BY genre
             ORDER BY avg_rating DESC, year DESC, title, movie_id) AS old_rank FROM c QUALIFY old_rank <= 10),
b AS (SELECT genre, movie_id, row_number() OVER (PARTITION BY genre
             ORDER BY avg_rating DESC, year DESC, title, movie_id) AS new_rank FROM d QUALIFY new_rank <= 10)
SELECT genre, movie_id, old_rank, new_rank,
       CASE WHEN old_rank IS NULL THEN 'new' WHEN new_rank IS NULL THEN 'out'
            WHEN new_rank < old_rank THEN 'up' WHEN new_rank > old_rank THEN 'down' ELSE 'same' END
FROM a FULL JOIN b USING (genre, movie_id)
"""
