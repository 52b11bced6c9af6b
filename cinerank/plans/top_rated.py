"""Top-rated films per genre, as DataFrame jobs.

The flagship search: films with a release year and at least one counted
rating, one candidate per film and genre, ranked within each genre by mean
rating, then year (both descending), then title and id.  Optional filters on
the title pattern, year bounds and genres apply first.

Plan shape: the ratings scan reads two columns, ratings are partially
aggregated per film before the only shuffle of the big table, the per-film
means join the (filtered) films once, and the per-genre top n is a
WindowGroupLimit on both sides of the genre shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.params import SearchParams
from cinerank.plans.catalogue import CANDIDATES_DUCKDB, by_rating, rated_candidates, top_rated
from cinerank.session import ensure_database, job_folder
from cinerank.sources import tables
from cinerank.sources.csv_io import write_csv_table

RESULT_COLUMNS = ["genre", "title", "year", "avg_rating"]


def top_rated_result(films: DataFrame, ratings: DataFrame, params: SearchParams) -> DataFrame:
    """(genre, title, year, avg_rating).

    No global sort: the per-genre ranking already leaves every genre's rows
    together and in rank order within each written part file.
    """
    ranked = top_rated(films, ratings, params)
    return ranked.select(*RESULT_COLUMNS)


def publish_top_rated(films: DataFrame, ratings: DataFrame, params: SearchParams,
                      path: str, table: str) -> DataFrame:
    """Run the search, write it as ';'-separated CSV with a header at ``path``
    (replacing earlier output), register it as ``table`` and return the table."""
    return write_csv_table(top_rated_result(films, ratings, params), path, table, sep=";")


def top_rated_job(spark: SparkSession, data_dir: str, params: SearchParams | None = None) -> DataFrame:
    """The five top-rated films of every genre, published as a CSV catalog table."""
    params = params or SearchParams(n=5)
    db = ensure_database(spark)
    return publish_top_rated(tables.films(spark, data_dir), tables.film_ratings(spark, data_dir),
                             params, f"{job_folder(spark, 'exports')}/top_rated", f"{db}.top_rated")


def rank_in_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rated film with a year, numbered within each of its genres."""
    from cinerank.operators.ranking import rank_all

    cands = rated_candidates(tables.films(spark, data_dir), tables.film_ratings(spark, data_dir),
                             SearchParams())
    ranked = rank_all(cands, ["genre"], by_rating(), "rank")
    return ranked.select("genre", "movie_id", "title", "year", "avg_rating", "rank")


def top_n_per_group_job(spark: SparkSession, data_dir: str, n: int | None = 10) -> DataFrame:
    """The first n films of each genre by rating (all when n is None)."""
    ranked = top_rated(tables.films(spark, data_dir), tables.film_ratings(spark, data_dir),
                       SearchParams(n=n))
    return ranked.select("genre", "rank", "movie_id", "avg_rating")


def sort_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ranked candidates with their global position in (genre, rank) order."""
    from cinerank.operators.ranking import with_position

    cands = rated_candidates(tables.films(spark, data_dir), tables.film_ratings(spark, data_dir),
                             SearchParams())
    order = [F.col("genre").asc()] + by_rating()
    placed = with_position(cands, order, "position", "long")
    return placed.select("position", "genre", "movie_id", "avg_rating", "year", "title")


def sort_requested_genres(films: DataFrame, ratings: DataFrame, genres: list[str],
                          n: int) -> DataFrame:
    """Top n per requested genre, positioned in the caller's genre order, then rank."""
    from cinerank.operators.ranking import with_position

    params = SearchParams(genres=tuple(genres), n=n)
    ranked = top_rated(films, ratings, params)
    order_of = F.array_position(F.array(*[F.lit(g) for g in params.wanted]), F.col("genre"))
    placed = with_position(ranked, [order_of.asc(), F.col("rank").asc()], "position")
    return placed.select("position", "genre", "rank", "movie_id")


def sort_requested_genres_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top two War, Action and Drama films, in that genre order."""
    return sort_requested_genres(tables.films(spark, data_dir), tables.film_ratings(spark, data_dir),
                                 ["War", "Action", "Drama", "War"], 2)


def distinct_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (genre, title, year, avg_rating) among all rated candidates."""
    cands = rated_candidates(tables.films(spark, data_dir), tables.film_ratings(spark, data_dir),
                             SearchParams())
    return cands.select(*RESULT_COLUMNS).distinct()


def report_rejects(films: DataFrame, ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows a report cannot use: films without a year or counted ratings, and
    rating rows that do not count."""
    from cinerank.functions import is_counted, release_year

    counted_ids = ratings.filter(is_counted("rating")).select("movie_id").distinct()
    flagged = films.join(counted_ids.withColumn("_rated", F.lit(True)), "movie_id", "left")
    film_rejects = flagged.select(
        "movie_id", "title", "genres",
        F.when(release_year("title").isNull(), F.lit("no_year"))
         .when(F.col("_rated").isNull(), F.lit("unrated")).alias("reason")
    ).filter(F.col("reason").isNotNull())
    rating_rejects = ratings.filter(~F.coalesce(is_counted("rating"), F.lit(False))).withColumn(
        "reason", F.lit("uncounted"))
    return film_rejects, rating_rejects


def top_rated_report(films: DataFrame, ratings: DataFrame, params: SearchParams) -> DataFrame:
    """(position, genre, title, year, avg_rating): rounded means, genres in the
    caller's order (all genres by name when none are listed), then rank."""
    from cinerank.operators.ranking import with_position

    ranked = top_rated(films, ratings, params)
    if params.wanted:
        genre_order = F.array_position(F.array(*[F.lit(g) for g in params.wanted]), F.col("genre"))
    else:
        genre_order = F.col("genre")
    placed = with_position(ranked, [genre_order.asc(), F.col("rank").asc()], "position")
    return placed.select("position", "genre", "title", "year", "avg_rating")


def top_rated_report_job(spark: SparkSession, data_dir: str,
                         params: SearchParams | None = None) -> DataFrame:
    """Drama, Comedy and Action top three with means rounded to three places,
    written as a ';' report with a header; unusable rows go to reject outputs.

    Returns the report read back.
    """
    from cinerank.sources.csv_io import read_csv, write_csv

    params = params or SearchParams(genres=("Drama", "Comedy", "Action"), n=3, round_to=3)
    films, ratings = tables.films(spark, data_dir), tables.film_ratings(spark, data_dir)
    folder = f"{job_folder(spark, 'exports')}/top_rated_report"
    film_rejects, rating_rejects = report_rejects(films, ratings)
    film_rejects.write.mode("overwrite").parquet(f"{folder}/rejected_films")
    rating_rejects.write.mode("overwrite").parquet(f"{folder}/rejected_ratings")
    report = top_rated_report(films, ratings, params).orderBy("position")
    if params.limit and params.wanted:
        # A bounded report (n rows for each listed genre) is one file with one header.
        report = report.coalesce(1)
    write_csv(report, f"{folder}/report", sep=";", header=True)
    return read_csv(spark, f"{folder}/report",
                    schema="position int, genre string, title string, year int, avg_rating double",
                    sep=";", header=True)


# DuckDB checks over tables films and film_ratings.

TOP_FIVE_PER_GENRE_DUCKDB = CANDIDATES_DUCKDB + """
SELECT genre, title, year, avg_rating FROM c
QUALIFY row_number() OVER (PARTITION BY genre
        ORDER BY avg_rating DESC, year DESC, title, movie_id) <= 5
"""

RANK_IN_GENRE_DUCKDB = CANDIDATES_DUCKDB + """
SELECT genre, movie_id, title, year, avg_rating,
       CAST(row_number() OVER (PARTITION BY genre
            ORDER BY avg_rating DESC, year DESC, title, movie_id) AS INTEGER) AS rank
FROM c
"""

TOP_TEN_PER_GENRE_DUCKDB = "SELECT genre, rank, movie_id, avg_rating FROM (" + \
    RANK_IN_GENRE_DUCKDB + ") WHERE rank <= 10"

SORTED_CANDIDATES_DUCKDB = CANDIDATES_DUCKDB + """
SELECT row_number() OVER (ORDER BY genre, avg_rating DESC, year DESC, title, movie_id) AS position,
       genre, movie_id, avg_rating, year, title
FROM c
"""

DISTINCT_CANDIDATE_ROWS_DUCKDB = CANDIDATES_DUCKDB + """
SELECT DISTINCT genre, title, year, avg_rating FROM c
"""

WAR_ACTION_DRAMA_TOP_TWO_DUCKDB = "SELECT CAST(row_number() OVER (ORDER BY " \
    "list_position(['War', 'Action', 'Drama'], genre), rank) AS INTEGER) AS position, " \
    "genre, rank, movie_id FROM (" + RANK_IN_GENRE_DUCKDB + \
    ") WHERE rank <= 2 AND genre IN ('War', 'Action', 'Drama')"

ROUNDED_REPORT_DUCKDB = r"""
WITH f AS (
  SELECT movie_id,
         trim(regexp_replace(title, '\s*\([0-9]{4}\)', '', 'g')) AS title,
         TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year,
         list_distinct(list_filter(string_split(genres, '|'),
                       lambda x: x <> '' AND x <> '(no genres listed)')) AS toks
  FROM films),
r AS (SELECT movie_id,
             ((sum(CAST(rating * 2 AS BIGINT)) * 1000 + count(*)) // (2 * count(*))) / 1000.0
               AS avg_rating
      FROM film_ratings
      WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0
      GROUP BY movie_id),
c AS (SELECT movie_id, title, year, avg_rating, unnest(toks) AS genre
      FROM f JOIN r USING (movie_id) WHERE year IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY genre
              ORDER BY avg_rating DESC, year DESC, title, movie_id) AS rank
      FROM c WHERE genre IN ('Drama', 'Comedy', 'Action'))
SELECT CAST(row_number() OVER (ORDER BY list_position(['Drama', 'Comedy', 'Action'], genre), rank)
            AS INTEGER) AS position, genre, title, year, CAST(avg_rating AS DOUBLE) AS avg_rating
FROM k WHERE rank <= 3
"""
