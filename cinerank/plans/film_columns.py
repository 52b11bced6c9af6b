"""Per-film jobs: normalisation columns, genre-list functions and film filters.

Each job reads the films table and applies one building block to every film,
so every operator of the catalogue can be run (and checked) on its own.  All
of them are narrow: one scan, no shuffle, except where a distinct or a
ranking is the point of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions import (clean_text, delimited_line, genre_count, intersect_genres,
                                normalize_missing_genres, nth_genre, release_year, strip_year,
                                title_prefix)
from cinerank.operators.filters import (drop_incomplete, genre_in, genre_mentioned,
                                        genre_overlap, genre_regex, title_matches, year_within)
from cinerank.operators.ranking import top_n_per_group, with_position
from cinerank.operators.relational import genre_positions, number_series, token_positions
from cinerank.params import SearchParams
from cinerank.plans.catalogue import (by_year, explode_and_filter, film_genre_rows, newest,
                                      normalized_films, search_rows)
from cinerank.sources import tables


def _films(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.films(spark, data_dir)


# --- normalisation columns ---------------------------------------------------

def extract_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movie_id, year): the first parenthesised four-digit year of each title."""
    return _films(spark, data_dir).select("movie_id", release_year("title").alias("year"))


def strip_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movie_id, title): titles without their parenthesised years."""
    return _films(spark, data_dir).select("movie_id", strip_year("title").alias("title"))


def title_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movie_id, prefix): the text before the last parenthesised year."""
    return _films(spark, data_dir).select("movie_id", title_prefix("title").alias("prefix"))


def clean_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movie_id, clean): titles cleaned for matching."""
    return _films(spark, data_dir).select("movie_id", clean_text("title").alias("clean"))


def normalize_missing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movie_id, year, genres) with missing-value markers turned into nulls."""
    return _films(spark, data_dir).select("movie_id", release_year("title").alias("year"),
                                          normalize_missing_genres("genres").alias("genres"))


def format_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movie_id, line): each film as one ';'-delimited, CSV-quoted line."""
    films = _films(spark, data_dir)
    return films.select("movie_id", delimited_line(["movie_id", "title", "genres"], ";").alias("line"))


# --- genre lists ---------------------------------------------------------------

def explode_genres_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movie_id, pos, genre): every genre token with its position."""
    return genre_positions(_films(spark, data_dir))


def genre_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movie_id, k): tokens per genre list."""
    return _films(spark, data_dir).select("movie_id", genre_count("genres").alias("k"))


def nth_genre_job(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """(movie_id, token): the n-th genre token."""
    return _films(spark, data_dir).select("movie_id", nth_genre(n, "genres").alias("token"))


def intersect_genres_job(spark: SparkSession, data_dir: str,
                         wanted: tuple[str, ...] = ("Drama", "Action", "War", "Drama")) -> DataFrame:
    """(movie_id, matched): requested genres each film has, in request order."""
    return _films(spark, data_dir).select("movie_id",
                                          intersect_genres(list(wanted), "genres").alias("matched"))


def number_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n): 1 .. longest genre list + 1."""
    return number_series(_films(spark, data_dir))


def join_theta_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movie_id, n, token): token positions through a join on the number series."""
    return token_positions(_films(spark, data_dir))


def distinct_genres_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(position, genre): distinct genres of films with a year, in code-point order."""
    rows = film_genre_rows(_films(spark, data_dir)).filter(F.col("year").isNotNull())
    genres = rows.select("genre").distinct()
    return with_position(genres, [F.col("genre").asc()], "position").select("position", "genre")


def named_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised films view: one row per film and genre, years kept or null."""
    from cinerank.plans.top_rated_sql import publish_stage_views

    publish_stage_views(spark, data_dir, SearchParams())
    return spark.table("normalized_films").select("movie_id", "title", "year", "genre")


# --- filters -------------------------------------------------------------------

def filter_title_regex(films: DataFrame, pattern: str, ignore_case: bool = False) -> DataFrame:
    """(movie_id, title) of films whose year-less title contains the pattern."""
    rows = films.select("movie_id", strip_year("title").alias("title"))
    return rows.filter(F.col("title").isNotNull() & title_matches(pattern, ignore_case))


def filter_title_regex_job(spark: SparkSession, data_dir: str, pattern: str = "Harbor") -> DataFrame:
    return filter_title_regex(_films(spark, data_dir), pattern)


def filter_title_regex_ci_job(spark: SparkSession, data_dir: str, pattern: str = "harbor") -> DataFrame:
    return filter_title_regex(_films(spark, data_dir), pattern, ignore_case=True)


def filter_year_range(films: DataFrame, year_from: int | None, year_to: int | None) -> DataFrame:
    """(movie_id, year) within optional inclusive bounds."""
    rows = films.select("movie_id", release_year("title").alias("year"))
    cond = year_within(year_from, year_to)
    return rows.filter(cond) if cond is not None else rows


def filter_year_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_year_range(_films(spark, data_dir), 1990, 1999)


def _genre_rows(films: DataFrame) -> DataFrame:
    return normalized_films(films).select("movie_id", "tokens", F.explode("tokens").alias("genre"))


def filter_genre_in_job(spark: SparkSession, data_dir: str,
                        wanted: tuple[str, ...] = ("Action", "Comedy", "Action")) -> DataFrame:
    """(movie_id, genre) rows whose genre is requested."""
    rows = _genre_rows(_films(spark, data_dir))
    if wanted:
        rows = rows.filter(genre_in(wanted))
    return rows.select("movie_id", "genre")


def filter_genre_overlap_job(spark: SparkSession, data_dir: str,
                             wanted: tuple[str, ...] = ("Sci-Fi",)) -> DataFrame:
    """(movie_id, genre) of films having any requested genre, all genres kept."""
    rows = normalized_films(_films(spark, data_dir)).filter(genre_overlap(wanted))
    return rows.select("movie_id", F.explode("tokens").alias("genre"))


def filter_genre_regex_job(spark: SparkSession, data_dir: str,
                           pattern: str = "drama|sci-fi") -> DataFrame:
    """(movie_id, genre) rows whose genre is spanned by the pattern's first match."""
    return _genre_rows(_films(spark, data_dir)).filter(genre_regex(pattern)).select("movie_id", "genre")


def filter_genre_mentioned_job(spark: SparkSession, data_dir: str,
                               text: str | None = "Action, Comedy;War") -> DataFrame:
    """(movie_id, genre) rows whose genre, as a pattern, occurs in the text.

    Each distinct genre is tried once.
    """
    rows = _genre_rows(_films(spark, data_dir)).select("movie_id", "genre")
    if text is None:
        return rows
    return rows.join(rows.select("genre").distinct().filter(genre_mentioned(text)), "genre", "left_semi").select(
        "movie_id", "genre")


def filter_incomplete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films with both a year and a genre, unchanged."""
    return drop_incomplete(_films(spark, data_dir)).select("movie_id", "title", "genres")


def filter_optional_params(films: DataFrame, params: SearchParams) -> DataFrame:
    """(movie_id, title, year, genre) rows passing only the supplied filters."""
    rows = search_rows(films, params, require_year=False)
    return explode_and_filter(rows, params, "movie_id", "title", "year")


def filter_optional_params_job(spark: SparkSession, data_dir: str) -> DataFrame:
    params = SearchParams(regexp="Night", year_from=1980, genres=("Drama", "Thriller"))
    return filter_optional_params(_films(spark, data_dir), params)


# --- newest per genre ------------------------------------------------------------

def newest_job(spark: SparkSession, data_dir: str, params: SearchParams | None = None) -> DataFrame:
    """(genre, title, year): the three newest films of every genre.

    Title search ignores case here, as the newest-films search always has.
    """
    params = params or SearchParams(n=3, ignore_case=True)
    return newest(_films(spark, data_dir), params).select("genre", "title", "year")


def latest_n_per_group_job(spark: SparkSession, data_dir: str, n: int | None = 5) -> DataFrame:
    """(genre, rank, movie_id, title, year): first n per genre by year."""
    return newest(_films(spark, data_dir), SearchParams(n=n)).select(
        "genre", "rank", "movie_id", "title", "year")


def group_by_genre(films: DataFrame, n: int) -> DataFrame:
    """(genre, films): each genre's first n films by year as one ordered list.

    The per-genre limit runs before the grouping, so a list never holds more
    than n entries however large the genre is.
    """
    rows = search_rows(films, SearchParams())
    cands = explode_and_filter(rows, SearchParams(), "movie_id", "title", "year")
    ranked = top_n_per_group(cands, ["genre"], by_year(), n)
    grouped = ranked.groupBy("genre").agg(
        F.sort_array(F.collect_list(F.struct("rank", "movie_id", "title", "year"))).alias("_entries"))
    entries = F.transform("_entries", lambda e: F.struct(e["movie_id"].alias("movie_id"),
                                                         e["title"].alias("title"),
                                                         e["year"].alias("year")))
    return grouped.select("genre", entries.alias("films"))


def group_by_genre_job(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    return group_by_genre(_films(spark, data_dir), n)


# DuckDB checks over the table films.
FILM_YEAR_DUCKDB = r"""
SELECT movie_id, TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year
FROM films
"""

YEARLESS_TITLE_DUCKDB = r"""
SELECT movie_id, trim(regexp_replace(title, '\s*\([0-9]{4}\)', '', 'g')) AS title FROM films
"""

TITLE_PREFIX_DUCKDB = r"""
SELECT movie_id,
       CASE WHEN regexp_matches(title, '(?s)^(.+)\([0-9]{4}\)')
            THEN trim(regexp_extract(title, '(?s)^(.+)\([0-9]{4}\)', 1)) END AS prefix
FROM films
"""

CLEAN_TITLE_DUCKDB = r"""
SELECT movie_id, lower(trim(regexp_replace(title, '[,\n\r]', '', 'g'))) AS clean FROM films
"""

MISSING_AS_NULL_DUCKDB = r"""
SELECT movie_id,
       TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year,
       CASE WHEN genres IS NULL OR genres = '' OR genres = '(no genres listed)' THEN NULL
            ELSE genres END AS genres
FROM films
"""

SEMICOLON_LINES_DUCKDB = r"""
SELECT movie_id,
       concat_ws(';',
         CAST(movie_id AS VARCHAR),
         CASE WHEN title IS NULL THEN ''
              WHEN regexp_matches(title, '[;"\n\r]') THEN '"' || replace(title, '"', '""') || '"'
              ELSE title END,
         CASE WHEN genres IS NULL THEN ''
              WHEN regexp_matches(genres, '[;"\n\r]') THEN '"' || replace(genres, '"', '""') || '"'
              ELSE genres END) AS line
FROM films
"""

GENRE_TOKEN_POSITIONS_DUCKDB = r"""
SELECT movie_id, CAST(generate_subscripts(s, 1) AS INTEGER) AS pos, unnest(s) AS genre
FROM (SELECT movie_id, string_split(genres, '|') AS s FROM films WHERE genres IS NOT NULL)
"""

THETA_POSITIONS_DUCKDB = r"""
SELECT movie_id, CAST(generate_subscripts(s, 1) AS INTEGER) AS n, unnest(s) AS token
FROM (SELECT movie_id, string_split(genres, '|') AS s FROM films WHERE genres IS NOT NULL)
"""

TOKEN_COUNT_DUCKDB = r"""
SELECT movie_id, CAST(length(genres) - length(replace(genres, '|', '')) + 1 AS INTEGER) AS k
FROM films
"""

SECOND_TOKEN_DUCKDB = "SELECT movie_id, split_part(genres, '|', 2) AS token FROM films"

SERIES_TO_LONGEST_PLUS_ONE_DUCKDB = r"""
SELECT CAST(range AS INTEGER) AS n
FROM range(1, (SELECT max(length(genres) - length(replace(genres, '|', '')) + 1) + 2
               FROM films WHERE genres IS NOT NULL))
"""

_FILM_GENRES_DUCKDB = r"""
WITH f AS (
  SELECT movie_id,
         trim(regexp_replace(title, '\s*\([0-9]{4}\)', '', 'g')) AS title,
         TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year,
         list_distinct(list_filter(string_split(genres, '|'),
                       lambda x: x <> '' AND x <> '(no genres listed)')) AS toks,
         genres AS stored_genres, title AS stored_title
  FROM films),
g AS (SELECT movie_id, title, year, toks, unnest(toks) AS genre FROM f)
"""

HARBOR_TITLES_DUCKDB = _FILM_GENRES_DUCKDB + """
SELECT movie_id, title FROM f WHERE title IS NOT NULL AND regexp_matches(title, 'Harbor')
"""

HARBOR_TITLES_ANY_CASE_DUCKDB = _FILM_GENRES_DUCKDB + """
SELECT movie_id, title FROM f WHERE title IS NOT NULL AND regexp_matches(title, '(?i)harbor')
"""

NINETIES_FILMS_DUCKDB = _FILM_GENRES_DUCKDB + """
SELECT movie_id, year FROM f WHERE year BETWEEN 1990 AND 1999
"""

ACTION_COMEDY_ROWS_DUCKDB = _FILM_GENRES_DUCKDB + """
SELECT movie_id, genre FROM g WHERE genre IN ('Action', 'Comedy')
"""

SCI_FI_FILM_GENRES_DUCKDB = _FILM_GENRES_DUCKDB + """
SELECT movie_id, genre FROM g WHERE list_contains(toks, 'Sci-Fi')
"""

DRAMA_OR_SCI_FI_PATTERN_DUCKDB = _FILM_GENRES_DUCKDB + """
SELECT movie_id, genre FROM g WHERE regexp_extract(genre, '(?i)drama|sci-fi', 0) = genre
"""

COMPLETE_FILMS_DUCKDB = _FILM_GENRES_DUCKDB + """
SELECT movie_id, stored_title AS title, stored_genres AS genres
FROM f WHERE year IS NOT NULL AND len(toks) > 0
"""

NIGHT_DRAMA_THRILLER_SINCE_1980_DUCKDB = _FILM_GENRES_DUCKDB + """
SELECT movie_id, title, year, genre FROM g
WHERE regexp_matches(title, 'Night') AND year >= 1980 AND genre IN ('Drama', 'Thriller')
"""

NORMALIZED_FILM_GENRES_DUCKDB = _FILM_GENRES_DUCKDB + """
SELECT movie_id, title, year, genre FROM g
"""

DATED_GENRES_DUCKDB = _FILM_GENRES_DUCKDB + """
SELECT CAST(row_number() OVER (ORDER BY genre) AS INTEGER) AS position, genre
FROM (SELECT DISTINCT genre FROM g WHERE year IS NOT NULL)
"""

NEWEST_THREE_PER_GENRE_DUCKDB = _FILM_GENRES_DUCKDB + """
SELECT genre, title, year FROM g WHERE year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY genre ORDER BY year DESC, title DESC, movie_id) <= 3
"""

NEWEST_FIVE_RANKED_DUCKDB = _FILM_GENRES_DUCKDB + """
SELECT genre, rank, movie_id, title, year FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY genre
              ORDER BY year DESC, title DESC, movie_id) AS INTEGER) AS rank
  FROM g WHERE year IS NOT NULL) WHERE rank <= 5
"""
