"""Normalised catalogue rows shared by the search jobs.

A film becomes (movie_id, title, year, tokens): the title without its
``(yyyy)`` years, the first such year, and its distinct real genres.  Search
filters that depend only on the film run before the join with the per-film
means; the genre list is exploded after the join, so the join sees one row
per film rather than one per film and genre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import release_year, strip_year, usable_genres
from cinerank.operators.filters import (genre_in, genre_mentioned, genre_overlap, genre_regex,
                                        title_matches, year_within)
from cinerank.operators.ranking import top_n_per_group
from cinerank.operators.relational import mean_ratings, prefilter_by_keys, rounded_mean_ratings
from cinerank.params import SearchParams



def by_rating() -> list:
    """Rank order of the top-rated searches: a total order."""
    return [F.col("avg_rating").desc(), F.col("year").desc(), F.col("title").asc(),
            F.col("movie_id").asc()]


def by_year() -> list:
    """Rank order of the newest searches."""
    return [F.col("year").desc(), F.col("title").desc(), F.col("movie_id").asc()]


def normalized_films(films: DataFrame) -> DataFrame:
    """(movie_id, title, year, tokens) with the stored title and genres normalised."""
    return films.select("movie_id", strip_year("title").alias("title"),
                        release_year("title").alias("year"),
                        usable_genres("genres").alias("tokens"))


def film_genre_rows(films: DataFrame) -> DataFrame:
    """(movie_id, title, year, genre): one row per film and distinct real genre."""
    return (normalized_films(films)
            .select("movie_id", "title", "year", F.explode("tokens").alias("genre")))


def film_level_filter(params: SearchParams) -> list:
    """Predicates on normalised films that do not need the exploded genre."""
    conds = []
    if params.pattern is not None:
        conds.append(title_matches(params.pattern, params.ignore_case))
    years = year_within(params.lower, params.upper)
    if years is not None:
        conds.append(years)
    if params.wanted and params.genre_mode in ("exact", "overlap"):
        conds.append(genre_overlap(params.wanted))
    return conds


def genre_level_filter(params: SearchParams):
    """Predicate on the exploded genre, or None."""
    if not params.wanted:
        return None
    if params.genre_mode == "exact":
        return genre_in(params.wanted)
    if params.genre_mode == "regex":
        cond = None
        for pattern in params.wanted:
            c = genre_regex(pattern)
            cond = c if cond is None else cond | c
        return cond
    if params.genre_mode == "mentioned":
        return genre_mentioned(",".join(params.wanted))
    return None


def search_rows(films: DataFrame, params: SearchParams, require_year: bool = True) -> DataFrame:
    """Normalised films passing the film-level filters (tokens still unexploded)."""
    rows = normalized_films(films)
    if require_year and not params.keep_yearless:
        rows = rows.filter(F.col("year").isNotNull())
    for cond in film_level_filter(params):
        rows = rows.filter(cond)
    return rows


def explode_and_filter(rows: DataFrame, params: SearchParams, *keep: str) -> DataFrame:
    """One row per film and genre; with ``keep_no_genre`` a genreless film
    keeps one row whose genre is null."""
    explode = F.explode_outer if params.keep_no_genre else F.explode
    out = rows.select(*keep, explode("tokens").alias("genre"))
    cond = genre_level_filter(params)
    return out.filter(cond) if cond is not None else out


def rated_candidates(films: DataFrame, ratings: DataFrame, params: SearchParams) -> DataFrame:
    """(movie_id, title, year, genre, avg_rating) for films with a year and counted ratings."""
    rows = search_rows(films, params)
    if film_level_filter(params):
        # A selective search needs the means of few films: cut the ratings to
        # those films before aggregating, when the film set is small enough to
        # broadcast.
        ratings = prefilter_by_keys(ratings, rows, "movie_id")
    means = (rounded_mean_ratings(ratings, params.round_to) if params.round_to is not None
             else mean_ratings(ratings))
    joined = rows.join(means, "movie_id", "inner")
    return explode_and_filter(joined, params, "movie_id", "title", "year", "avg_rating")


def top_rated(films: DataFrame, ratings: DataFrame, params: SearchParams) -> DataFrame:
    """(genre, rank, movie_id, title, year, avg_rating): the first n per genre by rating."""
    cands = rated_candidates(films, ratings, params)
    ranked = top_n_per_group(cands, ["genre"], by_rating(), params.limit)
    return ranked.select("genre", "rank", "movie_id", "title", "year", "avg_rating")


def newest(films: DataFrame, params: SearchParams) -> DataFrame:
    """(genre, rank, movie_id, title, year): the first n per genre by release year."""
    rows = search_rows(films, params)
    cands = explode_and_filter(rows, params, "movie_id", "title", "year")
    ranked = top_n_per_group(cands, ["genre"], by_year(), params.limit)
    return ranked.select("genre", "rank", "movie_id", "title", "year")


# DuckDB statement prefix for checks: normalised films (f), per-film means of
# counted ratings (r) and rated candidates with a year (c), over tables named
# films and film_ratings.
CANDIDATES_DUCKDB = r"""
WITH f AS (
  SELECT movie_id,
         trim(regexp_replace(title, '\s*\([0-9]{4}\)', '', 'g')) AS title,
         TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year,
         list_distinct(list_filter(string_split(genres, '|'),
                       lambda x: x <> '' AND x <> '(no genres listed)')) AS toks
  FROM films),
r AS (SELECT movie_id, avg(rating) AS avg_rating FROM film_ratings
      WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0
      GROUP BY movie_id),
c AS (SELECT movie_id, title, year, avg_rating, unnest(toks) AS genre
      FROM f JOIN r USING (movie_id) WHERE year IS NOT NULL)
"""
