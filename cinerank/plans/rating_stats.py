"""Rating aggregates, joins and checks, each runnable as its own job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.functions import usable_genres
from cinerank.operators import relational as rel
from cinerank.operators.filters import project_columns
from cinerank.operators.ranking import dense_ids
from cinerank.sources import tables


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.film_ratings(spark, data_dir)


def project_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movie_id, rating): the ratings cut to the two columns a search needs."""
    return project_columns(_ratings(spark, data_dir), ["movie_id", "rating"])


def avg_rating_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movie_id, avg_rating) per film of the ratings table."""
    return rel.mean_ratings(_ratings(spark, data_dir))


def rating_sum_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movie_id, total, votes) per film."""
    return rel.rating_sum_count(_ratings(spark, data_dir))


def collect_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(movie_id, ratings, mean): each film's sorted rating list and its mean."""
    return rel.collect_ratings(_ratings(spark, data_dir))


def round_rating_job(spark: SparkSession, data_dir: str, digits: int = 3) -> DataFrame:
    """(movie_id, avg_rating) rounded half away from zero to ``digits`` places."""
    return rel.rounded_mean_ratings(_ratings(spark, data_dir), digits)


def join_back_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.join_back_average(_ratings(spark, data_dir))


def join_movies_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.join_movies_ratings(tables.films(spark, data_dir), _ratings(spark, data_dir))


def join_preaggregated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.join_preaggregated(tables.films(spark, data_dir), _ratings(spark, data_dir))


def avg_with_attributes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.avg_with_attributes(tables.films(spark, data_dir), _ratings(spark, data_dir))


def anti_join_unrated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.unrated_films(tables.films(spark, data_dir), _ratings(spark, data_dir))


def surrogate_key(ratings: DataFrame) -> DataFrame:
    """(id, user_id, movie_id, rating, timestamp): dense ids 1..N in a stated order.

    Order: movie_id, user_id, timestamp, rating, nulls first and NaN after all
    numbers (Spark's own ordering of doubles).
    """
    order = [F.col("movie_id").asc_nulls_first(), F.col("user_id").asc_nulls_first(),
             F.col("timestamp").asc_nulls_first(), F.col("rating").asc_nulls_first()]
    numbered = dense_ids(ratings.select("user_id", "movie_id", "rating", "timestamp"), "id", order)
    return numbered.select("id", "user_id", "movie_id", "rating", "timestamp")


def surrogate_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return surrogate_key(_ratings(spark, data_dir))


def genre_rating_summary(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """(genre, films, rated_films, votes, avg_rating) per genre present in films.

    Ratings are reduced to (film, sum, count) before they meet the genres, so
    the genre shuffle carries one row per film and genre.
    """
    stats = (rel.counted_ratings(ratings).groupBy("movie_id")
             .agg(F.sum("rating").alias("_total"), F.count(F.lit(1)).alias("_votes")))
    genres = films.select("movie_id", F.explode(usable_genres("genres")).alias("genre"))
    joined = genres.join(stats, "movie_id", "left")
    summary = joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("films"),
        F.count("_votes").alias("rated_films"),
        F.coalesce(F.sum("_votes"), F.lit(0)).cast("long").alias("votes"),
        F.sum("_total").alias("_total"))
    return summary.select("genre", "films", "rated_films", "votes",
                          F.when(F.col("votes") > 0, F.col("_total") / F.col("votes")).alias("avg_rating"))


def genre_rating_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_rating_summary(tables.films(spark, data_dir), _ratings(spark, data_dir))


def constraint_violations(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """(rule, key, rows) for every violation of the landing and mart rules.

    rating_key       a (user, film) pair on more than one rating row
    rating_not_null  rating rows with a null rating or timestamp, per pair
    title_not_null, genres_not_null   films with a null title or genre list
    title_length     titles over 200 characters
    genres_length    genre lists over 100 characters
    """
    pair_key = F.concat_ws(":", F.col("user_id").cast("string"), F.col("movie_id").cast("string"))
    per_pair = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(F.col("rating").isNull() | F.col("timestamp").isNull(), 1)).alias("_nulls"))
    per_pair = per_pair.withColumn("key", pair_key)
    key_rule = per_pair.filter(F.col("_rows") > 1).select(
        F.lit("rating_key").alias("rule"), "key", F.col("_rows").alias("rows"))
    null_rule = per_pair.filter(F.col("_nulls") > 0).select(
        F.lit("rating_not_null").alias("rule"), "key", F.col("_nulls").alias("rows"))
    film_key = F.col("movie_id").cast("string")
    film_rules = films.select(film_key.alias("key"), F.explode(F.array(
        F.when(F.col("title").isNull(), F.lit("title_not_null")),
        F.when(F.col("genres").isNull(), F.lit("genres_not_null")),
        F.when(F.char_length("title") > 200, F.lit("title_length")),
        F.when(F.char_length("genres") > 100, F.lit("genres_length")))).alias("rule"))
    film_rules = film_rules.filter(F.col("rule").isNotNull()).select(
        "rule", "key", F.lit(1).cast("long").alias("rows"))
    return key_rule.unionByName(null_rule).unionByName(film_rules)


def constraint_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraint_violations(tables.films(spark, data_dir), _ratings(spark, data_dir))


def genre_year_trend(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """(genre, year, films, rated_films, votes, avg_rating) per genre and release year.

    Films need a year; ratings are reduced to (film, sum, count) before they
    meet the film-and-genre rows, and avg_rating is the rating-weighted mean
    (null when the genre has no counted rating that year).
    """
    from cinerank.functions import release_year

    stats = (rel.counted_ratings(ratings).groupBy("movie_id")
             .agg(F.sum("rating").alias("_total"), F.count(F.lit(1)).alias("_votes")))
    rows = films.select("movie_id", release_year("title").alias("year"),
                        F.explode(usable_genres("genres")).alias("genre")).filter(F.col("year").isNotNull())
    joined = rows.join(stats, "movie_id", "left")
    out = joined.groupBy("genre", "year").agg(
        F.count(F.lit(1)).alias("films"),
        F.count("_votes").alias("rated_films"),
        F.coalesce(F.sum("_votes"), F.lit(0)).cast("long").alias("votes"),
        F.sum("_total").alias("_total"))
    return out.select("genre", "year", "films", "rated_films", "votes",
                      F.when(F.col("votes") > 0, F.col("_total") / F.col("votes")).alias("avg_rating"))


def genre_year_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue trend: films, ratings and mean rating per genre and release year."""
    return genre_year_trend(tables.films(spark, data_dir), _ratings(spark, data_dir))


def rater_activity(ratings: DataFrame) -> DataFrame:
    """(user_id, ratings, films, avg_rating, share) per user with counted ratings.

    ratings counts every counted row, films the distinct films among them,
    share the user's part of all counted ratings.  Per-(user, film) partial
    counts keep a very active user's rows from meeting in one task before the
    final per-user sum.
    """
    counted = rel.counted_ratings(ratings)
    total = counted.count()
    per_pair = counted.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("_n").cast("long").alias("ratings"), F.count(F.lit(1)).alias("films"),
        F.sum("_sum").alias("_sum"))
    return per_user.select("user_id", "ratings", "films",
                           (F.col("_sum") / F.col("ratings")).alias("avg_rating"),
                           (F.col("ratings") / F.lit(float(max(total, 1)))).alias("share"))


def rater_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How active each rater is, to size skew handling and spot bulk raters."""
    return rater_activity(_ratings(spark, data_dir))


def rating_distribution(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """(genre, rating, votes, share): counted ratings per star value.

    One row per star value over all ratings (genre null), and per genre of the
    rated films.  Ratings are first counted per (film, star value), so the
    genre step joins one small row per film and value; share is the value's
    part of its genre's (or all) counted ratings.
    """
    per_film = (rel.counted_ratings(ratings).groupBy("movie_id", "rating")
                .agg(F.count(F.lit(1)).alias("_n")))
    overall = per_film.groupBy("rating").agg(F.sum("_n").cast("long").alias("votes")).select(
        F.lit(None).cast("string").alias("genre"), "rating", "votes")
    genres = films.select("movie_id", F.explode(usable_genres("genres")).alias("genre"))
    by_genre = (per_film.join(genres, "movie_id", "inner").groupBy("genre", "rating")
                .agg(F.sum("_n").cast("long").alias("votes")))
    both = overall.unionByName(by_genre.select("genre", "rating", "votes"))
    # One row per (genre, star value): each window partition holds only as
    # many rows as there are distinct star values.
    per_genre = Window.partitionBy("genre")
    return both.select("genre", "rating", "votes",
                       (F.col("votes") / F.sum("votes").over(per_genre)).alias("share"))


def rating_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How ratings spread over the star scale, overall and per genre."""
    return rating_distribution(tables.films(spark, data_dir), _ratings(spark, data_dir))


def film_rating_velocity(ratings: DataFrame) -> DataFrame:
    """(movie_id, month, votes, change): counted ratings per film and UTC month.

    month is the first day of the month in which the rating was given (from
    the delivered timestamp text; unreadable timestamps are left out), and
    change is the difference to the film's previous month with ratings (null
    for its first).  Ratings are counted per (film, month) with map-side
    partial counts, and the per-film window then sees one row per month.
    """
    from cinerank.functions import rating_time

    # The UTC day from epoch seconds (independent of the session time zone),
    # truncated to its month.
    day = F.date_from_unix_date(F.floor(F.unix_seconds(rating_time("timestamp")) / F.lit(86400)).cast("int"))
    month = F.trunc(day, "month")
    counted = rel.counted_ratings(ratings).select("movie_id", month.alias("month")).filter(
        F.col("month").isNotNull())
    monthly = counted.groupBy("movie_id", "month").agg(F.count(F.lit(1)).alias("votes"))
    previous = F.lag("votes").over(Window.partitionBy("movie_id").orderBy("month"))
    return monthly.select("movie_id", "month", "votes", (F.col("votes") - previous).alias("change"))


def film_rating_velocity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rating counts per film and their change, to spot rising films."""
    return film_rating_velocity(_ratings(spark, data_dir))


# DuckDB checks over tables films and film_ratings.
_COUNTED = "rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0"

FILM_MEANS_DUCKDB = f"""
SELECT movie_id, avg(rating) AS avg_rating FROM film_ratings WHERE {_COUNTED} GROUP BY movie_id
"""

FILM_SUMS_AND_VOTES_DUCKDB = f"""
SELECT movie_id, sum(rating) AS total, count(*) AS votes
FROM film_ratings WHERE {_COUNTED} GROUP BY movie_id
"""

FILM_MEANS_TO_THREE_PLACES_DUCKDB = f"""
SELECT movie_id,
       CAST(((sum(CAST(rating * 2 AS BIGINT)) * 1000 + count(*)) // (2 * count(*))) AS DOUBLE) / 1000.0
         AS avg_rating
FROM film_ratings WHERE {_COUNTED} GROUP BY movie_id
"""

RATING_PAIRS_DUCKDB = "SELECT movie_id, rating FROM film_ratings"

RATINGS_WITH_FILMS_DUCKDB = """
SELECT f.movie_id, f.title, f.genres, r.user_id, r.rating, r.timestamp
FROM films f JOIN film_ratings r ON f.movie_id = r.movie_id
"""

FILMS_WITH_MEANS_AND_VOTES_DUCKDB = f"""
SELECT f.movie_id, f.title, f.genres, r.avg_rating, r.votes
FROM films f JOIN (SELECT movie_id, avg(rating) AS avg_rating, count(*) AS votes
                   FROM film_ratings WHERE {_COUNTED} GROUP BY movie_id) r
  ON f.movie_id = r.movie_id
"""

FILMS_WITH_MEANS_DUCKDB = f"""
SELECT f.movie_id, f.title, f.genres, r.avg_rating
FROM films f JOIN (SELECT movie_id, avg(rating) AS avg_rating
                   FROM film_ratings WHERE {_COUNTED} GROUP BY movie_id) r
  ON f.movie_id = r.movie_id
"""

RATINGS_WITH_FILM_MEAN_DUCKDB = f"""
SELECT user_id, movie_id, rating, timestamp, avg(rating) OVER (PARTITION BY movie_id) AS avg_rating
FROM film_ratings WHERE {_COUNTED}
"""

UNRATED_FILMS_DUCKDB = """
SELECT movie_id, title, genres FROM films
WHERE movie_id NOT IN (SELECT movie_id FROM film_ratings)
"""

GENRE_SUMMARY_DUCKDB = f"""
WITH g AS (SELECT movie_id, unnest(list_distinct(list_filter(string_split(genres, '|'),
                  lambda x: x <> '' AND x <> '(no genres listed)'))) AS genre FROM films),
s AS (SELECT movie_id, sum(rating) AS total, count(*) AS votes
      FROM film_ratings WHERE {_COUNTED} GROUP BY movie_id)
SELECT genre, count(*) AS films, count(s.votes) AS rated_films,
       CAST(coalesce(sum(s.votes), 0) AS BIGINT) AS votes,
       CASE WHEN coalesce(sum(s.votes), 0) > 0 THEN sum(s.total) / sum(s.votes) END AS avg_rating
FROM g LEFT JOIN s USING (movie_id) GROUP BY genre
"""

RULE_VIOLATIONS_DUCKDB = """
WITH p AS (SELECT user_id, movie_id, count(*) AS n,
                  count(*) FILTER (WHERE rating IS NULL OR timestamp IS NULL) AS nulls
           FROM film_ratings GROUP BY user_id, movie_id)
SELECT 'rating_key' AS rule, CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR) AS key,
       n AS rows FROM p WHERE n > 1
UNION ALL
SELECT 'rating_not_null', CAST(user_id AS VARCHAR) || ':' || CAST(movie_id AS VARCHAR), nulls
FROM p WHERE nulls > 0
UNION ALL SELECT 'title_not_null', CAST(movie_id AS VARCHAR), 1 FROM films WHERE title IS NULL
UNION ALL SELECT 'genres_not_null', CAST(movie_id AS VARCHAR), 1 FROM films WHERE genres IS NULL
UNION ALL SELECT 'title_length', CAST(movie_id AS VARCHAR), 1 FROM films WHERE length(title) > 200
UNION ALL SELECT 'genres_length', CAST(movie_id AS VARCHAR), 1 FROM films WHERE length(genres) > 100
"""

GENRE_YEAR_TREND_DUCKDB = f"""
WITH g AS (SELECT movie_id,
                  TRY_CAST(NULLIF(regexp_extract(title, '\\(([0-9]{{4}})\\)', 1), '') AS INTEGER) AS year,
                  unnest(list_distinct(list_filter(string_split(genres, '|'),
                         lambda x: x <> '' AND x <> '(no genres listed)'))) AS genre FROM films),
s AS (SELECT movie_id, sum(rating) AS total, count(*) AS votes
      FROM film_ratings WHERE {_COUNTED} GROUP BY movie_id)
SELECT genre, year, count(*) AS films, count(s.votes) AS rated_films,
       CAST(coalesce(sum(s.votes), 0) AS BIGINT) AS votes,
       CASE WHEN coalesce(sum(s.votes), 0) > 0 THEN sum(s.total) / sum(s.votes) END AS avg_rating
FROM g LEFT JOIN s USING (movie_id) WHERE year IS NOT NULL GROUP BY genre, year
"""

RATER_ACTIVITY_DUCKDB = f"""
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS films, avg(rating) AS avg_rating,
       count(*) / (SELECT count(*) FROM film_ratings WHERE {_COUNTED}) AS share
FROM film_ratings WHERE {_COUNTED} GROUP BY user_id
"""

RATING_DISTRIBUTION_DUCKDB = f"""
WITH c AS (SELECT movie_id, rating FROM film_ratings WHERE {_COUNTED}),
g AS (SELECT movie_id, unnest(list_distinct(list_filter(string_split(genres, '|'),
             lambda x: x <> '' AND x <> '(no genres listed)'))) AS genre FROM films),
d AS (SELECT CAST(NULL AS VARCHAR) AS genre, rating, count(*) AS votes FROM c GROUP BY rating
      UNION ALL
      SELECT g.genre, c.rating, count(*) FROM c JOIN g USING (movie_id) GROUP BY g.genre, c.rating)
SELECT genre, rating, votes, votes / sum(votes) OVER (PARTITION BY genre) AS share FROM d
"""

FILM_RATING_VELOCITY_DUCKDB = f"""
WITH t AS (SELECT movie_id, trim(timestamp) AS ts FROM film_ratings WHERE {_COUNTED}),
w AS (SELECT movie_id,
             CASE WHEN regexp_full_match(ts, '[0-9]{{1,18}}')
                  THEN to_timestamp(CASE WHEN CAST(ts AS BIGINT) >= 100000000000
                                         THEN CAST(ts AS BIGINT) // 1000 ELSE CAST(ts AS BIGINT) END)
                  WHEN regexp_full_match(ts, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                  THEN try_strptime(ts || ' +0000', '%Y-%m-%d %H:%M:%S %z') END AS rated_at
      FROM t),
m AS (SELECT movie_id, CAST(date_trunc('month', timezone('UTC', rated_at)) AS DATE) AS month, count(*) AS votes
      FROM w WHERE rated_at IS NOT NULL GROUP BY 1, 2)
SELECT movie_id, month, votes, votes - lag(votes) OVER (PARTITION BY movie_id ORDER BY month) AS change
FROM m
"""
