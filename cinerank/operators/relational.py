"""Joins and aggregations over films and ratings.

Aggregate before joining: ratings are reduced to one row per film with
partial (map-side) aggregation, so a film holding a large share of all
ratings costs one row per map task in the shuffle, not all of its ratings.
Joins then pair films with small per-film rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions import exact_sum, genre_tokens, is_counted, round_half_up
from cinerank.session import materialize


# Largest key set that prefilter_by_keys broadcasts (8 bytes a key: ~16 MB).
BROADCAST_KEYS_MAX = 2_000_000


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key: str,
                      max_keys: int = BROADCAST_KEYS_MAX) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``keys``, when that is cheap to know.

    The distinct keys are counted first; up to ``max_keys`` of them are
    broadcast and ``df`` is cut with a map-side semi join (no shuffle of
    ``df``).  A larger key set is not worth a shuffle of ``df`` by key (a hot
    key would land in one task), so ``df`` is returned whole and the caller's
    own join does the restriction after aggregation.
    """
    distinct = keys.select(key).distinct()
    if distinct.count() <= max_keys:
        return df.join(F.broadcast(distinct), key, "left_semi")
    return df


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows whose value counts (non-null, finite, 0.5 to 5.0)."""
    return ratings.filter(is_counted("rating"))


def mean_ratings(ratings: DataFrame) -> DataFrame:
    """(movie_id, avg_rating): mean of counted ratings per film, unrounded."""
    return (counted_ratings(ratings).groupBy("movie_id")
            .agg(F.avg("rating").alias("avg_rating")))


def rounded_mean_ratings(ratings: DataFrame, digits: int) -> DataFrame:
    """(movie_id, avg_rating): mean rounded half away from zero, decided exactly."""
    stats = (counted_ratings(ratings).groupBy("movie_id")
             .agg(exact_sum("rating").alias("_total"), F.count(F.lit(1)).alias("_votes")))
    return stats.select("movie_id",
                        round_half_up(F.col("_total"), F.col("_votes"), digits).alias("avg_rating"))


def rating_sum_count(ratings: DataFrame) -> DataFrame:
    """(movie_id, total, votes) of counted ratings in one aggregation pass."""
    return (counted_ratings(ratings).groupBy("movie_id")
            .agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("votes")))


def collect_ratings(ratings: DataFrame) -> DataFrame:
    """(movie_id, ratings, mean): every counted rating of a film, ascending.

    The list is rebuilt from a per-film histogram of distinct values, so the
    shuffle carries (film, value, count) rows and no task ever gathers the
    raw ratings of a hot film; only the final row expands the histogram.
    """
    histogram = (counted_ratings(ratings).groupBy("movie_id", "rating")
                 .agg(F.count(F.lit(1)).alias("times")))
    per_film = histogram.groupBy("movie_id").agg(
        F.sort_array(F.collect_list(F.struct("rating", "times"))).alias("_bins"),
        F.sum(F.col("rating") * F.col("times")).alias("_total"),
        F.sum("times").alias("_votes"))
    expanded = F.flatten(F.transform("_bins", lambda b: F.array_repeat(b["rating"], b["times"].cast("int"))))
    return per_film.select("movie_id", expanded.alias("ratings"),
                           (F.col("_total") / F.col("_votes")).alias("mean"))


def avg_with_attributes(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """(movie_id, title, genres, avg_rating) for films with counted ratings."""
    return (films.select("movie_id", "title", "genres")
            .join(mean_ratings(ratings), "movie_id", "inner"))


def join_movies_ratings(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per rating of a known film, with the film's title and genres."""
    return (films.select("movie_id", "title", "genres")
            .join(ratings.select("movie_id", "user_id", "rating", "timestamp"), "movie_id", "inner")
            .select("movie_id", "title", "genres", "user_id", "rating", "timestamp"))


def join_preaggregated(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films joined to their per-film mean and vote count (counted ratings only)."""
    stats = (counted_ratings(ratings).groupBy("movie_id")
             .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("votes")))
    return (films.select("movie_id", "title", "genres").join(stats, "movie_id", "inner")
            .select("movie_id", "title", "genres", "avg_rating", "votes"))


def join_back_average(ratings: DataFrame) -> DataFrame:
    """Counted rating rows, each with the mean of its film attached.

    The means are stored before they are joined.  Both sides of the join then come
    straight from a scan, which lets Spark spread a hot film over several tasks; an
    aggregate computed within the join's own stage would tie the film to one.
    """
    detail = counted_ratings(ratings)
    means = materialize(mean_ratings(ratings), "film_means")
    return (detail.join(means, "movie_id", "inner")
            .select("user_id", "movie_id", "rating", "timestamp", "avg_rating"))


def unrated_films(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Films that no rating row names, whatever the rating value."""
    rated = ratings.select("movie_id").distinct()
    return films.select("movie_id", "title", "genres").join(rated, "movie_id", "left_anti")


# Recursive SQL for the integers 1 to :last.
NUMBER_SERIES_SQL = """
    WITH RECURSIVE series(n) AS (
        SELECT 1
        UNION ALL
        SELECT n + 1 FROM series WHERE n < :last
    )
    SELECT CAST(n AS INT) AS n FROM series
"""


def longest_genre_list(films: DataFrame) -> int:
    """Token count of the longest genre list (0 when every list is null)."""
    k = F.length("genres") - F.length(F.replace("genres", F.lit("|"), F.lit(""))) + 1
    return int(films.agg(F.max(k).alias("m")).first()["m"] or 0)


def number_series(films: DataFrame, longest: int | None = None) -> DataFrame:
    """(n): 1 .. (longest genre list length + 1), by recursive SQL.

    The recursion adds one level per integer, so the session's recursion
    level limit is raised to the length it must reach when that is larger.
    """
    spark = films.sparkSession
    if longest is None:
        longest = longest_genre_list(films)
    needed = longest + 2
    current = int(spark.conf.get("spark.sql.cteRecursionLevelLimit", "100"))
    if needed > current:
        spark.conf.set("spark.sql.cteRecursionLevelLimit", str(needed))
    return spark.sql(NUMBER_SERIES_SQL, args={"last": longest + 1})


# Largest (count, position) table that token_positions broadcasts.
PAIRS_BROADCAST_ROWS = 1_000_000


def token_positions(films: DataFrame) -> DataFrame:
    """(movie_id, n, token) for every token position of every non-null genre list.

    Positions come from an equality join on the token count: each distinct
    count k is paired with the series values 1..k (a table of at most
    m * (m + 1) / 2 rows for the longest list m), and films join that table
    on k.  No film is compared with every series value.
    """
    k = F.length("genres") - F.length(F.replace("genres", F.lit("|"), F.lit(""))) + 1
    lists = films.filter(F.col("genres").isNotNull()).select(
        "movie_id", "genres", k.cast("int").alias("k"))
    # One scan for the few distinct counts, one for the join.
    found = [row["k"] for row in lists.select("k").distinct().collect()]
    longest = max(found, default=0)
    counts = films.sparkSession.createDataFrame([(n,) for n in found], "k int")
    series = number_series(films, longest)
    pairs = counts.join(series, F.col("n") <= F.col("k"), "inner").select("k", "n")
    # Few distinct k values hold all films, so a shuffle join on k would put
    # whole count classes in one task; the pair table is bounded by
    # longest * (longest + 1) / 2 rows and is broadcast when that bound is small.
    if longest * (longest + 1) // 2 <= PAIRS_BROADCAST_ROWS:
        pairs = F.broadcast(pairs)
    out = lists.join(pairs, "k", "inner")
    return out.select("movie_id", F.col("n").cast("int").alias("n"),
                      F.element_at(genre_tokens("genres"), F.col("n")).alias("token"))


def genre_positions(films: DataFrame) -> DataFrame:
    """(movie_id, pos, genre): every token with its 1-based position, as written."""
    return films.filter(F.col("genres").isNotNull()).select(
        "movie_id", F.posexplode(genre_tokens("genres")).alias("pos", "genre")).select(
        "movie_id", (F.col("pos") + 1).cast("int").alias("pos"), "genre")
