"""The ratings warehouse: landing tables, the per-film-and-genre mart and its
parameterised search function.

Load path: delivered lines -> typed landing tables (a surrogate key per film
line, ratings as decimal(3,1)) -> mart with one row per rated film and genre
(a film without genres keeps one row with a null genre) -> a SQL table
function that filters and ranks the mart.  The mart is stored partitioned by
genre, so a genre search reads only its partitions, and each row knows its place
in its genre.  A search for all rows ranks them in spans of neighbouring places, so
that no task ranks a whole genre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions import release_year, strip_year, usable_genres
from cinerank.functions.text import decimal_text
from cinerank.operators.ranking import dense_ids, rank_all, with_position
from cinerank.operators.relational import mean_ratings, rounded_mean_ratings
from cinerank.session import ensure_database, materialize
from cinerank.sources import tables
from cinerank.sources.lines import parse_film_lines, parse_rating_lines
from cinerank.sources.published import publish_table

MART_COLUMNS = ["mart_id", "movie_id", "title", "year", "genre", "avg_rating"]
SEARCH_FUNCTION = "search_mart"

# Places of a genre that one task ranks together.
SPAN_PLACES = 100_000

# The mart search: case-insensitive title pattern, inclusive year bounds (a
# null year fails a given bound), a genre pattern whose first case-insensitive
# match must span the genre, and the first n per genre.  Null or 0 = absent.
# With n, each task keeps its first n rows of a genre.  Without n, a row's rank is
# its number within its span plus the hits in earlier spans.  The half that the
# argument rules out is dropped when the query is planned.
SEARCH_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(
    regexp STRING DEFAULT NULL, year_from INT DEFAULT NULL, year_to INT DEFAULT NULL,
    genre_pattern STRING DEFAULT NULL, n INT DEFAULT NULL)
RETURNS TABLE (genre STRING, title STRING, year INT, avg_rating DOUBLE, movie_id BIGINT, rank INT)
RETURN
  WITH hits AS (
    SELECT genre, title, year, avg_rating, movie_id, place, span
    FROM {mart}
    WHERE genre IS NOT NULL
      AND (nullif(regexp, '') IS NULL OR regexp_like(title, concat('(?iu)', regexp)))
      AND (nullif(year_from, 0) IS NULL OR year >= year_from)
      AND (nullif(year_to, 0) IS NULL OR year <= year_to)
      AND (genre_pattern IS NULL
           OR regexp_extract(genre, concat('(?iu)', genre_pattern), 0) = genre)
  ),
  first_rows AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY place) AS INT) AS rank FROM hits
  ),
  spans AS (
    SELECT genre, span, coalesce(sum(count(*)) OVER (
             PARTITION BY genre ORDER BY span ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
    FROM hits GROUP BY genre, span
  ),
  numbered AS (
    SELECT *, row_number() OVER (PARTITION BY genre, span ORDER BY place) AS number FROM hits
  )
  SELECT genre, title, year, avg_rating, movie_id, rank FROM first_rows
  WHERE nullif(n, 0) IS NOT NULL AND rank <= n
  UNION ALL
  SELECT numbered.genre, title, year, avg_rating, movie_id, CAST(earlier + number AS INT)
  FROM numbered JOIN spans ON numbered.genre = spans.genre AND numbered.span = spans.span
  WHERE nullif(n, 0) IS NULL
"""


def mart_rows(films: DataFrame, means: DataFrame) -> DataFrame:
    """(movie_id, title, year, genre, avg_rating): one row per rated film and genre."""
    normalized = films.select("movie_id", strip_year("title").alias("title"),
                              release_year("title").alias("year"),
                              usable_genres("genres").alias("tokens"))
    joined = normalized.join(means, "movie_id", "inner")
    return joined.select("movie_id", "title", "year", F.explode_outer("tokens").alias("genre"),
                         "avg_rating")


def ranked_mart(films: DataFrame, ratings: DataFrame, digits: int | None = 4) -> DataFrame:
    """The mart with each row's ``place`` in its genre: best mean, then newest, then title.

    One sort gives the places and the dense mart_id values.  Its order is total, so a
    rerun over the same input gives the same table.
    """
    means = rounded_mean_ratings(ratings, digits) if digits is not None else mean_ratings(ratings)
    order = [F.col("avg_rating").desc(), F.col("year").desc_nulls_last(), F.col("title").asc(), F.col("movie_id").asc()]
    ranked = rank_all(mart_rows(films, means), ["genre"], order, "place", "long", position_col="mart_id")
    return ranked.select(*MART_COLUMNS, "place")


def build_mart(films: DataFrame, ratings: DataFrame, digits: int | None = 4) -> DataFrame:
    """The mart with dense mart_id values (means rounded to ``digits``, or exact)."""
    return ranked_mart(films, ratings, digits).select(*MART_COLUMNS)


def store_mart(ranked: DataFrame, table: str, span_places: int = SPAN_PLACES) -> DataFrame:
    """Replace the mart catalog table by a ranked mart, partitioned by genre."""
    rows = ranked.withColumn("span", F.floor(F.col("place") / span_places))
    # Few files per genre; Spark splits the genres that are too large for one task.
    return publish_table(rows.hint("rebalance", "genre"), table, ["genre"]).select(*MART_COLUMNS)


def register_search_function(spark: SparkSession, mart_table: str,
                             name: str = SEARCH_FUNCTION) -> str:
    """Register the mart search as a reusable SQL table function."""
    spark.sql(SEARCH_FUNCTION_SQL.format(name=name, mart=mart_table))
    return name


def search_mart(spark: SparkSession, regexp: str | None = None, year_from: int | None = None,
                year_to: int | None = None, genre_pattern: str | None = None,
                n: int | None = None, name: str = SEARCH_FUNCTION) -> DataFrame:
    """Call the registered search function with bound arguments."""
    if n is not None and n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    return spark.sql(f"SELECT * FROM {name}(:regexp, :year_from, :year_to, :genre_pattern, :n)",
                     args={"regexp": regexp, "year_from": year_from, "year_to": year_to,
                           "genre_pattern": genre_pattern, "n": n})


def build_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from films and ratings and store it as a catalog table."""
    db = ensure_database(spark)
    mart = ranked_mart(tables.films(spark, data_dir), tables.film_ratings(spark, data_dir))
    return store_mart(mart, f"{db}.mart")


def mart_table_function_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the mart for titles matching 'night', three per genre."""
    db = ensure_database(spark)
    build_mart_job(spark, data_dir)
    register_search_function(spark, f"{db}.mart")
    return search_mart(spark, regexp="night", n=3).select("genre", "title", "year", "avg_rating")


def client_lines(results: DataFrame) -> DataFrame:
    """(line_no, line): a header, then one 'genre;title;year;rating;' line per row.

    Fields are trimmed and each is followed by ';'; the rating prints as the
    4-decimal mean in shortest form.  Rows follow genre, then rank.
    """
    spark = results.sparkSession
    units = F.round(F.col("avg_rating") * F.lit(10000)).cast("long")
    fields = [F.coalesce(F.trim(F.col(c).cast("string")), F.lit("")) for c in ("genre", "title", "year")]
    fields.append(F.coalesce(decimal_text(units, 4), F.lit("")))
    text = F.concat(*[F.concat(f, F.lit(";")) for f in fields])
    body = with_position(results.select(text.alias("line"), "genre", "rank"),
                         [F.col("genre").asc(), F.col("rank").asc()], "line_no")
    body = body.select((F.col("line_no") + 1).cast("int").alias("line_no"), "line")
    header = spark.createDataFrame([(1, "genre;title;year;rating")], "line_no int, line string")
    return header.unionByName(body)


def mart_search_client_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the mart search for 'harbor' (five per genre) as client lines."""
    db = ensure_database(spark)
    build_mart_job(spark, data_dir)
    register_search_function(spark, f"{db}.mart")
    return client_lines(search_mart(spark, regexp="harbor", n=5))


def landing_films(film_lines: DataFrame) -> DataFrame:
    """(m_id, m_movieid, m_title, m_genres) per well-formed film line, m_id by line order."""
    parsed = parse_film_lines(film_lines)
    numbered = dense_ids(parsed, "m_id", [F.col("file_name").asc(), F.col("line_no").asc()])
    return numbered.select("m_id", F.col("movie_id").alias("m_movieid"),
                           F.col("title").alias("m_title"), F.col("genres").alias("m_genres"))


def landing_ratings(parsed: DataFrame) -> DataFrame:
    """(r_userid, r_movieid, r_rating decimal(3,1), r_timestamp) of parsed rating lines."""
    return parsed.select(F.col("user_id").alias("r_userid"), F.col("movie_id").alias("r_movieid"),
                         F.col("rating").cast("decimal(3,1)").alias("r_rating"),
                         F.col("timestamp").alias("r_timestamp"))


def landing_load(spark: SparkSession, film_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Replace both landing tables; return the film landing table."""
    db = ensure_database(spark)
    publish_table(landing_ratings(parse_rating_lines(rating_lines)), f"{db}.lnd_rating")
    return publish_table(landing_films(film_lines), f"{db}.lnd_movie")


def landing_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_load(spark, tables.film_lines(spark, data_dir), tables.rating_lines(spark, data_dir))


def warehouse_load(spark: SparkSession, film_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Database, landing tables, mart and search function from delivered lines.

    The mart takes one film per id (its first well-formed line) and the mean of
    the film's well-formed ratings, rounded as in ``build_mart``.
    """
    db = ensure_database(spark)
    # Landing and mart share one parse; the mart needs the ratings before they are rounded.
    parsed = materialize(parse_rating_lines(rating_lines), "parsed_ratings")
    publish_table(landing_ratings(parsed), f"{db}.lnd_rating")
    publish_table(landing_films(film_lines), f"{db}.lnd_movie")
    films = spark.table(f"{db}.lnd_movie").groupBy("m_movieid").agg(
        F.min_by(F.struct("m_title", "m_genres"), F.col("m_id")).alias("_first"))
    films = films.select(F.col("m_movieid").alias("movie_id"), F.col("_first.m_title").alias("title"),
                         F.col("_first.m_genres").alias("genres"))
    mart = store_mart(ranked_mart(films, parsed), f"{db}.mart")
    register_search_function(spark, f"{db}.mart")
    return mart


def warehouse_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse_load(spark, tables.film_lines(spark, data_dir), tables.rating_lines(spark, data_dir))


# DuckDB check over films and film_ratings: the mart search for 'night', three
# per genre, on means rounded half up to four places.
NIGHT_SEARCH_DUCKDB = r"""
WITH f AS (
  SELECT movie_id,
         trim(regexp_replace(title, '\s*\([0-9]{4}\)', '', 'g')) AS title,
         TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS INTEGER) AS year,
         list_distinct(list_filter(string_split(genres, '|'),
                       lambda x: x <> '' AND x <> '(no genres listed)')) AS toks
  FROM films),
r AS (SELECT movie_id,
             ((sum(CAST(rating * 2 AS BIGINT)) * 10000 + count(*)) // (2 * count(*))) / 10000.0
               AS avg_rating
      FROM film_ratings
      WHERE rating IS NOT NULL AND NOT isnan(rating) AND rating BETWEEN 0.5 AND 5.0
      GROUP BY movie_id),
m AS (SELECT movie_id, title, year, CAST(avg_rating AS DOUBLE) AS avg_rating, unnest(toks) AS genre
      FROM f JOIN r USING (movie_id))
SELECT genre, title, year, avg_rating FROM m
WHERE regexp_matches(title, '(?i)night')
QUALIFY row_number() OVER (PARTITION BY genre
        ORDER BY avg_rating DESC, year DESC NULLS LAST, title, movie_id) <= 3
"""
