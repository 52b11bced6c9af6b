"""Declared schemas of the catalogue tables.

Every job reads its inputs with these schemas instead of inferring them, so a
scan never needs an extra pass and a drifting file fails loudly.
"""

from pyspark.sql import types as T

FILMS = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

FILM_RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
])

# Raw lines of delivered CSV files, one row per physical line.
DELIVERED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RATING_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

FILM_SEARCHES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("regexp", T.StringType()),
    T.StructField("year_from", T.IntegerType()),
    T.StructField("year_to", T.IntegerType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("n", T.IntegerType()),
    T.StructField("ignore_case", T.BooleanType()),
    T.StructField("genre_mode", T.StringType()),
])

TABLES = {
    "films": FILMS,
    "film_ratings": FILM_RATINGS,
    "film_lines": DELIVERED_LINES,
    "rating_lines": DELIVERED_LINES,
    "rating_changes": RATING_CHANGES,
    "film_searches": FILM_SEARCHES,
}

# Result shapes.
TOP_RATED = "genre string, title string, year int, avg_rating double"
NEWEST = "genre string, title string, year int"
MART = ("mart_id bigint, movie_id bigint, title string, year int, genre string, "
        "avg_rating double")
