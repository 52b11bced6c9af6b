"""Jobs over delivered raw CSV lines: parsing, quarantine and searches.

Delivered ``movies.csv`` and ``ratings.csv`` files arrive as rows of
(file_name, line_no, line).  These jobs parse them in Spark, set aside what
cannot be used, reconcile every file, and answer the top-rated and newest
searches straight from the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions import lossless_field
from cinerank.operators.quality import (REJECT_COLUMNS, load_reconciliation, quarantine_summary,
                                        rejected_lines)
from cinerank.params import SearchParams
from cinerank.plans.catalogue import newest, top_rated
from cinerank.session import ensure_database, job_folder
from cinerank.sources import tables
from cinerank.sources.csv_io import read_options, read_text_lines, write_text_lines
from cinerank.sources.lines import (cast_rating_fields, films_from_lines, parse_film_lines,
                                    parse_rating_lines, ratings_from_lines)


def text_scan_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed film lines as typed rows."""
    return parse_film_lines(tables.film_lines(spark, data_dir))


def parse_rating_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed rating lines as typed rows."""
    return parse_rating_lines(tables.rating_lines(spark, data_dir))


def cast_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-field conversions of rating lines with an ok flag."""
    return cast_rating_fields(tables.rating_lines(spark, data_dir))


def append_quarantine(rejects: DataFrame, table: str) -> DataFrame:
    """Add rejected lines to the quarantine table, once for each delivered file, and return the table.

    Every file has a partition of its own.  Quarantining a file again, say after a stop,
    replaces its partition and leaves those of other files alone.
    """
    spark = rejects.sparkSession
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rejects.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, delivery string) USING parquet PARTITIONED BY (delivery)")
    (rejects.withColumn("delivery", F.col("file_name")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").insertInto(table))
    return spark.table(table)


def reject_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unusable line with its source and first reason, as the quarantine table has them.

    The table keeps the lines of all deliveries; those of this one are returned.
    """
    db = ensure_database(spark)
    films, ratings = tables.film_lines(spark, data_dir), tables.rating_lines(spark, data_dir)
    table = append_quarantine(rejected_lines(films, ratings), f"{db}.quarantine")
    delivered = films.select("file_name").union(ratings.select("file_name")).distinct()
    return table.join(delivered, table["delivery"] == delivered["file_name"], "left_semi").select(*REJECT_COLUMNS)


def quarantine_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_summary(tables.film_lines(spark, data_dir), tables.rating_lines(spark, data_dir))


def load_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_reconciliation(tables.film_lines(spark, data_dir), tables.rating_lines(spark, data_dir))


def top_rated_from_lines(film_lines: DataFrame, rating_lines: DataFrame,
                         params: SearchParams) -> DataFrame:
    """(genre, title, year, avg_rating) computed from raw delivered lines."""
    ranked = top_rated(films_from_lines(film_lines), ratings_from_lines(rating_lines), params)
    return ranked.select("genre", "title", "year", "avg_rating")


def top_rated_from_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five per genre from raw lines, written as headerless ';' text lines.

    Returns the written lines parsed back into result columns.
    """
    result = top_rated_from_lines(tables.film_lines(spark, data_dir),
                                  tables.rating_lines(spark, data_dir), SearchParams(n=5))
    path = f"{job_folder(spark, 'exports')}/top_rated_from_lines"
    lines = result.select(F.to_csv(F.struct("genre", "title", "year", "avg_rating"),
                                   {"sep": ";", "quote": '"', "escape": '"',
                                    "ignoreLeadingWhiteSpace": "false",
                                    "ignoreTrailingWhiteSpace": "false"}).alias("value"))
    write_text_lines(lines, path)
    back = read_text_lines(spark, path)
    parsed = back.select(F.from_csv("line", "genre string, title string, year int, avg_rating double",
                                    read_options(";", False)).alias("r"))
    return parsed.select("r.*")


def newest_lines(film_lines: DataFrame, n: int = 3) -> DataFrame:
    """(genre, title, year) of the n newest films per genre, from raw lines."""
    return newest(films_from_lines(film_lines), SearchParams(n=n)).select("genre", "title", "year")


def newest_from_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest three per genre from raw film lines, as 'genre;title;year' text
    under one header line.  Returns the written lines parsed back."""
    result = newest_lines(tables.film_lines(spark, data_dir))
    header = spark.createDataFrame([("genre;title;year", 0)], "value string, _part int")
    body = result.select(F.concat_ws(";", *[lossless_field(c, ";") for c in ("genre", "title", "year")]).alias("value"),
                         F.lit(1).alias("_part"), "genre", "year", "title")
    header = header.select("value", "_part", F.lit(None).cast("string").alias("genre"),
                           F.lit(None).cast("int").alias("year"),
                           F.lit(None).cast("string").alias("title"))
    path = f"{job_folder(spark, 'exports')}/newest_from_lines"
    # One global sort puts the header ahead of the body lines, which follow in
    # genre, then newest-first order.
    ordered = header.unionByName(body).orderBy("_part", "genre", F.col("year").desc(),
                                               F.col("title").desc())
    write_text_lines(ordered.select("value"), path)
    back = read_text_lines(spark, path).filter(F.col("line") != "genre;title;year")
    parsed = back.select(F.from_csv("line", "genre string, title string, year int",
                                    read_options(";", False)).alias("r"))
    return parsed.select("r.*")
