"""Top-rated films per genre kept current while ratings stream in.

State: a streaming aggregation holds the running sum and count of counted
ratings per film.  Each micro-batch (update mode) emits the films whose
totals changed; ``foreachBatch`` folds them into a stored per-film totals
table (one row per film, tiny next to the ratings) and republishes the top
five per genre from the totals and the static films table.  Late rows count
like any other: there is no watermark and nothing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import schemas
from cinerank.functions import is_counted
from cinerank.operators.ranking import top_n_per_group
from cinerank.plans.catalogue import by_rating, normalized_films
from cinerank.plans.top_rated import TOP_FIVE_PER_GENRE_DUCKDB
from cinerank.session import run_folder
from cinerank.sources import tables
from cinerank.streaming.common import batch_folder, feed, run_available, table_feed

def top_from_totals(films: DataFrame, totals: DataFrame, n: int = 5) -> DataFrame:
    """(genre, title, year, avg_rating) from per-film totals."""
    means = totals.filter(F.col("votes") > 0).select(
        "movie_id", (F.col("total") / F.col("votes")).alias("avg_rating"))
    rows = normalized_films(films).filter(F.col("year").isNotNull()).join(means, "movie_id")
    cands = rows.select("movie_id", "title", "year", "avg_rating", F.explode("tokens").alias("genre"))
    ranked = top_n_per_group(cands, ["genre"], by_rating(), n)
    return ranked.select("genre", "title", "year", "avg_rating")


def keep_top_rated(spark: SparkSession, films: DataFrame, ratings: DataFrame, folder: str,
                   n: int = 5) -> str:
    """Run the stream over every available rating; return the latest published folder."""
    totals_root, published_root = f"{folder}/totals", f"{folder}/published"
    running = (ratings.filter(is_counted("rating")).groupBy("movie_id")
               .agg(F.sum("rating").alias("total"), F.count(F.lit(1)).alias("votes")))
    latest = {"path": None}

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        previous = _latest(spark, totals_root, batch_id)
        updated = batch.select("movie_id", "total", "votes")
        if previous is not None:
            kept = spark.read.parquet(previous).join(updated.select("movie_id"), "movie_id", "left_anti")
            updated = kept.unionByName(updated)
        target = batch_folder(totals_root, batch_id)
        updated.write.mode("overwrite").parquet(target)
        out = batch_folder(published_root, batch_id)
        top_from_totals(films, spark.read.parquet(target), n).write.mode("overwrite").parquet(out)
        latest["path"] = out
        batch.unpersist()

    run_available(running.writeStream.outputMode("update").foreachBatch(publish),
                  f"{folder}/checkpoint")
    return latest["path"] or _latest(spark, published_root, None)


def _latest(spark: SparkSession, root: str, before: int | None) -> str | None:
    """The folder of the newest batch under ``root`` (older than ``before``)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch="):
            ids.append(int(name.split("=", 1)[1]))
    ids = [i for i in ids if before is None or i < before]
    return batch_folder(root, max(ids)) if ids else None


def stream_top_rated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream film_ratings against the films table; return the last published top five."""
    folder = run_folder(spark, "stream_top_rated")
    ratings = feed(spark, table_feed(data_dir, "film_ratings"), schemas.FILM_RATINGS)
    published = keep_top_rated(spark, tables.films(spark, data_dir), ratings, folder)
    if published is None:
        return spark.createDataFrame([], schemas.TOP_RATED)
    return spark.read.parquet(published)


# DuckDB check: after the whole stream the published result is the batch top five.
STREAMED_TOP_FIVE_DUCKDB = TOP_FIVE_PER_GENRE_DUCKDB
