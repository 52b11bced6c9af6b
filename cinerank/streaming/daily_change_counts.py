"""Daily counts of rating changes per operation from the change stream.

Copies of a change (same change_id) are removed by a streaming
de-duplication; the counts per (UTC day of ``changed_at``, op) are a
streaming aggregation whose state lives in the checkpoint.  A change is late
when it reached the platform more than 24 hours after it was made; late
changes still count towards their own day, so no watermark closes a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank import schemas
from cinerank.session import run_folder
from cinerank.streaming.common import feed, run_available, table_feed

COUNTS = "day date, op string, changes bigint, late bigint"
LATE_AFTER_SECONDS = 24 * 3600


def daily_counts(changes: DataFrame) -> DataFrame:
    """The streaming aggregation of (day, op) -> changes, late."""
    op = F.coalesce(F.lower(F.trim("op")), F.lit("unknown"))
    late = (F.unix_micros("received_at") - F.unix_micros("changed_at")) > F.lit(LATE_AFTER_SECONDS * 1_000_000)
    # The UTC calendar day, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("changed_at") / F.lit(86400)).cast("int"))
    rows = changes.dropDuplicates(["change_id"]).select(
        day.alias("day"), op.alias("op"), late.alias("_late"))
    return rows.groupBy("day", "op").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count(F.when(F.col("_late"), 1)).alias("late"))


def count_changes(spark: SparkSession, changes: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the complete counts table at ``out`` current with the stream."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    run_available(daily_counts(changes).writeStream.outputMode("complete").foreachBatch(publish),
                  checkpoint)


def stream_daily_change_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = run_folder(spark, "stream_daily_change_counts")
    changes = feed(spark, table_feed(data_dir, "rating_changes"), schemas.RATING_CHANGES)
    count_changes(spark, changes, f"{folder}/counts", f"{folder}/checkpoint")
    return spark.read.schema(COUNTS).parquet(f"{folder}/counts")


# DuckDB check over rating_changes.
DAILY_CHANGE_COUNTS_DUCKDB = """
WITH d AS (SELECT DISTINCT change_id, op, changed_at, received_at FROM rating_changes)
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day,
       coalesce(lower(trim(op)), 'unknown') AS op,
       count(*) AS changes,
       count(*) FILTER (WHERE received_at - changed_at > INTERVAL 24 HOURS) AS late
FROM d GROUP BY 1, 2
"""
