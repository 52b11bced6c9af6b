"""Continuous ingest of the rating change feed into a change log.

Redelivered copies share a change_id; a streaming de-duplication on change_id
(state kept in the checkpoint) passes each change once, however late its copy
arrives.  Each micro-batch splits into valid changes (op normalised, rating
null for deletes), appended to the change log, and invalid ones, written to a
quarantine with the reason.  No watermark drops anything: lateness of
``changed_at`` does not matter to an append-only log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank import schemas
from cinerank.operators.merge import invalid_changes, valid_changes
from cinerank.session import run_folder
from cinerank.streaming.common import batch_folder, feed, read_batches, run_available, table_feed

CHANGE_LOG = schemas.RATING_CHANGES


def ingest_changes(changes: DataFrame, log: str, quarantine: str, checkpoint: str) -> None:
    """Run the ingest over every available change; returns when caught up.

    Every change id ever seen stays in the de-duplication state, so a copy is
    dropped, and a change kept, however late it comes.
    """
    deduped = changes.dropDuplicates(["change_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        valid_changes(batch).write.mode("overwrite").parquet(batch_folder(log, batch_id))
        invalid_changes(batch).write.mode("overwrite").parquet(batch_folder(quarantine, batch_id))
        batch.unpersist()

    run_available(deduped.writeStream.foreachBatch(write_batch), checkpoint)


def change_log(spark: SparkSession, log: str) -> DataFrame:
    return read_batches(spark, log, CHANGE_LOG)


def stream_change_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the change feed into a fresh change log and return the log."""
    folder = run_folder(spark, "stream_change_ingest")
    changes = feed(spark, table_feed(data_dir, "rating_changes"), schemas.RATING_CHANGES)
    ingest_changes(changes, f"{folder}/log", f"{folder}/quarantine", f"{folder}/checkpoint")
    return change_log(spark, f"{folder}/log")


# DuckDB check over rating_changes: one row per distinct valid change.
VALID_CHANGE_LOG_DUCKDB = """
SELECT DISTINCT change_id, user_id, movie_id,
       CASE WHEN lower(trim(op)) = 'upsert' THEN rating END AS rating,
       lower(trim(op)) AS op, timezone('UTC', changed_at) AS changed_at,
       timezone('UTC', received_at) AS received_at
FROM rating_changes
WHERE lower(trim(op)) = 'delete'
   OR (lower(trim(op)) = 'upsert' AND rating IS NOT NULL AND NOT isnan(rating)
       AND rating BETWEEN 0.5 AND 5.0)
"""
