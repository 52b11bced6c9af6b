"""Readers for the catalogue's Parquet tables.

Each table is read with its declared schema, so Spark prunes columns and
pushes filters into the Parquet scan without an inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One catalogue table, read with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def films(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "films")


def film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_ratings")


def film_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_lines")


def rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_lines")


def rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_changes")


def film_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "film_searches")


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet dataset exactly as stored (self-describing schema)."""
    return spark.read.parquet(path)


def parquet_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the films table as it is stored."""
    return parquet_scan(spark, table_path(data_dir, "films"))
