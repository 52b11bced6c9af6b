"""Catalog tables that are replaced in one step.

The rows are written to a new folder first.  Only when they are complete is the table
pointed to them, by one change in the catalog.  Readers see the old rows or the new
ones, and a write that fails leaves the old table as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cinerank.session import run_folder


def publish_table(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the catalog table ``table`` by the rows of ``df`` and return the table.

    ``partition_by`` names the columns that folders are made for.  A table whose columns
    change is dropped and created again, once its new rows are written.  Earlier folders
    stay, so that running queries can end.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"tables/{table}")
    df.write.partitionBy(*partition_by).parquet(path)
    columns = [f for f in df.schema if f.name not in partition_by] + [df.schema[name] for name in partition_by]
    if spark.catalog.tableExists(table) and [(f.name, f.dataType) for f in spark.table(table).schema] == [
            (f.name, f.dataType) for f in columns]:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        _create(spark, table, path, columns, partition_by)
    return spark.table(table)


def _create(spark: SparkSession, table: str, path: str, columns: list, partition_by: Sequence[str]) -> None:
    """Create the table over existing files.

    Its partitions are the folders found at its location, not entries in the catalog, so
    that a new location brings its own partitions.
    """
    setting = "spark.sql.hive.manageFilesourcePartitions"
    before = spark.conf.get(setting)
    listed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    divided = f"PARTITIONED BY ({', '.join(f'`{name}`' for name in partition_by)})" if partition_by else ""
    try:
        spark.conf.set(setting, "false")
        spark.sql(f"CREATE TABLE {table} ({listed}) USING parquet {divided} LOCATION '{path}'")
    finally:
        spark.conf.set(setting, before)
