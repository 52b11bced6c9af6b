"""Loading delivered rating files into the landing table exactly once.

Each delivered file is one unit of work.  A run lists the delivered file
names, skips those recorded in the load manifest, parses the rest and writes
each file's rows into its own partition of the landing table with dynamic
partition overwrite, and only then records the files in the manifest.  A run
stopped after writing but before recording simply rewrites the same
partitions on the next run, so no line is loaded twice and none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.session import materialize
from cinerank.sources.lines import parse_rating_lines

LANDING_COLUMNS = ["file_name", "line_no", "user_id", "movie_id", "rating", "timestamp"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def loaded_files(spark: SparkSession, manifest: str) -> DataFrame:
    """File names already recorded as loaded."""
    if not _exists(spark, manifest):
        return spark.createDataFrame([], "file_name string")
    return spark.read.parquet(manifest).select("file_name")


def load_new_rating_files(spark: SparkSession, lines: DataFrame, landing: str,
                          manifest: str) -> int:
    """Load the delivered files not yet in the manifest; return how many there were."""
    pending = materialize(lines.select("file_name").distinct()
                          .join(loaded_files(spark, manifest), "file_name", "left_anti"), "pending_files")
    files = pending.count()
    if not files:
        return 0
    batch = lines.join(pending, "file_name", "left_semi")
    rows = parse_rating_lines(batch).select(*LANDING_COLUMNS)
    (rows.withColumn("file_key", F.col("file_name"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_key").parquet(landing))
    pending.write.mode("append").parquet(manifest)
    return files


def landing_rows(spark: SparkSession, landing: str) -> DataFrame:
    """The landing table's rows (empty before the first load)."""
    if not _exists(spark, landing):
        return spark.createDataFrame([], "file_name string, line_no bigint, user_id bigint, "
                                         "movie_id bigint, rating double, timestamp string")
    return spark.read.parquet(landing).select(*LANDING_COLUMNS)
