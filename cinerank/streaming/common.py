"""Shared pieces of the streaming jobs.

Every job reads its feed with ``readStream`` from Parquet files (new files are
new arrivals), keeps its progress and state in a checkpoint folder, and
writes through ``foreachBatch`` into folders keyed by the batch id.  A batch
that is replayed after a failure rewrites the same folder, so output is
exactly-once even though the sink itself is plain Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def table_feed(data_dir: str, name: str) -> str:
    """The path of a table as a stream source, be it one file or a folder of part files.

    Spark streams a single file only through a pattern, which this path is.
    """
    return f"{data_dir}/{name}.parque[t]"


def feed(spark: SparkSession, folder: str, schema: StructType,
         max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files in ``folder`` (or matching it)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_available(writer, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; returns the finished query."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on whatever storage the path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All batch folders under ``root`` (an empty frame before the first batch)."""
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())
