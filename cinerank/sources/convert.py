"""Dataset conversion between CSV and Parquet, and schema listing.

Conversions are Spark jobs over whole datasets (folders of part files), not
single-file copies: a CSV dataset is read in parallel splits with one
inference pass over all rows, and written as Parquet part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.operators.ranking import dense_ids
from cinerank.sources.csv_io import read_csv, write_csv, write_csv_one_header


def csv_to_parquet(spark: SparkSession, src: str, dst: str, multiline: bool = False,
                   schema: T.StructType | str | None = None) -> DataFrame:
    """Convert a headed CSV dataset to Parquet (replacing ``dst``); return the result.

    Without a schema the column types are inferred from every row, not a sample.
    """
    df = read_csv(spark, src, schema=schema, infer=schema is None, multiline=multiline)
    df.write.mode("overwrite").parquet(dst)
    return spark.read.parquet(dst)


def parquet_to_csv(spark: SparkSession, src: str, dst: str, index_col: str | None = None,
                   sep: str = ",") -> None:
    """Write a Parquet dataset as CSV at ``dst`` with one header line (replacing
    earlier output).

    Nested columns are written as JSON text.  With ``index_col`` a 0-based row
    index in stored order (file, then row within the file) comes first.
    """
    df = spark.read.parquet(src)
    flat = [F.to_json(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)) else F.col(f.name)
            for f in df.schema.fields]
    if index_col:
        located = df.select(*flat, F.col("_metadata.file_path").alias("_source_file"),
                            F.col("_metadata.row_index").alias("_source_row"))
        numbered = dense_ids(located, index_col,
                             [F.col("_source_file").asc(), F.col("_source_row").asc()], start=0)
        out = numbered.select(index_col, *[f.name for f in df.schema.fields])
    else:
        out = df.select(*flat)
    write_csv_one_header(out, dst, sep=sep)


def parquet_schema(spark: SparkSession, path: str) -> DataFrame:
    """(position, name, type, nullable) of a Parquet dataset's columns (all files)."""
    schema = spark.read.option("mergeSchema", "true").parquet(path).schema
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, name string, type string, nullable boolean")


def csv_roundtrip(df: DataFrame, csv_path: str, parquet_path: str,
                  schema: T.StructType) -> DataFrame:
    """Write ``df`` as CSV, convert that CSV to Parquet, and return the Parquet rows.

    Quoting keeps nulls, empty strings, edge spaces, quotes, separators and
    line breaks apart, so the result equals the input.
    """
    spark = df.sparkSession
    write_csv(df, csv_path, sep=",", header=True)
    return csv_to_parquet(spark, csv_path, parquet_path, schema=schema, multiline=True)
