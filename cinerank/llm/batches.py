"""Arrow helpers shared by the text operators."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that one step of a Python task holds together with its results.
SLICE_ROWS = 512


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into small ones, so results are handed on before the next are made."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_or_empty(column: str) -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all executors share."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


def a_task_each(files: DataFrame) -> DataFrame:
    """Deal out a table of files so that each is read by a task of its own.

    The number is given because Spark would put such small rows into one task.
    """
    return files.repartitionByRange(max(files.count(), 1), "file")
