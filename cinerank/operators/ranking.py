"""Ranking, top-N per group and dense row numbers.

Two strategies, chosen by how many rows per group are kept:

* **Bounded N** (up to ``WINDOW_LIMIT_MAX``): ``row_number`` over a window
  partitioned by the group and a literal ``rank <= N`` filter.  Catalyst turns
  this into a *WindowGroupLimit* on both sides of the shuffle, so every map
  task ships at most N rows per group and a hot group never floods one task.

* **Unbounded** (rank every row, dense ids, global positions): a range-
  partitioned sort on (group, order) spreads even a hot group over many tasks.
  Each task numbers its rows locally; a small table of per-(task, group) row
  counts — at most one row per task boundary and group — gives each span its
  offset.  No window ever holds a whole group.  The sorted rows are written
  once to the shared folder, so both passes read identical files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import run_folder

# Largest N for which Spark plans a WindowGroupLimit (its default threshold).
WINDOW_LIMIT_MAX = 1000


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in (cols or [])]


def top_n_per_group(df: DataFrame, group_cols: Sequence, order_cols: Sequence,
                    n: int | None, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by a total order; all rows when n is None.

    Ties in ``order_cols`` are cut, not kept, so the order must be total for a
    stable answer.  A negative n is an error.
    """
    if n is not None and n < 0:
        raise ValueError(f"n must not be negative, got {n}")
    if n == 0:
        n = None
    if n is not None and n <= WINDOW_LIMIT_MAX:
        w = Window.partitionBy(*_cols(group_cols)).orderBy(*_cols(order_cols))
        ranked = df.withColumn(rank_col, F.row_number().over(w))
        return ranked.filter(F.col(rank_col) <= F.lit(n))
    ranked = rank_all(df, group_cols, order_cols, rank_col)
    if n is not None:
        ranked = ranked.filter(F.col(rank_col) <= F.lit(n))
    return ranked


def rank_all(df: DataFrame, group_cols: Sequence, order_cols: Sequence,
             rank_col: str = "rank", rank_type: str = "int", presorted: bool = False,
             position_col: str | None = None) -> DataFrame:
    """1-based row number of every row within its group, without per-group windows.

    With no group columns this is the global position of each row.  With
    ``presorted`` the rows are numbered in the order their partitions hold
    them.  ``position_col`` names a column for the position among all rows.
    """
    groups = list(group_cols or [])
    sort_keys = _cols(groups) + _cols(order_cols)
    ordered = df.orderBy(*sort_keys) if sort_keys and not presorted else df
    tagged = _sorted_on_storage(ordered)
    group_names = [g if isinstance(g, str) else None for g in groups]
    if any(g is None for g in group_names):
        raise TypeError("group columns must be given by name")
    if groups:
        # These rows may be shuffled to their spans, and a number is shorter than a file's name.
        tagged = tagged.withColumn("_rank_file", _file_number("_rank_file"))
    spans = (tagged.groupBy("_rank_file", *group_names)
             .agg(F.count(F.lit(1)).alias("_span_rows"), F.min("_rank_row").alias("_span_first"))
             .withColumn("_rank_task", F.col("_rank_file") if groups else _file_number("_rank_file")))
    before = Window.partitionBy(*group_names).orderBy("_rank_task").rowsBetween(
        Window.unboundedPreceding, -1)
    spans = spans.withColumn("_span_before",
                             F.coalesce(F.sum("_span_rows").over(before), F.lit(0)))
    # Rows in the files of earlier tasks; the table of spans is small.
    earlier_tasks = Window.orderBy("_rank_task").rangeBetween(Window.unboundedPreceding, -1)
    if position_col:
        spans = spans.withColumn("_task_before", F.coalesce(F.sum("_span_rows").over(earlier_tasks), F.lit(0)))
    spans = spans.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(group_names)],
                         F.col("_rank_file").alias("_span_file"), "_span_first", "_span_before",
                         *["_task_before"] * bool(position_col))
    if not groups:
        spans = F.broadcast(spans)  # one row for each file
    cond = F.col("_rank_file") == F.col("_span_file")
    for i, g in enumerate(group_names):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    joined = tagged.join(spans, cond, "inner")
    rank = (F.col("_span_before") + (F.col("_rank_row") - F.col("_span_first")) + 1).cast(rank_type)
    out = joined.withColumn(rank_col, rank)
    if position_col:
        out = out.withColumn(position_col, F.col("_task_before") + F.col("_rank_row") + 1).drop("_task_before")
    return out.drop("_rank_file", "_rank_row", "_span_file", "_span_first", "_span_before",
                    *[f"_g{i}" for i in range(len(group_names))])


def _sorted_on_storage(ordered: DataFrame) -> DataFrame:
    """Write sorted rows to the shared folder and read them back with their place.

    Both passes of the numbering (per-task counts, then ids) must see the same
    rows in the same order.  Written files fix that once and survive the loss
    of an executor: the files of task i hold the i-th range of the sort, and
    ``_metadata.row_index`` is a row's position inside its file.
    """
    spark = ordered.sparkSession
    path = run_folder(spark, "sorted")
    ordered.write.parquet(path)
    back = spark.read.schema(ordered.schema).parquet(path)
    return back.select(
        *[F.col(f"`{c}`") for c in back.columns],
        F.col("_metadata.file_name").alias("_rank_file"),
        F.col("_metadata.row_index").alias("_rank_row"))


def _file_number(name: str) -> Column:
    """A number that orders the files of a sorted write, from the column with their names.

    A task may split its output over several files (part-<task>-...-c000,
    -c001, ... when a record limit per file is set); files order by task,
    then by that counter.
    """
    task = F.regexp_extract(name, r"^part-([0-9]+)", 1).cast("long")
    counter = F.coalesce(F.regexp_extract(name, r"-c([0-9]+)(\.|$)", 1).try_cast("long"), F.lit(0))
    return task * F.lit(1_000_000) + counter


def dense_ids(df: DataFrame, id_col: str, order_cols: Sequence | None = None,
              start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` with no gap, in ``order_cols`` order.

    Rows equal in every order column are interchangeable.  Without an order
    the rows are numbered as they lie in their partitions, with no sort and no
    shuffle; every row still gets a distinct id from ``start`` to
    ``start + count - 1``.
    """
    numbered = rank_all(df, [], order_cols or [], id_col, rank_type="long")
    if start != 1:
        numbered = numbered.withColumn(id_col, F.col(id_col) + F.lit(start - 1))
    return numbered


def stable_ids(df: DataFrame, id_col: str, key_cols: Sequence[str], start: int = 1) -> DataFrame:
    """Distinct ids ``start..start+count-1`` that a rerun on the same rows reproduces.

    Rows are hash-partitioned on ``key_cols`` into a fixed number of
    partitions and sorted inside them, so every row's place is fixed without
    the sampling pass of a global sort.  Use it when the id order is open and
    no key value holds many rows (hash placement puts a key in one task).
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartition(parts, *key_cols).sortWithinPartitions(*key_cols)
    numbered = rank_all(laid_out, [], [], id_col, rank_type="long", presorted=True)
    if start != 1:
        numbered = numbered.withColumn(id_col, F.col(id_col) + F.lit(start - 1))
    return numbered


def with_position(df: DataFrame, order_cols: Sequence, position_col: str = "position",
                  position_type: str = "int") -> DataFrame:
    """Global 1-based position of every row in the given total order."""
    return rank_all(df, [], order_cols, position_col, rank_type=position_type)
