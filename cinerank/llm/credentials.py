"""Secrets in text, with weak candidates confirmed by the parts that belong to them.

Assignments of passwords, access identifiers and long hexadecimal strings are reported
wherever they stand.  Other parts of a credential say little alone: a user name, an
opaque string or the address of a service.  They are reported only where the parts that
complete them stand in the same scope, the characters around them.  An interval join
finds those: a text is divided into blocks as long as a scope, and a candidate meets the
parts of its own block and of the blocks beside it, so that no text is compared as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.batches import text_or_empty
from cinerank.session import materialize

#: How far apart, in characters, the parts of one credential may start.
SCOPE = 300


@dataclass(frozen=True)
class Kind:
    """A part of credentials: its pattern, whose first group has ``least`` characters or more.

    ``needs`` lists the parts (identifier, secret) that must stand in scope; none if the
    kind is reported by itself.
    """

    name: str
    part: str
    pattern: str
    least: int = 1
    needs: tuple[str, ...] = ()


_ASSIGNED = r"""["']?\x20*[:=]\x20*["']?"""
#: In the order in which spans with the same start are listed.
BASE_KINDS = (
    Kind("assign", "secret", rf"(?:(?i:password|passwd|secret|token|api_?key)){_ASSIGNED}([A-Za-z0-9+/_.=-]+)", 6),
    Kind("access", "identifier", r"(AKIA[A-Z0-9]{16,})"),
    Kind("hex", "secret", r"([0-9a-f]{24,})"),
)
WEAK_KINDS = (
    Kind("user", "identifier", rf"\b(?:(?i:user_?name|user|login|account|client_?id)){_ASSIGNED}([A-Za-z0-9@._-]+)", 3,
         ("secret",)),
    Kind("opaque", "secret", r"(?<![A-Za-z0-9+/])((?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40})(?![A-Za-z0-9+/])", 1,
         ("identifier",)),
    Kind("endpoint", "endpoint", r"""\b([a-z][a-z0-9+]{1,20}://[^\x00-\x20"'<>]+)""", 1, ("identifier", "secret")),
)
KINDS = BASE_KINDS + WEAK_KINDS


def _matches(kind: Kind) -> Column:
    """Lengths of the pattern's matches, of their first groups, and of what stands before each."""
    pattern = F.lit(kind.pattern)

    def lengths(texts: Column) -> Column:
        return F.transform(texts, F.length)

    found = F.struct(F.lit(kind.name).alias("kind"), lengths(F.split("text", kind.pattern, -1)).alias("gaps"),
                     lengths(F.regexp_extract_all("text", pattern, F.lit(0))).alias("sizes"),
                     lengths(F.regexp_extract_all("text", pattern, F.lit(1))).alias("inner"))
    return F.when(F.col("text").rlike(kind.pattern), found)


def _spans(stored: DataFrame) -> DataFrame:
    """Every match that is long enough: file, row, kind, start, end (exclusive)."""
    one_by_one = stored.select("file", "row", F.inline("found")).select(
        "file", "row", "kind", F.posexplode(F.arrays_zip("gaps", "sizes", "inner")).alias("place", "match"))
    before = Window.partitionBy("file", "row", "kind").orderBy("place")
    end = F.sum(F.col("match.gaps") + F.coalesce("match.sizes", F.lit(0)).cast("long")).over(before)
    least = F.create_map(*[F.lit(value) for kind in KINDS for value in (kind.name, kind.least)])
    return (one_by_one.withColumn("end", end).where(F.col("match.inner") >= least[F.col("kind")])
            .select("file", "row", "kind", (F.col("end") - F.col("match.sizes")).alias("start"), "end"))


def _in_scope(candidates: DataFrame, parts: DataFrame) -> DataFrame:
    """Candidates with one of the parts in their scope."""
    block = F.floor(F.col("start") / SCOPE)
    around = candidates.withColumn("block", F.explode(F.array(block - 1, block, block + 1)))
    others = parts.select(*[F.col(name).alias(f"other_{name}") for name in ("file", "row", "start")],
                          block.alias("other_block"))
    met = ((F.col("file") == F.col("other_file")) & (F.col("row") == F.col("other_row"))
           & (F.col("block") == F.col("other_block")) & (F.abs(F.col("start") - F.col("other_start")) <= SCOPE))
    return around.join(others, met, "left_semi").drop("block").distinct()


def link_parts(spans: DataFrame) -> DataFrame:
    """Spans of the base kinds, and weak ones whose complementary parts stand in scope."""
    def of(kinds: tuple[Kind, ...]) -> DataFrame:
        return spans.where(F.col("kind").isin(*[kind.name for kind in kinds]))

    reported = of(BASE_KINDS)
    for kind in WEAK_KINDS:
        confirmed = of((kind,))
        for part in kind.needs:
            confirmed = _in_scope(confirmed, of(tuple(k for k in KINDS if k.part == part)))
        reported = reported.unionByName(confirmed)
    return reported


def find_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every whole text: ``id_col`` and ``spans``, an array of (start, order, kind, end).

    Positions count characters from 0, the end is exclusive; spans are sorted.  Matches of
    one kind never overlap.  One row per input row; a null or empty text has no spans.
    Texts of any length are searched whole.  Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    found = materialize(rows.select("id", F.array_compact(F.array(*[_matches(kind) for kind in KINDS])).alias("found")),
                        "credential_matches")
    # A stored row is known by its file and its place in it.
    stored = found.select("id", "found", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    spans = materialize(_spans(stored), "credential_spans")
    order = F.create_map(*[F.lit(value) for i, kind in enumerate(KINDS) for value in (kind.name, i)])
    listed = link_parts(spans).groupBy("file", "row").agg(F.sort_array(F.collect_list(F.struct(
        "start", order[F.col("kind")].alias("order"), "kind", "end"))).alias("spans"))
    return stored.join(listed, ["file", "row"], "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", F.expr(
            "cast(array() as array<struct<start: bigint, order: int, kind: string, end: bigint>>)")).alias("spans"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: how many of each base kind, a digest of them, and all spans."""
    found = find_credentials(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{kind.name}'))").cast("long").alias(f"n_{kind.name}")
              for kind in BASE_KINDS]
    base = F.filter("spans", lambda s: s["order"] < len(BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
