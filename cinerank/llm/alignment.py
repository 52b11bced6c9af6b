"""Alignment of two tokenizers over the same texts.

Both token sequences of a text spell the same bytes.  Where a token of each ends
at the same byte, the text can be cut; between such cuts lie groups of tokens that
belong together.  The cuts are found by divide and conquer: the common end nearest
to the middle is looked up by bisection, then both halves are treated alike, until
an interval has no common end inside.  The intervals of many texts are halved side
by side.

Ids in one group are linked.  How many documents link a pair of ids is counted over
all texts.  The most frequent pairs are then looked up from a broadcast table of fixed
size, so that no pair which stands in every text becomes a hot key; the rare pairs are
joined.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.batches import slices, text_or_empty
from cinerank.session import materialize, run_folder

#: How byte-level BPE divides text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts that are aligned side by side.
TEXTS_AT_ONCE = 128
#: Tokens around the middle that are looked up one by one before a whole interval is.
PROBES = 8
#: Groups with more links than this list each pair of ids once.
LARGE_GROUP = 4096
#: Linked pairs that a task holds before it adds them up.
HELD_PAIRS = 4_000_000
#: Most frequent pairs that are broadcast (17 bytes each).
FREQUENT_PAIRS = 1_000_000
SHIFT = 32


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Tokens of the first sequence that end where one of the second does, ascending.

    ``ends_a`` and ``ends_b`` say where the tokens end, ``last`` has the last token of
    each text in the first sequence; texts lie one behind the other.
    """
    def is_common(tokens: np.ndarray) -> np.ndarray:
        return ends_b[np.searchsorted(ends_b, ends_a[tokens])] == ends_a[tokens]

    found = [last]
    low, high = np.concatenate([[0], last[:-1] + 1]), last
    while True:
        # Each interval ends in a cut at ``high`` and may have others from ``low`` on.
        wide = high > low
        low, high = low[wide], high[wide]
        if not len(low):
            return np.sort(np.concatenate(found))
        middle = (low + high) // 2
        cut = np.full(len(low), -1)
        pending = np.arange(len(low))
        for step in range(PROBES):
            probe = middle[pending] + (step + 1) // 2 * (-1 if step % 2 else 1)
            inside = (probe >= low[pending]) & (probe < high[pending])
            hit = np.zeros(len(pending), bool)
            hit[inside] = is_common(probe[inside])
            cut[pending[hit]] = probe[hit]
            # Short intervals are done once both of their ends are passed.
            reach = (step + 1) // 2
            pending = pending[~hit & ((middle[pending] - reach > low[pending] - 1)
                                      | (middle[pending] + reach < high[pending]))]
        for i in pending.tolist():
            common = np.flatnonzero(is_common(np.arange(low[i], high[i]))) + low[i]
            if len(common):
                cut[i] = common[np.abs(common - middle[i]).argmin()]
        split = cut >= 0
        found.append(cut[split])
        low, high = (np.concatenate([low[split], cut[split] + 1]), np.concatenate([cut[split], high[split]]))


class Tokenizers:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, ranks: bytes, model: bytes):
        numbers = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("first", pat_str=WORD_PATTERN, mergeable_ranks=numbers, special_tokens={})
        self.lengths_a = np.zeros(max(numbers.values()) + 1, np.int64)
        self.lengths_a[list(numbers.values())] = [len(token) for token in numbers]
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]
        self.lengths_b = np.array([len(piece) for piece in self.pieces])

    def align(self, texts: list[str]) -> list[tuple[np.ndarray, ...]]:
        """Per text the ids of both tokenizers and the tokens of each in every group."""
        none = np.zeros(0, np.int64)
        aligned = [(none,) * 4] * len(texts)
        spelled, sides = [], []
        for i, (text, second) in enumerate(zip(texts, self.second.encode(texts, num_threads=1))):
            spaced = f" {text}"
            # The second tokenizer puts a space in front by itself.
            if text and b"".join(map(self.pieces.__getitem__, second)) == spaced.encode():
                spelled.append(i)
                sides.append((np.array(self.first.encode_ordinary(spaced)), np.array(second)))
        if not spelled:
            return aligned
        ids_a, ids_b = (np.concatenate(side) for side in zip(*sides))
        starts_a, starts_b = (np.cumsum([0, *map(len, side)]) for side in zip(*sides))
        ends_a, ends_b = self.lengths_a[ids_a].cumsum(), self.lengths_b[ids_b].cumsum()
        cuts_a = shared_cuts(ends_a, ends_b, starts_a[1:] - 1)
        cuts_b = np.searchsorted(ends_b, ends_a[cuts_a])
        sizes_a, sizes_b = np.diff(cuts_a, prepend=-1), np.diff(cuts_b, prepend=-1)
        groups = np.concatenate([[0], np.searchsorted(cuts_a, starts_a[1:])])
        for n, i in enumerate(spelled):
            own = slice(groups[n], groups[n + 1])
            aligned[i] = (*sides[n], sizes_a[own], sizes_b[own])
        return aligned


@lru_cache(maxsize=1)
def load_tokenizers(ranks: bytes, model: bytes) -> Tokenizers:
    """The tokenizers of two files, built once per Python worker."""
    return Tokenizers(ranks, model)


def linked_pairs(a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray,
                 sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ids that share a group (first id * 2^32 + second id), and how often each entry counts."""
    starts_a, starts_b = sizes_a.cumsum() - sizes_a, sizes_b.cumsum() - sizes_b
    links = sizes_a * sizes_b
    small = links <= LARGE_GROUP
    of_group = np.repeat(np.flatnonzero(small), links[small])
    place = np.arange(len(of_group)) - np.repeat(links[small].cumsum() - links[small], links[small])
    width = sizes_b[of_group]
    pairs = [a[starts_a[of_group] + place // width] << SHIFT | b[starts_b[of_group] + place % width]]
    times = [np.ones(len(of_group), np.int64)]
    for i in np.flatnonzero(~small).tolist():
        (own_a, n_a), (own_b, n_b) = (np.unique(ids[start:start + size], return_counts=True) for ids, start, size in
                                      ((a, starts_a[i], sizes_a[i]), (b, starts_b[i], sizes_b[i])))
        pairs.append((own_a[:, None] << SHIFT | own_b).ravel())
        times.append((n_a[:, None] * n_b).ravel())
    return np.concatenate(pairs), np.concatenate(times)


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokens of every whole text in aligned groups: ``id_col``, ids_a, ids_b, sizes_a, sizes_b.

    The binary columns hold little-endian unsigned 32-bit integers: the ids of both
    tokenizers and how many of them each group takes.
    """
    files = docs.sparkSession.sparkContext.broadcast((ranks, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = load_tokenizers(*files.value)
        for batch in slices(batches, TEXTS_AT_ONCE):
            aligned = tokenizers.align(batch.column(1).to_pylist())
            columns = [pa.array([part.astype("<u4").tobytes() for part in parts], pa.binary()) for parts in zip(*aligned)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, *PARTS])

    rows = docs.select(F.col(id_col), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, "
                           + ", ".join(f"{part} binary" for part in PARTS))


PARTS = ("ids_a", "ids_b", "sizes_a", "sizes_b")


def _parts(batch: pa.RecordBatch, first: int) -> Iterator[list[np.ndarray]]:
    for parts in zip(*(batch.column(i).to_pylist() for i in range(first, first + 4))):
        yield [np.frombuffer(part, "<u4").astype(np.int64) for part in parts]


def count_links(aligned: DataFrame) -> DataFrame:
    """In how many documents two ids are linked: pair (first id * 2^32 + second id), documents.

    Tasks count before they hand on, so a frequent pair is a few rows a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches):
            for parts in _parts(batch, 0):
                held.append(np.unique(linked_pairs(*parts)[0]))
                size += len(held[-1])
                if size >= HELD_PAIRS:
                    yield added_up(held)
                    held, size = [], 0
        if held:
            yield added_up(held)

    def added_up(held: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column) for column in np.unique(np.concatenate(held), return_counts=True)], ["pair", "documents"])

    return (aligned.select(*PARTS).mapInArrow(run, "pair bigint, documents bigint")
            .groupBy("pair").agg(F.sum("documents").alias("documents")))


def rate_links(counts: DataFrame) -> DataFrame:
    """Counted pairs with ``best``: whether no pair with the same first id is in more documents."""
    highest = (counts.groupBy(F.shiftrightunsigned("pair", SHIFT).alias("first"))
               .agg(F.max("documents").alias("highest")))
    return counts.join(highest, F.shiftrightunsigned("pair", SHIFT) == highest["first"]).select(
        "pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def frequency_bound(counts: DataFrame, most: int) -> int:
    """The least power of two that at most ``most`` pairs reach with their documents."""
    sizes = counts.groupBy(F.length(F.bin("documents")).alias("digits")).count().collect()
    digits, listed = 63, 0
    for row in sorted(sizes, key=lambda row: -row["digits"]):
        listed += row["count"]
        if listed > most:
            break
        digits = row["digits"]
    return 1 << digits - 1


class GroupText(list):
    """Writes groups of ids as ``a1,a2|b1;a3|b2,b3``; the list has each id with every sign behind it."""

    def __init__(self, ids: int):
        super().__init__(f"{i}{sign}" for sign in ",|;" for i in range(ids))
        self.ids = ids

    def write(self, a: np.ndarray, b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> str:
        merged = np.zeros(len(a) + len(b), np.int64)
        # A token stands behind those of earlier groups; in its group the first sequence leads.
        merged[np.arange(len(a)) + np.repeat(sizes_b.cumsum() - sizes_b, sizes_a)] = a
        merged[np.arange(len(b)) + np.repeat(sizes_a.cumsum(), sizes_b)] = b
        ends = (sizes_a + sizes_b).cumsum()
        merged[ends - sizes_b - 1] += self.ids
        merged[ends - 1] += 2 * self.ids
        return "".join(map(self.__getitem__, merged.tolist()))[:-1]


SUMS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


def link_statistics(aligned: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How usual the links of every text are, from stored rows of ``align_tokens``.

    Returns the id column, n_a, n_b (tokens), n_groups, n_links (pairs of tokens in one
    group), n_best (links that are in the most documents for their first id), count_sum
    (documents that have each link, added up) and groups_sha256, the digest of the groups
    written as ``a1,a2|b1;a3|b2,b3`` (empty without tokens).
    """
    id_col = aligned.columns[0]
    rated = materialize(rate_links(materialize(count_links(aligned), "id_links")), "rated_links")
    bound = frequency_bound(rated, frequent_pairs)
    listed = rated.where(F.col("documents") >= bound).toPandas().sort_values("pair")
    frequent = aligned.sparkSession.sparkContext.broadcast(
        [listed[name].to_numpy() for name in ("pair", "documents", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, documents, best = frequent.value
        writer = GroupText(1 << 16)
        for batch in slices(batches, TEXTS_AT_ONCE):
            rows = []
            for parts in _parts(batch, 1):
                a, b, sizes_a, _ = parts
                if max(a.max(initial=0), b.max(initial=0)) >= writer.ids:
                    writer = GroupText(2 * int(max(a.max(), b.max())))
                linked, times = linked_pairs(*parts)
                at = np.searchsorted(pairs, linked)
                known = at < len(pairs)
                known[known] = pairs[at[known]] == linked[known]
                at, counted = at[known], times[known]
                rare, entry = np.unique(linked[~known], return_inverse=True)
                rare_times = np.bincount(entry, times[~known], len(rare)).astype(np.int64)
                rows.append((len(a), len(b), len(sizes_a), int(times.sum()), int((counted * best[at]).sum()),
                             int((counted * documents[at]).sum()),
                             hashlib.sha256(writer.write(*parts).encode()).hexdigest() if len(a) else "",
                             list(zip(rare.tolist(), rare_times.tolist()))))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [id_col, *SUMS, "groups_sha256", "rare"])

    kinds = [*[pa.int64()] * len(SUMS), pa.string(), pa.map_(pa.int64(), pa.int64())]
    schema = (f"`{id_col}` {aligned.schema[0].dataType.simpleString()}, " + ", ".join(f"{name} bigint" for name in SUMS)
              + ", groups_sha256 string, rare map<bigint, bigint>")
    return add_rare_links(materialize(aligned.mapInArrow(run, schema), "link_statistics"), rated)


def align_texts(docs: DataFrame, ranks: bytes, model: bytes, id_col: str = "doc_id", text_col: str = "text",
                frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Align every whole text under two tokenizers and rate the links; see ``link_statistics``.

    ``ranks`` is the content of a byte-level BPE rank file, ``model`` that of a
    sentencepiece model.  Both read a text with a space in front; special tokens written
    out in it are plain text.  One row per input row; null and empty texts, and those
    that a tokenizer can't spell, have no tokens.  Long texts are aligned whole.  Other
    columns are not read.
    """
    path = run_folder(docs.sparkSession, "aligned_tokens")
    align_tokens(docs, ranks, model, id_col, text_col).write.option("compression", "zstd").parquet(path)
    return link_statistics(docs.sparkSession.read.parquet(path), frequent_pairs)


def add_rare_links(rows: DataFrame, rated: DataFrame) -> DataFrame:
    """Complete n_best and count_sum of stored rows by the pairs in ``rare``.

    A stored row is known by its file and its place in it.
    """
    place = [F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row")]
    pairs = rows.select(*place, F.explode("rare").alias("pair", "times"))
    added = (pairs.join(rated, "pair").groupBy("file", "row")
             .agg(F.sum(F.col("times") * F.col("best").cast("long")).alias("more_best"),
                  F.sum(F.col("times") * F.col("documents")).alias("more_counted")))
    return rows.select("*", *place).join(added, ["file", "row"], "left").select(
        rows.columns[0], *SUMS[:4], (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_counted", F.lit(0))).alias("count_sum"), "groups_sha256")


def tokenizer_alignment_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align byte-level BPE with sentencepiece over every document: counts and a digest of the groups.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model``; it
    defaults to the folder that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return align_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks, model)
