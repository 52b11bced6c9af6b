"""Near-duplicate groups by SimHash, found through a covering code.

Each text has a 64-bit fingerprint.  Texts whose fingerprints differ in at most
four bits are linked, and linked texts form a group.

Comparing all fingerprints is out of the question, so they meet at *anchors*.
The fingerprint is cut into three blocks, and each block is read as a word of
the binary Golay code of length 23, whose codewords lie within 3 bits of every
word (its covering radius).  The codeword nearest to a block is its anchor.
If two blocks differ in e bits, the anchor of one lies within 3 + e bits of
the other.  Four differing bits leave some pair of blocks with at most two, so
an anchor is a pair of codewords (24 bits), every fingerprint is copied to all
anchors within that reach, and only fingerprints that meet are compared.  No
linked pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.batches import slices, text_or_empty
from cinerank.llm.components import connected_components
from cinerank.session import materialize

MAX_DISTANCE = 4
SHINGLE_WORDS = 4
#: First bit and bit count of the three blocks.
BLOCKS = ((0, 22), (22, 21), (43, 21))
#: Ordered pairs of blocks that make up an anchor.
BLOCK_PAIRS = ((0, 1), (1, 2), (2, 0))
ANCHORS = len(BLOCK_PAIRS) << 24
GOLAY_GENERATOR = 0b101011100011
COVERING_RADIUS = 3
#: Home fingerprints that one comparison holds; anchors with more are split.
HELD_FINGERPRINTS = 4096
COMPARED_AT_ONCE = 1 << 21


# -- fingerprints ------------------------------------------------------------

#: Row v holds the eight bits of byte v, highest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text.

    A-Z are lower-cased; words are runs without ASCII white space.  Every run
    of ``words_per_shingle`` words counts (all words, if there are fewer), and
    a bit is set if over half of the shingles' XXH64 values (seed 42) have it.
    A text without words has fingerprint 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = min(words_per_shingle, len(words)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[i:j], 42) for i, j in zip(starts, ends[last:].tolist())])
    values = np.frombuffer(hashes, np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(values.reshape(-1), minlength=2048).reshape(8, 256) @ BYTE_BITS
    bits = counts.reshape(-1) * 2 > len(values)
    return int.from_bytes(np.packbits(bits).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """SimHash of every whole text: ``id_col`` and ``fingerprint`` (bigint, as signed)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            values = np.array([fingerprint(text, words_per_shingle)
                               for text in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view(np.int64))], [id_col, "fingerprint"])

    rows = docs.select(F.col(id_col), text_or_empty(text_col).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, fingerprint bigint")


# -- anchors -----------------------------------------------------------------

def _remainder(word: int) -> int:
    """Remainder of a 23-bit word by the generator: equal for words a codeword apart."""
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GOLAY_GENERATOR << bit - 11
    return word


@lru_cache(maxsize=1)
def golay_tables() -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Remainders of low and high word parts, and the way to all near codewords.

    The third item has a table for 0, 1 and 2 extra bits.  Row r lists the
    changes, of at most 3 + extra bits, that turn a word with remainder r into
    a codeword; those needing fewer extra bits come first, and -1 fills up.
    """
    one = [_remainder(1 << bit) for bit in range(23)]
    low, high = np.zeros(1 << 12, np.int64), np.zeros(1 << 11, np.int64)
    for bit in range(23):
        part, at = (low, bit) if bit < 12 else (high, bit - 12)
        part[np.arange(len(part)) >> at & 1 == 1] ^= one[bit]
    changes: list[list[int]] = [[] for _ in range(1 << 11)]
    tables = []
    for weight in range(COVERING_RADIUS + 3):
        for bits in combinations(range(23), weight):
            remainder = change = 0
            for bit in bits:
                remainder ^= one[bit]
                change |= 1 << bit
            changes[remainder].append(change)
        if weight >= COVERING_RADIUS:
            width = max(map(len, changes))
            tables.append(np.array([c + [-1] * (width - len(c)) for c in changes], np.int64))
    return low, high, tables


def _blocks(values: np.ndarray) -> list[np.ndarray]:
    return [(values >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int64) for at, n in BLOCKS]


def near_codewords(words: np.ndarray, extra: int) -> np.ndarray:
    """Numbers (12 bits) of the codewords within 3 + extra bits of each word; -1 fills up."""
    low, high, tables = golay_tables()
    changes = tables[extra][low[words & 0xFFF] ^ high[words >> 12]]
    return np.where(changes < 0, -1, (words[:, None] ^ changes) >> 11)


def home_anchors(values: np.ndarray) -> np.ndarray:
    """The anchor of each fingerprint for each pair of blocks: one row per fingerprint."""
    nearest = [near_codewords(block, 0)[:, 0] for block in _blocks(values)]
    return np.stack([pair << 24 | nearest[i] << 12 | nearest[j]
                     for pair, (i, j) in enumerate(BLOCK_PAIRS)], axis=1)


def reached_anchors(values: np.ndarray) -> np.ndarray:
    """Every anchor at which a fingerprint within four bits may have its home.

    Of the three ordered pairs of blocks, one always has at most (0, 2) or
    (1, 1) differing bits, so these two reaches are enough.  -1 fills up.
    """
    near = [[near_codewords(block, extra) for extra in range(3)] for block in _blocks(values)]
    found = []
    for pair, (i, j) in enumerate(BLOCK_PAIRS):
        further = near[i][1][:, 1:]
        for first, second in ((near[i][0], near[j][2]), (further, near[j][1])):
            both = (first[:, :, None] >= 0) & (second[:, None, :] >= 0)
            keys = pair << 24 | first[:, :, None] << 12 | second[:, None, :]
            found.append(np.where(both, keys, -1).reshape(len(values), -1))
    return np.concatenate(found, axis=1)


# -- comparison --------------------------------------------------------------

def spanning_links(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most one link per node that joins the same nodes as all the given links."""
    nodes, ends = np.unique(np.concatenate([first, second]), return_inverse=True)
    a, b = ends[:len(first)], ends[len(first):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for end in (root[a], root[b], a, b):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == root).all():
            moved = root != np.arange(len(nodes))
            return nodes[moved], nodes[root[moved]]
        root = new


def _compare(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Links between fingerprints that meet at an anchor.

    Rows (place, visits, fingerprint) come sorted, so the homes of a place
    come before its visitors; homes of the last place are held for the next
    batch.
    """
    held_place, held = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        place, visits, value = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        home_place = np.concatenate([held_place, place[~visits]])
        home = np.concatenate([held, value[~visits]])
        place, visitor = place[visits], value[visits]
        begin = np.searchsorted(home_place, place, "left")
        meets = np.searchsorted(home_place, place, "right") - begin
        done = np.concatenate([[0], np.cumsum(meets)])
        start = 0
        while start < len(place):
            stop = max(start + 1, int(np.searchsorted(done, done[start] + COMPARED_AT_ONCE, "right")) - 1)
            count = meets[start:stop]
            who = np.repeat(np.arange(start, stop), count)
            offset = np.arange(len(who)) - np.repeat(done[start:stop] - done[start], count)
            a, b = visitor[who], home[begin[who] + offset]
            linked = (np.bitwise_count((a ^ b).view(np.uint64)) <= distance) & (a != b)
            if linked.any():
                nodes, roots = spanning_links(a[linked], b[linked])
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], ["node", "root"])
            start = stop
        if len(home_place):
            last = home_place == (max(home_place[-1], place[-1]) if len(place) else home_place[-1])
            held_place, held = home_place[last], home[last]


def near_links(values: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links that join all fingerprints within ``distance`` (at most 4) bits.

    ``values`` has one column of distinct fingerprints.  Not every close pair
    is listed: within a comparison, links that join nothing new are left out.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")
    spark, column = values.sparkSession, values.columns[0]

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(home_anchors(numbers.view(np.uint64)).reshape(-1)),
                 pa.array(np.repeat(numbers, len(BLOCK_PAIRS)))], ["anchor", "fingerprint"])

    schema = "anchor bigint, fingerprint bigint"
    at_home = materialize(values.select(column).mapInArrow(homes, schema), "simhash_homes")

    # Which anchors have a home at all: a bitmap of ANCHORS bits (6 MB) at any size of the data.
    words = (at_home.groupBy(F.shiftright("anchor", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(anchor & 63 as int))")).alias("bits")).toPandas())
    bitmap = np.zeros(ANCHORS >> 6, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    occupied = spark.sparkContext.broadcast(bitmap.view(np.uint64))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            numbers = batch.column(0).to_numpy()
            anchors = reached_anchors(numbers.view(np.uint64))
            known = occupied.value[anchors >> 6] >> (anchors & 63).astype(np.uint64) & np.uint64(1)
            row, at = np.nonzero((anchors >= 0) & (known == 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[row, at]), pa.array(numbers[row])], ["anchor", "fingerprint"])

    visiting = values.select(column).mapInArrow(visits, schema)
    # Crowded anchors are split: each part holds some homes, and visitors go to every part.
    crowded = materialize(
        at_home.groupBy("anchor").count().where(F.col("count") > HELD_FINGERPRINTS)
        .select("anchor", F.ceil(F.col("count") / HELD_FINGERPRINTS).cast("int").alias("parts")),
        "simhash_crowded")
    parts = F.coalesce("parts", F.lit(1))
    place = (F.col("anchor") * (1 << 32) + F.col("part")).alias("place")
    meeting = (
        at_home.join(crowded, "anchor", "left")
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), parts))
        .select(place, F.lit(False).alias("visits"), "fingerprint")
        .unionAll(visiting.join(crowded, "anchor", "left")
                  .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
                  .select(place, F.lit(True).alias("visits"), "fingerprint")))
    return (meeting.repartition("place").sortWithinPartitions("place", "visits")
            .mapInArrow(lambda batches: _compare(batches, distance), "node bigint, root bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words_per_shingle: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """Group texts whose fingerprints are linked: ``id_col``, ``fingerprint``, ``component_id``.

    component_id is the smallest id of the group.  One row per input row.  A
    null text counts as empty; texts without words share fingerprint 0 and are
    linked like any others.  A null id keeps its row and never names a group
    that has another id.  Other columns of ``docs`` are not read.
    """
    marked = materialize(fingerprints(docs, id_col, text_col, words_per_shingle)
                         .withColumnRenamed(id_col, "id"), "simhash_fingerprints")
    values = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("low")), "simhash_values")
    roots = connected_components(near_links(values.select("fingerprint"), distance))
    rooted = (values.join(roots, values["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), "fingerprint", "component_id")


def simhash_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
