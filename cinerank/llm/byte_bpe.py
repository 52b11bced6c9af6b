"""Byte-level BPE encoding and decoding with certain cuts.

A merge can only join two neighbouring bytes that stand side by side inside
some vocabulary token.  Every other byte pair is therefore a *certain cut*: no
token ever spans it.  Texts are cut there, each fragment is encoded by itself,
and the ids are joined again.  Fragments repeat a lot (they are mostly words),
so each Python worker encodes a fragment once and looks it up afterwards.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.batches import slices, text_or_empty

#: How byte-level vocabularies of this kind divide a text before merging.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACES = b"\t\n\v\f\r "
NO_MERGE = 1 << 62
#: Fragments a worker remembers (about 100 MB); it starts afresh beyond that.
REMEMBERED_FRAGMENTS = 400_000
REMEMBERED_LENGTH = 64


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe(dict):
    """A vocabulary, and as a dict the packed ids of the fragments met so far.

    ``spec`` is the text of a ``tokenizers`` JSON file with a byte-level BPE
    model.  Special tokens written out in a text count as those tokens.
    """

    def __init__(self, spec: str):
        super().__init__()
        parsed = json.loads(spec)
        symbols = byte_symbols()
        vocab = parsed["model"]["vocab"]
        self.special = {t["content"].encode(): t["id"] for t in parsed["added_tokens"]}
        self.token_bytes = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, number in vocab.items():
            if token.encode() not in self.special:
                self.token_bytes[number] = bytes(symbols[c] for c in token)
        for content, number in self.special.items():
            self.token_bytes[number] = content
        self.byte_id = [vocab[c] for c, _ in sorted(symbols.items(), key=lambda item: item[1])]
        self.merges: dict[int, int] = {}
        for rank, merge in enumerate(parsed["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocab[left] << 20 | vocab[right]] = rank << 20 | vocab[left + right]
        self.special_pattern = regex.compile(
            b"(" + b"|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + b")"
        ) if self.special else None
        self.cuts = self._certain_cuts(set(vocab) - {s.decode() for s in self.special}, symbols)

    @staticmethod
    def _certain_cuts(tokens: set[str], symbols: dict[str, int]) -> np.ndarray:
        """For each byte pair (first * 256 + second), whether texts may be cut between.

        Beyond never standing inside a token, the cut must leave the word
        division of both sides as it was: it falls between characters, never
        after white space (whose grouping looks ahead) and never before an
        apostrophe (which may start a contraction).
        """
        cuts = np.ones((256, 256), dtype=bool)
        for token in tokens:
            for first, second in zip(token, token[1:]):
                cuts[symbols[first], symbols[second]] = False
        spaces = np.zeros(256, dtype=bool)
        spaces[list(SPACES)] = True
        # The control characters 0x1C-0x1F count as spaces to some pattern engines.
        after = np.array([b < 0x80 and not spaces[b] and not 0x1C <= b <= 0x1F
                          for b in range(256)])
        before = np.array([not 0x80 <= b < 0xC0 and b != ord("'") for b in range(256)])
        safe = (after[:, None] & before[None, :]) | (~spaces[:, None] & spaces[None, :])
        return (cuts & safe).reshape(-1)

    def fragments(self, data: bytes) -> list[bytes]:
        """Cut UTF-8 text at every certain cut."""
        codes = np.frombuffer(data, dtype=np.uint8)
        pairs = codes[:-1].astype(np.uint16) << 8 | codes[1:]
        ends = (np.flatnonzero(self.cuts[pairs]) + 1).tolist()
        return [data[i:j] for i, j in zip([0, *ends], [*ends, len(data)])]

    def __missing__(self, fragment: bytes) -> bytes:
        ids: list[int] = []
        text = fragment.decode("utf-8", "surrogatepass")
        one_word = text.removeprefix(" ").isalpha()
        for word in [text] if one_word else WORD_PATTERN.findall(text):
            parts = [self.byte_id[b] for b in word.encode("utf-8", "surrogatepass")]
            ids += self._merge(parts) if len(parts) <= 48 else self._merge_long(parts)
        packed = array("I", ids).tobytes()
        if len(fragment) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_FRAGMENTS:
                self.clear()
            self[fragment] = packed
        return packed

    def _merge(self, parts: list[int]) -> list[int]:
        """Join the neighbours of the lowest rank, leftmost first, until none can be joined."""
        rank_of = self.merges.get
        ranks = [rank_of(a << 20 | b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) != NO_MERGE:
            at = ranks.index(best)
            joined = parts[at] = best & 0xFFFFF
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of(parts[at - 1] << 20 | joined, NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank_of(joined << 20 | parts[at + 1], NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """The same for long words: a heap of pairs instead of a scan per merge."""
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0:
                left, right = parts[at], parts[after[at]]
                if (found := self.merges.get(left << 20 | right)) is not None:
                    heapq.heappush(heap, (found, at, left, right))

        for i in range(len(parts) - 1):
            offer(i)
        while heap:
            found, at, left, right = heapq.heappop(heap)
            other = after[at]
            if parts[at] != left or other < 0 or parts[other] != right:
                continue
            parts[at], parts[other], after[at] = found & 0xFFFFF, -1, after[other]
            if after[at] >= 0:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        data = text.encode("utf-8", "surrogatepass")
        if not data:
            return b""
        if self.special_pattern is None or self.special_pattern.search(data) is None:
            return b"".join(map(self.__getitem__, self.fragments(data)))
        return b"".join(array("I", [self.special[piece]]).tobytes() if piece in self.special
                        else b"".join(map(self.__getitem__, self.fragments(piece)))
                        for piece in self.special_pattern.split(data) if piece)

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        numbers = np.frombuffer(ids, dtype="<u4").tolist()
        return b"".join(map(self.token_bytes.__getitem__, numbers)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_bpe(spec: str) -> ByteBpe:
    """The vocabulary of a JSON text, built once per Python worker."""
    return ByteBpe(spec)


def encode_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
                 text_col: str = "text", decode: bool = False) -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ``token_ids``.

    token_ids is binary, each id a little-endian unsigned 32-bit integer.
    With ``decode``, the column ``decoded`` holds the text read back from the
    ids.  One row per input row, repeated rows and null ids included; a null
    text counts as empty and has no ids.  Other columns of ``docs`` are not
    read.  ``tokenizer_json`` is the content of a byte-level BPE file.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(spec.value)
        for batch in slices(batches):
            ids = [bpe.encode(text) for text in batch.column(1).to_pylist()]
            columns = [batch.column(0), pa.array(ids, pa.binary())]
            if decode:
                columns.append(pa.array([bpe.decode(packed) for packed in ids], pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_col), text_or_empty(text_col).alias("text"))
    names = [id_col, "token_ids", *["decoded"] * decode]
    kind = rows.schema[0].dataType.simpleString()
    schema = f"`{id_col}` {kind}, token_ids binary" + ", decoded string" * decode
    return rows.mapInArrow(run, schema)


def decode_ids(tokens: DataFrame, tokenizer_json: str, id_col: str = "doc_id",
               ids_col: str = "token_ids") -> DataFrame:
    """Texts of packed token ids: ``id_col`` and ``text``; null ids give an empty text."""
    spec = tokens.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(spec.value)
        for batch in slices(batches):
            texts = [bpe.decode(ids or b"") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())],
                                             [id_col, "text"])

    rows = tokens.select(id_col, ids_col)
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, text string")


def bpe_roundtrip_job(spark: SparkSession, data_dir: str,
                      tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document and decode it again: counts and digests of ids and text.

    ``tokenizer_dir`` holds ``byte_bpe_50k.json``; it defaults to the folder
    that the environment variable TOKENIZER_DIR names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = file.read()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_texts(docs, spec, decode=True).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
