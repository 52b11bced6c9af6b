"""Token ids of whole collections in compact binary files.

Documents are range-sorted by id and written to one file per task.  A file is
a row of sections, each holding whole documents:

    4 bytes   length of the index, little-endian like all numbers
    index     Arrow stream with doc_id and n_tokens of the section's documents
    4 bytes   length of the statistics
    statistics  from which all blocks of the section start, see ``id_coder``
    4 bytes   number of blocks
    12 bytes  per block: its ids, their CRC-32 and its coded bytes' length
    blocks    coded ids, see ``id_coder``

Files are written under temporary names, renamed when complete and listed in a
manifest with their number of ids.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from cinerank.llm.batches import a_task_each, open_folder, slices, text_or_empty
from cinerank.llm.byte_bpe import byte_symbols
from cinerank.llm.id_coder import BLOCK_IDS, Statistics, decode_blocks, encode_blocks
from cinerank.session import materialize, run_folder

END_ID = 1
#: A section is closed after the document with which it reaches so many ids.
SECTION_IDS = 2000 * BLOCK_IDS
REMEMBERED_WORDS = 600_000
WORDS_AT_ONCE = 10_000
#: Documents are encoded together, as each of their distinct words is then looked up once.
DOCUMENTS_AT_ONCE = 2048
#: Divides texts into runs of letters, digits and other characters.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: Letters that stay letters of their own when normalised.
PLAIN_LETTER = "[a-zA-ZÀ-ÖØ-öø-ÿ]"
PLAIN_WORD = re.compile(f"{PLAIN_LETTER}+")
LETTERS = [letter for letter in map(chr, range(256)) if PLAIN_WORD.fullmatch(letter) and letter == letter.lower()]


class WordIds(dict):
    """Ids of the space-separated pieces of texts, each encoded once per worker.

    Fits vocabularies that drop white space and never look across it.  If one also
    lower-cases texts and divides them by WORD_PATTERN, pieces are made alike first,
    and those of plain letters are encoded together, without the normaliser.
    """

    def __init__(self, spec: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids must fit into 16 bits")
        parsed = json.loads(spec)
        self.special = [token["content"] for token in parsed["added_tokens"]]
        self.plain = None
        suffix, vocab = parsed["model"].get("end_of_word_suffix"), parsed["model"]["vocab"]
        symbol = {byte: char for char, byte in byte_symbols().items()}
        self.symbols = {ord(letter): "".join(symbol[byte] for byte in letter.encode()) for letter in LETTERS}
        if (suffix and all(char in vocab and char + suffix in vocab for chars in self.symbols.values() for char in chars)
                and {"type": "Lowercase"} in (parsed["normalizer"] or {}).get("normalizers", [])
                and (parsed["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0].get("pattern") == {"Regex": WORD_PATTERN}):
            self.plain = Tokenizer.from_str(json.dumps(parsed | {
                "normalizer": None, "pre_tokenizer": None, "added_tokens": [], "truncation": None, "padding": None}))
            self.ends_word = np.zeros(1 << 16, bool)
            self.ends_word[[number for token, number in vocab.items() if token.endswith(suffix)]] = True

    def alike(self, texts: pa.Array) -> pa.Array:
        """Texts in lower case with punctuation apart from the word before, unless a special token may be in them."""
        lower = pc.ascii_lower(texts)
        apart = pc.replace_substring_regex(lower, f"({PLAIN_LETTER})([!-&(-/:-@\\[-`{{-~])", r"\1 \2")
        for content in self.special:
            apart = pc.if_else(pc.match_substring(lower, content, ignore_case=True), texts, apart)
        return apart

    def learn(self, words: list[str]) -> None:
        """Remember the packed 16-bit ids of words."""
        plain = list(filter(PLAIN_WORD.fullmatch, words)) if self.plain else []
        for at in range(0, len(plain), WORDS_AT_ONCE):
            part = plain[at:at + WORDS_AT_ONCE]
            symbols = " ".join(part).lower().translate(self.symbols).split(" ")
            ids = np.array(self.plain.encode_batch_fast(
                [symbols], is_pretokenized=True, add_special_tokens=False)[0].ids, np.uint16)
            ends = (2 * np.flatnonzero(self.ends_word[ids]) + 2).tolist()
            packed = ids.tobytes()
            self.update((word, packed[i:j]) for word, i, j in zip(part, [0, *ends], ends))
        others = [word for word in words if word not in self]
        for at in range(0, len(others), WORDS_AT_ONCE):
            part = others[at:at + WORDS_AT_ONCE]
            for word, coded in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self[word] = array("H", coded.ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        words = pc.ascii_split_whitespace(self.alike(texts) if self.plain else texts)
        coded = words.flatten().dictionary_encode()
        found = coded.dictionary.to_pylist()
        new = [word for word in found if word not in self]
        if len(self) + len(new) > REMEMBERED_WORDS:
            self.clear()
            new = found
        self.learn(new)
        packed = pa.array(map(self.__getitem__, found), pa.large_binary()).take(coded.indices)
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(packed).to_numpy(), dtype=np.int64)]) // 2
        ids = np.frombuffer(packed.buffers()[2], "<u2", ends[-1]) if ends[-1] else np.zeros(0, "<u2")
        lengths = pc.list_value_length(words).to_numpy()
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(lengths)])])


@lru_cache(maxsize=1)
def load_words(spec: str) -> WordIds:
    """The tokenizer of a JSON text, built once per Python worker."""
    return WordIds(spec)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode whole texts into files in ``folder``; returns the manifest: file, ids.

    Each document's ids are followed by END_ID; a null text counts as empty.
    Documents are in ascending order of id, those without one first; rows that
    share an id are all written.  Other columns of ``docs`` are not read.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = (docs.select(F.col(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = load_words(spec.value)
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():010d}.bin"
        temporary = f"{path}/{name}.attempt-{task.taskAttemptId()}"
        total = 0
        with store.open_output_stream(temporary) as out:
            for doc_ids, counts, ids in whole_sections(batches, words):
                out.write(section(doc_ids, counts, ids))
                total += len(ids)
        store.move(temporary, f"{path}/{name}")
        yield pa.RecordBatch.from_pylist([{"file": name, "ids": total}])

    return materialize(rows.mapInArrow(run, "file string, ids bigint"), "token_manifest")


def whole_sections(batches: Iterator[pa.RecordBatch], words: WordIds) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, their numbers of tokens and all their ids, END_ID after each document, for every section."""
    waiting, size = [], 0
    for batch in slices(batches, DOCUMENTS_AT_ONCE):
        ids, counts = words.encode(batch.column(1))
        ids = np.insert(ids, np.cumsum(counts), END_ID)
        ends = np.concatenate([[0], np.cumsum(counts + 1)])
        first = 0
        while first < len(counts):
            last = min(int(np.searchsorted(ends, ends[first] + SECTION_IDS - size)), len(counts))
            waiting.append((batch.column(0)[first:last], counts[first:last] + 1, ids[ends[first]:ends[last]]))
            size += int(ends[last] - ends[first])
            first = last
            if size >= SECTION_IDS:
                yield joined(waiting)
                waiting, size = [], 0
    if waiting:
        yield joined(waiting)


def joined(parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    doc_ids, counts, ids = zip(*parts)
    return pa.concat_arrays(doc_ids), np.concatenate(counts), np.concatenate(ids)


def section(doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of a section with the given documents."""
    sink = pa.BufferOutputStream()
    index = pa.record_batch([doc_ids, pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])
    with pa.ipc.new_stream(sink, index.schema) as writer:
        writer.write_batch(index)
    head = sink.getvalue().to_pybytes()
    statistics = Statistics.of(ids)
    known = statistics.to_bytes()
    coded = encode_blocks(ids, statistics)
    blocks = [ids[i:i + BLOCK_IDS] for i in range(0, len(ids), BLOCK_IDS)]
    table = np.array([(len(b), zlib.crc32(b.tobytes()), len(c)) for b, c in zip(blocks, coded)], "<u4")
    return b"".join([len(head).to_bytes(4, "little"), head, len(known).to_bytes(4, "little"), known,
                     len(coded).to_bytes(4, "little"), table.tobytes(), *coded])


def read_sections(stream) -> Iterator[tuple[list[int | None], list[int], np.ndarray]]:
    """Document ids, their numbers of tokens and all their ids, section by section."""
    while size := stream.read(4):
        index = pa.ipc.open_stream(stream.read(int.from_bytes(size, "little"))).read_all()
        statistics = Statistics.from_bytes(stream.read(int.from_bytes(stream.read(4), "little")))
        blocks = int.from_bytes(stream.read(4), "little")
        table = np.frombuffer(stream.read(12 * blocks), "<u4").reshape(-1, 3)
        coded = [stream.read(int(length)) for length in table[:, 2]]
        ids = decode_blocks(coded, int(table[:, 0].sum()), statistics)
        for at, check in enumerate(table[:, 1]):
            if zlib.crc32(ids[at * BLOCK_IDS:(at + 1) * BLOCK_IDS].tobytes()) != check:
                raise ValueError(f"damaged block {at}")
        yield index["doc_id"].to_pylist(), index["n_tokens"].to_pylist(), ids


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Documents of the files that a manifest lists.

    Returns doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """
    # One row per file: where each file starts in the whole sequence of ids.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_stream(f"{path}/{name}") as stream:
                    for doc_ids, counts, ids in read_sections(stream):
                        ends = np.cumsum(counts)
                        wide = ids.astype("<u4")
                        checks = [zlib.crc32(wide[i:j]) for i, j in zip([0, *ends[:-1].tolist()], ends.tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, pa.int64()), pa.array(start + ends - counts), pa.array(counts),
                             pa.array(checks, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])
                        start += int(ends[-1])

    return a_task_each(placed).mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files and read them back.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to the folder
    that the environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as file:
        spec = file.read()
    folder = run_folder(spark, "token_files")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return read_token_files(write_token_files(docs, folder, spec), folder)
