"""Benchmark passages in training text, paraphrases included.

Benchmark items are cut into passages and described by the TF-IDF weights of
their words.  Randomised SVDs of that table, a group of passages at a time, give
latent spaces that hold every passage of their group whole.  Each text slides a
window over its words; the length of its shadow on a passage in latent space is
the share of the passage's weight that the window has.  Windows with as much as
the lightest words that could make a leak are candidates, so none is missed.  A
candidate counts as a leak only if the longest common subsequence of words
covers most of the passage, or a good part of it together with the passage's
answer, its closing sentence.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.batches import slices, text_or_empty

WORDS = re.compile(r"\w+")
SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
#: Passages compared in one pass; larger benchmarks take several passes, so
#: vocabulary and latent spaces stay small enough to send to every task.
PASSAGES_PER_PASS = 2500
#: Passages that share a latent space, which is fitted in a task of its own.
PASSAGES_PER_SPACE = 256
#: Dimensions that add less than this to every passage are left out of a latent space.
LEAST_SINGULAR_VALUE = 1e-5
PASSAGE_WORDS = 56
WINDOW_WORDS = 112
WINDOW_STEP = 24
#: Windows compared at once, so long texts need no more memory than short ones.
WINDOWS_AT_ONCE = 32
#: Share of a passage's words that a text must repeat in order: alone, and with the answer.
COVERED = 0.6
COVERED_WITH_ANSWER = 0.45
LEAST_ANSWER_WORDS = 4


@dataclass(frozen=True, eq=False)
class Passage:
    """A piece of a benchmark item; the last piece carries the item's answer."""

    item: int
    words: tuple[str, ...]
    answer: tuple[str, ...]


def cut_passages(items: list[tuple[int, str]]) -> list[Passage]:
    """Passages of at most PASSAGE_WORDS words of about equal length."""
    passages = []
    for item, text in items:
        words = WORDS.findall(text.lower())
        answer = next((a for s in reversed(SENTENCE_END.split(text.strip()))
                       if (a := WORDS.findall(s.lower()))), [])
        pieces = max(1, -(-len(words) // PASSAGE_WORDS))
        bounds = [len(words) * i // pieces for i in range(pieces + 1)]
        passages += [Passage(item, tuple(words[i:j]), tuple(answer) if j == len(words) else ())
                     for i, j in zip(bounds, bounds[1:]) if i < j]
    return passages


def common_subsequence(first: tuple[str, ...], second: list[str]) -> int:
    """Length of the longest common subsequence, a bit per word of ``first``."""
    places: dict[str, int] = {}
    for i, word in enumerate(first):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(first)) - 1
    row = full
    for word in second:
        if match := row & places.get(word, 0):
            row = (row + match | row - match) & full
    return len(first) - row.bit_count()


def closest_cover(first: tuple[str, ...], words: list[str], stretch: int) -> int:
    """The most words of ``first`` that a stretch of so many words repeats in order.

    Spread over a whole window, everyday words turn up in any order by chance.
    """
    own = set(first)
    return max((common_subsequence(first, words[i:i + stretch]) for i, word in enumerate(words) if word in own),
               default=0)


def confirmed(passage: Passage, words: list[str]) -> float:
    """Covered share of the passage if the words repeat it, else 0."""
    length, answer = len(passage.words), passage.answer
    whole = common_subsequence(passage.words, words)
    answered = (len(answer) >= LEAST_ANSWER_WORDS and whole >= COVERED_WITH_ANSWER * length
                and common_subsequence(answer, words) == len(answer)
                and closest_cover(answer, words, len(answer) * 3 // 2) == len(answer))
    least = (COVERED_WITH_ANSWER if answered else COVERED) * length
    if whole < least:
        return 0.0
    covered = closest_cover(passage.words, words, 2 * length)
    return covered / length if covered >= least else 0.0


def document_counts(texts: DataFrame, vocabulary: dict[str, int]) -> tuple[np.ndarray, int]:
    """In how many texts each word of the vocabulary stands, and the number of texts."""
    known = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(known.value) + 1, np.int64)
        names = known.value.keys()
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                found = names & set(WORDS.findall(text.lower()))
                counts[[known.value[word] for word in found]] += 1
            counts[-1] += batch.num_rows
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["term", "n"])

    rows = (texts.select("text").mapInArrow(run, "term bigint, n bigint")
            .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(len(vocabulary) + 1, np.int64)
    counts[rows["term"]] = rows["n"]
    return counts[:-1], int(counts[-1])


def latent_basis(table: np.ndarray, steps: int = 1) -> np.ndarray:
    """Right singular vectors (terms x rank) that span all rows, by randomised subspace iteration.

    Rows of unit length that repeat or combine others add no dimension.
    """
    sketch = np.random.default_rng(7).standard_normal((len(table), min(table.shape)))
    basis = np.linalg.qr(table.T @ sketch)[0]
    for _ in range(steps):
        basis = np.linalg.qr(table.T @ (table @ basis))[0]
    _, values, directions = np.linalg.svd(table @ basis, full_matrices=False)
    return basis @ directions[values > LEAST_SINGULAR_VALUE].T


@dataclass(frozen=True, eq=False)
class Space:
    """A latent space and the passages it holds whole."""

    passages: list[Passage]
    #: Row of each word of the vocabulary in the tables below, -1 for words of other spaces.
    rows: np.ndarray
    latent: np.ndarray
    #: Passages in latent space, scaled so that a window with all of a passage's words scores 1.
    targets: np.ndarray
    #: The score of the lightest words that could make a leak.
    least: np.ndarray
    #: How often each word stands in each passage, as a share of the passage.
    shares: np.ndarray
    #: The same for the different words of each passage's answer, 0 for answers too short to tell.
    answers: np.ndarray

    def candidates(self, terms: np.ndarray, there: np.ndarray) -> list[tuple[int, int, float]]:
        """Windows that may repeat a passage: window, passage and cosine."""
        rows = self.rows[terms]
        mine = rows >= 0
        rows, there = rows[mine], there[:, mine]
        windows = there @ self.latent[rows]
        scores = windows @ self.targets
        near = scores >= self.least
        if not near.any():
            return []
        # No order of the words can cover more than the passage's words that are there at all.
        some = np.flatnonzero(near.any(axis=0))
        parts = np.ix_(rows, some)
        held = there @ self.shares[parts]
        likely = near[:, some] & (held >= COVERED_WITH_ANSWER - 1e-4)
        likely &= (held >= COVERED - 1e-4) | (there @ self.answers[parts] >= 1 - 1e-4)
        window, number = np.nonzero(likely)
        if not len(window):
            return []
        number = some[number]
        lengths = np.linalg.norm(windows[window], axis=1) * np.linalg.norm(self.targets[:, number], axis=0)
        cosines = np.minimum(scores[window, number] / lengths, 1)
        return list(zip(window.tolist(), number.tolist(), cosines.tolist()))


def fit_space(passages: list[Passage], vocabulary: dict[str, int], idf: np.ndarray) -> Space:
    """The latent space of some passages."""
    terms = sorted({vocabulary[word] for passage in passages for word in passage.words + passage.answer})
    rows = np.full(len(vocabulary), -1, np.int32)
    rows[terms] = np.arange(len(terms))
    counts, answers = np.zeros((2, len(passages), len(terms)))
    least = np.zeros(len(passages))
    for number, passage in enumerate(passages):
        places = [vocabulary[word] for word in passage.words]
        np.add.at(counts[number], rows[places], 1)
        if len(passage.answer) >= LEAST_ANSWER_WORDS:
            answer = {vocabulary[word] for word in passage.answer}
            answers[number, rows[list(answer)]] = 1 / len(answer)
        weights = np.sort(idf[places])
        enough = int(np.ceil(COVERED_WITH_ANSWER * len(weights) - 1e-9))
        least[number] = weights[:enough].sum() / weights.sum()
    # Passage and window each bring the root of a word's IDF, so their product weighs it once.
    root = np.sqrt(idf[terms])
    table = counts * root
    basis = latent_basis(table / np.linalg.norm(table, axis=1, keepdims=True))
    targets = (table @ basis).T / (table @ root)
    return Space(passages, rows, (basis * root[:, None]).astype(np.float32), targets.astype(np.float32),
                 (least - 1e-3).astype(np.float32),
                 (counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32), answers.T.astype(np.float32))


@dataclass(frozen=True, eq=False)
class Retriever:
    """What a task needs to find and confirm the passages of one pass."""

    vocabulary: dict[str, int]
    spaces: list[Space]

    def leaks(self, text: str) -> list[tuple[int, float, float]]:
        """Items whose passages a text repeats: item, cosine and covered share."""
        words = WORDS.findall(text.lower())
        terms = np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int32, len(words))
        places = np.flatnonzero(terms >= 0)
        windows = max(-(-(len(words) - WINDOW_WORDS) // WINDOW_STEP), 0) + 1
        found: dict[int, tuple[float, float]] = {}
        for first in range(0, windows, WINDOWS_AT_ONCE):
            number = min(WINDOWS_AT_ONCE, windows - first)
            start = first * WINDOW_STEP
            begin, end = np.searchsorted(places, (start, start + (number - 1) * WINDOW_STEP + WINDOW_WORDS))
            if begin == end:
                continue
            used, columns = np.unique(terms[places[begin:end]], return_inverse=True)
            there = np.zeros((number, len(used)), np.float32)
            at = places[begin:end] - start
            for back in range(-(-WINDOW_WORDS // WINDOW_STEP)):
                window = at // WINDOW_STEP - back
                inside = (window >= 0) & (window < number) & (at - window * WINDOW_STEP < WINDOW_WORDS)
                there[window[inside], columns[inside]] = 1
            for space in self.spaces:
                seen = -1
                for window, passage_number, cosine in space.candidates(used, there):
                    passage = space.passages[passage_number]
                    if passage.item in found:
                        continue
                    if window != seen:
                        seen, left = window, start + window * WINDOW_STEP
                        around = words[left:left + WINDOW_WORDS]
                    if covered := confirmed(passage, around):
                        found[passage.item] = (cosine, covered)
        return [(item, *measures) for item, measures in found.items()]


def _retriever(texts: DataFrame, items: list[tuple[int, str]]) -> Retriever | None:
    """Fit the latent spaces of some benchmark items, weighting words by all texts."""
    passages = cut_passages(items)
    vocabulary = {word: i for i, word in enumerate(sorted({w for p in passages for w in p.words}))}
    if not vocabulary:
        return None
    counts, total = document_counts(texts, vocabulary)
    idf = np.log((total + 1) / (counts + 1)) + 1
    return Retriever(vocabulary, fit_spaces(texts.sparkSession, passages, vocabulary, idf))


def fit_spaces(spark: SparkSession, passages: list[Passage], vocabulary: dict[str, int],
               idf: np.ndarray) -> list[Space]:
    """Latent spaces for all passages, one Spark task for each space."""
    known = spark.sparkContext.broadcast((vocabulary, idf))
    groups = [(i, pickle.dumps(passages[i:i + PASSAGES_PER_SPACE]))
              for i in range(0, len(passages), PASSAGES_PER_SPACE)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.column("passages").to_pylist():
                yield pa.RecordBatch.from_pydict({"space": [pickle.dumps(fit_space(pickle.loads(group), *known.value))]})

    fitted = (spark.createDataFrame(groups, "first int, passages binary")
              .repartitionByRange(len(groups), "first").mapInArrow(run, "space binary"))
    return [pickle.loads(row["space"]) for row in fitted.collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Texts that repeat benchmark items: ``id_col``, ``item_id``, ``cosine``, ``covered``.

    One row per input row and item found in it; clean texts have none.
    ``covered`` is the share of the passage's words that the text repeats in
    order.  Null and empty texts are clean, and items without words or id are
    skipped; an empty benchmark finds nothing.  Repeated rows are reported
    each.  Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    schema = f"id {texts.schema[0].dataType.simpleString()}, item_id bigint, cosine double, covered double"
    items = benchmark.select(F.col(item_col).cast("long").alias("item"),
                             F.col(item_text_col).alias("text")).dropna()
    # Estimated from the length: a word and the gap after it take about six characters.
    pieces = F.ceil((F.length("text") + 1) / (6 * PASSAGE_WORDS))
    passes = -(-(items.agg(F.sum(pieces)).first()[0] or 0) // PASSAGES_PER_PASS)
    found = docs.sparkSession.createDataFrame([], schema)
    for number in range(passes):
        block = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).orderBy("item", "text")
        if retriever := _retriever(texts, [tuple(row) for row in block.collect()]):
            sent = docs.sparkSession.sparkContext.broadcast(retriever)
            found = found.unionAll(texts.mapInArrow(lambda batches, sent=sent: _search(batches, sent), schema))
    return found.withColumnRenamed("id", id_col)


def _search(batches: Iterator[pa.RecordBatch], sent) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = [(i, *leak) for i, text in enumerate(batch.column(1).to_pylist())
                for leak in sent.value.leaks(text)]
        if rows:
            at, item, cosine, covered = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(item, pa.int64()),
                 pa.array(cosine, pa.float64()), pa.array(covered, pa.float64())],
                ["id", "item_id", "cosine", "covered"])


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the item."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"),
                      spark.read.parquet(f"{data_dir}/benchmark.parquet"))
