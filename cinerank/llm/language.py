"""Language identification by sparse multinomial logistic regression.

Texts are described by TF-IDF weights of hashed character n-grams (one to three
letters).  The model learns one example at a time with the
follow-the-regularised-leader rule, whose elastic-net penalties keep most
weights at exactly zero.  Its scores are then divided by a temperature, fitted
on texts it has not learned from, so that they read as probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinerank.llm.batches import slices, text_or_empty
from cinerank.session import materialize

NOT_LETTERS = re.compile(r"[\W\d_]+")
BUCKETS = 1 << 15
#: Texts that the model is fitted on, chosen by a hash of their id.
TEXTS_PER_LANGUAGE = 800
#: Words of the pieces that are learned beside each whole text, as short texts occur too.
PIECE_WORDS = (3, 8, 25)
EPOCHS = 3
LEARNING_RATE, LEAST_COUNT = 0.5, 1.0
LASSO, RIDGE = 0.02, 0.001
UNKNOWN = "und"


def letters(text: str) -> str:
    """The text's words in lower case, a space around each."""
    return NOT_LETTERS.sub(" ", f" {text.lower()} ")


def ngram_counts(clean: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of a cleaned text, and how often each occurs."""
    codes = np.frombuffer(clean.encode("utf-32-le", "surrogatepass"), np.uint32)
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ codes[1:]) * np.uint32(0x85EBCA6B)
    three = (two[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE35)
    counts = np.bincount(np.concatenate([one, two, three]) >> np.uint32(17), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    return used, counts[used]


def features(clean: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a cleaned text and their TF-IDF weights, of length one together."""
    used, counts = ngram_counts(clean)
    weights = (1 + np.log(counts)) * idf[used]
    return used, weights / max(float(np.linalg.norm(weights)), 1e-9)


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities of scores along the last axis."""
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


class FollowTheLeader:
    """Multinomial logistic regression whose weights follow from sums of gradients."""

    def __init__(self, classes: int):
        self.sums = np.zeros((BUCKETS, classes))
        self.squares = np.zeros((BUCKETS, classes))

    def weights(self, used: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Current weights: zero wherever the lasso outweighs the gradients."""
        sums = self.sums[used]
        step = (LEAST_COUNT + np.sqrt(self.squares[used])) / LEARNING_RATE + RIDGE
        return -np.sign(sums) * np.maximum(np.abs(sums) - LASSO, 0) / step

    def learn(self, used: np.ndarray, values: np.ndarray, label: int) -> None:
        """Take in one example."""
        weights = self.weights(used)
        error = softmax(values @ weights)
        error[label] -= 1
        gradient = values[:, None] * error
        squares = self.squares[used]
        more = squares + gradient ** 2
        self.sums[used] += gradient - (np.sqrt(more) - np.sqrt(squares)) / LEARNING_RATE * weights
        self.squares[used] = more


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes the labels most likely."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.02, 5, 120)
    losses = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Languages, inverse document frequencies, weights and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without letters."""
        clean = letters(text)
        if not self.languages or not any(map(str.isalpha, clean)):
            return UNKNOWN, 0.0
        used, values = features(clean, self.idf)
        chances = softmax(values @ self.weights[used] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of every bucket over all given texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS + 1, np.int64)
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                counts[ngram_counts(letters(text))[0]] += 1
            counts[-1] += batch.num_rows
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = (texts.select("text").mapInArrow(run, "bucket bigint, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(BUCKETS + 1)
    counts[rows["bucket"]] = rows["n"]
    return np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 1


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn to tell the languages of the given texts apart.

    Document frequencies cover all texts with a language.  The weights are
    fitted, in one task, on at most ``texts_per_language`` texts of each; every
    fifth of those sets the temperature instead.  Rows without text or
    language are not used; without any left, everything is predicted ``und``.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.col(lang_col).alias("lang")).dropna(subset=["text", "lang"])
    turn = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = (texts.select("id", "lang").withColumn("turn", F.row_number().over(turn))
              .where(F.col("turn") <= texts_per_language).select("id", "turn"))
    sample = materialize(texts.join(F.broadcast(chosen), "id").select("turn", "text", "lang"), "language_sample")
    languages = [row["lang"] for row in sample.select("lang").distinct().orderBy("lang").collect()]
    idf = inverse_frequencies(texts)
    if not languages:
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)), 1.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, held = [], []
        for batch in batches:
            for turn, text, lang in zip(*(column.to_pylist() for column in batch.columns)):
                clean, label = letters(text), languages.index(lang)
                if clean.isspace():
                    continue
                words = clean.split()
                pieces = [f" {' '.join(words[turn % len(words):][:n])} " for n in PIECE_WORDS]
                (held if turn % 5 == 0 else learned).extend(
                    (*features(piece, idf), label) for piece in [clean, *pieces])
        model = FollowTheLeader(len(languages))
        for epoch in range(EPOCHS):
            for at in np.random.default_rng(epoch).permutation(len(learned)):
                model.learn(*learned[at])
        weights = model.weights()
        scores = np.array([values @ weights[used] for used, values, _ in held]).reshape(-1, len(languages))
        temperature = fit_temperature(scores, np.array([label for *_, label in held], np.int64))
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([temperature])],
                                         ["weights", "temperature"])

    fitted = (sample.coalesce(1).sortWithinPartitions("turn", "lang", "text")
              .mapInArrow(run, "weights binary, temperature double").first())
    return LanguageModel(languages, idf, np.frombuffer(fitted["weights"]).reshape(BUCKETS, -1),
                         fitted["temperature"])


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` (its probability) of every whole text.

    Null texts and texts without letters get ``und`` and 0.  One row per input
    row; other columns of ``docs`` are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [sent.value.predict(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], [id_col, "lang_pred", "score"])

    rows = docs.select(F.col(id_col), text_or_empty(text_col).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, lang_pred string, score double")


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them.

    Documents whose id has a CRC-32 with remainder 1 by 3 are held out.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    return (predict_languages(docs, fit_languages(docs.where(~held_out)))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
