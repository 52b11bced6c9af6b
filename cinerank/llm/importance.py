"""Quality classifier by importance resampling.

Two generative models of hashed n-grams are counted from labelled texts: one
of the *target* (good and harmless texts) and one of all of them, the *raw*
text.  The n-grams are the five and seven characters that start each word, its
space included, so that forms and compounds which no labelled text has are known
too.  The ratio of the models says how much less likely a passage is under the
target; n-grams that speak for a passage don't make up for others.  A text weighs
as much as its least likely passage, so a few bad lines in a long good text still
show.  Texts are then sampled without replacement by those weights: each gets its
log-weight plus Gumbel noise as a key, and the k largest keys are kept.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.batches import slices, text_or_empty
from cinerank.session import materialize

TOKENS = re.compile(r"[^\W\d_]+|[^\w\s]+")
BUCKETS = 1 << 18
#: Stands for a word that repeats the one before it; no text has such a token.
REPEATED = " repeated"
SMOOTHING = 2.0
PASSAGE_TOKENS = 80
#: Labelled texts that the models are fitted on; more labels are not read.
LABELLED_TEXTS = 30_000
#: Losing a share of the good texts counts as much as keeping this many times that share of the bad ones.
GOOD_TEXT_COST = 3.0
#: So many good texts may go without cost, if that removes bad ones.
TOLERATED_LOSS = 0.015
SHARPNESS = 4.0
GOOD, POOR, TOXIC = range(3)
REMEMBERED_TOKENS = 500_000


def buckets(token: str) -> tuple[int, int]:
    """The buckets of the n-grams that start a token; a shorter token is padded."""
    return (zlib.crc32(f" {token[:4]:4}".encode()) % BUCKETS, zlib.crc32(f" {token[:6]:6}".encode()) % BUCKETS)


class TokenWeights(dict):
    """Log-ratio of target to raw for each token, looked up once per worker."""

    def __init__(self, ratios: np.ndarray):
        super().__init__()
        self.ratios = ratios
        # A repeat is one event, not two n-grams; some occur in good texts too.
        self.repeated = self[REPEATED] / 2

    def __missing__(self, token: str) -> float:
        if len(self) >= REMEMBERED_TOKENS:
            self.clear()
        first, second = buckets(token)
        weight = self[token] = min(float(self.ratios[first] + self.ratios[second]), 0.0)
        return weight

    def log_weight(self, text: str) -> float:
        """Log-ratio of the least likely passage; 0 for a text without tokens."""
        tokens = TOKENS.findall(text.lower())
        if not tokens:
            return 0.0
        weights = np.fromiter(map(self.__getitem__, tokens), np.float64, len(tokens))
        weights[1:] += self.repeated * np.fromiter(map(eq, tokens, tokens[1:]), bool, len(tokens) - 1)
        if len(tokens) <= PASSAGE_TOKENS:
            return float(weights.sum())
        total = np.concatenate([[0.0], np.cumsum(weights)])
        return float((total[PASSAGE_TOKENS:] - total[:-PASSAGE_TOKENS]).min())


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Log-ratios per bucket, and the log-weight under which texts are unwanted."""

    ratios: np.ndarray = field(repr=False)
    cut: float


@lru_cache(maxsize=2)
def _weights(packed: bytes) -> TokenWeights:
    return TokenWeights(np.frombuffer(packed, np.float32))


def log_weights(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``id_col`` and ``log_weight`` of every whole text; a null text counts as empty."""
    packed = docs.sparkSession.sparkContext.broadcast(ratios.astype(np.float32).tobytes())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigh = _weights(packed.value).log_weight
        for batch in slices(batches):
            weights = [weigh(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weights, pa.float64())],
                                             [id_col, "log_weight"])

    rows = docs.select(F.col(id_col), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, log_weight double")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs in all texts and in good ones, per task."""
    counts = np.zeros((2, BUCKETS))
    for batch in slices(batches):
        for text, good in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            tokens = TOKENS.findall(text.lower())
            found = Counter(tokens)
            found[REPEATED] = sum(map(eq, tokens, tokens[1:]))
            hashed = np.array([buckets(token) for token in found], np.int64)
            times = np.repeat(list(found.values()), 2)
            for model in counts[:1 + good]:
                np.add.at(model, hashed.reshape(-1), times)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])],
        ["bucket", "raw", "target"])


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                labelled_texts: int = LABELLED_TEXTS) -> QualityModel:
    """Fit the two models on at most ``labelled_texts`` labelled texts.

    ``labels`` has ``id_col``, quality (1 good, 0 bad) and toxic (1 harmful);
    a text is good if its quality is 1 and it isn't toxic.  Labels with nulls
    are not used.  Texts are chosen by a hash of their id.  Two thirds are
    counted; the rest place the cut, where losing good texts costs more than
    keeping bad ones.  Without good and bad texts among them nothing is cut.
    """
    chosen = (labels.dropna(subset=[id_col, "quality", "toxic"])
              .select(F.col(id_col).alias("labelled"),
                      ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"), "toxic",
                      F.xxhash64(id_col).alias("turn"))
              .orderBy("turn", "labelled").limit(labelled_texts))
    texts = docs.select(F.col(id_col).alias("labelled"), text_or_empty(text_col).alias("text"))
    sample = materialize(texts.join(F.broadcast(chosen), "labelled"), "quality_sample")
    counted = F.pmod("turn", F.lit(3)) > 0
    counts = (sample.where(counted).select("text", "good")
              .mapInArrow(_count_ngrams, "bucket bigint, raw double, target double")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))).toPandas()
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[counts["bucket"]], target[counts["bucket"]] = counts["raw"], counts["target"]
    share = target.sum() / max(raw.sum(), 1.0)
    if not 0 < share < 1:
        return QualityModel(np.zeros(BUCKETS), -np.inf)
    ratios = np.log((target / share + SMOOTHING) / (raw + SMOOTHING))
    held = sample.where(~counted)
    kind = F.when(F.col("good"), GOOD).when(F.col("toxic") == 1, TOXIC).otherwise(POOR)
    tried = log_weights(held.select(kind.alias("kind"), "text"), ratios, "kind").toPandas()
    return QualityModel(ratios, _best_cut(tried["log_weight"].to_numpy(), tried["kind"].to_numpy()))


def _best_cut(weights: np.ndarray, kinds: np.ndarray) -> float:
    """The log-weight that parts good from bad texts at the least cost.

    Poor and toxic texts count alike, however many there are of each.
    """
    bad = [kind for kind in (POOR, TOXIC) if (kinds == kind).any()]
    if not bad or not (kinds == GOOD).any():
        return -np.inf
    order = np.argsort(weights, kind="stable")

    def dropped(kind: int) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(kinds[order] == kind)]) / (kinds == kind).sum()

    lost, kept = dropped(GOOD), 1 - np.mean([dropped(kind) for kind in bad], axis=0)
    best = int(np.argmin(GOOD_TEXT_COST * np.maximum(lost - TOLERATED_LOSS, 0) + kept))
    around = weights[order][max(best - 1, 0):best + 1]
    return float(around.mean()) if best else -np.inf


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, by counting ever narrower ranges."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) / 65536
        bins = (rows.where(F.col(column).between(low, high))
                .groupBy(F.floor((F.col(column) - low) / width).alias("bin"))
                .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                .orderBy(F.desc("bin")).toPandas())
        above = bins["n"].cumsum()
        at = int((above >= k).to_numpy().argmax())
        k -= int(above[at] - bins["n"][at])
        low, high = float(bins["low"][at]), float(bins["high"][at])
    return low


def resample(docs: DataFrame, model: QualityModel, k: int | None = None, seed: int = 0,
             sharpness: float = SHARPNESS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sample ``k`` texts by importance: ``id_col``, ``log_weight`` and ``kept``.

    Without ``k``, as many texts are kept as lie above the model's cut.
    ``sharpness`` multiplies the log-weights: the higher, the less chance has
    a say.  The noise is a hash of the id, so a rerun keeps the same texts, and
    rows that share an id and text stay or go together.  One row per input
    row; texts without words weigh 0 and are kept unless ``k`` is smaller.
    Other columns of ``docs`` are not read.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) + 0.5) / float(1 << 53)
    weighed = materialize(
        log_weights(docs, model.ratios, id_col, text_col)
        .withColumnRenamed(id_col, "id")
        .withColumn("key", F.col("log_weight") * sharpness - F.log(-F.log(chance))),
        "quality_weights")
    if k is None:
        k = weighed.where(F.col("log_weight") >= model.cut).count()
    kept = F.col("key") >= kth_largest(weighed, "key", k) if k and not weighed.isEmpty() else F.lit(False)
    return weighed.select(F.col("id").alias(id_col), "log_weight", kept.alias("kept"))


def quality_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-weight of every document, and whether the quality sample keeps it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return resample(docs, fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
