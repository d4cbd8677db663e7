"""Toxic text detection: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its character n-grams. Training first takes, for each
n-gram, the logarithm of how much likelier toxic texts hold it than others
do; the n-grams that tell the classes apart best become features with that
logarithm as value, and logistic regression weighs them. The rest of the
n-grams count nothing, so a long text gathers no score from chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.llm.labelled import TRAIN_SLICE_BYTES, held_out, training_texts
from caresight.llm.words import byte_ngrams, text_slices
from caresight.sources.readers import table_path

SIZES = (4, 5, 6)
BUCKET_BITS = 20
#: Most n-grams that become features, and how many standard errors apart their shares in the two classes must be.
FEATURES, STANDARD_ERRORS = 1024, 7.0
TRAIN_ROWS = 6_000
THRESHOLD = 0.3
#: Held out from training: documents whose CRC-32 leaves this remainder.
MODULUS, LEFT_OUT = 4, 2


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per n-gram bucket (0 for those that are no features) and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic."""
        n = len(offsets) - 1
        found = []
        for owner, bucket in _buckets(data, offsets):
            hit = np.flatnonzero(self.weights[bucket])
            found.append(owner[hit] << BUCKET_BITS | bucket[hit])
        held = np.unique(np.concatenate(found))
        total = np.bincount(held >> BUCKET_BITS, weights=self.weights[held & (1 << BUCKET_BITS) - 1], minlength=n)
        return 1 / (1 + np.exp(-np.clip(total + self.intercept, -500, 500)))


def _buckets(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for owner, hashes in byte_ngrams(data, offsets, SIZES):
        yield owner, (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _distinct(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's distinct n-gram buckets."""
    last_seen = np.zeros(1 << BUCKET_BITS, dtype=np.int32)
    for first, last, data, offsets in text_slices(texts, TRAIN_SLICE_BYTES):
        parts = [(np.searchsorted(owner, np.arange(last - first + 1)), bucket) for owner, bucket in _buckets(data, offsets)]
        for i in range(last - first):
            grams = np.concatenate([bucket[cuts[i] : cuts[i + 1]] for cuts, bucket in parts])
            place = np.arange(len(grams), dtype=np.int32)
            last_seen[grams] = place
            yield grams[last_seen[grams] == place].astype(np.int32)


def train(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Fit the classifier; with one class only, every text gets that class, and without labels none is toxic."""
    toxic = np.asarray(labels) == 1
    size = 1 << BUCKET_BITS
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(size), 500.0 if len(toxic) and toxic.all() else -500.0)
    counts = np.zeros((2, size))
    for row, grams in enumerate(_distinct(texts)):
        counts[int(toxic[row]), grams] += 1
    both = np.bincount(toxic, minlength=2)
    share = (counts + 1) / (both[:, None] + 2)
    ratio = np.log(share[1] / share[0])
    mean = (counts.sum(axis=0) + 1) / (len(toxic) + 2)
    errors = np.abs(share[1] - share[0]) / np.sqrt(mean * (1 - mean) * (1 / both[0] + 1 / both[1]))
    features = np.argsort(-errors, kind="stable")[:FEATURES]
    features = features[errors[features] >= STANDARD_ERRORS]
    column = np.full(size, -1)
    column[features] = np.arange(len(features))
    x = np.zeros((len(toxic), len(features)), dtype=np.float32)
    # A second look at the texts costs less memory than keeping all of their n-grams.
    for row, grams in enumerate(_distinct(texts)):
        grams = grams[column[grams] >= 0]
        x[row, column[grams]] = ratio[grams]
    weights, intercept = _logistic(x, toxic.astype(np.float32))
    table = np.zeros(size)
    table[features] = weights * ratio[features]
    return ToxicityModel(table, intercept)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 2.0, turns: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 penalty by accelerated gradient steps."""
    x = np.column_stack([x, np.ones(len(x), dtype=np.float32)])
    keep = np.append(np.full(x.shape[1] - 1, penalty), 0.0).astype(np.float32)
    v = np.random.default_rng(1).standard_normal(x.shape[1]).astype(np.float32)
    for _ in range(30):
        v = x.T @ (x @ v)
        v /= np.linalg.norm(v)
    step = np.float32(1 / (0.26 * float(np.linalg.norm(x @ v)) ** 2 + penalty))
    w = ahead = np.zeros(x.shape[1], dtype=np.float32)
    for turn in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -60, 60)))
        new = ahead - step * (x.T @ (p - y) + keep * ahead)
        ahead = new + np.float32(turn / (turn + 3)) * (new - w)
        w = new
    return w[:-1], float(w[-1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    Whole texts are scored; a null text counts as empty and gets the score of a text without any feature.
    ``predicted`` is 1 from a score of 0.3 on. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.intercept))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ToxicityModel(*shared.value)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                score = pa.array(known.score(data, offsets))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), score], names=["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(scored, "doc_id long, score double").select(
        "doc_id",
        held_out(MODULUS, LEFT_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose text is not toxic, with all their columns; null texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.intercept))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ToxicityModel(*shared.value)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                yield batch.slice(first, last - first).filter(pa.array(known.score(data, offsets) < THRESHOLD))

    return docs.mapInArrow(clean, docs.schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on about ``TRAIN_ROWS`` labelled documents (``labels``: ``doc_id, toxic``) outside the held-out part."""
    sample = training_texts(docs, labels, "toxic", MODULUS, LEFT_OUT, TRAIN_ROWS)
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy())


def detect_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document of the ``documents`` table, learnt from ``labels``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return score_toxicity(docs, fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels"))))
