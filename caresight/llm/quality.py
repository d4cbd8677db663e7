"""Document quality by supervised subword embeddings.

Every word and every run of three bytes of a text has a learned vector, found
by its hash. A text is the mean of its vectors, and a softmax over the two
classes gives the probability of good quality. Vectors and output layer are
trained together by stochastic gradient descent in numpy.

Scoring needs no vectors: the output layer is linear, so each vector is first
reduced to what it adds to the odds, and a text's score takes the mean of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.llm.labelled import TRAIN_SLICE_BYTES, held_out, training_texts
from caresight.llm.words import byte_ngrams, split_words, text_slices
from caresight.sources.readers import table_path

GRAM = 3
BUCKET_BITS = 18
DIMENSION = 8
EPOCHS = 12
RATE = 0.5
TRAIN_ROWS = 6_000
#: Held out from training: documents whose CRC-32 leaves this remainder.
MODULUS, LEFT_OUT = 3, 1


@dataclass(frozen=True)
class QualityModel:
    """Vectors per bucket, and the two-class output layer with its intercepts."""

    vectors: np.ndarray
    output: np.ndarray
    intercepts: np.ndarray

    def odds(self) -> np.ndarray:
        """What each bucket adds to the log odds of good quality."""
        return (self.vectors @ (self.output[1] - self.output[0])).astype(np.float64)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``text, bucket`` of the words and then of the byte runs."""
    words = split_words(data, offsets)
    yield words.owner(), (words.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    for owner, hashes in byte_ngrams(data, offsets, (GRAM,), fold_case=False):
        yield owner, (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 11) -> QualityModel:
    """Fit vectors and output layer; without labelled rows every text scores 0.5."""
    good = (np.asarray(labels) == 1).astype(np.int64)
    size = 1 << BUCKET_BITS
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (size, DIMENSION)).astype(np.float32) / DIMENSION
    output = np.zeros((2, DIMENSION), dtype=np.float32)
    intercepts = np.zeros(2, dtype=np.float32)
    bags = []
    for first, last, data, offsets in text_slices(texts, TRAIN_SLICE_BYTES):
        owner, bucket = (np.concatenate(x) for x in zip(*_tokens(data, offsets)))
        held, counts = np.unique(owner << BUCKET_BITS | bucket, return_counts=True)
        cuts = np.searchsorted(held, np.arange(last - first + 1) << BUCKET_BITS)
        ids, counts = (held & size - 1).astype(np.int32), counts.astype(np.float32)
        bags += [(ids[a:b], counts[a:b] / max(counts[a:b].sum(), 1)) for a, b in zip(cuts[:-1], cuts[1:])]
    total = EPOCHS * len(bags)
    for step in range(total):
        if step % len(bags) == 0:
            order = rng.permutation(len(bags))
        i = order[step % len(bags)]
        ids, share = bags[i]
        rate = RATE * (1 - step / total)
        mean = share @ vectors[ids]
        logits = output @ mean + intercepts
        p = np.exp(logits - logits.max())
        p /= p.sum()
        p[good[i]] -= 1
        pull = p @ output
        output -= rate * np.outer(p, mean)
        intercepts -= 0.1 * rate * p
        vectors[ids] -= (rate * len(ids)) ** 0.5 * share[:, None] * pull
    return QualityModel(vectors, output, intercepts)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    Whole texts are scored; a null or empty text has no vectors and gets the score of the intercepts alone.
    ``predicted`` is 1 from a score of 0.5 on. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.odds(), float(model.intercepts[1] - model.intercepts[0])))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds, base = shared.value
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                total, count = np.zeros(last - first), np.zeros(last - first)
                for owner, bucket in _tokens(data, offsets):
                    total += np.bincount(owner, weights=odds[bucket], minlength=last - first)
                    count += np.bincount(owner, minlength=last - first)
                score = 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + base, -500, 500)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, last - first), pa.array(score)], names=["doc_id", "score"]
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(scored, "doc_id long, score double").select(
        "doc_id",
        held_out(MODULUS, LEFT_OUT).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on about ``TRAIN_ROWS`` labelled documents (``labels``: ``doc_id, quality``) outside the held-out part."""
    sample = training_texts(docs, labels, "quality", MODULUS, LEFT_OUT, TRAIN_ROWS)
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy())


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document of the ``documents`` table, learnt from ``labels``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return score_quality(docs, fit_quality(docs, spark.read.parquet(table_path(data_dir, "labels"))))
