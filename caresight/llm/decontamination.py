"""Finding benchmark passages in training documents with spaced-seed hashes.

A seed is a fixed mask over a run of words: marked places are hashed, the
others ignored, so a passage is still found when a word at an ignored place was
replaced. Every run of words of the benchmark and of the documents is hashed
under each mask; equal hashes are hits. Around each hit the two texts are laid
side by side, and the document counts as contaminated by the item when a long
enough stretch of them agrees in most words.

The benchmark's hashes are sent to the tasks in blocks of bounded size, so
documents are never shuffled, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.llm.words import mix, split_words, text_slices
from caresight.sources.readers import table_path

#: Each mask hashes 6 places; between them the first two ignore every inner place of a run of ten words.
MASKS = ("1101100101", "1010011011", "111010011")
#: A shared stretch has this many words (a shorter item: all of its words) and agrees in this share of them.
STRETCH = 13
AGREEMENT = 0.8
#: Items with fewer words are no evidence: everyday phrases would match them.
LEAST_WORDS = 6
#: Benchmark words that one pass over the documents carries (8 bytes each, and one hash per mask and word).
BLOCK_WORDS = 1_000_000

_STEP = np.random.default_rng(5).integers(1, 2**64, size=64, dtype=np.uint64) | np.uint64(1)


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """One hash per run of ``len(mask)`` words, over the places that the mask marks."""
    runs = len(words) - len(mask) + 1
    if runs <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(runs, len(mask), dtype=np.uint64)
    for place, mark in enumerate(mask):
        if mark == "1":
            total += words[place : place + runs] * _STEP[place]
    return mix(total)


class SeedIndex:
    """Benchmark items by their seed hashes.

    Items too short for a mask are hashed whole, without ignored places, so they are found when copied exactly.
    """

    def __init__(self, item_ids: list[int], items: list[np.ndarray]):
        self.item_ids, self.items = item_ids, items
        width = max(map(len, MASKS))
        self.masks = MASKS + tuple("1" * n for n in sorted({len(w) for w in items if LEAST_WORDS <= len(w) < width}))
        self.tables = []
        for mask in self.masks:
            whole = mask not in MASKS
            found = [
                (h, i, at)
                for i, words in enumerate(items)
                if len(words) >= LEAST_WORDS and (len(words) == len(mask) if whole else len(words) >= width)
                for at, h in enumerate(seed_hashes(words, mask))
            ]
            found.sort()
            keys = np.array([x[0] for x in found], dtype=np.uint64)
            sieve = np.zeros(1 << 22, dtype=bool)
            sieve[keys >> np.uint64(42)] = True
            self.tables.append((keys, np.array([x[1:] for x in found], dtype=np.int64).reshape(-1, 2), sieve))

    def alignments(self, words: np.ndarray) -> np.ndarray:
        """Distinct ``item, shift`` with a hit: the item's first word lies ``shift`` words into ``words``."""
        found = []
        for mask, (keys, places, sieve) in zip(self.masks, self.tables):
            hashes = seed_hashes(words, mask)
            at = np.flatnonzero(sieve[hashes >> np.uint64(42)]) if len(keys) else np.zeros(0, dtype=np.int64)
            low = np.searchsorted(keys, hashes[at], side="left")
            many = np.searchsorted(keys, hashes[at], side="right") - low
            at, low, many = at[many > 0], low[many > 0], many[many > 0]
            if len(at):
                rows = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                found.append(np.column_stack([places[rows, 0], np.repeat(at, many) - places[rows, 1]]))
        return np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 2), dtype=np.int64)


def best_overlap(item: np.ndarray, words: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """``start, words, equal`` of the longest agreeing part of an alignment, or None without a long enough one."""
    first, last = max(shift, 0), min(shift + len(item), len(words))
    need = min(STRETCH, len(item))
    if last - first < need:
        return None
    equal = words[first:last] == item[first - shift : last - shift]
    sums = np.concatenate(([0], np.cumsum(equal)))
    good = np.flatnonzero(sums[need:] - sums[:-need] >= AGREEMENT * need)
    if not len(good):
        return None
    start, end = int(good[0]), int(good[-1]) + need
    return first + start, end - start, int(sums[end] - sums[start])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, n_words, n_equal``: where documents hold passages of benchmark items.

    One row per document (``doc_id, text``) and item (``item_id, text``) that share a stretch of ``STRETCH`` words,
    or a whole shorter item, with at least ``AGREEMENT`` of the words equal; the earliest longest place is given.
    Letter case A to Z and white space do not matter. Null and empty texts, and items under ``LEAST_WORDS`` words,
    match nothing. Repeated rows give repeated results. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, first_word long, n_words long, n_equal long"
    parts = [texts.mapInArrow(_matcher(spark, ids, items), schema) for ids, items in _blocks(benchmark)]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """The benchmark's items as word hashes, in blocks of about ``BLOCK_WORDS`` words."""
    ids, items, total = [], [], 0
    rows = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null and item_id is not null").distinct()
    for item_id, text in rows.orderBy("item_id", "text").toLocalIterator():
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        ids.append(item_id)
        items.append(split_words(data, np.array([0, len(data)])).hashes)
        total += len(items[-1])
        if total >= BLOCK_WORDS:
            yield ids, items
            ids, items, total = [], [], 0
    if ids:
        yield ids, items


def _matcher(spark: SparkSession, ids: list[int], items: list[np.ndarray]):
    shared = spark.sparkContext.broadcast((ids, items))

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SeedIndex(*shared.value)
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text")):
                words = split_words(data, offsets)
                doc_ids = batch.column("doc_id").slice(first, last - first).to_pylist()
                rows = []
                # Hits are sought over the whole slice; only documents with hits are then looked at one by one.
                shifts = index.alignments(words.hashes)
                near = np.clip(shifts[:, 1], 0, max(len(words.hashes) - 1, 0))
                lengths = np.array([len(index.items[i]) for i in shifts[:, 0]], dtype=np.int64)
                low = np.searchsorted(words.offsets, near, side="right") - 1
                high = np.searchsorted(words.offsets, np.maximum(shifts[:, 1] + lengths - 1, 0), side="right") - 1
                best = {}
                for (item, shift), a, b in zip(shifts.tolist(), low.tolist(), np.minimum(high, last - first - 1).tolist()):
                    for doc in range(a, b + 1):
                        start, end = words.offsets[doc], words.offsets[doc + 1]
                        found = best_overlap(index.items[item], words.hashes[start:end], shift - start)
                        if found and (-found[1], found[0]) < best.get((doc, item), (0,))[:2]:
                            best[doc, item] = (-found[1], found[0], found[2])
                for (doc, item), (length, start, equal) in sorted(best.items()):
                    rows.append((doc_ids[doc], index.item_ids[item], int(start), -length, equal))
                columns = zip(*rows) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in columns], names=["doc_id", "item_id", "first_word", "n_words", "n_equal"]
                )

    return matches


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the ``benchmark`` table in the ``documents`` table."""
    read = lambda name: spark.read.parquet(table_path(data_dir, name))
    return benchmark_overlaps(read("documents"), read("benchmark"))
