"""Near-duplicate documents by one-permutation MinHash, banded buckets and star-shaped candidate pairs.

A document's set holds its distinct shingles of five words. One hash
permutation, cut into ``BANDS * ROWS`` bins, gives its signature: the smallest
hash of each bin, an empty bin taking the value of another bin in an order
that is random but equal for all documents ("optimal densification").
Documents that agree on all rows of a band share a bucket.

Documents with equal sets are one class from the start, so thousands of exact
copies cost as much as one. Every class is first compared with one hub among
those it shares a bucket with: a star instead of all pairs. Each pair is
confirmed on the full sets. Classes of one bucket that this leaves in different
components are compared with the bucket's smallest member, and those that still
are in different ones are joined exactly on their rarest shingles. So every two
documents that share a bucket end up in one component or have been compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.llm.words import mix, shingles, split_words, text_slices
from caresight.operators.similarity import connected_components, similar_across
from caresight.sources.readers import table_path
from caresight.sources.sinks import run_dir, store_table

SHINGLE_WORDS = 5
PERCENT = 75
#: A pair at similarity 0.75 misses all buckets with probability (1 - 0.75^6)^42, under 0.0003.
BANDS, ROWS = 42, 6

_BINS = BANDS * ROWS
_EMPTY = np.uint64(2**64 - 1)
_DETOURS = np.random.default_rng(7).permuted(np.tile(np.arange(_BINS), (_BINS, 1)), axis=1)


def distinct_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``hashes, offsets``: each text's distinct shingles in ascending order."""
    hashes, bounds = shingles(split_words(data, offsets), SHINGLE_WORDS)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def bucket_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``BANDS`` bucket keys per set; the rows of empty sets mean nothing."""
    n = len(offsets) - 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    bins = ((hashes >> np.uint64(32)) * np.uint64(_BINS)) >> np.uint64(32)
    slots = np.full(n * _BINS, _EMPTY)
    np.minimum.at(slots, owner * _BINS + bins.astype(np.int64), mix(hashes))
    slots = slots.reshape(n, _BINS)
    filled = slots != _EMPTY
    row, bin_ = np.nonzero(~filled & filled.any(axis=1)[:, None])
    for turn in range(_BINS):
        if not len(row):
            break
        source = _DETOURS[bin_, turn]
        found = filled[row, source]
        slots[row[found], bin_[found]] = slots[row[found], source[found]]
        row, bin_ = row[~found], bin_[~found]
    keys = np.broadcast_to(mix(np.arange(1, BANDS + 1, dtype=np.uint64)), (n, BANDS)).copy()
    for r in range(ROWS):
        keys = mix(keys ^ slots[:, r::ROWS]) if r == 0 else mix(keys + slots[:, r::ROWS])
    return keys


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            hashes, bounds = distinct_shingles(data, offsets)
            sizes = np.diff(bounds)
            sums = [np.concatenate(([0], np.cumsum(mix(hashes + np.uint64(salt))))).astype(np.uint64) for salt in (1, 2)]
            prints = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
            keys = bucket_keys(hashes, bounds).view(np.int64).ravel()
            starts = pa.array(np.arange(last - first + 1, dtype=np.int32) * BANDS)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, last - first),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(prints[0]),
                    pa.array(prints[1]),
                    pa.ListArray.from_arrays(starts, pa.array(keys)),
                ],
                names=["doc_id", "n_shingles", "print_a", "print_b", "buckets"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            hashes, bounds = distinct_shingles(data, offsets)
            items = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), items], names=["node", "items"])


def confirmed_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full sets overlap enough."""
    with_a = pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("items_a")), "a")
    both = with_a.join(sets.select(F.col("node").alias("b"), F.col("items").alias("items_b")), "b")
    common = F.size(F.array_intersect("items_a", "items_b")).cast("long")
    union = F.size("items_a") + F.size("items_b") - common
    return both.where(100 * common >= PERCENT * union).select("a", "b")


def near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest document id that links of similarity 0.75 or more lead to, and ``kept``
    marks the one document of each group that has it. Texts that are null or hold no word have no shingles and
    stand alone; a text of fewer than five words has one shingle, the whole of it. Other columns are ignored.
    """
    folder = run_dir(spark, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = store_table(
        texts.mapInArrow(_signatures, "doc_id long, n_shingles long, print_a long, print_b long, buckets array<long>"),
        f"{folder}/signatures",
    )
    same = ["print_a", "print_b", "n_shingles"]
    classes = store_table(
        signed.where("n_shingles > 0")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("node"), F.min_by("buckets", "doc_id").alias("buckets")),
        f"{folder}/classes",
    )
    banded = classes.select("node", F.explode("buckets").alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = store_table(banded.join(crowded, "bucket"), f"{folder}/members")
    involved = members.select(F.col("node").alias("doc_id")).distinct()
    sets = store_table(texts.join(involved, "doc_id", "left_semi").mapInArrow(_sets, "node long, items array<long>"), f"{folder}/sets")

    # First every class meets one hub: of all that share a bucket with it, the one that shares most. The text that
    # others were copied from shares more buckets with them than they do with each other.
    shared = members.groupBy("node").agg(F.sum("n").alias("shared"))
    known = members.join(shared, "node")
    hubs = known.groupBy("bucket").agg(F.max(F.struct("shared", "node")).alias("hub"))
    met = known.join(hubs, "bucket").groupBy("node").agg(F.max("hub").alias("hub"))
    first = met.select(F.col("hub.node").alias("a"), F.col("node").alias("b")).where("a != b")
    links = store_table(confirmed_links(first, sets), f"{folder}/links-0")

    def labelled(components: DataFrame) -> tuple[DataFrame, DataFrame]:
        """All members with their component, and the buckets that hold several components, with their smallest member."""
        known = members.select("bucket", "node").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        found = known.groupBy("bucket").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.min(F.struct("node", "component")).alias("centre")
        )
        return known, found.where("low < high").select("bucket", "centre")

    known, split = labelled(store_table(connected_components(spark, links), f"{folder}/components-0"))
    second = known.join(split, "bucket").where("component != centre.component").select(F.col("centre.node").alias("a"), F.col("node").alias("b"))
    links = links.unionByName(store_table(confirmed_links(second.distinct(), sets), f"{folder}/links-1"))
    known, split = labelled(store_table(connected_components(spark, links), f"{folder}/components-1"))
    apart = store_table(known.join(split, "bucket", "left_semi").select("node", "component").distinct(), f"{folder}/apart")
    last = similar_across(sets.join(apart, "node"), "node", "items", "component", PERCENT / 100)
    links = links.unionByName(store_table(last, f"{folder}/links-2"))
    components = store_table(connected_components(spark, links), f"{folder}/components-2")

    grouped = signed.drop("buckets").join(classes.select(*same, "node"), same, "left")
    return (
        grouped.join(components, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table, one row per document."""
    return near_duplicates(spark, spark.read.parquet(table_path(data_dir, "documents")))
