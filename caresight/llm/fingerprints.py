"""Near-duplicate texts by SimHash fingerprints that meet in the middle.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
all word triples. Texts are linked if their fingerprints differ in at most three
bits. Instead of looking around one fingerprint for the other, both walk half
the way: each emits all variants within half the radius, and two that are
close enough share a variant. Half of three bits is no whole number, so a third
of the bits is left out at a time. One of three differing bits then falls into
the part left out of some variant, and the other two are met with one changed
bit each: 131 variants instead of the 2,081 within two bits.

Fingerprints that share a variant are verified; where many share one, each is
compared with the smallest of them. Only where this leaves different groups
together do the members emit their full balls of one and of two bits. Whoever
lies within two bits of a variant is linked with everybody within one bit of
it, so groups of any size are joined without listing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.llm.words import join_words, split_words, text_slices
from caresight.operators.similarity import connected_components
from caresight.sources.readers import table_path
from caresight.sources.sinks import run_dir, store_table

SHINGLE_WORDS = 3
HASH_SEED = 42
BITS = 64
RADIUS = 3
#: Bits left out of a variant: one of three parts at a time.
PARTS = ((0, 21), (21, 42), (42, 64))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Shingles that are counted together in lanes of 16 bits.
_LANE_ROWS = (1 << 16) - 1


def majority_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per group of 64-bit hashes (``offsets`` are the boundaries), the bits set in over half of them; 0 for none."""
    sizes = np.diff(offsets)
    pieces = -(-sizes // _LANE_ROWS)
    group = np.repeat(np.arange(len(sizes)), pieces)
    place = np.arange(len(group)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = offsets[group] + place * _LANE_ROWS
    result = np.zeros(len(sizes), dtype=np.uint64)
    if not len(starts):
        return result
    lanes = np.uint64(0x0001000100010001)
    for bit in range(16):
        sums = np.add.reduceat(hashes >> np.uint64(bit) & lanes, starts)
        for lane in range(4):
            counts = np.bincount(group, weights=(sums >> np.uint64(16 * lane) & np.uint64(0xFFFF)).astype(float), minlength=len(sizes))
            result |= (2 * counts > sizes).astype(np.uint64) << np.uint64(16 * lane + bit)
    return result


def text_fingerprints(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The fingerprints of texts given as UTF-8 bytes and text boundaries."""
    words = split_words(data, offsets)
    letters, _, starts = join_words(data, words, np.ones(len(words.hashes), dtype=bool))
    text = _LOWER[letters].tobytes()
    ends = starts + words.ends - words.starts
    counts, owner = words.counts, words.owner()
    place = np.arange(len(starts)) - words.offsets[owner]
    first = np.flatnonzero((place == 0) | (place + SHINGLE_WORDS <= counts[owner]))
    last = first + np.minimum(SHINGLE_WORDS, counts[owner[first]]) - 1
    digest = xxhash.xxh64_intdigest
    shingles = zip(starts[first].tolist(), ends[last].tolist())
    hashes = np.fromiter((digest(text[a:b], HASH_SEED) for a, b in shingles), dtype=np.uint64, count=len(first))
    return majority_bits(hashes, np.searchsorted(owner[first], np.arange(len(offsets))))


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            prints = pa.array(text_fingerprints(data, offsets).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, last - first), prints], names=["doc_id", "print"])


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _changes(bits: list[int], most: int) -> list[int]:
    """All masks that change at most ``most`` (0 to 2) of the given bits."""
    masks = [0]
    if most > 0:
        masks += [1 << b for b in bits]
    if most > 1:
        masks += [1 << a | 1 << b for a in bits for b in bits if a < b]
    return masks


def _masks(masks: list[int]) -> Column:
    return F.array(*[F.lit(_signed(m)) for m in masks])


def middle_variants() -> Column:
    """All variants of ``print`` with one part left out and at most one other bit changed, as an array.

    The lowest bit of the part that is left out is set, which tells the parts apart.
    """

    def without(low: int, high: int) -> Column:
        bits = [b for b in range(BITS) if not low <= b < high]
        seen = F.col("print").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits)))).bitwiseOR(F.lit(_signed(1 << low)))
        return F.transform(_masks(_changes(bits, 1)), lambda m: seen.bitwiseXOR(m))

    return F.concat(*[without(*part) for part in PARTS])


def close(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= RADIUS


def _full_balls(prints: DataFrame, folder: str) -> DataFrame:
    """Links ``a, b`` that join every two of the fingerprints ``print`` that are close, without listing pairs.

    Each variant keeps who is within one bit and who within two.
    """
    changes = _changes(list(range(BITS)), 2)
    inner = 1 + BITS
    emitted = store_table(
        prints.select("print", F.posexplode(F.transform(_masks(changes), lambda m: F.col("print").bitwiseXOR(m))).alias("place", "variant"))
        .select("print", "variant", (F.col("place") < inner).alias("near")),
        f"{folder}/balls",
    )
    hubs = emitted.groupBy("variant").agg(F.min(F.when(F.col("near"), F.col("print"))).alias("a"), F.count(F.lit(1)).alias("n"))
    return emitted.join(hubs.where("n > 1 and a is not null"), "variant").where("print != a").select("a", F.col("print").alias("b")).distinct()


def close_fingerprints(spark: SparkSession, prints: DataFrame, folder: str) -> DataFrame:
    """``node, component`` of the fingerprints that have close ones among the distinct values ``print``.

    A component holds all fingerprints that links of at most three differing bits lead to; it is named by its smallest one.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Few bytes of fingerprints make many variants, so they are dealt out before and after.
    variants = prints.repartition(partitions).select("print", F.explode(middle_variants()).alias("variant")).repartition("variant")
    shared = variants.groupBy("variant").agg(F.min("print").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = store_table(variants.join(shared.hint("shuffle_hash"), "variant"), f"{folder}/members")
    star = members.where("print != a").select("a", F.col("print").alias("b")).distinct().where(close("a", "b"))
    links = store_table(star, f"{folder}/star")
    components = connected_components(spark, links)
    known = members.join(components.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    mixed = known.groupBy("variant").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = store_table(known.join(mixed, "variant", "left_semi").select("print").distinct(), f"{folder}/apart")
    if apart.isEmpty():
        return components
    return connected_components(spark, links.unionByName(store_table(_full_balls(apart, folder), f"{folder}/rest")))


def similar_fingerprints(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest document id that links of at most
    three differing bits lead to. A text of one or two words is one shingle. Null, empty and blank texts have
    fingerprint zero and are linked like any other; rows without an id count as linked but never name a group, and
    a group of such rows alone has a null ``component_id``. Equal rows give equal rows. Other columns are ignored.
    """
    folder = run_dir(spark, "fingerprints")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = store_table(texts.mapInArrow(_fingerprints, "doc_id long, print long"), f"{folder}/prints")
    distinct = store_table(signed.groupBy("print").agg(F.min("doc_id").alias("first")), f"{folder}/distinct")
    components = close_fingerprints(spark, distinct.select("print"), folder)
    grouped = distinct.join(components.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = store_table(grouped.join(smallest, "component").select("print", "component_id"), f"{folder}/groups")
    return signed.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def find_similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of the ``documents`` table by fingerprint, one row per document."""
    return similar_fingerprints(spark, spark.read.parquet(table_path(data_dir, "documents")))
