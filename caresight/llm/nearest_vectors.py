"""Nearest vectors by inner product, with randomly rotated one-bit codes.

Vectors are turned by one random rotation and kept as the signs of their
components, packed into bits, with two correction scalars: the vector's length
and how well its signs stand for its direction. A query is turned the same way
and rounded to a few bits per component, so its inner product with a code takes
only bit counts. The estimate's error has a known bound that shrinks with the
dimension; only vectors whose upper bound reaches the best scores found so far
are scored exactly, in double precision.

Queries go to the tasks in blocks of bounded size, and every block sees every
vector. Each task returns the nearest of its own vectors, so what is shuffled
does not grow with their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresight.sources.readers import table_path

NEAREST = 20
QUERY_EVERY = 20
QUERY_BITS = 4
#: Standard deviations of the estimate's error that the bound allows for.
CONFIDENCE = 3.0
#: Numbers in one block of queries, and vectors that a task compares with them at a time.
BLOCK_NUMBERS = 1 << 20
VECTORS_AT_ONCE = 2048


def rotation(dimension: int) -> np.ndarray:
    """A random orthogonal matrix, the same for the same dimension."""
    q, r = np.linalg.qr(np.random.default_rng(dimension).standard_normal((dimension, dimension)))
    return q * np.sign(np.diag(r))


def usable(ids: pa.Array, vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors by dimension, without null, zero or non-finite vectors."""
    vectors = vectors.cast(pa.list_(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    by_dimension = {}
    for dimension in np.unique(lengths[lengths > 0]).tolist():
        rows = pa.array(np.flatnonzero(lengths == dimension))
        flat = vectors.take(rows).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
        good = np.isfinite(flat).all(axis=1) & flat.any(axis=1)
        if good.any():
            by_dimension[dimension] = (ids.take(rows).to_numpy(zero_copy_only=False)[good].astype(np.int64), flat[good])
    return by_dimension


class Codes:
    """One-bit codes of vectors: packed signs, lengths and how well the signs stand for the direction."""

    def __init__(self, vectors: np.ndarray, turn: np.ndarray):
        turned = vectors @ turn
        self.dimension = turn.shape[0]
        self.norms = np.sqrt((vectors**2).sum(axis=1))
        self.signs = np.packbits(turned > 0, axis=1)
        self.fit = np.abs(turned).sum(axis=1) / (self.norms * np.sqrt(self.dimension))

    def bounds(self, query: np.ndarray) -> np.ndarray:
        """Upper bounds for the inner products of the coded vectors with one turned query."""
        low, high = query.min(), query.max()
        step = (high - low) / (2**QUERY_BITS - 1) or 1.0
        levels = np.rint((query - low) / step).astype(np.uint8)
        sums = np.zeros(len(self.norms))
        for bit in range(QUERY_BITS):
            plane = np.packbits(levels >> bit & 1)
            sums += np.bitwise_count(self.signs & plane).sum(axis=1) * float(1 << bit)
        ones = np.bitwise_count(self.signs).sum(axis=1)
        with_signs = 2 * (step * sums + low * ones) - (step * levels.sum() + low * self.dimension)
        scale = np.sqrt(self.dimension)
        length = np.sqrt((query**2).sum())
        spread = np.sqrt(np.maximum(1 - self.fit**2, 0) / max(self.dimension - 1, 1)) * length
        rounding = 0.5 * step * scale
        return self.norms * (with_signs / scale + CONFIDENCE * spread + rounding) / self.fit


def _exact(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return (vectors * query).sum(axis=1)


def nearest_in_part(queries: tuple, ids: np.ndarray, vectors: np.ndarray, turn: np.ndarray, best: list) -> None:
    """Merge the vectors into ``best``: per query, the ids and scores of the nearest so far, nearest first."""
    query_ids, query_vectors = queries
    turned = query_vectors @ turn
    for first in range(0, len(ids), VECTORS_AT_ONCE):
        part, part_ids = vectors[first : first + VECTORS_AT_ONCE], ids[first : first + VECTORS_AT_ONCE]
        codes = Codes(part, turn)
        for i, (query_id, query) in enumerate(zip(query_ids, query_vectors)):
            known_ids, known = best[i]
            bounds = codes.bounds(turned[i])
            if len(known) < NEAREST:
                # Nothing to beat yet: score the most promising vectors first.
                some = np.argsort(-bounds, kind="stable")[: 2 * NEAREST]
                some = some[part_ids[some] != query_id]
                start = np.sort(np.concatenate([known, _exact(part[some], query)]))[::-1]
                limit = start[NEAREST - 1] if len(start) >= NEAREST else -np.inf
            else:
                limit = known[-1]
            rerank = np.flatnonzero((bounds >= limit) & (part_ids != query_id))
            if len(rerank):
                all_ids = np.concatenate([known_ids, part_ids[rerank]])
                scores = np.concatenate([known, _exact(part[rerank], query)])
                order = np.lexsort((all_ids, -scores))[:NEAREST]
                best[i] = all_ids[order], scores[order]


def nearest_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the 20 nearest other rows of every row whose id is divisible by 20.

    Nearness is the inner product, ties go to the smaller id. Vectors that are null, zero or hold a null or
    non-finite number take no part, vectors of different dimensions are not compared, and rows without an id are
    left out. With fewer than 20 candidates all are returned. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector")).where("vec_id is not null")
    schema = "query_id long, vec_id long, score double"
    parts = [rows.mapInArrow(_searcher(spark, *block), schema) for block in _query_blocks(rows)]
    if not parts:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score")


def _query_blocks(rows: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Query ids and vectors of one dimension, at most ``BLOCK_NUMBERS`` numbers at a time."""
    queries = rows.where(F.col("vec_id") % QUERY_EVERY == 0).select("vec_id", F.col("vector").cast("array<double>").alias("vector"))
    waiting: dict[int, list] = {}
    for vec_id, vector in queries.toLocalIterator(prefetchPartitions=True):
        if not vector or None in vector or not np.isfinite(vector).all() or not any(vector):
            continue
        block = waiting.setdefault(len(vector), [])
        block.append((vec_id, vector))
        if len(block) * len(vector) >= BLOCK_NUMBERS:
            yield tuple(map(np.array, zip(*waiting.pop(len(vector)))))
    for block in waiting.values():
        yield tuple(map(np.array, zip(*block)))


def _searcher(spark: SparkSession, query_ids: np.ndarray, query_vectors: np.ndarray):
    shared = spark.sparkContext.broadcast((query_ids, query_vectors))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        dimension = queries[1].shape[1]
        turn = rotation(dimension)
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0))] * len(queries[0])
        for batch in batches:
            found = usable(batch.column("vec_id"), batch.column("vector")).get(dimension)
            if found:
                nearest_in_part(queries, *found, turn, best)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(queries[0], [len(ids) for ids, _ in best])),
                pa.array(np.concatenate([ids for ids, _ in best])),
                pa.array(np.concatenate([scores for _, scores in best])),
            ],
            names=["query_id", "vec_id", "score"],
        )

    return search


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest neighbours in the whole ``embeddings`` table."""
    return nearest_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
