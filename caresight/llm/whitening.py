"""Whitening vectors: independent directions of equal spread, without ever forming a covariance matrix.

Every task reduces its centred vectors, block by block, to one triangular
matrix by QR decomposition; the triangular matrices of all tasks are reduced in
the same way, a few at a time, until one is left. Its singular values and right
singular vectors are the spreads and directions of all vectors, with twice the
digits that a covariance matrix would keep. Only this one matrix, whose size
depends on the dimension alone, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from caresight.llm.singular import right_singular
from caresight.sources.sinks import run_dir, store_table

COMPONENTS = 32
#: So many blocks are merged by one task.
FAN_IN = 32
_ROWS_AT_ONCE = 4096
_BLOCK = "n long, numbers array<double>"

Block = tuple[int, np.ndarray]


def complete(vectors: pa.Array, dimension: int | None = None) -> tuple[np.ndarray, pa.Array]:
    """Which vectors are not empty and hold only finite numbers (and have this dimension), and those."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    good = lengths > 0 if dimension is None else lengths == dimension
    owner = pc.list_parent_indices(vectors).to_numpy()
    values = vectors.flatten()
    bad = pc.is_null(values, nan_is_null=True) if not pa.types.is_floating(values.type) else pc.invert(pc.fill_null(pc.is_finite(values), False))
    good = good.copy()
    good[owner[bad.to_numpy(zero_copy_only=False)]] = False
    return good, vectors.filter(pa.array(good))


def _matrices(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of the complete rows, a bounded number at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS_AT_ONCE):
            part = batch.slice(first, _ROWS_AT_ONCE)
            good, vectors = complete(part.column("vector"), dimension)
            if good.any():
                yield part.column("vec_id").filter(pa.array(good)), vectors.flatten().to_numpy().reshape(-1, dimension)


def vector_sums(rows: DataFrame) -> tuple[int, np.ndarray]:
    """``n, sums`` of the complete vectors of the most frequent dimension (the larger one of two as frequent)."""
    number = rows.schema["vector"].dataType.elementType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, Block] = {}
        for batch in batches:
            _, vectors = complete(batch.column("vector"))
            lengths = pc.list_value_length(vectors).to_numpy()
            for dimension in np.unique(lengths).tolist():
                part = vectors.filter(pa.array(lengths == dimension)).flatten().to_numpy().reshape(-1, dimension)
                n, total = sums.get(dimension, (0, 0))
                sums[dimension] = n + len(part), total + part.sum(axis=0)
        for dimension, (n, total) in sums.items():
            yield pa.RecordBatch.from_pydict({"dimension": [dimension], "n": [n], "sums": [total]})

    parts = store_table(rows.select("vector").mapInArrow(add, f"dimension long, n long, sums array<{number}>"), run_dir(rows.sparkSession, "vector_sums"))
    best = parts.groupBy("dimension").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("dimension")).first()
    if best is None:
        return 0, np.zeros(0)
    places = parts.where(F.col("dimension") == best["dimension"]).select(F.posexplode("sums").alias("place", "value"))
    totals = places.groupBy("place").agg(F.sum("value").alias("total")).orderBy("place").collect()
    return best["n"], np.array([r["total"] for r in totals])


def merge_blocks(blocks: DataFrame, merge: Callable[[Block, Block], Block], folder: str) -> Block | None:
    """Merge ``n, numbers`` of all rows into one, ``FAN_IN`` at a time, each round written before the next."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = None
        for batch in batches:
            for n, numbers in zip(batch.column("n").to_pylist(), batch.column("numbers")):
                block = n, numbers.values.to_numpy()
                result = block if result is None else merge(result, block)
        if result is not None:
            yield _row(result)

    turn = 0
    stored = store_table(blocks, f"{folder}/{turn}")
    while (left := stored.count()) > 1:
        turn += 1
        stored = store_table(stored.repartition(-(-left // FAN_IN)).mapInArrow(join, _BLOCK), f"{folder}/{turn}")
    last = stored.first()
    return None if last is None else (last["n"], np.array(last["numbers"]))


def _row(block: Block) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"n": [block[0]], "numbers": [block[1].ravel()]})


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Differences from the mean; whole numbers lose no digit before the division."""
    return (n * vectors - sums) / n


def triangular_factor(rows: DataFrame, n: int, sums: np.ndarray, folder: str) -> np.ndarray:
    """The triangular factor of all centred vectors stacked on each other, by blockwise QR decomposition."""
    dimension = len(sums)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factor, count = np.zeros((0, dimension)), 0
        for _, vectors in _matrices(batches, dimension):
            factor, count = np.linalg.qr(np.vstack([factor, _centred(vectors, n, sums)]), mode="r"), count + len(vectors)
        if count:
            yield _row((count, factor))

    def merge(one: Block, other: Block) -> Block:
        both = np.concatenate([one[1], other[1]]).reshape(-1, dimension)
        return one[0] + other[0], np.linalg.qr(both, mode="r").ravel()

    _, numbers = merge_blocks(rows.mapInArrow(reduce, _BLOCK), merge, folder)
    factor = numbers.reshape(-1, dimension)
    return np.vstack([factor, np.zeros((dimension - len(factor), dimension))])


def covariance(rows: DataFrame, dimension: int, folder: str) -> np.ndarray:
    """The covariance matrix (divisor n) of the column ``vector``; every block is centred before it is multiplied."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = None
        for _, vectors in _matrices(batches, dimension):
            mean = vectors.mean(axis=0)
            block = len(vectors), np.concatenate([mean, ((vectors - mean).T @ (vectors - mean)).ravel()])
            result = block if result is None else merge(result, block)
        if result is not None:
            yield _row(result)

    def merge(one: Block, other: Block) -> Block:
        n = one[0] + other[0]
        apart = other[1][:dimension] - one[1][:dimension]
        mean = one[1][:dimension] + apart * (other[0] / n)
        between = np.outer(apart, apart) * (one[0] * other[0] / n)
        return n, np.concatenate([mean, one[1][dimension:] + other[1][dimension:] + between.ravel()])

    n, numbers = merge_blocks(rows.mapInArrow(spread, _BLOCK), merge, folder)
    return numbers[dimension:].reshape(dimension, dimension) / n


def _deviations(vectors: np.ndarray, n: int, sums: np.ndarray) -> pa.Array:
    """Per vector the sum of ``(n * x - sum)^2``, exact for whole numbers; null where it exceeds 64 bits."""
    apart = n * vectors - sums
    if apart.dtype.kind == "f":
        return pa.array((apart**2).sum(axis=1))
    rough = (apart.astype(float) ** 2).sum(axis=1)
    exact = (apart**2).sum(axis=1)
    return pa.array(exact, mask=rough > 9.2e18)


def whiten(spark: SparkSession, vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` per complete vector and component.

    Components are the directions of largest spread, numbered from 1 by falling variance. ``whitened`` is the
    vector's distance from the mean along one of them in standard deviations, ``explained`` its share of the whole
    variance. ``identity_error`` says how far the covariance of all whitened vectors is from the identity matrix:
    the largest difference of an entry. ``n`` counts the vectors, and ``deviation`` is the squared distance from the
    mean times ``n`` squared, exact for vectors of whole numbers (null beyond 64 bits).

    Vectors that are null, empty or hold a null or non-finite number are left out, and so are those of another
    dimension than most. Directions without any spread are no components, so equal vectors or a single one give no
    rows. Repeated rows count each time, ids may be null, and other columns are ignored.
    """
    folder = run_dir(spark, "whitening")
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    whole = isinstance(rows.schema["vector"].dataType.elementType, IntegralType)
    rows = rows.withColumn("vector", F.col("vector").cast("array<long>" if whole else "array<double>"))
    deviation = "long" if whole else "double"
    n, sums = vector_sums(rows)
    squares, directions = np.zeros(0), np.zeros((0, 0))
    if n:
        squares, directions = right_singular(triangular_factor(rows, n, sums, f"{folder}/factors"))
        # Equal vectors may differ from their mean by rounding.
        lowest = max(squares[0], n * ((sums / n) ** 2).sum()) * (np.finfo(float).eps * len(sums)) ** 2
        components = min(components, int((squares > lowest).sum()))
    if not n or not components:
        return spark.createDataFrame([], f"vec_id long, component int, n long, deviation {deviation}, whitened double, explained double, identity_error double")
    scaled = directions[:, :components] / np.sqrt(squares[:components] / n)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, part in _matrices(batches, len(sums)):
            turned = _centred(part, n, sums) @ scaled
            starts = pa.array(np.arange(len(part) + 1, dtype=np.int32) * components)
            columns = [ids, _deviations(part, n, sums), pa.ListArray.from_arrays(starts, pa.array(turned.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "deviation", "vector"])

    whitened = store_table(rows.mapInArrow(project, f"vec_id long, deviation {deviation}, vector array<double>"), f"{folder}/whitened")
    error = np.abs(covariance(whitened, components, f"{folder}/covariances") - np.eye(components)).max()
    explained = F.array(*[F.lit(float(s)) for s in squares[:components] / squares.sum()])
    return whitened.select("vec_id", "deviation", F.posexplode("vector").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
