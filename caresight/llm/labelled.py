"""Bounded, repeatable training samples of labelled documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text looked at together in training, which runs beside the driver's own memory.
TRAIN_SLICE_BYTES = 500_000
_GRAIN = 1 << 30


def held_out(modulus: int, left_out: int) -> Column:
    """Whether a document is kept out of training: CRC-32 of its id in decimal, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus == left_out


def training_texts(docs: DataFrame, labels: DataFrame, label: str, modulus: int, left_out: int, rows: int) -> pa.Table:
    """``text, label`` of about ``rows`` labelled documents outside the held-out part.

    Rows are chosen by a hash of the id, so the same tables give the same sample and its size does not grow with
    them; this bound also makes the sampled labels small enough to broadcast. Null labels are left out, a
    document labelled twice takes the larger label, and a null text is empty.
    """
    known = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(modulus, left_out))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    total = known.count()
    if total > rows:
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(_GRAIN)) < int(_GRAIN * rows / total))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "doc_id").select("doc_id", "text", "label").toArrow().sort_by("doc_id").drop_columns("doc_id")
