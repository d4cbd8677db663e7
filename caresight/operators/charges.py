"""Charge-line building blocks.

A charge line can be delivered more than once (same ``line_id``), and a
reversal is its own line with a negative quantity and amount. Every total is
taken over lines counted once per ``line_id``. De-duplication shuffles on
``line_id`` (evenly spread), and the per-encounter totals that follow are
partial aggregates, so an encounter with very many lines never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caresight.functions.columns import norm_code


def lines_once(lines: DataFrame) -> DataFrame:
    """One row per ``line_id`` (repeated deliveries of a line are identical copies)."""
    return lines.dropDuplicates(["line_id"])


def line_amount() -> Column:
    """The line's amount, else quantity times unit price, else 0."""
    return F.coalesce(F.col("amount"), F.col("quantity") * F.col("unit_price"), F.lit(0.0))


def booked_amount() -> Column:
    """The line's amount as booked, a missing amount counting 0."""
    return F.coalesce(F.col("amount"), F.lit(0.0))


def net_by_encounter(lines: DataFrame, amount: Column | None = None, name: str = "net_charges") -> DataFrame:
    """Net charges per encounter over lines counted once, reversals included."""
    amt = booked_amount() if amount is None else amount
    return lines_once(lines).groupBy("encounter_id").agg(F.sum(amt).alias(name))


def with_code(lines: DataFrame) -> DataFrame:
    return lines.withColumn("code", norm_code("code"))
