"""Pairing cases with similar controls, without a group of them ever meeting in one task.

Cases and controls are first counted per cell: equal categories, age, and coarse
steps of the traits that should balance. One task per combination of categories
then allots whole cells to each other by their counts, nearest cells first. At
last the rows of each cell are numbered, and the numbers say who is paired with
whom. What a task holds depends on the number of cells, not of rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caresight.operators.timeline import number_rows

# The allotment inside tasks travels to the Python workers by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rows of a cell are numbered in so many parts.
PARTS = 64
PLAN = ["case_age", "case_step", "case_from", "control_age", "control_step", "control_from", "n"]


def log_step(value: Column) -> Column:
    """A coarse step of a number from 0, two to each doubling; numbers below 0 count as 0."""
    return F.round(2 * F.log2(F.greatest(value, F.lit(0.0)) + 1)).cast("int")


def allot(cells: pd.DataFrame, reach: int) -> pd.DataFrame:
    """Which numbers of which case cell are paired with which numbers of which control cell.

    ``cells`` has ``is_case, age, step, n``; ``step`` is a tuple of numbers and a missing age is null. Ages of a pair
    differ by at most ``reach``, and a missing age meets only a missing age. Cells with the nearest steps come first,
    then the nearest ages. All combinations get their turn, so no case is left while a control that fits it is.
    """
    # The place of a missing age is too far from the others for any pair.
    places = np.where(cells["age"].isna(), reach, cells["age"].fillna(0) + 3 * reach + 1).astype(int)
    width = places.max() + reach + 1
    free = {True: {}, False: {}}
    for is_case, place, step, n in zip(cells["is_case"], places, cells["step"], cells["n"]):
        free[bool(is_case)].setdefault(tuple(step), np.zeros(width, dtype=np.int64))[place] += n
    used = {side: {step: np.zeros(width, dtype=np.int64) for step in free[side]} for side in free}
    gap = {(a, b): sum((x - y) ** 2 for x, y in zip(a, b)) for a in free[True] for b in free[False]}

    def age_of(place: int) -> int | None:
        return None if place == reach else int(place - 3 * reach - 1)

    inner = np.arange(reach, width - reach)
    plan = []
    for a, b in sorted(gap, key=lambda pair: (gap[pair], pair)):
        cases, controls = free[True][a], free[False][b]
        for apart in sorted(range(-reach, reach + 1), key=abs):
            if not cases.any() or not controls.any():
                break
            take = np.minimum(cases[inner], controls[inner + apart])
            for i, n in zip(inner[take > 0], take[take > 0]):
                j = i + apart
                plan.append((age_of(i), list(a), used[True][a][i], age_of(j), list(b), used[False][b][j], n))
                used[True][a][i] += n
                used[False][b][j] += n
            cases[inner] -= take
            controls[inner + apart] -= take
    return pd.DataFrame(plan, columns=PLAN)


def matched_pairs(rows: DataFrame, exact: list[str], reach: int) -> DataFrame:
    """``case_id, control_id``: each case and each control in at most one pair, and no case left that a free control fits.

    ``rows`` has ``id``, ``is_case``, the columns ``exact`` (never null) in which a pair is equal, ``age`` in whole
    years or null, and ``step``, an array of ``log_step`` values that pairs should share but need not. Rows of a cell
    are taken in the order of a hash of their id, so the same rows give the same pairs. Read more than once.
    """
    counts = rows.groupBy(*exact, "is_case", "age", "step").agg(F.count(F.lit(1)).alias("n"))
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join([*[f"{c} {types[c]}" for c in exact],
                        "case_age int, case_step array<int>, case_from long, control_age int, control_step array<int>, control_from long, n long"])

    def allot_group(key, cells):
        plan = allot(cells, reach).astype({"case_age": "Int64", "control_age": "Int64"})
        for i, (name, value) in enumerate(zip(exact, key)):
            plan.insert(i, name, value)
        return plan

    plan = counts.groupBy(*exact).applyInPandas(allot_group, schema)
    pairs = plan.withColumn("i", F.explode(F.sequence(F.lit(1), "n")))
    mixed = F.xxhash64("id")
    # A missing age becomes -1 here, as keys of a join are never null.
    placed = rows.withColumn("age", F.coalesce("age", F.lit(-1)))
    numbered = number_rows(placed, [*exact, "is_case", "age", "step"], F.shiftright(mixed, 64 - PARTS.bit_length() + 1), [mixed, F.col("id")], "number")
    for side, is_case in (("case", True), ("control", False)):
        members = numbered.where(F.col("is_case") == is_case).select(
            *exact, F.col("age").alias("a"), F.col("step").alias("s"), F.col("number").alias("k"), F.col("id").alias(f"{side}_id")
        )
        pairs = pairs.withColumns({"a": F.coalesce(f"{side}_age", F.lit(-1)), "s": F.col(f"{side}_step"), "k": F.col(f"{side}_from") + F.col("i")})
        pairs = pairs.join(members, [*exact, "a", "s", "k"]).drop("a", "s", "k")
    return pairs.select("case_id", "control_id")
