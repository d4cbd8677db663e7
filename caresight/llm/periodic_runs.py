"""Stretches of a text that repeat the same words over and over, found with a dictionary of basic factors.

The dictionary names every run of 1, 2, 4, 8, ... words of a text, so that two
places hold the same words of such a length exactly if they have the same name.
Per length, each place looks up where its factor occurs next. Occurrences that
overlap or touch inside a window of twice the length lie at equal steps, and
that step is the only period a repetition at this place can have at this
length. Each proposed period is extended to both sides by comparing names,
longest factors first, and equal results are merged.

Names are only kept apart where a factor occurs twice in its text, so ordinary
prose costs little more than splitting it into words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caresight.llm.words import join_words, mix, split_words, text_slices

#: A repetition has at least so many words and shows its period at least so many times.
LEAST_WORDS, LEAST_TURNS = 6, 4

_RUNS = "array<struct<start: long, length: long, period: long>>"


def _name(keys: np.ndarray, places: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``names, place, following``: one name per place, equal for equal keys, and where each repeated key occurs next.

    ``places`` ascend. A place that is missing from them or whose key occurs once has a name of its own.
    """
    order = np.argsort(keys, kind="stable")
    sorted_keys, sorted_places = keys[order], places[order]
    same = sorted_keys[1:] == sorted_keys[:-1]
    first = np.append(True, ~same)[: len(order)]
    repeated = ~first | np.append(same, False)[: len(order)]
    names = -1 - np.arange(total, dtype=np.int32)
    names[sorted_places[repeated]] = (np.cumsum(first) - 1)[repeated]
    return names, sorted_places[:-1][same], sorted_places[1:][same]


def find_runs(keys: np.ndarray) -> np.ndarray:
    """``start, length, period`` of every repetition in a sequence of keys, ordered by start and period.

    A repetition is as long as it can be with its smallest period.
    """
    total = len(keys)
    levels, candidates = [], []
    names, place, following = _name(keys, np.arange(total), total)
    size = 1
    while len(place):
        levels.append(names)
        gap = np.zeros(total, dtype=np.int64)
        near = following - place <= size
        gap[place[near]] = (following - place)[near]
        # Three occurrences at equal steps; neighbours with the same step belong to the same repetition.
        at = np.flatnonzero(gap)
        steady = at[gap[np.minimum(at + gap[at], total - 1)] == gap[at]]
        heads = steady[(steady == 0) | (gap[steady - 1] != gap[steady])]
        candidates.append(np.stack([heads, gap[heads]], axis=1))
        active = np.flatnonzero(names[: total - size] >= 0)
        active = active[names[active + size] >= 0]
        pairs = names[active].astype(np.int64) << 32 | names[active + size]
        names, place, following = _name(pairs, active, total)
        size *= 2
    if not candidates:
        return np.zeros((0, 3), dtype=np.int64)
    start, period = np.unique(np.concatenate(candidates), axis=0).T
    begin, end = start.copy(), start + period
    for level in reversed(range(len(levels))):
        names, size = levels[level], 1 << level
        fits = np.flatnonzero(end + size <= total)
        fits = fits[names[end[fits]] == names[end[fits] - period[fits]]]
        end[fits] += size
        fits = np.flatnonzero(begin >= size)
        fits = fits[names[begin[fits] - size] == names[begin[fits] - size + period[fits]]]
        begin[fits] -= size
    length = end - begin
    long_enough = length >= np.maximum(LEAST_WORDS, LEAST_TURNS * period)
    found = np.stack([begin, period, length], axis=1)[long_enough]
    return np.unique(found, axis=0)[:, [0, 2, 1]]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column("text")):
            words = split_words(data, offsets, fold_case=False)
            # Words of different texts never count as equal.
            owner = words.owner()
            runs = find_runs(mix(words.hashes ^ mix(owner.astype(np.uint64) + np.uint64(1))))
            of_text = owner[runs[:, 0]]
            # A word is a repeat if some repetition covers it after its first period.
            covered = np.zeros(len(owner) + 1, dtype=np.int64)
            np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
            np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
            letters, bounds, _ = join_words(data, words, np.cumsum(covered[:-1]) == 0)
            values = [runs[:, 0] - words.offsets[of_text], runs[:, 1], runs[:, 2]]
            structs = pa.StructArray.from_arrays([pa.array(v) for v in values], names=["start", "length", "period"])
            per_text = np.searchsorted(of_text, np.arange(last - first + 1)).astype(np.int32)
            text = pa.LargeStringArray.from_buffers(last - first, pa.py_buffer(bounds.tobytes()), pa.py_buffer(letters.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(first, last - first),
                    pa.ListArray.from_arrays(pa.array(per_text), structs),
                    text.cast(pa.string()),
                ],
                names=["doc_id", "runs", "collapsed"],
            )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every row of ``docs`` (``doc_id, text``).

    ``runs`` lists the repetitions of a text by start and period: at least six words, at least four times the
    period, counted in words from 0. ``collapsed`` is the text with each repetition cut down to its first turn and
    one space between words. Case matters. A null, empty or blank text has no runs and an empty ``collapsed``; equal
    rows give equal rows; rows without an id keep a null id; other columns are ignored. The work on one text needs
    memory in proportion to its words times the logarithm of its longest repetition.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_search, f"doc_id long, runs {_RUNS}, collapsed string")


def summarize_runs(found: DataFrame) -> DataFrame:
    """One row per row of ``periodic_runs``: the number of runs, the longest one, and hashes of all runs and of the collapsed text.

    Among equally long runs the one with the smallest start, then period, counts; without runs its columns are null.
    """
    ordered = F.transform("runs", lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("start"), r["period"].alias("period")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.array_min(ordered).alias("longest"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id",
        "n_runs",
        F.col("longest.start").alias("start"),
        (-F.col("longest.l")).alias("length"),
        F.col("longest.period").alias("period"),
        F.floor(F.lit(1000) * -F.col("longest.l") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
