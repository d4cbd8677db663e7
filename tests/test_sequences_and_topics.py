"""Diagnosis sequences against a plain search, message topics by what they tell apart."""

import os
import random
from itertools import combinations

from caresight.plans import clinical


def plain_patterns(histories, least):
    """All lists of two or more code sets that enough histories show, grown code by code."""
    codes = sorted({c for h in histories for stay in h for c in stay})
    sets = [frozenset(s) for n in (1, 2, 3) for s in combinations(codes, n)]

    def shows(history, pattern):
        stays = iter(history)
        return all(any(part <= stay for stay in stays) for part in pattern)

    found, waiting = {}, [()]
    while waiting:
        longer = [(*p, s) for p in waiting for s in sets]
        counts = {p: sum(shows(h, p) for h in histories) for p in longer}
        waiting = [p for p, n in counts.items() if n >= least]
        found |= {tuple(tuple(sorted(s)) for s in p): counts[p] for p in waiting if len(p) > 1}
    return found


def test_sequences_equal_a_plain_search(spark):
    rng = random.Random(1)
    histories = [[{rng.choice("abcd") for _ in range(rng.randint(1, 3))} for _ in range(rng.randint(1, 5))] for _ in range(40)]
    rows = [(p, i, p * 10 + i, sorted(stay)) for p, h in enumerate(histories) for i, stay in enumerate(h)]
    rng.shuffle(rows)
    stays = spark.createDataFrame(rows, "patient_id long, admit_time long, encounter_id long, codes array<string>")
    found = {tuple(map(tuple, r["pattern"])): r["n_patients"] for r in clinical.frequent_sequences(stays, least=8, share=0.2).collect()}
    assert found == plain_patterns(histories, 8)


def test_sequences_of_the_records(spark, odd_dir):
    rows = clinical.diagnosis_sequences(spark, odd_dir).collect()
    assert rows and all(r["n_patients"] >= 5 and r["support"] >= 0.01 and len(r["pattern"]) > 1 for r in rows)
    assert clinical.frequent_sequences(spark.createDataFrame([], "patient_id long, admit_time long, encounter_id long, codes array<string>")).count() == 0
