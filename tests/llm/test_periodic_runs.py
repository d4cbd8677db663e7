"""Repetitions inside texts against a plain search over every period."""

import random

import numpy as np

from caresight.llm import periodic_runs


def plain_runs(words):
    """Every stretch that repeats with some period and no neighbour extends, under its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((s, p, n) for (s, n), p in found.items())


def collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, p, n in runs))


def made_up_words(rng):
    """Few different words, partly in repeated blocks that themselves repeat."""
    words = []
    while len(words) < rng.randint(0, 120):
        block = [rng.choice("abC") for _ in range(rng.randint(1, 9))]
        words += block * rng.choice([1, 1, 3, 4, 5, 9])
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(1500):
        words = made_up_words(rng)
        found = periodic_runs.find_runs(np.array([ord(w) for w in words], dtype=np.uint64))
        assert [(s, p, n) for s, n, p in found.tolist()] == plain_runs(words)


def test_runs_of_many_texts(spark, prose):
    rng = random.Random(4)
    texts = [rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t "]).join(made_up_words(rng)) for _ in range(300)]
    texts += ["x " * 40_000 + "end", "Yes yes " * 8, prose(1, 20_000), "日本 語 " * 5, "a" * 90_000, "", " \t"]
    docs = spark.createDataFrame([*enumerate(texts), (1000, None), (None, "no id"), (5, texts[5])], "doc_id long, text string")
    rows = periodic_runs.periodic_runs(docs).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        text = texts[r["doc_id"]] if r["doc_id"] is not None and r["doc_id"] < 1000 else None
        if text is None or len(text) > 10_000:
            continue
        words = text.split()
        expected = plain_runs(words)
        assert [(x["start"], x["period"], x["length"]) for x in r["runs"]] == expected
        assert r["collapsed"] == collapse(words, expected)
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[300]["collapsed"] == "x end" and [tuple(x) for x in by_id[300]["runs"]] == [(0, 40_000, 1)]
    assert by_id[302]["runs"] == [] and by_id[302]["collapsed"] == texts[302]
    assert by_id[1000]["runs"] == [] and by_id[1000]["collapsed"] == ""
    assert by_id[None]["collapsed"] == "no id"


def test_summary_names_the_longest_run(spark, odd_docs):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c"), (2, "nothing")], "doc_id long, text string")
    one, two = sorted(periodic_runs.summarize_runs(periodic_runs.periodic_runs(docs)).collect())
    assert tuple(one)[1:6] == (2, 6, 8, 2, 4000)
    assert tuple(two)[1:6] == (0, None, None, None, None)
    assert periodic_runs.summarize_runs(periodic_runs.periodic_runs(odd_docs)).count() == odd_docs.count()
    assert periodic_runs.periodic_runs(odd_docs.limit(0)).count() == 0
