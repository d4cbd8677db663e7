import random

import pytest

LETTERS = "abcdefghijklmnopqrstuvwxyz"


@pytest.fixture(scope="session")
def prose():
    """Invented sentences: ``prose(seed, words)`` gives a repeatable text of random words."""

    def make(seed: int, words: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(LETTERS, k=rng.randint(2, 7))) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Made-up rows with everything that may go wrong: nulls, empty, blank and very long texts, repeated rows, clashing names."""
    same = prose(1, 40)
    rows = [
        (1, same, "x", "s1", 1), (2, same, None, "s1", 2), (3, None, "x", None, 3), (4, "", "x", "s2", 4), (5, " \t\n ", "x", "s2", 5),
        (6, prose(2, 30_000), "x", "s1", 6), (7, "a" * 50_000, "x", "s1", 7), (8, "one two", "x", "s2", 8), (9, "ONE  two", "x", "s2", 9),
        (10, prose(3, 60), "x", "s2", 10), (10, prose(3, 60), "x", "s2", 10),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, source string, size long")
