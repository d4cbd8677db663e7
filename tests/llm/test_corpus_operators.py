"""Each operator against a plain calculation over small invented rows, and on odd or empty tables."""

import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from caresight.llm import (
    decontamination,
    mixing,
    near_duplicates,
    nearest_vectors,
    personal_data,
    quality,
    subword_scores,
    token_counts,
    toxicity,
)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark, prose):
    rng = random.Random(5)
    texts = []
    for group in range(12):
        words = prose(group, 80).split()
        for _ in range(8):
            copy = list(words)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(80)] = "changed"
            texts.append(" ".join(copy))
    found = by_id(near_duplicates.near_duplicates(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    sets = [shingle_set(t) for t in texts]
    lowest = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if 100 * len(a & b) >= 75 * len(a | b) and lowest[i] != lowest[j]:
                    lowest[i] = lowest[j] = min(lowest[i], lowest[j])
                    changed = True
    assert [found[i]["component_id"] for i in range(len(texts))] == lowest
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_documents_without_an_id_pass_the_near_duplicate_stage(spark, prose):
    rows = [(1, prose(1, 40)), (2, prose(1, 40)), (None, prose(1, 40)), (None, prose(2, 40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(0, prose(1, 40)), (0, prose(2, 40)), (1, prose(1, 40))])


def test_near_duplicates_inside_a_large_family_are_found(spark, prose):
    """Documents of one template are just too different from each other, but for some pairs late in the family."""
    template, texts = prose(900, 335), []
    for i in range(120):
        pair = prose(1000 + i // 2, 12) if i >= 80 else prose(2000 + i, 12)
        texts.append(f"{template} {pair} {prose(3000 + i, 53)}")
    found = by_id(near_duplicates.near_duplicates(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["component_id"] for i in range(120)] == [i - i % 2 if i >= 80 else i for i in range(120)]


def test_near_duplicates_on_odd_rows(spark, odd_docs):
    found = by_id(near_duplicates.near_duplicates(spark, odd_docs))
    assert {i: r["component_id"] for i, r in found.items()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10}
    assert near_duplicates.near_duplicates(spark, odd_docs.limit(0)).count() == 0


def test_benchmark_passages_are_found_despite_a_changed_word(spark, prose):
    item, short = prose(70, 25), prose(71, 7)
    words = item.split()
    words[11] = "other"
    docs = spark.createDataFrame(
        [(1, prose(1, 30) + " " + item.upper()), (2, prose(2, 9) + " " + " ".join(words)), (3, prose(3, 90)), (4, f"x {short} y"), (5, None)],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(9, item), (8, short), (7, None), (6, "the")], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["first_word"], r["n_words"], r["n_equal"]) for r in found) == [
        (1, 9, 30, 25, 25), (2, 9, 9, 25, 24), (4, 8, 1, 7, 7),
    ]
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join("w" * rng.randint(1, 60)), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = by_id(mixing.mix_sources(docs))
    sizes, taken, target = {}, {}, {}
    for i, _, source in rows:
        r = mixed[i]
        sizes[source] = sizes.get(source, 0) + r["size"]
        taken[source] = taken.get(source, 0) + r["taken"]
        target[source] = r["target"]
        assert 0 <= r["copies"] <= 3 and r["taken"] == r["size"] * r["copies"]
    assert math.isclose(sum(target.values()), sum(sizes.values()))
    for source, weight in (("a", 5), ("b", 2), ("c", 1), (None, 5)):
        assert target[source] <= 3 * sizes[source] + 1e-6
        assert abs(taken[source] - target[source]) <= 0.01 * target[source] + 60
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_nearest_vectors_are_the_exact_ones(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((1500, 48)).astype("float32")
    vectors[100:140] = vectors[99]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 48), (2040, [float("nan")] * 48)]
    found = nearest_vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    exact = vectors.astype(float)
    hits = 0
    for q in range(0, 1500, 20):
        scores = (exact * exact[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:20].tolist()) & set(got[q]))
    assert len(got) == 75 and hits >= 0.98 * 75 * 20


def test_patterns_and_tagger_find_personal_data(spark, odd_docs):
    text = "Mail ann.b@mail.example.org or ring +1 (202) 555-0133 , host 192.0.2.7 , card 4111 1111 1111 1111 , id 4111 1111 1111 1112"
    spans = [text[a:b] for _, a, b in personal_data.pattern_spans(text)]
    assert spans == ["ann.b@mail.example.org", "192.0.2.7", "4111 1111 1111 1111", "+1 (202) 555-0133"]
    tagger = personal_data.train(personal_data.labelled_phrases())
    extra = "please call (303) 555-0171 in 2021"
    assert [(k, extra[a:b]) for k, a, b in personal_data.tagged_spans([extra], tagger)[0]] == [("phone", "(303) 555-0171")]
    assert personal_data.personal_data(odd_docs, tagger).where("spans = ''").count() == odd_docs.count()


def test_tagger_labels_every_word_as_on_whole_texts(prose):
    """Addresses without any digit or at sign are found too; they and the numbers are made up for this test."""
    tagger = personal_data.train(personal_data.labelled_phrases())
    phrases = ["contact k_lind[at]example.net for access", "please call (303) 555-0171 in 2021", "room 12 , floor 3", "card 4111/1111/1111/1111 is closed"]
    texts = [f"{prose(600 + i, 30)} {phrases[i % 4]} {prose(700 + i, i)} {phrases[i % 3]}" for i in range(40)] + ["", "one"]
    found = [[0] * len(text.split()) for text in texts]
    parts = list(personal_data._passages(texts, tagger))
    for (i, first, _), labels in zip(parts, tagger.decode([scores for _, _, scores in parts])):
        found[i][first : first + len(labels)] = labels
    assert found == [tagger.decode([tagger.scores(personal_data.word_features(text.split()))])[0] if text else [] for text in texts]
    assert [(k, phrases[0][a:b]) for k, a, b in personal_data.tagged_spans(phrases[:1], tagger)[0]] == [("email", "k_lind[at]example.net")]


@needs_tokenizers
def test_every_prefix_has_the_count_of_the_tokenizer_library():
    path = os.path.join(TOKENIZERS, token_counts.VOCABULARY)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.PrefixCounter(file.read())
    rng = random.Random(8)
    parts = ["a", "the", " ", "  ", "\n", "'ll", "'", "é", "12", "!!", "\xa0", "日本", "<|endoftext|>", "ing", "ա"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(15)))
        expected = [len(e) for e in library.encode_batch([text[:n] for n in range(len(text) + 1)], add_special_tokens=False)]
        assert counter.prefix_counts(text).tolist() == expected
        assert counter.count_texts([text]) == expected[-1:]
        assert expected[counter.longest_prefix(text, 5)] <= 5


@needs_tokenizers
def test_likelihood_counts_and_odd_rows(spark, odd_docs, prose):
    path = os.path.join(TOKENIZERS, subword_scores.VOCABULARY)
    found = subword_scores.score_texts(odd_docs, path).collect()
    assert len(found) == odd_docs.count()
    assert all(r["score"] <= 0 and math.isfinite(r["score"]) for r in found)
    assert {r["doc_id"]: r["n_tokens"] for r in found if r["doc_id"] in (3, 4, 5, 8)} == {3: 1, 4: 1, 5: 1, 8: 3}
    assert subword_scores.score_texts(odd_docs.limit(0), path).count() == 0


def test_spelling_probabilities_add_up_all_ways():
    pieces = [b" ", b" a", b"a", b"b", b"ab"]
    speller = subword_scores.Speller(pieces, np.array([[1.0], [3.0], [1.0], [1.0], [2.0]]), np.array([0.5]))
    # " ab" is " "+"a"+"b", " "+"ab" or " a"+"b"; each further entry also costs a chance of one half to go on.
    ways = 0.25 * 0.125 * 0.125 + 0.25 * 0.25 + 0.75 * 0.125
    assert math.isclose(speller.log_probabilities(["ab"])[0, 0], math.log(0.5 * ways))


@pytest.mark.parametrize("fit, score, label", [
    (toxicity.fit_toxicity, toxicity.score_toxicity, "toxic"),
    (quality.fit_quality, quality.score_quality, "quality"),
])
def test_classifiers_learn_a_planted_word(spark, prose, odd_docs, fit, score, label):
    rows = [(i, prose(i, 60) + (" grumblefoo wretchbar" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(900)]
    table = spark.createDataFrame(rows, f"doc_id long, text string, {label} int")
    model = fit(table.drop(label), table.drop("text"))
    held = score(table, model).where("held_out").join(table.select("doc_id", label), "doc_id")
    assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.95
    assert score(odd_docs, model).count() == odd_docs.count()
    nothing = fit(table.drop(label), table.drop("text").limit(0))
    assert score(odd_docs, nothing).where("score between 0 and 1").count() == odd_docs.count()
