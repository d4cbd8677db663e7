"""Fingerprints against a plain count of bits, and their groups against a comparison of all pairs."""

import random
import tempfile

import xxhash

from caresight.llm import fingerprints


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The smallest place that links of three or fewer differing bits lead to, for each place."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if group[i] != group[j] and (a ^ b).bit_count() <= 3:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_fingerprints_count_every_shingle(spark, prose):
    texts = ["", "One", "one two", "a b c", "Ä ö　x ÄÖ", prose(1, 500), "same three words " * 30_000, "w" * 40_000, None, " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in fingerprints.similar_fingerprints(spark, docs).collect()}
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{plain_fingerprint(t):016x}" for t in texts]
    assert [found[i]["component_id"] for i in (0, 8, 9)] == [0, 0, 0]
    assert fingerprints.similar_fingerprints(spark, docs.limit(0)).count() == 0


def test_groups_match_a_comparison_of_all_pairs(spark):
    """Made-up fingerprints: pairs at every distance up to 5, chains, and crowds around a centre that are partly too far apart."""
    rng = random.Random(6)

    def changed(value, bits):
        return value ^ sum(1 << b for b in rng.sample(range(64), bits))

    prints = [0, (1 << 64) - 1]
    for i in range(150):
        prints.append(rng.getrandbits(64))
        prints.append(changed(prints[-1], i % 6))
    for distance in (2, 3, 4, 5):
        centre = rng.getrandbits(64)
        prints += [changed(centre, distance) for _ in range(80)]
    for _ in range(30):
        prints.append(changed(prints[-1], 3))
    crowd = rng.getrandbits(64)
    # Few changing bits in one place, so that many share the rest.
    prints += [crowd ^ rng.getrandbits(14) for _ in range(150)]
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    found = fingerprints.close_fingerprints(spark, table, tempfile.mkdtemp(prefix="caresight-case-")).collect()
    component = {r["node"]: r["component"] for r in found}
    groups = {}
    for p, g in zip(signed, plain_groups(prints)):
        groups.setdefault(g, set()).add(p)
    got = {}
    for p in signed:
        got.setdefault(component.get(p, p), set()).add(p)
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, groups.values()))


def test_odd_rows(spark, odd_docs):
    rows = fingerprints.similar_fingerprints(spark, odd_docs.unionByName(odd_docs.selectExpr("null as doc_id", "text", "score", "source", "size"))).collect()
    groups = {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None}
    assert len(rows) == 2 * odd_docs.count()
    assert groups == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10}
