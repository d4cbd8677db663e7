"""Building blocks checked on small hand-made rows, including nulls and repeated keys."""

import itertools
import math
import random
import time

import pytest
from pyspark.sql import functions as F
from caresight.operators.similarity import similar_pairs
from caresight.plans import models
from caresight.sources.sinks import FREE_SHUFFLES, store_table


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_similarity_join_finds_every_pair_among_crowded_sets(spark, threshold):
    rng = random.Random(5)
    # Few, unevenly used items, so that most sets share some.
    sets = {i: frozenset(min(rng.randrange(30), rng.randrange(30)) for _ in range(rng.randrange(1, 9))) for i in range(600)}
    rows = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "k long, items array<int>")
    got = {(r.a, r.b): r.jaccard for r in similar_pairs(rows, "k", "items", threshold).collect()}
    exact = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in itertools.combinations(sets, 2)}
    assert got == pytest.approx({pair: j for pair, j in exact.items() if j >= threshold})


def test_similarity_join_decides_pairs_where_they_meet(spark):
    """Two joins bring in how often items are used, one lets sets meet; candidates are not stored to look up their sets."""
    sets = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "b", "c"])], "k long, items array<string>")
    plan = similar_pairs(sets, "k", "items", 0.5)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 3


def test_trees_fit_and_score_with_hundreds_of_payers(spark):
    ids = spark.range(1200)
    rows = ids.select(
        *[(F.col("id") % (7 + i)).cast("double").alias(c) for i, c in enumerate(models.DISCHARGE_NUMERIC)],
        *[F.lit("x").alias(c) for c in models.MODEL_CATEGORICAL if c != "payer"],
        F.concat(F.lit("payer "), F.col("id") % 200).alias("payer"),
        (F.col("id") % 2).cast("int").alias("label"),
        F.col("id").alias("encounter_id"),
    )
    model = models.fit_readmission_model(rows)
    unseen = rows.limit(5).withColumn("payer", F.lit("a payer not seen in training"))
    risks = [r.risk for r in models.score_readmission(model, rows.unionByName(unseen)).collect()]
    assert len(risks) == 1205 and all(0 <= r <= 1 and not math.isnan(r) for r in risks)


def test_stored_tables_leave_no_shuffle_files(spark, tmp_path):
    """Jobs of many steps would otherwise need disk for the shuffles of all of them at once."""

    def shuffles() -> set[str]:
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    setting = spark.conf.get(FREE_SHUFFLES, None)
    before = shuffles()
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    assert {r["count"] for r in store_table(counts, str(tmp_path / "counts")).collect()} == {142, 143}
    for _ in range(50):
        if shuffles() <= before:
            break
        time.sleep(0.2)
    assert shuffles() <= before
    assert spark.conf.get(FREE_SHUFFLES, None) == setting
