"""Running sums and time lookups against plain calculations over the same rows."""

import random

from pyspark.sql import functions as F

from caresight.functions.columns import MICROS_PER_DAY
from caresight.operators import evaluation
from caresight.operators.timeline import next_events, prior_events


def test_auc_and_deciles_count_every_row_of_a_large_table(spark):
    rows = spark.range(1_000_000, numPartitions=12).select(
        "id", (F.xxhash64("id") / F.lit(2.0**64) + 0.5).alias("risk"), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3)) == 0).cast("int").alias("label")
    )
    pdf = rows.toPandas()
    ranks = pdf["risk"].rank()
    pos = int(pdf["label"].sum())
    expected = (ranks[pdf["label"] == 1].sum() - pos * (pos + 1) / 2) / (pos * (len(pdf) - pos))
    found = evaluation.roc_auc(rows).first()
    assert (found["n"], found["positives"]) == (1_000_000, pos)
    assert abs(found["auc"] - expected) < 1e-9
    deciles = evaluation.lift_by_decile(rows, "id").orderBy("decile").collect()
    assert [r["n"] for r in deciles] == [100_000] * 10


def test_time_lookups_match_a_search_over_all_events(spark):
    rng = random.Random(4)
    day = MICROS_PER_DAY
    stays = []
    for qid in range(400):
        start = rng.randrange(0, 900) * day // 2
        stays.append((rng.randrange(6), qid, start, start + rng.randrange(-1, 12) * day // 2))
    table = spark.createDataFrame(stays, "key long, qid long, et long, qt long")
    events = table.select("key", "et")
    ahead = {
        r["qid"]: (r["n_within"], r["next_t"])
        for r in next_events(table.select("key", "qid", "qt", F.col("et").alias("self_t")), events, 30).collect()
    }
    back = {
        r["qid"]: (r["n_recent"], r["n_before"], r["last_mark"])
        for r in prior_events(
            table.select("key", "qid", F.col("et").alias("qt")), events, table.select("key", F.col("qt").alias("mt")), 100
        ).collect()
    }
    for key, qid, et, qt in stays:
        others = [e for k, q, e, _ in stays if k == key and q != qid]
        later = [e for e in others if e > qt]
        assert ahead[qid] == (sum(e <= qt + 30 * day for e in later), min(later, default=None))
        before = [e for k, _, e, _ in stays if k == key and e < et]
        marks = [m for k, _, _, m in stays if k == key and m < et]
        assert back[qid] == (sum(e >= et - 100 * day for e in before), len(before), max(marks, default=None))


def test_lab_values_with_a_sign_are_no_numbers(spark):
    from caresight.functions.columns import parse_decimal

    texts = spark.createDataFrame([("<0.5",), (">300",), (" 4.2 ",), (None,)], "value_text string")
    assert [r[0] for r in texts.select(parse_decimal("value_text")).collect()] == [None, None, 4.2, None]
