"""Matched comparisons and the research extract."""

import hashlib
import hmac
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from caresight.operators.encounters import labelled_with_history
from caresight.operators.matching import allot
from caresight.operators.timeline import number_rows
from caresight.plans import studies
from caresight.plans.common import current, table
from caresight.plans.models import nb_slots
from caresight.functions.columns import hours_between, norm_text, utc_day, whole_years
from tests.conftest import data_root
from tests.oracle import _close, _key, duckdb_rows


def test_numbers_run_on_over_buckets(spark):
    rows = spark.range(1000).select((F.col("id") % 3).alias("key"), F.pmod(F.xxhash64("id"), F.lit(500)).alias("t"), "id")
    got = number_rows(rows, ["key"], F.floor(F.col("t") / 40), [F.col("t"), F.col("id")], "n").toPandas()
    expected = got.sort_values(["t", "id"]).groupby("key").cumcount() + 1
    assert (got["n"] == expected.sort_index()).all()


@pytest.mark.parametrize("seed", range(5))
def test_no_case_is_left_that_a_free_control_fits(seed):
    rng = np.random.default_rng(seed)
    cells = pd.DataFrame({"is_case": rng.random(120) < 0.5, "age": rng.integers(0, 60, 120).astype(float), "step": [tuple(s) for s in rng.integers(0, 3, (120, 2))]})
    cells.loc[rng.random(120) < 0.1, "age"] = None
    cells = cells.assign(age=cells["age"].fillna(-1)).groupby(["is_case", "age", "step"]).size().reset_index(name="n")
    cells["n"] *= rng.integers(1, 5, len(cells))
    cells["age"] = cells["age"].where(cells["age"] >= 0)
    plan = allot(cells, 5)
    left = {(c.is_case, None if pd.isna(c.age) else int(c.age), c.step): c.n for c in cells.itertuples()}
    for p in plan.itertuples():
        ages = [None if pd.isna(a) else int(a) for a in (p.case_age, p.control_age)]
        assert ages == [None, None] or abs(ages[0] - ages[1]) <= 5
        left[True, ages[0], tuple(p.case_step)] -= p.n
        left[False, ages[1], tuple(p.control_step)] -= p.n
    assert len(plan) and min(left.values()) >= 0
    open_ages = {side: {age for (s, age, _), n in left.items() if s == side and n} for side in (True, False)}
    assert not any(a == b or (a is not None and b is not None and abs(a - b) <= 5) for a in open_ages[True] for b in open_ages[False])


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_pairs_fit_and_are_balanced(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    pairs = studies.matched_discharge_outcomes(spark, data_dir).toPandas()
    assert len(pairs) and pairs["encounter_id"].is_unique and pairs["control_id"].is_unique
    rows = nb_slots(labelled_with_history(current(spark, data_dir)), table(spark, data_dir, "code_catalog")).join(table(spark, data_dir, "patients"), "patient_id", "left")
    info = rows.select(
        "encounter_id", "label", F.concat_ws("|", "slots").alias("slots"), norm_text("discharge_disposition").alias("disposition"),
        whole_years("birth_date", utc_day("admit_time")).alias("age"), hours_between("admit_time", "discharge_time").alias("los"), "prior_visits_365",
    ).toPandas().set_index("encounter_id")
    case, control = info.loc[pairs["encounter_id"]].reset_index(), info.loc[pairs["control_id"]].reset_index()
    assert (case["disposition"] == "skilled nursing").all() and (control["disposition"] == "home").all()
    assert (case["slots"] == control["slots"]).all() and (case["age"].isna() == control["age"].isna()).all()
    assert ((case["age"] - control["age"]).abs().dropna() <= 5).all()
    assert (case["label"] == pairs["label"]).all() and (control["label"] == pairs["control_label"]).all()
    free = info.drop([*pairs["encounter_id"], *pairs["control_id"]])
    left, spare = (free[free["disposition"] == d].fillna({"age": -99}) for d in ("skilled nursing", "home"))
    met = left.merge(spare, on="slots")
    assert not ((met["age_x"] - met["age_y"]).abs() <= 5).any()
    if folder == "sf0.1":
        for trait in ("los", "prior_visits_365"):
            assert abs(case[trait].mean() - control[trait].mean()) <= 0.1 * case[trait].std()


def test_extract_equals_its_sql_under_keyed_names(spark, odd_dir, sf_dir):
    secret = "made up for this test"
    for data_dir in (odd_dir, sf_dir):
        _, rows = duckdb_rows(studies.EXTRACTED_STAYS_SQL, data_dir)
        expected = [(hmac.new(secret.encode(), str(r[0]).encode(), hashlib.sha256).hexdigest(), *r[1:]) for r in rows]
        got = [tuple(r) for r in studies.research_extract(spark, data_dir, secret).collect()]
        assert len(got) == len(expected) > 0
        assert all(_close(a, b, 0) for a, b in zip(sorted(got, key=_key), sorted(expected, key=_key)))


def test_extract_hides_small_groups_and_changes_its_keys(spark, odd_dir):
    first, second = (studies.research_extract(spark, odd_dir) for _ in range(2))
    groups = first.groupBy("sex", "age_band", "postal_area").agg(F.count_distinct("person_key").alias("n"))
    assert groups.agg(F.min("n")).first()[0] >= 10
    assert first.join(second, "person_key").count() == 0
    with pytest.raises(ValueError):
        studies.research_extract(spark, odd_dir, "short")
