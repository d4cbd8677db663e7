"""Forecasts: what was known at each moment, quality against simple guesses, and no look ahead."""

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from caresight.functions.columns import utc_day
from caresight.operators.encounters import current_visits
from caresight.plans import forecasts
from caresight.plans.common import current, table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def large_dir():
    return os.path.join(data_root(), "sf0.1")


def with_visits(spark, data_dir, visits):
    """A copy of a data folder's tables with other visits."""
    folder = tempfile.mkdtemp(prefix="caresight-case-", dir="/tmp")
    for name in ("facilities", "patients", "diagnoses", "code_catalog"):
        table(spark, data_dir, name).write.parquet(f"{folder}/{name}.parquet")
    visits.write.parquet(f"{folder}/visits.parquet")
    return folder


def changed_from(visits, moment):
    """The visits with everything that lands from a moment on altered: other days, other facilities, repeats."""
    later = F.col("extracted_at") >= F.lit(moment).cast("timestamp")
    moved = visits.where(later).withColumn("admit_time", F.col("admit_time") - F.expr("interval 9 days")).withColumn("facility_id", F.lit(1).cast("long"))
    kept = visits.where(~later)
    return kept.unionByName(kept.limit(50)).unionByName(moved)


def test_known_admissions_are_the_state_at_each_cut(spark, odd_dir):
    visits = table(spark, odd_dir, "visits")
    # Made-up corrections: some encounters move to another facility or day in a later version.
    moved = visits.where("encounter_id % 5 = 0").withColumn("extracted_at", F.col("extracted_at") + F.expr("interval 40 days"))
    moved = moved.withColumn("updated_at", F.col("updated_at") + F.expr("interval 40 days")).withColumn("admit_time", F.col("admit_time") - F.expr("interval 3 days"))
    visits = visits.unionByName(moved.withColumn("facility_id", F.when(F.col("encounter_id") % 10 == 0, 7).otherwise(F.col("facility_id"))))
    cuts = forecasts.month_starts(2022)
    found = forecasts.known_admissions(visits, cuts)
    for cut in (cuts[0], cuts[5], cuts[11]):
        then = current_visits(visits.where(F.col("extracted_at") < F.lit(cut).cast("timestamp")))
        expected = then.groupBy("facility_id", utc_day("admit_time").alias("day")).count().collect()
        got = found.where(F.col("cut") == F.lit(cut)).select("facility_id", "day", "n").collect()
        assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_admissions_forecast_beats_the_level_five_weeks_ago(spark, large_dir):
    rows = forecasts.admissions_forecast(spark, large_dir).collect()
    came = {(r["facility_id"], r["day"]): r["count"] for r in current(spark, large_dir).groupBy("facility_id", utc_day("admit_time").alias("day")).count().collect()}
    assert len(rows) == 365 * table(spark, large_dir, "facilities").count()
    assert all(r["actual"] == came.get((r["facility_id"], r["day"]), 0) and r["forecast"] >= 0 and math.isfinite(r["forecast"]) for r in rows)
    error = sum((r["forecast"] - r["actual"]) ** 2 for r in rows)
    simple = sum((came.get((r["facility_id"], r["day"] - dt.timedelta(days=35)), 0) - r["actual"]) ** 2 for r in rows)
    assert error <= 0.65 * simple


def test_later_rows_never_change_a_forecast(spark, sf_dir):
    changed = with_visits(spark, sf_dir, changed_from(table(spark, sf_dir, "visits"), "2023-07-01"))

    def until_july(data_dir):
        return {(r["facility_id"], r["day"]): r["forecast"] for r in forecasts.admissions_forecast(spark, data_dir).where("day < '2023-08-01'").collect()}

    before, after = until_july(sf_dir), until_july(changed)
    assert before.keys() == after.keys() and all(math.isclose(before[k], after[k], rel_tol=1e-9) for k in before)


def test_hospital_days_forecast(spark, large_dir):
    rows = forecasts.hospital_days_next_year(spark, large_dir).collect()
    known = table(spark, large_dir, "visits").where("extracted_at < '2023-01-01' and patient_id is not null")
    assert len(rows) == known.select("patient_id").distinct().count()
    actual = [math.log1p(r["actual_days"]) for r in rows]
    mean = sum(actual) / len(actual)
    error = sum((math.log1p(r["expected_days"]) - a) ** 2 for r, a in zip(rows, actual))
    assert error <= 0.95 * sum((a - mean) ** 2 for a in actual)


def test_hospital_days_forecast_does_not_look_ahead(spark, odd_dir):
    changed = with_visits(spark, odd_dir, changed_from(table(spark, odd_dir, "visits"), "2023-01-01"))
    before, after = ({r["patient_id"]: r["expected_days"] for r in forecasts.hospital_days_next_year(spark, d).collect()} for d in (odd_dir, changed))
    assert before.keys() == after.keys() and all(math.isclose(before[k], after[k], rel_tol=1e-9, abs_tol=1e-12) for k in before)


def test_days_of_a_year_are_cut_at_its_ends(spark):
    rows = [(1, "2022-12-30 00:00:00", "2023-01-03 12:00:00"), (1, "2023-12-31 00:00:00", "2024-02-01 00:00:00"), (2, "2023-05-01 00:00:00", None)]
    stays = spark.createDataFrame(rows, "patient_id long, a string, d string").selectExpr("patient_id", "timestamp(a) as admit_time", "timestamp(d) as discharge_time")
    assert dict(map(tuple, forecasts.hospital_days(stays, 2023).collect())) == {1: 3.5, 2: 0.0}
