"""Keep the encounter feature table current from daily visit extracts.

Visit rows arrive in daily extracts (the UTC day of ``extracted_at``). Each
extract touches some encounters; only those are recomputed and merged into
the feature table by ``encounter_id``, so the work per extract follows the
size of the extract, not of the history.

The table is a change log: every commit holds the recomputed rows of the
encounters it touched, tagged with the last extract day it covers, and the
table is the newest row per encounter. The tag of the newest commit is the
last applied extract, so a stopped run resumes with the next day, and
re-applying a day adds identical rows and changes nothing.

Several consecutive days can be applied in one commit: an encounter touched
in the run of days is recomputed from every row landed up to the run's last
day, which is exactly what applying the days one at a time leaves behind.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.functions.columns import utc_day
from caresight.operators.encounters import latest_by_key
from caresight.plans.common import table
from caresight.plans.encounters import BUILD_ENCOUNTERS_SQL, encounter_features
from caresight.sources import tables
from caresight.sources.sinks import run_dir

DAYS_PER_COMMIT = 366
FEATURE_COLUMNS = [
    "encounter_id",
    "patient_id",
    "facility_id",
    "admit_time",
    "age_years",
    "los_hours",
    "n_diagnoses",
    "net_charges",
    "n_labs",
]


def _tag(day: dt.date) -> str:
    return f"d{day:%Y%m%d}"


def last_applied_day(spark: SparkSession, root: str) -> dt.date | None:
    snap = tables.latest_snapshot(spark, f"{root}/changes")
    if snap is None:
        return None
    return dt.datetime.strptime(snap.tag[1:], "%Y%m%d").date()


def apply_extract_days(
    spark: SparkSession,
    visits: DataFrame,
    patients: DataFrame,
    diagnoses: DataFrame,
    lines: DataFrame,
    labs: DataFrame,
    root: str,
    days_per_commit: int = DAYS_PER_COMMIT,
    until: dt.date | None = None,
) -> list[dt.date]:
    """Apply, in day order, every extract day after the last applied one (up to ``until``).

    Returns the days applied. The list of pending days is one row per
    calendar day, so collecting it is bounded by the calendar.
    """
    landed = visits.withColumn("_day", utc_day("extracted_at"))
    done = last_applied_day(spark, root)
    pending = landed.select("_day").distinct()
    if done is not None:
        pending = pending.where(F.col("_day") > F.lit(done))
    if until is not None:
        pending = pending.where(F.col("_day") <= F.lit(until))
    days = sorted(r["_day"] for r in pending.collect())
    for i in range(0, len(days), days_per_commit):
        chunk = days[i : i + days_per_commit]
        lo, hi = chunk[0], chunk[-1]
        touched = landed.where(F.col("_day").between(F.lit(lo), F.lit(hi))).select("encounter_id").distinct()
        known = landed.where(F.col("_day") <= F.lit(hi)).join(touched, "encounter_id", "left_semi").drop("_day")
        current = latest_by_key(known, "encounter_id", "updated_at")
        own = [child.join(touched, "encounter_id", "left_semi") for child in (diagnoses, lines, labs)]
        rows = encounter_features(current, patients, *own).withColumn("batch_day", F.lit(hi))
        tables.commit_snapshot(spark, f"{root}/changes", rows, _tag(hi))
    return days


def read_features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table: the newest recomputed row of every encounter."""
    changes = tables.read_appended(spark, f"{root}/changes")
    if changes is None:
        raise ValueError(f"no batch has been applied under {root}")
    return latest_by_key(changes, "encounter_id", "batch_day").select(*FEATURE_COLUMNS)


def incremental_encounter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the encounter feature table by applying the visit extract day by day, then read it."""
    root = run_dir(spark, "encounter_features")
    apply_extract_days(
        spark,
        table(spark, data_dir, "visits"),
        table(spark, data_dir, "patients"),
        table(spark, data_dir, "diagnoses"),
        table(spark, data_dir, "charge_lines"),
        table(spark, data_dir, "lab_results"),
        root,
    )
    return read_features(spark, root)


# Applying every day leaves exactly the encounter table built in one pass.
INCREMENTAL_ENCOUNTER_FEATURES_SQL = BUILD_ENCOUNTERS_SQL
