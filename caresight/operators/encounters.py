"""Encounter-level building blocks: current state, readmission cohort, history.

Every analysis starts from the *current* state of each encounter: the admission
system re-sends an encounter each time it changes, and the version with the
latest ``updated_at`` wins. Labels and history features are computed over
current encounters only, with the skew-safe timeline lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caresight.functions.columns import MICROS_PER_DAY, hours_between, is_train_col, norm_text
from caresight.operators.timeline import next_events, prior_events

VISIT_COLUMNS = [
    "encounter_id",
    "patient_id",
    "facility_id",
    "admit_time",
    "discharge_time",
    "admission_type",
    "admission_source",
    "discharge_disposition",
    "ward",
    "primary_dx",
    "weight_text",
    "updated_at",
    "extracted_at",
]


def latest_by_key(df: DataFrame, key: str | list[str], order: str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value.

    Written as ``max(struct(order, ...))`` so the choice is a partial aggregate
    (repeated versions collapse before the shuffle) and deterministic: rows
    that tie on ``order`` are broken by the remaining columns.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(order, *rest)).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [order, *rest]]).select(*df.columns)


def current_visits(visits: DataFrame) -> DataFrame:
    """Current state of every encounter: its version with the latest ``updated_at``."""
    return latest_by_key(visits, "encounter_id", "updated_at")


def readmission_labels(current: DataFrame, days: int = 30) -> DataFrame:
    """Readmission cohort with its label.

    Cohort: current encounters with a patient and a discharge, a disposition
    other than 'expired', and a follow-up window that ends no later than the
    latest admission seen in the data. ``label`` is 1 when another current
    encounter of the patient is admitted after the discharge and at most
    ``days`` days later. ``days_to_next`` is the time to the patient's next
    admission after the discharge at any distance (fractional days).
    """
    horizon = days * MICROS_PER_DAY
    last_admit = current.agg(F.max("admit_time")).scalar()
    known = current.where(F.col("patient_id").isNotNull())
    cohort = known.where(
        F.col("discharge_time").isNotNull()
        & (F.coalesce(norm_text("discharge_disposition"), F.lit("")) != "expired")
        & (F.unix_micros("discharge_time") + F.lit(horizon) <= F.unix_micros(last_admit))
    )
    queries = cohort.select(
        F.col("patient_id").alias("key"),
        F.col("encounter_id").alias("qid"),
        F.unix_micros("discharge_time").alias("qt"),
        F.unix_micros("admit_time").alias("self_t"),
    )
    events = known.select(F.col("patient_id").alias("key"), F.unix_micros("admit_time").alias("et"))
    nxt = next_events(queries, events, horizon_days=days)
    return cohort.join(nxt.withColumnRenamed("qid", "encounter_id"), "encounter_id").select(
        *cohort.columns,
        (F.col("n_within") > 0).cast("int").alias("label"),
        ((F.col("next_t") - F.unix_micros("discharge_time")) / F.lit(MICROS_PER_DAY)).alias("days_to_next"),
    )


def history(current: DataFrame, lookback_days: int = 365) -> DataFrame:
    """History of each current encounter with a patient, from strictly earlier visits.

    Adds ``prior_visits_365`` (other encounters admitted in the ``lookback_days``
    before admission), ``prior_visits_all`` (encounters admitted strictly
    earlier) and ``days_since_last`` (days since the latest discharge before
    this admission). Later encounters never change an earlier row.
    """
    known = current.where(F.col("patient_id").isNotNull())
    queries = known.select(
        F.col("patient_id").alias("key"),
        F.col("encounter_id").alias("qid"),
        F.unix_micros("admit_time").alias("qt"),
    )
    events = known.select(F.col("patient_id").alias("key"), F.unix_micros("admit_time").alias("et"))
    marks = known.where(F.col("discharge_time").isNotNull()).select(
        F.col("patient_id").alias("key"), F.unix_micros("discharge_time").alias("mt")
    )
    prior = prior_events(queries, events, marks, horizon_days=lookback_days)
    return known.join(prior.withColumnRenamed("qid", "encounter_id"), "encounter_id").select(
        *known.columns,
        F.col("n_recent").alias(f"prior_visits_{lookback_days}"),
        F.col("n_before").alias("prior_visits_all"),
        ((F.unix_micros("admit_time") - F.col("last_mark")) / F.lit(MICROS_PER_DAY)).alias("days_since_last"),
    )


def standin_risk(prior_visits: str = "prior_visits_365"):
    """The simple baseline score used to exercise evaluation: p / (p + 1)."""
    p = F.coalesce(F.col(prior_visits), F.lit(0)).cast("double")
    return p / (p + F.lit(1.0))


def labelled_with_history(current: DataFrame, days: int = 30, lookback_days: int = 365) -> DataFrame:
    """Readmission cohort with label, split and the prior-visit count used by simple scores."""
    labels = readmission_labels(current, days)
    hist = history(current, lookback_days).select(
        "encounter_id", f"prior_visits_{lookback_days}", "prior_visits_all", "days_since_last"
    )
    return labels.join(hist, "encounter_id", "left").withColumn("is_train", is_train_col("patient_id"))


def los_hours_col():
    """Length of stay in hours; null while the patient is still in hospital."""
    return hours_between("admit_time", "discharge_time")
