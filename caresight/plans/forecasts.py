"""Looking ahead: daily admissions per facility, and each patient's hospital days in the coming year.

A forecast may only use what had landed when it was made. Both jobs therefore
rebuild the state of all encounters as it stood at that moment, from the rows
extracted before it, and compare the forecast with what later came.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresight.functions.columns import MICROS_PER_DAY, norm_dx, normalize_sex, utc_day, whole_years
from caresight.operators.encounters import current_visits, latest_by_key
from caresight.plans.common import current, table
from caresight.sources.models import model_name, save_model
from caresight.sources.sinks import run_dir, store_table

# ---------------------------------------------------------------------------
# Daily admissions

#: Days after which an admission counts for 1/e of a new one: long enough to average out chance, short enough to follow a change of level.
MEMORY_DAYS = 45
#: A facility's weekdays are told apart by its own admissions and this many evenly spread ones.
EVEN_ADMISSIONS = 200
#: Reports later than this are too rare to correct for.
LATEST_REPORT_DAYS = 60


def month_starts(year: int) -> list[dt.date]:
    return [dt.date(year, month, 1) for month in range(1, 13)]


def _start_of(day: dt.date) -> Column:
    """Midnight UTC of a day in epoch microseconds."""
    return F.lit((day - dt.date(1970, 1, 1)).days * MICROS_PER_DAY)


def known_admissions(visits: DataFrame, cuts: list[dt.date]) -> DataFrame:
    """``cut, facility_id, day, n``: admissions per facility and day as known at the start (UTC) of each cut day.

    An encounter counts by its version with the latest ``updated_at`` among the rows extracted before the cut.
    Every row is looked at once: it enters at the first cut that knows it, and when a newer version moves an
    encounter to another facility or day, the former one loses it from that cut on.
    """
    landed = F.unix_micros("extracted_at")
    first_cut = F.coalesce(*[F.when(landed < _start_of(cut), F.lit(i)) for i, cut in enumerate(cuts)])
    version = F.struct("updated_at", "facility_id", utc_day("admit_time").alias("day"))
    versions = (
        visits.select("encounter_id", first_cut.alias("known"), version.alias("version"))
        .where("known is not null")
        .groupBy("encounter_id", "known")
        .agg(F.max("version").alias("version"))
    )
    so_far = Window.partitionBy("encounter_id").orderBy("known")
    newest = versions.withColumn("now", F.max("version").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    moves = newest.withColumn("before", F.lag("now").over(so_far)).where("before is null or now != before")
    change = F.explode(F.array(F.struct(F.col("now").alias("at"), F.lit(1).alias("n")), F.struct(F.col("before").alias("at"), F.lit(-1).alias("n"))))
    changes = moves.select("known", change.alias("c")).where("c.at is not null")
    changes = changes.groupBy("known", "c.at.facility_id", "c.at.day").agg(F.sum("c.n").alias("n"))
    at_cuts = changes.withColumn("place", F.explode(F.sequence("known", F.lit(len(cuts) - 1))))
    dates = F.array(*[F.lit(c) for c in cuts])
    return at_cuts.groupBy("place", "facility_id", "day").agg(F.sum("n").alias("n")).where("n > 0").select(
        F.get(dates, F.col("place")).alias("cut"), "facility_id", "day", "n"
    )


def reported_shares(visits: DataFrame, cut: dt.date) -> DataFrame:
    """``age, share``: which share of admissions had landed 1, 2, ... days later, among those known at the cut."""
    landed = visits.where(F.unix_micros("extracted_at") < _start_of(cut)).groupBy("encounter_id").agg(
        F.min("admit_time").alias("admit_time"), F.min("extracted_at").alias("extracted_at")
    )
    late = F.greatest(F.lit(1), F.datediff(utc_day("extracted_at"), utc_day("admit_time")) + 1)
    old_enough = landed.where(F.datediff(F.lit(cut), utc_day("admit_time")) > LATEST_REPORT_DAYS)
    counts = old_enough.groupBy(F.least(late, F.lit(LATEST_REPORT_DAYS + 1)).alias("age")).agg(F.count(F.lit(1)).alias("n"))
    # One row per day of delay, so the windows need no partitions.
    ages = visits.sparkSession.range(1, LATEST_REPORT_DAYS + 2).select(F.col("id").cast("int").alias("age"))
    so_far = F.sum("n").over(Window.orderBy("age"))
    return ages.join(counts, "age", "left").select("age", F.coalesce(so_far / F.sum("n").over(Window.partitionBy()), F.lit(1.0)).alias("share"))


def forecast_admissions(visits: DataFrame, facilities: DataFrame, cuts: list[dt.date], folder: str) -> DataFrame:
    """``cut, facility_id, weekday, forecast``: expected admissions per day, from what was known at each cut.

    The level is the mean of all days before the cut, recent ones counting most. Days whose reports are not all in
    count for the share that usually is. Weekdays differ by the facility's own pattern, drawn towards an even week.
    A facility without a known admission is expected to have none.
    """
    known = store_table(known_admissions(visits, cuts), f"{folder}/known")
    shares = store_table(reported_shares(visits, cuts[0]), f"{folder}/reported")
    age = F.datediff("cut", "day")
    weight = F.exp(-age / F.lit(float(MEMORY_DAYS)))
    past = known.where("day < cut")
    first = past.groupBy("cut").agg(F.min("day").alias("first"))
    calendar = first.select("cut", F.explode(F.sequence("first", F.date_sub("cut", 1))).alias("day")).withColumn("age", age)
    exposure = (
        calendar.join(F.broadcast(shares), "age", "left")
        .groupBy("cut")
        .agg(F.sum(weight * F.coalesce("share", F.lit(1.0))).alias("exposure"))
    )
    levels = past.groupBy("cut", "facility_id").agg(F.sum(weight * F.col("n")).alias("weighted"), F.sum("n").alias("total"))
    by_weekday = past.groupBy("cut", "facility_id", F.weekday("day").alias("weekday")).agg(F.sum("n").alias("on_day"))
    grid = levels.join(exposure, "cut").withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
    factor = (F.coalesce("on_day", F.lit(0)) + EVEN_ADMISSIONS / 7) / ((F.col("total") + EVEN_ADMISSIONS) / 7)
    expected = grid.join(by_weekday, ["cut", "facility_id", "weekday"], "left").select(
        "cut", "facility_id", "weekday", (F.col("weighted") / F.col("exposure") * factor).alias("forecast")
    )
    return facilities.select("facility_id").join(expected, "facility_id")


def admissions_forecast(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Daily admissions per facility forecast at the start of each month, beside those that came."""
    visits, facilities = table(spark, data_dir, "visits"), table(spark, data_dir, "facilities")
    expected = forecast_admissions(visits, facilities, month_starts(year), run_dir(spark, "admissions_forecast"))
    actual = current_visits(visits).groupBy("facility_id", utc_day("admit_time").alias("day")).agg(F.count(F.lit(1)).alias("actual"))
    days = F.sequence(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))
    grid = facilities.select("facility_id", F.explode(days).alias("day"))
    return (
        grid.withColumn("cut", F.trunc("day", "month"))
        .withColumn("weekday", F.weekday("day"))
        .join(expected, ["facility_id", "cut", "weekday"], "left")
        .join(actual, ["facility_id", "day"], "left")
        .select("facility_id", "day", F.coalesce("forecast", F.lit(0.0)).alias("forecast"), F.coalesce("actual", F.lit(0)).cast("long").alias("actual"))
    )


# ---------------------------------------------------------------------------
# Hospital days in the coming year

STAY_NUMERIC = [
    "age_years", "female", "visits_365", "visits_all", "days_365", "days_all", "days_since_last", "days_since_first",
    "emergencies", "n_codes", "n_categories", "in_hospital",
]


def _days_within(start: dt.date, end: dt.date) -> Column:
    """Days of a stay that lie between two midnights (UTC); 0 if none do or the stay has no end."""
    first = F.greatest(F.unix_micros("admit_time"), _start_of(start))
    last = F.least(F.unix_micros("discharge_time"), _start_of(end))
    inside = F.greatest(last - first, F.lit(0)) / F.lit(MICROS_PER_DAY)
    return F.when(F.col("discharge_time").isNotNull(), inside).otherwise(0.0)


def hospital_days(visits: DataFrame, year: int) -> DataFrame:
    """``patient_id, actual_days``: days in hospital during a year (UTC), overlapping stays added up."""
    stays = visits.where(F.col("patient_id").isNotNull())
    return stays.groupBy("patient_id").agg(F.sum(_days_within(dt.date(year, 1, 1), dt.date(year + 1, 1, 1))).alias("actual_days"))


def patient_outlook(visits: DataFrame, patients: DataFrame, diagnoses: DataFrame, catalog: DataFrame, day: dt.date) -> DataFrame:
    """One row per patient known on a day, with features of the history that had landed by its first moment (UTC).

    A death counts only if it lies before the day.
    """
    landed = visits.where(F.unix_micros("extracted_at") < _start_of(day))
    stays = latest_by_key(landed, "encounter_id", "updated_at").where(F.col("patient_id").isNotNull())
    year_before = dt.date(day.year - 1, day.month, day.day)
    recent = F.unix_micros("admit_time") >= _start_of(year_before)
    history = stays.groupBy("patient_id").agg(
        F.count_if(recent).cast("double").alias("visits_365"),
        F.count(F.lit(1)).cast("double").alias("visits_all"),
        F.sum(_days_within(year_before, day)).alias("days_365"),
        F.sum(_days_within(dt.date(1970, 1, 1), day)).alias("days_all"),
        F.min((_start_of(day) - F.unix_micros("admit_time")) / MICROS_PER_DAY).alias("days_since_last"),
        F.max((_start_of(day) - F.unix_micros("admit_time")) / MICROS_PER_DAY).alias("days_since_first"),
        F.count_if(F.lower(F.trim("admission_type")) == "emergency").cast("double").alias("emergencies"),
        F.count_if(F.col("discharge_time").isNull() | (F.unix_micros("discharge_time") >= _start_of(day))).cast("double").alias("in_hospital"),
    )
    codes = (
        diagnoses.where(F.col("code").isNotNull() & (F.unix_micros("recorded_at") < _start_of(day)))
        .select("encounter_id", norm_dx("code").alias("code"))
        .join(stays.select("encounter_id", "patient_id"), "encounter_id")
        .join(catalog.select("code", "category"), "code", "left")
        .groupBy("patient_id")
        .agg(F.count_distinct("code").cast("double").alias("n_codes"), F.count_distinct("category").cast("double").alias("n_categories"))
    )
    people = patients.select(
        "patient_id",
        whole_years("birth_date", F.lit(day)).cast("double").alias("age_years"),
        (normalize_sex("sex", "unknown") == "F").cast("double").alias("female"),
        F.coalesce(F.col("deceased_date") < F.lit(day), F.lit(False)).alias("deceased"),
    )
    known = landed.where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    joined = known.join(history, "patient_id", "left").join(codes, "patient_id", "left").join(people, "patient_id", "left")
    filled = [F.coalesce(F.col(c), F.lit(-1.0 if c == "age_years" else 0.0)).alias(c) for c in STAY_NUMERIC]
    return joined.select("patient_id", *filled, F.coalesce("deceased", F.lit(False)).alias("deceased"))


def fit_stay_models(rows: DataFrame) -> PipelineModel | None:
    """Two models on one feature vector: whether a patient comes at all, and for how long (log days) if so.

    ``rows`` has the features and ``actual_days``. None if no patient came or all did.
    """
    came = rows.withColumn("came", (F.col("actual_days") > 0).cast("double")).withColumn("log_days", F.log1p("actual_days"))
    came = came.repartition("patient_id").sortWithinPartitions("patient_id").persist()
    try:
        if came.select("came").distinct().count() < 2:
            return None
        features = VectorAssembler(inputCols=STAY_NUMERIC, outputCol="features")
        whether = GBTClassifier(labelCol="came", maxIter=20, maxDepth=3, seed=42)
        how_long = GBTRegressor(labelCol="log_days", maxIter=15, maxDepth=2, stepSize=0.1, seed=42, predictionCol="log_if")
        first = Pipeline(stages=[features, whether]).fit(came)
        second = how_long.fit(features.transform(came.where("came = 1")))
        return PipelineModel(stages=[*first.stages, second])
    finally:
        came.unpersist()


def hospital_days_next_year(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Days each known patient will spend in hospital in a year, forecast on its first day, beside the actual days.

    Most patients will not come at all, so one model says whether a patient comes and another for how long. Both
    learn from the year before, as it was forecast and known by then. The forecast is the typical number of days:
    the mean on a logarithmic scale, which few very long stays do not distort. Patients who had died by then get 0.
    """
    visits = table(spark, data_dir, "visits")
    others = [table(spark, data_dir, name) for name in ("patients", "diagnoses", "code_catalog")]
    folder = run_dir(spark, "hospital_days")
    start = dt.date(year, 1, 1)
    by_then = latest_by_key(visits.where(F.unix_micros("extracted_at") < _start_of(start)), "encounter_id", "updated_at")
    learnt = patient_outlook(visits, *others, dt.date(year - 1, 1, 1)).where("not deceased").join(hospital_days(by_then, year - 1), "patient_id", "left")
    model = fit_stay_models(store_table(learnt.fillna(0.0, ["actual_days"]), f"{folder}/learnt"))
    outlook = store_table(patient_outlook(visits, *others, start), f"{folder}/outlook")
    if model is None:
        scored = outlook.withColumn("typical", F.lit(0.0))
    else:
        save_model(spark, model_name("hospital_days", data_dir), model)
        typical = F.expm1(vector_to_array("probability")[1] * F.greatest("log_if", F.lit(0.0)))
        scored = model.transform(outlook).withColumn("typical", typical)
    actual = hospital_days(current(spark, data_dir), year)
    return scored.join(actual, "patient_id", "left").select(
        "patient_id",
        F.when(F.col("deceased"), 0.0).otherwise(F.col("typical")).alias("expected_days"),
        F.coalesce("actual_days", F.lit(0.0)).alias("actual_days"),
    )
