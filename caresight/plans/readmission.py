"""Readmission cohort jobs: labels, history, splits and cohort reports.

Each job takes a Spark session and the folder holding the raw tables, and
returns a DataFrame. The ``*_SQL`` constants state the same results in DuckDB
SQL over the raw tables; the test-suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresight.functions.columns import (
    fold_col,
    is_train_col,
    md5_hash32,
    norm_text,
    normalize_sex,
    utc_day,
    utc_month,
    whole_years,
)
from caresight.operators import evaluation as ev
from caresight.operators.encounters import (
    history,
    labelled_with_history,
    readmission_labels,
    standin_risk,
)
from caresight.plans.common import (
    COHORT_CTE,
    CURRENT_CTE,
    DAY_US,
    PRIOR_365,
    TRAIN_HASH,
    current,
    sql_day,
    sql_month,
    table,
)
from caresight.sources.sinks import run_dir, write_predictions as write_partitioned


def label_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each eligible discharge, labelled 1 when the patient is admitted again within 30 days."""
    return readmission_labels(current(spark, data_dir)).select(
        "encounter_id", "patient_id", "label", "days_to_next"
    )


LABEL_READMISSION_SQL = f"WITH {COHORT_CTE} SELECT encounter_id, patient_id, label, days_to_next FROM lab"


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior visits in the last year, all prior visits and days since the last discharge."""
    return history(current(spark, data_dir)).select(
        "encounter_id", "prior_visits_365", "days_since_last", "prior_visits_all"
    )


HISTORY_FEATURES_SQL = f"""
WITH {CURRENT_CTE}, k AS (SELECT * FROM cur WHERE patient_id IS NOT NULL)
SELECT e.encounter_id,
  (SELECT count(*) FROM k o WHERE o.patient_id = e.patient_id AND o.encounter_id <> e.encounter_id
     AND epoch_us(o.admit_time) >= epoch_us(e.admit_time) - 365 * {DAY_US} AND o.admit_time < e.admit_time) AS prior_visits_365,
  (epoch_us(e.admit_time) - (SELECT max(epoch_us(o.discharge_time)) FROM k o
     WHERE o.patient_id = e.patient_id AND o.discharge_time < e.admit_time)) / {DAY_US}.0 AS days_since_last,
  (SELECT count(*) FROM k o WHERE o.patient_id = e.patient_id AND o.admit_time < e.admit_time) AS prior_visits_all
FROM k e
"""


def split_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable train/held-out split and fold per patient, independent of partitioning."""
    patients = table(spark, data_dir, "visits").where(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    return patients.select(
        "patient_id", is_train_col("patient_id").alias("is_train"), fold_col("patient_id").alias("fold")
    )


SPLIT_BY_KEY_SQL = f"""
SELECT patient_id, h % 100 < 80 AS is_train, CAST((h // 100) % 3 AS INTEGER) AS fold
FROM (SELECT DISTINCT patient_id, {TRAIN_HASH.format(key="patient_id")} AS h FROM visits WHERE patient_id IS NOT NULL)
"""


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights ``n / (classes * n_c)`` that balance the training cohort's labels."""
    train = readmission_labels(current(spark, data_dir)).where(is_train_col("patient_id"))
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("n_label"))
    w = Window.partitionBy()
    return counts.select(
        "label",
        "n_label",
        (F.sum("n_label").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_label"))).alias("weight"),
    )


CLASS_WEIGHTS_SQL = f"""
WITH {COHORT_CTE}, c AS (SELECT label, count(*) AS n_label FROM lab WHERE is_train GROUP BY label)
SELECT label, n_label, (SELECT sum(n_label) FROM c) / ((SELECT count(*) FROM c) * n_label) AS weight FROM c
"""


def outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate by region and admission type, with region subtotals and a total."""
    labels = readmission_labels(current(spark, data_dir))
    facilities = table(spark, data_dir, "facilities").select("facility_id", "region")
    rows = labels.join(facilities, "facility_id", "left").select(
        "region", norm_text("admission_type").alias("admission_type"), "label"
    )
    return (
        rows.rollup("region", "admission_type")
        .agg(
            F.grouping_id().alias("gid"),
            F.count(F.lit(1)).alias("n"),
            F.sum("label").cast("long").alias("positives"),
        )
        .select(
            "region",
            "admission_type",
            F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int").alias("level"),
            "n",
            "positives",
            (F.col("positives") / F.col("n")).alias("rate"),
        )
    )


OUTCOME_RATES_SQL = f"""
WITH {COHORT_CTE}, r AS (
  SELECT f.region, lower(trim(l.admission_type)) AS admission_type, l.label
  FROM lab l LEFT JOIN facilities f ON f.facility_id = l.facility_id)
SELECT region, admission_type, CAST(CASE grouping(region, admission_type) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
  count(*) AS n, CAST(sum(label) AS BIGINT) AS positives, sum(label) / count(*) AS rate
FROM r GROUP BY ROLLUP (region, admission_type)
"""


def readmission_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly readmission rate per facility with the trailing three-month rate."""
    labels = readmission_labels(current(spark, data_dir))
    monthly = labels.groupBy("facility_id", utc_month("discharge_time").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").cast("long").alias("positives")
    )
    idx = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("facility_id").orderBy(idx).rangeBetween(-2, 0)
    return monthly.select(
        "facility_id",
        "month",
        "n",
        "positives",
        (F.col("positives") / F.col("n")).alias("rate"),
        (F.sum("positives").over(w) / F.sum("n").over(w)).alias("rate_3m"),
    )


READMISSION_RATE_MONTHLY_SQL = f"""
WITH {COHORT_CTE}, m AS (
  SELECT facility_id, {sql_month("discharge_time")} AS month, count(*) AS n, CAST(sum(label) AS BIGINT) AS positives
  FROM lab GROUP BY ALL)
SELECT a.facility_id, a.month, a.n, a.positives, a.positives / a.n AS rate,
  (SELECT sum(b.positives) / sum(b.n) FROM m b WHERE b.facility_id = a.facility_id
     AND b.month BETWEEN a.month - INTERVAL 2 MONTH AND a.month) AS rate_3m
FROM m a
"""


def time_to_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks 1-12 from discharge to next admission, with the cumulative share readmitted."""
    labels = readmission_labels(current(spark, data_dir))
    total = labels.agg(F.count(F.lit(1))).scalar()
    weeks = spark.range(1, 13).select(F.col("id").cast("int").alias("week"))
    gaps = labels.where(F.col("days_to_next") <= 84).select(F.ceil(F.col("days_to_next") / 7).cast("int").alias("week"))
    counts = gaps.groupBy("week").agg(F.count(F.lit(1)).alias("n_readmitted"))
    w = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        weeks.join(counts, "week", "left")
        .select("week", F.coalesce("n_readmitted", F.lit(0)).alias("n_readmitted"))
        .select("week", "n_readmitted", (F.sum("n_readmitted").over(w) / total).alias("cumulative_share"))
    )


TIME_TO_READMISSION_SQL = f"""
WITH {COHORT_CTE}, g AS (SELECT CAST(ceil(days_to_next / 7) AS INTEGER) AS week FROM lab WHERE days_to_next <= 84),
w AS (SELECT CAST(range AS INTEGER) AS week FROM range(1, 13)),
c AS (SELECT w.week, (SELECT count(*) FROM g WHERE g.week = w.week) AS n_readmitted FROM w)
SELECT week, n_readmitted, sum(n_readmitted) OVER (ORDER BY week) / (SELECT count(*) FROM lab) AS cumulative_share FROM c
"""


def _held_out_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = labelled_with_history(current(spark, data_dir))
    return scored.where(~F.col("is_train")).withColumn("risk", standin_risk())


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stand-in risk against observed readmission rate in ten bins, held-out patients."""
    return ev.calibration_bins(_held_out_scored(spark, data_dir))


HELD_OUT_CTE = f"{COHORT_CTE}, ho AS (SELECT *, p365 / (p365 + 1.0) AS risk FROM lab WHERE NOT is_train)"

CALIBRATION_TABLE_SQL = f"""
WITH {HELD_OUT_CTE}
SELECT CAST(least(floor(risk * 10), 9) AS INTEGER) AS bin, count(*) AS n, avg(risk) AS mean_risk, avg(label) AS observed_rate
FROM ho GROUP BY 1
"""


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative gains and lift per decile of the stand-in risk, held-out patients."""
    return ev.lift_by_decile(_held_out_scored(spark, data_dir), key="encounter_id")


LIFT_BY_DECILE_SQL = f"""
WITH {HELD_OUT_CTE},
pos AS (SELECT label, row_number() OVER (ORDER BY risk DESC, encounter_id) AS i, count(*) OVER () AS nn FROM ho),
d AS (SELECT CAST(ceil(10.0 * i / nn) AS INTEGER) AS decile, count(*) AS n, CAST(sum(label) AS BIGINT) AS positives FROM pos GROUP BY 1),
t AS (SELECT sum(label) AS p, count(*) AS nn FROM ho)
SELECT decile, n, positives,
  CASE WHEN t.p > 0 THEN sum(positives) OVER (ORDER BY decile) / t.p END AS cumulative_recall,
  CASE WHEN t.p > 0 THEN (positives / n) / (t.p / t.nn) END AS lift
FROM d, t
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and flag counts at every distinct stand-in risk, held-out patients."""
    return ev.threshold_sweep(_held_out_scored(spark, data_dir))


THRESHOLD_SWEEP_SQL = f"""
WITH {HELD_OUT_CTE}, r AS (SELECT DISTINCT risk FROM ho)
SELECT r.risk AS threshold, count(*) AS flagged, CAST(sum(h.label) AS BIGINT) AS tp,
  sum(h.label) / count(*) AS precision,
  sum(h.label) / nullif((SELECT sum(label) FROM ho), 0) AS recall
FROM r JOIN ho h ON h.risk >= r.risk GROUP BY r.risk
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of the stand-in risk on held-out patients."""
    return ev.roc_auc(_held_out_scored(spark, data_dir))


ROC_AUC_SQL = f"""
WITH {HELD_OUT_CTE},
p AS (SELECT risk FROM ho WHERE label = 1), q AS (SELECT risk FROM ho WHERE label = 0)
SELECT (SELECT count(*) FROM ho) AS n, (SELECT count(*) FROM p) AS positives,
  (SELECT sum(CASE WHEN p.risk > q.risk THEN 1.0 WHEN p.risk = q.risk THEN 0.5 ELSE 0 END) FROM p, q)
   / nullif((SELECT count(*) FROM p) * (SELECT count(*) FROM q), 0) AS auc
"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 and accuracy of the prior-visit rule, held out."""
    held = _held_out_scored(spark, data_dir).withColumn(
        "prediction", (F.col("prior_visits_365") > 0).cast("int")
    )
    return ev.classification_report(held)


CLASSIFICATION_METRICS_SQL = f"""
WITH {HELD_OUT_CTE}, h AS (SELECT label, CAST(p365 > 0 AS INTEGER) AS prediction FROM ho),
k AS (SELECT * FROM (VALUES (0), (1)) t(class))
SELECT class, tp, fp, fn,
  tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
  2 * (tp / nullif(tp + fp, 0)) * (tp / nullif(tp + fn, 0)) / nullif(tp / nullif(tp + fp, 0) + tp / nullif(tp + fn, 0), 0) AS f1,
  (SELECT count(*) FILTER (WHERE label = prediction) / count(*) FROM h) AS accuracy
FROM (SELECT CAST(class AS INTEGER) AS class,
  (SELECT count(*) FROM h WHERE label = class AND prediction = class) AS tp,
  (SELECT count(*) FROM h WHERE label <> class AND prediction = class) AS fp,
  (SELECT count(*) FROM h WHERE label = class AND prediction <> class) AS fn FROM k)
"""


def metrics_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate, flag rate and recall of the prior-visit rule per sex and age band."""
    scored = labelled_with_history(current(spark, data_dir))
    patients = table(spark, data_dir, "patients").select("patient_id", "sex", "birth_date")
    rows = scored.join(patients, "patient_id", "left")
    age = whole_years("birth_date", utc_day("admit_time"))
    band = (
        F.when(age.isNull(), "unknown")
        .when(age < 18, "0-17")
        .when(age < 45, "18-44")
        .when(age < 65, "45-64")
        .otherwise("65+")
    )
    flag = (F.col("prior_visits_365") > 0).cast("int")
    return (
        rows.select(normalize_sex("sex", "unknown").alias("sex"), band.alias("age_band"), "label", flag.alias("flag"))
        .groupBy("sex", "age_band")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("label").cast("long").alias("positives"),
            F.avg("flag").alias("flag_rate"),
            F.try_divide(F.sum(F.col("flag") * F.col("label")).cast("double"), F.sum("label")).alias("recall"),
        )
    )


METRICS_BY_GROUP_SQL = f"""
WITH {COHORT_CTE}, r AS (
  SELECT l.label, CAST(l.p365 > 0 AS INTEGER) AS flag,
    CASE WHEN lower(trim(p.sex)) IN ('f', 'female') THEN 'F' WHEN lower(trim(p.sex)) IN ('m', 'male') THEN 'M' ELSE 'unknown' END AS sex,
    CASE WHEN p.birth_date IS NULL OR p.birth_date = DATE '1900-01-01' OR p.birth_date > {sql_day("l.admit_time")} THEN NULL
         ELSE date_sub('year', p.birth_date, {sql_day("l.admit_time")}) END AS age
  FROM lab l LEFT JOIN patients p ON p.patient_id = l.patient_id)
SELECT sex, CASE WHEN age IS NULL THEN 'unknown' WHEN age < 18 THEN '0-17' WHEN age < 45 THEN '18-44' WHEN age < 65 THEN '45-64' ELSE '65+' END AS age_band,
  count(*) AS n, CAST(sum(label) AS BIGINT) AS positives, avg(flag) AS flag_rate, sum(flag * label) / nullif(sum(label), 0) AS recall
FROM r GROUP BY ALL
"""


def top_risk(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` highest stand-in risks per facility, ties to the lower encounter id."""
    scored = labelled_with_history(current(spark, data_dir)).withColumn("risk", standin_risk())
    w = Window.partitionBy("facility_id").orderBy(F.col("risk").desc(), F.col("encounter_id").asc())
    return (
        scored.select("facility_id", "encounter_id", "risk", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("facility_id", F.col("rank").cast("int").alias("rank"), "encounter_id", "risk")
    )


TOP_RISK_SQL = f"""
WITH {COHORT_CTE}, s AS (SELECT facility_id, encounter_id, p365 / (p365 + 1.0) AS risk FROM lab),
r AS (SELECT *, row_number() OVER (PARTITION BY facility_id ORDER BY risk DESC, encounter_id) AS rank FROM s)
SELECT facility_id, CAST(rank AS INTEGER) AS rank, encounter_id, risk FROM r WHERE rank <= 20
"""


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 10% sample of cohort encounters, stratified by hashing the encounter id."""
    labels = readmission_labels(current(spark, data_dir))
    keep = (md5_hash32(F.concat(F.lit("7:"), F.col("encounter_id").cast("string"))) % 1000) < 100
    return labels.where(keep).select("encounter_id", "facility_id", "label")


STRATIFIED_SAMPLE_SQL = f"""
WITH {COHORT_CTE}
SELECT encounter_id, facility_id, label FROM lab WHERE {TRAIN_HASH.format(key="encounter_id").replace("'42:'", "'7:'")} % 1000 < 100
"""


def facility_observed_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against expected readmissions per facility, adjusted for admission type mix."""
    labels = readmission_labels(current(spark, data_dir)).withColumn(
        "t", F.coalesce(norm_text("admission_type"), F.lit("none"))
    )
    rates = labels.groupBy("t").agg(F.avg("label").alias("r_t"))
    per_enc = labels.join(rates, "t")
    return per_enc.groupBy("facility_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("label").cast("long").alias("observed"),
        F.sum("r_t").alias("expected"),
    ).select(
        "facility_id", "n", "observed", "expected", F.try_divide(F.col("observed"), F.col("expected")).alias("ratio")
    )


FACILITY_OBSERVED_EXPECTED_SQL = f"""
WITH {COHORT_CTE}, l AS (SELECT *, coalesce(lower(trim(admission_type)), 'none') AS t FROM lab),
r AS (SELECT t, avg(label) AS r_t FROM l GROUP BY t)
SELECT facility_id, count(*) AS n, CAST(sum(label) AS BIGINT) AS observed, sum(r_t) AS expected,
  CAST(sum(label) AS DOUBLE) / nullif(sum(r_t), 0) AS ratio
FROM l JOIN r USING (t) GROUP BY facility_id
"""


def scored_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current encounter with the stand-in risk and its admission month."""
    cur = current(spark, data_dir)
    hist = history(cur).select("encounter_id", "prior_visits_365")
    return cur.join(hist, "encounter_id", "left").select(
        "encounter_id", "facility_id", utc_month("admit_time").alias("admit_month"), standin_risk().alias("risk")
    )


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write stand-in scores partitioned by facility and admission month, then read them back."""
    path = run_dir(spark, "predictions")
    scored = scored_visits(spark, data_dir)
    write_partitioned(scored, path, partition_by=["facility_id", "admit_month"])
    back = spark.read.parquet(path)
    return back.select(
        "encounter_id", F.col("facility_id").cast("long"), F.col("admit_month").cast("date"), "risk"
    )


WRITE_PREDICTIONS_SQL = f"""
WITH {CURRENT_CTE}
SELECT e.encounter_id, e.facility_id, {sql_month("e.admit_time")} AS admit_month,
  CASE WHEN e.patient_id IS NULL THEN 0.0 ELSE {PRIOR_365.format(e="e")} / ({PRIOR_365.format(e="e")} + 1.0) END AS risk
FROM cur e
"""
