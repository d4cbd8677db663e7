"""Training, scoring and evaluating models on the readmission cohort.

Every model is fitted on training patients only (the repeatable patient hash
split) and evaluated on held-out patients. Features use only what is known at
the time the prediction is made: at discharge for readmission models, at
admission for the length-of-stay model. Fitted models are saved under the
shared work folder and loaded back for scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresight.functions.columns import (
    fold_col,
    hours_between,
    is_train_col,
    norm_code,
    norm_dx,
    norm_text,
    normalize_sex,
    parse_decimal,
    utc_day,
    utc_month,
    whole_years,
)
from caresight.operators import evaluation as ev
from caresight.operators import naive_bayes as nb
from caresight.operators.charges import booked_amount, line_amount, lines_once
from caresight.operators.encounters import history, readmission_labels
from caresight.plans.clinical import HIGH_RISK_CATEGORIES
from caresight.plans.common import COHORT_CTE, CURRENT_CTE, TRAIN_HASH, current, table
from caresight.plans.records import sql_norm_dx
from caresight.sources.models import latest_model_path, load_table_model, model_name, save_model, save_table_model
from caresight.sources.sinks import run_dir, store_table, write_table

SEED = 42


def cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission cohort with label, split and fold."""
    labels = readmission_labels(current(spark, data_dir))
    return labels.withColumn("is_train", is_train_col("patient_id")).withColumn("fold", fold_col("patient_id"))


def stable_order(df: DataFrame, key: str) -> DataFrame:
    """Fix partitioning and row order so that seeded fits are repeatable."""
    return df.repartition(key).sortWithinPartitions(key)


def stored_rows(spark: SparkSession, rows: DataFrame, job: str) -> DataFrame:
    """Write a model's feature rows once to a fresh run folder and read them back.

    The fit and the held-out scoring then both start from the stored table, so
    the joins that build the features run a single time.
    """
    path = f"{run_dir(spark, job)}/rows"
    write_table(rows, path)
    return spark.read.parquet(path)


def risk_of(probability: str = "probability") -> Column:
    return vector_to_array(probability)[1]


# ---------------------------------------------------------------------------
# Naive Bayes on admission type and diagnosis category


def nb_slots(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``slots`` = ['type=<admission type>', 'category=<category of the principal diagnosis>']."""
    cats = catalog.select(F.col("code").alias("_dx"), F.col("category").alias("_cat"))
    t = F.coalesce(norm_text("admission_type"), F.lit("none"))
    g = F.coalesce(F.col("_cat"), F.lit("unknown"))
    return (
        rows.withColumn("_dx", norm_dx("primary_dx"))
        .join(cats, "_dx", "left")
        .withColumn("slots", F.array(F.concat(F.lit("type="), t), F.concat(F.lit("category="), g)))
        .drop("_dx", "_cat")
    )


def nb_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return nb_slots(cohort(spark, data_dir), table(spark, data_dir, "code_catalog"))


def train_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of a naive Bayes readmission model fitted on training encounters."""
    rows = nb_training_rows(spark, data_dir)
    return nb.fit(rows.where("is_train"), smoothing=1.0)


NB_ROWS_CTE = (
    COHORT_CTE
    + ", f AS (SELECT l.*, 'type=' || coalesce(lower(trim(l.admission_type)), 'none') AS s1, "
    + "'category=' || coalesce(k.category, 'unknown') AS s2, "
    + "CAST((CAST('0x' || substr(md5('42:' || CAST(l.patient_id AS VARCHAR)), 1, 8) AS BIGINT) // 100) % 3 AS INTEGER) AS fold "
    + f"FROM lab l LEFT JOIN code_catalog k ON k.code = {sql_norm_dx('l.primary_dx')})"
)

NB_MODEL_CTE = (
    NB_ROWS_CTE
    + """, tr AS (SELECT * FROM f WHERE is_train),
sl AS (SELECT label, s1 AS slot FROM tr UNION ALL SELECT label, s2 FROM tr),
v AS (SELECT DISTINCT slot FROM sl),
nc AS (SELECT label, count(*) AS n FROM tr GROUP BY label),
ncj AS (SELECT label, slot, count(*) AS n FROM sl GROUP BY ALL),
m AS (SELECT nc.label, v.slot AS feature, ln((coalesce(ncj.n, 0) + 1) / (2 * nc.n + (SELECT count(*) FROM v))) AS log_prob
      FROM nc CROSS JOIN v LEFT JOIN ncj ON ncj.label = nc.label AND ncj.slot = v.slot
      UNION ALL SELECT label, '__prior__', ln(n / (SELECT sum(n) FROM nc)) FROM nc)"""
)

TRAIN_NAIVE_BAYES_SQL = f"WITH {NB_MODEL_CTE} SELECT CAST(label AS INTEGER) AS label, feature, log_prob FROM m"


def batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every discharged current encounter with the saved naive Bayes readmission model."""
    model_path = save_table_model(spark, model_name("readmission_nb", data_dir), train_naive_bayes(spark, data_dir))
    model = load_table_model(spark, model_path)
    cur = current(spark, data_dir).where(F.col("patient_id").isNotNull() & F.col("discharge_time").isNotNull())
    rows = nb_slots(cur, table(spark, data_dir, "code_catalog"))
    scored = nb.score(rows, model, key="encounter_id")
    return scored.select("encounter_id", "risk", (F.col("risk") > 0.5).cast("int").alias("prediction"))


BATCH_SCORE_SQL = f"""
WITH {NB_MODEL_CTE},
sc AS (SELECT c.encounter_id, 'type=' || coalesce(lower(trim(c.admission_type)), 'none') AS s1,
         'category=' || coalesce(k.category, 'unknown') AS s2
       FROM cur c LEFT JOIN code_catalog k ON k.code = {sql_norm_dx("c.primary_dx")}
       WHERE c.patient_id IS NOT NULL AND c.discharge_time IS NOT NULL),
s AS (SELECT sc.encounter_id, p.label,
        p.log_prob + coalesce(m1.log_prob, 0) + coalesce(m2.log_prob, 0) AS s
      FROM sc CROSS JOIN (SELECT * FROM m WHERE feature = '__prior__') p
      LEFT JOIN m m1 ON m1.label = p.label AND m1.feature = sc.s1
      LEFT JOIN m m2 ON m2.label = p.label AND m2.feature = sc.s2),
w AS (SELECT encounter_id, max(s) FILTER (WHERE label = 0) AS s0, max(s) FILTER (WHERE label = 1) AS s1 FROM s GROUP BY 1),
r AS (SELECT encounter_id, CASE WHEN s1 IS NULL THEN 0.0 WHEN s0 IS NULL THEN 1.0 ELSE 1 / (1 + exp(s0 - s1)) END AS risk FROM w)
SELECT encounter_id, risk, CAST(risk > 0.5 AS INTEGER) AS prediction FROM r
"""

SMOOTHING_GRID = [0.5, 1.0, 2.0]
FOLDS = 3


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose naive Bayes smoothing by three-fold cross-validated accuracy; refit and save the best.

    All nine (fold, smoothing) models come from one pass: slot counts are
    taken per fold, each training row's counts are sent to the models of the
    folds it does not belong to, and every held-out row is scored against
    its own fold's models in a single join.
    """
    # One row per training encounter, read by every aggregation below and by the refit.
    rows = (
        nb_training_rows(spark, data_dir)
        .where("is_train")
        .select("encounter_id", F.col("label").cast("int").alias("label"), "slots", "fold")
        .persist()
    )
    other_folds = F.filter(F.array(*[F.lit(k) for k in range(FOLDS)]), lambda k: k != F.col("fold"))
    per_label = rows.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("slots")).alias("occ"))
    per_slot = rows.select("fold", "label", F.explode("slots").alias("feature")).groupBy("fold", "label", "feature").agg(
        F.count(F.lit(1)).alias("n")
    )
    fit_label = per_label.select(F.explode(other_folds).alias("k"), "label", "n", "occ").groupBy("k", "label").agg(
        F.sum("n").alias("n_c"), F.sum("occ").alias("occ_c")
    )
    fit_slot = per_slot.select(F.explode(other_folds).alias("k"), "label", "feature", "n").groupBy("k", "label", "feature").agg(
        F.sum("n").alias("n_cj")
    )
    vocab = fit_slot.select("k", "feature").distinct()
    dims = vocab.groupBy("k").agg(F.count(F.lit(1)).alias("d"))
    smoothing = F.explode(F.array(*[F.lit(a) for a in SMOOTHING_GRID])).alias("a")
    # Bounded by folds x labels x training slots x smoothing values: a model-sized table.
    probs = (
        vocab.join(fit_label, "k")
        .join(dims, "k")
        .join(fit_slot, ["k", "label", "feature"], "left")
        .select("k", "label", "feature", "n_cj", "occ_c", "d", smoothing)
        .select(
            "k",
            "a",
            "feature",
            "label",
            F.log((F.coalesce("n_cj", F.lit(0)) + F.col("a")) / (F.col("occ_c") + F.col("d") * F.col("a"))).alias("lp"),
        )
        .groupBy("k", "a", "feature")
        .agg(
            F.max(F.when(F.col("label") == 0, F.col("lp"))).alias("lp0"),
            F.max(F.when(F.col("label") == 1, F.col("lp"))).alias("lp1"),
        )
    )
    totals = fit_label.groupBy("k").agg(F.sum("n_c").alias("n_k"))
    priors = (
        fit_label.join(totals, "k")
        .groupBy("k")
        .agg(
            F.max(F.when(F.col("label") == 0, F.log(F.col("n_c") / F.col("n_k")))).alias("p0"),
            F.max(F.when(F.col("label") == 1, F.log(F.col("n_c") / F.col("n_k")))).alias("p1"),
        )
    )
    held = rows.select("encounter_id", F.col("fold").alias("k"), F.col("label").alias("y"), "slots", smoothing)
    terms = (
        held.select("encounter_id", "k", "a", "y", F.explode("slots").alias("feature"))
        .join(probs, ["k", "a", "feature"], "left")
        .groupBy("encounter_id", "k", "a", "y")
        .agg(F.coalesce(F.sum("lp0"), F.lit(0.0)).alias("t0"), F.coalesce(F.sum("lp1"), F.lit(0.0)).alias("t1"))
        .join(priors, "k")
    )
    s0 = F.col("p0") + F.col("t0")
    s1 = F.col("p1") + F.col("t1")
    predicted = F.when(F.col("p1").isNull(), 0).when(F.col("p0").isNull(), 1).otherwise((s1 > s0).cast("int"))
    per_fold = terms.groupBy("a", "k").agg(F.avg((predicted == F.col("y")).cast("double")).alias("acc"))
    per_a = per_fold.groupBy("a").agg(F.avg("acc").alias("mean_accuracy"))
    # Three rows, one per smoothing value.
    rank = F.row_number().over(Window.orderBy(F.col("mean_accuracy").desc(), F.col("a").asc()))
    path = f"{run_dir(spark, 'cross_validate')}/accuracy"
    write_table(per_a.select(F.col("a").cast("double").alias("smoothing"), "mean_accuracy", (rank == 1).alias("best")), path)
    result = spark.read.parquet(path)
    best = result.where("best").first()
    if best is not None:
        refit = nb.fit(rows, smoothing=float(best["smoothing"]))
        save_table_model(spark, model_name("readmission_nb_cv", data_dir), refit)
    rows.unpersist()
    return result


CROSS_VALIDATE_SQL = f"""
WITH {NB_ROWS_CTE},
tr AS (SELECT * FROM f WHERE is_train),
ks AS (SELECT * FROM (VALUES (0), (1), (2)) t(k)), sm AS (SELECT * FROM (VALUES (0.5), (1.0), (2.0)) t(a)),
fit AS (SELECT ks.k, tr.* FROM ks JOIN tr ON tr.fold <> ks.k),
sl AS (SELECT k, label, s1 AS slot FROM fit UNION ALL SELECT k, label, s2 FROM fit),
v AS (SELECT DISTINCT k, slot FROM sl), d AS (SELECT k, count(*) AS d FROM v GROUP BY k),
nc AS (SELECT k, label, count(*) AS n FROM fit GROUP BY ALL), tot AS (SELECT k, sum(n) AS n FROM nc GROUP BY k),
ncj AS (SELECT k, label, slot, count(*) AS n FROM sl GROUP BY ALL),
m AS (SELECT nc.k, sm.a, nc.label, v.slot, ln((coalesce(ncj.n, 0) + sm.a) / (2 * nc.n + d.d * sm.a)) AS lp
      FROM nc JOIN v ON v.k = nc.k JOIN d ON d.k = nc.k CROSS JOIN sm
      LEFT JOIN ncj ON ncj.k = nc.k AND ncj.label = nc.label AND ncj.slot = v.slot),
s AS (SELECT te.encounter_id, te.fold AS k, sm.a, nc.label, te.label AS y,
        ln(nc.n / tot.n) + coalesce(m1.lp, 0) + coalesce(m2.lp, 0) AS s
      FROM tr te JOIN nc ON nc.k = te.fold JOIN tot ON tot.k = te.fold CROSS JOIN sm
      LEFT JOIN m m1 ON m1.k = te.fold AND m1.a = sm.a AND m1.label = nc.label AND m1.slot = te.s1
      LEFT JOIN m m2 ON m2.k = te.fold AND m2.a = sm.a AND m2.label = nc.label AND m2.slot = te.s2),
p AS (SELECT encounter_id, k, a, any_value(y) AS y, max(s) FILTER (WHERE label = 1) AS s1, max(s) FILTER (WHERE label = 0) AS s0
      FROM s GROUP BY encounter_id, k, a),
acc AS (SELECT a, k, avg(CASE WHEN (CASE WHEN s1 IS NULL THEN 0 WHEN s0 IS NULL THEN 1 WHEN s1 > s0 THEN 1 ELSE 0 END) = y
                          THEN 1.0 ELSE 0.0 END) AS acc FROM p GROUP BY a, k),
r AS (SELECT CAST(a AS DOUBLE) AS smoothing, avg(acc) AS mean_accuracy FROM acc GROUP BY a)
SELECT smoothing, mean_accuracy,
  smoothing = (SELECT smoothing FROM r ORDER BY mean_accuracy DESC, smoothing LIMIT 1) AS best FROM r
"""


# ---------------------------------------------------------------------------
# Logistic regression, one tree, tree ensembles


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic regression of readmission on stay length, prior visits and emergency admission."""
    cur = current(spark, data_dir)
    labels = readmission_labels(cur).where(is_train_col("patient_id"))
    prior = history(cur).select("encounter_id", "prior_visits_365")
    rows = labels.join(prior, "encounter_id", "left").select(
        hours_between("admit_time", "discharge_time").alias("los_hours"),
        F.coalesce("prior_visits_365", F.lit(0)).cast("double").alias("prior_visits_365"),
        (F.coalesce(norm_text("admission_type"), F.lit("")) == "emergency").cast("double").alias("is_emergency"),
        F.col("label").cast("double").alias("label"),
    )
    terms = ["los_hours", "prior_visits_365", "is_emergency"]
    data = VectorAssembler(inputCols=terms, outputCol="features").transform(rows)
    model = LogisticRegression(
        regParam=0.0, elasticNetParam=0.0, maxIter=200, tol=1e-10, family="binomial", standardization=True
    ).fit(data)
    coefs = [("intercept", float(model.intercept))] + [(t, float(c)) for t, c in zip(terms, model.coefficients)]
    return spark.createDataFrame(coefs, "term string, coefficient double")


TREE_NUMERIC = ["age_years", "los_hours", "prior_visits_365", "n_diagnoses"]


def tree_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort encounters with age, stay length, prior visits, diagnosis count and admission type."""
    cur = current(spark, data_dir)
    base = cohort(spark, data_dir)
    prior = history(cur).select("encounter_id", "prior_visits_365")
    births = table(spark, data_dir, "patients").select("patient_id", "birth_date")
    dx = (
        table(spark, data_dir, "diagnoses")
        .where(F.col("code").isNotNull())
        .groupBy("encounter_id")
        .agg(F.count_distinct(norm_code("code")).alias("n_diagnoses"))
    )
    return (
        base.join(prior, "encounter_id", "left")
        .join(births, "patient_id", "left")
        .join(dx, "encounter_id", "left")
        .select(
            "encounter_id",
            F.col("label").cast("int").alias("label"),
            "is_train",
            F.coalesce(whole_years("birth_date", utc_day("admit_time")).cast("double"), F.lit(-1.0)).alias("age_years"),
            hours_between("admit_time", "discharge_time").alias("los_hours"),
            F.coalesce("prior_visits_365", F.lit(0)).cast("double").alias("prior_visits_365"),
            F.coalesce("n_diagnoses", F.lit(0)).cast("double").alias("n_diagnoses"),
            F.coalesce(norm_text("admission_type"), F.lit("none")).alias("admission_type"),
        )
    )


def train_decision_tree(spark: SparkSession, data_dir: str, max_depth: int = 5) -> DataFrame:
    """One readable tree of depth at most 5, fitted on training encounters; held-out risks and leaves."""
    rows = tree_rows(spark, data_dir)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="admission_type", outputCol="type_idx", handleInvalid="keep", stringOrderType="alphabetAsc"),
            VectorAssembler(inputCols=[*TREE_NUMERIC, "type_idx"], outputCol="features"),
            DecisionTreeClassifier(maxDepth=max_depth, seed=SEED, leafCol="leaf", labelCol="label"),
        ]
    )
    model = pipeline.fit(stable_order(rows.where("is_train"), "encounter_id"))
    scored = model.transform(rows.where(~F.col("is_train")))
    return scored.select("encounter_id", "label", risk_of().alias("risk"), F.col("leaf").cast("int").alias("leaf"))


# ---------------------------------------------------------------------------
# Features known at discharge, for the readmission model

DISCHARGE_NUMERIC = [
    "age_years",
    "los_hours",
    "prior_visits_365",
    "prior_visits_all",
    "days_since_last",
    "n_diagnoses",
    "n_categories",
    "high_risk",
    "n_labs",
    "net_charges",
]
DISCHARGE_CATEGORICAL = ["admission_type", "admission_source", "discharge_disposition", "sex", "payer", "dx_category"]


def discharge_features(
    current_visits: DataFrame,
    patients: DataFrame,
    diagnoses: DataFrame,
    lines: DataFrame,
    labs: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """One row per discharged current encounter with a patient, with features known at its discharge.

    Child rows recorded, reported or posted after the discharge are left out,
    and history comes only from strictly earlier encounters.
    """
    stays = current_visits.where(F.col("patient_id").isNotNull() & F.col("discharge_time").isNotNull())
    ends = stays.select("encounter_id", F.col("discharge_time").alias("_end"))
    cats = catalog.select("code", "category")
    hist = history(current_visits).select("encounter_id", "prior_visits_365", "prior_visits_all", "days_since_last")
    dx = (
        diagnoses.where(F.col("code").isNotNull())
        .join(ends, "encounter_id")
        .where(F.col("recorded_at") <= F.col("_end"))
        .select("encounter_id", norm_dx("code").alias("code"))
        .distinct()
        .join(cats, "code", "left")
        .groupBy("encounter_id")
        .agg(
            F.count(F.lit(1)).alias("n_diagnoses"),
            F.count_distinct("category").alias("n_categories"),
            F.max(F.col("category").isin(*HIGH_RISK_CATEGORIES).cast("double")).alias("high_risk"),
        )
    )
    lab_counts = (
        labs.join(ends, "encounter_id")
        .where(F.col("reported_at") <= F.col("_end"))
        .groupBy("encounter_id")
        .agg(F.count_distinct("result_id").alias("n_labs"))
    )
    charges = (
        lines_once(lines)
        .join(ends, "encounter_id")
        .where(F.col("posted_at") <= F.col("_end"))
        .groupBy("encounter_id")
        .agg(F.sum(line_amount()).alias("net_charges"))
    )
    people = patients.select(
        "patient_id", "birth_date", normalize_sex("sex", "unknown").alias("sex"), norm_text("payer").alias("payer")
    )
    principal = cats.select(F.col("code").alias("_dx"), F.col("category").alias("dx_category"))
    return (
        stays.withColumn("_dx", norm_dx("primary_dx"))
        .join(principal, "_dx", "left")
        .join(people, "patient_id", "left")
        .join(hist, "encounter_id", "left")
        .join(dx, "encounter_id", "left")
        .join(lab_counts, "encounter_id", "left")
        .join(charges, "encounter_id", "left")
        .select(
            "encounter_id",
            "patient_id",
            "facility_id",
            "admit_time",
            "discharge_time",
            "discharge_disposition",
            F.coalesce(whole_years("birth_date", utc_day("admit_time")).cast("double"), F.lit(-1.0)).alias("age_years"),
            hours_between("admit_time", "discharge_time").alias("los_hours"),
            F.coalesce("prior_visits_365", F.lit(0)).cast("double").alias("prior_visits_365"),
            F.coalesce("prior_visits_all", F.lit(0)).cast("double").alias("prior_visits_all"),
            F.coalesce("days_since_last", F.lit(-1.0)).alias("days_since_last"),
            F.coalesce("n_diagnoses", F.lit(0)).cast("double").alias("n_diagnoses"),
            F.coalesce("n_categories", F.lit(0)).cast("double").alias("n_categories"),
            F.coalesce("high_risk", F.lit(0.0)).alias("high_risk"),
            F.coalesce("n_labs", F.lit(0)).cast("double").alias("n_labs"),
            F.coalesce("net_charges", F.lit(0.0)).alias("net_charges"),
            F.coalesce(norm_text("admission_type"), F.lit("none")).alias("admission_type"),
            F.coalesce(norm_text("admission_source"), F.lit("none")).alias("admission_source"),
            F.coalesce(norm_text("discharge_disposition"), F.lit("none")).alias("disposition"),
            F.coalesce("sex", F.lit("unknown")).alias("sex"),
            F.coalesce("payer", F.lit("unknown")).alias("payer"),
            F.coalesce("dx_category", F.lit("unknown")).alias("dx_category"),
        )
    )


def readmission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharge features of every discharged encounter, with label and split where it is in the cohort."""
    cur = current(spark, data_dir)
    feats = discharge_features(
        cur,
        table(spark, data_dir, "patients"),
        table(spark, data_dir, "diagnoses"),
        table(spark, data_dir, "charge_lines"),
        table(spark, data_dir, "lab_results"),
        table(spark, data_dir, "code_catalog"),
    )
    labels = readmission_labels(cur).select("encounter_id", F.col("label").cast("int").alias("label"))
    return feats.join(labels, "encounter_id", "left").withColumn("is_train", is_train_col("patient_id"))


LEAST_BINS = 64


def tree_bins(rows: DataFrame, categories: list[str]) -> int:
    """Bins per tree feature: enough to hold each value of the widest category, and one for values not seen in training."""
    widths = rows.agg(*[F.count_distinct(c) for c in categories]).first()
    return max(LEAST_BINS, max(widths) + 1)


MODEL_CATEGORICAL = ["admission_type", "admission_source", "disposition", "sex", "payer", "dx_category"]


def readmission_pipeline(
    seed: int = SEED,
    trees: int = 30,
    depth: int = 3,
    bins: int = LEAST_BINS,
    numeric: list[str] = DISCHARGE_NUMERIC,
    categorical: list[str] = MODEL_CATEGORICAL,
) -> Pipeline:
    """Feature stages and a gradient-boosted tree classifier, saved and loaded as one model.

    Thirty shallow trees score at least as well on held-out patients as deeper
    or longer ensembles, and each tree level is one pass over the training rows.
    """
    indexed = [f"{c}_idx" for c in categorical]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            VectorAssembler(inputCols=[*numeric, *indexed], outputCol="features", handleInvalid="keep"),
            GBTClassifier(labelCol="label", featuresCol="features", maxIter=trees, maxDepth=depth, seed=seed, maxBins=bins),
        ]
    )


def fit_readmission_model(
    train: DataFrame, numeric: list[str] = DISCHARGE_NUMERIC, categorical: list[str] = MODEL_CATEGORICAL
) -> PipelineModel:
    train = stable_order(train, "encounter_id").persist()
    try:
        return readmission_pipeline(bins=tree_bins(train, categorical), numeric=numeric, categorical=categorical).fit(train)
    finally:
        train.unpersist()


def score_readmission(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.withColumn("risk", risk_of()).withColumn("prediction", (F.col("risk") > 0.5).cast("int"))


def readmission_metrics(scored: DataFrame) -> DataFrame:
    """Metrics table ``metric, value``: n, positives, auc, accuracy, precision, recall, brier."""
    auc = ev.roc_auc(scored).first()["auc"]
    counts = scored.agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.count_if(F.col("label") == 1).cast("double").alias("positives"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
        F.try_divide(
            F.count_if((F.col("prediction") == 1) & (F.col("label") == 1)).cast("double"), F.count_if(F.col("prediction") == 1)
        ).alias("precision"),
        F.try_divide(
            F.count_if((F.col("prediction") == 1) & (F.col("label") == 1)).cast("double"), F.count_if(F.col("label") == 1)
        ).alias("recall"),
        F.avg((F.col("risk") - F.col("label")) ** 2).alias("brier"),
    ).withColumn("auc", F.lit(auc).cast("double"))
    metrics = ["n", "positives", "auc", "accuracy", "precision", "recall", "brier"]
    return counts.unpivot([], metrics, "metric", "value")


def readmission_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the readmission model on training patients, save it with its feature stages, report the fit.

    The training rows are written once to the run folder, so the fit and the
    training-set scoring read a stored table instead of rebuilding the features.
    """
    return _train_readmission(spark, data_dir, readmission_rows(spark, data_dir))


def _train_readmission(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    out = run_dir(spark, "readmission_train")
    write_table(rows.where(F.col("label").isNotNull() & F.col("is_train")), f"{out}/train_rows")
    train = spark.read.parquet(f"{out}/train_rows")
    model = fit_readmission_model(train)
    save_model(spark, model_name("readmission", data_dir), model)
    scored = score_readmission(model, train)
    width = len(DISCHARGE_NUMERIC) + len(MODEL_CATEGORICAL)
    auc = ev.roc_auc(scored)
    return auc.select(
        F.col("n").alias("n_train"), F.col("positives").alias("n_positive"), F.col("auc").alias("train_auc"),
        F.lit(width).cast("int").alias("n_features"),
    )


def load_readmission_model(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """The newest saved readmission model and the rows of ``readmission_rows``.

    When no model exists yet, one is fitted and saved first; the rows are then built once for both uses.
    """
    name, rows = model_name("readmission", data_dir), readmission_rows(spark, data_dir)
    path = latest_model_path(spark, name)
    if path is None:
        rows = stored_rows(spark, rows, "readmission_rows")
        _train_readmission(spark, data_dir, rows).collect()
        path = latest_model_path(spark, name)
    return PipelineModel.load(path), rows


def readmission_batch_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every discharged current encounter with the saved model; write by facility and discharge month."""
    model, rows = load_readmission_model(spark, data_dir)
    scored = score_readmission(model, rows).select(
        "encounter_id", "facility_id", utc_month("discharge_time").alias("discharge_month"), "risk", "prediction"
    )
    path = f"{run_dir(spark, 'readmission_scores')}/predictions"
    # Each folder is written by one task; otherwise every task would write a small file to every folder.
    write_table(scored.repartition("facility_id", "discharge_month"), path, partition_by=["facility_id", "discharge_month"])
    back = spark.read.parquet(path)
    return back.select(
        "encounter_id", F.col("facility_id").cast("long"), F.col("discharge_month").cast("date"), "risk", "prediction"
    )


def readmission_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of the saved readmission model on held-out cohort encounters, written as a metrics table."""
    model, rows = load_readmission_model(spark, data_dir)
    held = stored_rows(spark, rows.where(F.col("label").isNotNull() & ~F.col("is_train")), "readmission_evaluate")
    metrics = readmission_metrics(score_readmission(model, held))
    path = f"{run_dir(spark, 'readmission_metrics')}/metrics"
    write_table(metrics, path)
    return spark.read.parquet(path)


def hospital_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the readmission model on raw records, score held-out patients, write predictions and metrics.

    The cohort's feature rows are written once to the run folder and read back
    for both the fit and the held-out scoring, so the joins that build them run
    a single time and the model's lineage starts at a stored table.
    """
    out = run_dir(spark, "hospital_prediction")
    rows = readmission_rows(spark, data_dir)
    write_table(rows.where(F.col("label").isNotNull()), f"{out}/cohort_rows")
    cohort_rows = spark.read.parquet(f"{out}/cohort_rows")
    model = fit_readmission_model(cohort_rows.where("is_train"))
    save_model(spark, model_name("readmission", data_dir), model)
    scored = score_readmission(model, cohort_rows.where(~F.col("is_train"))).select(
        "encounter_id", "patient_id", "label", "risk", "prediction"
    )
    write_table(scored, f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    write_table(readmission_metrics(predictions), f"{out}/metrics")
    return predictions


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop in held-out AUC when each model input is replaced by its training mean (or mode).

    All variants are scored in one pass: held-out rows are copied once per
    input column with that column replaced, and AUC is computed per variant.
    """
    rows = stored_rows(spark, readmission_rows(spark, data_dir).where(F.col("label").isNotNull()), "feature_importance")
    train = rows.where("is_train")
    model = fit_readmission_model(train)
    means = train.agg(*[F.avg(c).alias(c) for c in DISCHARGE_NUMERIC]).first()
    modes = {}
    for c in MODEL_CATEGORICAL:
        top = train.groupBy(c).count().orderBy(F.col("count").desc(), F.col(c).asc()).first()
        modes[c] = top[c] if top is not None else None
    replacements = {c: F.lit(means[c]).cast("double") for c in DISCHARGE_NUMERIC}
    replacements.update({c: F.lit(modes[c]).cast("string") for c in MODEL_CATEGORICAL})
    held = rows.where(~F.col("is_train"))
    names = ["(none)", *replacements]
    variants = held.withColumn("feature", F.explode(F.array(*[F.lit(n) for n in names])))
    for c, v in replacements.items():
        variants = variants.withColumn(c, F.when(F.col("feature") == c, v).otherwise(F.col(c)))
    aucs = ev.roc_auc_by(score_readmission(model, variants), ["feature"])
    base = F.max(F.when(F.col("feature") == "(none)", F.col("auc"))).over(Window.partitionBy())
    # One row per model input: the baseline reaches them through an unpartitioned window.
    return (
        aucs.withColumn("base_auc", base)
        .where(F.col("feature") != "(none)")
        .select("feature", "base_auc", F.col("auc").alias("replaced_auc"), (F.col("base_auc") - F.col("auc")).alias("auc_drop"))
    )


def train_tree_ensemble(spark: SparkSession, data_dir: str, kind: str = "gbt", trees: int = 30, depth: int = 3) -> DataFrame:
    """A seeded tree ensemble (boosted trees, or a random forest) on discharge features; held-out risks."""
    rows = stored_rows(spark, readmission_rows(spark, data_dir).where(F.col("label").isNotNull()), f"tree_ensemble_{kind}")
    bins = tree_bins(rows.where("is_train"), MODEL_CATEGORICAL)
    if kind == "gbt":
        pipeline = readmission_pipeline(trees=trees, depth=depth, bins=bins)
    elif kind == "rf":
        base = readmission_pipeline()
        pipeline = Pipeline(
            stages=[*base.getStages()[:2], RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=SEED, maxBins=bins)]
        )
    else:
        raise ValueError(f"unknown ensemble kind {kind!r}")
    train = stable_order(rows.where("is_train"), "encounter_id").persist()
    try:
        model = pipeline.fit(train)
    finally:
        train.unpersist()
    scored = model.transform(rows.where(~F.col("is_train")))
    return scored.select("encounter_id", "label", risk_of().alias("risk"))


# ---------------------------------------------------------------------------
# Regression: length of stay at admission, encounter cost

ADMISSION_NUMERIC = ["age_years", "prior_visits_365", "prior_visits_all", "days_since_last", "weight_kg"]
ADMISSION_CATEGORICAL = ["admission_type", "admission_source", "ward", "facility", "sex", "payer", "dx_category"]


def admission_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharged encounters with features known at admission and their stay length in hours."""
    cur = current(spark, data_dir)
    stays = cur.where(F.col("patient_id").isNotNull() & F.col("discharge_time").isNotNull())
    hist = history(cur).select("encounter_id", "prior_visits_365", "prior_visits_all", "days_since_last")
    people = table(spark, data_dir, "patients").select(
        "patient_id", "birth_date", normalize_sex("sex", "unknown").alias("sex"), norm_text("payer").alias("payer")
    )
    cats = table(spark, data_dir, "code_catalog").select(F.col("code").alias("_dx"), F.col("category").alias("dx_category"))
    return (
        stays.withColumn("_dx", norm_dx("primary_dx"))
        .join(cats, "_dx", "left")
        .join(people, "patient_id", "left")
        .join(hist, "encounter_id", "left")
        .select(
            "encounter_id",
            "patient_id",
            is_train_col("patient_id").alias("is_train"),
            hours_between("admit_time", "discharge_time").alias("los_hours"),
            F.coalesce(whole_years("birth_date", utc_day("admit_time")).cast("double"), F.lit(-1.0)).alias("age_years"),
            F.coalesce("prior_visits_365", F.lit(0)).cast("double").alias("prior_visits_365"),
            F.coalesce("prior_visits_all", F.lit(0)).cast("double").alias("prior_visits_all"),
            F.coalesce("days_since_last", F.lit(-1.0)).alias("days_since_last"),
            F.coalesce(parse_decimal("weight_text"), F.lit(-1.0)).alias("weight_kg"),
            F.coalesce(norm_text("admission_type"), F.lit("none")).alias("admission_type"),
            F.coalesce(norm_text("admission_source"), F.lit("none")).alias("admission_source"),
            F.coalesce(norm_text("ward"), F.lit("none")).alias("ward"),
            F.col("facility_id").cast("string").alias("facility"),
            F.coalesce("sex", F.lit("unknown")).alias("sex"),
            F.coalesce("payer", F.lit("unknown")).alias("payer"),
            F.coalesce("dx_category", F.lit("unknown")).alias("dx_category"),
        )
    )


def regression_pipeline(
    numeric: list[str], categorical: list[str], label: str, loss: str, seed: int = SEED, bins: int = LEAST_BINS
) -> Pipeline:
    indexed = [f"{c}_idx" for c in categorical]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=categorical, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            VectorAssembler(inputCols=[*numeric, *indexed], outputCol="features", handleInvalid="keep"),
            GBTRegressor(labelCol=label, featuresCol="features", lossType=loss, maxIter=40, maxDepth=5, seed=seed, maxBins=bins),
        ]
    )


LOS_NUMERIC = ["age_years", "prior_visits_365", "prior_visits_all"]
LOS_CATEGORICAL = ["admission_type", "dx_category", "sex"]


def length_of_stay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict stay length in hours from what is known at admission; held-out actual and predicted hours.

    Stays are right-skewed, so the trees are fitted to log hours (squared
    loss on the log is close to the conditional median on the hour scale)
    and predictions are turned back into hours.
    """
    rows = admission_rows(spark, data_dir).withColumn("log_hours", F.log1p(F.greatest(F.col("los_hours"), F.lit(0.0))))
    rows = stored_rows(spark, rows, "length_of_stay_model")
    indexed = [f"{c}_idx" for c in LOS_CATEGORICAL]
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=LOS_CATEGORICAL, outputCols=indexed, handleInvalid="keep", stringOrderType="alphabetAsc"),
            VectorAssembler(inputCols=[*LOS_NUMERIC, *indexed], outputCol="features", handleInvalid="keep"),
            GBTRegressor(
                labelCol="log_hours", featuresCol="features", maxIter=40, maxDepth=4, stepSize=0.1,
                minInstancesPerNode=20, seed=SEED, maxBins=tree_bins(rows.where("is_train"), LOS_CATEGORICAL),
            ),
        ]
    )
    train = stable_order(rows.where("is_train"), "encounter_id").persist()
    try:
        model = pipeline.fit(train)
    finally:
        train.unpersist()
    scored = model.transform(rows.where(~F.col("is_train")))
    return scored.select(
        "encounter_id",
        F.col("los_hours").alias("actual_hours"),
        F.greatest(F.expm1(F.col("prediction")), F.lit(0.0)).alias("predicted_hours"),
    )


COST_NUMERIC = ["los_hours", "n_diagnoses", "high_risk"]
COST_CATEGORICAL = ["facility", "dx_category", "admission_type"]


def cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an encounter's net charges from its stay, diagnoses and facility; held-out actual and predicted."""
    cur = current(spark, data_dir)
    stays = cur.where(F.col("patient_id").isNotNull() & F.col("discharge_time").isNotNull())
    cats = table(spark, data_dir, "code_catalog").select("code", "category")
    dx = (
        table(spark, data_dir, "diagnoses")
        .where(F.col("code").isNotNull())
        .select("encounter_id", norm_dx("code").alias("code"))
        .distinct()
        .join(cats, "code", "left")
        .groupBy("encounter_id")
        .agg(
            F.count(F.lit(1)).cast("double").alias("n_diagnoses"),
            F.max(F.col("category").isin(*HIGH_RISK_CATEGORIES).cast("double")).alias("high_risk"),
        )
    )
    net = lines_once(table(spark, data_dir, "charge_lines")).groupBy("encounter_id").agg(F.sum(line_amount()).alias("net"))
    principal = cats.select(F.col("code").alias("_dx"), F.col("category").alias("dx_category"))
    rows = (
        stays.withColumn("_dx", norm_dx("primary_dx"))
        .join(principal, "_dx", "left")
        .join(dx, "encounter_id", "left")
        .join(net, "encounter_id", "left")
        .select(
            "encounter_id",
            is_train_col("patient_id").alias("is_train"),
            F.coalesce("net", F.lit(0.0)).alias("net"),
            hours_between("admit_time", "discharge_time").alias("los_hours"),
            F.coalesce("n_diagnoses", F.lit(0.0)).alias("n_diagnoses"),
            F.coalesce("high_risk", F.lit(0.0)).alias("high_risk"),
            F.col("facility_id").cast("string").alias("facility"),
            F.coalesce("dx_category", F.lit("unknown")).alias("dx_category"),
            F.coalesce(norm_text("admission_type"), F.lit("none")).alias("admission_type"),
        )
    )
    rows = stored_rows(spark, rows, "cost_model")
    train = stable_order(rows.where("is_train"), "encounter_id").persist()
    try:
        model = regression_pipeline(COST_NUMERIC, COST_CATEGORICAL, "net", "squared", bins=tree_bins(train, COST_CATEGORICAL)).fit(train)
    finally:
        train.unpersist()
    scored = model.transform(rows.where(~F.col("is_train")))
    return scored.select("encounter_id", F.col("net").alias("actual_net"), F.col("prediction").alias("predicted_net"))


# ---------------------------------------------------------------------------
# Patient clusters

CLUSTERS = 8
CLUSTER_SEEDS = list(range(1, 11))
PROFILE = ["visits", "mean_los", "net_charges"]
#: Steps of each run before the best one is chosen, and how little a resting centre may still move.
RUN_STEPS, AT_REST = 100, 1e-12


def patient_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient: visits, mean stay length and total net charges, standardised (population spread)."""
    cur = current(spark, data_dir).where(F.col("patient_id").isNotNull())
    net = lines_once(table(spark, data_dir, "charge_lines")).groupBy("encounter_id").agg(F.sum(booked_amount()).alias("net"))
    raw = cur.join(net, "encounter_id", "left").groupBy("patient_id").agg(
        F.count(F.lit(1)).cast("double").alias("visits"),
        F.avg(hours_between("admit_time", "discharge_time")).alias("mean_los"),
        F.coalesce(F.sum("net"), F.lit(0.0)).alias("net_charges"),
    )
    stats = raw.agg(*[F.avg(c).alias(f"m_{c}") for c in PROFILE], *[F.stddev_pop(c).alias(f"s_{c}") for c in PROFILE]).first()

    def z(c: str) -> Column:
        s = stats[f"s_{c}"]
        centred = F.col(c) - F.lit(stats[f"m_{c}"])
        scaled = centred / F.lit(s) if s else centred * F.lit(0.0)
        return F.coalesce(scaled, F.lit(0.0))

    return raw.select("patient_id", *[z(c).alias(c) for c in PROFILE])


def _nearest(centres: list[list[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean), ties to the lower index."""
    distances = [sum(((F.col(f) - F.lit(float(v))) ** 2 for f, v in zip(PROFILE, c)), F.lit(0.0)) for c in centres]
    return F.array_min(F.array(*[F.struct(d.alias("distance"), F.lit(i).alias("place")) for i, d in enumerate(distances)]))["place"]


def _next_centres(profiles: DataFrame, runs: list[np.ndarray]) -> list[tuple[float, np.ndarray]]:
    """One k-means step for the centres of several runs, all in one pass: each run's cost before the step, and its new centres."""

    names = ["run", "cluster", "n", "cost", *PROFILE]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [np.zeros((len(names) - 2, len(centres))) for centres in runs]
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy() for f in PROFILE])
            for known, centres in zip(total, runs):
                distances = sum((x[:, [j]] - centres[:, j]) ** 2 for j in range(len(PROFILE)))
                nearest = distances.argmin(axis=1)
                for row, w in zip(known, (np.ones(len(x)), distances.min(axis=1), *x.T)):
                    row += np.bincount(nearest, weights=w, minlength=len(centres))
        for run, known in enumerate(total):
            k = known.shape[1]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.full(k, run), np.arange(k), *known)], names=names)

    # A few rows from each task: adding them up here saves every step a shuffle.
    parts = profiles.select(*PROFILE).mapInArrow(sums, "run long, cluster long, " + ", ".join(f"{c} double" for c in names[2:])).collect()
    total = [np.zeros((len(centres), len(names) - 2)) for centres in runs]
    for run, cluster, *values in parts:
        total[run][cluster] += values
    # A cluster that nobody is nearest to keeps its centre.
    return [(t[:, 1].sum(), np.where(t[:, :1] > 0, t[:, 2:] / np.maximum(t[:, :1], 1), c)) for t, c in zip(total, runs)]


def patient_clusters(spark: SparkSession, data_dir: str, k: int = CLUSTERS) -> DataFrame:
    """k-means clusters of patients by utilisation (best of several seeded runs), refined to a fixed point.

    All runs take their steps together, so the number of passes does not grow with the number of runs. The best run
    goes on until its centres rest, so every patient ends nearest to its own cluster's mean.
    """
    dealt = patient_profiles(spark, data_dir).persist()
    data = VectorAssembler(inputCols=PROFILE, outputCol="features").transform(dealt)
    # Without iterations, a fit only chooses the first centres, which depend on how the rows are dealt out.
    runs = [np.array(KMeans(k=k, seed=seed, maxIter=0).fit(data).clusterCenters()) for seed in CLUSTER_SEEDS]
    profiles = store_table(dealt, f"{run_dir(spark, 'patient_clusters')}/profiles")
    dealt.unpersist()
    going = list(range(len(runs)))
    for _ in range(RUN_STEPS):
        stepped = _next_centres(profiles, [runs[i] for i in going])
        rests = [np.abs(new - runs[i]).max() <= AT_REST for i, (_, new) in zip(going, stepped)]
        for i, (_, new) in zip(going, stepped):
            runs[i] = new
        going = [i for i, rest in zip(going, rests) if not rest]
        if not going:
            break
    costs = [cost for cost, _ in _next_centres(profiles, runs)]
    centres, moved = runs[costs.index(min(costs))], np.inf
    while moved > AT_REST:
        new = _next_centres(profiles, [centres])[0][1]
        centres, moved = new, np.abs(new - centres).max()
    return profiles.select("patient_id", _nearest(centres.tolist()).alias("cluster"))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and R-squared on held-out patients of a stand-in stay-length prediction.

    The stand-in predicts the mean stay of training encounters with the same
    admission type (the overall training mean for a type training never saw).
    """
    cur = current(spark, data_dir).where(F.col("patient_id").isNotNull() & F.col("discharge_time").isNotNull())
    rows = cur.select(
        hours_between("admit_time", "discharge_time").alias("y"),
        F.coalesce(norm_text("admission_type"), F.lit("none")).alias("t"),
        is_train_col("patient_id").alias("is_train"),
    )
    train = rows.where("is_train")
    overall = train.agg(F.avg("y")).first()[0]
    # One row per admission type seen in training.
    by_type = train.groupBy("t").agg(F.avg("y").alias("type_mean"))
    held = rows.where(~F.col("is_train")).join(by_type, "t", "left").select(
        "y", F.coalesce("type_mean", F.lit(overall)).alias("prediction")
    )
    return ev.regression_report(held, "y", "prediction")


REGRESSION_METRICS_SQL = f"""
WITH {CURRENT_CTE},
r AS (SELECT (epoch_us(discharge_time) - epoch_us(admit_time)) / 3600000000.0 AS y, coalesce(lower(trim(admission_type)), 'none') AS t,
        {TRAIN_HASH.format(key="patient_id")} % 100 < 80 AS is_train
      FROM cur WHERE patient_id IS NOT NULL AND discharge_time IS NOT NULL),
tm AS (SELECT t, avg(y) AS m FROM r WHERE is_train GROUP BY t),
h AS (SELECT r.y, coalesce(tm.m, (SELECT avg(y) FROM r WHERE is_train)) AS p FROM r LEFT JOIN tm ON tm.t = r.t WHERE NOT r.is_train)
SELECT count(*) AS n, sqrt(avg((p - y) * (p - y))) AS rmse, avg(abs(p - y)) AS mae,
  1 - sum((p - y) * (p - y)) / sum((y - (SELECT avg(y) FROM h)) * (y - (SELECT avg(y) FROM h))) AS r2
FROM h
"""
