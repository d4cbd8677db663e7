"""Feature preparation learned from training patients only.

Statistics used to transform features (category vocabularies, means,
standard deviations, ranges) are learned from training patients and then
applied to every row, so held-out patients never influence them. The split is
the repeatable patient hash of :func:`caresight.functions.columns.is_train_col`.
"""

from __future__ import annotations

from pyspark.ml.feature import Imputer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.functions.columns import hours_between, is_train_col, norm_code, norm_text, parse_decimal, utc_day, whole_years
from caresight.operators.encounters import history
from caresight.plans.common import CURRENT_CTE, DAY_US, TRAIN_HASH, current, sql_day, sql_hours, table
from caresight.plans.encounters import SQL_AGE
from caresight.plans.records import sql_parse_decimal

MISSING_TYPE = "(missing)"


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index admission type by the training values in code-point order; unseen values get the next index."""
    cur = current(spark, data_dir).where(F.col("patient_id").isNotNull())
    rows = cur.select(
        "encounter_id",
        F.coalesce(norm_text("admission_type"), F.lit(MISSING_TYPE)).alias("admission_type"),
        is_train_col("patient_id").alias("is_train"),
    )
    indexer = StringIndexer(
        inputCol="admission_type", outputCol="type_index", stringOrderType="alphabetAsc", handleInvalid="keep"
    ).fit(rows.where("is_train"))
    return indexer.transform(rows).select("encounter_id", "admission_type", F.col("type_index").cast("int").alias("type_index"))


ENCODE_CATEGORICALS_SQL = f"""
WITH {CURRENT_CTE},
r AS (SELECT encounter_id, coalesce(lower(trim(admission_type)), '(missing)') AS t, {TRAIN_HASH.format(key="patient_id")} % 100 < 80 AS is_train
      FROM cur WHERE patient_id IS NOT NULL),
v AS (SELECT t, CAST(row_number() OVER (ORDER BY t) - 1 AS INTEGER) AS i FROM (SELECT DISTINCT t FROM r WHERE is_train))
SELECT r.encounter_id, r.t AS admission_type, coalesce(v.i, CAST((SELECT count(*) FROM v) AS INTEGER)) AS type_index
FROM r LEFT JOIN v ON v.t = r.t
"""


def stay_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current encounters with a patient and a discharge, with stay length and split."""
    cur = current(spark, data_dir).where(F.col("patient_id").isNotNull() & F.col("discharge_time").isNotNull())
    return cur.withColumn("los_hours", hours_between("admit_time", "discharge_time")).withColumn(
        "is_train", is_train_col("patient_id")
    )


def scale_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stay length standardised and min-max scaled with statistics of training encounters."""
    rows = stay_rows(spark, data_dir)
    stats = rows.where("is_train").agg(
        F.avg("los_hours").alias("m"),
        F.stddev_samp("los_hours").alias("s"),
        F.min("los_hours").alias("lo"),
        F.max("los_hours").alias("hi"),
    ).first()
    los = F.col("los_hours")
    return rows.select(
        "encounter_id",
        "los_hours",
        F.try_divide(los - F.lit(stats["m"]), F.lit(stats["s"])).alias("los_z"),
        F.try_divide(los - F.lit(stats["lo"]), F.lit(stats["hi"]) - F.lit(stats["lo"])).alias("los_minmax"),
    )


STAYS_CTE = (
    CURRENT_CTE
    + f", st AS (SELECT *, {sql_hours('admit_time', 'discharge_time')} AS los_hours, "
    + TRAIN_HASH.format(key="patient_id")
    + " % 100 < 80 AS is_train FROM cur WHERE patient_id IS NOT NULL AND discharge_time IS NOT NULL)"
)

SCALE_NUMERIC_SQL = f"""
WITH {STAYS_CTE},
s AS (SELECT avg(los_hours) AS m, stddev_samp(los_hours) AS s, min(los_hours) AS lo, max(los_hours) AS hi FROM st WHERE is_train)
SELECT encounter_id, los_hours, (los_hours - m) / s AS los_z, (los_hours - lo) / (hi - lo) AS los_minmax FROM st, s
"""


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing weight filled with the mean weight of training encounters (held-out rows never move it)."""
    cur = current(spark, data_dir).where(F.col("patient_id").isNotNull())
    rows = cur.select(
        "encounter_id", parse_decimal("weight_text").alias("weight"), is_train_col("patient_id").alias("is_train")
    )
    imputer = Imputer(inputCols=["weight"], outputCols=["weight_kg"], strategy="mean").fit(rows.where("is_train"))
    return imputer.transform(rows).select("encounter_id", "weight_kg", F.col("weight").isNull().alias("imputed"))


IMPUTE_MISSING_SQL = f"""
WITH {CURRENT_CTE},
r AS (SELECT encounter_id, {sql_parse_decimal("weight_text")} AS w, {TRAIN_HASH.format(key="patient_id")} % 100 < 80 AS is_train
      FROM cur WHERE patient_id IS NOT NULL),
m AS (SELECT avg(w) AS m FROM r WHERE is_train)
SELECT encounter_id, coalesce(w, m) AS weight_kg, w IS NULL AS imputed FROM r, m
"""


def distinct_code_counts(diagnoses: DataFrame) -> DataFrame:
    """Distinct non-null diagnosis codes per encounter (trimmed, upper-cased)."""
    return (
        diagnoses.where(F.col("code").isNotNull())
        .groupBy("encounter_id")
        .agg(F.count_distinct(norm_code("code")).alias("n_diagnoses"))
    )


ASSEMBLED_SLOTS = ["age_years", "los_hours", "prior_visits_365", "n_diagnoses"]


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One numeric array per discharged encounter in a fixed, named slot order; missing values are NaN."""
    cur = current(spark, data_dir)
    stays = cur.where(F.col("patient_id").isNotNull() & F.col("discharge_time").isNotNull())
    prior = history(cur).select("encounter_id", "prior_visits_365")
    births = table(spark, data_dir, "patients").select("patient_id", "birth_date")
    dx = distinct_code_counts(table(spark, data_dir, "diagnoses"))
    rows = (
        stays.join(births, "patient_id", "left")
        .join(prior, "encounter_id", "left")
        .join(dx, "encounter_id", "left")
        .select(
            "encounter_id",
            whole_years("birth_date", utc_day("admit_time")).cast("double").alias("age_years"),
            hours_between("admit_time", "discharge_time").alias("los_hours"),
            F.col("prior_visits_365").cast("double").alias("prior_visits_365"),
            F.coalesce("n_diagnoses", F.lit(0)).cast("double").alias("n_diagnoses"),
        )
    )
    assembler = VectorAssembler(inputCols=ASSEMBLED_SLOTS, outputCol="v", handleInvalid="keep")
    return assembler.transform(rows).select(
        "encounter_id",
        vector_to_array("v").alias("features"),
        F.array(*[F.lit(s) for s in ASSEMBLED_SLOTS]).alias("slot_names"),
    )


ASSEMBLE_FEATURES_SQL = f"""
WITH {CURRENT_CTE},
k AS (SELECT * FROM cur WHERE patient_id IS NOT NULL),
dx AS (SELECT encounter_id, count(DISTINCT upper(trim(code))) AS n FROM diagnoses WHERE code IS NOT NULL GROUP BY 1),
c AS (SELECT * FROM k WHERE discharge_time IS NOT NULL)
SELECT c.encounter_id,
  [coalesce(CAST({SQL_AGE.format(day=sql_day("c.admit_time"))} AS DOUBLE), 'NaN'::DOUBLE),
   {sql_hours("c.admit_time", "c.discharge_time")},
   CAST((SELECT count(*) FROM k o WHERE o.patient_id = c.patient_id AND o.encounter_id <> c.encounter_id
     AND epoch_us(o.admit_time) >= epoch_us(c.admit_time) - 365 * {DAY_US} AND o.admit_time < c.admit_time) AS DOUBLE),
   CAST(coalesce(dx.n, 0) AS DOUBLE)] AS features,
  ['age_years', 'los_hours', 'prior_visits_365', 'n_diagnoses'] AS slot_names
FROM c LEFT JOIN patients p ON p.patient_id = c.patient_id LEFT JOIN dx ON dx.encounter_id = c.encounter_id
"""


def train_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of stay length on the number of diagnoses, fitted on training encounters."""
    rows = stay_rows(spark, data_dir).where("is_train")
    dx = distinct_code_counts(table(spark, data_dir, "diagnoses"))
    xy = rows.join(dx, "encounter_id", "left").select(
        F.coalesce("n_diagnoses", F.lit(0)).cast("double").alias("x"), F.col("los_hours").alias("y")
    )
    return xy.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
    )


TRAIN_REGRESSOR_SQL = f"""
WITH {STAYS_CTE},
dx AS (SELECT encounter_id, count(DISTINCT upper(trim(code))) AS n FROM diagnoses WHERE code IS NOT NULL GROUP BY 1),
xy AS (SELECT CAST(coalesce(dx.n, 0) AS DOUBLE) AS x, st.los_hours AS y FROM st LEFT JOIN dx ON dx.encounter_id = st.encounter_id WHERE st.is_train)
SELECT count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, regr_r2(y, x) AS r2 FROM xy
"""
