"""Lab, diagnosis and data-quality jobs.

Each job takes a Spark session and the folder holding the raw tables, and
returns a DataFrame. The ``*_SQL`` constants state the same results in DuckDB
SQL over the raw tables; the test-suite checks the jobs against them.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresight.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, norm_code, norm_dx, parse_decimal
from caresight.operators.similarity import similar_pairs, smallest_members
from caresight.operators.timeline import running_max
from caresight.plans.common import CURRENT_CTE, current, sql_year, table
from caresight.plans.records import lab_value, latest_lab_results, sql_norm_dx, sql_parse_decimal
from caresight.functions.columns import utc_year

SQL_LAB_VALUE = sql_parse_decimal("regexp_replace(trim(value_text), '^[<>]', '')")
LATEST_LABS_CTE = (
    "lab AS (SELECT * EXCLUDE (rn), " + SQL_LAB_VALUE + " AS value FROM (SELECT *, row_number() OVER "
    "(PARTITION BY result_id ORDER BY reported_at DESC) AS rn FROM lab_results) WHERE rn = 1)"
)


def lab_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest report of every lab result with its numeric value (null when not a number)."""
    return latest_lab_results(table(spark, data_dir, "lab_results")).withColumn("value", lab_value())


# ---------------------------------------------------------------------------
# Labs


def lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per encounter and test: count, first, last, minimum, maximum and mean numeric value."""
    labs = lab_values(spark, data_dir).where(F.col("value").isNotNull())
    when = F.struct("collected_at", "result_id")
    return labs.groupBy("encounter_id", "test_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("value", when).alias("first_value"),
        F.max_by("value", when).alias("last_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
    )


LAB_FEATURES_SQL = f"""
WITH {LATEST_LABS_CTE}, v AS (SELECT * FROM lab WHERE value IS NOT NULL)
SELECT encounter_id, test_code, count(*) AS n,
  arg_min(value, (collected_at, result_id)) AS first_value, arg_max(value, (collected_at, result_id)) AS last_value,
  min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM v GROUP BY encounter_id, test_code
"""


def abnormal_lab_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of numeric lab values outside the catalogue's normal range, per facility and test."""
    labs = lab_values(spark, data_dir).where(F.col("value").isNotNull()).select("encounter_id", "test_code", "value")
    ranges = table(spark, data_dir, "code_catalog").select(F.col("code").alias("test_code"), "ref_low", "ref_high")
    where = current(spark, data_dir).select("encounter_id", "facility_id")
    rows = labs.join(where, "encounter_id").join(ranges, "test_code", "left")
    return (
        rows.groupBy("facility_id", "test_code")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("value") < F.col("ref_low")).alias("n_low"),
            F.count_if(F.col("value") > F.col("ref_high")).alias("n_high"),
        )
        .withColumn("abnormal_rate", (F.col("n_low") + F.col("n_high")) / F.col("n"))
    )


ABNORMAL_LAB_RATES_SQL = f"""
WITH {CURRENT_CTE}, {LATEST_LABS_CTE}
SELECT c.facility_id, l.test_code, count(*) AS n,
  count(*) FILTER (WHERE l.value < k.ref_low) AS n_low, count(*) FILTER (WHERE l.value > k.ref_high) AS n_high,
  (count(*) FILTER (WHERE l.value < k.ref_low) + count(*) FILTER (WHERE l.value > k.ref_high)) / count(*) AS abnormal_rate
FROM lab l JOIN cur c ON c.encounter_id = l.encounter_id LEFT JOIN code_catalog k ON k.code = l.test_code
WHERE l.value IS NOT NULL GROUP BY c.facility_id, l.test_code
"""

GLUCOSE_TEST = "L-GLU"


def latest_before(
    queries: DataFrame,
    events: DataFrame,
    key: str,
    query_time: str,
    event_time: str,
    value,
    name: str,
    bucket_days: int = 30,
) -> DataFrame:
    """As-of join: for each query row, the greatest ``value`` of its key's events strictly before ``query_time``.

    ``value`` is a struct whose first field is the event time (so "greatest"
    means "latest"). Queries and events are merged into one timeline per key
    and read with a running maximum that is windowed per key and time
    bucket, so a key with very many events is spread over many tasks.
    """
    q = queries.select(
        "*",
        F.unix_micros(query_time).alias("_t"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast(events.select(value.alias("v")).schema["v"].dataType).alias("_val"),
    )
    e = events.select(
        F.col(key),
        *[F.lit(None).cast(q.schema[c].dataType).alias(c) for c in queries.columns if c != key],
        F.unix_micros(event_time).alias("_t"),
        F.lit(1).alias("_kind"),
        value.alias("_val"),
    )
    merged = q.unionByName(e)
    bucket = F.floor(F.col("_t") / F.lit(bucket_days * MICROS_PER_DAY))
    # Queries sort before events at the same instant, so only strictly earlier events count.
    found = running_max(merged, key, bucket, [F.col("_t"), F.col("_kind")], F.col("_val"), name)
    return found.where(F.col("_kind") == 0).select(*queries.columns, name)


def lab_as_of_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """The patient's latest glucose value reported before each admission, from any earlier stay."""
    encounters = current(spark, data_dir).where(F.col("patient_id").isNotNull()).select(
        "encounter_id", "patient_id", "admit_time"
    )
    glucose = lab_values(spark, data_dir).where((F.col("test_code") == GLUCOSE_TEST) & F.col("value").isNotNull())
    reading = F.struct(F.col("reported_at"), F.col("result_id"), F.col("value"))
    found = latest_before(encounters, glucose, "patient_id", "admit_time", "reported_at", reading, "g")
    return found.select(
        "encounter_id",
        F.col("g.value").alias("glucose"),
        F.col("g.reported_at").alias("glucose_reported_at"),
        ((F.unix_micros("admit_time") - F.unix_micros("g.reported_at")) / F.lit(MICROS_PER_HOUR)).alias("hours_before"),
    )


LAB_AS_OF_ADMISSION_SQL = f"""
WITH {CURRENT_CTE}, {LATEST_LABS_CTE},
g AS (SELECT patient_id, result_id, reported_at, value FROM lab WHERE test_code = 'L-GLU' AND value IS NOT NULL),
c AS (SELECT encounter_id, patient_id, admit_time FROM cur WHERE patient_id IS NOT NULL),
m AS (SELECT c.encounter_id, g.value, g.reported_at, c.admit_time,
        row_number() OVER (PARTITION BY c.encounter_id ORDER BY g.reported_at DESC, g.result_id DESC) AS rn
      FROM c JOIN g ON g.patient_id = c.patient_id AND g.reported_at < c.admit_time)
SELECT c.encounter_id, m.value AS glucose, m.reported_at AS glucose_reported_at,
  (epoch_us(c.admit_time) - epoch_us(m.reported_at)) / 3600000000.0 AS hours_before
FROM c LEFT JOIN m ON m.encounter_id = c.encounter_id AND m.rn = 1
"""

LAB_QUANTILES = [0.05, 0.5, 0.95]
QUANTILE_ACCURACY = 10_000


def approx_lab_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each test's numeric values (bounded-memory sketch)."""
    labs = latest_lab_results(table(spark, data_dir, "lab_results")).withColumn(
        "value", parse_decimal("value_text")
    ).where(F.col("value").isNotNull())
    return (
        labs.groupBy("test_code")
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("value", LAB_QUANTILES, QUANTILE_ACCURACY).alias("q"))
        .select("test_code", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95"))
    )


# ---------------------------------------------------------------------------
# Diagnoses


def diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (encounter, normalised code) pairs, null codes dropped."""
    dx = table(spark, data_dir, "diagnoses").where(F.col("code").isNotNull())
    return dx.select("encounter_id", norm_dx("code").alias("code")).distinct()


def diagnosis_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct diagnosis codes per encounter in each clinical category ('unknown' if uncatalogued)."""
    cats = table(spark, data_dir, "code_catalog").select("code", "category")
    rows = diagnosis_codes(spark, data_dir).join(cats, "code", "left")
    return rows.groupBy("encounter_id", F.coalesce("category", F.lit("unknown")).alias("category")).agg(
        F.count(F.lit(1)).alias("n_codes")
    )


DX_CODES_CTE = f"dxc AS (SELECT DISTINCT encounter_id, {sql_norm_dx('code')} AS code FROM diagnoses WHERE code IS NOT NULL)"

DIAGNOSIS_CATEGORY_COUNTS_SQL = f"""
WITH {DX_CODES_CTE}
SELECT d.encounter_id, coalesce(k.category, 'unknown') AS category, count(*) AS n_codes
FROM dxc d LEFT JOIN code_catalog k ON k.code = d.code GROUP BY ALL
"""

# Clinical categories that mark an encounter as high risk.
HIGH_RISK_CATEGORIES = ["circulatory", "renal", "endocrine", "neoplasm"]


def comorbidity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per encounter: distinct known categories, any high-risk category, and distinct unknown codes."""
    cats = table(spark, data_dir, "code_catalog").select("code", "category")
    encounters = table(spark, data_dir, "diagnoses").select("encounter_id").distinct()
    rows = diagnosis_codes(spark, data_dir).join(cats, "code", "left")
    per = rows.groupBy("encounter_id").agg(
        F.count_distinct("category").alias("n_categories"),
        F.max(F.col("category").isin(*HIGH_RISK_CATEGORIES)).alias("high_risk"),
        F.count_if(F.col("category").isNull()).alias("n_unknown"),
    )
    return encounters.join(per, "encounter_id", "left").select(
        "encounter_id",
        F.coalesce("n_categories", F.lit(0)).cast("long").alias("n_categories"),
        F.coalesce("high_risk", F.lit(False)).alias("high_risk"),
        F.coalesce("n_unknown", F.lit(0)).cast("long").alias("n_unknown"),
    )


COMORBIDITY_COUNT_SQL = f"""
WITH {DX_CODES_CTE}, r AS (SELECT d.encounter_id, d.code, k.category FROM dxc d LEFT JOIN code_catalog k ON k.code = d.code),
e AS (SELECT DISTINCT encounter_id FROM diagnoses)
SELECT e.encounter_id, count(DISTINCT r.category) AS n_categories,
  coalesce(bool_or(r.category IN ('circulatory', 'renal', 'endocrine', 'neoplasm')), false) AS high_risk,
  count(r.code) FILTER (WHERE r.category IS NULL) AS n_unknown
FROM e LEFT JOIN r ON r.encounter_id = e.encounter_id GROUP BY e.encounter_id
"""

TOP_DIAGNOSES = 10


def top_diagnoses_by_facility(spark: SparkSession, data_dir: str, k: int = TOP_DIAGNOSES) -> DataFrame:
    """The ``k`` most frequent principal diagnoses per facility and admission year."""
    cur = current(spark, data_dir).select("facility_id", utc_year("admit_time").alias("year"), norm_dx("primary_dx").alias("code"))
    counts = cur.where(F.col("code").isNotNull()).groupBy("facility_id", "year", "code").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("facility_id", "year").orderBy(F.col("n").desc(), F.col("code").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("facility_id", F.col("year").cast("int").alias("year"), F.col("rank").cast("int").alias("rank"), "code", "n")
    )


TOP_DIAGNOSES_BY_FACILITY_SQL = f"""
WITH {CURRENT_CTE},
c AS (SELECT facility_id, {sql_year("admit_time")} AS year, {sql_norm_dx("primary_dx")} AS code, count(*) AS n
      FROM cur WHERE primary_dx IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY facility_id, year ORDER BY n DESC, code) AS rank FROM c)
SELECT facility_id, CAST(year AS INTEGER) AS year, CAST(rank AS INTEGER) AS rank, code, n FROM r WHERE rank <= 10
"""

MIN_PAIR_SUPPORT = 0.002


def diagnosis_pairs(spark: SparkSession, data_dir: str, min_support: float = MIN_PAIR_SUPPORT) -> DataFrame:
    """Frequent ordered pairs of diagnosis codes on the same encounter, with support, confidence and lift.

    Frequent itemsets come from Spark's parallel FP-growth, which never lists
    every pair of codes inside an encounter: only items that are frequent on
    their own are kept, and conditional trees are mined in parallel.
    """
    baskets = diagnosis_codes(spark, data_dir).groupBy("encounter_id").agg(F.collect_set("code").alias("items"))
    n = baskets.count()
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=0.0).fit(baskets)
    sets = model.freqItemsets
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("code"), F.col("freq").alias("n_code"))
    pairs = sets.where(F.size("items") == 2).select(
        F.explode(
            F.array(
                F.struct(F.col("items")[0].alias("a"), F.col("items")[1].alias("b"), F.col("freq").alias("n_both")),
                F.struct(F.col("items")[1].alias("a"), F.col("items")[0].alias("b"), F.col("freq").alias("n_both")),
            )
        ).alias("p")
    ).select("p.*")
    out = pairs.join(singles.withColumnRenamed("code", "a").withColumnRenamed("n_code", "n_a"), "a").join(
        singles.withColumnRenamed("code", "b").withColumnRenamed("n_code", "n_b"), "b"
    )
    return out.select(
        F.col("a").alias("antecedent"),
        F.col("b").alias("consequent"),
        F.col("n_both").cast("long").alias("n_both"),
        (F.col("n_both") / F.lit(n)).alias("support"),
        (F.col("n_both") / F.col("n_a")).alias("confidence"),
        ((F.col("n_both") / F.col("n_a")) / (F.col("n_b") / F.lit(n))).alias("lift"),
    )


DIAGNOSIS_PAIRS_SQL = f"""
WITH {DX_CODES_CTE}, n AS (SELECT count(DISTINCT encounter_id) AS n FROM dxc),
c AS (SELECT code, count(*) AS nc FROM dxc GROUP BY code),
p AS (SELECT a.code AS antecedent, b.code AS consequent, count(*) AS n_both FROM dxc a JOIN dxc b
      ON a.encounter_id = b.encounter_id AND a.code <> b.code GROUP BY ALL)
SELECT p.antecedent, p.consequent, p.n_both, p.n_both / n.n AS support, p.n_both / ca.nc AS confidence,
  (p.n_both / ca.nc) / (cb.nc / n.n) AS lift
FROM p, n, c ca, c cb WHERE ca.code = p.antecedent AND cb.code = p.consequent AND p.n_both >= 0.002 * n.n
"""


LEAST_PATIENTS, LEAST_SHARE = 5, 0.01


def frequent_sequences(stays: DataFrame, least: int = LEAST_PATIENTS, share: float = LEAST_SHARE) -> DataFrame:
    """``pattern, n_patients, support``: what at least ``least`` patients and a ``share`` of all show over successive stays.

    ``stays`` has ``patient_id, admit_time, encounter_id, codes`` (a set). A pattern lists two or more code sets, each
    contained in a later stay than the one before. Patterns grow code by code from frequent shorter ones, so only
    what can still be frequent is ever counted.
    """
    in_order = F.array_sort(F.collect_list(F.struct("admit_time", "encounter_id", "codes")))
    histories = stays.groupBy("patient_id").agg(in_order.alias("stays")).select(F.col("stays.codes").alias("sequence")).persist()
    n = histories.count()
    # A little less than wanted, against rounding; the exact limits follow.
    wanted = max(least / max(n, 1), share) * (1 - 1e-9)
    longest = 2**31 - 1
    found = PrefixSpan(minSupport=min(wanted, 1.0), maxPatternLength=longest, sequenceCol="sequence").findFrequentSequentialPatterns(histories)
    kept = found.where((F.size("sequence") > 1) & (F.col("freq") >= least) & (F.col("freq") >= share * n - 1e-9))
    return kept.select(
        F.transform("sequence", lambda codes: F.array_sort(codes)).alias("pattern"), F.col("freq").alias("n_patients"), (F.col("freq") / F.lit(n)).alias("support")
    )


def diagnosis_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which diagnoses tend to follow which over a patient's successive stays."""
    stays = current(spark, data_dir).where(F.col("patient_id").isNotNull()).select("encounter_id", "patient_id", "admit_time")
    codes = diagnosis_codes(spark, data_dir).groupBy("encounter_id").agg(F.collect_set("code").alias("codes"))
    return frequent_sequences(stays.join(codes, "encounter_id"))


SIMILAR_JACCARD = 0.5
NEIGHBOURS = 5


def similar_patients(spark: SparkSession, data_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """For each patient, up to ``k`` others whose diagnosis-code sets have Jaccard similarity of at least 0.5.

    Patients with identical code sets are one node (similarity 1 among them).
    Distinct sets are joined exactly on their rarest codes, and each set keeps
    its ``k + 1`` best partners (highest similarity, then lowest patient id).
    A patient's neighbours are that list without the patient.
    """
    cur = current(spark, data_dir).where(F.col("patient_id").isNotNull()).select("encounter_id", "patient_id")
    codes = diagnosis_codes(spark, data_dir).join(cur, "encounter_id").select("patient_id", "code").distinct()
    per_patient = codes.groupBy("patient_id").agg(F.array_sort(F.collect_set("code")).alias("items"))
    sets = per_patient.groupBy("items").agg(F.min("patient_id").alias("set_id"))
    members = per_patient.join(sets, "items").select("set_id", "patient_id")
    firsts = smallest_members(members, "set_id", "patient_id", k + 1)
    pairs = similar_pairs(sets, "set_id", "items", SIMILAR_JACCARD)
    ways = F.inline(F.array(F.struct("a", "b", "jaccard"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "jaccard")))
    # The best patients are in the best sets, so no more than ``k + 1`` partners of a set are kept.
    nearest = Window.partitionBy("a").orderBy(F.col("jaccard").desc(), F.col("b").asc())
    partners = pairs.select(ways).withColumn("_r", F.row_number().over(nearest)).where(F.col("_r") <= k + 1).drop("_r")
    offered = (
        partners.join(firsts.withColumnRenamed("set_id", "b"), "b")
        .select(F.col("a").alias("set_id"), F.col("patient_id").alias("neighbour_id"), "jaccard")
        .unionByName(firsts.select("set_id", F.col("patient_id").alias("neighbour_id"), F.lit(1.0).alias("jaccard")))
    )
    best = Window.partitionBy("set_id").orderBy(F.col("jaccard").desc(), F.col("neighbour_id").asc())
    shortlist = (
        offered.withColumn("_r", F.row_number().over(best))
        .where(F.col("_r") <= k + 1)
        .groupBy("set_id")
        .agg(F.array_sort(F.collect_list(F.struct(F.col("_r"), F.col("neighbour_id"), F.col("jaccard")))).alias("cands"))
    )
    listed = members.join(shortlist, "set_id").select(
        "patient_id",
        F.slice(F.filter("cands", lambda c: c["neighbour_id"] != F.col("patient_id")), 1, k).alias("cands"),
    )
    return listed.select("patient_id", F.explode("cands").alias("c")).select(
        "patient_id", F.col("c.neighbour_id").alias("neighbour_id"), F.col("c.jaccard").alias("jaccard")
    )


# ---------------------------------------------------------------------------
# Data quality


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes used in diagnoses, visits and charge lines that the code catalogue does not know."""
    used = (
        table(spark, data_dir, "diagnoses").select(F.lit("diagnoses").alias("source_table"), norm_dx("code").alias("code"))
        .unionByName(table(spark, data_dir, "visits").select(F.lit("visits").alias("source_table"), norm_dx("primary_dx").alias("code")))
        .unionByName(table(spark, data_dir, "charge_lines").select(F.lit("charge_lines").alias("source_table"), norm_code("code").alias("code")))
        .where(F.col("code").isNotNull())
    )
    known = table(spark, data_dir, "code_catalog").select("code")
    return used.join(known, "code", "left_anti").groupBy("source_table", "code").agg(F.count(F.lit(1)).alias("n_rows"))


UNKNOWN_CODES_SQL = f"""
WITH u AS (SELECT 'diagnoses' AS source_table, {sql_norm_dx("code")} AS code FROM diagnoses
           UNION ALL SELECT 'visits', {sql_norm_dx("primary_dx")} FROM visits
           UNION ALL SELECT 'charge_lines', upper(trim(code)) FROM charge_lines)
SELECT source_table, code, count(*) AS n_rows FROM u
WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM code_catalog) GROUP BY ALL
"""


def orphan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose encounter, patient or reversed line is missing from its parent table.

    All six checks share one anti-join: each child value is tagged with the
    kind of parent it names, and parents are the distinct keys of each kind.
    """
    def child(name: str, column: str, ref: str) -> DataFrame:
        return table(spark, data_dir, name).where(F.col(column).isNotNull()).select(
            F.lit(name).alias("source_table"), F.lit(column).alias("column_name"), F.lit(ref).alias("ref"), F.col(column).alias("value")
        )

    children = (
        child("diagnoses", "encounter_id", "encounter")
        .unionByName(child("charge_lines", "encounter_id", "encounter"))
        .unionByName(child("lab_results", "encounter_id", "encounter"))
        .unionByName(child("visits", "patient_id", "patient"))
        .unionByName(child("lab_results", "patient_id", "patient"))
        .unionByName(child("charge_lines", "reverses_line_id", "line"))
    )
    parents = (
        table(spark, data_dir, "visits").select(F.lit("encounter").alias("ref"), F.col("encounter_id").alias("value"))
        .unionByName(table(spark, data_dir, "patients").select(F.lit("patient").alias("ref"), F.col("patient_id").alias("value")))
        .unionByName(table(spark, data_dir, "charge_lines").select(F.lit("line").alias("ref"), F.col("line_id").alias("value")))
        .distinct()
    )
    orphans = children.join(parents, ["ref", "value"], "left_anti")
    return orphans.groupBy("source_table", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("value").alias("n_distinct")
    )


ORPHAN_RECORDS_SQL = """
WITH o AS (
  SELECT 'diagnoses' AS source_table, 'encounter_id' AS column_name, encounter_id AS v FROM diagnoses WHERE encounter_id NOT IN (SELECT encounter_id FROM visits)
  UNION ALL SELECT 'charge_lines', 'encounter_id', encounter_id FROM charge_lines WHERE encounter_id NOT IN (SELECT encounter_id FROM visits)
  UNION ALL SELECT 'lab_results', 'encounter_id', encounter_id FROM lab_results WHERE encounter_id NOT IN (SELECT encounter_id FROM visits)
  UNION ALL SELECT 'visits', 'patient_id', patient_id FROM visits WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients)
  UNION ALL SELECT 'lab_results', 'patient_id', patient_id FROM lab_results WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients)
  UNION ALL SELECT 'charge_lines', 'reverses_line_id', reverses_line_id FROM charge_lines WHERE reverses_line_id IS NOT NULL AND reverses_line_id NOT IN (SELECT line_id FROM charge_lines))
SELECT source_table, column_name, count(*) AS n_rows, count(DISTINCT v) AS n_distinct FROM o GROUP BY ALL
"""

PROFILED_CHARGE_COLUMNS = ["quantity", "unit_price", "amount"]


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, nulls, distinct values, range, mean and spread of each numeric charge-line column."""
    lines = table(spark, data_dir, "charge_lines").select(*PROFILED_CHARGE_COLUMNS)
    long = lines.unpivot([], PROFILED_CHARGE_COLUMNS, "column_name", "v")
    return long.groupBy("column_name").agg(
        F.count("v").alias("n"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
        F.count_distinct("v").alias("distinct_values"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"),
    )


PROFILE_COLUMNS_SQL = """
WITH l AS (SELECT 'quantity' AS column_name, quantity AS v FROM charge_lines
           UNION ALL SELECT 'unit_price', unit_price FROM charge_lines UNION ALL SELECT 'amount', amount FROM charge_lines)
SELECT column_name, count(v) AS n, count(*) FILTER (WHERE v IS NULL) AS nulls, count(DISTINCT v) AS distinct_values,
  min(v) AS min_value, max(v) AS max_value, avg(v) AS mean, stddev_samp(v) AS stddev
FROM l GROUP BY column_name
"""
