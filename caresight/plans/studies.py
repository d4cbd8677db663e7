"""Studies on the readmission cohort: comparing outcomes of similar patients, and data for outside researchers."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresight.functions.columns import MICROS_PER_DAY, hours_between, norm_text, utc_day, utc_month, whole_years
from caresight.operators.encounters import labelled_with_history, readmission_labels
from caresight.operators.matching import log_step, matched_pairs
from caresight.operators.timeline import number_rows
from caresight.plans.common import COHORT_CTE, DAY_US, HOUR_US, current, sql_day, table
from caresight.plans.encounters import SQL_AGE
from caresight.plans.models import nb_slots
from caresight.plans.records import clean_patient_rows, sql_norm_dx
from caresight.sources.sinks import run_dir, store_table, write_table

# ---------------------------------------------------------------------------
# Outcomes of similar patients after different discharges

CASES, CONTROLS = "skilled nursing", "home"
#: Ages of a pair differ by at most so many years.
AGE_REACH = 5


def discharge_pairs(cohort: DataFrame, patients: DataFrame, catalog: DataFrame, folder: str) -> DataFrame:
    """``encounter_id, label, control_id, control_label``: stays that ended in a nursing home, each with a similar one that ended at home.

    Pairs share the admission type and the diagnosis group. Within these limits, length of stay and earlier
    visits are balanced. Labels are looked up only once the pairs stand.
    """
    people = patients.select("patient_id", "birth_date")
    disposition = norm_text("discharge_disposition")
    described = nb_slots(cohort.where(disposition.isin(CASES, CONTROLS)), catalog).join(people, "patient_id", "left").select(
        F.col("encounter_id").alias("id"),
        (disposition == CASES).alias("is_case"),
        F.col("slots")[0].alias("admission"),
        F.col("slots")[1].alias("diagnosis"),
        whole_years("birth_date", utc_day("admit_time")).alias("age"),
        F.array(log_step(hours_between("admit_time", "discharge_time") / 24), log_step(F.col("prior_visits_365").cast("double"))).alias("step"),
        "label",
    )
    rows = store_table(described, f"{folder}/rows")
    pairs = matched_pairs(rows.drop("label"), ["admission", "diagnosis"], AGE_REACH)
    cases = rows.select(F.col("id").alias("case_id"), "label")
    controls = rows.select(F.col("id").alias("control_id"), F.col("label").alias("control_label"))
    return pairs.join(cases, "case_id").join(controls, "control_id").select(F.col("case_id").alias("encounter_id"), "label", "control_id", "control_label")


def matched_discharge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do patients sent to skilled nursing return more often than similar ones sent home? Also writes both rates and their difference."""
    folder = run_dir(spark, "matched_discharge_outcomes")
    cohort = labelled_with_history(current(spark, data_dir))
    pairs = discharge_pairs(cohort, table(spark, data_dir, "patients"), table(spark, data_dir, "code_catalog"), folder)
    stored = store_table(pairs, f"{folder}/pairs")
    rates = stored.agg(F.count(F.lit(1)).alias("pairs"), F.avg("label").alias("case_rate"), F.avg("control_label").alias("control_rate"))
    write_table(rates.withColumn("difference", F.col("case_rate") - F.col("control_rate")), f"{folder}/rates")
    return stored


# ---------------------------------------------------------------------------
# Stays for outside researchers

#: Nobody is described more closely than so many patients share.
LEAST_GROUP = 10
SHARED_TRAITS = ["sex", "age_band", "postal_area"]


def keyed_hash(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text as lowercase hex: without the secret, nobody can tell which value it came from."""
    key = secret.encode()
    if not 16 <= len(key) <= 64:
        raise ValueError("the secret must have 16 to 64 bytes")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def coarser_traits(people: DataFrame, least: int = LEAST_GROUP) -> DataFrame:
    """``people`` with traits removed until at least ``least`` share what remains; those for whom this fails are left out.

    Members of small groups lose the postal area, then the age band, then the sex. This is decided on the number of
    people per combination, of which there are a few hundred at most.
    """
    kept = [F.col(c).alias(f"kept_{c}") for c in SHARED_TRAITS]
    groups = people.groupBy(*SHARED_TRAITS).agg(F.count(F.lit(1)).alias("n")).select("*", *kept)
    size = F.sum("n").over(Window.partitionBy(*[f"kept_{c}" for c in SHARED_TRAITS]))
    for trait in reversed(SHARED_TRAITS):
        groups = groups.withColumn("size", size).withColumn(f"kept_{trait}", F.when(F.col("size") >= least, F.col(f"kept_{trait}")))
    groups = groups.withColumn("size", size).where(F.col("size") >= least)
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"g.{c}")) for c in SHARED_TRAITS]
    rest = [F.col(f"p.{c}") for c in people.columns if c not in SHARED_TRAITS]
    return people.alias("p").join(groups.alias("g"), same).select(*rest, *[F.col(f"g.kept_{c}").alias(c) for c in SHARED_TRAITS])


def extract_stays(visits: DataFrame, patients: DataFrame, catalog: DataFrame, secret: str) -> DataFrame:
    """One row per stay of a known patient, without identifiers, dates or traits that few patients share.

    ``visits`` holds the current encounters. Stays are numbered per patient and dated from the patient's first one.
    """
    known = visits.where(F.col("patient_id").isNotNull())
    firsts = known.groupBy("patient_id").agg(F.min("admit_time").alias("first_admit"))
    register = clean_patient_rows(patients).select("patient_id", "sex", F.substring("postal_code", 1, 1).alias("postal_area"))
    born = patients.select("patient_id", "birth_date")
    years = whole_years("birth_date", utc_day("first_admit"))
    people = firsts.join(register, "patient_id", "left").join(born, "patient_id", "left").select(
        "patient_id", "first_admit", "sex", (F.floor(years / 10) * 10).cast("int").alias("age_band"), "postal_area"
    )
    labels = readmission_labels(visits).select("encounter_id", F.col("label").cast("int").alias("label"))
    numbered = number_rows(known, ["patient_id"], utc_month("admit_time"), [F.col("admit_time"), F.col("encounter_id")], "stay_no")
    stays = nb_slots(numbered, catalog).join(labels, "encounter_id", "left").join(coarser_traits(people), "patient_id")
    since_first = F.unix_micros("admit_time") - F.unix_micros("first_admit")
    return stays.select(
        keyed_hash(F.col("patient_id").cast("string"), secret).alias("person_key"),
        F.col("stay_no").cast("int").alias("stay_no"),
        F.floor(since_first / MICROS_PER_DAY).cast("int").alias("days_since_first"),
        F.floor(hours_between("admit_time", "discharge_time")).cast("int").alias("los_hours"),
        norm_text("admission_type").alias("admission_type"),
        F.substring_index(F.col("slots")[1], "category=", -1).alias("dx_category"),
        "label",
        *SHARED_TRAITS,
    )


def research_extract(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """Write stays and readmission labels for outside researchers, who cannot tell from them who the patients are.

    Person keys of two extracts agree only if both get the same ``secret``; by default each extract has a new one,
    which is not kept. The secret is part of the query plan, so Spark's event logs need the protection of the source data.
    """
    secret = secret or secrets.token_hex(32)
    visits = store_table(current(spark, data_dir), f"{run_dir(spark, 'research_extract_source')}/visits")
    stays = extract_stays(visits, table(spark, data_dir, "patients"), table(spark, data_dir, "code_catalog"), secret)
    # Sorted by the key, so that the order of rows tells nothing about the order of the source.
    ordered = stays.repartition("person_key").sortWithinPartitions("person_key", "stay_no")
    return store_table(ordered, f"{run_dir(spark, 'research_extract')}/stays")


# The same rows stated in DuckDB SQL, with the patient in place of the key that only the secret gives.
EXTRACTED_STAYS_SQL = f"""
WITH {COHORT_CTE},
stay AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY admit_time, encounter_id) AS stay_no,
         min(admit_time) OVER (PARTITION BY patient_id) AS first_admit
  FROM cur WHERE patient_id IS NOT NULL
), person AS (
  SELECT c.patient_id, CASE WHEN lower(trim(p.sex)) IN ('f', 'female') THEN 'F' WHEN lower(trim(p.sex)) IN ('m', 'male') THEN 'M' END AS sex,
         {SQL_AGE.format(day=sql_day("c.admit_time"))} // 10 * 10 AS band,
         CASE WHEN regexp_full_match(trim(p.postal_code), '[0-9]{{5}}') THEN trim(p.postal_code)[1] END AS area
  FROM stay c LEFT JOIN patients p ON p.patient_id = c.patient_id WHERE stay_no = 1
), one AS (SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY sex, band, area) >= 10 THEN area END AS area) FROM person),
two AS (SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY sex, band, area) >= 10 THEN band END AS band) FROM one),
three AS (SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY sex, band, area) >= 10 THEN sex END AS sex) FROM two),
four AS (SELECT *, count(*) OVER (PARTITION BY sex, band, area) AS size FROM three)
SELECT s.patient_id, CAST(stay_no AS INTEGER) AS stay_no,
       CAST((epoch_us(s.admit_time) - epoch_us(first_admit)) // {DAY_US} AS INTEGER) AS days_since_first,
       CAST(floor((epoch_us(s.discharge_time) - epoch_us(s.admit_time)) / {HOUR_US}) AS INTEGER) AS los_hours,
       lower(trim(s.admission_type)) AS admission_type, coalesce(k.category, 'unknown') AS dx_category, lab.label,
       four.sex, CAST(four.band AS INTEGER) AS age_band, four.area AS postal_area
FROM stay s JOIN four ON four.patient_id = s.patient_id AND four.size >= 10
LEFT JOIN lab ON lab.encounter_id = s.encounter_id LEFT JOIN code_catalog k ON k.code = {sql_norm_dx("s.primary_dx")}
"""
