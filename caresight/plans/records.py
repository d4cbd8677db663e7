"""Loading and cleaning the raw extracts.

Raw extracts arrive dirty: versions of the same encounter, exact repeats,
codes in any case, numbers typed as text. These jobs read them with declared
schemas, set bad values to null, quarantine unusable rows with a reason, and
merge what is left into clean tables that later jobs read.

Merges are idempotent: every table is a function of the set of rows merged so
far, so reapplying an extract after a crash or applying extracts out of order
gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.functions.columns import (
    norm_code,
    norm_dx,
    norm_text,
    norm_text_or_null,
    normalize_sex,
    parse_decimal,
    utc_month,
)
from caresight.operators.encounters import latest_by_key
from caresight.plans.common import sql_month, table
from caresight.sources import readers, tables
from caresight.sources.schemas import CHARGE_LINES, DIAGNOSES, LAB_RESULTS, MESSAGES, VISITS
from caresight.sources.sinks import run_dir, write_table

# A plain decimal number in DuckDB regular-expression form (same rule as the Spark jobs).
SQL_DECIMAL = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"


def sql_parse_decimal(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({expr}), {SQL_DECIMAL}) THEN CAST(trim({expr}) AS DOUBLE) END)"


def sql_norm_dx(expr: str) -> str:
    return f"regexp_replace(upper(trim({expr})), '^([A-Z][0-9]{{2}})([0-9])$', '\\1.\\2')"


# ---------------------------------------------------------------------------
# Reading


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw visit extract exactly as delivered, under the declared visit schema."""
    return readers.read_records(spark, readers.table_path(data_dir, "visits"), VISITS)


READ_RECORDS_SQL = "SELECT * FROM visits"


# ---------------------------------------------------------------------------
# Visits


def clean_visit_rows(visits: DataFrame) -> DataFrame:
    """Latest version per encounter of the rows that name a patient, with standard text and weight."""
    kept = latest_by_key(visits.where(F.col("patient_id").isNotNull()), "encounter_id", "updated_at")
    weight = parse_decimal("weight_text")
    return kept.select(
        "encounter_id",
        "patient_id",
        "admit_time",
        "discharge_time",
        norm_text_or_null("admission_type").alias("admission_type"),
        norm_text_or_null("admission_source").alias("admission_source"),
        norm_text_or_null("discharge_disposition").alias("discharge_disposition"),
        norm_text_or_null("ward").alias("ward"),
        F.when((weight > 0) & (weight <= 500), weight).alias("weight_kg"),
    )


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised visit rows: one per encounter, trimmed text, sentinels and bad weights as null."""
    return clean_visit_rows(table(spark, data_dir, "visits"))


CLEAN_RECORDS_SQL = f"""
WITH k AS (SELECT * FROM visits WHERE patient_id IS NOT NULL),
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) AS rn FROM k) WHERE rn = 1),
w AS (SELECT *, {sql_parse_decimal("weight_text")} AS w FROM cur)
SELECT encounter_id, patient_id, admit_time, discharge_time,
  nullif(lower(trim(admission_type)), '') AS admission_type,
  nullif(lower(trim(admission_source)), '') AS admission_source,
  nullif(lower(trim(discharge_disposition)), '') AS discharge_disposition,
  nullif(lower(trim(ward)), '') AS ward,
  CASE WHEN w > 0 AND w <= 500 THEN w END AS weight_kg
FROM w
"""

VISIT_TABLE_COLUMNS = [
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
    "weight_kg",
    "updated_at",
]


def validate_visits(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an extract into rows fit to merge and quarantined rows with a ``reason``."""
    reason = F.when(F.col("patient_id").isNull(), F.lit("missing patient_id")).when(
        F.col("discharge_time") < F.col("admit_time"), F.lit("discharge before admission")
    )
    tagged = extract.withColumn("reason", reason)
    good = tagged.where(F.col("reason").isNull()).drop("reason")
    bad = tagged.where(F.col("reason").isNotNull())
    return good, bad


def standard_visits(good: DataFrame) -> DataFrame:
    """Visit rows in the stored form: standard codes and text, weight as a number."""
    return good.select(
        "encounter_id",
        "patient_id",
        "facility_id",
        "admit_time",
        "discharge_time",
        norm_text("admission_type").alias("admission_type"),
        "admission_source",
        norm_text("discharge_disposition").alias("discharge_disposition"),
        "ward",
        norm_dx("primary_dx").alias("primary_dx"),
        parse_decimal("weight_text").alias("weight_kg"),
        "updated_at",
    )


def apply_visit_extract(spark: SparkSession, extract: DataFrame, table_root: str, quarantine_root: str, tag: str) -> None:
    """Quarantine the extract's bad rows and merge the rest into the visits table.

    Within the table, a newer ``updated_at`` wins for each encounter. The merge
    depends only on which rows were ever applied, and the quarantine counts one
    commit per ``tag``, so reapplying an extract (for example after a restart)
    changes neither. :func:`read_quarantine` reads the quarantined rows.
    """
    good, bad = validate_visits(extract)
    tables.commit_snapshot(spark, quarantine_root, bad, tag)
    tables.upsert_latest(spark, table_root, standard_visits(good), "encounter_id", "updated_at", tag)


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame | None:
    """The rows held back from all extracts, or None before the first extract."""
    return tables.read_once_per_tag(spark, quarantine_root)


def ingest_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the visit extract, quarantine bad rows and merge the rest into a fresh visits table."""
    root = run_dir(spark, "visits")
    extract = readers.read_records(spark, readers.table_path(data_dir, "visits"), VISITS)
    apply_visit_extract(spark, extract, f"{root}/table", f"{root}/quarantine", "full")
    return tables.read_current(spark, f"{root}/table").select(*VISIT_TABLE_COLUMNS)


INGEST_VISITS_SQL = f"""
WITH g AS (SELECT * FROM visits WHERE patient_id IS NOT NULL AND NOT coalesce(discharge_time < admit_time, false)),
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) AS rn FROM g) WHERE rn = 1)
SELECT encounter_id, patient_id, facility_id, admit_time, discharge_time,
  lower(trim(admission_type)) AS admission_type, admission_source,
  lower(trim(discharge_disposition)) AS discharge_disposition, ward,
  {sql_norm_dx("primary_dx")} AS primary_dx, {sql_parse_decimal("weight_text")} AS weight_kg, updated_at
FROM cur
"""


# ---------------------------------------------------------------------------
# Patients

POSTAL_PATTERN = r"^[0-9]{5}$"
LAST_VALID_BIRTH = "2023-12-31"
UNKNOWN_BIRTH = "1900-01-01"


def clean_patient_rows(patients: DataFrame) -> DataFrame:
    postal = F.trim("postal_code")
    birth = F.col("birth_date")
    return patients.select(
        "patient_id",
        F.regexp_replace("mrn", "-", "").alias("mrn"),
        F.when(
            (birth != F.lit(UNKNOWN_BIRTH).cast("date")) & (birth <= F.lit(LAST_VALID_BIRTH).cast("date")), birth
        ).alias("birth_date"),
        normalize_sex("sex").alias("sex"),
        F.when(postal.rlike(POSTAL_PATTERN), postal).alias("postal_code"),
        norm_text("payer").alias("payer"),
        "registered_at",
        "deceased_date",
    )


def change_counts(raw: DataFrame, clean: DataFrame, key: str) -> DataFrame:
    """Per column, how many rows cleaning changed (null-safe comparison)."""
    cols = [c for c in clean.columns if c != key]
    joined = raw.alias("r").join(clean.alias("c"), key)
    agg = joined.agg(
        *[F.count_if(~F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}"))).alias(c) for c in cols]
    )
    return agg.unpivot([], cols, "column_name", "rows_changed")


def ingest_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the patient register and write it, with a count of changed rows per column."""
    root = run_dir(spark, "patients")
    raw = table(spark, data_dir, "patients")
    clean = clean_patient_rows(raw)
    write_table(clean, f"{root}/table")
    write_table(change_counts(raw, clean, "patient_id"), f"{root}/changes")
    return spark.read.parquet(f"{root}/table")


INGEST_PATIENTS_SQL = """
SELECT patient_id, replace(mrn, '-', '') AS mrn,
  CASE WHEN birth_date = DATE '1900-01-01' OR birth_date > DATE '2023-12-31' THEN NULL ELSE birth_date END AS birth_date,
  CASE WHEN lower(trim(sex)) IN ('f', 'female') THEN 'F' WHEN lower(trim(sex)) IN ('m', 'male') THEN 'M' END AS sex,
  CASE WHEN regexp_full_match(trim(postal_code), '[0-9]{5}') THEN trim(postal_code) END AS postal_code,
  lower(trim(payer)) AS payer, registered_at, deceased_date
FROM patients
"""


# ---------------------------------------------------------------------------
# Charge lines


def standard_charge_lines(lines: DataFrame) -> DataFrame:
    """One row per line id with a standard code, the amount filled from price when missing, and its month."""
    once = lines.dropDuplicates(["line_id"])
    return once.select(
        "line_id",
        "encounter_id",
        norm_code("code").alias("code"),
        "service_time",
        "quantity",
        "unit_price",
        F.coalesce(F.col("amount"), F.col("quantity") * F.col("unit_price")).alias("amount"),
        "posted_at",
        "reverses_line_id",
        utc_month("service_time").alias("service_month"),
    )


def load_charge_lines(spark: SparkSession, lines: DataFrame, table_root: str, tag: str) -> None:
    """Append lines whose id is not loaded yet, partitioned by service month."""
    tables.append_new_keys(spark, table_root, standard_charge_lines(lines), "line_id", tag, ["service_month"])


def ingest_charge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the charge lines once each into a table partitioned by service month, then read it back."""
    root = f"{run_dir(spark, 'charge_lines')}/table"
    lines = readers.read_records(spark, readers.table_path(data_dir, "charge_lines"), CHARGE_LINES)
    load_charge_lines(spark, lines, root, "full")
    cols = ["line_id", "encounter_id", "code", "service_time", "quantity", "unit_price", "amount", "posted_at", "reverses_line_id", "service_month"]
    return tables.read_appended(spark, root).select(*cols)


INGEST_CHARGE_LINES_SQL = f"""
SELECT DISTINCT line_id, encounter_id, upper(trim(code)) AS code, service_time, quantity, unit_price,
  coalesce(amount, quantity * unit_price) AS amount, posted_at, reverses_line_id, {sql_month("service_time")} AS service_month
FROM charge_lines
"""


# ---------------------------------------------------------------------------
# Lab results


def latest_lab_results(labs: DataFrame) -> DataFrame:
    """Per result id, the latest report."""
    return latest_by_key(labs, "result_id", "reported_at")


def lab_value(value_text: str = "value_text"):
    """Numeric lab value: trimmed text without a leading '<' or '>' as a decimal with '.'."""
    return parse_decimal(F.regexp_replace(F.trim(value_text), r"^[<>]", ""))


def parsed_lab_results(labs: DataFrame, catalog: DataFrame) -> DataFrame:
    v = F.trim("value_text")
    units = catalog.select(F.col("code").alias("test_code"), F.col("unit").alias("catalog_unit"))
    latest = latest_lab_results(labs)
    return latest.join(units, "test_code", "left").select(
        "result_id",
        "encounter_id",
        "patient_id",
        "test_code",
        lab_value().alias("value_num"),
        F.when(v.startswith("<"), F.lit("<")).when(v.startswith(">"), F.lit(">")).alias("qualifier"),
        F.when(F.lower(F.trim("unit")) == F.lower(F.trim("catalog_unit")), F.col("catalog_unit")).alias("unit"),
        "collected_at",
        "reported_at",
        "status",
    )


def ingest_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest report per result with a parsed value and qualifier; quarantine unparsable values."""
    root = run_dir(spark, "lab_results")
    labs = readers.read_records(spark, readers.table_path(data_dir, "lab_results"), LAB_RESULTS)
    parsed = parsed_lab_results(labs, table(spark, data_dir, "code_catalog"))
    write_table(parsed, f"{root}/table")
    stored = spark.read.parquet(f"{root}/table")
    write_table(
        stored.where(F.col("value_num").isNull()).withColumn("reason", F.lit("value not a number")),
        f"{root}/quarantine",
    )
    return stored


INGEST_LAB_RESULTS_SQL = f"""
WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY reported_at DESC) AS rn FROM lab_results) WHERE rn = 1)
SELECT l.result_id, l.encounter_id, l.patient_id, l.test_code,
  {sql_parse_decimal("regexp_replace(trim(l.value_text), '^[<>]', '')")} AS value_num,
  CASE WHEN starts_with(trim(l.value_text), '<') THEN '<' WHEN starts_with(trim(l.value_text), '>') THEN '>' END AS qualifier,
  CASE WHEN lower(trim(l.unit)) = lower(trim(c.unit)) THEN c.unit END AS unit,
  l.collected_at, l.reported_at, l.status
FROM cur l LEFT JOIN code_catalog c ON c.code = l.test_code
"""


# ---------------------------------------------------------------------------
# Diagnoses


def standard_diagnoses(diagnoses: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct diagnosis rows with a normalised code and whether the catalogue knows it."""
    known = catalog.where(F.col("kind") == "diagnosis").select(F.col("code"), F.lit(True).alias("known"))
    rows = diagnoses.distinct().where(F.col("code").isNotNull()).select(
        "encounter_id", "seq", norm_dx("code").alias("code"), "present_on_admission", "recorded_at"
    )
    return rows.join(known, "code", "left").select(
        "encounter_id", "seq", "code", F.coalesce("known", F.lit(False)).alias("known"), "present_on_admission", "recorded_at"
    )


def ingest_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load diagnoses once each with normalised codes; unknown codes also go to a side table."""
    root = run_dir(spark, "diagnoses")
    raw = readers.read_records(spark, readers.table_path(data_dir, "diagnoses"), DIAGNOSES)
    rows = standard_diagnoses(raw, table(spark, data_dir, "code_catalog"))
    write_table(rows, f"{root}/table")
    stored = spark.read.parquet(f"{root}/table")
    write_table(stored.where(~F.col("known")).groupBy("code").agg(F.count(F.lit(1)).alias("n_rows")), f"{root}/unknown_codes")
    return stored


INGEST_DIAGNOSES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM diagnoses WHERE code IS NOT NULL)
SELECT d.encounter_id, d.seq, {sql_norm_dx("d.code")} AS code,
  EXISTS (SELECT 1 FROM code_catalog c WHERE c.kind = 'diagnosis' AND c.code = {sql_norm_dx("d.code")}) AS known,
  d.present_on_admission, d.recorded_at
FROM d
"""


# ---------------------------------------------------------------------------
# Messages

OUTER_SPACE = r"^\s+|\s+$"


def validate_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    body = F.regexp_replace("body", OUTER_SPACE, "")
    tagged = messages.withColumn(
        "reason", F.when(F.col("body").isNull() | (body == ""), F.lit("empty body"))
    )
    good = tagged.where(F.col("reason").isNull()).select(
        "message_id",
        "patient_id",
        norm_text("sender").alias("sender"),
        "channel",
        "received_at",
        "subject",
        body.alias("body"),
        "label",
        "labeled_at",
    )
    return good, tagged.where(F.col("reason").isNotNull())


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages without a usable body and store the rest with a standard sender and text."""
    root = run_dir(spark, "messages")
    raw = readers.read_records(spark, readers.table_path(data_dir, "messages"), MESSAGES)
    good, bad = validate_messages(raw)
    write_table(bad, f"{root}/quarantine")
    write_table(good, f"{root}/table")
    return spark.read.parquet(f"{root}/table")


INGEST_MESSAGES_SQL = r"""
SELECT message_id, patient_id, lower(trim(sender)) AS sender, channel, received_at, subject,
  regexp_replace(body, '^\s+|\s+$', '', 'g') AS body, label, labeled_at
FROM messages WHERE body IS NOT NULL AND regexp_replace(body, '^\s+|\s+$', '', 'g') <> ''
"""


# ---------------------------------------------------------------------------
# Point-in-time snapshot

AS_OF = "2022-01-01T00:00:00"


def utc_micros(moment: str) -> int:
    """Epoch microseconds of an ISO time written in UTC."""
    import datetime as dt

    t = dt.datetime.fromisoformat(moment)
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(round(t.timestamp() * 1_000_000))


def visits_known_at(visits: DataFrame, as_of: str) -> DataFrame:
    """Each encounter as the warehouse knew it at ``as_of`` (UTC): only rows extracted by then count."""
    known = visits.where(F.unix_micros("extracted_at") <= F.lit(utc_micros(as_of)))
    return latest_by_key(known, "encounter_id", "updated_at")


def visits_as_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """State of every encounter as known at 2022-01-01 UTC, for repeatable training snapshots."""
    return visits_known_at(table(spark, data_dir, "visits"), as_of).select(
        "encounter_id", "patient_id", "admit_time", "discharge_time", "discharge_disposition", "updated_at"
    )


VISITS_AS_OF_SQL = """
WITH k AS (SELECT * FROM visits WHERE epoch_us(extracted_at) <= epoch_us(TIMESTAMP '2022-01-01 00:00:00')),
cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC) AS rn FROM k) WHERE rn = 1)
SELECT encounter_id, patient_id, admit_time, discharge_time, discharge_disposition, updated_at FROM cur
"""

