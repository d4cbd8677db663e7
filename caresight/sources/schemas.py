"""Declared schemas of the raw hospital extracts.

Reading with a declared schema (instead of inferring one) keeps every job's
input types stable and makes a file whose column types disagree fail loudly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FACILITIES = _schema(
    ("facility_id", LongType()),
    ("name", StringType()),
    ("region", StringType()),
    ("kind", StringType()),
    ("beds", IntegerType()),
    ("opened", DateType()),
)

CODE_CATALOG = _schema(
    ("code", StringType()),
    ("kind", StringType()),
    ("category", StringType()),
    ("description", StringType()),
    ("unit", StringType()),
    ("ref_low", DoubleType()),
    ("ref_high", DoubleType()),
    ("list_price", DoubleType()),
    ("active", BooleanType()),
)

PATIENTS = _schema(
    ("patient_id", LongType()),
    ("mrn", StringType()),
    ("birth_date", DateType()),
    ("sex", StringType()),
    ("postal_code", StringType()),
    ("payer", StringType()),
    ("registered_at", TimestampType()),
    ("deceased_date", DateType()),
)

VISITS = _schema(
    ("encounter_id", LongType()),
    ("patient_id", LongType()),
    ("facility_id", LongType()),
    ("admit_time", TimestampType()),
    ("discharge_time", TimestampType()),
    ("admission_type", StringType()),
    ("admission_source", StringType()),
    ("discharge_disposition", StringType()),
    ("ward", StringType()),
    ("primary_dx", StringType()),
    ("weight_text", StringType()),
    ("updated_at", TimestampType()),
    ("extracted_at", TimestampType()),
)

DIAGNOSES = _schema(
    ("encounter_id", LongType()),
    ("seq", IntegerType()),
    ("code", StringType()),
    ("present_on_admission", BooleanType()),
    ("recorded_at", TimestampType()),
)

CHARGE_LINES = _schema(
    ("line_id", LongType()),
    ("encounter_id", LongType()),
    ("code", StringType()),
    ("service_time", TimestampType()),
    ("quantity", DoubleType()),
    ("unit_price", DoubleType()),
    ("amount", DoubleType()),
    ("posted_at", TimestampType()),
    ("reverses_line_id", LongType()),
)

LAB_RESULTS = _schema(
    ("result_id", LongType()),
    ("encounter_id", LongType()),
    ("patient_id", LongType()),
    ("test_code", StringType()),
    ("value_text", StringType()),
    ("unit", StringType()),
    ("collected_at", TimestampType()),
    ("reported_at", TimestampType()),
    ("status", StringType()),
)

MESSAGES = _schema(
    ("message_id", LongType()),
    ("patient_id", LongType()),
    ("sender", StringType()),
    ("channel", StringType()),
    ("received_at", TimestampType()),
    ("subject", StringType()),
    ("body", StringType()),
    ("label", IntegerType()),
    ("labeled_at", TimestampType()),
)

SCHEMAS: dict[str, StructType] = {
    "facilities": FACILITIES,
    "code_catalog": CODE_CATALOG,
    "patients": PATIENTS,
    "visits": VISITS,
    "diagnoses": DIAGNOSES,
    "charge_lines": CHARGE_LINES,
    "lab_results": LAB_RESULTS,
    "messages": MESSAGES,
}
