"""Shared pieces of the jobs: table loading and SQL fragments that state results for the checks.

The SQL fragments are written for DuckDB over the raw tables registered as
views under their own names. They state what a job returns in plain SQL and
are used by the test-suite to check the Spark jobs on small data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caresight.operators.encounters import current_visits
from caresight.sources.readers import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every encounter in the data folder's visits."""
    return current_visits(read_table(spark, data_dir, "visits"))


# Epoch microseconds per day and hour, for timezone-free arithmetic in SQL.
DAY_US = "86400000000"
HOUR_US = "3600000000"

CURRENT_CTE = (
    "cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER "
    "(PARTITION BY encounter_id ORDER BY updated_at DESC) AS rn FROM visits) WHERE rn = 1)"
)

TRAIN_HASH = "CAST('0x' || substr(md5('42:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT)"

PRIOR_365 = (
    "(SELECT count(*) FROM cur o WHERE o.patient_id = {e}.patient_id AND o.encounter_id <> {e}.encounter_id "
    f"AND epoch_us(o.admit_time) >= epoch_us({{e}}.admit_time) - 365 * {DAY_US} AND o.admit_time < {{e}}.admit_time)"
)

COHORT_CTE = (
    CURRENT_CTE
    + ", cohort AS (SELECT * FROM cur WHERE patient_id IS NOT NULL AND discharge_time IS NOT NULL "
    "AND coalesce(lower(trim(discharge_disposition)), '') <> 'expired' "
    f"AND epoch_us(discharge_time) + 30 * {DAY_US} <= (SELECT max(epoch_us(admit_time)) FROM cur))"
    ", lab AS (SELECT c.*, "
    "CAST(EXISTS (SELECT 1 FROM cur o WHERE o.patient_id = c.patient_id AND o.encounter_id <> c.encounter_id "
    f"AND o.admit_time > c.discharge_time AND epoch_us(o.admit_time) <= epoch_us(c.discharge_time) + 30 * {DAY_US}) AS INT) AS label, "
    "((SELECT min(epoch_us(o.admit_time)) FROM cur o WHERE o.patient_id = c.patient_id "
    "AND o.encounter_id <> c.encounter_id AND o.admit_time > c.discharge_time) - epoch_us(c.discharge_time)) "
    f"/ {DAY_US}.0 AS days_to_next, "
    + PRIOR_365.format(e="c")
    + " AS p365, "
    + TRAIN_HASH.format(key="c.patient_id")
    + " % 100 < 80 AS is_train FROM cohort c)"
)

# UTC calendar day / month / year of a timestamp column, in DuckDB.
def sql_day(ts: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({ts}) / {DAY_US}) AS INTEGER))"


def sql_month(ts: str) -> str:
    return f"date_trunc('month', {sql_day(ts)})::DATE"


def sql_year(ts: str) -> str:
    return f"CAST(year({sql_day(ts)}) AS INTEGER)"


def sql_hours(a: str, b: str) -> str:
    return f"((epoch_us({b}) - epoch_us({a})) / {HOUR_US}.0)"
