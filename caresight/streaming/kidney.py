"""Warnings of acute kidney injury from creatinine results as they are reported.

A rise counts against the other results of the same stay as they were known when
the new value was reported: by at least 0.3 mg/dL within two days, or to one and
a half times the lowest value within a week. Each report is judged once, and
nothing reported later changes or withdraws a warning.

Under the output folder, ``reports`` logs the creatinine reports of every batch
and ``alerts`` the warnings that they raised. A batch that Spark replays after a
failure starts from what the batches before it logged.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from caresight.functions.columns import DECIMAL_PATTERN, MICROS_PER_DAY
from caresight.plans.records import SQL_DECIMAL
from caresight.sources import tables
from caresight.sources.schemas import LAB_RESULTS
from caresight.sources.sinks import run_dir
from caresight.streaming.jobs import commit_batch, read_stream, run_to_end

CREATININE = "L-CREA"
#: A warning needs a rise by so much (mg/dL) within the short span, or to so many times the lowest value within the long one.
RISE, RATIO = Decimal("0.3"), Decimal("1.5")
SHORT_DAYS, LONG_DAYS = 2, 7
ALERT_SCHEMA = "result_id bigint, reported_at timestamp, encounter_id bigint, value double, lowest_48h double, lowest_7d double"


def creatinine_reports(labs: DataFrame) -> DataFrame:
    """``result_id, reported_at, encounter_id, collected_at, value``: each report with a measured value above zero, once.

    Values are decimals, so that a rise of exactly 0.3 is one.
    """
    text = F.trim("value_text")
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(28,10)"))
    reports = labs.where(F.col("test_code") == CREATININE).select("result_id", "reported_at", "encounter_id", "collected_at", value.alias("value"))
    return reports.where("value > 0").dropDuplicates(["result_id", "reported_at"])


def kidney_alerts(fresh: DataFrame, known: DataFrame) -> DataFrame:
    """The reports of ``fresh`` that show a rise against earlier reports in ``known``, with the lowest values that they rose from.

    Of each other result, the version that was the latest by then counts. Stays are compared week by week, so the
    values that meet are the few that a laboratory measures for one patient within two weeks.
    """
    week = LONG_DAYS * MICROS_PER_DAY
    versions = Window.partitionBy("encounter_id", "result_id").orderBy("reported_at")
    earlier = known.select(
        "encounter_id",
        F.floor(F.unix_micros("collected_at") / week).alias("week"),
        F.col("result_id").alias("other_id"),
        F.col("reported_at").alias("known_from"),
        F.lead("reported_at").over(versions).alias("known_until"),
        F.unix_micros("collected_at").alias("then"),
        F.col("value").alias("level"),
    )
    now = F.unix_micros("collected_at")
    judged = fresh.withColumn("week", F.explode(F.sequence(F.floor(now / week) - 1, F.floor(now / week))))
    age = now - F.col("then")
    lowest = (
        judged.join(earlier, ["encounter_id", "week"])
        .where("other_id != result_id and known_from < reported_at and (known_until is null or known_until >= reported_at)")
        .where((age > 0) & (age <= week))
        .groupBy("result_id", "reported_at", "encounter_id", "value")
        .agg(F.min(F.when(age <= SHORT_DAYS * MICROS_PER_DAY, F.col("level"))).alias("lowest_48h"), F.min("level").alias("lowest_7d"))
    )
    risen = lowest.where((F.col("value") >= F.col("lowest_48h") + F.lit(RISE)) | (F.col("value") >= F.col("lowest_7d") * F.lit(RATIO)))
    return risen.select("result_id", "reported_at", "encounter_id", *[F.col(c).cast("double").alias(c) for c in ("value", "lowest_48h", "lowest_7d")])


def start_kidney_alerts(
    spark: SparkSession, source_dir: str, root: str, file_glob: str = "*.parquet", max_files: int | None = None
) -> StreamingQuery:
    """Judge each creatinine report of the lab result stream once; reports must arrive in the order of ``reported_at``.

    Rows of one moment may be spread over batches, as they are never compared with each other.
    """
    stream = read_stream(spark, source_dir, LAB_RESULTS, file_glob, max_files)

    def judge(batch: DataFrame, batch_id: int) -> None:
        fresh = creatinine_reports(batch)
        past = tables.snapshots_before(spark, f"{root}/reports", batch_id)
        if past:
            logged = spark.read.parquet(*[s.path for s in past])
            fresh = fresh.join(logged.select("result_id", "reported_at"), ["result_id", "reported_at"], "left_anti")
        now = tables.commit_snapshot(spark, f"{root}/reports", fresh, f"b{batch_id}")
        fresh = spark.read.parquet(now.path)
        known = fresh
        if past:
            known = known.unionByName(logged.join(fresh.select("encounter_id").distinct(), "encounter_id", "left_semi").select(*fresh.columns))
        commit_batch(spark, f"{root}/alerts", kidney_alerts(fresh, known), batch_id)

    return (
        stream.writeStream.foreachBatch(judge)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_kidney_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All warnings so far, each once."""
    alerts = tables.read_once_per_tag(spark, f"{root}/alerts")
    return spark.createDataFrame([], ALERT_SCHEMA) if alerts is None else alerts


def stream_kidney_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warnings of acute kidney injury from the lab results read as a stream."""
    root = run_dir(spark, "stream_kidney_alerts")
    run_to_end(start_kidney_alerts(spark, data_dir, root, "lab_results.parquet"))
    return read_kidney_alerts(spark, root)


# The same warnings stated in DuckDB SQL: every report against the latest earlier version of each other result of the stay.
STREAM_KIDNEY_ALERTS_SQL = f"""
WITH c AS (
  SELECT DISTINCT result_id, reported_at, encounter_id, collected_at, CAST(trim(value_text) AS DECIMAL(28, 10)) AS value
  FROM lab_results WHERE test_code = 'L-CREA' AND regexp_full_match(trim(value_text), {SQL_DECIMAL}) AND CAST(trim(value_text) AS DOUBLE) > 0
), seen AS (
  SELECT r.result_id, r.reported_at, r.encounter_id, r.value, epoch_us(r.collected_at) - epoch_us(o.collected_at) AS age, o.value AS level,
         row_number() OVER (PARTITION BY r.result_id, r.reported_at, o.result_id ORDER BY o.reported_at DESC) AS version
  FROM c r JOIN c o ON o.encounter_id = r.encounter_id AND o.result_id <> r.result_id AND o.reported_at < r.reported_at
), low AS (
  SELECT result_id, reported_at, encounter_id, value,
         min(level) FILTER (age > 0 AND age <= 172800000000) AS lowest_48h, min(level) FILTER (age > 0 AND age <= 604800000000) AS lowest_7d
  FROM seen WHERE version = 1 GROUP BY ALL
)
SELECT result_id, reported_at, encounter_id, CAST(value AS DOUBLE) AS value, CAST(lowest_48h AS DOUBLE) AS lowest_48h, CAST(lowest_7d AS DOUBLE) AS lowest_7d
FROM low WHERE value >= lowest_48h + 0.3 OR value >= 1.5 * lowest_7d
"""
