"""The current state of encounters from a visit stream that arrives in numbered deliveries.

Each delivery is a file ``visits_extract_<number>.parquet``. The job
reads those that have arrived, stops, and goes on with the next ones when it is
started again. The table under the output folder is a change log: each batch
adds, per encounter, its newest row with the delivery that brought it and the
first delivery that names the encounter. Reading takes the newest of all, so a
replayed batch or a delivery that is sent again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from caresight.sources import tables
from caresight.sources.schemas import VISITS
from caresight.sources.sinks import run_dir
from caresight.streaming.jobs import VISIT_STATE, commit_batch, read_stream, run_to_end

DELIVERY_NAME = r"visits_extract_([0-9]+)"
DELIVERIES = 4


def newest_versions(rows: DataFrame) -> DataFrame:
    """One row per encounter from rows with ``first_extract`` and ``last_extract``.

    The latest ``updated_at`` wins; of several equal ones, the earlier delivery's.
    """
    rest = [c for c in VISIT_STATE if c not in ("encounter_id", "updated_at")]
    version = F.struct("updated_at", (-F.col("last_extract")).alias("later"), *rest)
    picked = rows.groupBy("encounter_id").agg(F.max(version).alias("v"), F.min("first_extract").alias("first_extract"))
    return picked.select("encounter_id", *[F.col(f"v.{c}").alias(c) for c in VISIT_STATE[1:]], "first_extract", (-F.col("v.later")).alias("last_extract"))


def start_delivery_upsert(spark: SparkSession, source_dir: str, root: str, file_glob: str = "visits_extract_*.parquet") -> StreamingQuery:
    """Stream the deliveries that have arrived and were not read before into the change log under ``root``."""
    number = F.regexp_extract("_metadata.file_path", DELIVERY_NAME, 1).cast("int")
    stream = read_stream(spark, source_dir, VISITS, file_glob, max_files=1).select(*VISIT_STATE, number.alias("first_extract"), number.alias("last_extract"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        commit_batch(spark, f"{root}/changes", newest_versions(batch), batch_id)

    return (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def read_delivered_state(spark: SparkSession, root: str) -> DataFrame:
    """The current row of every encounter delivered so far."""
    changes = tables.read_appended(spark, f"{root}/changes")
    if changes is None:
        return spark.createDataFrame([], VISITS).select(*VISIT_STATE, F.lit(0).alias("first_extract"), F.lit(0).alias("last_extract"))
    return newest_versions(changes)


def stream_visit_upsert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of every encounter after four deliveries, with a stop after each of them."""
    root = run_dir(spark, "stream_visit_upsert_batches")
    for number in range(1, DELIVERIES + 1):
        run_to_end(start_delivery_upsert(spark, data_dir, root, f"visits_extract_[1-{number}].parquet"))
    return read_delivered_state(spark, root)


STREAM_VISIT_UPSERT_BATCHES_SQL = """
WITH d AS (SELECT *, 1 AS n FROM visits_extract_1 UNION ALL SELECT *, 2 FROM visits_extract_2
           UNION ALL SELECT *, 3 FROM visits_extract_3 UNION ALL SELECT *, 4 FROM visits_extract_4)
SELECT encounter_id, patient_id, admit_time, discharge_time, discharge_disposition, updated_at,
  CAST(first_extract AS INTEGER) AS first_extract, CAST(n AS INTEGER) AS last_extract
FROM (SELECT *, min(n) OVER (PARTITION BY encounter_id) AS first_extract,
        row_number() OVER (PARTITION BY encounter_id ORDER BY updated_at DESC, n) AS rn FROM d) WHERE rn = 1
"""
