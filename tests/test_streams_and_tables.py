"""Restart, replay and idempotence of the writers, ingest merges and streaming jobs."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from caresight.plans import records
from caresight.plans.common import table
from caresight.sources import readers, tables
from caresight.sources.schemas import VISITS
from caresight.sources.sinks import write_predictions


def fresh_dir():
    return tempfile.mkdtemp(prefix="caresight-case-", dir="/tmp")


def land_in_parts(df, order_col, parts):
    """Copy a table into a landing folder as ``parts`` files, oldest rows first; return file paths in order."""
    root = fresh_dir()
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        path = os.path.join(root, f"part{i:03d}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def move_files(paths, landing, prefix=""):
    """Make landed part files visible to a stream folder (copies, newest last)."""
    os.makedirs(landing, exist_ok=True)
    for path in paths:
        for name in sorted(os.listdir(path)):
            if name.endswith(".parquet"):
                with open(os.path.join(path, name), "rb") as src, open(
                    os.path.join(landing, f"{prefix}{os.path.basename(path)}-{name}"), "wb"
                ) as dst:
                    dst.write(src.read())



def test_read_records_fails_on_type_mismatch(spark):
    path = os.path.join(fresh_dir(), "visits")
    # Made-up rows whose patient_id is text instead of a number.
    spark.createDataFrame([(1, "not-a-number")], "encounter_id long, patient_id string").write.parquet(path)
    df = readers.read_records(spark, path, VISITS)
    with pytest.raises(Exception):
        df.collect()


def test_write_predictions_refuses_existing_folder(spark):
    path = os.path.join(fresh_dir(), "out")
    df = spark.createDataFrame([(1, 2, 0.5)], "encounter_id long, facility_id long, risk double")
    write_predictions(df, path, partition_by=["facility_id"])
    with pytest.raises(Exception):
        write_predictions(df, path, partition_by=["facility_id"])
    back = spark.read.parquet(path)
    assert back.count() == 1


def test_visit_merge_is_idempotent_and_order_free(spark, odd_dir):
    extract = table(spark, odd_dir, "visits")
    first, second = extract.randomSplit([0.5, 0.5], seed=7)
    a, b = fresh_dir(), fresh_dir()
    for part in (first, second, first):
        records.apply_visit_extract(spark, part, f"{a}/table", f"{a}/q", "x")
    for part in (second, first):
        records.apply_visit_extract(spark, part, f"{b}/table", f"{b}/q", "x")
    one = tables.read_current(spark, f"{a}/table")
    two = tables.read_current(spark, f"{b}/table")
    assert one.count() == two.count()
    assert one.exceptAll(two).count() == 0
    assert one.count() == records.ingest_visits(spark, odd_dir).count()


def test_quarantine_counts_a_repeated_extract_once(spark, odd_dir):
    extract, root = table(spark, odd_dir, "visits"), fresh_dir()
    _, bad = records.validate_visits(extract)
    for _ in range(2):
        records.apply_visit_extract(spark, extract, f"{root}/table", f"{root}/q", "monday")
    assert 0 < records.read_quarantine(spark, f"{root}/q").count() == bad.count()


def test_charge_lines_load_once(spark, odd_dir):
    root = f"{fresh_dir()}/table"
    lines = table(spark, odd_dir, "charge_lines")
    records.load_charge_lines(spark, lines, root, "a")
    records.load_charge_lines(spark, lines, root, "b")
    loaded = tables.read_appended(spark, root)
    assert loaded.count() == lines.select("line_id").distinct().count()
