"""Readers for the raw extracts, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from caresight.sources.schemas import SCHEMAS

CORRUPT_COLUMN = "_corrupt_record"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table of a data folder (``<data_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    format: str = "parquet",
    null_value: str | None = None,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read raw records exactly as delivered, under a declared schema.

    Parquet files are read as they are; a column whose stored type disagrees
    with the declared one fails the scan instead of turning into nulls. CSV
    files are read with a header; ``mode='FAILFAST'`` fails on a malformed row,
    while ``mode='PERMISSIVE'`` keeps it with nulls and its raw text in
    ``_corrupt_record`` so it can be quarantined downstream.
    """
    reader = spark.read.schema(schema)
    if format == "parquet":
        return reader.parquet(path)
    if format != "csv":
        raise ValueError(f"unsupported format {format!r}")
    opts = {"header": "true", "mode": mode, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}
    if null_value is not None:
        opts["nullValue"] = null_value
    if mode.upper() == "PERMISSIVE":
        schema = StructType(list(schema.fields) + [StructField(CORRUPT_COLUMN, StringType(), True)])
        opts["columnNameOfCorruptRecord"] = CORRUPT_COLUMN
        reader = spark.read.schema(schema)
    return reader.options(**opts).csv(path)
