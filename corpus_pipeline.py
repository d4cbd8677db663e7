"""From raw documents to a training mix: five stages, each written before the next one reads it.

``STAGES`` lists the stages in order. Each takes the session, the documents that
the stage before it kept, and the folder with the other tables (``labels``,
``benchmark``). All but the last return documents with the same columns; the
last adds how often the mix takes each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caresight.llm.decontamination import benchmark_overlaps
from caresight.llm.line_dedup import drop_repeated_lines
from caresight.llm.mixing import copy_plan, with_copies, word_count
from caresight.llm.near_duplicates import near_duplicates
from caresight.llm.toxicity import drop_toxic, fit_toxicity
from caresight.sources.readers import table_path
from caresight.sources.sinks import run_dir, store_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier rejects."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels"))))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one occurrence of each repeated line; every document stays, if need be with an empty text."""
    cleaned = drop_repeated_lines(spark, docs).drop("dropped_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and all documents without an id."""
    kept = docs.join(near_duplicates(spark, docs).where("kept").select("doc_id"), "doc_id", "left_semi")
    return kept.unionByName(docs.where("doc_id is null"))


def remove_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = benchmark_overlaps(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``size, source_size, target, copies, taken``."""
    sizes = docs.select("doc_id", "source", word_count().alias("size"))
    plan = copy_plan(store_table(sizes, run_dir(spark, "corpus_sizes")))
    return with_copies(docs.withColumn("size", word_count()), plan).where("copies > 0")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
