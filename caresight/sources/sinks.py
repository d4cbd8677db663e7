"""Writers and the shared work folder.

Everything a job persists (models, prediction tables, quarantine tables,
stream checkpoints) lives under the folder the cluster names in
``spark.checkpoint.dir``, so it is shared storage that survives the loss of
any executor. Each run takes its own sub-folder, and nothing outside it is
ever deleted.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. A session running in
    local mode without it gets a fresh private folder, so single-machine runs
    and tests work out of the box.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage (for example an HDFS or object-store folder)"
            )
        root = tempfile.mkdtemp(prefix="caresight-work-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared work root."""
    return f"{work_root(spark)}/caresight/{job}/{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    format: str = "parquet",
    mode: str = "errorifexists",
) -> None:
    """Write a table; by default it fails when the target folder already exists."""
    writer = df.write.format(format).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_predictions(
    df: DataFrame, path: str, partition_by: list[str] | None = None, format: str = "parquet"
) -> None:
    """Store scored rows partitioned for pruning; refuses to overwrite an existing folder."""
    write_table(df, path, partition_by=partition_by, format=format, mode="errorifexists")


#: With this setting Spark removes the shuffle files of a query when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Tables defined inside free their shuffle files once they are written; Spark before 4.1 keeps them."""
    if not spark.conf.isModifiable(FREE_SHUFFLES):
        yield
        return
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def store_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back: computed once, with no lineage left to replay.

    The shuffle files behind it are then of no more use. They are removed at once, so a job of many steps needs disk
    for its tables and one step's shuffles, not for those of all steps.
    """
    with _shuffles_freed(df.sparkSession):
        write_table(df.select("*"), path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut a long lineage by materialising ``df`` in the shared checkpoint folder."""
    return df.checkpoint(eager=True)
