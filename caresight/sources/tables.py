"""Merge-able tables kept as committed snapshot folders.

A table lives in one root folder. Every change writes a complete new snapshot
``<root>/<seq>-<tag>-<token>`` with Spark's normal writer; the writer's
``_SUCCESS`` marker is the commit. Readers take the committed snapshot with
the highest sequence number, so a job that dies halfway leaves an uncommitted
folder that nobody reads, and the rerun simply commits the next snapshot.
The ``tag`` of a snapshot records which input batch produced it, which lets
an incremental job resume after the last batch it applied.

Nothing here deletes anything: old snapshots stay until the owner of the
storage expires them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caresight.operators.encounters import latest_by_key


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


@dataclass(frozen=True)
class Snapshot:
    seq: int
    tag: str
    path: str


def committed_snapshots(spark: SparkSession, root: str) -> list[Snapshot]:
    """Committed snapshots of a table, oldest first."""
    out = []
    for name in list_folders(spark, root):
        parts = name.split("-", 2)
        if len(parts) != 3 or not parts[0].isdigit():
            continue
        path = f"{root.rstrip('/')}/{name}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            out.append(Snapshot(int(parts[0]), parts[1], path))
    return sorted(out, key=lambda s: s.seq)


def latest_snapshot(spark: SparkSession, root: str) -> Snapshot | None:
    snaps = committed_snapshots(spark, root)
    return snaps[-1] if snaps else None


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The table's committed state, or None before its first commit."""
    snap = latest_snapshot(spark, root)
    if snap is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(snap.path)


def commit_snapshot(spark: SparkSession, root: str, df: DataFrame, tag: str, partition_by: list[str] | None = None) -> Snapshot:
    """Write ``df`` as the next snapshot of the table and return it."""
    if "-" in tag:
        raise ValueError("a snapshot tag may not contain '-'")
    prev = latest_snapshot(spark, root)
    seq = (prev.seq if prev else 0) + 1
    path = f"{root.rstrip('/')}/{seq:08d}-{tag}-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return Snapshot(seq, tag, path)


def upsert_latest(
    spark: SparkSession,
    root: str,
    updates: DataFrame,
    key: str,
    order: str,
    tag: str,
) -> Snapshot:
    """Merge ``updates`` into the table: per ``key``, the row with the greatest ``order`` wins.

    The result depends only on the set of rows ever merged, so applying the
    same batch twice, or batches in any order, gives the same table.
    """
    base = read_current(spark, root, updates.schema)
    merged = updates if base is None else base.select(*updates.columns).unionByName(updates)
    return commit_snapshot(spark, root, latest_by_key(merged, key, order), tag)


def append_new_keys(
    spark: SparkSession,
    root: str,
    rows: DataFrame,
    key: str,
    tag: str,
    partition_by: list[str] | None = None,
) -> Snapshot:
    """Add the rows whose ``key`` the table does not hold yet; known keys are skipped.

    Each snapshot holds only what it added, so the table is the union of all
    committed snapshots (see :func:`read_appended`).
    """
    seen = read_appended(spark, root, rows.schema)
    fresh = rows if seen is None else rows.join(seen.select(key), key, "left_anti")
    return commit_snapshot(spark, root, fresh, tag, partition_by)


def read_appended(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """Union of all committed snapshots of an append-only table."""
    snaps = committed_snapshots(spark, root)
    if not snaps:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*[s.path for s in snaps])


def read_once_per_tag(spark: SparkSession, root: str) -> DataFrame | None:
    """Union of one committed snapshot per tag: the newest, if an input batch was applied again."""
    newest = {s.tag: s.path for s in committed_snapshots(spark, root)}
    return spark.read.parquet(*newest.values()) if newest else None


def snapshots_before(spark: SparkSession, root: str, batch_id: int) -> list[Snapshot]:
    """The newest committed snapshot of each stream batch before ``batch_id`` (tags ``b<batch id>``), oldest batch first."""
    newest = {int(s.tag[1:]): s for s in committed_snapshots(spark, root)}
    return [newest[i] for i in sorted(newest) if i < batch_id]
