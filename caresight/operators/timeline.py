"""Per-key timeline lookups that stay balanced when one key is huge.

Readmission labels and history features ask, for every encounter, about the
same patient's other encounters in a time range: how many admissions follow a
discharge within 30 days, which one comes next, how many came in the year
before, when the last discharge was. A window partitioned by patient answers
that, but puts all of one patient's rows into one task, and the register has a
single "unidentified patient" id that collects a large share of all visits.

Here the window is partitioned by ``(key, time bucket)`` instead. Each event
row is copied into the neighbouring buckets that can see it (a halo of
``ceil(horizon / width)`` buckets), so every bounded range is answered inside
one partition, and a hot key spreads over as many tasks as its timeline has
buckets. Ranges are differences of running counts: frames only ever grow from
the start of a partition, so the work is in proportion to the rows. Unbounded questions (the next event at any distance, counts since
the beginning) combine the in-partition answer with a running aggregate over a
small per-``(key, bucket)`` summary, whose size grows with the time span rather
than with the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caresight.functions.columns import MICROS_PER_DAY


def _bucket(t: Column, width: int) -> Column:
    return F.floor(t / F.lit(width)).cast("long")


def _halo(t: Column, width: int, lo: int, hi: int) -> Column:
    b = _bucket(t, width)
    return F.explode(F.sequence(b + F.lit(lo), b + F.lit(hi)))


def next_events(
    queries: DataFrame,
    events: DataFrame,
    horizon_days: float,
    bucket_days: float | None = None,
) -> DataFrame:
    """Look forward from each query time along its key's event times.

    ``queries`` has columns ``key``, ``qid``, ``qt`` (query time, epoch micros)
    and ``self_t`` (the time of the query row's own event, or null), and
    ``events`` has ``key`` and ``et`` (epoch micros). The query row's own event
    must also be in ``events``; it is excluded through ``self_t``.

    Returns ``qid``, ``n_within`` = events of the key (other than its own) with
    ``qt < et <= qt + horizon``, and ``next_t`` = the earliest such event time
    after ``qt`` at any distance (null if none).
    """
    horizon = int(round(horizon_days * MICROS_PER_DAY))
    width = int(round((bucket_days or horizon_days) * MICROS_PER_DAY))
    halo = max(1, math.ceil(horizon / width))

    # Two rows per query: one at its time, one at the horizon, both in the query's bucket.
    q = queries.select(
        "key",
        _bucket(F.col("qt"), width).alias("b"),
        F.explode(F.array(F.lit(0), F.lit(horizon))).alias("ahead"),
        "qt",
        "qid",
        "self_t",
        F.lit(None).cast("long").alias("et"),
    ).withColumn("t", F.col("qt") + F.col("ahead"))
    # An event in bucket j is visible to queries in buckets j - halo .. j.
    e = events.select("key", _halo(F.col("et"), width, -halo, 0).alias("b"), F.col("et").alias("t"), "et")
    # Latest first, so that "after t" is a frame that only grows and costs the same at every row.
    latest_first = Window.partitionBy("key", "b").orderBy(F.col("t").desc())
    after = latest_first.rangeBetween(Window.unboundedPreceding, -1)
    following = F.last("et", ignorenulls=True).over(latest_first.rowsBetween(Window.unboundedPreceding, -1))
    seen = (
        q.unionByName(e, allowMissingColumns=True)
        .withColumn("event", F.when(F.col("et").isNotNull(), F.struct(F.col("et").alias("first"), following.alias("second"))))
        .select(
            "key", "b", "qid", "qt", "self_t", "ahead",
            F.count("et").over(after).alias("n_after"),
            F.last("event", ignorenulls=True).over(after).alias("next"),
        )
        .where(F.col("qid").isNotNull())
    )
    now = F.col("ahead") == 0
    own_in_horizon = (F.col("self_t") > F.col("qt")) & (F.col("self_t") <= F.col("qt") + F.lit(horizon))
    own_first = (F.col("self_t") > F.col("qt")) & (F.col("next.first") == F.col("self_t"))
    local = (
        seen.groupBy("key", "b", "qid", "qt", "self_t")
        .agg(F.sum(F.when(now, F.col("n_after")).otherwise(-F.col("n_after"))).alias("n"), F.max(F.when(now, F.col("next"))).alias("next"))
        .select(
            "key",
            "b",
            "qid",
            (F.col("n") - F.when(own_in_horizon, 1).otherwise(0)).alias("n_within"),
            F.when(own_first, F.col("next.second")).otherwise(F.col("next.first")).alias("local_next"),
        )
    )

    # Earliest event beyond the halo: running minimum over the per-bucket summary.
    summary = events.groupBy("key", _bucket(F.col("et"), width).alias("b")).agg(F.min("et").alias("min_et"))
    markers = local.select("key", "b").distinct().withColumn("min_et", F.lit(None).cast("long"))
    far = (
        summary.withColumn("is_q", F.lit(False))
        .unionByName(markers.withColumn("is_q", F.lit(True)))
        .select(
            "key",
            "b",
            "is_q",
            F.min("min_et")
            .over(Window.partitionBy("key").orderBy(F.col("b").desc()).rangeBetween(Window.unboundedPreceding, -(halo + 1)))
            .alias("far_next"),
        )
        .where("is_q")
        .drop("is_q")
    )
    return local.join(far, ["key", "b"], "left").select(
        "qid", "n_within", F.coalesce("local_next", "far_next").alias("next_t")
    )


def prior_events(
    queries: DataFrame,
    events: DataFrame,
    marks: DataFrame,
    horizon_days: float,
    bucket_days: float | None = None,
) -> DataFrame:
    """Look backward from each query time along its key's history.

    ``queries``: ``key``, ``qid``, ``qt`` (epoch micros). ``events``: ``key``,
    ``et`` (for example admissions). ``marks``: ``key``, ``mt`` (for example
    discharges, nulls removed).

    Returns ``qid``, ``n_recent`` = events with ``qt - horizon <= et < qt``,
    ``n_before`` = events with ``et < qt``, and ``last_mark`` = the latest
    ``mt < qt`` (null if none).
    """
    horizon = int(round(horizon_days * MICROS_PER_DAY))
    width = int(round((bucket_days or horizon_days) * MICROS_PER_DAY))
    halo = max(1, math.ceil(horizon / width))

    null_long = F.lit(None).cast("long")
    queries = queries.withColumn("back", F.explode(F.array(F.lit(0), F.lit(horizon))))
    # Two rows per query, both in its bucket: what lies before its time, less what lies before the horizon, is recent.
    q = queries.select(
        "key", _bucket(F.col("qt"), width).alias("b"), (F.col("qt") - F.col("back")).alias("t"), "qid", "back",
        null_long.alias("et"), null_long.alias("mt"),
    )
    # An event in bucket j is visible to queries in buckets j .. j + halo.
    e = events.select(
        "key", _halo(F.col("et"), width, 0, halo).alias("b"), F.col("et").alias("t"),
        null_long.alias("qid"), F.lit(None).cast("long").alias("back"), "et", null_long.alias("mt"),
    )
    m = marks.select(
        "key", _halo(F.col("mt"), width, 0, halo).alias("b"), F.col("mt").alias("t"),
        null_long.alias("qid"), F.lit(None).cast("long").alias("back"), null_long.alias("et"), "mt",
    )
    w = Window.partitionBy("key", "b").orderBy("t")
    before = w.rangeBetween(Window.unboundedPreceding, -1)
    now = F.col("back") == 0
    local = (
        q.unionByName(e)
        .unionByName(m)
        .select("key", "b", "qid", "back", F.count("et").over(before).alias("n"), F.max("mt").over(before).alias("mark"))
        .where(F.col("qid").isNotNull())
        .groupBy("key", "b", "qid")
        .agg(
            F.sum(F.when(now, F.col("n")).otherwise(-F.col("n"))).alias("n_recent"),
            F.sum(F.when(now, F.col("n"))).alias("n_local"),
            F.max(F.when(now, F.col("mark"))).alias("local_mark"),
        )
    )

    # Buckets older than the halo: running totals over the per-bucket summary.
    ev_summary = events.groupBy("key", _bucket(F.col("et"), width).alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.lit(None).cast("long").alias("max_mt")
    )
    mk_summary = marks.groupBy("key", _bucket(F.col("mt"), width).alias("b")).agg(
        F.lit(0).cast("long").alias("n"), F.max("mt").alias("max_mt")
    )
    markers = local.select("key", "b").distinct().select(
        "key", "b", F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("max_mt")
    )
    old = Window.partitionBy("key").orderBy("b").rangeBetween(Window.unboundedPreceding, -(halo + 1))
    far = (
        ev_summary.withColumn("is_q", F.lit(False))
        .unionByName(mk_summary.withColumn("is_q", F.lit(False)))
        .unionByName(markers.withColumn("is_q", F.lit(True)))
        .select(
            "key",
            "b",
            "is_q",
            F.coalesce(F.sum("n").over(old), F.lit(0)).alias("n_far"),
            F.max("max_mt").over(old).alias("far_mark"),
        )
        .where("is_q")
        .drop("is_q")
    )
    return local.join(far, ["key", "b"], "left").select(
        "qid",
        "n_recent",
        (F.col("n_local") + F.col("n_far")).alias("n_before"),
        F.greatest("local_mark", "far_mark").alias("last_mark"),
    )


def running_max(
    df: DataFrame,
    key: str,
    bucket: Column,
    order: list[Column],
    value: Column,
    name: str,
    inclusive: bool = False,
) -> DataFrame:
    """Add ``name`` = max of ``value`` over the rows of the same ``key`` before this one in ``order``.

    With ``inclusive`` the row itself counts too. ``bucket`` must be a coarse,
    non-decreasing function of ``order`` (for example the month of a time).
    Rows are windowed per ``(key, bucket)``, and a per-bucket summary carries
    the maximum of all earlier buckets, so a key with a very long history is
    spread over one task per bucket instead of landing in a single task.
    ``value`` may be a struct: the maximum is then the lexicographic one.
    """
    staged = df.select("*", bucket.alias("_b"), value.alias("_v"))
    upto = Window.currentRow if inclusive else -1
    w_in = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, upto)
    local = staged.withColumn("_in", F.max("_v").over(w_in))
    summary = staged.groupBy(key, "_b").agg(F.max("_v").alias("_bmax"))
    w_before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = summary.select(key, "_b", F.max("_bmax").over(w_before).alias("_before"))
    joined = local.join(before, [key, "_b"])
    return joined.select(*df.columns, F.greatest("_in", "_before").alias(name))


def number_rows(df: DataFrame, keys: list[str], bucket: Column, order: list[Column], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... over the rows with the same ``keys`` in ``order``.

    ``bucket`` must be a coarse, non-decreasing function of ``order``, and neither it nor the keys may be null.
    As in ``running_max``, rows are windowed per bucket and the counts of earlier buckets are added, so that
    a key with very many rows is spread over one task per bucket.
    """
    staged = df.withColumn("_b", bucket)
    within = F.row_number().over(Window.partitionBy(*keys, "_b").orderBy(*order))
    counts = staged.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*keys, "_b", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return staged.withColumn("_in", within).join(before, [*keys, "_b"]).select(*df.columns, (F.col("_in") + F.col("_before")).alias(name))
