"""Model-quality operators: confusion counts, exact ROC AUC, sweeps, lift.

Anything that needs a global order (AUC with ties, cumulative precision and
recall by threshold, deciles) goes through :func:`cumulative`, a distributed
running sum: a range-partitioned sort, a running sum inside each sorted
partition, and an offset per partition taken from the per-partition totals.
The sorted rows are written once with the partition they fell into, and both
steps read that table: a second sort could cut the partitions elsewhere and
pair rows with the wrong offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caresight.sources.sinks import run_dir, store_table


def cumulative(df: DataFrame, order: list[Column], sums: dict[str, Column], by: list[str] | None = None) -> DataFrame:
    """Add inclusive running sums of ``sums`` in the global order ``order`` (restarting per ``by`` group).

    ``order`` must be a total order within a group (add a unique key as the
    last column) for the running sums to be repeatable.
    """
    by = list(by or [])
    names = list(sums)
    staged = df.select("*", *[c.alias(f"_v_{n}") for n, c in sums.items()])
    ranged = staged.orderBy(*[F.col(b) for b in by], *order).withColumn("_pid", F.spark_partition_id())
    part = store_table(ranged, run_dir(df.sparkSession, "running_sums"))
    w = Window.partitionBy("_pid", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = part.select("*", *[F.sum(f"_v_{n}").over(w).alias(f"_l_{n}") for n in names])
    totals = part.groupBy("_pid", *by).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    # One row per partition and group, so this window never sees the data's rows.
    before = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *by, *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in names]
    )
    same = [F.col("l._pid") == F.col("o._pid"), *[F.col(f"l.{b}").eqNullSafe(F.col(f"o.{b}")) for b in by]]
    out = local.alias("l").join(offsets.alias("o"), same)
    return out.select(
        *[F.col(f"l.{c}") for c in df.columns], *[(F.col(f"_l_{n}") + F.col(f"_o_{n}")).alias(n) for n in names]
    )


def roc_auc_by(df: DataFrame, by: list[str], label: str = "label", score: str = "risk") -> DataFrame:
    """Exact ROC AUC per group: ``*by, n, positives, auc`` (ties count half; null with one class)."""
    by_score = df.groupBy(*by, F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"),
    )
    ranked = cumulative(by_score, [F.col("s").asc()], {"neg_le": F.col("neg")}, by=by)
    return ranked.groupBy(*by).agg(
        (F.sum("pos") + F.sum("neg")).cast("long").alias("n"),
        F.sum("pos").cast("long").alias("positives"),
        F.try_divide(
            F.sum(F.col("pos") * (F.col("neg_le") - F.col("neg") * F.lit(0.5))),
            F.sum("pos").cast("double") * F.sum("neg").cast("double"),
        ).alias("auc"),
    ).select(
        *by,
        "n",
        "positives",
        F.when((F.col("positives") > 0) & (F.col("positives") < F.col("n")), F.col("auc")).alias("auc"),
    )


def roc_auc(df: DataFrame, label: str = "label", score: str = "risk") -> DataFrame:
    """Exact area under the ROC curve, ties counting half; one row ``n, positives, auc``.

    ``auc`` is null when either class is missing. Scores are first reduced to
    one row per distinct value, then ranked with a distributed running sum.
    """
    by_score = df.groupBy(F.col(score).alias("s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("long").alias("neg"),
    )
    ranked = cumulative(by_score, [F.col("s").asc()], {"neg_le": F.col("neg")})
    return ranked.agg(
        (F.sum("pos") + F.sum("neg")).cast("long").alias("n"),
        F.sum("pos").cast("long").alias("positives"),
        F.try_divide(
            F.sum(F.col("pos") * (F.col("neg_le") - F.col("neg") * F.lit(0.5))),
            F.sum("pos").cast("double") * F.sum("neg").cast("double"),
        ).alias("auc"),
    ).select(
        "n",
        "positives",
        F.when((F.col("positives") > 0) & (F.col("positives") < F.col("n")), F.col("auc")).alias("auc"),
    )


def classification_report(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class 0 and 1: tp, fp, fn, precision, recall, f1 and the overall accuracy."""
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 1)).alias("tp1"),
        F.count_if((F.col(label) == 0) & (F.col(prediction) == 1)).alias("fp1"),
        F.count_if((F.col(label) == 1) & (F.col(prediction) == 0)).alias("fn1"),
        F.count_if((F.col(label) == 0) & (F.col(prediction) == 0)).alias("tn1"),
    )
    per_class = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("class"), F.col("tn1").alias("tp"), F.col("fn1").alias("fp"), F.col("fp1").alias("fn")),
                F.struct(F.lit(1).alias("class"), F.col("tp1").alias("tp"), F.col("fp1").alias("fp"), F.col("fn1").alias("fn")),
            )
        ).alias("c"),
        F.try_divide(F.col("tp1") + F.col("tn1"), F.col("n").cast("double")).alias("accuracy"),
    ).select("c.*", "accuracy")
    precision = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp"))
    recall = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    return (
        per_class.select(
            F.col("class").cast("int").alias("class"),
            F.col("tp").cast("long").alias("tp"),
            F.col("fp").cast("long").alias("fp"),
            F.col("fn").cast("long").alias("fn"),
            precision.alias("precision"),
            recall.alias("recall"),
            "accuracy",
        )
        .withColumn(
            "f1",
            F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
        )
        .select("class", "tp", "fp", "fn", "precision", "recall", "f1", "accuracy")
    )


def threshold_sweep(df: DataFrame, label: str = "label", score: str = "risk") -> DataFrame:
    """Precision and recall when flagging ``score >= r``, for every distinct score ``r``."""
    by_score = df.groupBy(F.col(score).alias("threshold")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("pos")
    )
    total_pos = df.agg(F.count_if(F.col(label) == 1)).scalar()
    swept = cumulative(by_score, [F.col("threshold").desc()], {"flagged": F.col("n"), "tp": F.col("pos")})
    return swept.select(
        "threshold",
        F.col("flagged").cast("long").alias("flagged"),
        F.col("tp").cast("long").alias("tp"),
        F.try_divide(F.col("tp").cast("double"), F.col("flagged")).alias("precision"),
        F.try_divide(F.col("tp").cast("double"), total_pos).alias("recall"),
    )


def lift_by_decile(df: DataFrame, key: str, label: str = "label", score: str = "risk") -> DataFrame:
    """Deciles by descending score (ties to the lower key) with cumulative recall and lift."""
    totals = df.agg(F.count(F.lit(1)).alias("N"), F.count_if(F.col(label) == 1).alias("P"))
    positioned = cumulative(df, [F.col(score).desc(), F.col(key).asc()], {"pos": F.lit(1)})
    n = totals.select("N").scalar()
    p = totals.select("P").scalar()
    deciles = positioned.groupBy(F.ceil(F.col("pos") * 10 / n).cast("int").alias("decile")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("positives")
    )
    w = Window.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return deciles.select(
        "decile",
        "n",
        "positives",
        F.try_divide(F.sum("positives").over(w).cast("double"), F.when(p > 0, p)).alias("cumulative_recall"),
        F.try_divide(
            F.col("positives") / F.col("n"), F.when(p > 0, p.cast("double") / n)
        ).alias("lift"),
    )


def calibration_bins(df: DataFrame, label: str = "label", score: str = "risk", bins: int = 10) -> DataFrame:
    """Mean score against observed rate in equal-width score bins."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    return df.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(score).alias("mean_risk"),
        F.avg(F.col(label).cast("double")).alias("observed_rate"),
    )


def regression_report(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: n, RMSE, MAE and R-squared about the mean of ``actual``."""
    err = F.col(predicted) - F.col(actual)
    mean_y = df.agg(F.avg(actual)).first()[0]
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.sum((F.col(actual) - mean_y) ** 2))).alias("r2"),
    )
