"""Mixing sources to target weights by entropy balancing.

Every source gets a target number of words. Among all ways to weigh documents
that meet the targets, entropy balancing takes the one closest to the documents
as they are: the rates are exponentials of one multiplier per source, which
Newton's method finds on the convex dual. Rates are then rounded to whole
copies, so that each source's words come as near to its target as its
documents allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresight.operators.evaluation import cumulative
from caresight.sources.readers import table_path
from caresight.sources.sinks import run_dir, store_table

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No source gives more than this many times its words, and no document more copies.
MOST_COPIES = 3
#: Documents of a source fall into this many slices by a hash; whole slices get the extra copy.
SLICES = 4096
#: So many such orders are tried, and each source keeps the one that meets its target best.
ORDERS = 8
#: Enough for Newton's method from 0 to the logarithm of any rate above e^-50.
NEWTON_STEPS = 60


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target``: the words each source should give.

    All words are shared out by weight; a target stops at ``MOST_COPIES`` times its source's size and the
    rest is shared again. The level that solves this is found by Newton's method too: each round is one
    aggregate over the sources, and rounds end when no further source reaches its limit.
    """
    spark = sizes.sparkSession
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = cumulative(sources, [F.col("source").asc_nulls_last()], {"place": F.lit(1)})
    weights = F.array(*map(F.lit, WEIGHTS))
    weighed = store_table(
        ranked.select(
            "source",
            "source_size",
            F.element_at(weights, ((F.col("place") - 1) % len(WEIGHTS) + 1).cast("int")).alias("weight"),
            (F.col("source_size") * MOST_COPIES).alias("limit"),
        ),
        run_dir(spark, "source_weights"),
    )
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, None
    while True:
        at_limit = F.col("weight") * F.lit(level) >= F.col("limit")
        taken, weight, count = weighed.agg(
            F.sum(F.when(at_limit, F.col("limit")).otherwise(0)),
            F.sum(F.when(at_limit, 0).otherwise(F.col("weight"))),
            F.count_if(at_limit),
        ).first()
        if count == full or not weight:
            break
        level, full = (total - taken) / weight, count
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.lit(float(level)))
    return weighed.select("source", "source_size", target.alias("target"))


def balanced_rates(targets: DataFrame) -> DataFrame:
    """Add ``rate``: how often the mix takes a word of the source.

    The dual's gradient for a source is its target minus the words that the current multiplier yields. These are
    the source's words times the exponential of the multiplier, so one sum per source serves all Newton steps.
    """
    newton = F.aggregate(
        F.sequence(F.lit(1), F.lit(NEWTON_STEPS)),
        F.lit(0.0),
        lambda multiplier, _: multiplier + F.col("target") / (F.col("source_size") * F.exp(multiplier)) - 1,
    )
    rate = F.when(F.col("source_size") > 0, F.least(F.exp(newton), F.lit(float(MOST_COPIES)))).otherwise(0.0)
    return targets.withColumn("rate", rate)


def word_count() -> Column:
    """Number of words of the column ``text``, 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def copy_plan(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target, rate, order, last`` for ``sizes`` (``doc_id, source, size``): who gets an extra copy."""
    spark = sizes.sparkSession
    folder = run_dir(spark, "mix")
    plan = store_table(balanced_rates(source_targets(sizes)), f"{folder}/rates")

    # The extra copy goes to the first slices of a source, up to the slice whose end is nearest to what is missing.
    tried = sizes.select("source", "size", "doc_id", F.explode(F.sequence(F.lit(1), F.lit(ORDERS))).alias("order"))
    slices = tried.groupBy("source", "order", _slice(F.col("order"), F.col("doc_id")).alias("slice")).agg(F.sum("size").alias("size"))
    upto = Window.partitionBy("source", "order").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = slices.select("source", "order", F.col("slice").alias("last"), F.sum("size").over(upto).alias("reached"))
    none = plan.select("source", F.lit(1).alias("order"), F.lit(-1).cast("long").alias("last"), F.lit(0).cast("long").alias("reached"))
    ends = none.unionByName(reached).alias("e").join(plan.alias("p"), F.col("e.source").eqNullSafe(F.col("p.source")))
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    return store_table(
        ends.groupBy("p.source", "source_size", "target", "rate")
        .agg(F.min(F.struct(F.abs(F.col("reached") - missing).alias("off"), "order", "last")).alias("cut"))
        .select("source", "source_size", "target", "rate", "cut.order", "cut.last"),
        f"{folder}/plan",
    )


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size, target, copies, taken`` to rows that have ``doc_id, source, size``; other columns stay."""
    added = ("source_size", "target", "copies", "taken")
    kept = [F.col(f"d.`{c}`") for c in docs.columns if c not in added]
    extra = F.when((_slice(F.col("p.order"), F.col("d.doc_id")) <= F.col("p.last")) & (F.col("p.rate") < MOST_COPIES), 1).otherwise(0)
    copies = (F.floor("p.rate") + extra).cast("int")
    return (
        docs.alias("d")
        .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
        .select(*kept, F.col("p.source_size"), F.col("p.target"), copies.alias("copies"), (F.col("d.size") * copies).alias("taken"))
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, copies, taken`` for every row of ``docs`` (``doc_id, text, source``).

    ``size`` counts the words of the whole text, ``taken`` is ``copies`` times that. Null and empty texts have no
    words; a null source is a source of its own, last in order. Copies depend on ids and sizes alone, so a rerun
    gives the same mix. An empty table gives an empty mix. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count().alias("size"))
    sizes = store_table(rows, f"{run_dir(docs.sparkSession, 'mix')}/sizes")
    return with_copies(sizes, copy_plan(sizes)).drop("source")


def _slice(order: Column, doc_id: Column) -> Column:
    return F.pmod(F.xxhash64(order, doc_id), F.lit(SLICES))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of the whole ``documents`` table."""
    return mix_sources(spark.read.parquet(table_path(data_dir, "documents")))
