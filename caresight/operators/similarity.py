"""Set similarity at scale: exact similarity joins, MinHash bands and connected components.

Two sets can only be similar if they share enough items, so they must also
share one of their rarest items. The similarity join therefore meets sets on
the few rarest items of each and checks the pairs it finds on the full sets.
It finds every pair, whatever the data, and frequent items bring nobody
together but very small sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caresight.sources.sinks import run_dir, store_table


def jaccard(a: Column, b: Column) -> Column:
    """Exact Jaccard similarity of two arrays of distinct items."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def band_signatures(sets: DataFrame, key: str, items: str, bands: int, rows: int) -> DataFrame:
    """``key, band, bucket``: each set's ``bands`` band signatures, each the hash of ``rows`` min-hashes.

    Items are exploded to one row each and the min-hashes are plain
    aggregates, so the work is a single compiled pass over all items with a
    partial aggregation per set.
    """
    exploded = sets.select(key, F.explode(items).alias("_item")).select(key, F.xxhash64("_item").alias("_h"))
    mins = exploded.groupBy(key).agg(
        *[F.min(F.xxhash64(F.lit(i), F.col("_h"))).alias(f"_m{i}") for i in range(bands * rows)]
    )
    signature = F.array(
        *[F.xxhash64(F.lit(b), *[F.col(f"_m{b * rows + r}") for r in range(rows)]) for b in range(bands)]
    )
    return mins.select(key, F.posexplode(signature).alias("band", "bucket"))


def similar_pairs(sets: DataFrame, key: str, items: str, threshold: float) -> DataFrame:
    """All pairs ``a < b`` of set keys whose Jaccard similarity ``jaccard`` reaches ``threshold`` (above 0).

    ``items`` holds distinct, non-null items, and ``key`` identifies a set. A set of n items shares at least
    ``threshold * n`` of them with any similar set. With items in one order for all sets, rarest first, both sets
    then have a common item among their first ``n - ceil(threshold * n) + 1``. Sets bring their items along, so a
    pair is decided where it meets, at its first common item, and pairs that are not similar are never stored.
    """
    exploded = sets.select(F.col(key).alias("key"), F.explode(items).alias("item")).select("key", F.xxhash64("item").alias("item"))
    rarity = exploded.groupBy("item").agg(F.count(F.lit(1)).alias("used"))
    ordered = exploded.join(rarity, "item").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("used", "item"))).getField("item").alias("items"))
    whole = ordered.withColumn("n", F.size("items"))
    # The small subtractions keep rounding errors from losing a pair.
    prefix = F.slice("items", F.lit(1), (F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1).cast("int"))
    rare = whole.select("key", "n", "items", F.posexplode(prefix).alias("place", "item")).withColumn("rest", F.col("n") - F.col("place")).drop("place")
    left, right = (rare.select("item", *[F.col(c).alias(f"{c}_{side}") for c in ("key", "n", "items", "rest")]) for side in "ab")
    # What two sets share from their first common item on is at most the rest of either.
    met = left.join(right, "item").where(
        (F.col("key_a") < F.col("key_b")) & (F.least("rest_a", "rest_b") >= (F.col("n_a") + F.col("n_b")) * (threshold / (1 + threshold)) - 1e-9)
    )
    common = met.select("key_a", "key_b", "item", (F.col("n_a") + F.col("n_b")).alias("n"), F.array_intersect("items_a", "items_b").alias("common"))
    similarity = F.size("common") / (F.col("n") - F.size("common"))
    return common.where((similarity >= threshold) & (F.get("common", F.lit(0)) == F.col("item"))).select(
        F.col("key_a").alias("a"), F.col("key_b").alias("b"), similarity.alias("jaccard")
    )


def similar_across(sets: DataFrame, key: str, items: str, group: str, threshold: float) -> DataFrame:
    """All pairs ``a, b`` of keys from different groups whose sets reach the Jaccard similarity ``threshold``.

    As in ``similar_pairs``, sets meet on their rarest items. The smaller set of a pair needs an even shorter prefix,
    since the overlap must reach ``2 * threshold / (1 + threshold)`` of its size: members of a large family that stay
    just below the threshold then hardly meet. Sets first look for other groups that use an item, then for the members
    of those, so a large group is never joined with itself.
    """
    whole = sets.select(F.col(key).alias("key"), F.col(group).alias("group"), F.col(items).alias("items"))
    exploded = whole.select("key", "group", F.size("items").alias("n"), F.explode("items").alias("item"))
    rarity = exploded.groupBy("item").agg(F.count(F.lit(1)).alias("used"), (F.min("group") < F.max("group")).alias("mixed"))
    ordered = exploded.join(rarity, "item").groupBy("key", "group", "n").agg(
        F.array_sort(F.collect_list(F.struct("used", "item", "mixed"))).alias("entries")
    )
    share = 2 * threshold / (1 + threshold)
    prefix = F.slice("entries", F.lit(1), (F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1).cast("int"))
    # ``rest`` counts the items from this one on: no pair whose first common item this is can share more.
    rare = (
        ordered.select("key", "group", "n", F.posexplode(prefix).alias("place", "entry"))
        .where("entry.mixed")
        .select("key", "group", "n", "entry.item", (F.col("n") - F.col("place")).alias("rest"))
    )
    small = rare.where(F.col("rest") >= F.col("n") * share - 1e-9).select(
        "item", F.col("key").alias("a"), F.col("group").alias("group_a"), F.col("n").alias("n_a"), F.col("rest").alias("rest_a")
    )
    users = rare.groupBy("item", "group").agg(F.max("n").alias("largest"), F.min("n").alias("smallest"), F.max("rest").alias("most"))
    towards = small.join(users, "item").where(
        (F.col("group") != F.col("group_a"))
        & (F.col("largest") >= F.col("n_a"))
        & (F.col("n_a") >= F.col("smallest") * threshold - 1e-9)
        & (F.col("most") >= F.col("n_a") * share - 1e-9)
    )
    met = towards.join(rare.withColumnRenamed("key", "b"), ["item", "group"]).where(
        ((F.col("n_a") < F.col("n")) | ((F.col("n_a") == F.col("n")) & (F.col("a") < F.col("b"))))
        & (F.least("rest_a", "rest") >= (F.col("n_a") + F.col("n")) * (share / 2) - 1e-9)
    )
    both = (
        met.select("a", "b")
        .distinct()
        .join(whole.select(F.col("key").alias("a"), F.col("items").alias("items_a")), "a")
        .join(whole.select(F.col("key").alias("b"), F.col("items").alias("items_b")), "b")
    )
    return both.where(jaccard(F.col("items_a"), F.col("items_b")) >= threshold).select("a", "b")


def smallest_members(members: DataFrame, group: str, member: str, k: int, salts: int = 64) -> DataFrame:
    """The ``k`` smallest members per group (``group, member``), in two salted rounds.

    The first round ranks within (group, salt), so a group with very many
    members is spread over ``salts`` tasks; the second ranks the at most
    ``k * salts`` survivors of each group.
    """
    salted = members.withColumn("_salt", F.pmod(F.xxhash64(member), F.lit(salts)))
    first = Window.partitionBy(group, "_salt").orderBy(member)
    kept = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    second = Window.partitionBy(group).orderBy(member)
    return kept.withColumn("_r", F.row_number().over(second)).where(F.col("_r") <= k).select(group, member)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node of its component) of an undirected edge list ``a, b``.

    Alternates two steps until the edges no longer change: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    The edges shrink towards one star per component, so long chains take few
    rounds and no node ever gathers its neighbours in one place. Each round is
    written to the shared work folder, which keeps the plan short and lets the
    job survive the loss of executors.
    """
    folder = run_dir(spark, "components")

    def stored(links: DataFrame, turn: int) -> tuple[DataFrame, tuple]:
        saved = store_table(links.where(F.col("a") != F.col("b")).distinct(), f"{folder}/{turn}")
        return saved, tuple(saved.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    turn = 0
    links, state = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), turn)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where(F.col("b") > F.col("a")).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        nearest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        turn += 1
        before = state
        links, state = stored(smaller.unionByName(nearest.select("a", F.col("low").alias("b"))), turn)
        if state == before:
            break
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
