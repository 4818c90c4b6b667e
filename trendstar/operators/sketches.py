"""Sketches: distinct counts, quantiles, heavy hitters and MinHash.

All are one-pass, mergeable aggregates, so they partial-aggregate before the
shuffle and never gather a group's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Size of the bottom-k sketch kept per set.
BOTTOM_K = 4096


def hll_distinct(col: str, lg_k: int = 14) -> Column:
    """Distinct-count estimate from a HyperLogLog sketch (2^lg_k registers).

    The sketch skips empty text, so values are given a prefix.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col)), lg_k))


def quantiles(col: str, qs: list[float], accuracy: int = 10000) -> Column:
    """Approximate quantiles with rank error at most 1/accuracy of the count."""
    return F.percentile_approx(F.col(col), qs, accuracy)


def bottom_k(df: DataFrame, group: str, item: str, k: int = BOTTOM_K) -> DataFrame:
    """The ``k`` smallest item hashes of each group's distinct items.

    Returns (group, h, pos) plus the group's threshold ``kth``: the k-th
    smallest hash when the group has at least ``k`` items, else null (the
    sketch then holds the whole set).
    """
    hashed = df.select(group, F.xxhash64(F.col(item)).alias("h")).distinct()
    # Ranking within sixteen parts first leaves at most 16 k rows of a group.
    part = Window.partitionBy(group, "_part").orderBy("h")
    near = hashed.withColumn("_part", F.pmod("h", F.lit(16))).withColumn("_pos", F.row_number().over(part))
    hashed = near.where(F.col("_pos") <= k).select(group, "h")
    w = Window.partitionBy(group).orderBy("h")
    kept = hashed.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= k)
    kth = kept.groupBy(group).agg(F.max(F.when(F.col("pos") == k, F.col("h"))).alias("kth"))
    return kept.join(kth, group)


def jaccard_from_bottom_k(sketch: DataFrame, group: str) -> DataFrame:
    """Estimated Jaccard of every pair of groups sharing a sketched hash.

    For a pair (a, b) the common threshold is the smaller of the two groups'
    k-th hashes; below it both sketches are complete, so the Jaccard of the
    hashes under the threshold estimates the Jaccard of the sets (exact when
    both sets fit in their sketches).  Sketch sizes per group are counted
    under each pair's threshold with a running count over the group's hashes.
    """
    a = sketch.select(F.col(group).alias("a"), "h", F.col("kth").alias("kth_a"))
    b = sketch.select(F.col(group).alias("b"), "h", F.col("kth").alias("kth_b"))
    pairs = a.join(b, "h").where(F.col("a") < F.col("b"))
    tau = F.least(F.col("kth_a"), F.col("kth_b"))
    within = F.when(tau.isNull(), True).otherwise(F.col("h") <= tau)
    shared = pairs.groupBy("a", "b").agg(
        F.count(F.when(within, 1)).alias("shared"), F.first(tau, ignorenulls=True).alias("tau")
    )
    # |A under tau| for each pair: a running count over the group's hashes,
    # probed at the pair's threshold (null threshold: the whole sketch).
    sizes = sketch.groupBy(group).agg(F.count(F.lit(1)).alias("n"))

    def under(side: str) -> DataFrame:
        probes = shared.select(F.col(side).alias(group), "a", "b", "tau").where(F.col("tau").isNotNull())
        items = sketch.select(group, F.col("h").alias("tau"), F.lit(None).cast("string").alias("a"),
                              F.lit(None).cast("string").alias("b"))
        u = items.withColumn("_item", F.lit(1)).unionByName(probes.withColumn("_item", F.lit(0)))
        w = Window.partitionBy(group).orderBy("tau", F.col("_item").desc()).rowsBetween(Window.unboundedPreceding, 0)
        counted = u.withColumn("_n", F.sum("_item").over(w)).where(F.col("_item") == 0)
        return counted.select("a", "b", F.col("_n").alias(f"n_{side}"))

    out = shared.join(under("a"), ["a", "b"], "left").join(under("b"), ["a", "b"], "left")
    out = out.join(sizes.select(F.col(group).alias("a"), F.col("n").alias("_sa")), "a").join(
        sizes.select(F.col(group).alias("b"), F.col("n").alias("_sb")), "b"
    )
    na = F.coalesce("n_a", "_sa")
    nb = F.coalesce("n_b", "_sb")
    return out.select(
        F.col("a").alias(f"{group}_a"),
        F.col("b").alias(f"{group}_b"),
        (F.col("shared") / (na + nb - F.col("shared"))).alias("jaccard"),
    )
