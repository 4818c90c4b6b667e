"""Approximate answers for dashboards at scale, and region clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar import tables
from trendstar.functions.time import landing_day, run_day
from trendstar.operators.dedup import distinct_chart_rows
from trendstar.operators.sketches import BOTTOM_K, bottom_k, hll_distinct, jaccard_from_bottom_k, quantiles
from trendstar.session import shared_root, use_utc


def approx_distinct_videos_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct charting videos per region and day (HyperLogLog)."""
    use_utc(spark)
    rows = tables.chart_rows(spark, root).where(F.col("video_id").isNotNull())
    return rows.groupBy("region_code", run_day("run_label").alias("run_day")).agg(
        hll_distinct("video_id").alias("approx_videos")
    )


def approx_distinct_channels_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct charting channels per landing day and request batches."""
    use_utc(spark)
    rows = tables.chart_rows(spark, root).where(F.col("channel_id").isNotNull())
    est = rows.groupBy(landing_day("landed_at").alias("load_date")).agg(
        hll_distinct("channel_id").alias("approx_channels")
    )
    return est.withColumn("approx_batches", F.ceil(F.col("approx_channels") / F.lit(50)).cast("bigint"))


def approx_view_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of chart views per category."""
    use_utc(spark)
    rows = (
        distinct_chart_rows(tables.chart_rows(spark, root))
        .select(
            F.col("category_id").try_cast("int").alias("category_id"),
            F.col("view_count").try_cast("bigint").alias("views"),
        )
        .where(F.col("views").isNotNull())
    )
    q = rows.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("n"), quantiles("views", [0.5, 0.9, 0.99]).alias("_q")
    )
    return q.select("category_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_heavy_channels(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Channels holding at least ``threshold`` of all chart slots.

    One pass over the chart rows builds per-channel slot counts (a mergeable
    aggregate, combined before the shuffle); the total is the sum of those
    counts, taken from the aggregate rather than from the rows, so the shares
    are exact and the rows are read once.
    """
    use_utc(spark)
    shared_root(spark)
    rows = tables.chart_rows(spark, root).where(F.col("channel_id").isNotNull())
    per = rows.groupBy("channel_id").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    total = per.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return per.select("channel_id", F.lit(None).cast("double").alias("approx_share")).limit(0)
    return per.select("channel_id", (F.col("_n") / F.lit(total)).alias("approx_share")).where(
        F.col("approx_share") >= threshold
    )


def region_sketches(chart_rows: DataFrame, k: int = BOTTOM_K) -> DataFrame:
    videos = chart_rows.where(F.col("video_id").isNotNull()).select("region_code", "video_id")
    return bottom_k(videos, "region_code", "video_id", k)


def approx_region_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Estimated Jaccard similarity of every pair of regions' video sets.

    Each region keeps a bottom-k sketch of its video hashes; pairs compare
    sketches, so the pair step costs at most regions^2 x k, whatever the
    number of chart rows.  Pairs whose estimate is 0 are omitted.
    """
    use_utc(spark)
    sims = jaccard_from_bottom_k(region_sketches(tables.chart_rows(spark, root)), "region_code")
    return sims.select(
        F.col("region_code_a").alias("region_a"), F.col("region_code_b").alias("region_b"),
        F.col("jaccard").alias("approx_jaccard"),
    ).where(F.col("approx_jaccard") > 0)


APPROX_HEAVY_CHANNELS_SQL = """
WITH c AS (SELECT channel_id, count(*) AS n FROM chart_rows WHERE channel_id IS NOT NULL GROUP BY 1)
SELECT channel_id, n / (SELECT sum(n) FROM c) AS approx_share FROM c WHERE n / (SELECT sum(n) FROM c) >= 0.01
"""
