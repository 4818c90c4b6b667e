"""Region graph: regions linked by shared trending videos, and its clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar import tables
from trendstar.operators.graph import connected_components
from trendstar.session import use_utc

LINK_JACCARD = 0.1


def region_jaccard(chart_rows: DataFrame) -> DataFrame:
    """Exact Jaccard of every pair of regions sharing a video over the period.

    Intersections come from a self-join on ``video_id`` of the distinct
    (region, video) pairs: a video joins at most once per region, so each
    join group is bounded by the number of regions.
    """
    sets = chart_rows.where(F.col("video_id").isNotNull()).select("region_code", "video_id").distinct()
    sizes = sets.groupBy("region_code").agg(F.count(F.lit(1)).alias("n"))
    a = sets.select("video_id", F.col("region_code").alias("region_a"))
    b = sets.select("video_id", F.col("region_code").alias("region_b"))
    shared = (
        a.join(b, "video_id")
        .where(F.col("region_a") < F.col("region_b"))
        .groupBy("region_a", "region_b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    na = sizes.select(F.col("region_code").alias("region_a"), F.col("n").alias("na"))
    nb = sizes.select(F.col("region_code").alias("region_b"), F.col("n").alias("nb"))
    return shared.join(na, "region_a").join(nb, "region_b").select(
        "region_a", "region_b", (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard")
    )


def clusters(chart_rows: DataFrame, threshold: float = LINK_JACCARD) -> DataFrame:
    regions = chart_rows.select(F.col("region_code").alias("node")).distinct()
    links = region_jaccard(chart_rows).where(F.col("jaccard") >= threshold).select(
        F.col("region_a").alias("src"), F.col("region_b").alias("dst")
    )
    comp = connected_components(regions, links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("region_code"), F.col("component").alias("cluster"), "size"
    )


def region_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Groups of regions connected by shared trending videos (Jaccard >= 0.1)."""
    use_utc(spark)
    return clusters(tables.chart_rows(spark, root))


REGION_CLUSTERS_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT region_code, video_id FROM chart_rows WHERE video_id IS NOT NULL),
n AS (SELECT region_code, count(*) AS n FROM s GROUP BY 1),
p AS (SELECT a.region_code AS ra, b.region_code AS rb, count(*) AS sh FROM s a JOIN s b
      ON a.video_id = b.video_id AND a.region_code < b.region_code GROUP BY ALL),
e AS (SELECT ra AS x, rb AS y FROM p JOIN n na ON na.region_code = ra JOIN n nb ON nb.region_code = rb
      WHERE sh / (na.n + nb.n - sh) >= 0.1),
e2 AS (SELECT x, y FROM e UNION SELECT y, x FROM e),
r AS (SELECT DISTINCT region_code FROM chart_rows),
reach(src, dst) AS (SELECT region_code, region_code FROM r UNION SELECT reach.src, e2.y FROM reach JOIN e2 ON e2.x = reach.dst)
SELECT src AS region_code, min(dst) AS cluster, count(DISTINCT dst) AS size FROM reach GROUP BY src
"""
