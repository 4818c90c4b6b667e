"""How long videos stay in regional charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstar import tables
from trendstar.functions.time import run_time
from trendstar.session import use_utc


def chart_stays(chart_rows: DataFrame) -> DataFrame:
    """(region_code, video_id, category_id, days, is_open) of every stay whose start is known.

    A stay is a longest series of a region's consecutive runs that all hold the
    video.  It ends at the region's next run, or is open if there is none yet.
    ``category_id`` is the least one of its first run.  Stays from a region's
    first run on may have begun earlier and are left out.
    """
    in_region = Window.partitionBy("region_code").orderBy("run_label")
    runs = chart_rows.select("region_code", "run_label").distinct().select(
        "region_code", "run_label",
        F.row_number().over(in_region).alias("run_no"),
        F.unix_seconds(run_time("run_label")).alias("at"),
        F.unix_seconds(run_time(F.lead("run_label").over(in_region))).alias("next_at"),
    )
    seen = (
        chart_rows.where("video_id <> ''")
        .groupBy("region_code", "run_label", "video_id")
        .agg(F.min(F.col("category_id").try_cast("int")).alias("category_id"))
        .join(runs, ["region_code", "run_label"])
    )
    in_chart = Window.partitionBy("region_code", "video_id").orderBy("run_no")
    stays = (
        seen.withColumn("stay", F.col("run_no") - F.row_number().over(in_chart))
        .groupBy("region_code", "video_id", "stay")
        .agg(
            F.min(F.struct("run_no", "at", "category_id")).alias("first"),
            F.max(F.struct("run_no", "at", "next_at")).alias("last"),
        )
        .where("first.run_no > 1")
    )
    until = F.coalesce("last.next_at", "last.at")
    return stays.select(
        "region_code", "video_id", "first.category_id",
        F.floor((until - F.col("first.at")) / 86400).cast("int").alias("days"),
        F.col("last.next_at").isNull().alias("is_open"),
    )


def survival_curve(stays: DataFrame) -> DataFrame:
    """Per category and day: stays at risk, stays ended, and the share that outlasts the day.

    An open stay counts as at risk for as long as it was watched, and never as
    ended (the product-limit estimate).  Only day counts reach the windows.
    """
    counts = stays.groupBy("category_id", F.col("days").alias("day_no")).agg(
        F.count("*").alias("stays"), F.count_if(~F.col("is_open")).alias("ended")
    )
    days = counts.groupBy("category_id").agg(F.max("day_no").alias("last")).select(
        F.col("category_id").alias("category"), F.explode(F.sequence(F.lit(0), "last")).alias("day")
    )
    same_day = F.col("category_id").eqNullSafe(F.col("category")) & (F.col("day_no") == F.col("day"))
    onward = Window.partitionBy("category").orderBy("day")
    at_risk = days.join(counts, same_day, "left").select(
        F.col("category").alias("category_id"),
        F.col("day").alias("day_no"),
        F.sum(F.coalesce("stays", F.lit(0))).over(onward.rowsBetween(0, Window.unboundedFollowing)).alias("at_risk"),
        F.coalesce("ended", F.lit(0)).alias("ended"),
    )
    upto = Window.partitionBy("category_id").orderBy("day_no")
    return at_risk.withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(upto))


def chart_survival_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per category, the share of stays in regional charts that outlasts each day."""
    use_utc(spark)
    return survival_curve(chart_stays(tables.chart_rows(spark, root)))


CHART_SURVIVAL_CURVE_SQL = """
WITH runs AS (
  SELECT region_code, run_label, strptime(run_label, '%Y-%m-%d_%H-%M-%S') AS run_at FROM chart_rows GROUP BY ALL
), follow AS (
  SELECT *, lag(run_label) OVER w AS before, lead(run_label) OVER w AS after, lead(run_at) OVER w AS after_at
  FROM runs WINDOW w AS (PARTITION BY region_code ORDER BY run_label)
), seen AS (
  SELECT region_code, run_label, video_id, min(try_cast(category_id AS INTEGER)) AS category_id
  FROM chart_rows WHERE video_id <> '' GROUP BY ALL
), begun AS (
  SELECT s.*, f.run_at FROM seen s JOIN follow f USING (region_code, run_label)
  WHERE f.before IS NOT NULL
    AND NOT EXISTS (FROM seen p WHERE p.region_code = s.region_code AND p.video_id = s.video_id AND p.run_label = f.before)
), finished AS (
  SELECT s.region_code, s.video_id, s.run_label, f.run_at, f.after_at FROM seen s JOIN follow f USING (region_code, run_label)
  WHERE NOT EXISTS (FROM seen n WHERE n.region_code = s.region_code AND n.video_id = s.video_id AND n.run_label = f.after)
), stays AS (
  SELECT b.category_id, arg_min(o.after_at IS NULL, o.run_label) AS is_open,
         CAST(floor(epoch(arg_min(coalesce(o.after_at, o.run_at), o.run_label) - b.run_at) / 86400) AS INTEGER) AS days
  FROM begun b JOIN finished o ON o.region_code = b.region_code AND o.video_id = b.video_id AND o.run_label >= b.run_label
  GROUP BY b.region_code, b.video_id, b.run_label, b.category_id, b.run_at
), days AS (
  SELECT category_id, CAST(unnest(range(0, CAST(max(days) AS BIGINT) + 1)) AS INTEGER) AS day_no FROM stays GROUP BY category_id
), risk AS (
  SELECT d.category_id, d.day_no, count(*) FILTER (s.days >= d.day_no) AS at_risk,
         count(*) FILTER (s.days = d.day_no AND NOT s.is_open) AS ended
  FROM days d JOIN stays s ON s.category_id IS NOT DISTINCT FROM d.category_id GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY category_id ORDER BY day_no) AS survival FROM risk
"""
