"""Moving the loaded warehouse to another time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar import tables
from trendstar.operators.dimensions import rezone_minutes
from trendstar.plans.star import loaded_warehouse
from trendstar.plans.warehouse import Warehouse
from trendstar.session import use_utc

NEW_ZONE = "Europe/Berlin"


def rezone_report(before: Warehouse, after: Warehouse) -> DataFrame:
    """Each publish minute of ``after``: the minutes of ``before`` it stands for, and its placements."""
    placements = after.state().fact_video.groupBy("date_id").agg(
        F.count("*").alias("placements"), F.count_if(F.col("is_current") == 1).alias("current_placements")
    )
    moved = rezone_minutes(before.state().dim_video_date, before.head().zone, after.head().zone)
    merged = moved.where("date_id = new_id").select("date_id", "merged")
    none = F.lit(0).cast("long")
    return after.state().dim_video_date.join(merged, "date_id").join(placements, "date_id", "left").select(
        "date_published", "hours", "minutes", "year", "month", "week", "day", "merged",
        F.coalesce("placements", none).alias("placements"), F.coalesce("current_placements", none).alias("current_placements"),
    )


def rezone_warehouse(spark: SparkSession, root: str, zone: str = NEW_ZONE) -> DataFrame:
    """Move the loaded warehouse to ``zone`` and report the publish minutes it then has."""
    use_utc(spark)
    before = loaded_warehouse(spark, root)
    return rezone_report(before, before.rezoned(zone, tables.chart_rows(spark, root), tables.channel_snapshots(spark, root)))
