"""The publish-minute dimension as a plain insert statement leaves it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendstar import tables
from trendstar.operators.clean import clean_videos
from trendstar.operators.literal_merges import literal_minutes_all_days
from trendstar.session import stored, use_utc


def merge_publish_minutes_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Publish minutes under plain equality: a minute with a null part is added
    again on every day that stages it."""
    use_utc(spark)
    return literal_minutes_all_days(stored(clean_videos(tables.chart_rows(spark, root)), "cleaned_videos"))
