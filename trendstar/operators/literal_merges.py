"""The publish-minute merge as a plain ``INSERT ... SELECT`` statement does it.

Null parts never match under plain equality, so a minute with a null part is
added again by every load that stages it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.functions.time import calendar_parts
from trendstar.operators.dimensions import MINUTE_KEY, number_in_buckets
from trendstar.schemas import DIM_VIDEO_DATE_COLUMNS


def literal_minute_merge(dim_date: DataFrame, staged_videos: DataFrame, max_id: int) -> DataFrame:
    """Minutes of one day that do not equal (nulls never equal) a known minute."""
    keys = staged_videos.select(
        "date_published",
        F.col("publish_time_hours").alias("hours"),
        F.col("publish_time_minutes").alias("minutes"),
    ).distinct()
    known = dim_date.select(*[F.col(c).alias(f"_k_{c}") for c in MINUTE_KEY])
    cond = [keys[c] == known[f"_k_{c}"] for c in MINUTE_KEY]
    new = keys.join(known, cond, "left_anti")
    numbered = number_in_buckets(
        new, ["date_published"],
        [F.col("hours").asc_nulls_last(), F.col("minutes").asc_nulls_last()], max_id, "date_id",
    )
    parts = calendar_parts("date_published")
    return numbered.select(
        "date_id", "date_published", *[parts[p].alias(p) for p in ("year", "month", "week", "day")],
        "hours", "minutes",
    ).select(*DIM_VIDEO_DATE_COLUMNS)


def literal_minutes_all_days(staged_videos: DataFrame) -> DataFrame:
    """The minute dimension after every day of ``staged_videos``, in one pass.

    Under plain equality a minute with no null part is added on the first day
    it is staged; a minute with a null part never equals anything, so it is
    added again on every day it is staged.  Ids are numbered as the day-by-day
    merge numbers them: by day, then publish date, hour and minute.
    """
    keys = staged_videos.select(
        "load_date", "date_published",
        F.col("publish_time_hours").alias("hours"), F.col("publish_time_minutes").alias("minutes"),
    ).distinct()
    complete = F.col("date_published").isNotNull() & F.col("hours").isNotNull() & F.col("minutes").isNotNull()
    firsts = keys.where(complete).groupBy(*MINUTE_KEY).agg(F.min("load_date").alias("first_day"))
    repeats = keys.where(~complete).select(*MINUTE_KEY, F.col("load_date").alias("first_day"))
    numbered = number_in_buckets(
        firsts.unionByName(repeats), ["first_day", "date_published"],
        [F.col("hours").asc_nulls_last(), F.col("minutes").asc_nulls_last()], 0, "date_id",
    )
    parts = calendar_parts("date_published")
    return numbered.select(
        "date_id", "date_published", *[parts[p].alias(p) for p in ("year", "month", "week", "day")],
        "hours", "minutes",
    ).select(*DIM_VIDEO_DATE_COLUMNS)
