"""Cleaning of landed chart rows and extracted channel rows.

Both cleaners are one narrow projection: no shuffle, every input row kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstar.functions.counters import strict_int, strict_long
from trendstar.functions.time import (
    MISSING_PUBLISH,
    OPEN_END_DATE,
    landing_day,
    parse_instant,
    to_local_time,
)
from trendstar.schemas import CHANNEL_COLUMNS, VIDEO_COLUMNS
from trendstar.session import LOCAL_ZONE

# Text written for a missing channel or video id by the cleaning step.
MISSING_ID = "None"


def blank_to_null(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col, F.lit(""))


def local_publish(publish_date: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Local publish time: missing text becomes the sentinel, junk becomes null."""
    filled = F.coalesce(blank_to_null(publish_date), F.lit(MISSING_PUBLISH))
    return to_local_time(parse_instant(filled), zone)


def local_creation_date(date_created: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Channel creation date in the local zone; null or junk gives null."""
    return F.to_date(to_local_time(parse_instant(date_created), zone))


def clean_videos(landed: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Typed, locally timed video rows from landed chart rows (all text).

    ``landed`` carries the landed chart columns plus ``landed_at``.  The landing
    day is the UTC date of ``landed_at``; a non-integer in a numeric column
    fails the job.
    """
    local = local_publish("publish_date", zone)
    return landed.select(
        landing_day("landed_at").alias("load_date"),
        F.col("run_label"),
        F.to_date(local).alias("date_published"),
        F.hour(local).alias("publish_time_hours"),
        F.minute(local).alias("publish_time_minutes"),
        F.col("region_code"),
        strict_int("rank").alias("rank"),
        strict_int("is_current").alias("is_current"),
        strict_int("category_id").alias("category_id"),
        F.coalesce(blank_to_null("channel_id"), F.lit(MISSING_ID)).alias("channel_id"),
        F.coalesce(blank_to_null("video_id"), F.lit(MISSING_ID)).alias("video_id"),
        strict_long("view_count").alias("view_count"),
        strict_long("like_count").alias("like_count"),
        strict_long("comment_count").alias("comment_count"),
    ).select(*VIDEO_COLUMNS)


def stamp_open_version(df: DataFrame, start_date: Column | str) -> DataFrame:
    """Add ``start_date``, an open ``end_date`` and ``is_current = 1``."""
    start = F.col(start_date) if isinstance(start_date, str) else start_date
    return df.withColumns(
        {
            "start_date": start.cast("date"),
            "end_date": F.lit(OPEN_END_DATE).cast("date"),
            "is_current": F.lit(1),
        }
    )


def clean_channels(snapshots: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Dated open-version channel rows from extracted channel snapshots.

    Text columns are copied exactly; the creation instant becomes a local date.
    """
    df = snapshots.select(
        F.col("channel_id"),
        F.col("channel_name"),
        local_creation_date("date_created", zone).alias("date_created"),
        F.col("country_of_origin"),
        F.col("view_count").cast("bigint").alias("view_count"),
        F.col("subscriber_count").cast("bigint").alias("subscriber_count"),
        F.col("video_count").cast("int").alias("video_count"),
        F.col("load_date"),
        F.col("extracted_at"),
    )
    return stamp_open_version(df, "load_date").select(*CHANNEL_COLUMNS)
