"""Schemas of the landed, cleaned, staged and star tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Landed chart rows: every value is text, as the landing files give them.
LANDED_CHART_COLUMNS = [
    "run_label", "publish_date", "channel_id", "video_id", "category_id", "view_count",
    "like_count", "comment_count", "region_code", "rank", "is_current",
]
LANDED_CHART = _schema(*[(c, StringType()) for c in LANDED_CHART_COLUMNS])

# Chart rows as extracted from responses, before cleaning.
RAW_VIDEOS = _schema(
    ("response_id", LongType()), ("run_label", StringType()), ("publish_date", StringType()),
    ("channel_id", StringType()), ("video_id", StringType()), ("category_id", IntegerType()),
    ("view_count", LongType()), ("like_count", LongType()), ("comment_count", LongType()),
    ("region_code", StringType()), ("rank", IntegerType()), ("is_current", IntegerType()),
)

# Cleaned, locally timed video rows (one per landed chart row).
VIDEOS = _schema(
    ("load_date", DateType()), ("run_label", StringType()), ("date_published", DateType()),
    ("publish_time_hours", IntegerType()), ("publish_time_minutes", IntegerType()),
    ("region_code", StringType()), ("rank", IntegerType()), ("is_current", IntegerType()),
    ("category_id", IntegerType()), ("channel_id", StringType()), ("video_id", StringType()),
    ("view_count", LongType()), ("like_count", LongType()), ("comment_count", LongType()),
)
VIDEO_COLUMNS = VIDEOS.fieldNames()

# Staged videos: the cleaned columns bound by position into the staging table.
VIDEO_DATA = _schema(
    ("load_date", DateType()), ("run_label", StringType()), ("date_published", DateType()),
    ("published_hours", IntegerType()), ("published_minutes", IntegerType()),
    ("region_code", StringType()), ("rank", IntegerType()), ("is_current", IntegerType()),
    ("category_id", IntegerType()), ("channel_id", StringType()), ("video_id", StringType()),
    ("view_count", LongType()), ("like_count", LongType()), ("comment_count", LongType()),
)

# Cleaned channel rows, stamped as open versions.
CHANNELS = _schema(
    ("channel_id", StringType()), ("channel_name", StringType()), ("date_created", DateType()),
    ("country_of_origin", StringType()), ("view_count", LongType()),
    ("subscriber_count", LongType()), ("video_count", IntegerType()),
    ("start_date", DateType()), ("end_date", DateType()), ("is_current", IntegerType()),
    ("extracted_at", TimestampType()),
)
CHANNEL_COLUMNS = CHANNELS.fieldNames()
CHANNEL_DATA = CHANNELS
CHANNEL_DATA_STAGED = StructType(CHANNELS.fields + [StructField("load_date", DateType(), True)])

DIM_CHANNEL = _schema(*[(f.name, f.dataType) for f in CHANNELS.fields if f.name != "extracted_at"])
DIM_CHANNEL_COLUMNS = DIM_CHANNEL.fieldNames()

DIM_VIDEO_DATE = _schema(
    ("date_id", LongType()), ("date_published", DateType()), ("year", IntegerType()),
    ("month", IntegerType()), ("week", IntegerType()), ("day", IntegerType()),
    ("hours", IntegerType()), ("minutes", IntegerType()),
)
DIM_VIDEO_DATE_COLUMNS = DIM_VIDEO_DATE.fieldNames()

FACT_VIDEO = _schema(
    ("video_id", StringType()), ("category_id", IntegerType()), ("date_id", LongType()),
    ("channel_id", StringType()), ("region_code", StringType()), ("view_count", LongType()),
    ("like_count", LongType()), ("comment_count", LongType()), ("rank", IntegerType()),
    ("is_current", IntegerType()),
)
FACT_VIDEO_COLUMNS = FACT_VIDEO.fieldNames()

REGION_DATA = _schema(("code", StringType()), ("name", StringType()))
CATEGORY_DATA = _schema(("id", StringType()), ("category_type", StringType()), ("assignable", StringType()))
DIM_CATEGORY = _schema(
    ("category_type", StringType()), ("assignable", StringType()), ("category_id", StringType())
)

RESPONSES = _schema(
    ("response_id", LongType()), ("endpoint", StringType()), ("request_key", StringType()),
    ("load_date", DateType()), ("fetched_at", TimestampType()), ("status", IntegerType()),
    ("body", StringType()),
)

CHANNEL_SNAPSHOT = _schema(
    ("channel_id", StringType()), ("channel_name", StringType()), ("date_created", StringType()),
    ("country_of_origin", StringType()), ("view_count", LongType()),
    ("subscriber_count", LongType()), ("video_count", IntegerType()), ("load_date", DateType()),
    ("extracted_at", TimestampType()),
)


