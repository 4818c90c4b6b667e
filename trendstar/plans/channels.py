"""Channel-side jobs: chart rows with channel statistics as of their run day,
and channel name search."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar import tables
from trendstar.functions.time import run_day
from trendstar.operators.asof import asof_lookup
from trendstar.operators.dedup import distinct_chart_rows, latest_snapshot_per_day
from trendstar.session import use_utc


def placements_with_channel(chart_rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    rows = (
        distinct_chart_rows(chart_rows.where(F.col("channel_id").isNotNull()))
        .withColumn("run_day", run_day("run_label"))
    )
    snaps = latest_snapshot_per_day(snapshots).select(
        "channel_id", F.col("load_date").alias("snapshot_date"), "channel_name", "subscriber_count",
        F.col("view_count").alias("channel_views"),
    )
    joined = asof_lookup(
        rows, snaps, "channel_id", "run_day", "snapshot_date", ["channel_name", "subscriber_count", "channel_views"]
    )
    return joined.select(
        "run_label", "region_code", F.col("rank").try_cast("int").alias("rank"), "video_id", "channel_id",
        "snapshot_date", "channel_name", "subscriber_count", "channel_views",
    )


def placement_channel_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each chart row with its channel's statistics as known on the run's day."""
    use_utc(spark)
    return placements_with_channel(tables.chart_rows(spark, root), tables.channel_snapshots(spark, root))


PLACEMENT_CHANNEL_AS_OF_SQL = """
WITH d AS (SELECT DISTINCT * EXCLUDE (landed_at) FROM chart_rows WHERE channel_id IS NOT NULL),
s0 AS (SELECT DISTINCT * FROM channel_snapshots),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY channel_id, load_date ORDER BY extracted_at DESC, channel_name DESC NULLS LAST,
  date_created DESC NULLS LAST, country_of_origin DESC NULLS LAST, view_count DESC NULLS LAST, subscriber_count DESC NULLS LAST,
  video_count DESC NULLS LAST) AS rn FROM s0) x WHERE rn = 1),
j AS (
  SELECT d.*, s.load_date AS snapshot_date, s.channel_name, s.subscriber_count, s.view_count AS channel_views,
         row_number() OVER (PARTITION BY d.run_label, d.region_code, d.rank, d.video_id, d.channel_id, d.publish_date, d.category_id, d.view_count, d.like_count, d.comment_count, d.is_current ORDER BY s.load_date DESC NULLS LAST) AS k
  FROM d LEFT JOIN s ON s.channel_id = d.channel_id AND s.load_date <= CAST(left(d.run_label, 10) AS DATE)
)
SELECT run_label, region_code, try_cast(rank AS INTEGER) AS rank, video_id, channel_id, snapshot_date, channel_name, subscriber_count, channel_views
FROM j WHERE k = 1
"""


def fold_text(values: pd.Series) -> pd.Series:
    """NFKC-normalised, case-folded text with white space trimmed and collapsed."""

    def one(v):
        if v is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", v).casefold().split())

    return values.map(one)


def folded(col: F.Column) -> F.Column:
    """``fold_text`` as an Arrow-batched pandas UDF."""
    return F.pandas_udf(fold_text, "string")(col)


def search_names(snapshots: DataFrame, text: str) -> DataFrame:
    """Distinct (channel_id, channel_name) whose folded name contains the folded
    search text, with the first and last day the pair was seen.

    Names are aggregated per distinct pair first, so the Python fold runs once
    per distinct name pair, in Arrow batches.
    """
    needle = fold_text(pd.Series([text]))[0]
    pairs = snapshots.groupBy("channel_id", "channel_name").agg(
        F.min("load_date").alias("first_seen"), F.max("load_date").alias("last_seen")
    )
    return pairs.where(F.contains(folded(F.col("channel_name")), F.lit(needle))).select(
        "channel_id", "channel_name", "first_seen", "last_seen"
    )


DEFAULT_SEARCH = "studio"


def channel_name_search(spark: SparkSession, root: str, text: str = DEFAULT_SEARCH) -> DataFrame:
    """Channels whose name contains a search text, ignoring case, width and padding."""
    use_utc(spark)
    return search_names(tables.channel_snapshots(spark, root), text)
