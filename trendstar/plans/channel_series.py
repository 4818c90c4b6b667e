"""Channels over time: gap-free counters, and the names and countries they had."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstar import tables
from trendstar.functions.time import OPEN_END_DATE
from trendstar.operators.history import TRACKED
from trendstar.session import use_utc
from trendstar.sources.responses import MISSING_CHANNEL_TEXT

ATTRIBUTES = ["channel_name", "country_of_origin"]


def _named(snapshots: DataFrame) -> DataFrame:
    """Snapshots of a channel; the service returned none for the others."""
    return snapshots.where(~F.col("channel_id").eqNullSafe(F.lit("")))


def daily_series(snapshots: DataFrame) -> DataFrame:
    """One row per channel and calendar day between its first and last snapshot.

    Each counter carries its own last known value; nothing is carried back.
    Snapshots are first reduced to one row a day, and the days without one are
    made from the row before them, so no task sorts a channel's whole range of
    rows.
    """
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("extracted_at", c)))[c].alias(c) for c in TRACKED]
    by_day = _named(snapshots).groupBy("channel_id", "load_date").agg(*latest)
    days = Window.partitionBy("channel_id").orderBy("load_date")
    known = by_day.select(
        "channel_id", "load_date",
        *[F.last(c, ignorenulls=True).over(days).alias(c) for c in TRACKED],
        F.coalesce(F.date_sub(F.lead("load_date").over(days), 1), "load_date").alias("_until"),
    )
    return known.withColumn("day", F.explode(F.sequence("load_date", "_until"))).select(
        "channel_id", "day", *TRACKED, F.datediff("day", "load_date").alias("snapshot_age")
    )


def channel_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """A gap-free daily series of every channel's counters."""
    use_utc(spark)
    return daily_series(tables.channel_snapshots(spark, root))


CHANNEL_DAILY_SERIES_SQL = """
WITH s AS (SELECT * FROM channel_snapshots WHERE channel_id <> ''),
d AS (
  SELECT channel_id, CAST(unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM s GROUP BY channel_id
), v AS (
  SELECT channel_id, load_date,
         arg_max(view_count, (extracted_at, view_count)) FILTER (view_count IS NOT NULL) AS a,
         arg_max(subscriber_count, (extracted_at, subscriber_count)) FILTER (subscriber_count IS NOT NULL) AS b,
         arg_max(video_count, (extracted_at, video_count)) FILTER (video_count IS NOT NULL) AS c
  FROM s GROUP BY ALL
), f AS (
  SELECT d.channel_id, day, last_value(a IGNORE NULLS) OVER w AS view_count,
         last_value(b IGNORE NULLS) OVER w AS subscriber_count, last_value(c IGNORE NULLS) OVER w AS video_count,
         last_value(v.load_date IGNORE NULLS) OVER w AS seen
  FROM d LEFT JOIN v ON v.channel_id = d.channel_id AND v.load_date = d.day
  WINDOW w AS (PARTITION BY d.channel_id ORDER BY day)
)
SELECT channel_id, day, view_count, subscriber_count, video_count, CAST(day - seen AS INTEGER) AS snapshot_age FROM f
"""


def attribute_periods(snapshots: DataFrame) -> DataFrame:
    """Periods in which a channel kept a name or country.

    Null, empty and missing values are unknown: they neither start nor end a
    period.  A day's value is the last one extracted, at a tie the greatest.
    """
    def known(c: str) -> F.Column:
        return F.when(~F.col(c).isin("", MISSING_CHANNEL_TEXT), F.struct("extracted_at", F.col(c).alias("value")))

    by_day = _named(snapshots).groupBy("channel_id", "load_date").agg(*[F.max(known(c))["value"].alias(c) for c in ATTRIBUTES])
    values = by_day.unpivot(["channel_id", "load_date"], ATTRIBUTES, "attribute", "value").where(F.col("value").isNotNull())
    days = Window.partitionBy("channel_id", "attribute").orderBy("load_date")
    starts = values.withColumn("_before", F.lag("value").over(days)).where(~F.col("value").eqNullSafe(F.col("_before")))
    end = F.lead("load_date").over(days)
    return starts.select(
        "channel_id", "attribute", "value", F.col("load_date").alias("start_date"),
        F.coalesce(end, F.lit(OPEN_END_DATE).cast("date")).alias("end_date"), F.when(end.isNull(), 1).otherwise(0).alias("is_current"),
    )


def channel_rename_history(spark: SparkSession, root: str) -> DataFrame:
    """Each channel's names and countries with the days they were valid."""
    use_utc(spark)
    return attribute_periods(tables.channel_snapshots(spark, root))


CHANNEL_RENAME_HISTORY_SQL = """
WITH u AS (
  SELECT channel_id, load_date, extracted_at, 'channel_name' AS attribute, channel_name AS value FROM channel_snapshots
  UNION ALL SELECT channel_id, load_date, extracted_at, 'country_of_origin', country_of_origin FROM channel_snapshots
), v AS (
  SELECT channel_id, attribute, load_date, arg_max(value, (extracted_at, value)) AS value
  FROM u WHERE channel_id <> '' AND value NOT IN ('', 'Not_found') GROUP BY ALL
), p AS (
  SELECT *, lag(value) OVER (PARTITION BY channel_id, attribute ORDER BY load_date) AS earlier FROM v
), s AS (SELECT *, lead(load_date) OVER (PARTITION BY channel_id, attribute ORDER BY load_date) AS later FROM p WHERE earlier IS DISTINCT FROM value)
SELECT channel_id, attribute, value, load_date AS start_date, coalesce(later, DATE '9999-12-31') AS end_date,
       CASE WHEN later IS NULL THEN 1 ELSE 0 END AS is_current
FROM s
"""
