"""Publish-minute dimension and lookup dimensions.

A publish minute is (date_published, hours, minutes) in local time; null parts
compare equal, so every junk publish time shares one all-null minute.  New
minutes get surrogate ids that are unique, consecutive and larger than every
id given on an earlier day.  Ids are numbered inside (first day, publish date)
buckets, each offset by a running total of the bucket sizes, so no step ranks
all minutes in one partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstar.functions.time import calendar_parts, hour_and_minute, local_date
from trendstar.schemas import DIM_VIDEO_DATE_COLUMNS

MINUTE_KEY = ["date_published", "hours", "minutes"]


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    return [left[c].eqNullSafe(right[c]) for c in cols]


def staged_minutes(staged_videos: DataFrame) -> DataFrame:
    """(date_published, hours, minutes, first_day) of each distinct staged minute."""
    return (
        staged_videos.select(
            "load_date",
            "date_published",
            F.col("publish_time_hours").alias("hours"),
            F.col("publish_time_minutes").alias("minutes"),
        )
        .groupBy(*MINUTE_KEY)
        .agg(F.min("load_date").alias("first_day"))
    )


def number_in_buckets(
    rows: DataFrame,
    bucket: list[str],
    order: list,
    base_id: int,
    id_col: str,
    restart: list[str] | None = None,
) -> DataFrame:
    """Consecutive ids from ``base_id + 1`` in (bucket, order) order.

    Rows are numbered within their bucket; bucket offsets come from a running
    sum over the table of bucket sizes, which is as small as the number of
    buckets.  With ``restart`` (a leading part of ``bucket``) numbering starts
    again for each value of those columns.
    """
    restart = restart or []
    sizes = rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("_size"))
    bucket_order = [F.col(c).asc_nulls_last() for c in bucket if c not in restart]
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(
            Window.partitionBy(*restart).orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(*[F.col(c).alias(f"_b_{c}") for c in bucket], F.coalesce("_offset", F.lit(0)).alias("_offset"))
    cond = [rows[c].eqNullSafe(offsets[f"_b_{c}"]) for c in bucket]
    numbered = rows.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(*bucket).orderBy(*order))
    )
    return numbered.join(offsets, cond).select(
        *rows.columns,
        (F.lit(base_id) + F.col("_offset") + F.col("_rn")).cast("bigint").alias(id_col),
    )


@dataclass
class MinuteMerge:
    added: DataFrame  # new dimension rows, with first_day
    counts: DataFrame  # (load_date, minutes_inserted)


def merge_publish_minutes(dim_date: DataFrame, staged_videos: DataFrame, max_id: int) -> MinuteMerge:
    """Minutes of the staged days that the dimension lacks, with new ids.

    ``max_id`` is the greatest id already given (0 for an empty dimension).
    """
    minutes = staged_minutes(staged_videos)
    known = dim_date.select(*MINUTE_KEY)
    new = minutes.join(known, null_safe_on(minutes, known, MINUTE_KEY), "left_anti")
    numbered = number_in_buckets(
        new,
        ["first_day", "date_published"],
        [F.col("hours").asc_nulls_last(), F.col("minutes").asc_nulls_last()],
        max_id,
        "date_id",
    )
    parts = calendar_parts("date_published")
    added = numbered.select(
        "date_id",
        "date_published",
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["week"].alias("week"),
        parts["day"].alias("day"),
        "hours",
        "minutes",
        "first_day",
    )
    counts = added.groupBy(F.col("first_day").alias("load_date")).agg(
        F.count(F.lit(1)).alias("minutes_inserted")
    )
    return MinuteMerge(added=added, counts=counts)


def minute_dimension(added: DataFrame) -> DataFrame:
    return added.select(*DIM_VIDEO_DATE_COLUMNS)


def rezone_minutes(dim_date: DataFrame, zone: str, new_zone: str) -> DataFrame:
    """Publish minutes local to ``zone`` as they are in ``new_zone``.

    Minutes that become equal share the least of their ids, ``new_id``;
    ``merged`` says how many they are.  The all-null minute stays.  An hour that
    ``zone`` itself repeats in autumn is read as its first pass.
    """
    wall = F.expr("CAST(date_published AS TIMESTAMP) + make_dt_interval(0, hours, minutes, 0)")
    local = F.from_utc_timestamp(F.to_utc_timestamp(wall, zone), new_zone)
    hours, minutes = hour_and_minute("_local")
    moved = dim_date.withColumn("_local", local).withColumns(
        {"date_published": local_date("_local"), "hours": hours, "minutes": minutes, **calendar_parts("_local")}
    )
    same = Window.partitionBy("_local")
    return moved.withColumns({"new_id": F.min("date_id").over(same), "merged": F.count("*").over(same)}).drop("_local")


def load_region_dimension_rows(region_data: DataFrame) -> DataFrame:
    """The region dimension: one row per distinct staged (code, name)."""
    return region_data.select("code", "name").distinct()


def load_category_dimension_rows(category_data: DataFrame) -> DataFrame:
    """The category dimension: staged rows with ``id`` renamed and moved last."""
    return category_data.select(
        "category_type", "assignable", F.col("id").alias("category_id")
    ).distinct()
