"""Chart-placement fact.

A placement is (video_id, category_id, date_id, channel_id, region_code,
rank); its slot is (region_code, rank).  When a day stages a slot with a
placement that differs (nulls equal) from the slot's current fact, the current
fact is expired and the staged placement is appended as current, carrying the
counters of the day it was first seen.  Slots not staged stay as they are.

Because a slot's current fact after a staged day is that day's placement, the
merge of many days is one window over each slot's staged days in date order:
a day inserts when its placement differs from the previous staged day's (or
the slot's current fact before the batch).  Each slot holds at most one row
per day, so the window partitions stay small however large the data grows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstar.operators.dedup import keep_latest_run
from trendstar.schemas import FACT_VIDEO_COLUMNS, VIDEO_COLUMNS

SLOT = ["region_code", "rank"]
PLACEMENT = ["video_id", "category_id", "date_id", "channel_id"]
COUNTERS = ["view_count", "like_count", "comment_count"]


def stage_videos(videos: DataFrame) -> DataFrame:
    """Staged chart rows of each day: per region only the day's last run,
    identical rows once."""
    latest = keep_latest_run(videos.select(*VIDEO_COLUMNS), "load_date")
    return latest.distinct()


def one_row_per_slot(staged_videos: DataFrame) -> DataFrame:
    """Staged rows with one row per slot and day.

    A run can list a rank twice.  The least row by video, category, publish
    minute and channel counts, then the one with the greatest counters; nulls
    come last.
    """
    least = ["video_id", "category_id", "date_published", "publish_time_hours", "publish_time_minutes", "channel_id"]
    w = Window.partitionBy("load_date", *SLOT).orderBy(
        *[F.col(c).asc_nulls_last() for c in least], *[F.col(c).desc_nulls_last() for c in COUNTERS]
    )
    return staged_videos.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def key_placements(staged_videos: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The row of each slot and day with the ``date_id`` of its publish minute."""
    minutes = dim_date.select(
        F.col("date_id"),
        F.col("date_published").alias("_dp"),
        F.col("hours").alias("_h"),
        F.col("minutes").alias("_m"),
    )
    cond = [
        F.col("date_published").eqNullSafe(F.col("_dp")),
        F.col("publish_time_hours").eqNullSafe(F.col("_h")),
        F.col("publish_time_minutes").eqNullSafe(F.col("_m")),
    ]
    return one_row_per_slot(staged_videos).join(minutes, cond, "left").select("load_date", *SLOT, *PLACEMENT, *COUNTERS)


def _same_placement(prefix_a: str, prefix_b: str) -> F.Column:
    cond = None
    for c in PLACEMENT:
        eq = F.col(f"{prefix_a}{c}").eqNullSafe(F.col(f"{prefix_b}{c}"))
        cond = eq if cond is None else cond & eq
    return cond


@dataclass
class FactMerge:
    fact: DataFrame  # the whole fact after the merge
    closed: DataFrame  # rows expired in this merge (or appended already expired)
    current: DataFrame  # current rows after the merge
    counts: DataFrame  # (load_date, facts_inserted, facts_expired)
    displacements: DataFrame  # expired rows with the placement that replaced them
    inserts: DataFrame  # the appended placements with their successors (shared by the others)


def merge_chart_fact(fact: DataFrame, placements: DataFrame) -> FactMerge:
    """Apply keyed placements of one or more days (see ``key_placements``)."""
    current = fact.where(F.col("is_current") == 1)
    history = fact.where(~F.col("is_current").eqNullSafe(F.lit(1)))
    # The slot's current fact before the batch, as the first element of its sequence.
    before = current.groupBy(*SLOT).agg(
        F.max(F.struct(*PLACEMENT)).alias("_p"), F.count(F.lit(1)).alias("_n_current")
    ).select(
        *SLOT,
        F.lit(None).cast("date").alias("load_date"),
        *[F.col(f"_p.{c}").alias(c) for c in PLACEMENT],
        *[F.lit(None).cast("bigint").alias(c) for c in COUNTERS],
        F.col("_n_current"),
    )
    seq = placements.select(
        *SLOT, "load_date", *PLACEMENT, *COUNTERS, F.lit(0).cast("bigint").alias("_n_current")
    ).unionByName(before)
    w = Window.partitionBy(*SLOT).orderBy(F.col("load_date").asc_nulls_first())
    lagged = seq
    for c in PLACEMENT + ["_n_current", "load_date"]:
        lagged = lagged.withColumn(f"_prev_{c}", F.lag(c).over(w))
    has_prev = F.col("_prev_load_date").isNotNull() | F.col("_prev__n_current").isNotNull()
    inserts = lagged.where(
        F.col("load_date").isNotNull() & (~has_prev | ~_same_placement("", "_prev_"))
    )
    # Each insert expires the slot's previous current row(s).
    w_ins = Window.partitionBy(*SLOT).orderBy("load_date")
    inserts = (
        inserts.withColumn("_next_day", F.lead("load_date").over(w_ins))
        .withColumn(
            "_expired_before",
            F.when(~has_prev, 0)
            .when(F.col("_prev_load_date").isNull(), F.col("_prev__n_current"))
            .otherwise(1),
        )
        .withColumn("_next_video", F.lead("video_id").over(w_ins))
        .withColumn("_next_category", F.lead("category_id").over(w_ins))
    )
    appended = inserts.select(
        *[c for c in FACT_VIDEO_COLUMNS if c != "is_current"],
        F.when(F.col("_next_day").isNull(), 1).otherwise(0).alias("is_current"),
    ).select(*FACT_VIDEO_COLUMNS)
    first_insert = inserts.groupBy(*SLOT).agg(
        F.min(F.struct("load_date", "video_id", "category_id")).alias("_f")
    )
    updated_current = current.join(first_insert, SLOT, "left")
    updated = updated_current.select(
        *[c for c in FACT_VIDEO_COLUMNS if c != "is_current"],
        F.when(F.col("_f").isNotNull(), 0).otherwise(F.col("is_current")).alias("is_current"),
    ).select(*FACT_VIDEO_COLUMNS)
    after = updated.unionByName(appended)
    counts_ins = inserts.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("facts_inserted"), F.sum("_expired_before").alias("facts_expired")
    )
    displaced_old = updated_current.where(F.col("_f").isNotNull()).select(
        F.col("_f.load_date").alias("load_date"),
        *SLOT,
        "video_id",
        "category_id",
        F.col("_f.video_id").alias("new_video_id"),
        F.col("_f.category_id").alias("new_category_id"),
    )
    displaced_new = inserts.where(F.col("_next_day").isNotNull()).select(
        F.col("_next_day").alias("load_date"),
        *SLOT,
        "video_id",
        "category_id",
        F.col("_next_video").alias("new_video_id"),
        F.col("_next_category").alias("new_category_id"),
    )
    return FactMerge(
        fact=history.unionByName(after),
        closed=after.where(F.col("is_current") != 1),
        current=after.where(F.col("is_current") == 1),
        counts=counts_ins.select(
            "load_date", "facts_inserted", F.col("facts_expired").cast("bigint").alias("facts_expired")
        ),
        displacements=displaced_old.unionByName(displaced_new),
        inserts=inserts,
    )
