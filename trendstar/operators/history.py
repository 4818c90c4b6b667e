"""Type-2 channel history.

The history holds one row per channel version with a half-open validity
``[start_date, end_date)``; the open version has ``end_date = 9999-12-31`` and
``is_current = 1``.  A staged snapshot opens a new version when the channel is
unknown, or when its open version differs in a tracked counter (a null on
either side is no difference).  Everything else about a snapshot (name,
country, creation date) is ignored.

``merge_channel_history`` applies any number of days at once.  Per channel the
staged days form a short array (at most one entry per day) that Spark's
``aggregate`` higher-order function scans in date order, carrying the open
version's counters as state.  That keeps the sequential rule exact, inside
the JVM, with one shuffle on ``channel_id``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstar.functions.time import OPEN_END_DATE
from trendstar.schemas import DIM_CHANNEL_COLUMNS

TRACKED = ("view_count", "subscriber_count", "video_count")


def stage_channels(channels: DataFrame, on_conflict: str = "fail") -> DataFrame:
    """One staged row per (channel_id, start_date): the latest extraction.

    Identical rows count once.  Two different rows sharing the latest
    ``extracted_at`` are a conflict: with ``on_conflict="fail"`` the job
    fails, naming the channel and day; with ``"quarantine"`` that channel is
    left out of that day (see ``channel_conflicts`` to list them).
    """
    return settled(latest_extractions(channels), on_conflict)


def settled(latest: DataFrame, on_conflict: str = "fail") -> DataFrame:
    """The staged rows among ``latest_extractions``, by the rules of ``stage_channels``."""
    if on_conflict not in ("fail", "quarantine"):
        raise ValueError(f"unknown conflict policy {on_conflict!r}")
    n = F.col("_n")
    if on_conflict == "quarantine":
        return latest.where(n == 1).select(*DIM_CHANNEL_COLUMNS)
    checked = latest.withColumn(
        "_check",
        F.when(
            n > 1,
            F.raise_error(
                F.concat(
                    F.lit("conflicting channel snapshots for "),
                    F.col("channel_id"),
                    F.lit(" on "),
                    F.col("start_date").cast("string"),
                )
            ),
        ),
    )
    return checked.where(F.col("_check").isNull()).select(*DIM_CHANNEL_COLUMNS)


def latest_extractions(channels: DataFrame, *within: str) -> DataFrame:
    """The distinct rows of each channel-day's latest extraction, and how many there are (``_n``).

    With columns ``within``, each of their values has a latest extraction of its own.
    Ranking lets every task drop superseded extractions before rows are moved, and
    what is left moves once, however often a day was extracted.
    """
    key = Window.partitionBy("channel_id", "start_date", *within)
    newest = F.rank().over(key.orderBy(F.col("extracted_at").desc_nulls_last()))
    rows = channels.select(*DIM_CHANNEL_COLUMNS, "extracted_at", *within).withColumn("_newest", newest)
    return rows.where(F.col("_newest") == 1).drop("_newest").distinct().withColumn("_n", F.count(F.lit(1)).over(key))


def channel_conflicts(channels: DataFrame) -> DataFrame:
    """(channel_id, start_date, versions): channel-days whose latest extraction
    holds differing rows."""
    return conflicts_among(latest_extractions(channels))


def conflicts_among(latest: DataFrame) -> DataFrame:
    """``channel_conflicts`` of ``latest_extractions``."""
    return latest.where(F.col("_n") > 1).groupBy("channel_id", "start_date").agg(
        F.count(F.lit(1)).alias("versions")
    )


@dataclass
class ChannelMerge:
    """Result of merging staged channel days into the history."""

    dimension: DataFrame  # full history after the merge
    closed: DataFrame  # versions that are closed after the merge and were open or new before it
    open_versions: DataFrame  # open versions after the merge
    actions: DataFrame  # (start_date, channel_id, action): 2 new, 1 changed, 0 unchanged
    inserted: DataFrame  # the versions added
    scanned: DataFrame  # per channel, the days that open a version (shared by the others)
    first_change: DataFrame  # (channel_id, _close): the day an open version from before is closed


_SCAN = """
aggregate(
  days,
  named_struct('has', coalesce(o_has, false), 'v', o_v, 's', o_s, 'c', o_c,
               'ins', cast(array() as array<date>)),
  (acc, x) -> CASE
    WHEN NOT acc.has OR coalesce(acc.v <> x.v, false) OR coalesce(acc.s <> x.s, false)
         OR coalesce(acc.c <> x.c, false)
    THEN named_struct('has', true, 'v', x.v, 's', x.s, 'c', x.c,
                      'ins', array_append(acc.ins, x.start_date))
    ELSE acc END,
  acc -> acc.ins)
"""


def merge_channel_history(dimension: DataFrame, staged: DataFrame) -> ChannelMerge:
    """Apply staged channel days (one row per channel and day) to the history."""
    current = dimension.where(F.col("is_current") == 1)
    history = dimension.where(~F.col("is_current").eqNullSafe(F.lit(1)))
    opened = current.groupBy("channel_id").agg(
        F.max(F.struct("start_date", *TRACKED)).alias("_o")
    ).select(
        "channel_id",
        F.lit(True).alias("o_has"),
        F.col("_o.view_count").cast("bigint").alias("o_v"),
        F.col("_o.subscriber_count").cast("bigint").alias("o_s"),
        F.col("_o.video_count").cast("int").alias("o_c"),
    )
    days = staged.groupBy("channel_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("start_date"),
                    F.col("view_count").cast("bigint").alias("v"),
                    F.col("subscriber_count").cast("bigint").alias("s"),
                    F.col("video_count").cast("int").alias("c"),
                )
            )
        ).alias("days")
    )
    scanned = days.join(opened, "channel_id", "left").select(
        "channel_id", F.coalesce("o_has", F.lit(False)).alias("o_has"), F.expr(_SCAN).alias("ins")
    )
    inserts = scanned.select(
        "channel_id", "o_has", F.posexplode("ins").alias("pos", "start_date"), F.col("ins")
    ).select(
        "channel_id",
        "start_date",
        F.when(F.col("pos") == 0, F.when(F.col("o_has"), 1).otherwise(2)).otherwise(1).alias("action"),
        F.coalesce(F.get(F.col("ins"), F.col("pos") + 1), F.lit(OPEN_END_DATE).cast("date")).alias(
            "_end"
        ),
    )
    inserted = staged.join(inserts, ["channel_id", "start_date"]).select(
        *[c for c in DIM_CHANNEL_COLUMNS if c not in ("end_date", "is_current")],
        F.col("_end").alias("end_date"),
        F.when(F.col("_end") == F.lit(OPEN_END_DATE).cast("date"), 1).otherwise(0).alias("is_current"),
    ).select(*DIM_CHANNEL_COLUMNS)
    first_change = scanned.where(F.col("o_has") & (F.size("ins") > 0)).select(
        "channel_id", F.col("ins")[0].alias("_close")
    )
    updated = current.join(first_change, "channel_id", "left").select(
        *[c for c in DIM_CHANNEL_COLUMNS if c not in ("end_date", "is_current")],
        F.coalesce("_close", "end_date").alias("end_date"),
        F.when(F.col("_close").isNotNull(), 0).otherwise(F.col("is_current")).alias("is_current"),
    )
    actions = staged.select("channel_id", "start_date").join(
        inserts.select("channel_id", "start_date", "action"), ["channel_id", "start_date"], "left"
    ).select("start_date", "channel_id", F.coalesce("action", F.lit(0)).alias("action"))
    after = updated.unionByName(inserted)
    return ChannelMerge(
        dimension=history.unionByName(after),
        closed=after.where(F.col("is_current") != 1),
        open_versions=after.where(F.col("is_current") == 1),
        actions=actions,
        inserted=inserted,
        scanned=scanned,
        first_change=first_change,
    )
