"""The channel history kept right when snapshots arrive late, and a feed of its changes.

A snapshot arrives on the UTC date of its extraction, which may be after its own
day and after later days were merged.  It can then add, change or remove a
version in the past.  The feed says, per arrival date, which versions differ from
before.  It is stored by arrival date, and ``history_after`` reads the history
as of any of them from it.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar import tables
from trendstar.functions.time import OPEN_END_DATE
from trendstar.operators.clean import clean_channels
from trendstar.operators.history import TRACKED, latest_extractions
from trendstar.schemas import DIM_CHANNEL_COLUMNS
from trendstar.session import new_run_dir, use_utc

OPEN = dt.date.fromisoformat(OPEN_END_DATE)
FEED_COLUMNS = ["arrival_date", "change", *DIM_CHANNEL_COLUMNS]
#: Changes that a task holds before it hands them on.
CHANGES_AT_ONCE = 10_000
_CHANGE = "channel_id string, arrival_date date, change string, start_date date, end_date date, source date"


def version_changes(days: Iterable[dict]) -> Iterator[tuple]:
    """(arrival_date, change, start_date, end_date, source) for one channel.

    ``days`` are its staged days in order of arrival.  Their ``mark`` tells
    different values apart, and is null where snapshots conflict: the channel is
    then absent that day.  ``source`` is the arrival that brought the version's
    values.  Only versions from the day before an arrival's first day on are
    looked at again.
    """
    known: dict[dt.date, dict] = {}
    dates: list[dt.date] = []
    versions: dict[dt.date, tuple] = {}
    starts: list[dt.date] = []
    for arrival, arrived in groupby(days, lambda day: day["arrival_date"]):
        arrived = list(arrived)
        for day in arrived:
            if day["start_date"] not in known:
                insort(dates, day["start_date"])
            known[day["start_date"]] = day
        first = min(day["start_date"] for day in arrived)
        kept = max(bisect_left(starts, first) - 1, 0)
        before = {start: versions.pop(start) for start in starts[kept:]}
        opened = [start for start in starts[kept:] if start < first]
        for date in dates[bisect_left(dates, first) :]:
            last, day = known[opened[-1]] if opened else None, known[date]
            if day["mark"] is not None and (last is None or _differ(last, day)):
                opened.append(date)
        starts[kept:] = opened
        for start, end in zip(opened, [*opened[1:], OPEN]):
            versions[start] = end, known[start]["mark"], known[start]["arrival_date"]
        for start in sorted(before.keys() | set(opened)):
            old, new = before.get(start), versions.get(start)
            if old is None or new is None or old[:2] != new[:2]:
                change = "added" if old is None else "removed" if new is None else "changed"
                end, _, source = new or old
                yield arrival, change, start, end, source


def _differ(a: dict, b: dict) -> bool:
    return any(a[c] is not None and b[c] is not None and a[c] != b[c] for c in TRACKED)


def history_changes(channels: DataFrame) -> DataFrame:
    """One row per arrival date and channel version that then differs from before.

    ``channels`` are cleaned snapshots.  A later extraction also arrives later,
    so each channel-day is first cut down to one row per arrival date; what a
    channel brings to one task is bounded by its days.
    """
    arriving = channels.withColumn("arrival_date", F.to_date("extracted_at"))
    values = [c for c in DIM_CHANNEL_COLUMNS if c not in ("channel_id", "start_date", "end_date", "is_current")]
    key = ["channel_id", "start_date", "arrival_date"]
    mark = F.when(F.col("_n") == 1, F.xxhash64(F.to_json(F.struct(*values))))
    staged = latest_extractions(arriving, "arrival_date").dropDuplicates(key).select(*key, *values, mark.alias("mark"))
    days = staged.groupBy("channel_id").agg(
        F.array_sort(F.collect_list(F.struct("arrival_date", "start_date", *TRACKED, "mark"))).alias("days")
    )

    names = ["channel_id", "arrival_date", "change", "start_date", "end_date", "source"]
    types = [pa.string(), pa.date32(), pa.string(), pa.date32(), pa.date32(), pa.date32()]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A channel brings many days, so one channel at a time becomes Python values.
        for batch in batches:
            rows: list[tuple] = []
            for k, (channel, days) in enumerate(zip(batch["channel_id"], batch["days"]), 1):
                rows += [(channel.as_py(), *change) for change in version_changes(days.as_py())]
                if len(rows) >= CHANGES_AT_ONCE or k == batch.num_rows:
                    columns = zip(*rows) if rows else [[]] * len(names)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
                    rows = []

    changes = days.mapInArrow(walk, _CHANGE)
    brought = staged.withColumnRenamed("arrival_date", "source").drop("mark")
    return changes.join(brought, ["channel_id", "start_date", "source"]).withColumn(
        "is_current", F.when(F.col("end_date") == F.lit(OPEN), 1).otherwise(0)
    ).select(*FEED_COLUMNS)


def store_changes(feed: DataFrame, path: str) -> None:
    """Write the feed by arrival date.

    A date's rows depend only on what had arrived by then, so loading it again
    replaces them with the same rows.
    """
    (
        feed.hint("rebalance", "arrival_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("arrival_date")
        .parquet(path)
    )


def history_after(feed: DataFrame, arrival_date: dt.date | None = None) -> DataFrame:
    """The channel history after an arrival date, by default after the last."""
    arrived = feed if arrival_date is None else feed.where(F.col("arrival_date") <= F.lit(arrival_date))
    others = [c for c in FEED_COLUMNS if c not in ("arrival_date", "channel_id", "start_date")]
    latest = arrived.groupBy("channel_id", "start_date").agg(F.max_by(F.struct(*others), "arrival_date").alias("_v"))
    return latest.select("channel_id", "start_date", "_v.*").where("change <> 'removed'").select(*DIM_CHANNEL_COLUMNS)


def merge_late_channel_snapshots(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every change that each arrival date makes to the channel history, stored at ``path`` (by default a new folder)."""
    use_utc(spark)
    path = path or new_run_dir(spark, "channel_history_feed")
    feed = history_changes(clean_channels(tables.channel_snapshots(spark, root)))
    store_changes(feed, path)
    return spark.read.schema(feed.schema).parquet(path).select(*FEED_COLUMNS)
