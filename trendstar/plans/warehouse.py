"""The daily warehouse load and the reports over its tables.

Layout below a warehouse folder ``base``::

    video_data/load_date=D/                 staged (cleaned) chart rows of day D
    channel_data/load_date=D/               staged (cleaned) channel rows of day D
    dim_channel_versions/batch=B/commit=D/  channel versions opened on day D
    dim_channel_closures/batch=B/commit=D/  (channel_id, start_date, end_date=D) closed on D
    dim_video_date/batch=B/commit=D/        publish minutes added on day D
    fact_video_rows/batch=B/commit=D/       placements appended on day D
    fact_video_closures/batch=B/commit=D/   (region_code, rank, inserted_on, closed_on=D)
    fact_voided/batch=B/                    slots whose log from a day on is replaced by batch B
    open_channels/batch=B/                  channel versions open after batch B
    open_slots/batch=B/                     placements current after batch B
    changes|actions|displacements|channel_conflicts/batch=B/commit=D/   per-day reports
    _commits/batch=B/                       one marker row per day of batch B, written last

The star tables are logs of what each day opened and closed.  A load merges
one or more consecutive days (a batch) set-based and writes every day's
partitions of each table in one job, then the batch's markers.  The state as
of a committed day C is every row opened up to C, with the closures up to C
applied; so every day is committed and readable on its own, whether the
batch held one day or a whole backfill.  Only batches named by a marker are
read: a failed batch leaves no marker and is ignored, and the next run
resumes after the last committed day.  Nothing that a load reads is
rewritten, and closed history is never rewritten at all.

Each batch also writes what is open after it.  The next load merges into those
rows alone, so a day costs what is open and staged, however long the history is.

``withdraw_run`` takes an extraction run back out: a batch of its own holds the
slots that the run touched, replayed without it, and voids their older log.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from trendstar import schemas, tables
from trendstar.functions.time import OPEN_END_DATE
from trendstar.operators.clean import clean_channels, clean_videos
from trendstar.operators.dimensions import merge_publish_minutes, minute_dimension, rezone_minutes
from trendstar.operators.facts import SLOT, key_placements, merge_chart_fact, stage_videos
from trendstar.operators.history import (
    channel_conflicts,
    conflicts_among,
    latest_extractions,
    merge_channel_history,
    settled,
)
from trendstar.session import LOCAL_ZONE, new_run_dir, stored, use_utc

CHANGE_COLUMNS = [
    "load_date", "channels_inserted", "channels_expired", "minutes_inserted",
    "facts_inserted", "facts_expired",
]
#: ``channels_in`` and ``slots_in`` name the batches whose open rows hold after this one;
#: ``zone`` is set by a batch that moved the warehouse to another time zone.
COMMIT_SCHEMA = (
    "day DATE, batch STRING, committed_at TIMESTAMP, max_date_id BIGINT, channels_in STRING, slots_in STRING, "
    "withdrawn_run STRING, zone STRING"
)
VERSION_COLUMNS = [c for c in schemas.DIM_CHANNEL_COLUMNS if c not in ("end_date", "is_current")]
ROW_COLUMNS = [c for c in schemas.FACT_VIDEO_COLUMNS if c != "is_current"]


def _more(schema: StructType, **columns: type) -> StructType:
    return StructType(schema.fields + [StructField(n, kind(), True) for n, kind in columns.items()])


def _pick(schema: StructType, names: list[str]) -> StructType:
    return StructType([schema[n] for n in names])


_SLOT = _pick(schemas.FACT_VIDEO, SLOT)
_DAY = StructType([StructField("load_date", DateType(), True)])

#: Columns of the logs and reports, which are kept by batch and committed day.
EVENT_SCHEMAS = {
    "dim_channel_versions": _pick(schemas.DIM_CHANNEL, VERSION_COLUMNS),
    "dim_channel_closures": _pick(schemas.DIM_CHANNEL, ["channel_id", "start_date", "end_date"]),
    "dim_video_date": schemas.DIM_VIDEO_DATE,
    "fact_video_rows": _pick(schemas.FACT_VIDEO, ROW_COLUMNS),
    "fact_video_closures": _more(_SLOT, inserted_on=DateType, closed_on=DateType),
    "changes": _more(_DAY, **{c: LongType for c in CHANGE_COLUMNS[1:]}),
    "actions": _more(_DAY, channel_id=StringType, action=IntegerType),
    "displacements": _more(
        StructType(_DAY.fields + _SLOT.fields),
        video_id=StringType, category_id=IntegerType, new_video_id=StringType, new_category_id=IntegerType,
    ),
    "channel_conflicts": schemas.CHANNELS,
}
#: Columns of the tables that are kept by batch alone.
STATE_SCHEMAS = {
    "open_channels": schemas.DIM_CHANNEL,
    "open_slots": _more(schemas.FACT_VIDEO, inserted_on=DateType),
    "fact_voided": _more(_SLOT, from_day=DateType),
}


@dataclass
class Head:
    """What the commit markers say: a short list of batches and where the open rows are."""

    last_day: dt.date | None
    batches: list[str]
    max_date_id: int
    channels_in: str | None
    slots_in: str | None
    withdrawn_runs: list[str]
    zone: str = LOCAL_ZONE


@dataclass
class WarehouseState:
    last_day: dt.date | None
    max_date_id: int
    dim_channel: DataFrame
    dim_video_date: DataFrame
    fact_video: DataFrame


class Warehouse:
    """Staging tables and the star schema kept below one folder."""

    def __init__(self, spark: SparkSession, base: str, on_conflict: str = "fail"):
        """``on_conflict`` decides what a channel-day with differing latest
        snapshots does: ``"fail"`` stops the load, ``"quarantine"`` leaves the
        channel out of that day and records it in ``channel_conflicts``."""
        self.spark = spark
        self.base = base.rstrip("/")
        self.on_conflict = on_conflict
        self.markers = "_commits"

    def branch(self) -> Warehouse:
        """A warehouse that starts with what is committed here.

        Both share their data.  What either commits from now on, the other does
        not see, so a correction can be tried and compared without a copy.
        """
        other = Warehouse(self.spark, self.base, self.on_conflict)
        folder = f"_branches/{uuid.uuid4().hex}"
        self.commits().coalesce(1).write.partitionBy("batch").json(self.path(folder))
        other.markers = folder
        return other

    def path(self, name: str) -> str:
        return f"{self.base}/{name}"

    # -------------------------------------------------------------- staging

    def stage(self, videos: DataFrame, channels: DataFrame) -> None:
        """Write cleaned rows into the staging tables, replacing only the days
        present in the input.

        Days are dealt to tasks first.  A task sorts what it writes by day, so
        it should hold few days and not a whole split of the input."""
        (
            videos.select(*schemas.VIDEO_COLUMNS)
            .hint("rebalance", "load_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_date")
            .parquet(self.path("video_data"))
        )
        (
            channels.select(*schemas.CHANNEL_COLUMNS, F.col("start_date").alias("load_date"))
            .hint("rebalance", "load_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_date")
            .parquet(self.path("channel_data"))
        )

    def stage_day(self, chart_rows: DataFrame, snapshots: DataFrame, day: dt.date) -> None:
        """Stage one landing day: the chart rows that landed that UTC day and
        the channel snapshots of that day, in the warehouse's zone.  The landing filter is a range on
        ``landed_at`` (and an equality on ``load_date``), which the Parquet
        scan can use to skip row groups."""
        start = dt.datetime.combine(day, dt.time())
        end = start + dt.timedelta(days=1)
        landed = chart_rows.where(
            (F.col("landed_at") >= F.lit(start).cast("timestamp")) & (F.col("landed_at") < F.lit(end).cast("timestamp"))
        )
        zone = self.head().zone
        self.stage(
            clean_videos(landed, zone),
            clean_channels(snapshots.where(F.col("load_date") == F.lit(day).cast("date")), zone),
        )

    def _read(self, name: str, schema) -> DataFrame:
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def video_data(self) -> DataFrame:
        return self._read("video_data", schemas.VIDEOS)

    def channel_data(self) -> DataFrame:
        return self._read("channel_data", schemas.CHANNEL_DATA_STAGED)

    def staged_days(self) -> list[dt.date]:
        """Landing days present in either staging table (a short list of dates)."""
        days = self.video_data().select("load_date").union(self.channel_data().select("load_date"))
        return sorted(r[0] for r in days.distinct().collect())

    # -------------------------------------------------------------- state

    def commits(self) -> DataFrame:
        """One row per committed day and correction."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(self.path(self.markers))
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def head(self) -> Head:
        """The committed batches, one entry each, and what is open after the last of them."""
        columns = ["max_date_id", "channels_in", "slots_in", "withdrawn_run", "zone"]
        rows = self.commits().groupBy("batch").agg(F.max("day").alias("day"), *[F.max(c).alias(c) for c in columns]).collect()
        if not rows:
            return Head(None, [], 0, None, None, [])
        rows.sort(key=lambda r: r["batch"])
        last = rows[-1]
        return Head(
            max(r["day"] for r in rows), [r["batch"] for r in rows], last["max_date_id"], last["channels_in"],
            last["slots_in"], [r["withdrawn_run"] for r in rows if r["withdrawn_run"] is not None],
            next((r["zone"] for r in reversed(rows) if r["zone"]), LOCAL_ZONE),
        )

    def committed_days(self) -> tuple[dt.date | None, list[str]]:
        """The last committed day and the committed batches (a short list)."""
        head = self.head()
        return head.last_day, head.batches

    def _kept(self, name: str, schema: StructType) -> DataFrame:
        """A table kept by batch; a batch without rows leaves no file, so the schema is given."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _events(self, name: str, batches: list[str], upto: dt.date | None) -> DataFrame:
        """Committed rows of a log up to a day, with ``batch`` and ``commit``."""
        rows = self._kept(name, _more(EVENT_SCHEMAS[name], batch=StringType, commit=DateType))
        return rows.where(F.col("batch").isin(batches) & (F.col("commit") <= F.lit(upto)))

    def _open(self, name: str, batch: str | None) -> DataFrame:
        """The rows that were open after a batch."""
        return self._kept(name, _more(STATE_SCHEMAS[name], batch=StringType)).where(F.col("batch") == F.lit(batch)).drop("batch")

    def _fact_log(self, head: Head, upto: dt.date | None) -> DataFrame:
        """Fact rows with the days they were appended and expired (null while current)."""
        rows = self._events("fact_video_rows", head.batches, upto)
        closed = self._events("fact_video_closures", head.batches, upto)
        if head.withdrawn_runs:
            voided = self._kept("fact_voided", _more(STATE_SCHEMAS["fact_voided"], batch=StringType)).where(
                F.col("batch").isin(head.batches)
            )

            def valid(log: DataFrame) -> DataFrame:
                later = (log["batch"] < voided["batch"]) & (log["commit"] >= voided["from_day"])
                return log.join(voided, [log[c] == voided[c] for c in SLOT] + [later], "left_anti")

            rows, closed = valid(rows), valid(closed)
        return rows.drop("batch").withColumnRenamed("commit", "inserted_on").join(
            closed.drop("batch", "commit"), [*SLOT, "inserted_on"], "left"
        )

    def state(self, as_of: dt.date | None = None) -> WarehouseState:
        """The star tables as of a committed day (the last one by default)."""
        head = self.head()
        upto = head.last_day if as_of is None or (head.last_day is not None and as_of > head.last_day) else as_of
        versions = self._events("dim_channel_versions", head.batches, upto)
        closures = self._events("dim_channel_closures", head.batches, upto).drop("batch", "commit")
        dim_channel = versions.join(closures, ["channel_id", "start_date"], "left").select(
            *VERSION_COLUMNS,
            F.coalesce("end_date", F.lit(OPEN_END_DATE).cast("date")).alias("end_date"),
            F.when(F.col("end_date").isNull(), 1).otherwise(0).alias("is_current"),
        )
        fact = self._fact_log(head, upto).select(
            *ROW_COLUMNS, F.when(F.col("closed_on").isNull(), 1).otherwise(0).alias("is_current")
        )
        return WarehouseState(
            upto,
            head.max_date_id,
            dim_channel.select(*schemas.DIM_CHANNEL_COLUMNS),
            self._events("dim_video_date", head.batches, upto).select(*schemas.DIM_VIDEO_DATE_COLUMNS),
            fact.select(*schemas.FACT_VIDEO_COLUMNS),
        )

    def current_slots(self) -> DataFrame:
        """The current row of every slot, with the day it was appended."""
        return self._open("open_slots", self.head().slots_in)

    def fact_history(self) -> DataFrame:
        """Every fact row with the day it was appended (``inserted_on``) and the
        day it was expired (``closed_on``, null while current), as committed."""
        head = self.head()
        return self._fact_log(head, head.last_day)

    def committed(self, name: str) -> DataFrame:
        """Rows of a per-day report (changes, actions, displacements, channel_conflicts)
        of committed days, as each day's load made them."""
        head = self.head()
        return self._events(name, head.batches, head.last_day).select(*EVENT_SCHEMAS[name].names)

    # -------------------------------------------------------------- load

    def _new_batch(self, head: Head, what: str) -> str:
        """Batches sort in commit order.  Every attempt has a name of its own, so
        that nothing an attempt left behind before its marker joins a later one."""
        return f"b{len(head.batches):06d}-{what}-{uuid.uuid4().hex[:12]}"

    def _write_events(self, df: DataFrame, name: str, batch: str, day_col: str) -> None:
        """Write a log's rows by day: few files a day, and a large day spread over several tasks."""
        (
            df.select(*EVENT_SCHEMAS[name].names, F.col(day_col).alias("commit"))
            .hint("rebalance", "commit")
            .write.partitionBy("commit")
            .parquet(f"{self.path(name)}/batch={batch}")
        )

    def _write_open(self, df: DataFrame, name: str, batch: str) -> None:
        df.select(*STATE_SCHEMAS[name].names).write.parquet(f"{self.path(name)}/batch={batch}")

    def _commit(self, days: list[dt.date], batch: str, **more) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        columns = [c.split()[0] for c in COMMIT_SCHEMA.split(", ")]
        rows = [tuple(({"day": d, "batch": batch, "committed_at": now} | more).get(c) for c in columns) for d in days]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.json(f"{self.path(self.markers)}/batch={batch}")

    def _merge_slots(self, batch: str, head: Head, open_slots: DataFrame, staged: DataFrame, cached: list[DataFrame]):
        """Merge staged chart rows into ``open_slots`` and write the minutes, rows
        and closures.  Returns both merges and the slots open after it."""

        def keep(df: DataFrame) -> DataFrame:
            cached.append(df.persist())
            return cached[-1]

        known = self._events("dim_video_date", head.batches, head.last_day).select(*schemas.DIM_VIDEO_DATE_COLUMNS)
        minutes = merge_publish_minutes(known, staged, head.max_date_id)
        added = keep(minutes.added)
        facts = merge_chart_fact(open_slots.drop("inserted_on"), key_placements(staged, known.unionByName(minute_dimension(added))))
        inserts = keep(facts.inserts)
        changed = inserts.groupBy(*SLOT).agg(F.min("load_date").alias("closed_on"))
        replaced = F.col("_next_day").isNotNull()
        closures = open_slots.select(*SLOT, "inserted_on").join(changed, SLOT).unionByName(
            inserts.where(replaced).select(
                *SLOT, F.col("load_date").alias("inserted_on"), F.col("_next_day").alias("closed_on")
            )
        )
        self._write_events(added, "dim_video_date", batch, "first_day")
        self._write_events(inserts, "fact_video_rows", batch, "load_date")
        self._write_events(closures, "fact_video_closures", batch, "closed_on")
        after = open_slots.join(changed, SLOT, "left_anti").unionByName(
            inserts.where(~replaced).select(*ROW_COLUMNS, F.lit(1).alias("is_current"), F.col("load_date").alias("inserted_on"))
        )
        max_id = added.agg(F.max("date_id")).first()[0] or head.max_date_id
        return minutes, facts, after, max_id

    def load(self, days: list[dt.date]) -> None:
        """Merge the staged rows of ``days`` (ascending, after the last
        committed day) into the star tables as one batch."""
        head = self.head()
        days = [d for d in days if head.last_day is None or d > head.last_day]
        if not days:
            return
        batch = self._new_batch(head, f"{days[0]:%Y%m%d}-{days[-1]:%Y%m%d}")
        in_batch = F.col("load_date").isin(days)
        cached: list[DataFrame] = []

        def keep(df: DataFrame) -> DataFrame:
            cached.append(df.persist())
            return cached[-1]

        day_channels = self.channel_data().where(in_batch).drop("load_date")
        # Dealt first, as ranking sorts all that a task reads.
        latest = keep(latest_extractions(day_channels.repartition("channel_id", "start_date")))
        staged_c = settled(latest, self.on_conflict)
        staged_v = keep(stage_videos(self._standing_videos(head).where(in_batch)))

        open_channels = self._open("open_channels", head.channels_in)
        channels = merge_channel_history(open_channels, staged_c)
        keep(channels.scanned)
        inserted = keep(channels.inserted)
        actions = keep(channels.actions.withColumnRenamed("start_date", "load_date"))
        channel_closures = open_channels.select("channel_id", "start_date").join(channels.first_change, "channel_id").select(
            "channel_id", "start_date", F.col("_close").alias("end_date")
        ).unionByName(
            inserted.where(F.col("is_current") == 0).select("channel_id", "start_date", "end_date")
        )
        self._write_events(inserted, "dim_channel_versions", batch, "start_date")
        self._write_events(channel_closures, "dim_channel_closures", batch, "end_date")
        self._write_events(actions, "actions", batch, "load_date")
        self._write_open(channels.open_versions, "open_channels", batch)

        open_slots = self._open("open_slots", head.slots_in)
        minutes, facts, slots_after, max_id = self._merge_slots(batch, head, open_slots, staged_v, cached)
        self._write_open(slots_after, "open_slots", batch)
        self._write_events(facts.displacements, "displacements", batch, "load_date")

        day_list = self.spark.createDataFrame([(d,) for d in days], "load_date DATE")
        ch_counts = actions.groupBy("load_date").agg(
            F.count(F.when(F.col("action") > 0, 1)).alias("channels_inserted"),
            F.count(F.when(F.col("action") == 1, 1)).alias("channels_expired"),
        )
        changes = (
            day_list.join(ch_counts, "load_date", "left")
            .join(minutes.counts, "load_date", "left")
            .join(facts.counts, "load_date", "left")
            .select(
                "load_date",
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in CHANGE_COLUMNS[1:]],
            )
        )
        self._write_events(changes, "changes", batch, "load_date")
        if self.on_conflict == "quarantine":
            # Few days conflict; their stored list lets Spark send it to the snapshots, not those to it.
            key = ["channel_id", "start_date"]
            conflicts = stored(conflicts_among(latest).select(*key), "channel_conflicts")
            self._write_events(day_channels.join(conflicts, key, "left_semi"), "channel_conflicts", batch, "start_date")
        for df in cached:
            df.unpersist()
        self._commit(days, batch, max_date_id=max_id, channels_in=batch, slots_in=batch)

    def _standing_videos(self, head: Head) -> DataFrame:
        """Staged chart rows of the runs that were not withdrawn."""
        rows = self.video_data()
        return rows.where(~F.col("run_label").isin(head.withdrawn_runs)) if head.withdrawn_runs else rows

    def withdraw_run(self, run_label: str) -> None:
        """Make the chart fact what it would be had ``run_label`` never landed.

        Where the run was a region's last run of a day, the run before it takes
        its place.  Only slots of those regions' charts are replayed, from the
        first such day on; the replay voids their older log from that day on.
        Publish minutes keep their ids, and rows of the run that land later are
        ignored.  A run that no chart was taken from, or that is unknown,
        changes no fact.  Reports of loaded days stay as the loads made them.
        """
        head = self.head()
        if head.last_day is None or run_label in head.withdrawn_runs:
            return
        batch = self._new_batch(head, "withdrawal")
        videos = self._standing_videos(head).where(F.col("load_date") <= F.lit(head.last_day))
        charts = ["load_date", "region_code"]
        landed = videos.where(F.col("run_label") == run_label).select(*charts).distinct()
        used = landed.join(videos.where(F.col("run_label") > run_label).select(*charts), charts, "left_anti").persist()
        first = used.agg(F.min("load_date")).first()[0]
        more = {"max_date_id": head.max_date_id, "slots_in": head.slots_in}
        if first is not None:
            cached = [used]
            slots = videos.join(used, charts, "left_semi").select(*SLOT).distinct().persist()
            cached.append(slots)
            standing = videos.where((F.col("load_date") >= F.lit(first)) & (F.col("run_label") != run_label))
            regions = used.select("region_code").distinct()
            staged = stage_videos(standing.join(regions, "region_code", "left_semi")).join(slots, SLOT, "left_semi").persist()
            cached.append(staged)
            log = self._fact_log(head, head.last_day).join(slots, SLOT, "left_semi")
            held = log.where(
                (F.col("inserted_on") < F.lit(first)) & (F.col("closed_on").isNull() | (F.col("closed_on") >= F.lit(first)))
            ).withColumn("is_current", F.lit(1)).select(*STATE_SCHEMAS["open_slots"].names)
            *_, replayed, max_id = self._merge_slots(batch, head, held, staged, cached)
            others = self._open("open_slots", head.slots_in).join(slots, SLOT, "left_anti")
            self._write_open(others.unionByName(replayed), "open_slots", batch)
            self._write_open(slots.withColumn("from_day", F.lit(first)), "fact_voided", batch)
            more = {"max_date_id": max_id, "slots_in": batch}
            for df in cached:
                df.unpersist()
        self._commit([head.last_day], batch, channels_in=head.channels_in, withdrawn_run=run_label, **more)

    def rezoned(self, zone: str, chart_rows: DataFrame, snapshots: DataFrame) -> Warehouse:
        """A new warehouse with the same history in another time zone.

        Publish minutes that become equal merge under their least id, and the
        placements follow them.  A version's creation date is read anew from
        ``snapshots``, since a date alone does not tell the instant.  The staged
        rows are cleaned anew too.  Later loads of the new warehouse go on in
        its zone.  Reports of loaded days stay as the loads made them.
        """
        head = self.head()
        if head.last_day is None:
            raise ValueError("nothing is loaded yet; load in the new zone instead")
        other = Warehouse(self.spark, new_run_dir(self.spark, "warehouse"), self.on_conflict)
        channels = clean_channels(snapshots, zone)
        other.stage(clean_videos(chart_rows, zone), channels)
        batch = other._new_batch(Head(None, [], 0, None, None, []), "rezoned")

        minutes = rezone_minutes(self._events("dim_video_date", head.batches, head.last_day), head.zone, zone).persist()
        first = minutes.groupBy("new_id").agg(F.min("commit").alias("_first")).withColumnRenamed("new_id", "date_id")
        other._write_events(minutes.where("date_id = new_id").join(first, "date_id"), "dim_video_date", batch, "_first")
        ids = minutes.select("date_id", "new_id")

        def follow(rows: DataFrame) -> DataFrame:
            return rows.join(ids, "date_id", "left").drop("date_id").withColumnRenamed("new_id", "date_id")

        log = self._fact_log(head, head.last_day)
        other._write_events(follow(log), "fact_video_rows", batch, "inserted_on")
        other._write_events(log.where("closed_on is not null"), "fact_video_closures", batch, "closed_on")
        other._write_open(follow(self._open("open_slots", head.slots_in)), "open_slots", batch)
        minutes.unpersist()

        created = latest_extractions(channels.repartition("channel_id", "start_date")).groupBy("channel_id", "start_date").agg(F.max("date_created").alias("_created"))

        def recreate(versions: DataFrame) -> DataFrame:
            joined = versions.join(created, ["channel_id", "start_date"], "left")
            return joined.withColumn("date_created", F.coalesce("_created", "date_created"))

        versions = self._events("dim_channel_versions", head.batches, head.last_day)
        other._write_events(recreate(versions), "dim_channel_versions", batch, "commit")
        other._write_open(recreate(self._open("open_channels", head.channels_in)), "open_channels", batch)
        for name in ("dim_channel_closures", "changes", "actions", "displacements", "channel_conflicts"):
            other._write_events(self._events(name, head.batches, head.last_day), name, batch, "commit")

        days = sorted(r[0] for r in self.commits().select("day").distinct().collect())
        after = {"max_date_id": head.max_date_id, "channels_in": batch, "slots_in": batch, "zone": zone}
        other._commit(days, batch, **after)
        for run_label in head.withdrawn_runs:
            other._commit([head.last_day], other._new_batch(other.head(), "withdrawal"), withdrawn_run=run_label, **after)
        return other

    def run(self, days_per_commit: int = 1) -> None:
        """Merge every staged day after the last committed day, in order,
        ``days_per_commit`` days per batch.

        With ``on_conflict="fail"``, the days before the first one with
        conflicting channel snapshots are committed before the load fails."""
        last, _ = self.committed_days()
        pending = [d for d in self.staged_days() if last is None or d > last]
        bad = None
        if self.on_conflict == "fail" and pending:
            staged = self.channel_data().where(F.col("load_date").isin(pending)).drop("load_date")
            bad = channel_conflicts(staged).agg(F.min("start_date")).first()[0]
            pending = [d for d in pending if bad is None or d < bad]
        step = max(1, days_per_commit)
        for i in range(0, len(pending), step):
            self.load(pending[i : i + step])
        if bad is not None:
            raise ValueError(f"conflicting channel snapshots on {bad}; earlier days are committed")


def register_tables(wh: Warehouse, staging_db: str = "staging", star_db: str = "star", lookups: str | None = None) -> None:
    """Name the warehouse tables in the session catalog.

    The staging tables become ``staging.video_data`` and
    ``staging.channel_data``; the star tables become views
    ``star.dim_channel``, ``star.dim_video_date`` and ``star.fact_video`` that
    apply the committed closures to the committed rows as of the last
    committed day.  With ``lookups``, the folder that the lookups were loaded
    into, ``staging.region_data``, ``staging.category_data``, ``star.dim_region``
    and ``star.dim_category`` are named too.
    """
    spark = wh.spark
    for db in (staging_db, star_db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{wh.path('_catalog')}/{db}'")
    for name in ("video_data", "channel_data"):
        spark.sql(f"DROP TABLE IF EXISTS {staging_db}.{name}")
        spark.sql(f"CREATE TABLE {staging_db}.{name} USING parquet LOCATION '{wh.path(name)}'")
        spark.sql(f"MSCK REPAIR TABLE {staging_db}.{name}")
    for db, names in ((staging_db, ("region_data", "category_data")), (star_db, ("dim_region", "dim_category"))):
        for name in names if lookups else ():
            spark.sql(f"DROP TABLE IF EXISTS {db}.{name}")
            spark.sql(f"CREATE TABLE {db}.{name} USING parquet LOCATION '{lookups}/{name}'")
    head = wh.head()
    if head.last_day is None:
        return

    def kept(name: str, schema: StructType) -> str:
        try:
            spark.read.parquet(wh.path(name))
        except AnalysisException:
            columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
            return f"(SELECT {columns} WHERE false)"
        names = ", ".join(f"'{b}'" for b in head.batches)
        return f"(SELECT * FROM parquet.`{wh.path(name)}` WHERE batch IN ({names}))"

    def events(name: str) -> str:
        log = kept(name, _more(EVENT_SCHEMAS[name], batch=StringType, commit=DateType))
        if not name.startswith("fact_"):
            return log
        voided = kept("fact_voided", _more(STATE_SCHEMAS["fact_voided"], batch=StringType))
        same = " AND ".join(f"l.{c} = x.{c}" for c in SLOT)
        return f"(SELECT l.* FROM {log} l LEFT ANTI JOIN {voided} x ON {same} AND l.batch < x.batch AND l.`commit` >= x.from_day)"

    versions = ", ".join(f"v.{c}" for c in VERSION_COLUMNS)
    spark.sql(
        f"CREATE OR REPLACE VIEW {star_db}.dim_channel AS SELECT {versions}, "
        f"coalesce(c.end_date, DATE'{OPEN_END_DATE}') AS end_date, "
        f"CASE WHEN c.end_date IS NULL THEN 1 ELSE 0 END AS is_current "
        f"FROM {events('dim_channel_versions')} v LEFT JOIN {events('dim_channel_closures')} c "
        f"ON v.channel_id = c.channel_id AND v.start_date = c.start_date"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {star_db}.dim_video_date AS SELECT {', '.join(schemas.DIM_VIDEO_DATE_COLUMNS)} "
        f"FROM {events('dim_video_date')} m"
    )
    rows = ", ".join(f"r.{c}" for c in ROW_COLUMNS)
    spark.sql(
        f"CREATE OR REPLACE VIEW {star_db}.fact_video AS SELECT {rows}, "
        f"CASE WHEN c.closed_on IS NULL THEN 1 ELSE 0 END AS is_current "
        f"FROM {events('fact_video_rows')} r LEFT JOIN {events('fact_video_closures')} c "
        f"ON r.region_code = c.region_code AND r.rank = c.rank AND r.`commit` = c.inserted_on"
    )


def build_warehouse(
    spark: SparkSession, root: str, days_per_commit: int | None = None, on_conflict: str = "fail"
) -> Warehouse:
    """Stage every landed day and load the star schema below a fresh folder.

    ``days_per_commit=None`` merges all days in one batch (a backfill); ``1``
    runs one batch per day, as a daily schedule does.  Either way every day is
    committed on its own and the tables are the same.
    """
    use_utc(spark)
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"), on_conflict)
    wh.stage(
        clean_videos(tables.chart_rows(spark, root)),
        clean_channels(tables.channel_snapshots(spark, root)),
    )
    days = wh.staged_days()
    wh.run(days_per_commit or max(1, len(days)))
    return wh
