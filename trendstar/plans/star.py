"""Jobs over the loaded star schema: the merges' results, the current chart,
load checks and history inspection.

The first job of a session for a given input stages every landed day and
loads the warehouse below a fresh folder under the shared root (see
``build_warehouse``); later jobs of that session read the same committed
tables.  The merges are set-based over the days of a batch, and every day is
committed on its own, so one batch for all days gives the same tables as one
batch per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstar import tables
from trendstar.operators.asof import asof_lookup
from trendstar.plans.warehouse import CHANGE_COLUMNS, Warehouse, build_warehouse


# Warehouses loaded in this application, by input folder and the state of its
# files: the reports of one session read the tables that its first load of that
# input committed, until the input changes.
_LOADED: dict[tuple, Warehouse] = {}


def _input_state(spark: SparkSession, root: str) -> tuple:
    """Changes when a file of the loaded tables is added, removed or replaced.

    Lists the files without reading them.
    """
    file = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    names = tables.CHART_ROWS, tables.CHANNEL_SNAPSHOTS
    listed = [spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(tables.path(root, n)) for n in names]
    return tuple(files.agg(F.sum(file)).first()[0] for files in listed)


def loaded_warehouse(spark: SparkSession, root: str, days_per_commit: int | None = None, fresh: bool = False) -> Warehouse:
    """The loaded warehouse, with channels left out on days where their snapshots conflict."""
    key = (spark.sparkContext.applicationId, root, _input_state(spark, root))
    if fresh or key not in _LOADED:
        _LOADED[key] = build_warehouse(spark, root, days_per_commit, on_conflict="quarantine")
    return _LOADED[key]


def daily_warehouse_load(spark: SparkSession, root: str, days_per_batch: int | None = None) -> DataFrame:
    """Run the channel, publish-minute and chart-fact merges for every landing
    day in order, committing every day, and report what each day changed.

    By default all days are merged set-based in one batch (each day still
    gets its own committed partitions and marker); ``days_per_batch=1`` runs
    the days one by one as the daily schedule does.  Both give the same
    tables and report.
    """
    wh = loaded_warehouse(spark, root, days_per_batch, fresh=True)
    return wh.committed("changes").select(*CHANGE_COLUMNS)


def merge_channel_history(spark: SparkSession, root: str) -> DataFrame:
    """The type-2 channel history after all days."""
    return loaded_warehouse(spark, root).state().dim_channel


def merge_publish_minutes(spark: SparkSession, root: str) -> DataFrame:
    """The publish-minute dimension after all days."""
    return loaded_warehouse(spark, root).state().dim_video_date


def merge_chart_fact(spark: SparkSession, root: str) -> DataFrame:
    """The chart-placement fact after all days."""
    return loaded_warehouse(spark, root).state().fact_video


def classify_channel_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per staged channel and day: 2 new, 1 changed, 0 unchanged."""
    return loaded_warehouse(spark, root).committed("actions").select("load_date", "channel_id", "action")


def chart_displacements(spark: SparkSession, root: str) -> DataFrame:
    """Every placement expired by the fact merge and what took its slot."""
    return loaded_warehouse(spark, root).committed("displacements").select(
        "load_date", "region_code", "rank", "video_id", "category_id", "new_video_id", "new_category_id"
    )


def channel_history(dim_channel: DataFrame, channel_id: str) -> DataFrame:
    return dim_channel.where(F.col("channel_id") == F.lit(channel_id))


def channel_history_lookup(spark: SparkSession, root: str, channel_id: str | None = None) -> DataFrame:
    """All versions of one channel in the final history.

    Without an explicit id, the channel with the most staged snapshot days is
    shown (the one with the longest history to inspect).
    """
    wh = loaded_warehouse(spark, root)
    dim = wh.state().dim_channel
    if channel_id is None:
        top = (
            wh.channel_data()
            .groupBy("channel_id")
            .agg(F.countDistinct("load_date").alias("n"))
            .orderBy(F.col("n").desc(), F.col("channel_id"))
            .first()
        )
        channel_id = top["channel_id"] if top else ""
    return channel_history(dim, channel_id)


def version_growth(dim_channel: DataFrame) -> DataFrame:
    w = Window.partitionBy("channel_id").orderBy("start_date")

    def prev(c: str) -> F.Column:
        return F.lag(c).over(w)

    g = dim_channel.select(
        "channel_id",
        "start_date",
        prev("start_date").alias("prev_start"),
        (F.col("subscriber_count") - prev("subscriber_count")).alias("subscriber_delta"),
        (F.col("view_count") - prev("view_count")).alias("view_delta"),
        (F.col("video_count") - prev("video_count")).cast("int").alias("video_delta"),
    ).where(F.col("prev_start").isNotNull())
    days = F.datediff("start_date", "prev_start")
    return g.select(
        "channel_id", "start_date", "prev_start", days.cast("int").alias("days"),
        "subscriber_delta", "view_delta", "video_delta",
        (F.col("subscriber_delta") / days).alias("subscribers_per_day"),
    )


def channel_growth(spark: SparkSession, root: str) -> DataFrame:
    """Growth between consecutive versions of each channel."""
    return version_growth(loaded_warehouse(spark, root).state().dim_channel)


def chart_view(
    fact: DataFrame, dim_date: DataFrame, dim_channel: DataFrame, regions: DataFrame, categories: DataFrame
) -> DataFrame:
    """Current placements with region, category, publish minute and current channel.

    The region and category lookups are fixed-size service lists and are
    broadcast; the channel side is reduced to one open version per channel
    so no join multiplies rows.
    """
    current = fact.where(F.col("is_current") == 1)
    region = F.broadcast(regions.select(F.col("code").alias("region_code"), F.col("name").alias("region_name")).dropDuplicates(["region_code"]))
    category = F.broadcast(
        categories.select(F.col("id").alias("_cid"), "category_name", "assignable").dropDuplicates(["_cid"])
    )
    # The current chart holds one row per slot; both dimensions grow without
    # bound, so they are first cut down to the keys the chart uses (small key
    # sets that adaptive execution broadcasts).
    minute = (
        dim_date.join(current.select("date_id").distinct(), "date_id", "left_semi")
        .select("date_id", "date_published", "hours", "minutes")
        .dropDuplicates(["date_id"])
    )
    channel = (
        dim_channel.where(F.col("is_current") == 1)
        .join(current.select("channel_id").distinct(), "channel_id", "left_semi")
        .groupBy("channel_id")
        .agg(F.max(F.struct("start_date", "channel_name", "country_of_origin", "subscriber_count")).alias("_c"))
        .select(
            "channel_id",
            F.col("_c.channel_name").alias("channel_name"),
            F.col("_c.country_of_origin").alias("channel_country"),
            F.col("_c.subscriber_count").alias("subscriber_count"),
        )
    )
    return (
        current.join(region, "region_code", "left")
        .join(category, F.col("category_id").cast("string") == F.col("_cid"), "left")
        .join(minute, "date_id", "left")
        .join(channel, "channel_id", "left")
        .select(
            "region_code", "region_name", "rank", "video_id", "category_id", "category_name",
            "assignable", "date_published", "hours", "minutes", "channel_id", "channel_name",
            "channel_country", "subscriber_count", "view_count", "like_count", "comment_count",
        )
    )


def current_chart_view(spark: SparkSession, root: str) -> DataFrame:
    """What trends now: every current placement with its dimensions."""
    st = loaded_warehouse(spark, root).state()
    return chart_view(
        st.fact_video, st.dim_video_date, st.dim_channel,
        tables.region_lookup(spark, root), tables.category_lookup(spark, root),
    )


def placements_with_version(videos: DataFrame, dim_channel: DataFrame) -> DataFrame:
    """Staged chart rows with the channel version valid on their landing day.

    The version is the one with the greatest ``start_date`` not after the day
    (an as-of lookup on distinct channel-day probes), kept only if its
    validity ``[start_date, end_date)`` covers the day.
    """
    versions = dim_channel.select(
        "channel_id", F.col("start_date").alias("version_start"), "end_date", "channel_name",
        "subscriber_count", F.col("view_count").alias("channel_views"),
    )
    looked = asof_lookup(
        videos, versions, "channel_id", "load_date", "version_start",
        ["end_date", "channel_name", "subscriber_count", "channel_views"],
    )
    valid = F.col("end_date") > F.col("load_date")
    return looked.select(
        "load_date", "run_label", "region_code", "rank", "video_id", "channel_id",
        *[F.when(valid, F.col(c)).alias(c) for c in ("version_start", "channel_name", "subscriber_count", "channel_views")],
    )


def channel_version_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each staged chart row with its channel's history version on the landing day."""
    wh = loaded_warehouse(spark, root)
    return placements_with_version(wh.video_data(), wh.state().dim_channel)


def tenure(wh: Warehouse) -> DataFrame:
    """How many days each placement held its chart slot."""
    last = wh.committed_days()[0]
    history = wh.fact_history()
    until = F.coalesce(F.col("closed_on"), F.lit(last).cast("date"))
    return history.select(
        "region_code", "rank", "video_id", "category_id", "inserted_on", "closed_on",
        F.datediff(until, F.col("inserted_on")).alias("days_held"),
        F.col("closed_on").isNull().alias("holds_now"),
    )


def slot_tenure(spark: SparkSession, root: str) -> DataFrame:
    """Per chart placement: the day it took its slot, the day it lost it, and
    the days it held it (up to the last loaded day for current placements)."""
    return tenure(loaded_warehouse(spark, root))


def row_counts(wh: Warehouse) -> DataFrame:
    st = wh.state()

    def count(name: str, df: DataFrame, has_current: bool) -> DataFrame:
        cur = F.count(F.when(F.col("is_current") == 1, 1)) if has_current else F.lit(None).cast("bigint")
        return df.agg(F.count(F.lit(1)).alias("n_rows"), cur.alias("n_current")).select(
            F.lit(name).alias("table_name"), "n_rows", "n_current"
        )

    parts = [
        count("video_data", wh.video_data(), True),
        count("channel_data", wh.channel_data(), True),
        count("dim_channel", st.dim_channel, True),
        count("dim_video_date", st.dim_video_date, False),
        count("fact_video", st.fact_video, True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the staging and star tables after the full load."""
    return row_counts(loaded_warehouse(spark, root))


def integrity(dim_channel: DataFrame, fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Counts of broken history laws; all zero for a correct load."""
    open_versions = (
        dim_channel.groupBy("channel_id")
        .agg(F.count(F.when(F.col("is_current") == 1, 1)).alias("n"))
        .where(F.col("n") != 1)
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("open_versions").alias("check_name"), "violations")
    )
    w = Window.partitionBy("channel_id").orderBy("start_date", "end_date")
    overlapping = (
        dim_channel.withColumn("_prev_end", F.max("end_date").over(w.rowsBetween(Window.unboundedPreceding, -1)))
        .where(F.col("_prev_end") > F.col("start_date"))
        .select("channel_id")
        .distinct()
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("overlapping_versions").alias("check_name"), "violations")
    )
    bad_interval = (
        dim_channel.where(~(F.col("end_date") > F.col("start_date")) | F.col("end_date").isNull())
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("bad_interval").alias("check_name"), "violations")
    )
    current_slots = (
        fact.where(F.col("is_current") == 1)
        .groupBy("region_code", "rank")
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("current_slots").alias("check_name"), "violations")
    )
    duplicate_ids = (
        dim_date.groupBy("date_id")
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("duplicate_date_id").alias("check_name"), "violations")
    )
    return (
        open_versions.unionByName(overlapping)
        .unionByName(bad_interval)
        .unionByName(current_slots)
        .unionByName(duplicate_ids)
    )


def history_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """Check the final channel history and chart fact for broken history laws."""
    st = loaded_warehouse(spark, root).state()
    return integrity(st.dim_channel, st.fact_video, st.dim_video_date)

