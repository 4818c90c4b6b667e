"""Streaming jobs: landing ingestion, response flattening, deduplication,
latest charts, channel change events, first sightings, hourly counts and
breakout alerts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from trendstar.functions.time import run_time
from trendstar.operators.clean import clean_videos
from trendstar.operators.dedup import CHART_VALUE_COLUMNS
from trendstar.schemas import VIDEO_COLUMNS
from trendstar.session import stored
from trendstar.sources import responses as R
from trendstar.sources.landing import LANDING_FILE_SCHEMA, READ_OPTIONS


def _run(writer, checkpoint: str, once: bool = True) -> StreamingQuery:
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w
    q = w.start()
    if once:
        q.awaitTermination()
    return q


def _batch_write(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own partition, replacing any
    earlier attempt of the same batch."""
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("batch_id").parquet(path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by ``_batch_write`` below ``path`` (empty if none)."""
    try:
        return spark.read.parquet(path).drop("batch_id")
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- landing ingestion

#: Tasks that list the landing folders together.
LISTING_TASKS = 32


@contextmanager
def _listed_by_few(spark: SparkSession) -> Iterator[None]:
    """List folders in few tasks while a stream starts, which keeps the setting.

    Spark gives each folder a task of its own otherwise, and what a task reports
    about itself is far more than the names of a run's files.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), LISTING_TASKS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def ingest_landing(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    once: bool = True,
    archive_dir: str | None = None,
) -> StreamingQuery:
    """Clean each landed chart file exactly once into a Parquet table by day.

    With ``archive_dir`` the file source moves each consumed file there once
    its batch is committed; by default landed files stay where they are and
    the checkpoint alone records what was consumed.
    """
    reader = spark.readStream.schema(LANDING_FILE_SCHEMA).options(**READ_OPTIONS).option("mode", "FAILFAST")
    if archive_dir is not None:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    with _listed_by_few(spark):
        cleaned = clean_videos(reader.csv(landing))
        writer = cleaned.writeStream.format("parquet").option("path", table).partitionBy("load_date").outputMode("append")
        return _run(writer, checkpoint, once)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*VIDEO_COLUMNS)


# ---------------------------------------------------------------- response flattening

def flatten_response_stream(
    spark: SparkSession, source: str, schema, out: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Flatten chart captures as they arrive; failed requests go to rejects."""
    stream = spark.readStream.schema(schema).parquet(source)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _batch_write(R.flatten_chart(batch), f"{out}/rows", batch_id)
        _batch_write(R.failed_responses(batch, "videos"), f"{out}/rejects", batch_id)

    return _run(stream.writeStream.foreachBatch(per_batch), checkpoint, once)


# ---------------------------------------------------------------- deduplication

DEDUP_DAYS = 7


def _copy_key() -> F.Column:
    """A key for rows equal in every column but ``landed_at`` (nulls equal): the
    128-bit digest of the values' JSON text, whose field set is fixed."""
    return F.unhex(F.md5(F.to_json(F.struct(*[F.col(c) for c in CHART_VALUE_COLUMNS]))))


def dedup_landing_stream(
    spark: SparkSession, source: str, schema, table: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Drop chart rows whose copy (all columns but ``landed_at``) landed earlier
    and at most seven days before; equal-instant copies keep one.

    Rows arrive in landing order.  Each micro-batch orders every copy group by
    landing time (one window over the batch and the groups' last landings from
    earlier batches) and keeps a row when the gap to the previous copy exceeds
    seven days.  The carried state is one row per copy key seen in the last
    seven days, written as a new version per batch id; older keys can no longer
    suppress anything and are dropped.  Kept rows are written per batch id, so a
    replayed batch overwrites its own output.
    """
    stream = spark.readStream.schema(schema).parquet(source)
    columns = [f.name for f in schema.fields]
    reach = F.expr(f"INTERVAL {DEDUP_DAYS} DAYS")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("_key", _copy_key())
        state = _state_before(spark, f"{table}/_state", batch_id, "_key BINARY, _last TIMESTAMP")
        before = state.select("_key", F.col("_last").alias("landed_at"), F.lit(False).alias("_new"))
        landings = rows.withColumn("_new", F.lit(True)).unionByName(before, allowMissingColumns=True)
        prev = F.lag("landed_at").over(Window.partitionBy("_key").orderBy("_new", "landed_at"))
        kept = landings.withColumn("_prev", prev).where(
            F.col("_new") & (F.col("_prev").isNull() | (F.col("landed_at") > F.col("_prev") + reach))
        )
        _batch_write(kept.select(*columns), table, batch_id)
        high = batch.agg(F.max("landed_at")).first()[0]
        latest = rows.select("_key", F.col("landed_at").alias("_last")).unionByName(state)
        if high is not None:
            latest = latest.where(F.col("_last") >= F.lit(high) - reach)
        new_state = latest.groupBy("_key").agg(F.max("_last").alias("_last"))
        new_state.write.mode("overwrite").parquet(f"{table}/_state/version={batch_id:012d}")

    return _run(stream.writeStream.foreachBatch(per_batch), checkpoint, once)


def _state_before(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The state that the last batch before ``batch_id`` left, with the columns of ``schema``; empty if none."""
    empty = spark.createDataFrame([], schema)
    try:
        versions = spark.read.parquet(path).select("version").distinct().where(F.col("version") < batch_id)
    except AnalysisException:
        return empty
    last = versions.agg(F.max("version")).first()[0]
    if last is None:
        return empty
    return spark.read.parquet(f"{path}/version={last:012d}").select(*empty.columns)


def read_deduped(spark: SparkSession, table: str, columns: list[str]) -> DataFrame:
    return read_batches(spark, table, "run_label STRING").select(*columns)


# ---------------------------------------------------------------- latest chart

def latest_chart_stream(
    spark: SparkSession, source: str, schema, out: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Keep, per region, the rows of the greatest run label seen so far.

    Each micro-batch writes a new version of the (small) chart table: the
    previous version merged with the batch.  All columns but ``landed_at`` are
    kept, so that only rows that repeat in full count once.  A version is named
    by its batch id, so a replayed batch rewrites the same version.
    """
    stream = spark.readStream.schema(schema).parquet(source)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        merged = batch.drop("landed_at")
        if (previous := latest_chart_version(spark, out, before=batch_id)) is not None:
            merged = merged.unionByName(previous)
        newest = merged.groupBy("region_code").agg(F.max("run_label").alias("run_label"))
        latest = merged.join(newest, ["region_code", "run_label"], "left_semi").distinct()
        latest.write.mode("overwrite").parquet(f"{out}/version={batch_id:012d}")

    return _run(stream.writeStream.foreachBatch(per_batch), checkpoint, once)


def latest_chart_version(spark: SparkSession, out: str, before: int | None = None) -> DataFrame | None:
    """The newest complete chart table (optionally older than batch ``before``), if any."""
    try:
        versions = spark.read.parquet(out).select("version").distinct()
    except AnalysisException:
        return None
    if before is not None:
        versions = versions.where(F.col("version") < before)
    last = versions.agg(F.max("version")).first()[0]
    return None if last is None else spark.read.parquet(f"{out}/version={last:012d}")


def latest_chart(spark: SparkSession, out: str) -> DataFrame:
    """The latest chart of every region, typed."""
    rows = latest_chart_version(spark, out)
    if rows is None:
        schema = "region_code STRING, run_label STRING, rank INT, video_id STRING, channel_id STRING, view_count BIGINT"
        return spark.createDataFrame([], schema)
    return rows.select(
        "region_code", "run_label", F.col("rank").try_cast("int").alias("rank"), "video_id", "channel_id",
        F.col("view_count").try_cast("bigint").alias("view_count"),
    )


# ---------------------------------------------------------------- channel change events

CHANGE_SCHEMA = (
    "channel_id STRING, load_date DATE, extracted_at TIMESTAMP, view_count BIGINT, "
    "subscriber_count BIGINT, video_count INT, change STRING"
)
TRACKED = ["view_count", "subscriber_count", "video_count"]
#: Rows of one channel that are scanned at a time.
SLICE_ROWS = 10_000


_VALUES = "struct<view_count:bigint,subscriber_count:bigint,video_count:int>"
_EVENT = (
    "struct<load_date:date,extracted_at:timestamp,view_count:bigint,subscriber_count:bigint,"
    "video_count:int,change:string>"
)


def _change_events(rows: Column, last: Column) -> Column:
    """The events of one channel's ordered ``rows`` and its last emitted counters.

    ``last`` is null if the channel is new.  A null counter never differs.
    """

    def follow(state: Column, row: Column) -> Column:
        before = state["last"]
        differs = F.lit(False)
        for c in TRACKED:
            differs = differs | F.coalesce(row[c] != before[c], F.lit(False))
        change = F.when(before.isNull(), "new").when(differs, "changed")
        event = F.struct(row["load_date"], row["extracted_at"], *[row[c] for c in TRACKED], change).cast(_EVENT)
        emitted = F.struct(
            F.struct(*[row[c] for c in TRACKED]).cast(_VALUES).alias("last"),
            F.concat(state["events"], F.array(event)).alias("events"),
        )
        return F.when(change.isNull(), state).otherwise(emitted)

    start = F.struct(last.cast(_VALUES).alias("last"), F.array().cast(f"array<{_EVENT}>").alias("events"))
    return F.aggregate(rows, start, follow)


def _scan_slice(rows: DataFrame, state: DataFrame) -> DataFrame:
    """(channel_id, _last, _events) of every channel in ``rows`` or ``state``."""
    columns = ["extracted_at", "load_date", *TRACKED]
    channels = rows.groupBy("channel_id").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("_rows"))
    known = state.withColumnRenamed("channel_id", "_known")
    joined = channels.join(known, F.col("channel_id").eqNullSafe(F.col("_known")), "full")
    scanned = joined.select(
        F.coalesce("channel_id", "_known").alias("channel_id"),
        _change_events(F.coalesce("_rows", F.array()), F.col("_last")).alias("_scan"),
    )
    return scanned.select("channel_id", F.col("_scan.last").alias("_last"), F.col("_scan.events").alias("_events"))


def channel_change_stream(
    spark: SparkSession, source: str, schema, table: str, checkpoint: str, once: bool = True, slice_rows: int = SLICE_ROWS
) -> StreamingQuery:
    """Emit 'new' for a channel's first snapshot and 'changed' when a tracked
    counter differs from the last emitted row (nulls never differ).

    The carried state is one row per channel with its last emitted counters,
    written as a new version per batch id; events are written per batch id, so
    a replayed batch overwrites its own output.  Rows without a channel count
    as one channel.  Rows that repeat the counters of the row before are left
    out first; the others are scanned in slices of ``slice_rows`` per channel,
    each starting from the counters that the slice before emitted last.
    """
    stream = spark.readStream.schema(schema).parquet(source)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        state = _state_before(spark, f"{table}/_state", batch_id, f"channel_id STRING, _last {_VALUES}")
        columns = ["extracted_at", "load_date", *TRACKED]
        in_time = Window.partitionBy("channel_id").orderBy(*columns)
        same = F.row_number().over(in_time) > 1
        for c in TRACKED:
            same = same & F.col(c).eqNullSafe(F.lag(c).over(in_time))
        rows = batch.select("channel_id", *columns).distinct().withColumn("_same", same).where(~F.col("_same"))
        place = F.row_number().over(in_time) - 1
        rows = stored(rows.withColumn("_slice", F.floor(place / slice_rows)).drop("_same"), "channel_changes")
        events = []
        for part in range((rows.agg(F.max("_slice")).first()[0] or 0) + 1):
            scanned = stored(_scan_slice(rows.where(F.col("_slice") == part), state), "channel_changes")
            state = scanned.select("channel_id", "_last")
            events.append(scanned.select("channel_id", F.explode("_events").alias("_e")).select("channel_id", "_e.*"))
        state.write.mode("overwrite").parquet(f"{table}/_state/version={batch_id:012d}")
        _batch_write(reduce(DataFrame.unionByName, events), table, batch_id)

    return _run(stream.writeStream.foreachBatch(per_batch), checkpoint, once)


def channel_changes(spark: SparkSession, table: str) -> DataFrame:
    """All change events emitted so far."""
    return read_batches(spark, table, CHANGE_SCHEMA)


# ---------------------------------------------------------------- first sightings

FIRST_SEEN_SCHEMA = "video_id STRING, first_run STRING, first_region STRING, first_rank INT"


def first_seen_stream(
    spark: SparkSession, source: str, schema, out: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Registry of each video's first appearance, updated per micro-batch.

    A streaming aggregation keeps the least (run, region, rank) per video in
    its state store and emits changed entries; each batch's updates land in a
    log keyed by batch id, and the registry is the least entry per video.
    """
    stream = spark.readStream.schema(schema).parquet(source).where(F.col("video_id").isNotNull())
    first = stream.groupBy("video_id").agg(
        F.min(F.struct("run_label", "region_code", F.col("rank").try_cast("int").alias("rank"))).alias("_f")
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        _batch_write(
            batch.select(
                "video_id", F.col("_f.run_label").alias("first_run"),
                F.col("_f.region_code").alias("first_region"), F.col("_f.rank").alias("first_rank"),
            ),
            out,
            batch_id,
        )

    return _run(first.writeStream.outputMode("update").foreachBatch(per_batch), checkpoint, once)


def first_seen_registry(spark: SparkSession, out: str) -> DataFrame:
    log = read_batches(spark, out, FIRST_SEEN_SCHEMA)
    return log.groupBy("video_id").agg(F.min(F.struct("first_run", "first_region", "first_rank")).alias("_f")).select(
        "video_id", "_f.first_run", "_f.first_region", "_f.first_rank"
    )


# ---------------------------------------------------------------- hourly counts

HOURLY_LATENESS = "7 days"
HOURLY_SCHEMA = "region_code STRING, window_start TIMESTAMP, run_label STRING, rows BIGINT"


def hourly_count_stream(
    spark: SparkSession, source: str, schema, out: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Hourly chart-row counts per region by run time, dropping rows whose run
    time is more than seven days before the greatest run time among rows that
    landed strictly earlier.

    The high-water mark (the greatest run time landed so far) is the only
    carried state; each batch writes it with its partial counts, keyed by
    batch id.  Within a batch, rows are checked against the mark of every
    earlier landing instant, found with a running maximum over the batch's
    distinct landing instants.
    """
    stream = spark.readStream.schema(schema).parquet(source)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            marks = spark.read.parquet(f"{out}/marks").where(F.col("batch_id") < batch_id)
            prior = marks.agg(F.max("high_water")).first()[0]
        except AnalysisException:
            prior = None
        rows = batch.withColumn("_rt", run_time("run_label"))
        per_landing = rows.groupBy("landed_at").agg(F.max("_rt").alias("_m"))
        w = Window.orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
        earlier = per_landing.select("landed_at", F.max("_m").over(w).alias("_earlier"))
        bound = F.greatest(F.col("_earlier"), F.lit(prior).cast("timestamp")) if prior is not None else F.col("_earlier")
        kept = rows.join(earlier, "landed_at").where(
            bound.isNull() | (F.col("_rt") >= bound - F.expr(f"INTERVAL {HOURLY_LATENESS}"))
        )
        counts = kept.groupBy(
            "region_code", F.date_trunc("hour", "_rt").alias("window_start"), "run_label"
        ).agg(F.count(F.lit(1)).alias("rows"))
        _batch_write(counts, f"{out}/counts", batch_id)
        high = rows.agg(F.max("_rt").alias("high_water"))
        if prior is not None:
            high = high.select(F.greatest("high_water", F.lit(prior).cast("timestamp")).alias("high_water"))
        _batch_write(high, f"{out}/marks", batch_id)

    return _run(stream.writeStream.foreachBatch(per_batch), checkpoint, once)


def hourly_counts(spark: SparkSession, out: str) -> DataFrame:
    counts = read_batches(spark, f"{out}/counts", HOURLY_SCHEMA)
    return counts.groupBy("region_code", "window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.countDistinct("run_label").alias("charts")
    )


# ---------------------------------------------------------------- breakout alerts

BREAKOUT_REGIONS = 5
BREAKOUT_HOURS = 24
SIGHTING = "video_id STRING, region_code STRING, run_label STRING, landed_at TIMESTAMP"
ALERT_SCHEMA = "video_id STRING, alerted_at TIMESTAMP, alert_run STRING, regions ARRAY<STRING>"


def alerts_due(sightings: DataFrame) -> DataFrame:
    """(video_id, _due) of each video seen in five regions on one ``_day``.

    All runs of that day lie within a day of its last one, so the video breaks
    out when the fifth region lands, if not before.  What lands after ``_due``
    cannot change its alert.
    """
    first = sightings.groupBy("video_id", "_day", "region_code").agg(F.min("landed_at").alias("_landed"))
    fifth = F.get(F.array_sort(F.collect_list("_landed")), F.lit(BREAKOUT_REGIONS - 1))
    days = first.groupBy("video_id", "_day").agg(fifth.alias("_due")).where(F.col("_due").isNotNull())
    return days.groupBy("video_id").agg(F.min("_due").alias("_due"))


def breakouts(sightings: DataFrame) -> DataFrame:
    """The first breakout of each video that has one.

    ``sightings`` says when each (video, region, run) first landed.  A video
    breaks out at one of its runs once five regions showed it within the day up
    to that run.  A sighting meets only its video's runs of the next 24 hours,
    so the join grows with the runs of a day, not with the video's history.  Only
    what can matter is joined: days that, with the day before, show the video in
    five regions, and what landed until its alert was due.
    """
    day = BREAKOUT_HOURS * 3600
    run_day = F.floor(F.col("_at") / day)
    seen = sightings.withColumn("_at", F.unix_seconds(run_time("run_label")))
    both_days = F.explode(F.array(run_day, run_day + 1)).alias("_day")
    shown = seen.select("video_id", "region_code", run_day.alias("_on")).distinct()
    shown = shown.select("video_id", "region_code", F.explode(F.array("_on", F.col("_on") + 1)).alias("_day"))
    wide = shown.groupBy("video_id", "_day").agg(F.size(F.collect_set(F.struct("region_code"))).alias("_n"))
    wide = stored(wide.where(F.col("_n") >= BREAKOUT_REGIONS).select("video_id", "_day"), "breakout_days")
    spread = stored(seen.select("*", both_days).join(wide, ["video_id", "_day"], "left_semi"), "breakout_sightings")
    due = alerts_due(spread.where(run_day == F.col("_day")))
    spread = spread.join(due, "video_id", "left").where(F.col("_due").isNull() | (F.col("landed_at") <= F.col("_due"))).drop("_due")
    own = spread.where(run_day == F.col("_day")).groupBy(
        "video_id", "_day", F.col("run_label").alias("alert_run"), F.col("_at").alias("_end")
    ).agg(F.min("landed_at").alias("_known"))
    per_region = (
        spread.join(own, ["video_id", "_day"])
        .where((F.col("_at") <= F.col("_end")) & (F.col("_at") > F.col("_end") - day))
        .groupBy("video_id", "alert_run", "_known", "region_code")
        .agg(F.min("landed_at").alias("_landed"))
    )
    regions = per_region.groupBy("video_id", "alert_run", "_known").agg(
        F.array_sort(F.collect_list(F.struct("_landed", "region_code"))).alias("_regions")
    )
    enough = F.get("_regions", F.lit(BREAKOUT_REGIONS - 1))["_landed"]
    first = (
        regions.where(F.size("_regions") >= BREAKOUT_REGIONS)
        .withColumn("alerted_at", F.greatest("_known", enough))
        .groupBy("video_id")
        .agg(F.min(F.struct("alerted_at", "alert_run", "_regions")).alias("_first"))
        .select("video_id", "_first.*")
    )
    counted = F.filter("_regions", lambda r: r["_landed"] <= F.col("alerted_at"))
    return first.select(
        "video_id", "alerted_at", "alert_run", F.array_sort(F.transform(counted, lambda r: r["region_code"])).alias("regions")
    )


def breakout_stream(
    spark: SparkSession, source: str, schema, out: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Alert once for each video as soon as landed rows show it in five regions within a day.

    Rows arrive in landing order; those landed over seven days after their run
    are ignored.  Carried over are the sightings of videos without an alert
    that a later row can still join, as a new version per batch id: at most
    eight days of runs, in fewer than five regions a day.  Alerts are written
    per batch id, so a replayed batch overwrites its own and repeats none.
    """
    stream = spark.readStream.schema(schema).parquet(source)
    lateness = F.expr(f"INTERVAL {HOURLY_LATENESS}")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.where((F.col("video_id") != "") & (F.col("landed_at") <= run_time("run_label") + lateness))
        try:
            alerted = spark.read.schema(f"{ALERT_SCHEMA}, batch_id BIGINT").parquet(f"{out}/alerts")
            new = new.join(alerted.where(F.col("batch_id") < batch_id), "video_id", "left_anti")
        except AnalysisException:
            pass
        keys = ["video_id", "region_code", "run_label"]
        state = _state_before(spark, f"{out}/sightings", batch_id, SIGHTING)
        seen = stored(
            new.select(*keys, "landed_at").unionByName(state).groupBy(*keys).agg(F.min("landed_at").alias("landed_at")),
            "sightings",
        )
        alerts = stored(breakouts(seen), "alerts")
        _batch_write(alerts, f"{out}/alerts", batch_id)
        open_ = seen.join(alerts, "video_id", "left_anti")
        high = batch.agg(F.max("landed_at")).first()[0]
        if high is not None:
            reach = F.expr(f"INTERVAL {BREAKOUT_HOURS} HOURS")
            open_ = open_.where(run_time("run_label") > F.lit(high) - lateness - reach)
        open_.write.mode("overwrite").parquet(f"{out}/sightings/version={batch_id:012d}")

    return _run(stream.writeStream.foreachBatch(per_batch), checkpoint, once)


def breakout_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised so far."""
    return read_batches(spark, f"{out}/alerts", ALERT_SCHEMA)
