"""Rebuilding a warehouse from archived service responses alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar import schemas, tables
from trendstar.functions.time import landing_day, run_time
from trendstar.operators.clean import clean_videos
from trendstar.plans.ingest import extract_charts
from trendstar.plans.star import chart_view
from trendstar.plans.warehouse import Warehouse
from trendstar.session import new_run_dir, use_utc
from trendstar.sources import responses as R


def replay(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Load the archive's days that the warehouse has not committed yet.

    The warehouse keeps the ids of the responses that each day was staged from
    (``response_log``), so an archive can be replayed again, in any order and
    after a stop at any point, and only what is new is loaded.  Raw chart rows,
    bodies and failed requests are written below ``extracted``.

    Returns (response_id, endpoint, request_key, load_date) of responses that
    the warehouse lacks although their day is committed.  They are not loaded: a
    day is merged once, so they need a replay into a new warehouse.
    """
    spark = warehouse.spark
    # A chart counts for the day it was fetched, a channel batch for the day it belongs to.
    day = F.when(F.col("endpoint") == "videos", landing_day("fetched_at")).otherwise(F.col("load_date"))
    archive = responses.where(F.col("endpoint").isin("videos", "channels")).withColumn("_day", day)
    last, _ = warehouse.committed_days()
    pending = archive if last is None else archive.where(F.col("_day") > F.lit(last))
    if pending.limit(1).count():
        captures = pending.select(*responses.columns)
        out = new_run_dir(spark, "extracted")
        charts = extract_charts(spark, captures, out).withColumn("landed_at", run_time("run_label"))
        warehouse.stage(clean_videos(charts), R.flatten_channels(captures).select(*schemas.CHANNEL_COLUMNS))
        (
            pending.select("response_id", F.col("_day").alias("load_date"))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_date").parquet(warehouse.path("response_log"))
        )
        warehouse.run(days_per_commit=max(1, len(warehouse.staged_days())))
    if last is None:
        return archive.limit(0).select("response_id", "endpoint", "request_key", F.col("_day").alias("load_date"))
    known = spark.read.schema("response_id long, load_date date").parquet(warehouse.path("response_log"))
    return (
        archive.where(F.col("_day") <= F.lit(last)).join(known.select("response_id"), "response_id", "left_anti")
        .select("response_id", "endpoint", "request_key", F.col("_day").alias("load_date"))
    )


def replay_archive(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the warehouse from every archived response and return its current chart."""
    use_utc(spark)
    warehouse = Warehouse(spark, new_run_dir(spark, "replayed"), on_conflict="quarantine")
    replay(warehouse, tables.chart_responses(spark, root))
    st = warehouse.state()
    return chart_view(
        st.fact_video, st.dim_video_date, st.dim_channel, tables.region_lookup(spark, root), tables.category_lookup(spark, root)
    )
