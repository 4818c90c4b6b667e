"""Will a new chart entry reach its region's top ten within 48 hours?

An entry is the first appearance of a video in a region's chart.  Its
features use only what was known at the entry run: the entry rank and
counters, the video's age, its channel's counters in the latest snapshot
extracted by then, and how the video had already done in other regions
(counted with a window over the video's entries in time order, so no pairs of
regions are formed).  A logistic regression (Spark ML) is trained on
entries whose 48-hour label window closed before the scoring cutoff and
scores every later entry whose window lies within the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstar import tables
from trendstar.functions.time import parse_instant, run_time
from trendstar.operators.asof import asof_lookup
from trendstar.session import stored, use_utc

HORIZON_HOURS = 48
TOP = 10
SCORE_FROM = dt.datetime(2024, 11, 1)
FEATURES = [
    "entry_rank", "top_at_entry", "log_views", "log_likes", "log_comments", "log_age_hours", "age_known",
    "regions_before", "best_rank_before", "log_views_per_hour",
    "channel_known", "log_subscribers", "log_channel_views", "log_channel_videos",
]
CHANNEL_COUNTERS = {
    "subscriber_count": "log_subscribers", "view_count": "log_channel_views", "video_count": "log_channel_videos",
}


def entries_with_labels(chart_rows: DataFrame) -> DataFrame:
    """One row per (region_code, video_id) entry with features and its label."""
    rows = (
        chart_rows.where(F.col("video_id").isNotNull())
        .select(
            "region_code", "video_id", "run_label", "channel_id",
            F.col("rank").try_cast("int").alias("rank"),
            F.col("view_count").try_cast("bigint").alias("views"),
            F.col("like_count").try_cast("bigint").alias("likes"),
            F.col("comment_count").try_cast("bigint").alias("comments"),
            parse_instant("publish_date").alias("published"),
        )
        .withColumn("t", F.unix_seconds(run_time("run_label")))
    )
    per_key = rows.groupBy("region_code", "video_id").agg(
        F.min(F.struct("t", "run_label", "rank", "views", "likes", "comments", "published", "channel_id")).alias("_e"),
        F.min(F.when(F.col("rank") <= TOP, F.col("t"))).alias("_first_top"),
    )
    e = per_key.select(
        "region_code", "video_id",
        F.col("_e.run_label").alias("first_run"), F.col("_e.t").alias("entry_t"),
        F.col("_e.rank").alias("entry_rank"), F.col("_e.views").alias("views"),
        F.col("_e.likes").alias("likes"), F.col("_e.comments").alias("comments"),
        F.col("_e.published").alias("published"), F.col("_e.channel_id").alias("channel_id"),
        (F.col("_first_top").isNotNull() & (F.col("_first_top") <= F.col("_e.t") + HORIZON_HOURS * 3600))
        .cast("double").alias("label"),
    )
    w = Window.partitionBy("video_id").orderBy("entry_t", "region_code").rowsBetween(Window.unboundedPreceding, -1)
    age = (F.col("entry_t") - F.unix_seconds("published")) / 3600.0
    known_age = F.col("published").isNotNull() & (F.year("published") < 9999) & (age >= 0)
    return e.select(
        "region_code", "video_id", "channel_id", "first_run", "entry_t", "label",
        F.coalesce(F.col("entry_rank"), F.lit(51)).cast("double").alias("entry_rank"),
        (F.coalesce(F.col("entry_rank"), F.lit(51)) <= TOP).cast("double").alias("top_at_entry"),
        F.log1p(F.greatest(F.coalesce("views", F.lit(0)), F.lit(0))).alias("log_views"),
        F.log1p(F.greatest(F.coalesce("likes", F.lit(0)), F.lit(0))).alias("log_likes"),
        F.log1p(F.greatest(F.coalesce("comments", F.lit(0)), F.lit(0))).alias("log_comments"),
        F.when(known_age, F.log1p(age)).otherwise(F.lit(0.0)).alias("log_age_hours"),
        known_age.cast("double").alias("age_known"),
        F.count(F.lit(1)).over(w).cast("double").alias("regions_before"),
        F.coalesce(F.min("entry_rank").over(w), F.lit(51)).cast("double").alias("best_rank_before"),
        F.when(known_age, F.log1p(F.coalesce("views", F.lit(0)) / F.greatest(age, F.lit(1.0)))).otherwise(0.0)
        .alias("log_views_per_hour"),
    )


def with_channel_features(entries: DataFrame, channel_snapshots: DataFrame) -> DataFrame:
    """Entries with their channel's counters in the latest snapshot extracted by the entry run.

    Entries without a channel, or whose channel had no snapshot yet, get zeros
    and ``channel_known`` 0.
    """
    snapshots = (
        channel_snapshots.where(F.col("channel_id").isNotNull() & F.col("extracted_at").isNotNull())
        .groupBy("channel_id", F.unix_seconds("extracted_at").alias("snapshot_t"))
        .agg(*[F.max(F.col(c).try_cast("bigint")).alias(c) for c in CHANNEL_COUNTERS])
    )
    found = asof_lookup(entries, snapshots, "channel_id", "entry_t", "snapshot_t", list(CHANNEL_COUNTERS))
    logs = {name: F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0))) for c, name in CHANNEL_COUNTERS.items()}
    return found.withColumns({"channel_known": F.col("snapshot_t").isNotNull().cast("double"), **logs}).drop(
        "snapshot_t", *CHANNEL_COUNTERS
    )


def score_entries(
    chart_rows: DataFrame, channel_snapshots: DataFrame, score_from: dt.datetime = SCORE_FROM
) -> tuple[DataFrame, DataFrame]:
    """(scored entries with p_top10 and label, training entries)."""
    # Stored, since the training reads them more than once and the scoring again.
    entries = stored(with_channel_features(entries_with_labels(chart_rows), channel_snapshots), "chart_entries")
    cutoff = int(score_from.replace(tzinfo=dt.timezone.utc).timestamp())
    last_t = chart_rows.agg(F.max(F.unix_seconds(run_time("run_label")))).first()[0]
    horizon = HORIZON_HOURS * 3600
    train = entries.where(F.col("entry_t") + horizon <= cutoff)
    score = entries.where((F.col("entry_t") >= cutoff) & (F.col("entry_t") + horizon <= F.lit(last_t)))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    ).fit(train)
    scored = model.transform(score).withColumn("p_top10", vector_to_array("probability")[1])
    return scored, train


def predict_top10_reach(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each new chart entry from the scoring cutoff reaches the top ten."""
    use_utc(spark)
    scored, _ = score_entries(tables.chart_rows(spark, root), tables.channel_snapshots(spark, root))
    return scored.select("region_code", "video_id", "first_run", "p_top10")
