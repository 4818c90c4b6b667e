"""Where a newly charting video is likely to chart next.

Regions share much of their charts with some regions and little with others.
The model holds, for each region, how often a video that entered there charted
in each other region within a week, and the same for videos entering anywhere
(``ANYWHERE``).  Its size is bounded by the pairs of regions.  It is stored, and
later runs can load it instead of learning again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstar import tables
from trendstar.functions.time import run_time
from trendstar.session import new_run_dir, use_utc

DAYS_AHEAD = 7
LEARN_BEFORE = "2024-11-01"
LISTED = 10
ANYWHERE = ""
#: Entries without a follower that each region is given, so that rare ones are not trusted too much.
DOUBT = 2.0
MODEL = "entry_region string, region_code string, chance double"


def region_entries(chart_rows: DataFrame) -> DataFrame:
    """(video_id, region_code, region_run, first_run): when each video first charted there, and anywhere.

    Rows are dealt by video once, which serves every later step.
    """
    charted = chart_rows.where(F.col("video_id") != "").select("video_id", "region_code", "run_label").repartition("video_id")
    firsts = charted.groupBy("video_id", "region_code").agg(F.min("run_label").alias("region_run"))
    return firsts.withColumn("first_run", F.min("region_run").over(Window.partitionBy("video_id")))


def _entry_regions(entries: DataFrame) -> DataFrame:
    """(video_id, first_run, entry_regions): the regions of each video's first run."""
    at_entry = F.when(F.col("region_run") == F.col("first_run"), F.col("region_code"))
    return entries.groupBy("video_id", "first_run").agg(F.collect_set(at_entry).alias("entry_regions"))


def followers(entries: DataFrame) -> DataFrame:
    """(video_id, region_code) of regions where a video first charts within a week after its entry."""
    week = F.expr(f"INTERVAL {DAYS_AHEAD} DAYS")
    later = F.col("region_run") > F.col("first_run")
    return entries.where(later & (run_time("region_run") <= run_time("first_run") + week)).select("video_id", "region_code")


def learn_chances(entries: DataFrame, regions: DataFrame) -> DataFrame:
    """How likely a video that entered in ``entry_region`` charts next in each of ``regions``.

    ``ANYWHERE`` has a row for every region; the others only where a video followed.
    """
    everywhere = F.concat("entry_regions", F.array(F.lit(ANYWHERE)))
    entered = _entry_regions(entries).select("video_id", F.explode(everywhere).alias("entry_region"))
    totals = entered.groupBy("entry_region").agg(F.count("*").alias("total"))
    followed = entered.join(followers(entries), "video_id").groupBy("entry_region", "region_code").agg(F.count("*").alias("n"))
    codes = regions.select(F.col("code").alias("region_code")).distinct()
    counted = followed.join(codes, "region_code", "left_semi").unionByName(
        codes.select(F.lit(ANYWHERE).alias("entry_region"), "region_code", F.lit(0).cast("long").alias("n"))
    )
    return (
        counted.groupBy("entry_region", "region_code")
        .agg(F.sum("n").alias("n"))
        .join(totals, "entry_region", "left")
        .select("entry_region", "region_code", (F.col("n") / (F.coalesce("total", F.lit(0)) + DOUBT)).alias("chance"))
    )


def recommend(entries: DataFrame, model: DataFrame) -> DataFrame:
    """The likeliest next regions of each video, from the regions of its first run alone.

    The chances from all its entry regions are combined as if they were
    independent.  Equal chances are ordered by region code.  The model is small,
    so each task scores its videos against all of it, and no candidates are moved.
    """
    pairs = model.toPandas()
    codes = sorted(set(pairs["region_code"]), key=lambda c: (c is not None, c or ""))
    column, row = {c: k for k, c in enumerate(codes)}, {c: k for k, c in enumerate({ANYWHERE: 0, **dict.fromkeys(pairs["entry_region"])})}
    weights, known = np.zeros((2, len(row), len(codes)))
    at = pairs["entry_region"].map(row).to_numpy(int), pairs["region_code"].map(column).to_numpy(int)
    np.add.at(weights, at, -np.log1p(-pairs["chance"].to_numpy(float)))
    known[at] = 1

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for videos in batches:
            entered = np.zeros((len(videos), len(row)))
            entered[:, row[ANYWHERE]] = 1
            shown = np.zeros((len(videos), len(codes)), bool)
            for k, regions in enumerate(videos["entry_regions"]):
                entered[k, [row[c] for c in regions if c in row]] = 1
                shown[k, [column[c] for c in regions if c in column]] = True
            open_ = (entered @ known > 0) & ~shown
            order = np.argsort(np.where(open_, -np.round(entered @ weights, 9), np.inf), axis=1, kind="stable")[:, :LISTED]
            video, place = np.nonzero(np.take_along_axis(open_, order, 1))
            yield pd.DataFrame({
                "video_id": videos["video_id"].to_numpy()[video], "position": place + 1,
                "region_code": np.array(codes, object)[order[video, place]], "first_run": videos["first_run"].to_numpy()[video],
            })

    return _entry_regions(entries).mapInPandas(rank, "video_id string, position int, region_code string, first_run string")


def recommend_next_regions(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Ten regions where each video new since ``LEARN_BEFORE`` is most likely to chart next.

    ``model_path`` names a stored model to use; otherwise one is learned from
    the runs before that day and stored in a new folder.
    """
    use_utc(spark)
    rows = tables.chart_rows(spark, root)
    if model_path is None:
        model_path = new_run_dir(spark, "next_region_model")
        past = region_entries(rows.where(F.col("run_label") < LEARN_BEFORE))
        learn_chances(past, tables.region_lookup(spark, root)).coalesce(1).write.parquet(model_path)
    new = region_entries(rows).where(F.col("first_run") >= LEARN_BEFORE)
    return recommend(new, spark.read.schema(MODEL).parquet(model_path))
