"""Deduplication and run selection over landed chart rows and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendstar.functions.time import run_day

CHART_VALUE_COLUMNS = [
    "run_label", "publish_date", "channel_id", "video_id", "category_id", "view_count",
    "like_count", "comment_count", "region_code", "rank", "is_current",
]
SNAPSHOT_VALUE_COLUMNS = [
    "channel_id", "channel_name", "date_created", "country_of_origin", "view_count",
    "subscriber_count", "video_count", "load_date",
]


def distinct_chart_rows(chart_rows: DataFrame) -> DataFrame:
    """Chart rows equal in every column but ``landed_at`` counted once.

    A chart landed twice carries identical rows with a later ``landed_at``; the
    copies collapse here.  Rows are dealt by their values first: copies are few,
    so looking for them in every input split would only fill the memory of its
    task with the whole split.
    """
    return chart_rows.select(*CHART_VALUE_COLUMNS).repartition(*CHART_VALUE_COLUMNS).distinct()


def with_run_day(df: DataFrame, label: str = "run_label", name: str = "run_day") -> DataFrame:
    return df.withColumn(name, run_day(label))


def keep_latest_run(df: DataFrame, day_col: str, region_col: str = "region_code") -> DataFrame:
    """Rows of each region's greatest ``run_label`` within each ``day_col``.

    Run labels order as text in time order.  The list of latest runs has one
    entry per day and region, so it goes to every task and only the rows that
    are kept move on.  Runs are told apart before the latest is looked for:
    Spark finds the greatest text by sorting, which should not take all rows.
    """
    runs = df.select(F.col(day_col).alias("_day"), F.col(region_col).alias("_region"), F.col("run_label").alias("_run"))
    latest = runs.distinct().repartition("_day", "_region").groupBy("_day", "_region").agg(F.max("_run").alias("_run"))
    same = F.col(day_col).eqNullSafe(F.col("_day")) & F.col(region_col).eqNullSafe(F.col("_region"))
    return df.join(F.broadcast(latest), same & (F.col("run_label") == F.col("_run")), "left_semi")


def latest_snapshot_per_day(snapshots: DataFrame, report_conflicts: bool = False) -> DataFrame:
    """One snapshot per (channel_id, load_date): the latest extraction.

    Exact repeats count once.  When two different rows share the latest
    ``extracted_at`` the group is a conflict: with ``report_conflicts`` it is
    returned with null values and ``conflict = true``, otherwise one of the
    tied rows is kept (the one with the greatest values, for determinism).
    Rows are dealt by key first, so that no task looks for repeats in a whole
    split of the input.
    """
    key = ["channel_id", "load_date"]
    value_cols = [c for c in SNAPSHOT_VALUE_COLUMNS if c not in key]
    rows = snapshots.select(*key, *value_cols, "extracted_at").repartition(*key).distinct()
    w = Window.partitionBy(*key)
    latest = (
        rows.withColumn("_max_at", F.max("extracted_at").over(w))
        .where(F.col("extracted_at").eqNullSafe(F.col("_max_at")))
        .withColumn("_n_latest", F.count(F.lit(1)).over(w))
        .withColumn(
            "_pick",
            F.row_number().over(
                w.orderBy(*[F.col(c).desc_nulls_last() for c in value_cols])
            ),
        )
        .where(F.col("_pick") == 1)
    )
    conflict = F.col("_n_latest") > 1
    if not report_conflicts:
        return latest.select(*key, *value_cols, "extracted_at", conflict.alias("conflict"))
    out = [F.col(c) for c in key]
    out += [F.when(conflict, F.lit(None)).otherwise(F.col(c)).alias(c) for c in value_cols]
    out += [
        F.when(conflict, F.lit(None)).otherwise(F.col("extracted_at")).alias("extracted_at"),
        conflict.alias("conflict"),
    ]
    return latest.select(*out)
