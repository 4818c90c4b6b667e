"""Readers for the landed tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CHART_ROWS = "chart_rows"
CHANNEL_SNAPSHOTS = "channel_snapshots"
CHART_RESPONSES = "chart_responses"
REGION_LOOKUP = "region_lookup"
CATEGORY_LOOKUP = "category_lookup"


def path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(path(root, name))


def chart_rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHART_ROWS)


def channel_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHANNEL_SNAPSHOTS)


def chart_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHART_RESPONSES)


def region_lookup(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REGION_LOOKUP)


def category_lookup(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CATEGORY_LOOKUP)
