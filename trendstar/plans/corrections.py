"""Corrections: taking an extraction run, or a channel, back out of the data."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar import tables
from trendstar.operators.facts import SLOT
from trendstar.plans.star import loaded_warehouse
from trendstar.plans.warehouse import ROW_COLUMNS, Warehouse
from trendstar.session import new_run_dir, use_utc
from trendstar.sources import responses as R


def changed_slots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Slots whose current row differs, with the video and views of both sides.

    Publish-minute ids never change, so equal ids are equal minutes.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.where(F.col("is_current") == 1).select(*SLOT, F.struct(*[c for c in ROW_COLUMNS if c not in SLOT]).alias(name))

    both = side(before, "old").join(side(after, "new"), SLOT, "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    return both.select(
        *SLOT, *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in ("video_id", "view_count") for s in ("old", "new")]
    )


def withdraw_run(warehouse: Warehouse, run_label: str) -> DataFrame:
    """Withdraw a run (see ``Warehouse.withdraw_run``) and list the slots whose current row changes."""
    before = warehouse.current_slots()
    warehouse.withdraw_run(run_label)
    return changed_slots(before, warehouse.current_slots())


def withdraw_extraction_run(spark: SparkSession, root: str, run_label: str | None = None) -> DataFrame:
    """Back one extraction run, by default the last, out of a branch of the loaded warehouse."""
    use_utc(spark)
    warehouse = loaded_warehouse(spark, root).branch()
    if run_label is None:
        run_label = tables.chart_rows(spark, root).agg(F.max("run_label")).first()[0]
    return withdraw_run(warehouse, run_label or "")


def _names(channel_id: str) -> tuple[Column, Column]:
    """Whether a captured response's request key, and its body, name the channel."""
    key = (F.col("endpoint") == "channels") & F.array_contains(F.split("request_key", ","), channel_id)

    def items(schema) -> Column:
        return F.from_json("body", R.body_schema(schema), R.JSON_OPTIONS)["items"]

    listed = F.exists(items(R.CHANNEL_ITEM), lambda x: x["id"] == channel_id)
    charted = F.exists(items(R.VIDEO_ITEM), lambda x: x["snippet"]["channelId"] == channel_id)
    written = F.lit(True)
    if re.fullmatch(r"[A-Za-z0-9_-]+", channel_id):
        # Few bodies hold the id, as it is or with escaped characters; only those are parsed.
        written = F.contains("body", F.lit(channel_id)) | F.contains("body", F.lit("\\u00"))
    body = F.when(written & (F.col("endpoint") == "channels"), listed).when(written & (F.col("endpoint") == "videos"), charted)
    return F.coalesce(key, F.lit(False)), F.coalesce(body, F.lit(False))


def _without_items(endpoint: str, body: str, channel_id: str) -> str:
    """A body without a channel's items; in charts an empty item keeps the place of others."""
    content = json.loads(body)
    items = content["items"]
    if endpoint == "channels":
        content["items"] = [x for x in items if not (isinstance(x, dict) and x.get("id") == channel_id)]
    else:
        owner = lambda x: ((x or {}).get("snippet") or {}).get("channelId")
        content["items"] = [{} if owner(x) == channel_id else x for x in items]
    return json.dumps(content, ensure_ascii=body.isascii())


def _edited(responses: DataFrame, channel_id: str) -> DataFrame:
    """Responses that name the channel, without it."""
    names = responses.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch["endpoint"].to_pylist(), batch["body"].to_pylist(), batch["_in_body"].to_pylist())
            bodies = pa.array([_without_items(e, b, channel_id) if named else b for e, b, named in rows], pa.string())
            columns = [bodies if c == "body" else batch[c] for c in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    in_key, in_body = _names(channel_id)
    key = F.array_join(F.filter(F.split("request_key", ","), lambda x: x != channel_id), ",")
    marked = responses.select("*", in_key.alias("_in_key"), in_body.alias("_in_body")).where("_in_key OR _in_body")
    return marked.withColumn("request_key", F.when(F.col("_in_key"), key).otherwise(F.col("request_key"))).mapInArrow(run, responses.schema)


def erase_from_tables(frames: dict[str, DataFrame], channel_id: str, out: str) -> DataFrame:
    """Write tables without a channel below ``out`` and report what went.

    A table named ``chart_responses`` keeps every row and loses the channel from
    request keys and bodies; from the others, rows with that ``channel_id`` go.
    Other rows, and responses that do not name the channel, stay as they are.
    One row per table: table_name, rows_removed, rows_changed, rows_left.
    """
    reports = []
    for name, frame in frames.items():
        changed = F.lit(0).cast("long")
        if name == "chart_responses":
            in_key, in_body = _names(channel_id)
            _edited(frame, channel_id).write.parquet(f"{out}/{name}/edited=1")
            frame.where(~(in_key | in_body)).write.parquet(f"{out}/{name}/edited=0")
            changed = F.count(F.when(F.col("edited") == 1, 1))
        else:
            frame.where(~F.col("channel_id").eqNullSafe(F.lit(channel_id))).write.parquet(f"{out}/{name}")
        left = frame.sparkSession.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows_left"), changed.alias("rows_changed"))
        removed = (F.lit(frame.count()) - F.col("rows_left")).alias("rows_removed")
        reports.append(left.select(F.lit(name).alias("table_name"), removed, "rows_changed", "rows_left"))
    report = reports[0]
    for r in reports[1:]:
        report = report.unionByName(r)
    return report


def erase_channel(spark: SparkSession, root: str, channel_id: str | None = None) -> DataFrame:
    """Erase one channel, by default the one with most chart rows, from every table that names it."""
    use_utc(spark)
    charts = tables.chart_rows(spark, root)
    if channel_id is None:
        owners = charts.where(F.col("channel_id") != "").groupBy("channel_id").count()
        top = owners.orderBy(F.desc("count"), "channel_id").first()
        channel_id = top["channel_id"] if top else ""
    st = loaded_warehouse(spark, root).state()
    frames = {
        tables.CHART_ROWS: charts,
        tables.CHANNEL_SNAPSHOTS: tables.channel_snapshots(spark, root),
        tables.CHART_RESPONSES: tables.chart_responses(spark, root),
        "dim_channel": st.dim_channel,
        "fact_video": st.fact_video,
    }
    return erase_from_tables(frames, channel_id, new_run_dir(spark, "without_channel"))
