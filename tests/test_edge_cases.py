"""Results for rows that are easy to get wrong, written out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from trendstar.functions.time import parse_instant
from trendstar.operators.sketches import hll_distinct
from trendstar.plans import quality
from trendstar.plans.warehouse import Warehouse
from trendstar.session import new_run_dir
from trendstar.sources import responses

DAYS = [dt.date(2024, 10, d) for d in (1, 2, 3)]


def test_a_time_without_a_date_is_junk(spark):
    rows = spark.createDataFrame([("12:30",), ("2024",), ("2024-10-01",), ("2024-10-01T05:06:07.5Z",), ("2024-13-01",)], "t string")
    got = [r[0] for r in rows.select(parse_instant("t").cast("string")).collect()]
    assert got == [None, None, "2024-10-01 00:00:00", "2024-10-01 05:06:07.5", None]


def test_text_after_a_body_makes_it_invalid(spark):
    body = '{"items": [{"id": "v"}]}'
    rows = spark.createDataFrame([(1, body), (2, body + " trailing"), (3, body + "," + body), (4, "{}"), (5, None), (6, "5")], "n int, body string")
    assert [r.n for r in responses.decoded_items(rows, responses.VIDEO_ITEM).collect()] == [1]


def test_empty_text_counts_as_a_value(spark):
    rows = spark.createDataFrame([("",), ("a",), (None,), ("",)], "c string")
    assert rows.agg(hll_distinct("c")).first()[0] == 2


def _snapshot(channel, day, subscribers, name="n", hour=5):
    return (channel, name, "2020-01-01T00:00:00Z", "IN", 100, subscribers, 5, day, dt.datetime.combine(day, dt.time(hour)))


SNAPSHOT = (
    "channel_id string, channel_name string, date_created string, country_of_origin string, view_count long, "
    "subscriber_count long, video_count int, load_date date, extracted_at timestamp"
)


def test_no_subscribers_is_no_jump(spark):
    rows = [_snapshot("a", DAYS[0], 0), _snapshot("a", DAYS[1], 0), _snapshot("b", DAYS[0], 10), _snapshot("b", DAYS[1], 15)]
    got = quality.counter_anomalies(spark.createDataFrame(rows, SNAPSHOT)).collect()
    assert [(r.channel_id, r.subs_jump) for r in got] == [("b", True)]


def _text(spark, schema, *rows):
    columns = ", ".join(f"{c} string" for c in schema.names)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], columns)


def _stage(warehouse, spark, rows):
    from trendstar.operators.clean import clean_channels, clean_videos

    videos = spark.createDataFrame([], "landed_at timestamp, run_label string, publish_date string, channel_id string, video_id string, category_id string, view_count string, like_count string, comment_count string, region_code string, rank string, is_current string")
    warehouse.stage(clean_videos(videos), clean_channels(spark.createDataFrame(rows, SNAPSHOT)))


def test_days_before_a_conflict_are_committed(spark):
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    # Two made-up snapshots of one instant that differ.
    _stage(warehouse, spark, [_snapshot("a", DAYS[0], 1), _snapshot("a", DAYS[1], 2), _snapshot("a", DAYS[1], 3), _snapshot("a", DAYS[2], 4)])
    with pytest.raises(ValueError, match="2024-10-02"):
        warehouse.run(days_per_commit=3)
    assert warehouse.committed_days()[0] == DAYS[0]
    assert [r.subscriber_count for r in warehouse.state().dim_channel.collect()] == [1]


def test_a_load_stopped_before_its_marker_leaves_nothing_behind(spark, monkeypatch):
    warehouse = Warehouse(spark, new_run_dir(spark, "warehouse"))
    _stage(warehouse, spark, [_snapshot("a", DAYS[0], 1), _snapshot("b", DAYS[0], 1)])
    create = type(spark).createDataFrame

    def stop(self, data, schema=None, *args, **more):
        if schema is not None and "batch" in str(schema) and data:
            raise KeyboardInterrupt
        return create(self, data, schema, *args, **more)

    monkeypatch.setattr(type(spark), "createDataFrame", stop)
    with pytest.raises(KeyboardInterrupt):
        warehouse.run()
    monkeypatch.undo()
    _stage(warehouse, spark, [_snapshot("b", DAYS[0], 7)])
    warehouse.run()
    assert [(r.channel_id, r.subscriber_count) for r in warehouse.state().dim_channel.collect()] == [("b", 7)]


def test_valid_and_quarantined_rows_have_tables(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/chart_rows.parquet")
    lookups = [spark.read.parquet(f"{sf001}/{n}_lookup.parquet") for n in ("region", "category")]
    out = new_run_dir(spark, "quarantine")
    bad = quality.split_quarantine(rows, *lookups, out).count()
    valid = spark.read.parquet(f"{out}/valid")
    assert 0 < bad < rows.count() == bad + valid.count()
    assert valid.columns == rows.columns and not valid.where(F.col("view_count").isNull()).count()
