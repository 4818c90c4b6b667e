"""How often steps over the large tables move rows between tasks."""

import datetime as dt

from trendstar.operators.clean import clean_channels, clean_videos
from trendstar.operators.dedup import CHART_VALUE_COLUMNS, distinct_chart_rows, keep_latest_run, latest_snapshot_per_day
from trendstar.operators.facts import stage_videos
from trendstar.operators.history import latest_extractions
from trendstar.plans.reach import score_entries
from trendstar.plans.corrections import _names
from trendstar.plans.warehouse import Warehouse
from trendstar.plans.next_regions import MODEL, recommend
from trendstar.schemas import CHANNELS, VIDEOS
from trendstar.streaming.jobs import _copy_key

DAY = dt.date(2024, 10, 29)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_the_latest_run_of_a_chart_is_moved(spark):
    rows = [(DAY, f"{DAY}_0{k}-00-00", DAY, 1, 2, "R1", 1, 1, 10, "C", f"V{k}", 1, 1, 1) for k in range(3)]
    staged = stage_videos(spark.createDataFrame(rows, VIDEOS))
    assert "Window" not in plan(staged)
    assert [r["video_id"] for r in staged.collect()] == ["V2"]


def test_channel_days_are_moved_once_without_superseded_extractions(spark):
    at = dt.datetime(2024, 10, 29)
    rows = [("a", "n", None, "IN", k, 1, 1, DAY, dt.date(9999, 12, 31), 1, at + dt.timedelta(hours=k)) for k in (0, 1, 1)]
    latest = latest_extractions(spark.createDataFrame(rows, CHANNELS))
    assert plan(latest).count("Exchange hashpartitioning") == 1
    assert "WindowGroupLimit" in plan(latest)
    assert [(r["view_count"], r["_n"]) for r in latest.collect()] == [(1, 1)]


def test_copies_of_landed_rows_meet_by_a_short_key(spark):
    schema = ", ".join(f"{c} string" for c in CHART_VALUE_COLUMNS)
    wide = ["x" * 50] * len(CHART_VALUE_COLUMNS)
    keys = [r[0] for r in spark.createDataFrame([wide, wide, [None, *wide[1:]], ["", *wide[1:]]], schema).select(_copy_key()).collect()]
    assert all(len(k) == 16 for k in keys)
    assert keys[0] == keys[1] and len(set(keys)) == 3


def test_entries_are_built_once_for_training_and_scoring(spark):
    months = ("09", "10", "11", "12")
    rows = [("R1", f"{v}{m}", f"2024-{m}-01_00-00-00", "C", rank, "1", "1", "1", None) for m in months for v, rank in (("a", "10"), ("b", "11"))]
    columns = ["region_code", "video_id", "run_label", "channel_id", "rank", "view_count", "like_count", "comment_count", "publish_date"]
    charts = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    channels = spark.createDataFrame(
        [], "channel_id string, extracted_at timestamp, subscriber_count long, view_count long, video_count int"
    )
    scored, train = score_entries(charts, channels)
    assert "Window" not in plan(train) and "Window" not in plan(scored)
    assert (train.count(), scored.count()) == (4, 2)


def test_copies_are_looked_for_after_rows_are_dealt(spark):
    rows = spark.createDataFrame([["x"] * len(CHART_VALUE_COLUMNS)] * 2, CHART_VALUE_COLUMNS)
    found = distinct_chart_rows(rows)
    assert "HashAggregate" not in plan(found).split("Exchange")[-1]
    assert found.count() == 1


def test_only_bodies_that_can_name_a_channel_are_parsed(spark):
    bodies = ['{"items": [{"id": "c1"}]}', r'{"items": [{"id": "\u00631"}]}', '{"items": [{"id": "c2"}]}']
    rows = spark.createDataFrame([("channels", "", b) for b in bodies], "endpoint string, request_key string, body string")
    named = rows.select(_names("c1")[1].alias("named"))
    assert "Contains(" in plan(named) or "contains(" in plan(named).lower()
    assert [r["named"] for r in named.collect()] == [True, True, False]


def test_a_staged_day_is_written_together(spark, sf001, tmp_path):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet").repartition(4)
    Warehouse(spark, str(tmp_path)).stage(clean_videos(read("chart_rows")), clean_channels(read("channel_snapshots")))
    for table in ("video_data", "channel_data"):
        days = list(tmp_path.glob(f"{table}/load_date=*"))
        assert days and all(len(list(day.glob("*.parquet"))) == 1 for day in days)


def test_repeated_snapshots_are_looked_for_after_rows_are_dealt(spark, sf001):
    found = latest_snapshot_per_day(spark.read.parquet(f"{sf001}/channel_snapshots.parquet"))
    assert plan(found).count("Exchange hashpartitioning") == 1
    assert "HashAggregate" not in plan(found).split("Exchange")[-1]


def test_candidate_regions_are_not_moved(spark):
    entries = spark.createDataFrame([("v", "A", "1", "1")], "video_id string, region_code string, region_run string, first_run string")
    found = recommend(entries, spark.createDataFrame([("", "A", 0.5), ("", "B", 0.2), ("A", "C", 0.1)], MODEL))
    assert plan(found).count("Exchange hashpartitioning") == 1
    assert [(r.position, r.region_code) for r in found.orderBy("position").collect()] == [(1, "B"), (2, "C")]


def test_latest_runs_are_found_without_sorting_all_rows(spark):
    rows = spark.createDataFrame([(1, "A", "r1"), (1, "A", "r2")], "day int, region_code string, run_label string")
    latest = keep_latest_run(rows, "day")
    assert "SortAggregate" not in plan(latest).split("Exchange hashpartitioning")[-1]
    assert [r.run_label for r in latest.collect()] == ["r2"]
