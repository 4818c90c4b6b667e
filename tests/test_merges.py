"""Golden cases of the three merges, three loads each."""

import datetime as dt

from pyspark.sql import functions as F

from trendstar.operators.dimensions import merge_publish_minutes, minute_dimension
from trendstar.operators.facts import key_placements, merge_chart_fact, stage_videos
from trendstar.operators.history import merge_channel_history
from trendstar.schemas import DIM_CHANNEL, DIM_VIDEO_DATE, FACT_VIDEO, VIDEOS

D1, D2, D3 = dt.date(2024, 10, 29), dt.date(2024, 10, 30), dt.date(2024, 10, 31)
OPEN = dt.date(9999, 12, 31)


def _channel(cid, day, views, name="n", subs=1, videos=1):
    return (cid, name, None, "IN", views, subs, videos, day, OPEN, 1)


def _run_channels(spark, loads, one_commit=False):
    dim = spark.createDataFrame([], DIM_CHANNEL)
    batches = [loads] if one_commit else [[load] for load in loads]
    for batch in batches:
        rows = [r for load in batch for r in load]
        staged = spark.createDataFrame(rows, DIM_CHANNEL) if rows else spark.createDataFrame([], DIM_CHANNEL)
        dim = spark.createDataFrame(merge_channel_history(dim, staged).dimension.collect(), DIM_CHANNEL)
    return sorted((r["channel_id"], r["view_count"], r["start_date"], r["end_date"], r["is_current"], r["channel_name"])
                  for r in dim.collect())


def test_channel_history_golden(spark):
    loads = [
        [_channel("same", D1, 10), _channel("one", D1, 10), _channel("two", D1, 10), _channel("rename", D1, 10),
         _channel("nullc", D1, 10)],
        [_channel("same", D2, 10), _channel("one", D2, 20), _channel("two", D2, 20),
         _channel("rename", D2, 10, name="new"), _channel("nullc", D2, None), _channel("late", D2, 10)],
        [_channel("same", D3, 10), _channel("one", D3, 20), _channel("two", D3, 30)],
    ]
    want = sorted([
        ("same", 10, D1, OPEN, 1, "n"),
        ("one", 10, D1, D2, 0, "n"), ("one", 20, D2, OPEN, 1, "n"),
        ("two", 10, D1, D2, 0, "n"), ("two", 20, D2, D3, 0, "n"), ("two", 30, D3, OPEN, 1, "n"),
        ("rename", 10, D1, OPEN, 1, "n"),
        ("nullc", 10, D1, OPEN, 1, "n"),
        ("late", 10, D2, OPEN, 1, "n"),
    ])
    assert _run_channels(spark, loads) == want
    assert _run_channels(spark, loads, one_commit=True) == want


def _video(day, video, rank=1, category=10, views=10, publish=(dt.date(2024, 10, 1), 10, 5), region="R1"):
    return (day, f"{day}_00-00-00", *publish, region, rank, 1, category, "C1", video, views, 1, 1)


def _run_facts(spark, loads, one_commit=False):
    dim_date = spark.createDataFrame([], DIM_VIDEO_DATE)
    fact = spark.createDataFrame([], FACT_VIDEO)
    max_id = 0
    batches = [loads] if one_commit else [[load] for load in loads]
    for batch in batches:
        rows = [r for load in batch for r in load]
        staged = stage_videos(spark.createDataFrame(rows, VIDEOS))
        added = minute_dimension(merge_publish_minutes(dim_date, staged, max_id).added)
        dim_date = spark.createDataFrame(dim_date.unionByName(added).collect(), DIM_VIDEO_DATE)
        max_id = dim_date.agg(F.max("date_id")).first()[0] or 0
        merged = merge_chart_fact(fact, key_placements(staged, dim_date))
        fact = spark.createDataFrame(merged.fact.collect(), FACT_VIDEO)
    return fact, dim_date


def _slot(fact, region="R1"):
    return sorted((r["video_id"], r["category_id"], r["view_count"], r["is_current"], r["date_id"] is None)
                  for r in fact.where(F.col("region_code") == region).collect())


def test_chart_fact_golden(spark):
    cases = {
        "holds": ([_video(D1, "A", views=10)], [_video(D2, "A", views=20)], [_video(D3, "A", views=30)],
                  [("A", 10, 10, 1, False)]),
        "displaced": ([_video(D1, "A")], [_video(D2, "B")], [_video(D3, "B")],
                      [("A", 10, 10, 0, False), ("B", 10, 10, 1, False)]),
        "returns": ([_video(D1, "A")], [_video(D2, "B")], [_video(D3, "A")],
                    [("A", 10, 10, 0, False), ("A", 10, 10, 1, False), ("B", 10, 10, 0, False)]),
        "category": ([_video(D1, "A", category=1)], [_video(D2, "A", category=2)], [_video(D3, "A", category=2)],
                     [("A", 1, 10, 0, False), ("A", 2, 10, 1, False)]),
        "vanishes": ([_video(D1, "A")], [], [], [("A", 10, 10, 1, False)]),
        "null_publish": ([_video(D1, "A", publish=(None, None, None))], [_video(D2, "A", publish=(None, None, None))],
                         [_video(D3, "A", publish=(None, None, None))], [("A", 10, 10, 1, False)]),
        "duplicate": ([_video(D1, "A"), _video(D1, "A")], [_video(D2, "A")], [_video(D3, "A")],
                      [("A", 10, 10, 1, False)]),
    }
    for name, (l1, l2, l3, want) in cases.items():
        for one_commit in (False, True):
            fact, _ = _run_facts(spark, [l1, l2, l3], one_commit)
            assert _slot(fact) == sorted(want), (name, one_commit)


def test_minute_ids_are_stable_and_grow_by_day(spark):
    first = [_video(D1, "A", rank=1, publish=(dt.date(2024, 10, 1), 10, 5)),
             _video(D1, "B", rank=2, publish=(dt.date(2024, 10, 1), 10, 5))]
    second = [_video(D2, "A", rank=1, publish=(dt.date(2024, 10, 1), 10, 5)),
              _video(D2, "C", rank=2, publish=(dt.date(2024, 10, 1), 9, 0))]
    for one_commit in (False, True):
        _, dim_date = _run_facts(spark, [first, second], one_commit)
        ids = {(r["hours"], r["minutes"]): r["date_id"] for r in dim_date.collect()}
        assert ids == {(10, 5): 1, (9, 0): 2}
        row = dim_date.where(F.col("date_id") == 1).first()
        assert (row["year"], row["month"], row["week"], row["day"]) == (2024, 10, 40, 1)


def test_conflicting_latest_snapshots_fail_or_are_quarantined(spark):
    import pytest

    from trendstar.operators.history import channel_conflicts, stage_channels
    from trendstar.schemas import CHANNELS

    at = dt.datetime(2024, 10, 29, 8)
    rows = [
        ("a", "n", None, "IN", 10, 1, 1, D1, OPEN, 1, at),
        ("a", "n", None, "IN", 10, 1, 1, D1, OPEN, 1, at),  # exact repeat: counts once
        ("b", "n", None, "IN", 10, 1, 1, D1, OPEN, 1, at),
        ("b", "n", None, "IN", 11, 1, 1, D1, OPEN, 1, at),  # made-up conflict at the same instant
        ("b", "n", None, "IN", 9, 1, 1, D1, OPEN, 1, at - dt.timedelta(hours=1)),
    ]
    df = spark.createDataFrame(rows, CHANNELS)
    with pytest.raises(Exception, match="conflicting channel snapshots for b"):
        stage_channels(df).collect()
    assert sorted(r["channel_id"] for r in stage_channels(df, "quarantine").collect()) == ["a"]
    assert [tuple(r) for r in channel_conflicts(df).collect()] == [("b", D1, 2)]
