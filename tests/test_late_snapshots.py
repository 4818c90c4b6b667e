"""The change feed against merging everything anew after each arrival date."""

import datetime as dt
import random
from collections import Counter

import pytest

from trendstar import tables
from trendstar.operators.clean import clean_channels
from trendstar.operators.history import merge_channel_history, stage_channels
from trendstar.plans import late_snapshots as late
from trendstar.schemas import CHANNELS, DIM_CHANNEL, DIM_CHANNEL_COLUMNS

OPEN = dt.date(9999, 12, 31)


def _history(rows):
    """Versions by (channel, start) from all rows, one day after another."""
    out, last = {}, {}
    for channel, day in sorted({(r[0], r[7]) for r in rows}):
        latest = max(r[10] for r in rows if (r[0], r[7]) == (channel, day))
        found = {r for r in rows if (r[0], r[7], r[10]) == (channel, day, latest)}
        if len(found) > 1:
            continue
        row = found.pop()
        start = last.get(channel)
        old = out.get((channel, start))
        if old is None or any(a is not None and b is not None and a != b for a, b in zip(old[4:7], row[4:7])):
            if old is not None:
                out[channel, start] = (*old[:8], day, 0)
            out[channel, day] = (*row[:8], OPEN, 1)
            last[channel] = day
    return out


def test_feed_equals_merging_anew_after_each_arrival(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(260):
        day = dt.date(2024, 9, rng.randint(1, 9))
        at = dt.datetime.combine(day, dt.time(rng.choice([5, 9]))) + dt.timedelta(days=rng.choice([0, 0, 0, 1, 4, 8]))
        counters = [rng.choice([None, 1, 1, 2]) for _ in range(3)]
        name = rng.choice([None, "a", "b"])
        rows.append((rng.choice("ABCDEF"), name, None, rng.choice([None, "a"]), *counters, day, OPEN, 1, at))
    rows += rows[:20]
    feed = late.history_changes(spark.createDataFrame(rows, CHANNELS)).collect()
    expected, before = Counter(), {}
    for arrival in sorted({r[10].date() for r in rows}):
        after = _history([r for r in rows if r[10].date() <= arrival])
        for key in before.keys() | after.keys():
            if before.get(key) != after.get(key):
                change = "added" if key not in before else "removed" if key not in after else "changed"
                expected[arrival, change, *(after.get(key) or before[key])] += 1
        before = after
    assert {change for _, change, *_ in expected} == {"added", "changed", "removed"}
    assert Counter(tuple(r) for r in feed) == expected


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_feed_gives_the_merged_history_and_loads_twice(spark, data_root, tmp_path, data):
    root, path = f"{data_root}/{data}", str(tmp_path / "feed")
    feed = late.merge_late_channel_snapshots(spark, root, path)
    once = feed.count()
    feed = late.merge_late_channel_snapshots(spark, root, path)
    assert feed.count() == once > 0
    staged = stage_channels(clean_channels(tables.channel_snapshots(spark, root)), "quarantine")
    merged = merge_channel_history(spark.createDataFrame([], DIM_CHANNEL), staged).dimension.select(*DIM_CHANNEL_COLUMNS)
    got = late.history_after(feed)
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in merged.collect())
