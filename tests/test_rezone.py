"""A moved warehouse, and a load after it, against one loaded in the new zone.  The rows are made up for the test."""

import datetime as dt
from collections import Counter

from trendstar.operators.clean import clean_channels, clean_videos
from trendstar.plans.rezone import rezone_report
from trendstar.plans.warehouse import Warehouse
from trendstar.schemas import CHANNEL_SNAPSHOT, LANDED_CHART
from trendstar.session import new_run_dir

ZONE = "Europe/Berlin"
DAYS = [dt.date(2024, 11, d) for d in (1, 2, 3)]
# The first two are the same minute in Berlin, where the clock went back in between.
PUBLISHED = ["2024-10-27T00:30:00Z", "2024-10-27T01:30:10Z", "2024-10-26T22:30:00Z", None, "junk", "2024-07-01T23:00:00Z"]


def _star(wh):
    state = wh.state()
    minutes = {r.date_id: tuple(r)[1:] for r in state.dim_video_date.collect()}
    facts = Counter((*minutes[r.date_id], *[v for k, v in r.asDict().items() if k != "date_id"]) for r in state.fact_video.collect())
    return Counter(minutes.values()), facts, Counter(tuple(r) for r in state.dim_channel.collect())


def test_moved_warehouse_equals_a_load_in_the_new_zone(spark):
    charts, snapshots = [], []
    for k, day in enumerate(DAYS):
        for rank, publish in enumerate(PUBLISHED, 1):
            video = f"v{rank}" if rank % 2 else f"v{rank}-{k}"
            charts.append((f"{day}_05-00-00", publish, "c1", video, "10", "7", "1", "0", "IN", str(rank), "1", dt.datetime.combine(day, dt.time(6))))
        snapshots.append(("c1", "n", "2020-01-01T20:00:00Z", "IN", k, 5, 5, day, dt.datetime.combine(day, dt.time(7))))
    landed = ", ".join(f"{f.name} string" for f in LANDED_CHART) + ", landed_at timestamp"
    rows, channels = spark.createDataFrame(charts, landed), spark.createDataFrame(snapshots, CHANNEL_SNAPSHOT)
    early = rows.where("run_label < '2024-11-03'"), channels.where("load_date < '2024-11-03'")

    old = Warehouse(spark, new_run_dir(spark, "warehouse"), "quarantine")
    old.stage(clean_videos(early[0]), clean_channels(early[1]))
    old.run(2)
    moved = old.rezoned(ZONE, *early)
    report = rezone_report(old, moved).collect()
    assert sum(r.merged for r in report) == old.state().dim_video_date.count() == len(report) + 1
    assert sum(r.placements for r in report) == old.state().fact_video.count()
    assert sum(r.current_placements for r in report) == len(PUBLISHED)
    assert {(r.date_published, r.hours, r.minutes) for r in report} >= {(dt.date(2024, 10, 27), 2, 30), (dt.date(9999, 12, 31), 1, 0)}

    moved.stage_day(rows, channels, DAYS[2])
    moved.run()
    anew = Warehouse(spark, new_run_dir(spark, "warehouse"), "quarantine")
    anew.stage(clean_videos(rows, ZONE), clean_channels(channels, ZONE))
    anew.run(3)
    assert _star(moved) == _star(anew)
