"""Loads with and without conflicts, corrections, replays and the trend report on small made-up tables."""

import datetime as dt
import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.sequential_merges import simulate
from trendstar.operators.clean import clean_channels, clean_videos
from trendstar.plans import corrections, replay, star, trends
from trendstar.plans.warehouse import Warehouse
from trendstar.schemas import CHANNEL_SNAPSHOT, LANDED_CHART, RESPONSES
from trendstar.session import new_run_dir

DAYS = [dt.date(2024, 10, d) for d in (1, 2, 3, 4)]
RUNS = [f"{d}_{h}-00-00" for d in DAYS for h in ("05", "17")]
FACT = ["region_code", "rank", "video_id", "category_id", "channel_id", "view_count", "like_count", "comment_count", "is_current"]


def _charts(rng):
    """Two runs a day in two regions; some charts are short or land a day late, and one lists a rank twice."""
    rows = []
    for run in RUNS:
        for region in ("IN", "US"):
            landed = dt.datetime.strptime(run, "%Y-%m-%d_%H-%M-%S") + dt.timedelta(hours=1, days=rng.random() < 0.2)
            for rank in [1, *range(1, rng.randrange(3, 6))]:
                video = rng.randrange(6)
                publish = rng.choice(["2024-09-30T10:00:00Z", "2024-09-30T10:01:00Z", None]) if rank == 1 else f"2024-0{video + 1}-30T10:00:00Z"
                rows.append((run, publish, f"c{video % 3}", f"v{video}", "10", str(rng.randrange(90)), "1", "0", region, str(rank), "1", landed))
    return rows


def _snapshot(channel, day, views, name="n", hour=6):
    return (channel, name, "2020-01-01T00:00:00Z", "IN", views, 5, 5, day, dt.datetime.combine(day, dt.time(hour)))


def _write(spark, root, charts, snapshots, responses=()):
    landed = ", ".join(f"{f.name} string" for f in LANDED_CHART) + ", landed_at timestamp"
    spark.createDataFrame(charts, landed).write.parquet(f"{root}/chart_rows.parquet")
    spark.createDataFrame(snapshots, CHANNEL_SNAPSHOT).write.parquet(f"{root}/channel_snapshots.parquet")
    spark.createDataFrame(list(responses), RESPONSES).write.parquet(f"{root}/chart_responses.parquet")
    spark.createDataFrame([("IN", "India"), ("US", "United States")], "code string, name string").write.parquet(f"{root}/region_lookup.parquet")
    spark.createDataFrame([("10", "Music", True)], "id string, category_name string, assignable boolean").write.parquet(f"{root}/category_lookup.parquet")


def _response(k, endpoint, key, day, body, status=200):
    return (k, endpoint, key, day, dt.datetime.combine(day, dt.time(5, k)), status, body if isinstance(body, str) else json.dumps(body))


RESPONSES_MADE_UP = [
    _response(1, "videos", "IN", DAYS[0], {"items": [{"id": "v1", "snippet": {"channelId": "c1"}}, {"id": "v0", "snippet": {"channelId": "c0"}, "etag": "é"}]}),
    _response(2, "videos", "US", DAYS[0], "quota", 403),
    _response(3, "channels", "c0,c1", DAYS[0], {"items": [{"id": "c0", "snippet": {"title": "T0"}}, {"id": "c1"}]}),
    _response(4, "videos", "IN", DAYS[1], '{ "items": [ {"id": "v2"} ] }'),
    _response(5, "channels", "c2", DAYS[1], {"items": [{"id": "c2"}]}),
    _response(6, "videos", "US", DAYS[1], '{"items": null}'),
]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    where = str(tmp_path_factory.mktemp("tables"))
    snapshots = [_snapshot(f"c{k}", d, 10 * i + k) for i, d in enumerate(DAYS) for k in range(3)]
    snapshots += [_snapshot("c1", DAYS[1], 999), _snapshot("c0", DAYS[1], 10, hour=5)]  # c1 conflicts on the second day
    _write(spark, where, _charts(random.Random(4)), snapshots, RESPONSES_MADE_UP)
    return where


def _bag(rows, columns):
    return Counter(tuple(r[c] for c in columns) for r in rows)


def _simulated(spark, root, without=None):
    videos = [r.asDict() for r in clean_videos(spark.read.parquet(f"{root}/chart_rows.parquet")).collect() if r.run_label != without]
    snapshots = clean_channels(spark.read.parquet(f"{root}/channel_snapshots.parquet")).collect()
    return simulate(videos, [r.asDict() for r in snapshots if (r.channel_id, r.start_date) != ("c1", DAYS[1])])


def test_a_conflicting_channel_is_absent_for_its_day(spark, root):
    channels, minutes, fact, changes = _simulated(spark, root)
    assert sorted(map(tuple, star.daily_warehouse_load(spark, root).collect())) == sorted(changes)
    columns = ["channel_id", "start_date", "end_date", "view_count", "is_current"]
    assert _bag(star.merge_channel_history(spark, root).collect(), columns) == _bag(channels, columns)
    assert _bag(star.merge_chart_fact(spark, root).collect(), FACT) == _bag(fact, FACT)
    listed = star.loaded_warehouse(spark, root).committed("channel_conflicts").collect()
    assert sorted((r.channel_id, r.start_date, r.view_count) for r in listed) == [("c1", DAYS[1], 11), ("c1", DAYS[1], 999)]
    assert star.current_chart_view(spark, root).count() == sum(f["is_current"] for f in fact)
    assert {r.violations for r in star.history_integrity_report(spark, root).collect()} == {0}


def test_star_jobs_run_on_a_single_day_without_conflicts(spark, tmp_path):
    at = dt.datetime.combine(DAYS[0], dt.time(6))
    charts = [(RUNS[0], "2024-09-30T10:00:00Z", "c0", f"v{k}", "10", "5", "1", "0", "IN", str(k), "1", at) for k in (1, 2)]
    _write(spark, str(tmp_path), charts, [_snapshot("c0", DAYS[0], 1)])
    assert [r[1:] for r in map(tuple, star.daily_warehouse_load(spark, str(tmp_path)).collect())] == [(1, 0, 1, 2, 0)]
    assert star.chart_displacements(spark, str(tmp_path)).count() == 0
    assert star.classify_channel_changes(spark, str(tmp_path)).collect()[0].action == 2


def test_a_day_is_merged_into_open_rows_alone(spark, root, monkeypatch):
    whole = star.loaded_warehouse(spark, root)
    daily = Warehouse(spark, new_run_dir(spark, "daily"), "quarantine")
    daily.stage(clean_videos(spark.read.parquet(f"{root}/chart_rows.parquet")), clean_channels(spark.read.parquet(f"{root}/channel_snapshots.parquet")))
    days = daily.staged_days()
    daily.load(days[:2])
    read, events = set(), Warehouse._events
    monkeypatch.setattr(Warehouse, "_events", lambda self, name, *more: read.add(name) or events(self, name, *more))
    daily.load(days[2:])
    assert read == {"dim_video_date"}  # minutes are never closed
    monkeypatch.undo()
    for name in ("dim_channel", "dim_video_date", "fact_video"):
        got, want = (getattr(w.state(), name) for w in (daily, whole))
        assert _bag(got.collect(), want.columns) == _bag(want.collect(), want.columns), name


@pytest.mark.parametrize("run", [RUNS[3], RUNS[-1], RUNS[2]])
def test_a_withdrawn_run_was_never_there(spark, root, run):
    loaded = star.loaded_warehouse(spark, root)
    before, warehouse = loaded.state(), loaded.branch()
    changed = corrections.withdraw_run(warehouse, run).collect()
    after = warehouse.state()
    _, _, fact, _ = _simulated(spark, root, without=run)
    assert _bag(after.fact_video.collect(), FACT) == _bag(fact, FACT)
    minutes = {r.date_id: r for r in after.dim_video_date.collect()}
    assert all(minutes[r.date_id] == r for r in before.dim_video_date.collect())
    sides = [{(r.region_code, r.rank): r for r in st.fact_video.where("is_current = 1").collect()} for st in (before, after)]
    want = {s for s in sides[0].keys() | sides[1].keys() if sides[0].get(s) != sides[1].get(s)}
    assert {(r.region_code, r.rank) for r in changed} == want and len(changed) == len(want)
    for r in changed:
        old, new = (side.get((r.region_code, r.rank)) for side in sides)
        assert (r.old_video_id, r.old_view_count) == ((old.video_id, old.view_count) if old else (None, None))
        assert (r.new_video_id, r.new_view_count) == ((new.video_id, new.view_count) if new else (None, None))
    assert _bag(loaded.state().fact_video.collect(), FACT) == _bag(before.fact_video.collect(), FACT)
    assert corrections.withdraw_run(warehouse, run).count() == 0 == corrections.withdraw_run(warehouse, "unknown").count()


def test_an_erased_channel_leaves_no_trace(spark, root):
    out = new_run_dir(spark, "erased")
    st = star.loaded_warehouse(spark, root).state()
    frames = {n: spark.read.parquet(f"{root}/{n}.parquet") for n in ("chart_rows", "channel_snapshots", "chart_responses")}
    frames |= {"dim_channel": st.dim_channel, "fact_video": st.fact_video}
    counts = {n: f.where("channel_id = 'c1'").count() for n, f in frames.items() if n != "chart_responses"}
    report = {r.table_name: tuple(r)[1:] for r in corrections.erase_from_tables(frames, "c1", out).collect()}
    assert report.pop("chart_responses") == (0, 2, 6)
    assert report == {n: (c, 0, frames[n].count() - c) for n, c in counts.items()} and min(counts.values()) > 0
    left = {n: spark.read.parquet(f"{out}/{n}") for n in frames}
    rows = {r.response_id: r for r in left["chart_responses"].collect()}
    assert json.loads(rows[1].body) == {"items": [{}, {"id": "v0", "snippet": {"channelId": "c0"}, "etag": "é"}]}
    assert (rows[3].request_key, json.loads(rows[3].body)) == ("c0", {"items": [{"id": "c0", "snippet": {"title": "T0"}}]})
    assert all(rows[k].body == r[6] for k, r in enumerate(RESPONSES_MADE_UP, 1) if k not in (1, 3))
    left["chart_responses"] = left["chart_responses"].drop("edited")
    again = corrections.erase_from_tables(left, "c1", new_run_dir(spark, "erased")).collect()
    assert all(r.rows_removed == 0 == r.rows_changed for r in again)


def test_replaying_an_archive_again_changes_nothing(spark, root):
    archive = spark.read.parquet(f"{root}/chart_responses.parquet")
    warehouse = Warehouse(spark, new_run_dir(spark, "replayed"), "quarantine")
    replay.replay(warehouse, archive.where(F.col("load_date") == DAYS[0]))
    commits = warehouse.commits().count()
    assert replay.replay(warehouse, archive.orderBy(F.desc("response_id"))).count() == 0
    slots = {(r.region_code, r.rank): (r.video_id, r.channel_id) for r in warehouse.current_slots().collect()}
    assert slots == {("IN", 1): ("v2", "None"), ("IN", 2): ("v0", "c0")}
    assert {r.channel_id for r in warehouse.state().dim_channel.collect()} == {"c0", "c1", "c2"}
    grown = warehouse.commits().count()
    late = archive.where("response_id = 1").withColumn("response_id", F.lit(9).cast("long"))
    assert [r.response_id for r in replay.replay(warehouse, archive.unionByName(late)).collect()] == [9]
    assert warehouse.commits().count() == grown > commits


def test_trend_report_adds_up(spark, root):
    rows = trends.warehouse_trend_report(spark, root).collect()
    st = star.loaded_warehouse(spark, root).state()
    published = {r.date_id: r.date_published for r in st.dim_video_date.collect()}
    home = {r.channel_id: r.country_of_origin for r in st.dim_channel.where("is_current = 1").collect()}
    groups = {}
    for f in st.fact_video.collect():
        month = published[f.date_id] and published[f.date_id].replace(day=1)
        for level, key in enumerate([(None,) * 3, (f.region_code, None, None), (f.region_code, f.category_id, None), (f.region_code, f.category_id, month)]):
            groups.setdefault((level, *key), []).append(f)
    want = {
        k: (len(fs), len({f.video_id for f in fs} - {"None"}), len({f.channel_id for f in fs} - {"None"}), sum(home.get(f.channel_id) == f.region_code for f in fs))
        for k, fs in groups.items()
    }
    got = {(r.level, r.region_code, r.category_id, r.publish_month): (r.placements, r.videos, r.channels, r.home_placements) for r in rows}
    assert got == want and len(rows) == len(want)
    assert {(r.region_code, r.region_name, r.category_type) for r in rows if r.level == 2} == {("IN", "India", "Music"), ("US", "United States", "Music")}
    names = [f"staging.{n}_data" for n in ("region", "category", "channel", "video")]
    names += [f"star.{n}" for n in ("dim_region", "dim_category", "dim_channel", "dim_video_date", "fact_video")]
    assert all(spark.table(n).count() for n in names)
