"""The set-based warehouse merges against a day-by-day statement of the rules."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.sequential_merges import simulate
from trendstar import tables
from trendstar.operators.clean import clean_channels, clean_videos
from trendstar.plans.star import integrity, row_counts
from trendstar.plans.warehouse import CHANGE_COLUMNS, Warehouse, build_warehouse
from trendstar.schemas import DIM_CHANNEL_COLUMNS, DIM_VIDEO_DATE_COLUMNS, FACT_VIDEO_COLUMNS
from trendstar.session import new_run_dir


def _bag(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


@pytest.fixture(scope="module")
def expected(spark, sf001):
    videos = [r.asDict() for r in clean_videos(tables.chart_rows(spark, sf001)).collect()]
    channels = [r.asDict() for r in clean_channels(tables.channel_snapshots(spark, sf001)).collect()]
    out = simulate(videos, channels)
    return (*out, simulate.actions, simulate.displacements)


@pytest.fixture(scope="module")
def backfill(spark, sf001):
    return build_warehouse(spark, sf001)


def test_backfill_matches_day_by_day_rules(backfill, expected):
    dim_channel, minutes, fact, changes, actions, displacements = expected
    st = backfill.state()
    assert _bag(st.dim_channel.collect(), DIM_CHANNEL_COLUMNS) == _bag(dim_channel, DIM_CHANNEL_COLUMNS)
    assert _bag(st.dim_video_date.collect(), DIM_VIDEO_DATE_COLUMNS) == _bag(minutes, DIM_VIDEO_DATE_COLUMNS)
    assert _bag(st.fact_video.collect(), FACT_VIDEO_COLUMNS) == _bag(fact, FACT_VIDEO_COLUMNS)
    got = sorted(tuple(r) for r in backfill.committed("changes").select(*CHANGE_COLUMNS).collect())
    assert got == sorted(changes)
    got_actions = Counter(tuple(r) for r in backfill.committed("actions").select("load_date", "channel_id", "action").collect())
    assert got_actions == Counter(actions)
    cols = ["load_date", "region_code", "rank", "video_id", "category_id", "new_video_id", "new_category_id"]
    got_disp = Counter(tuple(r) for r in backfill.committed("displacements").select(*cols).collect())
    assert got_disp == Counter(displacements)


def test_history_laws_hold(backfill):
    st = backfill.state()
    report = {r["check_name"]: r["violations"] for r in integrity(st.dim_channel, st.fact_video, st.dim_video_date).collect()}
    assert report == {k: 0 for k in ["open_versions", "overlapping_versions", "bad_interval", "current_slots", "duplicate_date_id"]}


def test_daily_commits_equal_backfill_and_resume(spark, sf001, backfill):
    wh = Warehouse(spark, new_run_dir(spark, "warehouse-test"))
    wh.stage(clean_videos(tables.chart_rows(spark, sf001)), clean_channels(tables.channel_snapshots(spark, sf001)))
    days = wh.staged_days()
    # first a few single-day commits, then the rest in one commit: a resumed schedule
    for d in days[:3]:
        wh.load([d])
    # a backfill commits every day: its state as of day 3 is the state of a
    # load that stopped there
    early, partial = backfill.state(as_of=days[2]), wh.state()
    for name, cols in [("dim_channel", DIM_CHANNEL_COLUMNS), ("dim_video_date", DIM_VIDEO_DATE_COLUMNS), ("fact_video", FACT_VIDEO_COLUMNS)]:
        assert _bag(getattr(early, name).collect(), cols) == _bag(getattr(partial, name).collect(), cols), name
    wh.load(days[:3])  # repeating finished days changes nothing
    wh.run(days_per_commit=len(days))
    a, b = wh.state(), backfill.state()
    for name, cols in [("dim_channel", DIM_CHANNEL_COLUMNS), ("dim_video_date", DIM_VIDEO_DATE_COLUMNS), ("fact_video", FACT_VIDEO_COLUMNS)]:
        assert _bag(getattr(a, name).collect(), cols) == _bag(getattr(b, name).collect(), cols), name
    got = sorted(tuple(r) for r in wh.committed("changes").select(*CHANGE_COLUMNS).collect())
    want = sorted(tuple(r) for r in backfill.committed("changes").select(*CHANGE_COLUMNS).collect())
    assert got == want


def test_row_counts_cover_staging_and_star(spark, sf001, backfill):
    counts = {r["table_name"]: (r["n_rows"], r["n_current"]) for r in row_counts(backfill).collect()}
    assert counts["video_data"][0] == tables.chart_rows(spark, sf001).count()
    assert counts["channel_data"][0] == tables.channel_snapshots(spark, sf001).count()
    assert counts["dim_video_date"][1] is None
    st = backfill.state()
    assert counts["fact_video"] == (st.fact_video.count(), st.fact_video.where(F.col("is_current") == 1).count())


def test_version_as_of_matches_interval_lookup(spark, backfill):
    from trendstar.plans.star import placements_with_version

    videos = backfill.video_data()
    dim = backfill.state().dim_channel
    def order(t):
        return tuple((x is None, x if x is not None else 0) for x in t)

    got = sorted(
        ((r["load_date"], r["run_label"], r["region_code"], r["rank"], r["video_id"], r["channel_id"], r["version_start"])
         for r in placements_with_version(videos, dim).collect()),
        key=order,
    )
    versions = {}
    for v in dim.collect():
        versions.setdefault(v["channel_id"], []).append((v["start_date"], v["end_date"]))
    want = []
    for r in videos.collect():
        match = [s for s, e in versions.get(r["channel_id"], []) if s <= r["load_date"] < e]
        want.append((r["load_date"], r["run_label"], r["region_code"], r["rank"], r["video_id"], r["channel_id"],
                     match[0] if match else None))
    assert got == sorted(want, key=order)


def test_daily_schedule_stages_and_merges_one_day_at_a_time(spark, sf001, backfill):
    wh = Warehouse(spark, new_run_dir(spark, "warehouse-daily"))
    rows, snaps = tables.chart_rows(spark, sf001), tables.channel_snapshots(spark, sf001)
    days = backfill.staged_days()
    for d in days[:4]:
        wh.stage_day(rows, snaps, d)
        wh.run(days_per_commit=1)
    wh.stage(clean_videos(rows), clean_channels(snaps))
    wh.run(days_per_commit=len(days))
    a, b = wh.state(), backfill.state()
    assert _bag(a.fact_video.collect(), FACT_VIDEO_COLUMNS) == _bag(b.fact_video.collect(), FACT_VIDEO_COLUMNS)
    assert _bag(a.dim_channel.collect(), DIM_CHANNEL_COLUMNS) == _bag(b.dim_channel.collect(), DIM_CHANNEL_COLUMNS)


def test_current_chart_view_from_day_by_day_tables(spark, sf001, backfill, expected):
    from trendstar.plans.star import chart_view

    dim_channel, minutes, fact, *_ = expected
    regions = {r["code"]: r["name"] for r in tables.region_lookup(spark, sf001).collect()}
    cats = {r["id"]: (r["category_name"], r["assignable"]) for r in tables.category_lookup(spark, sf001).collect()}
    by_id = {m["date_id"]: m for m in minutes}
    open_version = {c["channel_id"]: c for c in dim_channel if c["is_current"] == 1}
    want = Counter()
    for f in fact:
        if f["is_current"] != 1:
            continue
        m = by_id.get(f["date_id"], {})
        c = open_version.get(f["channel_id"], {})
        name, assignable = cats.get(str(f["category_id"]), (None, None))
        want[(f["region_code"], regions.get(f["region_code"]), f["rank"], f["video_id"], f["category_id"], name,
              assignable, m.get("date_published"), m.get("hours"), m.get("minutes"), f["channel_id"],
              c.get("channel_name"), c.get("country_of_origin"), c.get("subscriber_count"), f["view_count"],
              f["like_count"], f["comment_count"])] += 1
    st = backfill.state()
    view = chart_view(st.fact_video, st.dim_video_date, st.dim_channel, tables.region_lookup(spark, sf001),
                      tables.category_lookup(spark, sf001))
    assert Counter(tuple(r) for r in view.collect()) == want


def test_catalog_views_match_state(spark, backfill):
    from trendstar.plans.warehouse import register_tables

    register_tables(backfill)
    st = backfill.state()
    for name, cols in [("dim_channel", DIM_CHANNEL_COLUMNS), ("dim_video_date", DIM_VIDEO_DATE_COLUMNS), ("fact_video", FACT_VIDEO_COLUMNS)]:
        assert _bag(spark.sql(f"SELECT * FROM star.{name}").collect(), cols) == _bag(getattr(st, name).collect(), cols)
    assert spark.sql("SELECT count(*) FROM staging.video_data").first()[0] == backfill.video_data().count()


def test_slot_tenure_follows_displacements(backfill):
    from trendstar.plans.star import tenure

    rows = tenure(backfill).collect()
    current = [r for r in rows if r["holds_now"]]
    assert len(current) == backfill.state().fact_video.where("is_current = 1").count()
    assert all(r["days_held"] >= 1 for r in rows if not r["holds_now"])
    expired = {(r["region_code"], r["rank"], r["video_id"], r["category_id"], r["closed_on"]) for r in rows if not r["holds_now"]}
    shown = {(r["region_code"], r["rank"], r["video_id"], r["category_id"], r["load_date"])
             for r in backfill.committed("displacements").collect()}
    assert expired == shown


def test_quarantine_lets_a_dirty_load_finish(spark, data_root):
    odd = f"{data_root}/odd"
    wh = build_warehouse(spark, odd, on_conflict="quarantine")
    st = wh.state()
    report = {r["check_name"]: r["violations"] for r in integrity(st.dim_channel, st.fact_video, st.dim_video_date).collect()}
    assert set(report.values()) == {0}
    conflicts = wh.committed("channel_conflicts")
    assert conflicts.count() > 0
    staged = st.dim_channel.join(conflicts, ["channel_id", "start_date"], "left_semi")
    assert staged.count() == 0
