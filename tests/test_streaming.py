import datetime as dt
import tempfile
from trendstar.streaming import jobs

ROWS = "run_label string, landed_at timestamp, publish_date string, channel_id string, video_id string, " \
    "category_id string, view_count string, like_count string, comment_count string, region_code string, " \
    "rank string, is_current string"


def _row(label, landed, video, rank="1", region="XG"):
    return (label, landed, "2024-09-01T01:48:09Z", "UC1", video, "10", "5", "1", "1", region, rank, "1")


def test_dedup_keeps_first_landing_within_a_week(spark):
    base = tempfile.mkdtemp(prefix="dedup-")
    t = dt.datetime(2024, 9, 1, 8)
    batches = [
        [_row("L1", t, "a"), _row("L1", t, "a"), _row("L1", t, "b")],
        [_row("L1", t + dt.timedelta(days=7), "a")],          # exactly seven days later: a copy, dropped
        [_row("L1", t + dt.timedelta(days=14, seconds=1), "a")],  # more than seven days after the last copy: kept
    ]
    schema = spark.createDataFrame([], ROWS).schema
    for b in batches:
        spark.createDataFrame(b, ROWS).write.mode("append").parquet(f"{base}/src")
        jobs.dedup_landing_stream(spark, f"{base}/src", schema, f"{base}/table", f"{base}/ck")
    got = sorted((r["video_id"], r["landed_at"]) for r in jobs.read_deduped(spark, f"{base}/table", ["video_id", "landed_at"]).collect())
    assert got == [("a", t), ("a", t + dt.timedelta(days=14, seconds=1)), ("b", t)]


def test_latest_chart_ignores_older_runs_arriving_late(spark):
    base = tempfile.mkdtemp(prefix="latest-")
    t = dt.datetime(2024, 9, 1, 8)
    schema = spark.createDataFrame([], ROWS).schema
    for b in [[_row("2024-09-02_00-00-00", t, "new")], [_row("2024-09-01_00-00-00", t, "old", rank="2")]]:
        spark.createDataFrame(b, ROWS).write.mode("append").parquet(f"{base}/src")
        jobs.latest_chart_stream(spark, f"{base}/src", schema, f"{base}/out", f"{base}/ck")
    got = [tuple(r) for r in jobs.latest_chart(spark, f"{base}/out").collect()]
    assert got == [("XG", "2024-09-02_00-00-00", 1, "new", "UC1", 5)]


def test_channel_changes_compare_with_last_emitted(spark):
    base = tempfile.mkdtemp(prefix="changes-")
    schema = "channel_id string, channel_name string, date_created string, country_of_origin string, " \
        "view_count bigint, subscriber_count bigint, video_count int, load_date date, extracted_at timestamp"
    t = dt.datetime(2024, 9, 1, 8)
    d = dt.date(2024, 9, 1)
    batches = [
        [("c", "n", None, "IN", 10, 5, 1, d, t), ("c", "n", None, "IN", 10, 5, 1, d, t)],
        [("c", "n", None, "IN", 10, None, 1, d, t + dt.timedelta(hours=1))],
        [
            ("c", "n", None, "IN", 11, 5, 1, d, t + dt.timedelta(hours=2)),
            ("e", "n", None, "IN", 21, 5, 1, d, t + dt.timedelta(hours=1)),
            ("e", "n", None, "IN", 20, 5, 1, d, t),
            (None, "n", None, "IN", 30, 5, 1, d, t),
        ],
        [(None, "n", None, "IN", 30, 5, 1, d, t + dt.timedelta(hours=3))],
    ]
    src_schema = spark.createDataFrame([], schema).schema
    for b in batches:
        spark.createDataFrame(b, schema).write.mode("append").parquet(f"{base}/src")
        jobs.channel_change_stream(spark, f"{base}/src", src_schema, f"{base}/table", f"{base}/ck")
    got = sorted((r["view_count"], r["change"]) for r in jobs.channel_changes(spark, f"{base}/table").collect())
    assert got == [(10, "new"), (11, "changed"), (20, "new"), (21, "changed"), (30, "new")]


def test_channel_changes_are_scanned_in_slices(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="slices-")
    schema = "channel_id string, view_count bigint, subscriber_count bigint, video_count int, load_date date, extracted_at timestamp"
    counts = [1, 1, None, 1, 2, None, 2, 3, 3, 3, 4, None, 4, 5]
    t, d = dt.datetime(2024, 9, 1, 8), dt.date(2024, 9, 1)
    rows = [(c, n, 5, 1, d, t + dt.timedelta(hours=i)) for c in ("c", None) for i, n in enumerate(counts)]
    frame = spark.createDataFrame(rows, schema)
    frame.write.parquet(f"{base}/src")
    sizes, scan = [], jobs._scan_slice

    def watched(part, state):
        sizes.append(part.groupBy("channel_id").count().agg({"count": "max"}).first()[0])
        return scan(part, state)

    monkeypatch.setattr(jobs, "_scan_slice", watched)
    jobs.channel_change_stream(spark, f"{base}/src", frame.schema, f"{base}/table", f"{base}/ck", slice_rows=4)
    got = [(r.channel_id or "", r.view_count, r.change) for r in jobs.channel_changes(spark, f"{base}/table").collect()]
    assert sorted(got) == [(c, n, "changed" if n > 1 else "new") for c in ("", "c") for n in range(1, 6)]
    assert sizes == [4, 4, 3]


def test_hourly_counts_drop_runs_more_than_a_week_behind_earlier_landings(spark):
    base = tempfile.mkdtemp(prefix="hourly-")
    schema = spark.createDataFrame([], ROWS).schema
    t = dt.datetime(2024, 9, 20)
    feeds = [
        [_row("2024-09-10_00-00-00", t, "a")],
        [_row("2024-09-03_00-00-00", t + dt.timedelta(hours=1), "b")],  # exactly seven days behind: kept
        [
            _row("2024-09-02_23-59-59", t + dt.timedelta(hours=2), "c"),  # more than seven days behind: dropped
            _row("2024-09-11_00-00-00", t + dt.timedelta(hours=2), "d"),  # same landing: not earlier than c
            _row("2024-09-20_00-00-00", t + dt.timedelta(hours=3), "e"),
            _row("2024-09-04_00-00-00", t + dt.timedelta(hours=3), "f"),  # same landing as e; 09-11 is the bound
        ],
    ]
    for rows in feeds:
        spark.createDataFrame(rows, ROWS).write.mode("append").parquet(f"{base}/src")
        jobs.hourly_count_stream(spark, f"{base}/src", schema, f"{base}/out", f"{base}/ck")
    got = sorted((str(r["window_start"]), r["rows"], r["charts"]) for r in jobs.hourly_counts(spark, f"{base}/out").collect())
    assert got == [
        ("2024-09-03 00:00:00", 1, 1), ("2024-09-04 00:00:00", 1, 1), ("2024-09-10 00:00:00", 1, 1),
        ("2024-09-11 00:00:00", 1, 1), ("2024-09-20 00:00:00", 1, 1),
    ]


def test_breakout_alerts_go_out_once(spark, tmp_path):
    """A late landing completes the fifth region; later ones change nothing, also after a restart."""
    schema = "run_label string, landed_at timestamp, video_id string, region_code string"
    rows = [(f"2024-09-0{d}_0{h}-00-00", dt.datetime(2024, 9, day, hour), v, r) for d, h, day, hour, v, r in [
        (1, 1, 1, 1, "a", "DE"), (1, 1, 1, 1, "a", "FR"), (1, 2, 1, 2, "a", "US"), (2, 0, 2, 0, "a", "IN"), (2, 1, 2, 1, "a", "JP"),
        (2, 1, 2, 2, "", "GB"), (1, 3, 2, 5, "a", "GB"), (2, 2, 2, 6, "a", "BR"), (2, 2, 2, 6, "b", "BR"), (1, 5, 9, 5, "b", "DE"),
        *[(1, 4, 9, 5, "b", r) for r in ("FR", "US", "IN", "JP")],
    ]]
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    for part in (rows[:5], rows[5:7], rows[7:], rows[7:]):
        frame = spark.createDataFrame(part, schema)
        frame.coalesce(1).write.mode("append").parquet(source)
        jobs.breakout_stream(spark, source, frame.schema, out, str(tmp_path / "checkpoint"))
    got = [tuple(r) for r in jobs.breakout_alerts(spark, out).collect()]
    assert got == [("a", dt.datetime(2024, 9, 2, 5), "2024-09-02_00-00-00", ["DE", "FR", "GB", "IN", "US"])]


def test_breakouts_join_only_what_can_matter(spark, monkeypatch):
    t, joined = dt.datetime(2024, 9, 1, 0, 10), []

    def seen(video, region, minutes):
        at = t + dt.timedelta(minutes=minutes)
        return (video, region, f"{at:%Y-%m-%d_%H-%M-%S}", at + dt.timedelta(minutes=1))

    quiet = [seen("quiet", f"R{k % 4}", 10 * k) for k in range(400)]
    wide = [seen("wide", f"R{k % 6}", 10 * k) for k in range(400)]
    # Three regions before midnight and two others after it.
    night = [seen("night", f"R{k}", 1400 + 10 * k) for k in range(5)]
    stored = jobs.stored
    monkeypatch.setattr(jobs, "stored", lambda frame, name: joined.append(stored(frame, name)) or joined[-1])
    got = {r.video_id: r for r in jobs.breakouts(spark.createDataFrame(quiet + wide + night, jobs.SIGHTING)).collect()}
    assert {v: (r.alerted_at, r.regions) for v, r in got.items()} == {
        "wide": (wide[4][3], [f"R{k}" for k in range(5)]),
        "night": (night[4][3], [f"R{k}" for k in range(5)]),
    }
    assert {r.video_id for frame in joined for r in frame.select("video_id").distinct().collect()} == {"wide", "night"}
    days = joined[-1].where("_day = floor(_at / 86400)")
    assert [tuple(r) for r in jobs.alerts_due(days).collect()] == [("wide", wide[4][3])]
