"""Approximate answers against exact ones, within the promised error."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from tests.compare import duck_rows
from trendstar import tables
from trendstar.plans import approx
from trendstar.plans.reach import score_entries, with_channel_features


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_videos_daily(spark, root):
    _, exact = duck_rows(
        "SELECT region_code, CAST(left(run_label, 10) AS DATE), count(DISTINCT video_id) FROM chart_rows "
        "WHERE video_id IS NOT NULL GROUP BY ALL", root)
    got = {(r[0], r[1]): r[2] for r in approx.approx_distinct_videos_daily(spark, root).collect()}
    assert len(got) == len(exact)
    for region, day, n in exact:
        est = got[(region, day)]
        assert abs(est - n) <= (2 if n < 100 else 0.05 * n)


def test_distinct_channels_daily(spark, root):
    _, exact = duck_rows(
        "SELECT CAST(timezone('UTC', landed_at) AS DATE), count(DISTINCT channel_id) FROM chart_rows GROUP BY 1", root)
    got = {r[0]: (r[1], r[2]) for r in approx.approx_distinct_channels_daily(spark, root).collect()}
    for day, n in exact:
        est, batches = got[day]
        assert abs(est - n) <= 0.03 * n and batches == -(-est // 50)


def test_view_quantiles(spark, root):
    _, rows = duck_rows(
        "SELECT try_cast(category_id AS INTEGER), list(try_cast(view_count AS BIGINT)) FROM "
        "(SELECT DISTINCT * EXCLUDE (landed_at) FROM chart_rows) WHERE view_count IS NOT NULL GROUP BY 1", root)
    got = {r["category_id"]: r for r in approx.approx_view_quantiles_by_category(spark, root).collect()}
    for cat, values in rows:
        values = sorted(values)
        n = len(values)
        r = got[cat]
        assert r["n"] == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_channels(spark, root):
    _, exact = duck_rows(
        "SELECT channel_id, count(*) / sum(count(*)) OVER () FROM chart_rows WHERE channel_id IS NOT NULL GROUP BY 1", root)
    got = {r[0]: r[1] for r in approx.approx_heavy_channels(spark, root).collect()}
    for cid, share in exact:
        if share >= 0.011:
            assert abs(got[cid] - share) <= 0.001
        if share < 0.009:
            assert cid not in got


def test_region_similarity(spark, root):
    _, exact = duck_rows(
        """WITH s AS (SELECT DISTINCT region_code, video_id FROM chart_rows WHERE video_id IS NOT NULL),
        n AS (SELECT region_code, count(*) n FROM s GROUP BY 1),
        p AS (SELECT a.region_code ra, b.region_code rb, count(*) sh FROM s a JOIN s b
              ON a.video_id = b.video_id AND a.region_code < b.region_code GROUP BY ALL)
        SELECT ra, rb, sh / (na.n + nb.n - sh) FROM p JOIN n na ON na.region_code = ra JOIN n nb ON nb.region_code = rb""",
        root)
    got = {(r[0], r[1]): r[2] for r in approx.approx_region_similarity(spark, root).collect()}
    for a, b, j in exact:
        assert abs(got.get((a, b), 0.0) - j) <= 0.05


def test_top10_reach_model_ranks_held_out_entries(spark, root):
    scored, train = score_entries(tables.chart_rows(spark, root), tables.channel_snapshots(spark, root))
    assert train.count() > 0 and scored.count() > 0
    assert scored.where("p_top10 < 0 OR p_top10 > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_top10", labelCol="label").evaluate(scored)
    assert auc >= 0.75


def test_channel_features_use_only_snapshots_extracted_by_the_entry(spark):
    entries = spark.createDataFrame(
        [("v1", "a", 1000), ("v2", "a", 3000), ("v3", "a", 10), ("v4", None, 1000)], "video_id string, channel_id string, entry_t long"
    )
    snapshots = spark.createDataFrame(
        [("a", 500, "9", "5", "1"), ("a", 2000, "99", "x", None), (None, 1, "7", "7", "7")],
        "channel_id string, t long, subscriber_count string, view_count string, video_count string",
    ).selectExpr("*", "timestamp_seconds(t) AS extracted_at")
    rows = with_channel_features(entries, snapshots).collect()
    got = {r.video_id: (r.channel_known, round(10 ** (r.log_subscribers / 2.302585093)), round(2.718281828**r.log_channel_views)) for r in rows}
    assert got == {"v1": (1.0, 10, 6), "v2": (1.0, 100, 1), "v3": (0.0, 1, 1), "v4": (0.0, 1, 1)}
