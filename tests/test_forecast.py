"""View forecasts: growth never falls, and beats expecting none."""

import math

from trendstar import tables
from trendstar.plans import forecast


def test_forecast_halves_the_error_of_no_growth(spark, sf01):
    rows = forecast.forecast_video_views(spark, sf01).collect()
    curves = {}
    for r in rows:
        curves.setdefault(r.video_id, {0: r.entry_views})[r.day_ahead] = r.predicted_views
    assert all(sorted(c) == list(range(8)) and [c[k] for k in range(8)] == sorted(c.values()) for c in curves.values())
    seen = forecast.sightings(tables.chart_rows(spark, sf01)).collect()
    entered = {}
    for s in seen:
        entered[s.video_id] = min(entered.get(s.video_id, s.seen_at), s.seen_at)
    late = {v for v, at in entered.items() if f"{at:%Y-%m-%d}" >= forecast.LEARN_BEFORE}
    assert late == curves.keys()
    errors, flat = [], []
    for s in seen:
        day = round((s.seen_at - entered[s.video_id]).total_seconds() / 86400)
        if s.video_id in late and s.seen_at > entered[s.video_id] and 1 <= day <= 7 and s.views and curves[s.video_id][0]:
            errors.append(abs(math.log(curves[s.video_id][day] / s.views)))
            flat.append(abs(math.log(curves[s.video_id][0] / s.views)))
    assert len(errors) > 300 and sum(errors) <= sum(flat) / 2


def test_without_past_sightings_views_stay(spark):
    rows = [("2024-11-02_05-00-00", "v", "7", None), ("2024-11-02_05-00-00", "v", "9", "junk"), ("2024-11-03_05-00-00", "", "7", None)]
    seen = forecast.sightings(spark.createDataFrame(rows, "run_label string, video_id string, view_count string, publish_date string"))
    got = forecast.forecast(forecast.entries(seen), forecast.learn_growth(seen)).collect()
    assert [(r.video_id, r.entry_views, r.predicted_views) for r in got] == [("v", 9, 9.0)] * 7
