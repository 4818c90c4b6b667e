import datetime as dt

import pytest

from trendstar.operators.clean import clean_channels, clean_videos

LANDED = "run_label string, landed_at timestamp, publish_date string, channel_id string, video_id string, " \
    "category_id string, view_count string, like_count string, comment_count string, region_code string, " \
    "rank string, is_current string"
T = dt.datetime(2024, 9, 1, 23, 59, 59)


def test_clean_videos_fills_and_types(spark):
    rows = [
        ("2024-09-01_07-50-00", T, "2024-09-01T01:48:09Z", "UC1", "v1", "10", "3000000000", "20", "3", "XG", "1", "1"),
        ("2024-09-01_07-50-00", T, None, None, "", "0", None, "0", "0", "XG", "2", "1"),
        ("2024-09-01_07-50-00", T, "yesterday", "", None, "0", "0", "0", "0", "XG", "3", "1"),
    ]
    out = {r["rank"]: r for r in clean_videos(spark.createDataFrame(rows, LANDED)).collect()}
    assert out[1]["load_date"] == dt.date(2024, 9, 1)
    assert (out[1]["date_published"], out[1]["publish_time_hours"], out[1]["publish_time_minutes"]) == (
        dt.date(2024, 9, 1), 7, 18)
    assert out[1]["view_count"] == 3000000000
    assert (out[2]["date_published"], out[2]["publish_time_hours"]) == (dt.date(9999, 12, 31), 5)
    assert (out[2]["channel_id"], out[2]["video_id"], out[2]["view_count"]) == ("None", "None", None)
    assert out[3]["date_published"] is None and out[3]["publish_time_minutes"] is None
    assert (out[3]["channel_id"], out[3]["video_id"]) == ("None", "None")


def test_clean_videos_fails_on_junk_counter(spark):
    rows = [("2024-09-01_07-50-00", T, "", "c", "v", "10", "12x", "0", "0", "XG", "1", "1")]
    with pytest.raises(Exception, match="not an integer"):
        clean_videos(spark.createDataFrame(rows, LANDED)).collect()


def test_clean_channels_keeps_text_and_stamps_version(spark):
    schema = "channel_id string, channel_name string, date_created string, country_of_origin string, " \
        "view_count bigint, subscriber_count bigint, video_count int, load_date date, extracted_at timestamp"
    # Titles made up for the test: quotes, commas, newline, padding and emoji.
    rows = [
        ("", ' "HD", new\n ', "2020-07-26T20:00:00Z", "Not_found", 1, None, 2, dt.date(2024, 9, 1), T),
        ("UC2", "Mirin TV 🎵", "9999-12-31", "IN", 5, 6, 7, dt.date(2024, 9, 2), T),
        ("UC3", "x", None, "IN", 5, 6, 7, dt.date(2024, 9, 2), T),
    ]
    out = {r["channel_id"]: r for r in clean_channels(spark.createDataFrame(rows, schema)).collect()}
    assert out[""]["channel_name"] == ' "HD", new\n '
    assert out[""]["date_created"] == dt.date(2020, 7, 27)
    assert out["UC2"]["date_created"] == dt.date(9999, 12, 31)
    assert out["UC3"]["date_created"] is None
    assert (out["UC2"]["start_date"], out["UC2"]["end_date"], out["UC2"]["is_current"]) == (
        dt.date(2024, 9, 2), dt.date(9999, 12, 31), 1)
