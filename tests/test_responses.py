import datetime as dt
import json

from trendstar.sources.responses import failed_responses, flatten_channels, flatten_chart, status_report

SCHEMA = "response_id bigint, endpoint string, request_key string, load_date date, fetched_at timestamp, status int, body string"
DAY = dt.date(2024, 10, 28)
AT = dt.datetime(2024, 10, 28, 18, 30, 5)


def _cap(i, endpoint, key, status, body):
    return (i, endpoint, key, DAY, AT, status, body if isinstance(body, str) else json.dumps(body))


def test_chart_items_take_defaults_and_positions(spark):
    body = {"items": [
        {"id": "A", "snippet": {"publishedAt": "2024-10-28T18:30:00Z", "channelId": "C1", "categoryId": "10"},
         "statistics": {"viewCount": "3000000000", "likeCount": 20, "commentCount": "3"}},
        {"snippet": {}, "statistics": {}},
        {"id": None, "snippet": None},
        {"id": "B", "snippet": {"channelId": "C2"}, "statistics": {"viewCount": 7}},
    ], "etag": "x"}
    caps = [
        _cap(1, "videos", "IN", 200, body),
        _cap(2, "videos", "US", 403, {"error": {"code": 403}}),
        _cap(3, "videos", "GB", 200, {}),
        _cap(4, "videos", "FR", 200, {"items": []}),
        _cap(5, "videos", "DE", 200, "not json"),
    ]
    df = spark.createDataFrame(caps, SCHEMA)
    rows = sorted(flatten_chart(df).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == [1, 2, 3, 4]
    a, empty, nulls, b = rows
    assert (a["video_id"], a["view_count"], a["like_count"], a["category_id"], a["run_label"]) == (
        "A", 3000000000, 20, 10, "2024-10-28_18-30-05")
    for r in (empty, nulls):
        assert (r["publish_date"], r["channel_id"], r["video_id"]) == ("", "", "")
        assert (r["category_id"], r["view_count"], r["like_count"], r["comment_count"]) == (0, 0, 0, 0)
    assert (b["view_count"], b["like_count"], b["region_code"]) == (7, 0, "IN")
    assert [tuple(r) for r in failed_responses(df, "videos").collect()] == [("videos", "US", 403)]
    report = {r["status"]: r for r in status_report(df).collect()}
    assert report[200]["requests"] == 4 and report[200]["empty_bodies"] == 2 and report[200]["items"] == 4
    assert report[200]["returned_ids"] == 2 and report[403]["empty_bodies"] == 1


def test_channel_items(spark):
    body = {"items": [
        {"id": "UC1", "snippet": {"title": ' "Q", x ', "publishedAt": "2020-07-26T20:00:00Z", "country": "IN"},
         "statistics": {"viewCount": 5, "subscriberCount": "6", "videoCount": "7", "hiddenSubscriberCount": False}},
        {"snippet": {"title": None}},
    ]}
    df = spark.createDataFrame([_cap(1, "channels", "UC1,UC2", 200, body), _cap(2, "channels", "UC3", 200, {})], SCHEMA)
    rows = {r["channel_id"]: r for r in flatten_channels(df).collect()}
    assert rows["UC1"]["channel_name"] == ' "Q", x ' and rows["UC1"]["date_created"] == dt.date(2020, 7, 27)
    assert (rows["UC1"]["view_count"], rows["UC1"]["subscriber_count"], rows["UC1"]["video_count"]) == (5, 6, 7)
    d = rows[""]
    assert (d["channel_name"], d["country_of_origin"], d["date_created"], d["view_count"]) == (
        "Not_found", "Not_found", dt.date(9999, 12, 31), 0)
    assert d["start_date"] == DAY and d["is_current"] == 1
