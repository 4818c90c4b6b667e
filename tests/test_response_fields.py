"""Fields of service bodies.  The bodies are made up for the test."""

import datetime as dt

from trendstar.plans.response_fields import response_fields

SCHEMA = "endpoint string, fetched_at timestamp, body string, path int, n string"


def _at(hour):
    return dt.datetime(2024, 9, 1, hour)


def test_fields_are_found_at_any_depth(spark):
    bodies = [
        ("videos", _at(1), '{"items": [{"id": "a", "Id": 1}, {"id": null, "x": [[true]]}]}'),
        ("videos", _at(3), '{"items": [{"id": "b"}], "a.b": {}, "k": 1, "k": 2}'),
        ("videos", _at(2), '{"items": [{"id": "c"}]}'),
        ("channels", _at(4), "[NaN]"),
        ("channels", _at(5), ""),
        ("channels", _at(6), None),
        ("channels", _at(7), f'{"9" * 5000}'),
        ("channels", _at(8), "[" * 200 + "]" * 200),
    ]
    frame = spark.createDataFrame([(*b, 1, "x") for b in bodies], SCHEMA)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in response_fields(frame).collect()}
    assert got["videos", "items[].id", "string"] == (3, 3, _at(1), _at(3))
    assert got["videos", "items[].id", "null"] == (1, 1, _at(1), _at(1))
    assert got["videos", "items[].Id", "number"] == (1, 1, _at(1), _at(1))
    assert got["videos", "items[].x[][]", "boolean"] == (1, 1, _at(1), _at(1))
    assert got["videos", "items[]", "object"] == (4, 3, _at(1), _at(3))
    assert got["videos", "k", "number"] == (2, 1, _at(3), _at(3))
    assert got["videos", "a.b", "object"] == (1, 1, _at(3), _at(3))
    assert got["channels", "", "invalid"] == (3, 3, _at(4), _at(6))
    assert got["channels", "", "number"] == (1, 1, _at(7), _at(7))
    assert got["channels", "[]" * 199, "array"] == (1, 1, _at(8), _at(8))


def test_no_responses(spark):
    assert response_fields(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_field_counts_as_often_as_a_query_finds_it(spark, sf01):
    responses = spark.read.parquet(f"{sf01}/chart_responses.parquet")
    found = response_fields(responses).where("path = 'items[].statistics'").groupBy().sum("occurrences").first()[0]
    items = responses.selectExpr("explode(from_json(body, 'items array<map<string,string>>').items) AS item")
    assert found == items.where("map_contains_key(item, 'statistics')").count()
