import datetime as dt

from pyspark.sql import functions as F

from trendstar.functions.time import calendar_parts, iso_week_year, run_day, run_time, run_labels
from trendstar.operators.clean import local_publish

# publish text -> (local date, hour, minute, year, ISO week)
CASES = [
    ("2024-10-28T18:29:59Z", dt.date(2024, 10, 28), 23, 59, 2024, 44),
    ("2024-10-28T18:30:00Z", dt.date(2024, 10, 29), 0, 0, 2024, 44),
    ("2024-12-29T19:00:00Z", dt.date(2024, 12, 30), 0, 30, 2024, 1),
    ("2020-12-31T20:00:00Z", dt.date(2021, 1, 1), 1, 30, 2021, 53),
    ("2024-02-28T23:15:42.123456Z", dt.date(2024, 2, 29), 4, 45, 2024, 9),
    (None, dt.date(9999, 12, 31), 5, 30, 9999, 52),
    ("", dt.date(9999, 12, 31), 5, 30, 9999, 52),
    ("junk", None, None, None, None, None),
]


def test_local_publish_parts(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "publish_date string")
    local = local_publish("publish_date")
    parts = calendar_parts(F.to_date(local))
    rows = df.select(
        "publish_date", F.to_date(local).alias("d"), F.hour(local).alias("h"), F.minute(local).alias("m"),
        parts["year"].alias("y"), parts["week"].alias("w"),
    ).collect()
    got = {r["publish_date"]: (r["d"], r["h"], r["m"], r["y"], r["w"]) for r in rows}
    for text, *want in CASES:
        assert got[text] == tuple(want), text


def test_iso_week_year_and_run_labels(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 12, 30), "2024-12-30_23-59-58"), (dt.date(2021, 1, 1), "2021-01-01_00-00-00")],
        "d date, label string",
    )
    rows = df.select(iso_week_year("d").alias("y"), F.weekofyear("d").alias("w"), run_day("label").alias("rd"),
                     run_time("label").alias("rt")).collect()
    assert (rows[0]["y"], rows[0]["w"]) == (2025, 1)
    assert (rows[1]["y"], rows[1]["w"]) == (2020, 53)
    assert rows[0]["rd"] == dt.date(2024, 12, 30)
    assert rows[0]["rt"] == dt.datetime(2024, 12, 30, 23, 59, 58)


def test_run_labels_at_each_precision(spark):
    at = spark.createDataFrame([(dt.datetime(2024, 9, 1, 7, 5, 3, 42),)], "t timestamp")
    got = at.select(*[label.alias(name) for name, label in run_labels("t").items()]).first().asDict()
    assert got == {"day": "2024-09-01", "second": "2024-09-01_07-05-03", "microsecond": "2024-09-01_07-05-03-000042"}
