"""Golden cases of the literal statement merges, three loads each."""

import datetime as dt

from pyspark.sql import functions as F

from trendstar.operators.literal_merges import literal_minute_merge
from trendstar.schemas import DIM_VIDEO_DATE, VIDEOS

D1, D2, D3 = dt.date(2024, 10, 29), dt.date(2024, 10, 30), dt.date(2024, 10, 31)
OPEN = dt.date(9999, 12, 31)


def _video(day, video, category=10, views=10, publish=(dt.date(2024, 10, 1), 10, 5), rank=1):
    return (day, f"{day}_00-00-00", *publish, "R1", rank, 1, category, "C1", video, views, 1, 1)


def _minutes(spark, loads):
    dim_date = spark.createDataFrame([], DIM_VIDEO_DATE)
    max_id = 0
    for load in loads:
        added = literal_minute_merge(dim_date, spark.createDataFrame(load, VIDEOS), max_id)
        dim_date = spark.createDataFrame(dim_date.unionByName(added).collect(), DIM_VIDEO_DATE)
        max_id = dim_date.agg(F.max("date_id")).first()[0] or 0
    return dim_date


def test_minutes_as_written_keep_ids_and_repeat_null_minutes(spark):
    first = [_video(D1, "A", rank=1), _video(D1, "B", rank=2)]
    second = [_video(D2, "A", rank=1), _video(D2, "C", rank=2, publish=(dt.date(2024, 10, 1), 9, 0)),
              _video(D2, "D", rank=3, publish=(None, None, None))]
    third = [_video(D3, "D", rank=3, publish=(None, None, None))]
    dim_date = _minutes(spark, [first, second, third])
    rows = sorted((r["date_id"], r["hours"], r["minutes"]) for r in dim_date.collect())
    assert rows == [(1, 10, 5), (2, 9, 0), (3, None, None), (4, None, None)]


def test_minutes_all_days_equal_day_by_day(spark):
    from trendstar.operators.literal_merges import literal_minutes_all_days

    loads = [
        [_video(D1, "A", rank=1), _video(D1, "B", rank=2, publish=(None, None, None))],
        [_video(D2, "A", rank=1), _video(D2, "C", rank=2, publish=(dt.date(2024, 10, 1), 9, 0)),
         _video(D2, "D", rank=3, publish=(None, None, None))],
        [_video(D3, "D", rank=3, publish=(dt.date(2024, 9, 1), None, None))],
    ]
    day_by_day = _minutes(spark, loads)
    together = literal_minutes_all_days(spark.createDataFrame([r for load in loads for r in load], VIDEOS))
    assert sorted(map(tuple, together.collect()), key=str) == sorted(map(tuple, day_by_day.collect()), key=str)
