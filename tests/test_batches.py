import datetime as dt

from trendstar.operators.numbering import batch_ids
from trendstar.sources.responses import channel_requests, chart_requests


def test_batch_counts_and_order(spark):
    day = dt.date(2024, 9, 1)
    for n, batches in [(0, 0), (1, 1), (50, 1), (51, 2), (100, 2), (101, 3)]:
        ids = [(day, f"UC{i:04d}") for i in range(n)] + [(day, f"UC{i:04d}") for i in range(n)]
        df = spark.createDataFrame(ids, "load_date date, channel_id string")
        rows = sorted(batch_ids(df, ["load_date"], "channel_id", 50).collect(), key=lambda r: r["batch_no"])
        assert len(rows) == batches
        assert sum(r["n_ids"] for r in rows) == n
        joined = ",".join(r["ids"] for r in rows)
        assert joined == ",".join(f"UC{i:04d}" for i in range(n))
        assert all(r["n_ids"] == 50 for r in rows[:-1])


def test_requests_of_an_extraction_run(spark):
    regions = spark.createDataFrame([("IN", "India"), ("US", "United States")], "code string, name string")
    assert {tuple(r) for r in chart_requests(regions, 10).collect()} == {(c, "snippet,statistics", "mostPopular", 10) for c in ("IN", "US")}
    day = dt.date(2024, 9, 1)
    seen = spark.createDataFrame([(day, "b"), (day, "a"), (day, "b")], "load_date date, channel_id string")
    request = channel_requests(batch_ids(seen, ["load_date"], "channel_id", 50)).first()
    assert (request["load_date"], request["endpoint"], request["request_key"]) == (day, "channels", "a,b")
