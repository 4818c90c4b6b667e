"""What to request from the chart service: charts of every region, and channels that are still missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar import tables
from trendstar.operators.clean import MISSING_ID
from trendstar.session import use_utc
from trendstar.sources import responses as R


def chart_requests(spark: SparkSession, root: str) -> DataFrame:
    """The request table of an extraction run: one chart request per region."""
    return R.chart_requests(tables.region_lookup(spark, root))


CHART_REQUESTS_SQL = """
SELECT code AS region_code, 'snippet,statistics' AS part, 'mostPopular' AS chart, 50 AS max_results FROM region_lookup
"""


def unanswered_channels(responses: DataFrame) -> DataFrame:
    """Channels that their latest request did not return.

    Every id of a request key is one request; it was answered if the request
    succeeded and an item of the body has that id.  One shuffle by channel, on
    counts and the latest request alone.
    """
    items = F.from_json("body", R.body_schema(R.CHANNEL_ITEM), R.JSON_OPTIONS)["items"]
    answered = F.when(F.col("status") == 200, F.transform(items, lambda x: x["id"]))
    requests = responses.where(F.col("endpoint") == "channels").select(
        "response_id", "fetched_at", "status", answered.alias("_ids"),
        F.explode(F.array_distinct(F.split("request_key", ","))).alias("channel_id"),
    )
    each = requests.where(~F.col("channel_id").isin("", MISSING_ID)).select(
        "channel_id", "response_id", "fetched_at", "status",
        F.coalesce(F.array_contains("_ids", F.col("channel_id")), F.lit(False)).alias("returned"),
    )
    by_channel = each.groupBy("channel_id").agg(
        F.max(F.struct("fetched_at", "response_id", "status", "returned")).alias("_last"),
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("returned"), 1)).alias("returned"),
    )
    return by_channel.where(~F.col("_last.returned")).select(
        "channel_id", F.col("_last.fetched_at").alias("last_requested_at"), F.col("_last.status").alias("last_status"), "requests", "returned"
    )


def channel_refetch_list(spark: SparkSession, root: str) -> DataFrame:
    """Channels to request again, with their last request and how often one succeeded."""
    use_utc(spark)
    return unanswered_channels(tables.chart_responses(spark, root))


CHANNEL_REFETCH_LIST_SQL = """
WITH r AS (
  SELECT *, CASE WHEN status = 200 AND json_valid(body) AND json_type(json_extract(body, '$.items')) = 'ARRAY'
                 THEN json_extract_string(body, '$.items[*].id') END AS ids
  FROM chart_responses WHERE endpoint = 'channels'
), e AS (SELECT *, unnest(list_distinct(string_split(request_key, ','))) AS channel_id FROM r
), a AS (SELECT *, coalesce(list_contains(ids, channel_id), false) AS ok FROM e WHERE channel_id NOT IN ('', 'None')
), g AS (
  SELECT channel_id, arg_max({'at': fetched_at, 'status': status, 'ok': ok}, (fetched_at, response_id)) AS l,
         count(*) AS requests, count(*) FILTER (ok) AS returned
  FROM a GROUP BY channel_id
)
SELECT channel_id, l.at AS last_requested_at, l.status AS last_status, requests, returned FROM g WHERE NOT l.ok
"""
