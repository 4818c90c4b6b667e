"""Captured chart-service responses turned into rows.

A capture is one row of ``chart_responses``: the endpoint, the request key
(a region code, or comma-joined channel ids), the fetch day and instant, the
HTTP status and the body text.  Bodies are decoded with ``from_json`` against
fixed schemas: an absent key, a JSON null and an unparsable body all decode to
null, so the extraction defaults apply and no capture stops the job.  Counters
are decoded as text, which keeps a bare JSON number as its digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from trendstar.functions.counters import parse_counter
from trendstar.functions.time import OPEN_END_DATE, run_label_of
from trendstar.operators.clean import local_creation_date
from trendstar.session import LOCAL_ZONE


def _struct(*fields) -> StructType:
    out = []
    for f in fields:
        if isinstance(f, str):
            out.append(StructField(f, StringType(), True))
        else:
            out.append(StructField(f[0], f[1], True))
    return StructType(out)


def body_schema(items: StructType) -> StructType:
    return _struct(("items", ArrayType(items, True)))


VIDEO_ITEM = _struct(
    "id",
    ("snippet", _struct("publishedAt", "channelId", "categoryId")),
    ("statistics", _struct("viewCount", "likeCount", "commentCount")),
)
CHANNEL_ITEM = _struct(
    "id",
    ("snippet", _struct("title", "publishedAt", "country")),
    ("statistics", _struct("viewCount", "subscriberCount", "videoCount", "hiddenSubscriberCount")),
)
REGION_ITEM = _struct(("snippet", _struct("gl", "name")))
CATEGORY_ITEM = _struct("id", ("snippet", _struct("title", "assignable")))

# Values the extraction writes for a missing field.
MISSING_TEXT = ""
MISSING_COUNTER = 0
MISSING_CHANNEL_TEXT = "Not_found"
MISSING_CREATED = "9999-12-31"

JSON_OPTIONS = {"mode": "PERMISSIVE"}


def chart_requests(regions: DataFrame, max_results: int = 50) -> DataFrame:
    """One chart request per region code: what an extraction run asks for."""
    return regions.select(
        F.col("code").alias("region_code"),
        F.lit("snippet,statistics").alias("part"),
        F.lit("mostPopular").alias("chart"),
        F.lit(max_results).alias("max_results"),
    )


def channel_requests(batches: DataFrame) -> DataFrame:
    """One channel request per batch of at most fifty comma-joined ids."""
    return batches.select("load_date", "batch_no", F.lit("channels").alias("endpoint"), F.col("ids").alias("request_key"))


def ok_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Successful captures of one endpoint."""
    return responses.where((F.col("endpoint") == endpoint) & (F.col("status") == 200))


def failed_responses(responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Captures whose request failed: (endpoint, request_key, status)."""
    df = responses if endpoint is None else responses.where(F.col("endpoint") == endpoint)
    return df.where(~F.col("status").eqNullSafe(F.lit(200))).select("endpoint", "request_key", "status")


def decoded_items(responses: DataFrame, item: StructType) -> DataFrame:
    """One row per body item with its 1-based position: ``pos`` and ``item``.

    Items are counted in body order whatever they hold; a body that is not
    JSON, or lacks ``items``, yields no rows.  The body is parsed as the one
    element of an array, since text after a JSON value is otherwise ignored.
    """
    whole = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit("]")), ArrayType(body_schema(item)), JSON_OPTIONS)
    body = F.when(F.size(whole) == 1, whole[0])
    return responses.select("*", F.posexplode(body["items"]).alias("_pos", "item")).withColumn(
        "pos", (F.col("_pos") + 1).cast("int")
    ).drop("_pos")


def _text(c: Column, default: str) -> Column:
    return F.coalesce(c, F.lit(default))


def _counter(c: Column) -> Column:
    parsed = parse_counter(c)
    return F.when(c.isNull(), F.lit(MISSING_COUNTER).cast("bigint")).otherwise(parsed)


def flatten_chart(responses: DataFrame) -> DataFrame:
    """Ranked raw chart rows from successful regional chart captures."""
    items = decoded_items(ok_responses(responses, "videos"), VIDEO_ITEM)
    it = F.col("item")
    return items.select(
        F.col("response_id"),
        run_label_of("fetched_at").alias("run_label"),
        _text(it["snippet"]["publishedAt"], MISSING_TEXT).alias("publish_date"),
        _text(it["snippet"]["channelId"], MISSING_TEXT).alias("channel_id"),
        _text(it["id"], MISSING_TEXT).alias("video_id"),
        _counter(it["snippet"]["categoryId"]).cast("int").alias("category_id"),
        _counter(it["statistics"]["viewCount"]).alias("view_count"),
        _counter(it["statistics"]["likeCount"]).alias("like_count"),
        _counter(it["statistics"]["commentCount"]).alias("comment_count"),
        F.col("request_key").alias("region_code"),
        F.col("pos").alias("rank"),
        F.lit(1).alias("is_current"),
    )


def flatten_channels(responses: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Cleaned open-version channel rows from successful channel-batch captures."""
    items = decoded_items(ok_responses(responses, "channels"), CHANNEL_ITEM)
    it = F.col("item")
    created = _text(it["snippet"]["publishedAt"], MISSING_CREATED)
    return items.select(
        F.col("response_id"),
        _text(it["id"], MISSING_TEXT).alias("channel_id"),
        _text(it["snippet"]["title"], MISSING_CHANNEL_TEXT).alias("channel_name"),
        local_creation_date(created, zone).alias("date_created"),
        _text(it["snippet"]["country"], MISSING_CHANNEL_TEXT).alias("country_of_origin"),
        _counter(it["statistics"]["viewCount"]).alias("view_count"),
        _counter(it["statistics"]["subscriberCount"]).alias("subscriber_count"),
        _counter(it["statistics"]["videoCount"]).cast("int").alias("video_count"),
        F.col("load_date").alias("start_date"),
        F.lit(OPEN_END_DATE).cast("date").alias("end_date"),
        F.lit(1).alias("is_current"),
        F.col("load_date"),
        F.col("fetched_at").alias("extracted_at"),
    )


def flatten_regions(responses: DataFrame) -> DataFrame:
    """(code, name) per item of successful region lookup captures."""
    items = decoded_items(ok_responses(responses, "regions"), REGION_ITEM)
    return items.select(
        F.col("item.snippet.gl").alias("code"), F.col("item.snippet.name").alias("name")
    )


def flatten_categories(responses: DataFrame) -> DataFrame:
    """(id, category_name, assignable) per item of successful category captures."""
    items = decoded_items(ok_responses(responses, "categories"), CATEGORY_ITEM)
    return items.select(
        F.col("item.id").alias("id"),
        F.col("item.snippet.title").alias("category_name"),
        F.col("item.snippet.assignable").try_cast("boolean").alias("assignable"),
    )


def flatten_lookups(responses: DataFrame) -> DataFrame:
    """Both lookups as (endpoint, key, name, assignable, failed), plus one row
    per failed lookup download."""
    regions = flatten_regions(responses).select(
        F.lit("regions").alias("endpoint"), F.col("code").alias("key"), "name",
        F.lit(None).cast("boolean").alias("assignable"), F.lit(False).alias("failed"),
    )
    categories = flatten_categories(responses).select(
        F.lit("categories").alias("endpoint"), F.col("id").alias("key"),
        F.col("category_name").alias("name"), "assignable", F.lit(False).alias("failed"),
    )
    lookups = responses.where(F.col("endpoint").isin("regions", "categories"))
    failed = failed_responses(lookups).select(
        "endpoint", F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("boolean").alias("assignable"), F.lit(True).alias("failed"),
    )
    return regions.unionByName(categories).unionByName(failed)


def archive_rows(responses: DataFrame, endpoint: str) -> DataFrame:
    """Successful captures kept whole for replay: key, day, instant and body."""
    return ok_responses(responses, endpoint).select(
        "response_id", "endpoint", "request_key", "load_date", "fetched_at", "body"
    )


def status_report(responses: DataFrame) -> DataFrame:
    """Per (load_date, endpoint, status): requests, empty bodies, items, ids."""
    items_json = F.get_json_object("body", "$.items")
    n_items = F.json_array_length(items_json)
    ids = F.from_json(items_json, ArrayType(_struct("id")))
    returned = F.size(F.filter(ids, lambda x: x["id"].isNotNull()))
    valid = F.get_json_object("body", "$").isNotNull()
    requested = F.when(
        F.col("endpoint") == "channels",
        F.size(F.filter(F.split(F.col("request_key"), ","), lambda x: x != "")),
    )
    df = responses.select(
        "load_date", "endpoint", "status",
        (valid & F.coalesce(n_items, F.lit(0)).__eq__(0)).alias("_empty"),
        n_items.alias("_items"),
        F.when(n_items.isNotNull(), returned).alias("_ids"),
        requested.alias("_requested"),
    )
    return df.groupBy("load_date", "endpoint", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("_empty"), 1)).alias("empty_bodies"),
        F.coalesce(F.sum("_items"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum("_ids"), F.lit(0)).cast("bigint").alias("returned_ids"),
        F.sum("_requested").cast("bigint").alias("requested_ids"),
    )
