"""Which fields the archived service bodies hold, to notice changes of format."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar import tables
from trendstar.session import use_utc

TYPES = {list: "array", tuple: "object", str: "string", float: "number", bool: "boolean", type(None): "null"}


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


#: Objects become tuples of (key, value), so that a key given twice counts twice.
_PARSER = json.JSONDecoder(object_pairs_hook=tuple, parse_int=float, parse_constant=_refuse)


def field_counts(body: str | None) -> Counter:
    """How often each (path, JSON type) occurs in a body.

    A member adds its key to the path, an element of an array adds ``[]``.  A
    body that is null, not valid JSON or nested too deeply to be parsed is one
    value of type ``invalid``.
    """
    try:
        open_values = [("", _PARSER.decode(body or ""))]
    except (ValueError, RecursionError):
        return Counter({("", "invalid"): 1})
    found = Counter()
    while open_values:
        path, value = open_values.pop()
        found[path, TYPES[type(value)]] += 1
        if isinstance(value, tuple):
            open_values += [(f"{path}.{key}" if path else key, member) for key, member in value]
        elif isinstance(value, list):
            open_values += [(path + "[]", element) for element in value]
    return found


def response_fields(responses: DataFrame) -> DataFrame:
    """Per endpoint, path and JSON type: occurrences, responses, and when first and last seen.

    Bodies nest to any depth, which no fixed schema states, so each is walked
    once in Python and leaves one row per different field.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, paths, types, counts = [], [], [], []
            for at, body in enumerate(batch["body"]):
                for (path, kind), count in field_counts(body.as_py()).items():
                    rows.append(at)
                    paths.append(path.encode("utf-8", "replace").decode())
                    types.append(kind)
                    counts.append(count)
            head = batch.select(["endpoint", "fetched_at"]).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [*head.columns, pa.array(paths, pa.string()), pa.array(types, pa.string()), pa.array(counts, pa.int64())],
                ["endpoint", "fetched_at", "path", "json_type", "n"],
            )

    fields = responses.select("endpoint", "fetched_at", "body").mapInArrow(
        walk, "endpoint string, fetched_at timestamp, path string, json_type string, n long"
    )
    return fields.groupBy("endpoint", "path", "json_type").agg(
        F.sum("n").alias("occurrences"),
        F.count("*").alias("responses"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )


def response_field_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every field of the archived bodies, with its types and when it occurs."""
    use_utc(spark)
    return response_fields(tables.chart_responses(spark, root))
