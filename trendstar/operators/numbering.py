"""Numbering: request batches and top-k per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstar.operators.dimensions import number_in_buckets


# Leading characters of an id that pick its numbering bucket.
PREFIX_CHARS = 4


def batch_ids(ids: DataFrame, group: list[str], id_col: str, size: int = 50) -> DataFrame:
    """Cut each group's distinct ids, in code-point order, into batches of ``size``.

    One row per (group, batch_no) with the ids joined by ',' and their count.
    Ids are numbered inside (group, id prefix) buckets plus the running size
    of the group's earlier buckets, so no task orders a whole group; a prefix
    orders like the ids it starts.
    """
    distinct = ids.select(*group, id_col).distinct().withColumn(
        "_prefix", F.substring(F.col(id_col), 1, PREFIX_CHARS)
    )
    numbered = number_in_buckets(
        distinct, [*group, "_prefix"], [F.col(id_col)], 0, "_n", restart=group
    ).withColumn("batch_no", F.floor((F.col("_n") - 1) / F.lit(size)).cast("int"))
    return numbered.groupBy(*group, "batch_no").agg(
        F.array_join(F.array_sort(F.collect_list(id_col)), ",").alias("ids"),
        F.count(F.lit(1)).cast("int").alias("n_ids"),
    )
