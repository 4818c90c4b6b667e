"""As-of lookup: each left row takes the right row of the same key with the
greatest time not after its own time.

The lookup runs on the distinct (key, time) pairs of the left side, so a key's
window partition holds at most one entry per distinct time on each side (a
channel has one snapshot and one chart day per calendar day), however many
left rows share the key.  A running ``last(..., ignorenulls)`` over the union
of both sides carries the latest right row forward; the answers then join back
to the left rows on (key, time), which spreads a hot key over its days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(
    left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, right_values: list[str]
) -> DataFrame:
    """Left rows with ``right_time`` and ``right_values`` as of ``left_time``.

    ``right`` must hold at most one row per (key, right_time); no match gives
    nulls.
    """
    probes = left.select(F.col(key).alias("_k"), F.col(left_time).alias("_t")).distinct()
    values = [f"_r_{c}" for c in right_values]
    r = right.select(
        F.col(key).alias("_k"), F.col(right_time).alias("_t"), *[F.col(c).alias(f"_r_{c}") for c in right_values]
    )
    u = probes.select("_k", "_t", F.lit(1).alias("_side"), *[F.lit(None).alias(v) for v in values]).unionByName(
        r.select("_k", "_t", F.lit(0).alias("_side"), *values), allowMissingColumns=True
    )
    w = Window.partitionBy("_k").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    found = u.select(
        "_k",
        "_t",
        "_side",
        F.last(F.when(F.col("_side") == 0, F.struct(F.col("_t").alias("_at"), *values)), ignorenulls=True)
        .over(w)
        .alias("_m"),
    ).where(F.col("_side") == 1)
    answers = found.select(
        F.col("_k").alias(key),
        F.col("_t").alias(left_time),
        F.col("_m._at").alias(right_time),
        *[F.col(f"_m.{v}").alias(c) for v, c in zip(values, right_values)],
    )
    return left.join(answers, [key, left_time], "left")
