"""Comparing rows that share a bucket, without gathering a large bucket.

Near-duplicate joins hash each row into buckets and compare the rows of a
bucket.  Buckets of copies can hold any share of the table, so a bucket is cut
into blocks of about ``BLOCK_ROWS`` rows, and each pair of blocks is a group of
its own.  A task sees a bounded group at a time and returns links or counts,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024
CHUNK_ROWS = 20_000


def block_pairs(rows: DataFrame, member: str, block_rows: int = BLOCK_ROWS, first: tuple[str, ...] = ()) -> DataFrame:
    """Rows of buckets with two or more rows, dealt to sorted groups.

    ``rows`` has a long column ``bucket``; ``member`` tells the rows of a
    bucket apart.  Adds ``low``, ``high`` (the pair of blocks) and ``block``
    (the row's own).  Rows with equal (bucket, low, high) come one after
    another in one partition, which is sorted by the columns ``first`` before
    these.
    """
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows)
    dealt = (
        rows.join(sizes, "bucket")
        .withColumn("block", F.pmod(F.xxhash64(member), blocks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), (blocks - 1).cast("int"))))
        .withColumns({"low": F.least("block", "_other"), "high": F.greatest("block", "_other")})
        .drop("_n", "_other")
    )
    return dealt.repartition("bucket", "low", "high").sortWithinPartitions(*first, "bucket", "low", "high")


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups of rows with equal ``keys``, and where each row's group ends."""
    held: list[pa.RecordBatch] = []
    count = 0

    def cut(last: bool):
        table = pa.Table.from_batches(held).combine_chunks()
        changed = np.zeros(table.num_rows - 1, bool)
        for key in keys:
            values = table[key].to_numpy()
            changed |= values[1:] != values[:-1]
        ends = np.append(np.flatnonzero(changed) + 1, table.num_rows)
        upto = table.num_rows if last else (ends[-2] if len(ends) > 1 else 0)
        ends = ends[ends <= upto]
        return table.slice(0, upto), np.repeat(ends, np.diff(ends, prepend=0)), table.slice(upto)

    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= CHUNK_ROWS:
            done, ends, rest = cut(last=False)
            if done.num_rows:
                yield done, ends
            held = rest.to_batches()
            count = 0
    if held and sum(b.num_rows for b in held):
        done, ends, _ = cut(last=True)
        yield done, ends


def pairs_in_groups(ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs (i, j), i < j, of rows of one group, as arrays no longer than the table."""
    i = np.arange(len(ends))
    step = 1
    while len(i := i[i + step < ends[i]]):
        yield i, i + step
        step += 1


def compared(table: pa.Table, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether the pairs belong to their group: one row from each of its two blocks."""
    low, high, block = (table[c].to_numpy() for c in ("low", "high", "block"))
    return (low[i] == high[i]) | (block[i] != block[j])


def least_linked(count: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``count`` rows, the first row that links (i, j) lead to."""
    root = np.arange(count)
    while True:
        new = root.copy()
        np.minimum.at(new, i, root[j])
        np.minimum.at(new, j, root[i])
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new
