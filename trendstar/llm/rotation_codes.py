"""Near-duplicate embeddings by randomised-rotation binary codes.

Each unit vector is turned by random rotations and reduced to the signs of its
coordinates.  Slices of the signs are bucket keys: two vectors with a cosine of
0.93 agree in a slice of 14 signs with a chance of 0.17 and in at least one of
18 slices with 0.96; at 0.97 it is over 0.99.  Within a bucket, the signs of one
vector and the turned coordinates of the other give an estimate of their inner
product.  Divided by the stored factor (how well the signs match their own
vector) it is unbiased, and the factor also gives its error bound.  Only pairs
that may reach the threshold within the bound are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.llm.groups import block_pairs, compared, least_linked, pairs_in_groups, whole_groups
from trendstar.operators.graph import component_roots
from trendstar.session import stored
from trendstar.tables import read_table

MIN_COSINE = 0.93
SLICE_BITS = 14
SLICES = 18
#: Width of the confidence interval, in standard deviations of the estimate.
DEVIATIONS = 5.0
SEED = 7


def rotations(size: int, bits: int, seed: int = SEED) -> np.ndarray:
    """Random rotations side by side: ``size`` rows and at least ``bits`` columns."""
    rng = np.random.default_rng([seed, size])
    turns = []
    for _ in range(-(-bits // size)):
        q, r = np.linalg.qr(rng.standard_normal((size, size)))
        turns.append(q * np.sign(np.diag(r)))
    return np.hstack(turns)


def slice_keys(units: np.ndarray, slices: int = SLICES, bits: int = SLICE_BITS) -> np.ndarray:
    """One integer per vector (row) and slice of signs (column)."""
    signs = (units @ rotations(units.shape[1], slices * bits)[:, : slices * bits]) > 0
    return signs.reshape(len(units), slices, bits) @ (1 << np.arange(bits))


def factors(turned: np.ndarray) -> np.ndarray:
    """Inner product of each turned unit vector with the unit vector of its signs."""
    return np.abs(turned).sum(1) / np.sqrt(turned.shape[1])


def estimates(turned: np.ndarray, factor: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased estimates of the inner products of rows i and j, and their standard deviations."""
    size = turned.shape[1]
    signs = np.where(turned[i] > 0, 1, -1).astype(turned.dtype)
    inner = np.einsum("ab,ab->a", signs, turned[j]) / np.sqrt(size) / factor[i]
    return inner, np.sqrt((1 - np.minimum(factor[i], 1) ** 2) / max(size - 1, 1)) / factor[i]


def _matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    column = table["vector"]
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _units(rows: np.ndarray) -> np.ndarray:
    scaled = rows / np.abs(rows).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def vector_links(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(rep, links, root): for distinct vectors, the copies linked to each and a linked row.

    ``vectors`` has ``rep`` (a unique long), ``copies``, ``label`` and
    ``vector`` (finite and not zero).  A pair met in several buckets counts in
    the first of its slices only.  A row says how many copies one group of a
    bucket links to ``rep``, and the least row of that group reached by links.
    """

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                found = slice_keys(_units(_matrix(own)))
                for at in range(SLICES):
                    head = [own[c] for c in ("rep", "copies", "label", "vector")]
                    tail = [pa.array(np.full(len(found), at, np.int32)), pa.array(np.full(len(found), size, np.int32)), pa.array(found[:, at])]
                    yield pa.RecordBatch.from_arrays(head + tail, ["rep", "copies", "label", "vector", "slice", "size", "key"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_groups(batches, ["size", "bucket", "low", "high"]):
            sizes = table["size"].to_numpy()
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                yield linked(table.slice(at[0], len(at)), ends[at] - at[0])

    def linked(table: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
        units = _units(_matrix(table))
        turned = (units @ rotations(units.shape[1], units.shape[1])).astype(np.float32)
        factor, own = factors(turned), slice_keys(units)
        rep, copies, part = (table[c].to_numpy() for c in ("rep", "copies", "slice"))
        label = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        counts, left, right = np.zeros(len(rep), np.int64), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for i, j in pairs_in_groups(ends):
            fit = compared(table, i, j) & (label[i] == label[j]) & (part[i] == part[j])
            i, j = i[fit], j[fit]
            inner, deviation = estimates(turned, factor, i, j)
            maybe = inner + DEVIATIONS * deviation >= min_cosine
            i, j = i[maybe], j[maybe]
            near = np.einsum("ab,ab->a", units[i], units[j]) >= min_cosine
            i, j = i[near], j[near]
            first = (own[i] == own[j]).argmax(1) == part[i]
            i, j = i[first], j[first]
            np.add.at(counts, i, copies[j])
            np.add.at(counts, j, copies[i])
            left.append(i)
            right.append(j)
        root = least_linked(len(rep), np.concatenate(left), np.concatenate(right))
        some = counts > 0
        return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (rep, counts, rep[root])], ["rep", "links", "root"])

    kind = vectors.schema["vector"].dataType.simpleString()
    schema = f"rep long, copies long, label string, vector {kind}, slice int, size int, key long"
    rows = vectors.mapInArrow(keys, schema).withColumn("bucket", F.xxhash64("label", "size", "slice", "key"))
    return block_pairs(rows.drop("key"), "rep", first=("size",)).mapInArrow(compare, "rep long, links long, root long")


def near_duplicate_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding, label).

    Vectors of equal labels are linked if their cosine is ``min_cosine`` or
    more.  A null label, and a vector that is null, empty, zero or has a null
    or non-finite component, links with nothing.  Exact copies are compared as
    one vector.  ``component_id`` is the least ``vec_id`` reached by links.
    Rows that repeat a ``vec_id`` count as vectors of their own.
    """
    vector = F.col("embedding")
    usable = (
        F.col("label").isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("string"),
        F.when(usable, vector).alias("vector"),
    )
    good = rows.where("vector is not null").withColumn("mark", F.xxhash64("label", "vector"))
    distinct = good.groupBy("mark", "label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = stored(distinct.withColumn("rep", F.monotonically_increasing_id()), "vectors")
    links = stored(vector_links(classes.select("rep", "copies", "label", "vector"), min_cosine), "vector_links")
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    roots = component_roots(links.select(F.col("rep").alias("src"), F.col("root").alias("dst")))
    known = (
        classes.join(counts, "rep", "left")
        .join(roots.withColumnRenamed("node", "rep"), "rep", "left")
        .withColumn("component", F.coalesce("component", "rep"))
    )
    least = known.groupBy("component").agg(F.min("first").alias("component_id"))
    found = known.join(least, "component").select(
        "mark", "label", "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    alone = rows.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    together = good.join(found, ["mark", "label", "vector"]).select("vec_id", "n_links", "component_id")
    return together.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links, component and kept flag of every embedding."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
