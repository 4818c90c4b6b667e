"""A hash tree over a document table, with an inclusion proof for every row.

Each source has a tree over its documents in id order, and one more tree joins
the sources.  A node is the hash of up to ``FAN_OUT`` nodes below it.  Of the
levels, only every ``kept_every``-th is stored.  The levels between are made again
from the stored ones, one aligned subtree at a time, when the tree grows and when
proofs are taken; they are not kept.  A subtree has at most
``FAN_OUT ** kept_every`` stored nodes, so no task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.operators.dimensions import number_in_buckets
from trendstar.session import stored
from trendstar.tables import read_table

FAN_OUT = 16
KEPT_EVERY = 3
#: What a document's hash covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The siblings left and right of a node, from its own level to the root.
PATH = "before array<string>, after array<string>"


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_hash(*fields: Column) -> Column:
    """Hash of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _levels(nodes: list[str], size: int, kept_every: int) -> list[list[str]]:
    """The nodes of a subtree and the levels above them, up to the next stored one or the root.

    ``size`` is the number of nodes that the whole tree has at the first level.
    """
    levels = [nodes]
    while len(levels) <= kept_every and size > 1:
        below = levels[-1]
        levels.append([_hash("".join(below[k : k + FAN_OUT])) for k in range(0, len(below), FAN_OUT)])
        size = -(-size // FAN_OUT)
    return levels


def _sides(level: list[str]) -> list[tuple[str, str]]:
    """What stands left and right of each node in its run."""
    out = []
    for start in range(0, len(level), FAN_OUT):
        run = level[start : start + FAN_OUT]
        out += [("".join(run[:k]), "".join(run[k + 1 :])) for k in range(len(run))]
    return out


def _paths(nodes: list[str], size: int, kept_every: int) -> Iterator[list[tuple[str, str]]]:
    """For each node of a subtree, its siblings from its level to below the subtree's top."""
    sides = [_sides(level) for level in _levels(nodes, size, kept_every)[:-1]]
    for k in range(len(nodes)):
        yield [level[k // FAN_OUT**height] for height, level in enumerate(sides)]


def _climb(nodes: DataFrame, kept_every: int) -> DataFrame:
    """The next stored level: one node for each subtree."""
    kind = nodes.schema["tree"].dataType.simpleString()
    subtree = FAN_OUT**kept_every

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        size = table["size"][0].as_py()
        top = _levels(table["digest"].to_pylist(), size, kept_every)[-1][0]
        columns = [table["tree"].slice(0, 1), [-(-size // subtree)], [table["position"][0].as_py() // subtree], [top]]
        return pa.table(columns, ["tree", "size", "position", "digest"])

    return (
        nodes.select("tree", "size", "position", "digest")
        .groupBy("tree", F.floor(F.col("position") / subtree))
        .applyInArrow(run, f"tree {kind}, size long, position long, digest string")
    )


@dataclass
class Forest:
    """Stored levels of hash trees, from the leaves to one root for each ``tree``."""

    levels: list[DataFrame]
    kept_every: int

    @property
    def roots(self) -> DataFrame:
        return self.levels[-1].select("tree", "digest")


def grow(leaves: DataFrame, order: list[str], kept_every: int = KEPT_EVERY) -> Forest:
    """Build one tree over the leaves (``tree``, ``digest``, further columns) of each ``tree`` value.

    Leaves are numbered in ``order``; those that tie must be alike.
    """
    spread = leaves.repartitionByRange("tree", *order).withColumn("_part", F.spark_partition_id())
    numbered = number_in_buckets(
        stored(spread, "ordered_leaves"), ["tree", "_part"], [F.col(c) for c in order], -1, "position", restart=["tree"]
    ).drop("_part")
    sizes = numbered.groupBy(F.col("tree").alias("_tree")).agg(F.count("*").alias("size"))
    levels = [stored(numbered.join(sizes, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree"), "tree_level")]
    size = levels[0].agg(F.max("size")).first()[0] or 0
    while size > 1:
        levels.append(stored(_climb(levels[-1], kept_every), "tree_level"))
        size = -(-size // FAN_OUT**kept_every)
    return Forest(levels, kept_every)


def _descend(nodes: DataFrame, above: DataFrame, kept_every: int, columns: str, rows) -> DataFrame:
    """Meet the subtrees of a stored level with the proofs of the nodes above them.

    ``rows(nodes, paths, parent)`` gives the ``columns`` of a subtree's nodes.
    """

    def run(own: pa.Table, parents: pa.Table) -> pa.Table:
        own, (parent,) = own.sort_by("position"), parents.to_pylist()
        upper = list(zip(parent["before"], parent["after"]))
        size = own["size"][0].as_py()
        paths = (path + upper for path in _paths(own["digest"].to_pylist(), size, kept_every))
        return rows(own, paths, parent)

    subtree = F.floor(F.col("position") / FAN_OUT**kept_every)
    return nodes.groupBy("tree", subtree).cogroup(above.groupBy("tree", "position")).applyInArrow(run, columns)


def prove(forest: Forest, above: DataFrame, columns: str, rows) -> DataFrame:
    """Take the proof of every leaf, from the roots down.

    ``above`` has for each tree its ``tree``, ``position`` 0, the path from its
    root on (``PATH``), ``subroot`` and ``root``.  ``rows`` turns each subtree of
    leaves and their paths into rows of ``columns`` (see ``_descend``).
    """

    def inner(own: pa.Table, paths, parent: dict) -> pa.Table:
        sides = [list(zip(*path)) or [(), ()] for path in paths]
        same = [pa.array([parent[c]] * len(own), pa.string()) for c in ("subroot", "root")]
        path = [pa.array([s[k] for s in sides], pa.list_(pa.string())) for k in (0, 1)]
        return pa.table([own["tree"], own["position"], *path, *same], ["tree", "position", "before", "after", "subroot", "root"])

    kind = above.schema["tree"].dataType.simpleString()
    for level in forest.levels[-2:0:-1]:
        found = _descend(level, above, forest.kept_every, f"tree {kind}, position long, {PATH}, subroot string, root string", inner)
        above = stored(found, "tree_proofs")
    return _descend(forest.levels[0], above, forest.kept_every, columns, rows)


def _whole_path(own: pa.Table, paths, parent: dict) -> pa.Table:
    """The leaves of the tree of trees, each with its path as the start for its own tree."""
    sides = [list(zip(*path)) or [(), ()] for path in paths]
    path = [pa.array([s[k] for s in sides], pa.list_(pa.string())) for k in (0, 1)]
    zeros, root = pa.array([0] * len(own), pa.int64()), pa.array([parent["root"]] * len(own), pa.string())
    return pa.table([own["name"], zeros, *path, own["digest"], root], ["tree", "position", "before", "after", "subroot", "root"])


def _audit(own: pa.Table, paths, parent: dict) -> pa.Table:
    """Fold what each document hashes to now with the stored siblings."""
    proofs, folded = [], []
    for node, path in zip(own["found"].to_pylist(), paths):
        proofs.append(_hash("".join([before + after for before, after in path])))
        for before, after in path:
            node = _hash(before + node + after)
        folded.append(node)
    same = [pa.array([parent[c]] * len(own), pa.string()) for c in ("subroot", "root")]
    return pa.table(
        [own["doc_id"], own["digest"], *same, pa.array(proofs, pa.string()), pa.array(folded, pa.string())],
        ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"],
    )


def audit_documents(documents: DataFrame, found: Column | None = None, kept_every: int = KEPT_EVERY) -> DataFrame:
    """Hash a document table and check every row against its proof.

    One row per document: ``doc_id``, its hash (``leaf``), the root of its source
    (``subroot``) and of the table (``root``), the hash of its proof
    (``proof_sha256``), the root that its present hash leads to
    (``folded_root``), and whether that is ``root`` (``verified``).

    ``found`` is a document's present hash, by default the one that the tree is
    built from.  Nulls are values of their own, a null source too.  Rows that
    repeat are leaves of their own; of rows with one id, the order is by hash.
    """
    leaf = row_hash(*[F.col(c) for c in FIELDS])
    kind = documents.schema["doc_id"].dataType.simpleString()
    leaves = documents.select(
        F.col("source").cast("string").alias("tree"), "doc_id", leaf.alias("digest"), (leaf if found is None else found).alias("found")
    )
    sources = grow(stored(leaves, "leaves"), ["doc_id", "digest", "found"], kept_every)
    table = grow(sources.roots.select(F.lit(0).alias("tree"), F.col("tree").alias("name"), "digest"), ["name"], kept_every)
    empty = F.array().cast("array<string>")
    top = table.roots.select(
        "tree", F.lit(0).cast("long").alias("position"), empty.alias("before"), empty.alias("after"),
        F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
    )
    above = stored(prove(table, top, f"tree string, position long, {PATH}, subroot string, root string", _whole_path), "tree_proofs")
    columns = f"doc_id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return prove(sources, above, columns, _audit).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proof of every document, checked against a copy of the table in which a fifth of the texts were lower-cased."""
    small, large = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    text = F.when(altered, F.translate("text", large, small)).otherwise(F.col("text"))
    found = row_hash(*[text if c == "text" else F.col(c) for c in FIELDS])
    return audit_documents(read_table(spark, root, "documents"), found)
