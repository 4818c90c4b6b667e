"""Hash trees against a plain recursive build."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trendstar.llm import hash_trees

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, digest string"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _hash(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _grow(nodes):
    """The root, and for each node its siblings up to the root and the way to fold it."""
    paths = [[] for _ in nodes]
    under = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        above, joined = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for k in range(len(run)):
                for leaf in under[start + k]:
                    paths[leaf].append((run[:k], run[k + 1 :]))
            above.append(_hash(*run))
            joined.append(sum(under[start : start + 16], []))
        nodes, under = above, joined
    return nodes[0], paths


def _expected(rows, now):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r))):
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    grown = {s: _grow([_leaf(r) for r in trees[s]]) for s in names}
    root, tops = _grow([grown[s][0] for s in names])
    out = []
    for name, top in zip(names, tops):
        for row, path in zip(trees[name], grown[name][1]):
            node = now(row)
            for before, after in path + top:
                node = _hash(*before, node, *after)
            proof = _hash(*[x for before, after in path + top for x in before + after])
            out.append((row[0], _leaf(row), grown[name][0], root, proof, node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("kept_every", [1, 3])
def test_proofs_match_a_plain_build(spark, kept_every):
    # With every level kept, a few hundred rows need several steps.
    rng = random.Random(2)
    counts = {"web": 300, None: 17, "": 16, "é": 1, "books": 33, "Z": 2}
    ids = iter(rng.sample(range(10_000), sum(counts.values())))
    rows = [
        (next(ids), source, rng.choice([None, "en"]), rng.choice([None, 5]), rng.choice([None, "", "Ab\n" * rng.randrange(9), "é中"]), "x", None)
        for source, count in counts.items() for _ in range(count)
    ]
    rows += [rows[0], (None, "web", None, None, "no id", "x", None)]
    rng.shuffle(rows)
    changed = F.col("text") == "Ab\nAb\n"
    text = F.when(changed, F.lit("changed")).otherwise(F.col("text"))
    found = hash_trees.row_hash(*[text if c == "text" else F.col(c) for c in hash_trees.FIELDS])
    got = hash_trees.audit_documents(spark.createDataFrame(rows, SCHEMA), found, kept_every).collect()
    now = lambda r: _leaf((*r[:4], "changed") if r[4] == "Ab\nAb\n" else r)
    want = _expected(rows, now)
    assert sorted(map(tuple, got), key=str) == want
    assert {w[-1] for w in want} == {True, False}


def test_one_row_and_none(spark):
    row = (1, "a", None, 2, "T", None, None)
    (got,) = hash_trees.audit_documents(spark.createDataFrame([row], SCHEMA)).collect()
    assert tuple(got) == (1, _leaf(row), _leaf(row), _leaf(row), _hash(), _leaf(row), True)
    assert hash_trees.audit_documents(spark.createDataFrame([], SCHEMA)).count() == 0
