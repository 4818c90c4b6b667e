"""Vector links against comparing all pairs."""

import numpy as np

from trendstar.llm import rotation_codes as codes


def _expected(rows):
    good = {}
    for vec_id, vector, label in rows:
        ok = label is not None and vector and all(x is not None and np.isfinite(x) for x in vector) and any(vector)
        good[vec_id] = np.array(vector, float) / np.linalg.norm(np.array(vector, float)) if ok else None
    label = {r[0]: r[2] for r in rows}
    near = {
        a: {b for b in good if a != b and good[a] is not None and good[b] is not None and label[a] == label[b]
            and len(good[a]) == len(good[b]) and good[a] @ good[b] >= 0.93}
        for a in good
    }
    root = {a: a for a in good}
    for _ in good:
        root = {a: min([root[a], *(root[b] for b in near[a])]) for a in good}
    return {a: (len(near[a]), root[a], root[a] == a) for a in good}


def test_estimates_are_unbiased_and_within_their_bounds():
    rng = np.random.default_rng(4)
    a = rng.standard_normal((2000, 64))
    b = a + 0.5 * rng.standard_normal((2000, 64))
    units = codes._units(np.vstack([a, b]))
    turned = units @ codes.rotations(64, 64)
    i, j = np.arange(2000), np.arange(2000, 4000)
    got, deviation = codes.estimates(turned, codes.factors(turned), i, j)
    error = got - (units[i] * units[j]).sum(1)
    assert abs(error.mean()) < 0.01
    assert (np.abs(error) <= codes.DEVIATIONS * deviation).all()


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 64))
    rows = []
    for i in range(600):
        near = base[i % 40] + rng.choice([0.0, 0.05, 0.1]) * rng.standard_normal(64)
        rows.append((i, near.astype(np.float32).tolist(), int(i % 2)))
    rows += [(600, None, 1), (601, [0.0] * 64, 1), (602, [None] + [1.0] * 63, 1), (603, [float("nan")] + [1.0] * 63, 1),
             (604, rows[0][1], None), (605, [], 1), (606, [1.0, 2.0], 1), (607, [1.0, 2.0], 1), (608, [float("inf")] * 64, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "'x' AS bucket", "1 AS rep")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in codes.near_duplicate_vectors(frame).collect()}
    assert got == _expected(rows)


def test_no_vectors_and_repeated_rows(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert codes.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    twice = spark.createDataFrame([(1, [1.0, 2.0], 0)] * 3, schema)
    assert [tuple(r) for r in codes.near_duplicate_vectors(twice).collect()] == [(1, 2, 1, True)] * 3
