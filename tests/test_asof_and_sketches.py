import datetime as dt
import random


from trendstar.operators.asof import asof_lookup
from trendstar.operators.sketches import bottom_k, jaccard_from_bottom_k


def test_asof_matches_brute_force(spark):
    rnd = random.Random(7)
    day0 = dt.date(2024, 9, 1)
    # One hot key with many left rows, a key with no snapshots, and keys with gaps.
    left = [(k, day0 + dt.timedelta(days=rnd.randrange(30)), i) for i, k in
            enumerate(["hot"] * 300 + [rnd.choice(["a", "b", "none"]) for _ in range(200)])]
    right = {}
    for k in ["hot", "a", "b"]:
        for d in rnd.sample(range(30), 8):
            right[(k, day0 + dt.timedelta(days=d))] = rnd.randrange(1000)
    ldf = spark.createDataFrame(left, "key string, day date, id int")
    rdf = spark.createDataFrame([(k, d, v) for (k, d), v in right.items()], "key string, snap date, value int")
    got = {r["id"]: (r["snap"], r["value"]) for r in asof_lookup(ldf, rdf, "key", "day", "snap", ["value"]).collect()}
    assert len(got) == len(left)
    for k, d, i in left:
        cands = [(s, v) for (kk, s), v in right.items() if kk == k and s <= d]
        want = max(cands) if cands else (None, None)
        assert got[i] == want


def test_bottom_k_jaccard_exact_for_small_sets_and_close_for_large(spark):
    rnd = random.Random(3)
    universe = [f"v{i}" for i in range(20000)]
    sets = {
        "A": set(rnd.sample(universe, 5000)),
        "B": set(rnd.sample(universe, 5000)),
        "C": set(universe[:50]),
        "D": set(universe[25:75]),
    }
    rows = [(g, v) for g, s in sets.items() for v in s]
    df = spark.createDataFrame(rows, "g string, v string")
    for k, tol in [(100000, 0.0), (1024, 0.05)]:
        est = {(r["g_a"], r["g_b"]): r["jaccard"] for r in jaccard_from_bottom_k(bottom_k(df, "g", "v", k), "g").collect()}
        for a in sets:
            for b in sets:
                if a < b:
                    exact = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
                    assert abs(est.get((a, b), 0.0) - exact) <= tol + 1e-12, (a, b, k)
