"""Fingerprint links against comparing all pairs."""

import random

import numpy as np
import xxhash

from trendstar.llm import simhash


def _plain(text, n=3):
    words = (text or "").encode().translate(simhash.LOWER).split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(prints, bits=2):
    root = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_segments_within_two_bits_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 3000)
    flips = np.array([(1 << a) | (1 << b) for a, b in rng.integers(0, 23, (3000, 2))])
    a, b = simhash.codeword_indices(words), simhash.codeword_indices(words ^ flips)
    assert all(set(x) & set(y) for x, y in zip(a, b))
    assert {len(set(x)) for x in a} == {1, 6}


def test_keys_find_every_pair_within_two_bits():
    rng = random.Random(2)
    for _ in range(2000):
        x = rng.getrandbits(64)
        y = x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
        rows, keys = simhash.golay_keys(np.array([x, y], np.uint64))
        assert set(keys[rows == 0]) & set(keys[rows == 1])


def test_links_match_all_pairs(spark):
    rng = random.Random(3)
    base = [[rng.choice("abcdefghij") + str(rng.randrange(30)) for _ in range(200)] for _ in range(6)]
    rows = []
    for i in range(60):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(200)] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(100, None), (101, ""), (102, " \t\n"), (103, "Two words"), (104, "two  WORDS"), (105, "É é"), (106, "\x00 x y " * 4000)]
    frame = spark.createDataFrame([(i, t, "made up") for i, t in rows], "doc_id long, text string, bucket string")
    got = {r.doc_id: r for r in simhash.near_duplicates(frame).collect()}
    prints = {i: _plain(t) for i, t in rows}
    assert {i: r.simhash % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == _components(prints)


def test_large_bucket_is_compared_in_blocks(spark):
    prints = [(0b1 << a) ^ (0b1 << b) for a in range(60) for b in range(a)]
    frame = spark.createDataFrame([(p,) for p in prints], "simhash long")
    rows = frame.selectExpr("1L AS bucket", "simhash")
    from trendstar.llm.groups import block_pairs

    dealt = block_pairs(rows, "simhash", block_rows=200)
    met = dealt.groupBy("low", "high").count().collect()
    assert max(r["count"] for r in met) < 600 and len(met) == 45
    from trendstar.operators.graph import component_roots

    assert {r.component for r in component_roots(simhash.print_links(frame)).collect()} == {min(prints)}


def test_no_documents_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(none).count() == 0
    twice = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d")], "doc_id long, text string")
    assert [r.component_id for r in simhash.near_duplicates(twice).collect()] == [1, 1, 1]
