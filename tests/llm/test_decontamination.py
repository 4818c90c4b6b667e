"""Benchmark hits against looking for every window at every place."""

import random
import re

from trendstar.llm import decontamination as clean

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _plain(text, items):
    words, hit, met = _words(text), set(), set()
    for item_id, item in items:
        item = _words(item)
        size = min(13, len(item))
        windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                hit.update(range(at, at + size))
                met.add(item_id)
    return len(words), sorted(hit), sorted(x for x in met if x is not None)


def test_hits_match_a_plain_search(spark, monkeypatch):
    rng = random.Random(3)
    draw = lambda n: " ".join(rng.choice(["De", "la", "über", "x1", "on", "É", "zz"]) for _ in range(n))
    items = [(f"i{k}", draw(rng.choice([3, 12, 13, 14, 40]))) for k in range(30)]
    items += [("none", None), ("empty", " .!"), (None, draw(15)), ("i1", draw(20)), ("i1", draw(20))]
    docs = [(0, None), (1, ""), (2, "...")]
    for k in range(3, 120):
        parts = [draw(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            words = (rng.choice(items)[1] or "").split()
            parts += ["_".join(words[rng.randrange(3) :]).upper() if rng.random() < 0.3 else ", ".join(words), draw(rng.randrange(30))]
        docs.append((k, " ".join(parts)))
    docs.append((500, "word " * 100_000 + items[4][1]))
    frame = spark.createDataFrame([(*d, "x", 7) for d in docs], "doc_id long, text string, items string, n_words int")
    bench = spark.createDataFrame(items, "item_id string, text string")
    expected = {d: _plain(t, items) for d, t in docs}
    for size in (4_000_000, 400):
        monkeypatch.setattr(clean, "BLOCK_BYTES", size)
        got = {r.row.doc_id: (r.n_words, r.hits, r.items) for r in clean.benchmark_hits(frame, bench).collect()}
        assert got == expected
    kept = clean.drop_contaminated(frame, bench)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, (n, hit, _) in expected.items() if not hit or 20 * len(hit) < n}


def test_no_documents_or_items(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id string, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert clean.benchmark_hits(none, items).count() == 0
    assert [tuple(r)[1:] for r in clean.benchmark_hits(one, items).collect()] == [(2, [], [])]
