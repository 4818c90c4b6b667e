"""Removed passages against looking up every string of 100 bytes."""

import random

import pyarrow as pa
import pytest

from trendstar.llm import repeated_text as repeats


def _plain(texts):
    seen, out = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(part)
        out[doc_id] = bytes(c for c, g in zip(data, gone) if not g), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
    return out


@pytest.mark.parametrize("shard_rows", [20_000, 3])
def test_removed_bytes_match_a_plain_search(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(repeats, "SHARD_ROWS", shard_rows)
    rng = random.Random(9)
    draw = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    passages = [draw(n) for n in (90, 99, 100, 101, 130, 400, 1500)] + ["ab" * 200, "x" * 300]
    texts = {0: None, 1: "", 2: "short", 3: passages[5], 4: passages[5], 5: "x" * 5000}
    for k in range(6, 150):
        texts[k] = "".join(x for _ in range(rng.randrange(4)) for x in (draw(rng.randrange(150)), rng.choice(passages)))
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, kept string").repartition(5)
    got = {r.doc_id: (bytes(r.kept), len(r.spans)) for r in repeats.without_repeats(frame).collect()}
    assert got == _plain(texts)


def test_no_documents_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert repeats.without_repeats(spark.createDataFrame([], schema)).count() == 0
    text = "".join(random.Random(1).choices("abcdef", k=300))
    rows = repeats.without_repeats(spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], schema)).collect()
    assert sorted((r.doc_id or 9, len(r.kept)) for r in rows) == [(1, 300), (1, 300), (2, 0), (9, 0)]


def test_surroundings_spread_over_shards_and_batches(monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_ROWS", 3)
    # (anchor, digest, key): one anchor with one digest, one with two, one with seven, some repeated.
    rows = [(1, 1, k) for k in range(4)] + [(2, 1, 0), (2, 1, 5), (2, 2, 3)] + [(3, d, k) for d in range(7) for k in (1, 2)] + [(4, 1, 1)]
    for size in (1, 2, 5, 100):
        batches = [
            pa.RecordBatch.from_pylist([{"key": k, "mark": 0, "anchor": a, "digest": 10 * a + d, "known": False} for a, d, k in rows[i : i + size]])
            for i in range(0, len(rows), size)
        ]
        got = sorted((r["digest"], r["key"], r["shard"]) for b in repeats._settle(iter(batches)) for r in b.to_pylist())
        copies = [(11, k, -1) for k in (1, 2, 3)] + [(21, 5, -1)] + [(30 + d, 2, -1) for d in range(7)]
        # A group that ends within the batch is small enough for one shard.
        spread = [(30 + d, 1, 0 if size == 100 else 1 + d // 3) for d in range(7)]
        assert got == sorted([*copies, (21, 0, 0), (22, 3, 0), *spread])


def test_texts_longer_than_a_segment(monkeypatch):
    text = bytes(random.Random(3).choices(range(97, 123), k=2000))
    monkeypatch.setattr(repeats, "SEGMENT", 300)
    _, _, first, last = repeats.text_anchors(text)
    assert [s for a, b in zip(first, last) for s in range(a, b + 1)] == list(range(1901))
