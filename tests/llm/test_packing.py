"""Packed sequences give back every token once, with little padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from trendstar.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


def _check(rows, texts):
    whole = Tokenizer.from_file(PATH)
    ids = {i: whole.encode(t or "", add_special_tokens=False).ids + [2] for i, t in texts.items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.doc_tokens == len(ids[r.doc_id])
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes()
        assert len(part) == 4 * r.length and zlib.crc32(part) == r.ids_crc32
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for own, total in [(p, len(ids[i])) for i, p in pieces.items()] + [(s, None) for s in sequences.values()]:
        end = 0
        for start, length in sorted(own):
            assert start == end
            end += length
        assert end == total if total else end <= 4096
    assert pieces.keys() == ids.keys()
    return sum(map(len, ids.values())) / (4096 * len(sequences))


def test_every_token_lies_in_one_place(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    rows = packing.pack_documents(documents, PATH).collect()
    assert _check(rows, {r.doc_id: r.text for r in documents.collect()}) > 0.99


def test_odd_texts(spark):
    rng = random.Random(5)
    odd = [None, "", " \n", "<|endoftext|> x<|startoftext|>y", "it's I'LL 12a", "İstanbul ŒUVRE ŉ ſ", "é é", "a\x1cb c", "x" * 9000, "word " * 9000]
    odd += ["".join(rng.choice(" aB'tsé.,1\n\t中😀_") for _ in range(rng.randrange(40))) for _ in range(2000)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd)], "doc_id long, text string, length string")
    _check(packing.pack_documents(frame, PATH).collect(), dict(enumerate(odd)))


def test_sequences_hold_the_ids(spark):
    texts = {1: "one two three", 2: None, 3: "many " * 5000}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    packed = packing.pack_documents(frame, PATH)
    got = packing.sequence_ids(frame, packed, PATH).collect()
    whole = Tokenizer.from_file(PATH)
    expected = sorted(k for t in texts.values() for k in whole.encode(t or "", add_special_tokens=False).ids + [2])
    assert sorted(k for r in got for k in r.ids) == expected


def test_plans_use_each_piece_once_and_fill_sequences():
    rng = np.random.default_rng(6)
    for lengths in (rng.integers(1, 4096, 200_000), np.full(1000, 10), rng.geometric(1 / 300, 50_000).clip(1, 4096), np.array([4096, 4095, 1])):
        histogram = np.bincount(lengths, minlength=4097)
        used, count = np.zeros_like(histogram), 0
        for times, parts in packing.plan(histogram):
            assert sum(n * c for n, c in parts.items()) <= 4096
            count += times
            for n, c in parts.items():
                used[n] += times * c
        assert (used == histogram).all() and lengths.sum() / (4096 * count) > (0.98 if len(lengths) > 1000 else 0.8)


def test_no_documents_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert packing.pack_documents(spark.createDataFrame([], schema), PATH).count() == 0
    twice = packing.pack_documents(spark.createDataFrame([(1, "a b")] * 3, schema), PATH).collect()
    assert sorted(r.offset for r in twice) == [0, 3, 6]
