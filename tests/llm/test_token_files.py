"""Token files: round trip against encoding whole texts."""

import os
import random
import string

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from trendstar.llm import token_files as files
from trendstar.session import new_run_dir

PATH = os.path.join(os.environ["TOKENIZER_DIR"], files.TOKENIZER)


def _texts():
    rng = random.Random(8)
    odd = [None, "", " ", "  ", "   ", "a  b", "a   b", " a", "a ", "a  ", "a\n b", "a \n b", "\n  b", "a \n\tb", "x  y", "\x1c a", "it's I'll",
           "<|endoftext|>", "a <|endoftext|> b", "a\x00b", "é ﬁ 　   x", "😀 " * 50, "x" * 20_000, "word " * 20_000]
    return odd + ["".join(rng.choice("  ab\n\r\t{}();.é▁中'1") for _ in range(rng.randrange(60))) for _ in range(2000)]


def test_files_hold_the_ids_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(files, "REMEMBERED", 100)
    whole = Tokenizer.from_file(PATH)
    rows = [(3 * k, t, "x") for k, t in enumerate(_texts())]
    rows += [(9, rows[3][1], "y"), (None, "no id", "x")]
    random.Random(1).shuffle(rows)
    index = files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string, file string"), new_run_dir(spark, "files"), PATH)
    starts = {(r.part, r.volume): r.start for r in files.file_starts(index).collect()}
    got = sorted(
        (starts[r.part, r.volume] + r.before, r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in files.read_token_files(index).collect()
    )
    assert len(got) == len(rows)
    at, last = 0, -1
    texts = {}
    for doc_id, text, _ in rows:
        texts.setdefault(doc_id, []).append(text)
    for start, doc_id, ids in got:
        assert start == at and (doc_id is None) == (at == 0) and (doc_id or 0) >= last
        assert ids in [whole.encode(t or "", add_special_tokens=False).ids + [files.END_ID] for t in texts[doc_id]]
        at, last = at + len(ids), doc_id or 0


def test_a_word_is_encoded_once_whatever_marks_follow():
    ids = files.ChunkIds(PATH)
    text = "".join(f"word{mark}word\n" for mark in string.punctuation)
    assert ids.encode(pa.array([text])) == [np.array(ids.tokenizer.encode(text).ids, "<u4").tobytes()]
    marks = [m for m in string.punctuation if m != "'"]
    assert sorted(ids.chunks.to_pylist()) == sorted(c.encode() for c in ["word", "'word", "\n", *marks])


def test_chunks_give_the_ids_of_whole_texts():
    # Made up: letters, digits, marks and white space within and beyond ASCII, in any order.
    rng, chars = random.Random(3), "  \n\tab1.'’sé中Ж٣½\x1c\x85\xa0\u2003\u3000"
    texts = ["".join(rng.choice(chars) for _ in range(rng.randrange(30))) for _ in range(20_000)]
    ids = files.ChunkIds(PATH)
    whole = ids.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    assert ids.encode(pa.array(texts)) == [np.array(e.ids, "<u4").tobytes() for e in whole]


def test_a_file_opens_at_one_frame_and_shows_damage(tmp_path):
    out = files.FrameWriter(f"{tmp_path}/new/a.zst")
    data = [np.arange(k, dtype="<u4").tobytes() for k in (5, 0, 3000)]
    assert [out.add(d) for d in data] == [0, 1, 2]
    out.close()
    reader = files.FrameReader(out.uri)
    assert reader.read(2) == data[2] and reader.read(1) == b"" and reader.before.tolist() == [0, 5, 5] and reader.ids == 3005
    packed = bytearray(open(out.uri, "rb").read())
    plain = zstandard.ZstdDecompressor().stream_reader(bytes(packed), read_across_frames=True).read()
    assert plain == b"".join(data)
    packed[int(reader.offsets[2]) - 1] ^= 1
    packed[int(reader.offsets[1]) - 1] ^= 1  # the last byte of the first frame's ids
    open(out.uri, "wb").write(packed)
    with pytest.raises((ValueError, zstandard.ZstdError)):
        files.FrameReader(out.uri).read(0)


def test_no_documents(spark):
    index = files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), new_run_dir(spark, "files"), PATH)
    assert files.read_token_files(index).join(files.file_starts(index), ["part", "volume"]).count() == 0
