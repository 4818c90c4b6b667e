"""Token counts against encoding whole texts."""

import os
import random

import sentencepiece

from trendstar.llm import token_counts as counts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], counts.MODEL)


def test_counts_match_whole_encoding(spark, sf01):
    rng = random.Random(4)
    odd = [None, "", " ", "  ", "a  b", " a", "a ", "\n \n", "▁x ▁ y▁", "<s> </s> <unk>x", "a\x00b", "é ﬁ 　   x", "😀 " * 50, "x" * 20_000]
    odd += ["".join(rng.choice(" ab\n\r\t{}();.é▁中") for _ in range(rng.randrange(60))) for _ in range(3000)]
    rows = [(i, t, "z") for i, t in enumerate(odd)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    documents = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text")
    whole = sentencepiece.SentencePieceProcessor(model_file=PATH)
    for table in (frame, documents):
        got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in counts.token_counts(table, PATH).collect()}
        texts = {r.doc_id: r.text or "" for r in table.collect()}
        assert got == {i: (len(t.encode()), len(whole.encode(t))) for i, t in texts.items()}


def test_no_documents(spark):
    assert counts.token_counts(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
