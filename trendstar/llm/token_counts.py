"""Token counts of whole texts, mostly without merging.

The vocabulary has no token with a blank after another sign, so merges never
cross the start of a word and a text can be counted word by word.  Which
vocabulary strings encode alone as one token is settled once per task by
encoding them.  Those words count as one at once; the tokenizer merges only the
others, once for each distinct word that a worker remembers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.tables import read_table

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
#: How sentencepiece writes a blank.
BLANK = "▁"
#: Distinct words a worker remembers at a time, and the longest of them.
REMEMBERED = 300_000
LONGEST = 100


class WordCounts(dict):
    """Tokens of each word, where a word stands for itself after one blank."""

    def __init__(self, path: str):
        import sentencepiece

        self.tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.tokenizer.id_to_piece(k) for k in range(self.tokenizer.get_piece_size())]
        self.separable = not any(re.search(f"[^{BLANK}]{BLANK}", p) for p in pieces)
        words = [p[1:] for p in pieces if re.fullmatch(f"{BLANK}[^{BLANK}]+", p)]
        found = self.tokenizer.encode(words, num_threads=1)
        self.single = {w: 1 for w, ids in zip(words, found) if len(ids) == 1}
        super().__init__(self.single)

    def __missing__(self, word: str) -> int:
        count = len(self.tokenizer.encode(word)) if word else len(self.tokenizer.encode("a ")) - 1
        if len(word) <= LONGEST:
            if len(self) >= REMEMBERED:
                self.clear()
                self.update(self.single)
            self[word] = count
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; null and empty texts have none."""
        if not text:
            return 0
        if not self.separable:
            return len(self.tokenizer.encode(text))
        text = text.replace(BLANK, " ")
        if "  " in text or text[0] == " " or text[-1] == " ":
            words = [w[1:] for w in re.findall(" +[^ ]*", f" {text}")]
        else:
            words = text.split(" ")
        return sum(map(self.__getitem__, words))


@cache
def _counts(path: str) -> WordCounts:
    return WordCounts(path)


def token_counts(documents: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every row; a null text counts as empty.

    ``model_path`` is a sentencepiece model that every executor can open.  No
    begin, end or other special tokens are added.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(model_path)
        for batch in batches:
            tokens = np.fromiter((counts.count(x.as_py()) for x in batch["text"]), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_tokens long"
    )


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context limit."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    return token_counts(read_table(spark, root, "documents"), path).withColumn("over_limit", F.col("n_tokens") > LIMIT)
