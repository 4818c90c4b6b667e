"""Finding benchmark passages in documents by a prefix-filtered join.

An item is searched as windows of 13 words.  A document that holds a window
holds all its words, so one word of the window is enough to join on: the one
that is rarest in the documents.  Every place where a document has such a word
is lined up with its place in the item and extended to both sides.  The item
tells how far a match can reach (its length and the word's position in it), and
a run that covers a whole window is an exact occurrence.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.tables import read_table

WINDOW_WORDS = 13
#: A document is contaminated if at least one in so many of its words is hit.
ONE_IN = 20
#: Bytes of benchmark text that are searched for at a time.
BLOCK_BYTES = 4_000_000
#: A-Z to a-z, other ASCII signs but a-z and 0-9 to a blank; bytes of other letters stay.
FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)

Index = dict[bytes, list[tuple[int, int]]]


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def rarest_words(items: list[list[bytes]], counts: Counter, window: int = WINDOW_WORDS) -> Index:
    """(item, position) of the rarest word of every window, by word."""
    index: dict[bytes, set[tuple[int, int]]] = defaultdict(set)
    for k, words in enumerate(items):
        rank = [(counts[w], w, at) for at, w in enumerate(words)]
        for start in range(max(1, len(words) - window + 1) if words else 0):
            _, word, at = min(rank[start : start + window])
            index[word].add((k, at))
    return {w: sorted(places) for w, places in index.items()}


def occurrences(words: list[bytes], items: list[list[bytes]], index: Index, window: int = WINDOW_WORDS) -> Iterator[tuple[int, int, int]]:
    """(item, start, end) of runs of document words that cover a window of an item."""
    reached: dict[tuple[int, int], int] = {}
    for at in [at for at, w in enumerate(words) if w in index]:
        for k, place in index[words[at]]:
            shift = at - place
            if at < reached.get((k, shift), 0):
                continue
            item = items[k]
            low, high, left = place, place + 1, min(place, at)
            while left and item[low - 1] == words[low - 1 + shift]:
                low, left = low - 1, left - 1
            last = min(len(item), len(words) - shift)
            while high < last and item[high] == words[high + shift]:
                high += 1
            reached[k, shift] = high + shift
            if high - low >= min(window, len(item)):
                yield k, low + shift, high + shift


def _search(rows: DataFrame, documents: DataFrame, block: DataFrame) -> DataFrame:
    """Add the hits of one block of items (bounded by ``BLOCK_BYTES``) to each row."""
    found = block.collect()
    names, items = [r[0] for r in found], [words_of(r[1]) for r in found]
    vocabulary = frozenset(w for words in items for w in words)
    session = rows.sparkSession.sparkContext
    known = session.broadcast((names, items, vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(filter(known.value[2].__contains__, words_of(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    counted = documents.select(F.col("text").cast("string")).mapInArrow(count, "word binary, n long")
    counts = Counter({bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()})
    index = session.broadcast(rarest_words(items, counts))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, items, _ = known.value
        for batch in batches:
            sizes, hits, met = [], [], []
            for text, old_hits, old_met in zip(batch["row"].field("text"), batch["hits"], batch["items"]):
                words = words_of(text.as_py())
                own, places = set(old_met.as_py()), set(old_hits.as_py())
                for k, start, end in occurrences(words, items, index.value):
                    places.update(range(start, end))
                    if names[k] is not None:
                        own.add(names[k])
                sizes.append(len(words))
                hits.append(sorted(places))
                met.append(sorted(own))
            columns = [batch["row"], pa.array(sizes, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(met, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "n_words", "hits", "items"])

    return rows.mapInArrow(search, rows.schema)


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(row, n_words, hits, items) for every row of ``documents``.

    ``row`` holds the document's own columns, ``hits`` the positions of words
    inside an occurrence of a benchmark window, ``items`` the ``item_id`` values
    (as strings) that occur.  An item of fewer words is one window; an item
    without words occurs nowhere.  An item without an id marks words but is not
    listed.  Null texts have no words.  The benchmark is searched in blocks of a
    bounded size, so it may be of any length.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    empty = F.array().cast("array<int>"), F.array().cast("array<string>")
    rows = documents.select(F.struct("*").alias("row"), F.lit(0).cast("long").alias("n_words"), empty[0].alias("hits"), empty[1].alias("items"))
    for k in range(blocks):
        rows = _search(rows, documents, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k))
    return rows


def contaminated() -> Column:
    """Whether a row of ``benchmark_hits`` has at least one hit word in twenty."""
    return (F.size("hits") > 0) & (ONE_IN * F.size("hits") >= F.col("n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are not contaminated, with all their columns."""
    return benchmark_hits(documents, benchmark).where(~contaminated()).select("row.*")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Hit words, items found and decision for every document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = benchmark_hits(documents, read_table(spark, root, "benchmark"))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
