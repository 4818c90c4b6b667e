"""Packing documents into training sequences by non-negative least squares.

Documents are cut only where they exceed a sequence.  How many pieces there are
of each length is a histogram of at most ``SEQUENCE`` entries, however many
documents there are.  Shallow combinations of two to four lengths that fill a
sequence exactly are enumerated, and non-negative least squares finds how often
to repeat each so that together they use up the histogram.  The counts are
rounded down and the few pieces left are packed greedily, largest first.  The
resulting plan is a small table; every piece finds its place in it by its length
and its rank among pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.session import stored
from trendstar.tables import read_table

SEQUENCE = 4096
TOKENIZER = "word_bpe_49k.json"
#: Id that ends every document.
END_ID = 2
#: Partner lengths tried for each length, and steps of the least-squares solver.
PARTNERS = 12
STEPS = 150
#: Pieces that are ranked in one group at most, if hashes are even.
RANKED_TOGETHER = 1_000_000
#: Words and parts of words that a worker remembers.
REMEMBERED = 400_000
REMEMBERED_PARTS = 1_000_000
#: Letters that lower-case and normalise on their own: ASCII to Latin Extended-A.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ſ]+)([.,]?)")


def _forget(known: dict, most: int) -> None:
    """Drop the later half of a full table: what was met first is most common."""
    if len(known) >= most:
        for key in list(islice(reversed(known), most // 2)):
            del known[key]


class WordIds(dict):
    """Token ids of each word between blanks, as little-endian 32-bit bytes.

    The tokenizer drops white space and no token spans it, so a text is the
    sequence of its words.  Plain words go straight to the merge model; any
    other is encoded by the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.parts: dict[str, bytes] = {}
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.signs = {b: 256 + k for k, b in enumerate(hidden)}

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            _forget(self.parts, REMEMBERED_PARTS)
            signs = part.encode().decode("latin-1").translate(self.signs)
            ids = self.parts[part] = np.array([t.id for t in self.tokenizer.model.tokenize(signs)], "<u4").tobytes()
        return ids

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word)
        if plain and len(lower := plain[1].lower()) == len(plain[1]):
            ids = self._part(lower) + self._part(plain[2]) if plain[2] else self._part(lower)
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        _forget(self, REMEMBERED)
        if len(word) < 100:
            self[word] = ids
        return ids

    def document(self, text: str | None) -> bytes:
        """Ids of a whole text (none if null) and the end id."""
        words = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words)) + END_ID.to_bytes(4, "little")


@cache
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def pieces(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, doc_tokens, start, length, ids_crc32): documents cut at every ``SEQUENCE`` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_path)
        for batch in batches:
            rows: list[tuple[int, int, int, int, int]] = []
            for at, text in enumerate(batch["text"]):
                ids = words.document(text.as_py())
                for start in range(0, len(ids), 4 * SEQUENCE):
                    part = ids[start : start + 4 * SEQUENCE]
                    rows.append((at, len(ids) // 4, start // 4, len(part) // 4, zlib.crc32(part)))
            own, *rest = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch["doc_id"].take(pa.array(own)), *map(pa.array, rest)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "doc_tokens", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {kind}, doc_tokens long, start long, length long, ids_crc32 long"
    )


def combinations(present: np.ndarray, size: int = SEQUENCE) -> np.ndarray:
    """Rows of up to four of the ``present`` lengths (0: none) that add up to ``size``."""
    there = np.zeros(size + 1, bool)
    there[present] = True
    there[0] = True
    partners = np.append(0, present[np.unique(np.linspace(0, len(present) - 1, PARTNERS).astype(int))])
    first, second, third = (x.ravel() for x in np.meshgrid(present, partners, partners, indexing="ij"))
    rest = size - first - second - third
    fits = (rest >= 0) & (second >= third)
    fits[fits] = there[rest[fits]]
    return np.unique(np.sort(np.stack([first, second, third, rest], 1)[fits], axis=1), axis=0)


def repeats(combos: np.ndarray, histogram: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Non-negative least squares: how often to use each combination to meet the histogram.

    Accelerated projected gradient; lengths that few pieces have weigh as much
    as common ones.
    """
    scale = 1 / np.sqrt(np.maximum(histogram, 1.0))
    scale[0] = 0
    goal = histogram * scale
    forward = lambda x: np.bincount(combos.ravel(), np.repeat(x, combos.shape[1]), len(histogram)) * scale
    backward = lambda r: (r * scale)[combos].sum(1)
    probe = np.ones(len(combos))
    for _ in range(12):
        probe = backward(forward(probe))
        bound = np.linalg.norm(probe)
        probe /= bound
    x = ahead = np.zeros(len(combos))
    pace = 1.0
    for _ in range(steps):
        new = np.maximum(ahead - backward(forward(ahead) - goal) / (1.05 * bound), 0)
        pace, old = (1 + np.sqrt(1 + 4 * pace * pace)) / 2, pace
        ahead = new + (old - 1) / pace * (new - x)
        x = new
    return x


def plan(histogram: np.ndarray, size: int = SEQUENCE) -> list[tuple[int, dict[int, int]]]:
    """(repeats, {length: pieces}) of sequence patterns that use each piece once.

    ``histogram[n]`` is the number of pieces of length n.
    """
    left = histogram.astype(np.int64).copy()
    patterns: list[tuple[int, dict[int, int]]] = []

    def use(times: int, parts: dict[int, int]) -> None:
        patterns.append((times, parts))
        for length, count in parts.items():
            left[length] -= times * count

    present = np.flatnonzero(left[:size])
    if len(present):
        combos = combinations(present, size)
        if len(combos):
            found = repeats(combos, left[: size + 1] * (np.arange(size + 1) < size))
            for k in np.argsort(-found, kind="stable"):
                if found[k] < 1:
                    break
                lengths, counts = np.unique(combos[k][combos[k] > 0], return_counts=True)
                if times := int(min(found[k], (left[lengths] // counts).min())):
                    use(times, dict(zip(lengths.tolist(), counts.tolist())))
    while len(present := np.flatnonzero(left)):
        room, parts, at = size, {}, len(present) - 1
        while at >= 0:
            length = int(present[at])
            if count := min(room // length, int(left[length])):
                parts[length] = count
                room -= count * length
            at = min(at, int(np.searchsorted(present, room, "right"))) - 1
        use(min(int(left[n]) // c for n, c in parts.items()), parts)
    return patterns


def _places(patterns: list[tuple[int, dict[int, int]]]) -> tuple[np.ndarray, ...]:
    """For each pattern and length: first rank, pieces each, first sequence and offset, by length and rank."""
    rows, used, sequence = [], {}, 0
    for times, parts in patterns:
        offset = 0
        for length, count in parts.items():
            rank = used.get(length, 0)
            rows.append((length << 44 | rank, count, sequence, offset))
            used[length] = rank + times * count
            offset += length * count
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def pack(cut: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (see ``pieces``).

    Pieces of a sequence lie one after another from offset 0.  Repeated rows
    are pieces of their own.
    """
    cut = stored(cut, "pieces")
    groups = F.lit(1 + cut.count() // RANKED_TOGETHER)
    own = ["doc_id", "start", "ids_crc32"]
    cut = cut.withColumn("_group", F.pmod(F.xxhash64(*own), groups))
    sizes = cut.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    histogram = np.zeros(SEQUENCE + 1, np.int64)
    for length, count in sizes.groupBy("length").agg(F.sum("_n")).collect():
        histogram[length] = count
    places = _places(plan(histogram))
    before = F.sum("_n").over(_window("length").orderBy("_group")) - F.col("_n")
    ranked = cut.join(sizes.withColumn("_before", before).drop("_n"), ["length", "_group"]).withColumn(
        "_rank", F.col("_before") + F.row_number().over(_window("length", "_group").orderBy(*own, "doc_tokens")) - 1
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, count, sequence, offset = places
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            at = np.searchsorted(first, length << 44 | rank, "right") - 1
            times, copy = np.divmod((length << 44 | rank) - first[at], count[at])
            columns = [batch[c] for c in names] + [pa.array(sequence[at] + times), pa.array(offset[at] + copy * length)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    fields = ", ".join(f"{c} {cut.schema[c].dataType.simpleString()}" for c in names)
    return ranked.select(*names, "_rank").mapInArrow(place, f"{fields}, sequence_id long, offset long")


def _window(*keys: str):
    from pyspark.sql import Window

    return Window.partitionBy(*keys)


def pack_documents(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset): where each piece of each document goes.

    A null text counts as empty and holds the end id alone.  ``tokenizer_path``
    is a tokenizers file that every executor can open.
    """
    return pack(pieces(documents, tokenizer_path))


def sequence_ids(documents: DataFrame, packed: DataFrame, tokenizer_path: str) -> DataFrame:
    """(sequence_id, ids): the token ids of every packed sequence, for writing training files.

    Needs unique ``doc_id`` values.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_path)
        for batch in batches:
            ids = [
                np.frombuffer(words.document(text.as_py()), "<u4")[start : start + length].astype(np.int32)
                for text, start, length in zip(batch["text"], batch["start"].to_numpy(), batch["length"].to_numpy())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch["sequence_id"], batch["offset"], pa.array(ids, pa.list_(pa.int32()))], ["sequence_id", "offset", "ids"]
            )

    joined = documents.select("doc_id", "text").join(packed, "doc_id").select("text", "start", "length", "sequence_id", "offset")
    parts = joined.mapInArrow(run, "sequence_id long, offset long, ids array<int>")
    return parts.groupBy("sequence_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])).alias("ids")
    )


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of at most 4096 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(read_table(spark, root, "documents"), path)
