"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Two fingerprints of 64 bits that differ in at most two bits are found by a
join on keys.  The bits are cut into three segments of 23, 23 and 18 bits.
Two errors leave one segment untouched, and its neighbour has two errors at
most.  The perfect binary Golay code maps each word of 23 bits to the one
codeword within three bits.  The codewords that a segment and its 23 one-bit
neighbours decode to are one or six, and segments up to two bits apart share
one of them.  So a key is an exact segment with a codeword index of the next.
Candidates are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstar.llm.groups import block_pairs, compared, least_linked, pairs_in_groups, whole_groups
from trendstar.operators.graph import component_roots
from trendstar.session import stored
from trendstar.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Generator polynomial of the Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
#: First bit and width of each segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: A-Z to a-z; other bytes stay.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator."""
    rest = words.astype(np.int64)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


@cache
def _error_of_syndrome() -> np.ndarray:
    """The one error of up to three bits that leaves each of the 2048 remainders."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, np.int64)
    table[_syndromes(errors)] = errors
    return table


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords near each 23-bit word, in 24 columns with repeats."""
    around = words.astype(np.int64)[:, None] ^ np.append(0, 1 << np.arange(23))[None, :]
    return (around ^ _error_of_syndrome()[_syndromes(around)]) >> 11


def golay_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) of every join key of the fingerprints (uint64)."""
    rows, keys = [], []
    part = [(prints >> np.uint64(at) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    for exact in range(3):
        index = np.sort(codeword_indices(part[(exact + 1) % 3]), axis=1)
        row, column = np.nonzero(np.diff(index, axis=1, prepend=-1))
        rows.append(row)
        keys.append((exact << 40) | (part[exact][row] << 12) | index[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles: a bit is set if over half the hashes set it."""
    parts = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = ends[words - 1 :] if len(parts) >= words else ends[-1:]
    digest, seed = xxhash.xxh64_digest, HASH_SEED
    hashes = b"".join([digest(joined[a:b], seed) for a, b in zip(starts.tolist(), last.tolist())])
    ones = np.zeros(64, np.int64)
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    for at in range(0, len(table), 65_536):
        ones += np.unpackbits(table[at : at + 65_536], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(table)).tobytes(), "big")


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, simhash long) of every row; a text without words has fingerprint zero."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_py(), words) for x in batch["text"]], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints)], ["doc_id", "simhash"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, simhash long"
    )


def print_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(src, dst) fingerprints that join the distinct ``simhash`` values within ``max_bits``."""
    if max_bits > 2:
        raise ValueError("the keys find fingerprints that differ in two bits at most")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["simhash"].to_numpy()
            rows, bucket = golay_keys(own.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(own[rows])], ["bucket", "simhash"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, ends in whole_groups(batches, ["bucket", "low", "high"]):
            own = table["simhash"].to_numpy()
            left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i, j in pairs_in_groups(ends):
                near = np.bitwise_count((own[i] ^ own[j]).view(np.uint64)) <= max_bits
                near &= compared(table, i, j)
                left.append(i[near])
                right.append(j[near])
            root = least_linked(len(own), np.concatenate(left), np.concatenate(right))
            linked = root != np.arange(len(own))
            yield pa.RecordBatch.from_arrays([pa.array(own[linked]), pa.array(own[root[linked]])], ["src", "dst"])

    rows = prints.select("simhash").distinct().mapInArrow(keys, "bucket long, simhash long")
    return block_pairs(rows, "simhash").mapInArrow(verify, "src long, dst long").distinct()


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, simhash, component_id) for every row of ``documents`` (doc_id, text).

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked; ``component_id`` is the least ``doc_id`` that links lead to.
    Null and empty texts have fingerprint zero and are linked like others.
    Repeated rows are returned as often as they come.  A null ``doc_id`` is
    never the least one unless its whole component has none.
    """
    shown = stored(fingerprints(documents, words), "fingerprints")
    prints = shown.groupBy("simhash").agg(F.min("doc_id").alias("first"))
    roots = component_roots(print_links(prints, max_bits))
    classes = prints.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").withColumn(
        "component", F.coalesce("component", "simhash")
    )
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    return shown.join(classes.join(least, "component").select("simhash", "component_id"), "simhash").select(
        "doc_id", "simhash", "component_id"
    )


def simhash_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
