"""Removing passages that occurred earlier in the corpus, byte by byte.

A passage is any string of ``LENGTH`` bytes.  Sorting every suffix of a corpus
would move far more than the corpus, so suffixes are first dealt to shards by
content.  Each passage has an anchor, the part of ``ANCHOR`` bytes with the
least hash, and equal passages have equal anchors.  The passages that share an
anchor make up its surroundings.  Only digests of these are shuffled at first:
surroundings that occurred before are repeats as a whole, and an anchor that
always has the same surroundings needs no further look.  What is left, the
first of each of an anchor's different surroundings, goes to its shard as text.

A shard sorts its suffixes by prefix doubling: ranks by the first eight bytes
are refined with the ranks further on, and only suffixes that still tie are
sorted again.  Since only prefixes of ``LENGTH`` bytes matter, refinement stops
there, and suffixes of equal rank are the equal passages.  The earliest of them
stays.  An anchor with very many different surroundings is spread over several
shards, whose earliest passages are then merged by digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstar.llm.groups import whole_groups
from trendstar.tables import read_table

LENGTH = 100
ANCHOR = 32
#: Different surroundings of one anchor in one shard.
SHARD_ROWS = 20_000
#: Bytes hashed at a time; longer texts are cut with an overlap.
SEGMENT = 1 << 22
LAST = (1 << 63) - 1


def _hashes(text: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place on, from the hashes of halves."""
    if size == 1:
        return text.astype(np.uint64) + np.uint64(1)
    half = size // 2
    part, power = _hashes(text, half), lambda n: np.uint64(pow(0x9E3779B97F4A7C15, n, 2**64))
    whole = part[:-half] * power(half) + part[half:]
    return whole if size == 2 * half else whole[:-1] * power(1) + text[size - 1 :] + np.uint64(1)


def anchors(text: bytes) -> tuple[np.ndarray, ...]:
    """(hash, digest, first, last): each anchor, what surrounds it, and the range of passage starts it stands for."""
    if len(text) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    hashes = _hashes(np.frombuffer(text, np.uint8), ANCHOR)
    wide = hashes[:-ANCHOR] * np.uint64(0xD6E8FEB86659FD93) + hashes[ANCHOR:]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    places = np.arange(len(hashes), dtype=np.uint64)
    least = (hashes & ~np.uint64(0xFFFFFF)) | places
    span, width = LENGTH - ANCHOR + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    starts = len(text) - LENGTH + 1
    least = np.minimum(least[:starts], least[span - width :][:starts])
    at = (least & np.uint64(0xFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], starts) - 1
    # Three parts of 2 * ANCHOR bytes cover the surroundings, which have fewer than 2 * LENGTH - ANCHOR.
    tail = last + LENGTH - 2 * ANCHOR
    digest = hashes[at[first]]
    for part in (wide[first], wide[(first + tail) // 2], wide[tail], (tail - first).astype(np.uint64)):
        digest = (digest ^ digest >> np.uint64(31)) * np.uint64(0x94D049BB133111EB) + part
    return hashes[at[first]].view(np.int64), digest.view(np.int64), first, last


def text_anchors(text: bytes) -> tuple[np.ndarray, ...]:
    """``anchors`` of a text of any length."""
    parts = []
    for start in range(0, max(1, len(text) - LENGTH + 1), SEGMENT):
        anchor, digest, first, last = anchors(text[start : start + SEGMENT + LENGTH - 1])
        parts.append((anchor, digest, first + start, last + start))
    return parts[0] if len(parts) == 1 else tuple(map(np.concatenate, zip(*parts)))


def same_passages(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ranks of the passages at ``starts``: equal for equal bytes, in the order of the bytes."""
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    value = np.zeros(len(text), np.uint64)
    for k in range(8):
        value = value << np.uint64(8) | padded[k : k + len(text)]

    def ranks(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        new = np.flatnonzero(np.diff(ordered, prepend=ordered[:1]) != 0)
        head = np.zeros(len(keys), np.int64)
        head[new] = new
        out = np.empty(len(keys), np.int64)
        out[order] = np.maximum.accumulate(head)
        return out

    def refined(rank: np.ndarray, own: np.ndarray, ahead: int) -> np.ndarray:
        """Ranks of ``own`` by their old rank, then by the rank ``ahead`` bytes on."""
        tied = own[np.bincount(rank[own], minlength=len(rank))[rank[own]] > 1]
        out = rank.copy()
        if len(tied):
            further = np.where(tied + ahead < len(rank), rank[np.minimum(tied + ahead, len(rank) - 1)] + 1, 0)
            keys = rank[tied] * (len(rank) + 1) + further
            fine = ranks(keys)
            group = ranks(rank[tied])
            out[tied] = rank[tied] + fine - group
        return out

    rank, depth = ranks(value), 8
    everywhere = np.arange(len(text))
    while 2 * depth <= LENGTH:
        rank = refined(rank, everywhere, depth)
        depth *= 2
    return refined(rank, starts, LENGTH - depth)[starts]


def _runs(row: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, first, last) of runs of consecutive starts within a row."""
    if not len(row):
        return row, start, start
    new = np.append(True, (np.diff(row) != 0) | (np.diff(start) != 1))
    at = np.flatnonzero(new)
    return row[at], start[at], start[np.append(at[1:], len(row)) - 1]


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it; the first does."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= column[1:] != column[:-1]
    return new


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's anchors.  Of equal surroundings in a batch, all but the first are known repeats."""
    for batch in batches:
        found = [text_anchors(text)[:2] for text in batch["text"].to_pylist()]
        if not found:
            continue
        own = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
        anchor, digest = map(np.concatenate, zip(*found))
        key, mark = batch["key"].to_numpy()[own], batch["mark"].to_numpy()[own]
        order = np.lexsort((mark, key, digest, anchor))
        columns = [x[order] for x in (key, mark, anchor, digest)]
        once = _changes(*columns)
        known = ~_changes(*columns[2:])
        yield pa.RecordBatch.from_arrays([pa.array(x[once]) for x in (*columns, known)], ["key", "mark", "anchor", "digest", "known"])


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell repeated surroundings (shard -1) from those to compare as text (shard 0, or 1 and up if spread).

    Rows come sorted by anchor, digest and document.  At most ``SHARD_ROWS``
    rows of an anchor and one batch are held until it is known whether they
    are few enough for one shard.
    """
    names = ["key", "mark", "anchor", "digest"]
    before = np.zeros((4, 0), np.int64)
    held = np.zeros((4, 0), np.int64)
    spread, sent = None, 0

    def rows(found: np.ndarray, shard: np.ndarray) -> pa.RecordBatch:
        columns = [found[0], found[1], found[3], shard.astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "mark", "digest", "shard"])

    for batch in batches:
        every = np.stack([batch[c].to_numpy() for c in names])
        known = batch["known"].to_numpy(zero_copy_only=False)
        yield rows(every[:, known], np.full(known.sum(), -1))
        fresh = np.concatenate([before, every[:, ~known]], axis=1)
        if not fresh.shape[1]:
            continue
        head, once = _changes(fresh[2], fresh[3]), _changes(*fresh)
        head[: before.shape[1]] = once[: before.shape[1]] = False
        if before.shape[1] and fresh.shape[1] > 1:
            head[1] = (fresh[2:, 1] != fresh[2:, 0]).any()
        before = fresh[:, -1:]
        copies = fresh[:, once & ~head]
        yield rows(copies, np.full(copies.shape[1], -1))
        held = np.concatenate([held, fresh[:, head]], axis=1)
        if spread is not None:
            more = held[2] == spread
            yield rows(held[:, more], 1 + (sent + np.arange(more.sum())) // SHARD_ROWS)
            sent += more.sum()
            held = held[:, ~more]
        last = held[2] == before[2, 0]
        yield _several(held[:, ~last], rows)
        held = held[:, last]
        if held.shape[1] > SHARD_ROWS:
            spread, sent = held[2, 0], held.shape[1]
            yield rows(held, 1 + np.arange(sent) // SHARD_ROWS)
            held = held[:, :0]
    yield _several(held, rows)


def _several(held: np.ndarray, rows: Callable[[np.ndarray, np.ndarray], pa.RecordBatch]) -> pa.RecordBatch:
    """Rows of the anchors with several surroundings."""
    group = np.cumsum(_changes(held[2])) - 1
    found = held[:, np.bincount(group)[group] > 1] if len(group) else held
    return rows(found, np.zeros(found.shape[1]))


def _cut_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around anchors to compare, and the parts of documents that are known repeats."""
    for batch in batches:
        for at, text in enumerate(batch["text"].to_pylist()):
            anchor, digest, first, last = text_anchors(text)
            shard = np.full(len(anchor), -2)
            parts = batch["parts"][at].values
            if parts is not None and len(parts):
                told, shards = parts.field("digest").to_numpy(), parts.field("shard").to_numpy()
                order = np.lexsort((shards, told))
                told, shards = told[order], shards[order]
                place = np.minimum(np.searchsorted(told, digest), len(told) - 1)
                shard = np.where(told[place] == digest, shards[place], -2)
            again = np.ones(len(anchor), bool)
            again[np.unique(digest, return_index=True)[1]] = False
            shard[again] = -1
            repeats = _joined(first[shard == -1], last[shard == -1] + LENGTH)
            compare = np.flatnonzero(shard >= 0)
            begin = np.concatenate([repeats[0], first[compare]])
            end = np.concatenate([repeats[1], last[compare] + LENGTH])
            bodies = [None] * len(repeats[0]) + [text[a : b + LENGTH] for a, b in zip(first[compare].tolist(), last[compare].tolist())]
            anchor = np.concatenate([repeats[0], anchor[compare]])
            shard = np.concatenate([np.full(len(repeats[0]), -1), shard[compare]]).astype(np.int32)
            own = pa.array(np.full(len(bodies), at))
            columns = [batch["key"].take(own), batch["mark"].take(own), *map(pa.array, (anchor, shard, begin, end)), pa.array(bodies, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "mark", "anchor", "shard", "begin", "end", "body"])


def _joined(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges in order of both ends, with those that touch joined."""
    new = np.append(True, begin[1:] > end[:-1])[: len(begin)]
    return begin[new], end[np.append(new[1:], True)[: len(end)]]


def _shard(table: pa.Table) -> pa.RecordBatch:
    """Covered parts of the texts of whole groups, and digests where an anchor has other shards."""
    key, mark, low, high, shard = (table[c].to_numpy() for c in ("key", "mark", "begin", "end", "shard"))
    order = np.lexsort((low, mark, key))
    place = np.empty(len(key), np.int64)
    place[order] = np.cumsum(_changes(key[order], mark[order], low[order])) - 1
    known, heads = np.flatnonzero(shard < 0), np.flatnonzero(shard >= 0)
    sizes = (high - low)[heads]
    text = np.frombuffer(b"".join(table["body"].take(pa.array(heads)).to_pylist()), np.uint8)
    counts = sizes - LENGTH + 1
    row = np.repeat(heads, counts)
    within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(np.cumsum(sizes) - sizes, counts) + within
    rank = same_passages(text, starts) if len(starts) else starts
    first = np.full(len(text) + 1, len(key), np.int64)
    np.minimum.at(first, rank, place[row])
    later = first[rank] != place[row]
    own, begin, end = _runs(row[later], (low[row] + within)[later])
    own, begin, end = np.concatenate([own, known]), np.concatenate([begin, low[known]]), np.concatenate([end + LENGTH, high[known]])
    digest = key[own] * 31 + mark[own] + begin, end
    covered = np.ones(len(own), bool)
    kept = np.flatnonzero(~later & (shard[row] > 0))
    if len(kept):
        data = text.tobytes()
        digests = b"".join([hashlib.blake2b(data[s : s + LENGTH], digest_size=16).digest() for s in starts[kept].tolist()])
        pairs = np.frombuffer(digests, np.int64).reshape(-1, 2)
        own = np.concatenate([own, row[kept]])
        begin = np.concatenate([begin, (low[row] + within)[kept]])
        end = np.concatenate([end, (low[row] + within)[kept] + LENGTH])
        digest = np.concatenate([digest[0], pairs[:, 0]]), np.concatenate([digest[1], pairs[:, 1]])
        covered = np.concatenate([covered, np.zeros(len(kept), bool)])
    columns = [key[own], mark[own], begin, end, covered, *digest]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "mark", "begin", "end", "covered", "a", "b"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, _ in whole_groups(batches, ["anchor", "shard"]):
        yield _shard(table)


def _keep_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, parts in zip(batch["text"].to_pylist(), batch["parts"].to_pylist()):
            kept, spans, at = [], [], 0
            for part in sorted((p["begin"], p["end"]) for p in parts or []):
                if spans and part[0] <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], part[1])
                else:
                    spans.append(list(part))
            for begin, end in spans:
                kept.append(text[at:begin])
                at = end
            rows.append((len(text), spans, b"".join([*kept, text[at:]])))
        sizes, spans, kept = zip(*rows) if rows else ((), (), ())
        columns = [batch["key"], pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int64()))), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["key", "n_bytes", "spans", "kept"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every row of (doc_id, text).

    ``kept`` holds the text's UTF-8 bytes without those covered by a string of
    ``LENGTH`` bytes that also starts earlier: in a document of smaller
    ``doc_id``, or earlier in the same one.  ``spans`` are the [begin, end]
    offsets removed.  ``doc_id`` is a whole number; a null one comes last.
    Documents that share a ``doc_id`` are ordered by a hash of their text, and
    repeated rows count as one document.  A null text is empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("key"), F.xxhash64(text).alias("mark"), text.cast("binary").alias("text"))
    found = rows.mapInArrow(_find_anchors, "key long, mark long, anchor long, digest long, known boolean")
    # Known repeats only pass through, so that a frequent anchor's rows spread.
    met = found.repartition(F.when(F.col("known"), F.xxhash64("key", "anchor")).otherwise(F.col("anchor"))).sortWithinPartitions("anchor", "digest", "key", "mark")
    parts = (
        met.mapInArrow(_settle, "key long, mark long, digest long, shard int")
        .groupBy("key", "mark")
        .agg(F.collect_list(F.struct("digest", "shard")).alias("parts"))
    )
    texts = rows.repartition("key", "mark")
    dealt = (
        texts.join(parts.hint("shuffle_hash"), ["key", "mark"], "left")
        .mapInArrow(_cut_surroundings, "key long, mark long, anchor long, shard int, begin long, end long, body binary")
        .withColumn("anchor", F.when(F.col("shard") < 0, F.xxhash64("key", "mark", "begin")).otherwise(F.col("anchor")))
        .repartition("anchor", "shard")
        .sortWithinPartitions("anchor", "shard")
    )
    compared = dealt.mapInArrow(_compare, "key long, mark long, begin long, end long, covered boolean, a long, b long")
    order = F.row_number().over(Window.partitionBy("a", "b").orderBy(F.desc("covered"), "key", "mark", "begin"))
    covered = compared.withColumn("_n", order).where("covered or _n > 1")
    removed = covered.groupBy("key", "mark").agg(F.collect_list(F.struct("begin", "end")).alias("parts"))
    rest = texts.join(removed.hint("shuffle_hash"), ["key", "mark"], "left")
    done = rest.mapInArrow(_keep_rest, "key long, n_bytes long, spans array<array<long>>, kept binary")
    return done.select(F.when(F.col("key") != LAST, F.col("key")).alias("doc_id"), "n_bytes", "spans", "kept")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes removed from every document as repeats, and a digest of the rest."""
    rest = without_repeats(read_table(spark, root, "documents"))
    return rest.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
