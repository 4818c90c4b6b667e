"""Token ids of documents in compressed files that open at any document.

A file is a row of independent zstandard frames, one for each document, holding
its ids as little-endian unsigned 32-bit integers.  It ends with the seek table
of the public seekable zstandard format: a skippable frame with the compressed
size, the plain size and a checksum of every frame.  Any zstandard tool can
unpack the file, and a reader that knows the number of a frame decompresses that
frame alone.

Documents lie in ascending id order within and across files.  The index, a
Parquet table that Spark commits, says which frame of which file holds which
document.  A file that a lost task left behind is not in the index and is never
read.
"""

from __future__ import annotations

import os
import string
import struct
import uuid
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstar.session import new_run_dir
from trendstar.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
#: Id that ends every document.
END_ID = 0
#: Ids after which a task starts its next file.
FILE_IDS = 1 << 26
#: Chunks of text that a worker remembers, and the bytes of the longest of them.
REMEMBERED = 600_000
LONGEST = 100
#: Bytes of text that are encoded, or of ids that are read, together.
TOGETHER = 8_000_000

SEEK_TABLE, SEEKABLE, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
FOOTER = struct.Struct("<IBI")
ENTRY = np.dtype([("packed", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])

#: Cuts that two neighbouring bytes allow: between them, and before the first.
BETWEEN, BEFORE = 1, 2


def _cuts() -> np.ndarray:
    """The cuts for each pair of bytes, at 256 times the first plus the second.

    A text may be cut where kinds of characters meet: letters, digits, marks and
    white space.  An apostrophe stays with the letters after it, as in "it's", and
    a blank with what follows it.  Of several white space characters, the last is
    apart from the others if more text follows.  Where a byte leaves open what its
    character is, there is no cut.
    """
    kinds = [string.ascii_letters, string.digits, string.punctuation]
    kind = {ord(c): k for k, chars in enumerate(kinds) for c in chars}
    # Bytes that start or end a character beyond ASCII, but none that is white space.
    starts = set(range(0xC3, 0xF5)) - {0xE1, 0xE2, 0xE3}
    ends = set(range(0x8B, 0xC0)) - {0x9F, 0xA0, 0xA8, 0xA9, 0xAF}
    cuts = np.zeros((256, 256), np.uint8)
    for first in kind:
        for second in kind:
            if kind[first] != kind[second] and first != ord("'"):
                cuts[first, second] = BETWEEN
    for space in b" \t\n\v\f\r":
        cuts[[*kind, *ends], space] = BETWEEN
        cuts[space, [*kind, *starts]] = BEFORE if space == ord(" ") else BEFORE | BETWEEN
    return cuts.ravel()


class ChunkIds:
    """Encodes texts with a byte-level tokenizer, each different chunk once.

    The tokenizer merges nothing across the places where ``_cuts`` allows a cut,
    and encodes what lies between two of them the same way on its own.  So a text
    is a row of chunks, and the ids of a chunk can be kept.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cuts = _cuts()
        #: Known chunks in the order in which they were met, and their ids.
        self.chunks = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.list_(pa.uint32()))

    def _starts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the chunks of texts start that lie in ``data`` up to their ``ends``."""
        allowed = self.cuts[data[:-1].astype(np.uint16) << 8 | data[1:]]
        inner = ends[(ends > 0) & (ends < len(data))]
        allowed[inner - 1] = BETWEEN
        cut = np.ones(len(data), bool)
        cut[1:] = allowed & BETWEEN
        cut[1:-1] |= allowed[1:] >= BEFORE
        plain = data.tobytes()
        for special in self.special:
            at = plain.find(special)
            while at >= 0:
                # A text with a special token stays whole.
                k = np.searchsorted(ends, at, "right")
                cut[(ends[k - 1] if k else 0) + 1 : ends[k]] = False
                at = plain.find(special, ends[k])
        return np.flatnonzero(cut)

    def _learn(self, chunks: pa.Array) -> None:
        """Encode the chunks that follow the known ones."""
        new = chunks[len(self.chunks) :].cast(pa.large_string()).to_pylist()
        found = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
        self.ids = pa.concat_arrays([self.ids, pa.array([e.ids for e in found], self.ids.type)])
        self.chunks = chunks

    def _forget(self) -> None:
        """Drop long chunks, and if there are too many, the later ones: what was met first is most common."""
        short = pc.less_equal(pc.binary_length(self.chunks), LONGEST)
        if not pc.all(short).as_py():
            self.chunks, self.ids = self.chunks.filter(short), self.ids.filter(short)
        if len(self.chunks) > REMEMBERED:
            self.chunks, self.ids = self.chunks[: REMEMBERED // 2], self.ids[: REMEMBERED // 2]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as unsigned 32-bit integers; a null text has none."""
        texts = texts.fill_null("").cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        if ends[0] == ends[-1]:
            return [b""] * len(texts)
        data, ends = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends[1:] - ends[0]
        starts = self._starts(data, ends)
        places = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
        cut = pa.Array.from_buffers(pa.large_binary(), len(starts), places)
        numbered = pa.chunked_array([self.chunks, cut]).dictionary_encode().chunks[-1]
        self._learn(numbered.dictionary)
        ids = self.ids.take(numbered.indices)
        self._forget()
        stops = ids.offsets.to_numpy()[np.searchsorted(starts, ends)]
        values = ids.values.to_numpy()
        return [values[a:b].tobytes() for a, b in zip([0, *stops], stops)]


@cache
def _chunk_ids(path: str) -> ChunkIds:
    return ChunkIds(path)


def _encoded(texts: pa.Array, ids: ChunkIds) -> Iterator[bytes]:
    """Ids of each text and the end id; some texts are encoded at a time."""
    size = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    stops = [*(np.flatnonzero(np.diff(size // TOGETHER)) + 1), len(texts)]
    for start, stop in zip([0, *stops], stops):
        yield from (x + END_ID.to_bytes(4, "little") for x in ids.encode(texts[start:stop]))


def _opened(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri)


class FrameWriter:
    """Writes frames and, when closed, the seek table."""

    def __init__(self, uri: str):
        store, path = _opened(uri)
        store.create_dir(os.path.dirname(path), recursive=True)
        self.uri, self.stream = uri, store.open_output_stream(path, compression=None)
        self.compressor = zstandard.ZstdCompressor()
        self.entries: list[tuple[int, int, int]] = []
        self.ids = 0

    def add(self, data: bytes) -> int:
        """Write one frame and return its number."""
        frame = self.compressor.compress(data)
        self.stream.write(frame)
        self.entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.ids += len(data) // 4
        return len(self.entries) - 1

    def close(self) -> None:
        table = np.array(self.entries, ENTRY).tobytes() + FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE)
        self.stream.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)
        self.stream.close()


class FrameReader:
    """Reads single frames by the seek table and checks them."""

    def __init__(self, uri: str):
        store, path = _opened(uri)
        self.uri, self.file = uri, store.open_input_file(path)
        end = self.file.size() - FOOTER.size
        frames, _, magic = FOOTER.unpack(self._at(end, FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError(f"no seek table in {uri}")
        self.entries = np.frombuffer(self._at(end - frames * ENTRY.itemsize, frames * ENTRY.itemsize), ENTRY)
        self.offsets = np.cumsum(self.entries["packed"], dtype=np.int64) - self.entries["packed"]
        #: Ids in the file before each frame.
        self.before = (np.cumsum(self.entries["plain"], dtype=np.int64) - self.entries["plain"]) // 4
        self.ids = int(self.entries["plain"].sum(dtype=np.int64)) // 4
        self.decompressor = zstandard.ZstdDecompressor()

    def _at(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def read(self, frame: int) -> bytes:
        entry = self.entries[frame]
        data = self.decompressor.decompress(self._at(int(self.offsets[frame]), int(entry["packed"])))
        if len(data) != entry["plain"] or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"frame {frame} of {self.uri} is damaged")
        return data


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str) -> DataFrame:
    """Write the ids of every document below ``folder`` and return the index.

    The index has ``doc_id``, the file's place in the order (``part``,
    ``volume``), ``file`` and ``frame``.  A null text counts as empty and holds
    the end id alone.  Rows that repeat an id each have a frame; a null id comes
    first.  ``folder`` must be one that driver and executors share, and
    ``tokenizer_path`` a tokenizers file that every executor can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, part, volume, out = _chunk_ids(tokenizer_path), TaskContext.get().partitionId(), 0, None
        for batch in batches:
            rows = []
            for data in _encoded(batch["text"], ids):
                if out and out.ids >= FILE_IDS:
                    out.close()
                    out, volume = None, volume + 1
                out = out or FrameWriter(f"{folder}/frames/{part:06d}-{volume:04d}-{uuid.uuid4().hex}.zst")
                rows.append((volume, out.uri, out.add(data)))
            volumes, files, frames = zip(*rows) if rows else ([], [], [])
            columns = [pa.array([part] * len(rows), pa.int32()), pa.array(volumes, pa.int32()), pa.array(files, pa.string())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *columns, pa.array(frames, pa.int32())], ["doc_id", "part", "volume", "file", "frame"]
            )
        if out:
            out.close()

    kind = documents.schema["doc_id"].dataType.simpleString()
    ordered = documents.select("doc_id", F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    index = ordered.mapInArrow(run, f"doc_id {kind}, part int, volume int, file string, frame int")
    index.write.parquet(f"{folder}/index")
    return documents.sparkSession.read.schema(index.schema).parquet(f"{folder}/index")


def read_token_files(index: DataFrame) -> DataFrame:
    """(doc_id, part, volume, before, ids) of the documents in ``index``.

    Pass a part of the index to decompress those documents only.  ``before`` is
    the number of ids in the same file before the document, ``ids`` its ids as
    little-endian unsigned 32-bit integers.  A damaged frame fails the job.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            start, size, before, data = 0, 0, [], []
            for k, (file, frame) in enumerate(zip(batch["file"].to_pylist(), batch["frame"].to_pylist()), 1):
                if reader is None or reader.uri != file:
                    reader = FrameReader(file)
                before.append(reader.before[frame])
                data.append(reader.read(frame))
                size += len(data[-1])
                if size > TOGETHER or k == batch.num_rows:
                    own = [batch[c].slice(start, k - start) for c in ("doc_id", "part", "volume")]
                    yield pa.RecordBatch.from_arrays([*own, pa.array(before, pa.int64()), pa.array(data, pa.binary())], names)
                    start, size, before, data = k, 0, [], []

    names = ["doc_id", "part", "volume", "before", "ids"]
    kind = index.schema["doc_id"].dataType.simpleString()
    ordered = index.repartition("file").sortWithinPartitions("file", "frame")
    return ordered.mapInArrow(run, f"doc_id {kind}, part int, volume int, before long, ids binary")


def file_starts(index: DataFrame) -> DataFrame:
    """(part, volume, start): ids in all files before each file, by the files' seek tables."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array([FrameReader(x).ids for x in batch["file"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["part"], batch["volume"], ids], ["part", "volume", "ids"])

    files = index.select("part", "volume", "file").distinct().mapInArrow(run, "part int, volume int, ids long")
    earlier = Window.orderBy("part", "volume").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("part", "volume", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("start"))


def document_token_files(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids to token files, and return what the files hold.

    One row per document: ``start`` (ids of all documents before it),
    ``n_tokens`` (with the end id) and ``ids_crc32``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    index = write_token_files(read_table(spark, root, "documents"), new_run_dir(spark, "token_files"), path)
    found = read_token_files(index).select(
        "doc_id", "part", "volume", "before", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    return found.join(file_starts(index), ["part", "volume"]).select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )
