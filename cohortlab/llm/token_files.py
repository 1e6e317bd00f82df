"""Token ids as files of independent zstandard frames with a trailing seek table.

A file holds the documents of one range of ids in ascending order, one frame per
document: its ids as little-endian unsigned 32-bit integers. A skippable frame
with the document ids follows, then the seek table of zstandard's seekable
format (compressed size, size and checksum of every frame). A reader fetches
those two and then decompresses only the frames it wants.

A null text counts as empty and holds only the end id. Repeated document ids
keep one frame each. A null document id sorts first and reads back as null.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from typing import NamedTuple
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.encoding import TextEncoder, with_end_ids
from cohortlab.llm.text import text_slices
from cohortlab.sources.store import new_version_path, write_table

SKIPPABLE_IDS = 0x184D2A50
SKIPPABLE_TABLE = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
#: The seek table has checksums.
TABLE_FLAGS = 0x80
NO_ID = np.iinfo(np.int64).min
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
MANIFEST_SCHEMA = "path string, first_id long, n_docs long, n_tokens long"


class FrameWriter:
    """Writes one token file."""

    def __init__(self, sink):
        self.sink = sink
        self.compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self.ids: list[np.ndarray] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, doc_ids: np.ndarray, tokens: np.ndarray, offsets: np.ndarray) -> None:
        self.ids.append(doc_ids)
        raw = memoryview(tokens.astype("<u4", copy=False)).cast("B")
        bounds = (4 * offsets).tolist()
        for a, b in zip(bounds, bounds[1:]):
            frame = self.compressor.compress(raw[a:b])
            self.sink.write(frame)
            self.entries.append((len(frame), b - a, xxhash.xxh64_intdigest(raw[a:b]) & 0xFFFFFFFF))

    def finish(self) -> None:
        ids = np.concatenate(self.ids).astype("<i8").tobytes()
        table = np.array(self.entries, dtype=ENTRY).tobytes()
        self.sink.write(struct.pack("<II", SKIPPABLE_IDS, len(ids)) + ids)
        self.sink.write(struct.pack("<II", SKIPPABLE_TABLE, len(table) + 9) + table)
        self.sink.write(struct.pack("<IBI", len(self.entries), TABLE_FLAGS, SEEKABLE_MAGIC))


class Frame(NamedTuple):
    doc_id: int
    start: int
    packed: int
    size: int
    checksum: int


class FrameReader:
    """Reads single documents of a token file; ``source`` is a seekable file."""

    def __init__(self, source):
        self.source = source
        source.seek(0, 2)
        end = source.tell()
        source.seek(end - 9)
        n, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE_MAGIC or flags != TABLE_FLAGS:
            raise ValueError("not a token file")
        table = end - 9 - n * ENTRY.itemsize
        source.seek(table - 8 - 8 * n)
        doc_ids = np.frombuffer(source.read(8 * n), dtype="<i8")
        source.seek(table)
        entries = np.frombuffer(source.read(n * ENTRY.itemsize), dtype=ENTRY)
        packed = entries["packed"].astype(np.int64)
        starts = np.cumsum(packed) - packed
        self.frames = [Frame(*x) for x in zip(doc_ids.tolist(), starts.tolist(), *(entries[c].tolist() for c in ENTRY.names))]
        self.decompressor = zstandard.ZstdDecompressor()

    def read(self, frame: Frame) -> bytes:
        """The ids of one document as bytes, checked against both checksums."""
        self.source.seek(frame.start)
        raw = self.decompressor.decompress(self.source.read(frame.packed), max_output_size=frame.size)
        if len(raw) != frame.size or xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != frame.checksum:
            raise ValueError(f"damaged frame of document {frame.doc_id}")
        return raw

    def documents(self, wanted: set[int] | None = None) -> Iterator[tuple[int, bytes]]:
        for frame in self.frames:
            if wanted is None or frame.doc_id in wanted:
                yield frame.doc_id, self.read(frame)


def write_token_files(docs: DataFrame, folder: str | None = None, tokenizer_path: str | None = None, end_id: int = 0) -> DataFrame:
    """Write the ids of all documents and return the manifest, one row per file.

    ``folder`` is a path or URI that all executors share; a new folder beside the
    job's other tables is the default. Every attempt of a task writes under a new
    name and only files of finished tasks are in the manifest, so a lost executor
    leaves no half-written file in it. ``tokenizer_path`` defaults to
    ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = folder or new_version_path(docs.sparkSession, "token_files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = text_slices(batches)
        part = next(parts, None)
        if part is None:
            return
        encoder = TextEncoder(path)
        system, base = pafs.FileSystem.from_uri(target) if "://" in target or target.startswith("file:") else (pafs.LocalFileSystem(), target)
        system.create_dir(base, recursive=True)
        name = f"{uuid4().hex}.ids.zst"
        first, n_docs, n_tokens = None, 0, 0
        with system.open_output_stream(f"{base}/{name}", compression=None) as sink:
            writer = FrameWriter(sink)
            while part is not None:
                doc_ids = part.column("doc_id").fill_null(int(NO_ID)).to_numpy()
                tokens, offsets = with_end_ids(*encoder.encode(part.column("text")), end_id)
                writer.add(doc_ids, tokens, offsets)
                first = int(doc_ids[0]) if first is None else first
                n_docs, n_tokens = n_docs + len(doc_ids), n_tokens + len(tokens)
                part = next(parts, None)
            writer.finish()
        yield pa.RecordBatch.from_pydict(
            {"path": [f"{target}/{name}"], "first_id": [first], "n_docs": [n_docs], "n_tokens": [n_tokens]}
        )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return write_table(ordered.mapInArrow(write, MANIFEST_SCHEMA), "token_file_manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Per document of the files in a manifest: where its ids start among all ids, their number and checksum."""
    earlier = Window.orderBy("first_id", "path").rowsBetween(Window.unboundedPreceding, -1)
    starts = manifest.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(batch.column(c).to_pylist() for c in ("path", "start"))):
                system, name = pafs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (pafs.LocalFileSystem(), path)
                with system.open_input_file(name) as source:
                    rows = [(i, len(raw) // 4, crc32(raw)) for i, raw in FrameReader(source).documents()]
                ids, counts, sums = (np.array(c, dtype=np.int64) for c in zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID), *map(pa.array, (start + np.cumsum(counts) - counts, counts, sums))],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    files = max(manifest.count(), 1)
    return starts.repartition(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
