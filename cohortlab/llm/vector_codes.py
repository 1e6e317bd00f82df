"""Compression of embedding vectors to short codes.

A vector is cut into four consecutive parts, and each part is stored as the
number of its nearest entry in a codebook of 256, so a vector shrinks to four
bytes. Components are first rounded down to 1024ths: sums, means and distances
are then whole numbers, and a rerun over other partitions gives the same codes.

The nearest entry is found without comparing all of them. For every dimension the
entries' coordinates are kept sorted, and each position of that order carries a
bit mask of the entries before it. A radius around a part's coordinate is a range
of the order, and two masks give the entries inside. The ranges of all dimensions
ANDed leave every entry that can lie within the radius, and only those are
measured. A part whose best candidate lies outside the radius is searched again
with that distance as its radius, or twice the radius if it had no candidate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.llm.text import flat_lists
from cohortlab.sources.store import write_table

PARTS = 4
#: Entries of a part's codebook; a code holds each part's entry as two hex digits.
ENTRIES = 256
SCALE = 1024
#: Larger components count as this one, so that squared distances fit 64 bits.
LARGEST = 65536.0
#: Parts searched at once.
BLOCK = 512

SUMS_SCHEMA = "part int, entry int, position int, total long, members long"


class EntrySearch:
    """Exact search for the nearest of a part's codebook entries, ties to the lower index."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, width = entries.shape
        order = np.argsort(entries, axis=0, kind="stable").T
        self.coordinates = np.take_along_axis(entries.T, order, axis=1)
        own_bit = np.zeros((count, -(-count // 64)), np.uint64)
        own_bit[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count, dtype=np.uint64) % np.uint64(64))
        # Bits of different entries never overlap, so a running sum is a running OR.
        self.before = np.zeros((width, count + 1, own_bit.shape[1]), np.uint64)
        np.cumsum(own_bit[order], axis=1, out=self.before[:, 1:])
        self.radius = self._typical_distance()

    def _typical_distance(self) -> int:
        """Median distance of an entry to the next one, the radius that searches start with."""
        gaps = [
            np.partition(((self.entries - entry) ** 2).sum(axis=1), 1)[1] for entry in self.entries
        ] if len(self.entries) > 1 else [1]
        return max(1, int(np.sqrt(np.median(gaps))))

    def candidates(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (point, entry) pairs, in order, that differ by at most the point's radius in every dimension."""
        masks = None
        for coordinates, before, values in zip(self.coordinates, self.before, points.T):
            first = np.searchsorted(coordinates, values - radius, side="left")
            last = np.searchsorted(coordinates, values + radius, side="right")
            inside = before[last] ^ before[first]
            masks = inside if masks is None else masks & inside
        bits = np.unpackbits(masks.astype("<u8", copy=False).view(np.uint8), axis=1, bitorder="little")
        return np.nonzero(bits)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each point's nearest entry and the squared distance to it."""
        chosen, distance = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
        if not points.shape[1]:
            return chosen, distance
        for start in range(0, len(points), BLOCK):
            left = np.arange(start, min(start + BLOCK, len(points)))
            radius = np.full(len(left), self.radius, np.int64)
            while len(left):
                rows, entries = self.candidates(points[left], radius)
                gaps = points[left[rows]] - self.entries[entries]
                squares = np.einsum("ij,ij->i", gaps, gaps)
                found, begins = np.unique(rows, return_index=True)
                best = np.full(len(left), -1, np.int64)
                if len(found):
                    best[found] = np.minimum.reduceat(squares, begins)
                    hits = np.flatnonzero(squares == best[rows])
                    _, firsts = np.unique(rows[hits], return_index=True)
                    chosen[left[found]] = entries[hits[firsts]]
                    distance[left[found]] = best[found]
                open_ = (best < 0) | (best > radius**2)
                wider = np.ceil(np.sqrt(best.clip(0).astype(np.float64))).astype(np.int64) + 1
                radius = np.where(best < 0, 2 * radius, wider)[open_]
                left = left[open_]
        return chosen, distance


def whole_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows with a usable vector, whose components become whole 1024ths in the column ``_whole``.

    Vectors that are null or hold null, NaN or infinite components are left out.
    """
    x = F.col(vector)
    usable = x.isNotNull() & F.forall(
        x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < float("inf"))
    )
    bounded = F.transform(
        x, lambda v: F.floor(SCALE * F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), v.cast("double")))).cast("int")
    )
    return vectors.where(usable).withColumn("_whole", bounded)


def _part_blocks(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The four parts of a batch's vectors; a width that four does not divide is filled up with zeros."""
    _, flat = flat_lists(batch.column("_whole"))
    whole = flat.to_numpy(zero_copy_only=False).astype(np.int64).reshape(batch.num_rows, width)
    whole = np.pad(whole, ((0, 0), (0, -width % PARTS)))
    return np.split(whole, PARTS, axis=1)


def train_codebooks(whole: DataFrame, id_column: str = "vec_id", rounds: int = 4) -> tuple[int, list[np.ndarray]]:
    """Width of the vectors and the codebook of each part, after ``rounds`` rounds over all vectors.

    ``whole`` is a result of ``whole_vectors``. The codebooks start as the vectors
    with the smallest ids. Each round assigns every part to its nearest entry and
    moves the entry to the mean of its parts, rounded down. Tasks send one sum per
    entry and dimension, so what is shuffled does not grow with their vectors.
    """
    first = whole.orderBy(F.col(id_column).asc_nulls_last(), "_whole").select("_whole").limit(ENTRIES).collect()
    if not first:
        return 0, []
    width = len(first[0][0])
    start = pa.record_batch({"_whole": pa.array([r[0] for r in first if len(r[0]) == width], pa.list_(pa.int32()))})
    books = _part_blocks(start, width)
    fitting = whole.where(F.size("_whole") == width).select("_whole")
    for _ in range(rounds):
        for part, entry, position, mean in _entry_means(fitting, width, books).collect():
            books[part][entry, position] = mean
    return width, books


def _entry_means(whole: DataFrame, width: int, books: list[np.ndarray]) -> DataFrame:
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [EntrySearch(book) for book in books]
        totals = [np.zeros_like(book) for book in books]
        members = [np.zeros(len(book), np.int64) for book in books]
        for batch in batches:
            for part, points in enumerate(_part_blocks(batch, width)):
                chosen, _ = searches[part].nearest(points)
                np.add.at(totals[part], chosen, points)
                members[part] += np.bincount(chosen, minlength=len(members[part]))
        for part, total in enumerate(totals):
            used = np.flatnonzero(members[part])
            entry, position = np.repeat(used, total.shape[1]), np.tile(np.arange(total.shape[1]), len(used))
            yield pa.record_batch(
                {
                    "part": np.full(len(entry), part, np.int32),
                    "entry": entry.astype(np.int32),
                    "position": position.astype(np.int32),
                    "total": total[used].ravel(),
                    "members": members[part][entry],
                }
            )

    sums = whole.mapInArrow(add_up, SUMS_SCHEMA).groupBy("part", "entry", "position")
    # div rounds towards zero, and means are rounded down.
    return sums.agg(F.expr("(sum(total) - pmod(sum(total), sum(members))) div sum(members)").alias("mean"))


def encode(whole: DataFrame, width: int, books: list[np.ndarray]) -> DataFrame:
    """Add ``code`` and ``error``, the squared distance between a vector and what its code stands for.

    Takes a result of ``whole_vectors`` and drops its column ``_whole``. Vectors of
    another width than the codebooks' are left out.
    """
    kept = [f for f in whole.schema.fields if f.name != "_whole"]
    schema = T.StructType([*kept, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [EntrySearch(book) for book in books]
        for batch in batches:
            codes = np.zeros((batch.num_rows, PARTS), np.uint8)
            error = np.zeros(batch.num_rows, np.int64)
            for part, points in enumerate(_part_blocks(batch, width)):
                codes[:, part], distance = searches[part].nearest(points)
                error += distance
            digits = codes.tobytes().hex()
            step = 2 * PARTS
            code = [digits[i : i + step] for i in range(0, len(digits), step)]
            columns = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != "_whole"]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(code, pa.string()), pa.array(error)], names=schema.names
            )

    fitting = whole.where(F.size("_whole") == width) if books else whole.where(F.lit(False))
    return fitting.mapInArrow(assign, schema)


def codebook_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Code of every vector, its error, and the error of all vectors with the same label.

    Takes (vec_id, embedding, label) and returns (vec_id, code, error, label_error,
    codebooks_sha256); other columns are ignored. Rows without a usable vector are
    left out. Null labels count as one label, repeated rows each count, and an empty
    table gives an empty result. The width of all vectors is that of the one with the
    smallest vec_id, and vectors of another width are left out; components beyond
    65536 count as 65536.
    """
    whole = whole_vectors(vectors.select("vec_id", "embedding", "label")).drop("embedding")
    width, books = train_codebooks(whole)
    coded = write_table(encode(whole, width, books), "vector_codes")
    per_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
