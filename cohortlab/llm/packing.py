"""Packing documents into fixed windows of tokens with little padding.

Documents are encoded and cut at every full window, which leaves one shorter
piece each. Which lengths share a window is decided on the histogram of piece
lengths alone: shallow combinations of lengths that fill a window are
enumerated, their repeat counts are fitted to the histogram by non-negative
least squares and rounded, and what is left over is packed greedily. The
histogram has one entry per length, so that step does not grow with the data.
Each piece then finds its window by its rank among the pieces of its length.

A null or empty text holds only the end id. Repeated rows and null ids are
packed like any other row; other columns are dropped.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.encoding import TextEncoder, with_end_ids
from cohortlab.llm.text import text_slices
from cohortlab.sources.store import write_table

PIECES_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, block long, rank long"
#: Triples use this many evenly spaced lengths for their shortest part.
SHORT_LENGTHS = 16
STEPS = 400


class Slots(NamedTuple):
    """Places for pieces: those of ``length`` with ranks from ``first`` on go to windows from ``window`` on."""

    length: np.ndarray
    first: np.ndarray
    window: np.ndarray
    offset: np.ndarray


def window_combinations(size: int) -> np.ndarray:
    """Length pairs and triples that fill a window of ``size``; 0 stands for no third length."""
    longer = np.arange((size + 1) // 2, size)
    pairs = np.stack([np.zeros_like(longer), size - longer, longer], axis=1)
    triples = [
        np.stack([np.full_like(b, a), b, size - a - b], axis=1)
        for a in np.unique(np.linspace(1, max(size // 3, 1), SHORT_LENGTHS).astype(int))
        for b in [np.arange(a, (size - a) // 2 + 1)]
    ]
    return np.concatenate([pairs, *triples])


def fit_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to the histogram in the least-squares sense.

    Accelerated projected gradient steps; the matrix of combinations is only ever
    applied, as sums and lookups by length, and never built.
    """
    size = len(histogram)
    flat = combinations.ravel()
    target = histogram.astype(float)
    target[0] = 0
    per_length = np.bincount(flat, minlength=size)[1:]
    step = 1.0 / max(3.0 * per_length.max(), 1.0)
    x = np.zeros(len(combinations))
    y, pace = x, 1.0
    for _ in range(STEPS):
        missing = target - np.bincount(flat, weights=np.repeat(y, 3), minlength=size)
        missing[0] = 0
        following = np.maximum(y + step * missing[combinations].sum(axis=1), 0)
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        y = following + (pace - 1) / next_pace * (following - x)
        x, pace = following, next_pace
    return x


def plan_windows(histogram: np.ndarray) -> Slots:
    """Slots for every piece of a histogram whose last entry counts the full windows."""
    size = len(histogram) - 1
    left = histogram.astype(np.int64).copy()
    taken = np.zeros_like(left)
    slots: list[tuple[int, int, int, int]] = []
    windows = 0

    def place(lengths: list[int], repeats: int) -> None:
        nonlocal windows
        offset = 0
        for length in lengths:
            slots.append((length, taken[length], windows, offset))
            taken[length] += repeats
            left[length] -= repeats
            offset += length
        windows += repeats

    if left[size]:
        place([size], int(left[size]))
    combinations = window_combinations(size)
    repeats = np.rint(fit_repeats(combinations, left)).astype(np.int64)
    for k in np.argsort(-repeats, kind="stable"):
        if not repeats[k]:
            break
        lengths = [int(n) for n in combinations[k] if n]
        fits = min(int(left[n]) // lengths.count(n) for n in lengths)
        if fits:
            place(lengths, min(fits, int(repeats[k])))
    # What is left: the longest piece first, then always the longest that still fits.
    for longest in range(size - 1, 0, -1):
        while left[longest]:
            lengths, room = [longest], size - longest
            uses = {longest: 1}
            for n in range(min(longest, room), 0, -1):
                while n <= room and left[n] > uses.get(n, 0):
                    lengths.append(n)
                    uses[n] = uses.get(n, 0) + 1
                    room -= n
            place(lengths, min(int(left[n]) // k for n, k in uses.items()))
    table = np.array(sorted(slots), dtype=np.int64).reshape(-1, 4)
    return Slots(*table.T)


def cut_documents(docs: DataFrame, window: int = 1024, tokenizer_path: str | None = None, end_id: int = 0) -> DataFrame:
    """Encode documents and cut their ids at every full window; one row per piece.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.
    ``rank`` numbers the pieces of equal length within a ``block``, the rows of one task.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(path)
        block = TaskContext.get().partitionId()
        seen = np.zeros(window + 1, dtype=np.int64)
        for part in text_slices(batches):
            ids, offsets = with_end_ids(*encoder.encode(part.column("text")), end_id)
            totals = np.diff(offsets)
            pieces = -(-totals // window)
            row = np.repeat(np.arange(len(totals)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(window, totals[row] - start)
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=window + 1)
            rank = np.empty_like(length)
            rank[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts, counts)
            rank += seen[length]
            seen += counts
            raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
            at = offsets[row] + start
            crc = [crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(row)),
                    *map(pa.array, (start, length, np.array(crc, dtype=np.int64), totals[row], np.full(len(row), block), rank)),
                ],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "block", "rank"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES_SCHEMA)


def place_pieces(pieces: DataFrame, window: int = 1024) -> DataFrame:
    """Give each written piece its ``sequence_id`` and ``offset``; pieces of a window never overlap."""
    counts = pieces.groupBy("length", "block").agg(F.count("*").alias("n"))
    histogram = np.zeros(window + 1, dtype=np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():
        histogram[length] = n
    slots = plan_windows(histogram)
    blocks = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "block", F.coalesce(F.sum("n").over(blocks), F.lit(0)).alias("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.searchsorted(slots.length, np.arange(window + 2))
        # Slots are sorted by length and first rank, so one sorted key finds a piece's slot.
        stride = int(histogram.max(initial=0)) + 1
        keys = slots.length * stride + slots.first
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            slot = np.searchsorted(keys, length * stride + rank, side="right") - 1
            assert (slot >= bounds[length]).all()
            sequence = slots.window[slot] + rank - slots.first[slot]
            kept = [batch.column(c) for c in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(sequence), pa.array(slots.offset[slot])],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"],
            )

    ranked = pieces.join(before, ["length", "block"]).withColumn("rank", F.col("rank") + F.col("before")).drop("before", "block")
    return ranked.mapInArrow(
        place,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def pack_documents(docs: DataFrame, window: int = 1024, tokenizer_path: str | None = None, end_id: int = 0) -> DataFrame:
    """Place every token of every document in one window; a row says where a piece of a document lies."""
    return place_pieces(write_table(cut_documents(docs, window, tokenizer_path, end_id), "packing_pieces"), window)
