"""Arrow helpers for whole texts: slicing batches by size and splitting words."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20
#: Words are runs of characters other than blanks and the controls from tab to carriage return.
WORD_BREAK = r"[ \t-\r]+"


class Words(NamedTuple):
    """Words of a slice: text i holds ``ids[offsets[i]:offsets[i + 1]]``, indexes into ``vocabulary``."""

    offsets: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice fill ``SLICE_BYTES`` or are a single text; null becomes empty."""
    for batch in batches:
        texts = batch.column(column).fill_null("")
        batch = batch.set_column(batch.schema.get_field_index(column), column, texts)
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
            yield batch.slice(start, end - start)
            start = end
    # Idle workers would keep the memory of their largest slice.
    pa.default_memory_pool().release_unused()


def flat_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Offsets from 0 and the flat values of a list array."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return offsets - offsets[0], lists.flatten()


def split_words(texts: pa.Array) -> Words:
    """The words of every text, each distinct word stored once."""
    offsets, values = flat_lists(pc.split_pattern_regex(texts, WORD_BREAK))
    encoded = values.dictionary_encode()
    ids = encoded.indices.to_numpy()
    full = pc.greater(pc.binary_length(encoded.dictionary), 0).to_numpy(zero_copy_only=False)
    if full.all():
        return Words(offsets, ids, encoded.dictionary)
    keep = full[ids]
    counts = np.concatenate([[0], np.cumsum(keep)])
    return Words(counts[offsets], ids[keep], encoded.dictionary)


def ragged_take(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[starts[i]:starts[i] + lengths[i]]`` for every i, joined."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    positions = np.arange(total, dtype=np.int64)
    positions += np.repeat(starts - (ends - lengths), lengths)
    return values[positions]
