"""Fingerprints of texts that estimate how much two texts share.

The shingles of a text are its runs of ``SHINGLE_BYTES`` bytes, one for every byte,
the first ones filled up in front. Each distinct shingle gets a hash of 48 bits. A
fingerprint keeps every hash below a fixed ``FRACTION`` of their range. So a long
text has a long fingerprint, and a paragraph can still be found in a book: below the
threshold both fingerprints are complete, and what they share there is an unbiased
sample of what the texts share. A text that leaves fewer than ``LEAST`` hashes keeps
its ``LEAST`` smallest instead (or all it has), which gives short texts a higher
threshold of their own. Two fingerprints are compared below the lower of their
thresholds.

The fingerprint of two texts' joint shingles follows from their fingerprints alone
(``merged``), so collections can be fingerprinted in parts.

A fingerprint is a string: its hashes in ascending order, eight base64 digits each.
An empty or null text has an empty one.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHINGLE_BYTES = 24
HASH_BITS = 48
FRACTION = 1 / 64
LEAST = 64
THRESHOLD = np.uint64(FRACTION * 2**HASH_BITS)

#: Bytes of text hashed at once; the arrays then stay in a core's cache.
CHUNK_BYTES = 1 << 18
#: Rows handled at once; a row number and a hash share 64 bits.
CHUNK_ROWS = 1 << 15

_HASH = np.uint64((1 << HASH_BITS) - 1)
_ROW_SHIFT = np.uint64(HASH_BITS)
_FILL = "\0" * (SHINGLE_BYTES - 1)
#: Random odd multipliers, one per eight bytes of a shingle, and one to mix the result.
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _shingle_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the shingle that starts at each byte of ``data``, for all that are complete."""
    count = len(data) - SHINGLE_BYTES + 1
    total = np.zeros(count, np.uint64)
    for i, multiplier in enumerate(_MULTIPLIERS):
        total += np.ndarray(count, "<u8", data, offset=8 * i, strides=(1,)) * multiplier
    total ^= total >> np.uint64(32)
    total *= _MIX
    return total >> np.uint64(64 - HASH_BITS)


def _distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct keys."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def _smallest(keys: np.ndarray, rows: int) -> np.ndarray:
    """Of sorted distinct keys (row, hash), those a fingerprint keeps."""
    row = (keys >> _ROW_SHIFT).astype(np.int64)
    rank = np.arange(len(keys)) - np.searchsorted(row, np.arange(rows))[row]
    return keys[(rank < LEAST) | ((keys & _HASH) < THRESHOLD)]


def _chunk_keys(texts: pa.Array) -> np.ndarray:
    """The kept hashes of some texts as sorted keys (row, hash)."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    if not lengths.any():
        return np.zeros(0, np.uint64)
    filled = pc.binary_join_element_wise(pa.scalar(_FILL, texts.type), texts, pa.scalar("", texts.type))
    data = np.frombuffer(b"".join(filled.cast(pa.large_binary()).to_pylist()), np.uint8)
    starts = np.concatenate([[0], np.cumsum(lengths + len(_FILL))])
    hashes = _shingle_hashes(data)

    # Few of a long text's hashes are kept, so most are left out before sorting.
    share = np.maximum(FRACTION, np.minimum(1.0, 3 * LEAST / np.maximum(lengths, 1)))
    limits = (share * 2**HASH_BITS).astype(np.uint64)
    found = []
    for all_rows in (False, True):
        # Texts that repeat themselves can have too few distinct hashes below their limit.
        if all_rows:
            counts = np.bincount((found[0] >> _ROW_SHIFT).astype(np.int64), minlength=len(lengths))
            short = (counts < LEAST) & (share < 1)
            if not short.any():
                break
            limits = np.where(short, np.uint64(1 << HASH_BITS), np.uint64(0))
        near = np.flatnonzero(hashes < np.repeat(limits, lengths + len(_FILL))[: len(hashes)])
        row = np.searchsorted(starts, near, side="right") - 1
        own = near - starts[row] < lengths[row]
        found.append(_distinct((row[own].astype(np.uint64) << _ROW_SHIFT) | hashes[near[own]]))
    return _smallest(_distinct(np.concatenate(found)), len(lengths))


def _chunks(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``CHUNK_BYTES``, or a single text."""
    ends, start = np.cumsum(lengths), 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = int(np.searchsorted(ends, before + CHUNK_BYTES, side="right"))
        end = min(max(start + 1, end), start + CHUNK_ROWS)
        yield start, end
        start = end


def _encoded(keys: np.ndarray, rows: int) -> list[str]:
    six_bytes = (keys & _HASH).astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:]
    digits = base64.b64encode(six_bytes.tobytes()).decode()
    ends = 8 * np.searchsorted(keys >> _ROW_SHIFT, np.arange(rows + 1, dtype=np.uint64))
    return [digits[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]


def _decoded(fingerprints: pd.Series) -> np.ndarray:
    """Sorted keys (row, hash) of up to ``CHUNK_ROWS`` fingerprints; null counts as empty."""
    texts = fingerprints.fillna("")
    six_bytes = np.frombuffer(base64.b64decode("".join(texts)), np.uint8).reshape(-1, 6)
    hashes = np.pad(six_bytes, ((0, 0), (2, 0))).view(">u8").ravel().astype(np.uint64)
    counts = texts.str.len().to_numpy().astype(np.int64) // 8
    return (np.repeat(np.arange(len(texts), dtype=np.uint64), counts) << _ROW_SHIFT) | hashes


def fingerprint_texts(texts: pa.Array) -> list[str]:
    """The fingerprint of every text."""
    texts = texts.fill_null("")
    found: list[str] = []
    for start, end in _chunks(pc.binary_length(texts).to_numpy().astype(np.int64)):
        found += _encoded(_chunk_keys(texts.slice(start, end - start)), end - start)
    return found


def add_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``{text column: fingerprint column}``.

    Other columns stay as they are.
    """
    names = [columns.get(name, name) for name in rows.columns]
    schema = T.StructType(
        [T.StructField(new, T.StringType() if old.name in columns else old.dataType) for new, old in zip(names, rows.schema)]
    )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = [
                pa.array(fingerprint_texts(column), pa.string()) if name in columns else column
                for name, column in zip(batch.schema.names, batch.columns)
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return rows.mapInArrow(add, schema)


def _shared(a: pd.Series, b: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of a, of b and of both, counted below the lower threshold of each pair."""
    keys, counts, limit = [_decoded(a), _decoded(b)], [], np.full(len(a), _HASH)
    for side in keys:
        row = (side >> _ROW_SHIFT).astype(np.int64)
        count = np.bincount(row, minlength=len(a))
        full = np.flatnonzero(count >= LEAST)
        largest = side[np.cumsum(count)[full] - 1] & _HASH
        limit[full] = np.minimum(limit[full], np.maximum(largest, THRESHOLD - np.uint64(1)))
    for side in (*keys, np.intersect1d(*keys, assume_unique=True)):
        row = (side >> _ROW_SHIFT).astype(np.int64)
        counts.append(np.bincount(row[(side & _HASH) <= limit[row]], minlength=len(a)))
    return tuple(counts)


def _by_chunk(values, a: pd.Series, b: pd.Series) -> pd.Series:
    parts = [values(a[i : i + CHUNK_ROWS], b[i : i + CHUNK_ROWS]) for i in range(0, len(a), CHUNK_ROWS)]
    return pd.Series(np.concatenate(parts) if parts else [])


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Shingles that two fingerprinted texts share, as part of all that either has; 1 for two empty texts."""

    def values(a: pd.Series, b: pd.Series) -> np.ndarray:
        in_a, in_b, in_both = _shared(a, b)
        either = in_a + in_b - in_both
        return np.where(either == 0, 1.0, in_both / np.maximum(either, 1))

    return _by_chunk(values, a, b)


@F.pandas_udf(T.DoubleType())
def containment(a: pd.Series, b: pd.Series) -> pd.Series:
    """Part of the first text's shingles that the second has too; 1 for an empty first text."""

    def values(a: pd.Series, b: pd.Series) -> np.ndarray:
        in_a, _, in_both = _shared(a, b)
        return np.where(in_a == 0, 1.0, in_both / np.maximum(in_a, 1))

    return _by_chunk(values, a, b)


@F.pandas_udf(T.StringType())
def merged(a: pd.Series, b: pd.Series) -> pd.Series:
    """Fingerprint of all shingles that either of two fingerprinted texts has."""

    def values(a: pd.Series, b: pd.Series) -> np.ndarray:
        return np.array(_encoded(_smallest(_distinct(np.concatenate([_decoded(a), _decoded(b)])), len(a)), len(a)), object)

    return _by_chunk(values, a, b)
