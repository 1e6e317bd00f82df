"""Words as sequences of 8-bit symbols, for character models.

Latin-1 characters are their own symbol and all others share the same 256 by
remainder, so a model's tables have a fixed largest size in every script.
A word stands between two blanks, and no context reaches past them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.text import Words, split_words, text_slices

SYMBOLS = 256


class WordSymbols(NamedTuple):
    """All words in a row, each symbol with its distance to the blanks around its word.

    The blank before the first word is ``flat[0]``; position i belongs to word
    ``word[i]``, a word's closing blank included.
    """

    flat: np.ndarray
    word: np.ndarray
    from_start: np.ndarray
    to_end: np.ndarray


def word_symbols(words: pa.Array) -> WordSymbols:
    joined = " " + "".join(w + " " for w in words.to_pylist())
    flat = (np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4") % SYMBOLS).astype(np.uint64)
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    blanks = np.flatnonzero(points == 32)
    lengths = np.diff(blanks)
    word = np.repeat(np.arange(len(lengths)), lengths)
    from_start = np.arange(1, len(flat)) - np.repeat(blanks[:-1], lengths)
    return WordSymbols(flat, word, from_start, np.repeat(lengths, lengths) - from_start)


def count_windows(docs: DataFrame, windows) -> DataFrame:
    """Sum how often each packed window occurs in all texts: ``window``, ``n``.

    ``windows`` packs the windows of ``WordSymbols`` into integers. A task sums its
    own windows before anything is shuffled, each distinct word looked at once per slice.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for part in text_slices(batches):
            words = split_words(part.column("text"))
            symbols = word_symbols(words.vocabulary)
            occurrences = np.bincount(words.ids, minlength=len(words.vocabulary))[symbols.word]
            found = np.concatenate([keys, windows(symbols)])
            keys, place = np.unique(found, return_inverse=True)
            sums = np.bincount(place, weights=np.concatenate([sums, occurrences]), minlength=len(keys)).astype(np.int64)
            if len(keys) > MOST_KEYS:
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums)], ["window", "n"])
                keys, sums = keys[:0], sums[:0]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sums)], ["window", "n"])

    return docs.select("text").mapInArrow(count, "window long, n long").where("n > 0").groupBy("window").agg(F.sum("n").alias("n"))


#: A task passes its sums on when it holds this many windows.
MOST_KEYS = 2_000_000


def sums_by_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sum of a value per vocabulary word over the words of each text."""
    total = np.concatenate([[0], np.cumsum(values[words.ids])])
    return np.diff(total[words.offsets])
