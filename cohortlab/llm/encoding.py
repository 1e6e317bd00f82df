"""Byte-level BPE token ids of whole texts, each distinct word encoded once per slice.

A byte-level BPE with the usual split pattern starts a new unit at every single
blank between two other characters. So a text's ids are its words' ids joined,
and a word needs encoding once per slice, not once per occurrence. Texts with
white space beside a blank are encoded whole.

The ids are those of the ``tokenizers`` library for the given file. Words of
Latin letters go through ``tiktoken`` with the same vocabulary, which gives the
same ids several times faster; all other text goes through ``tokenizers``.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from cohortlab.llm.text import flat_lists, ragged_take

#: Words for which both libraries agree on what is a letter; "<" could begin a special token.
LATIN_WORD = r"^[\n!-;=-~À-ɏ]+$"
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for their own code; the other bytes take
    the letters from code 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


class TextEncoder:
    """Encodes arrays of texts with the tokenizer of a ``tokenizers`` file, adding no special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        letters = byte_letters()
        ranks = {
            bytes(letters[c] for c in token): i
            for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items()
            if all(c in letters for c in token)
        }
        self.latin = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.after_blank = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.after_blank[[i for token, i in ranks.items() if token.startswith(b" ")]] = True

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every text, joined, and their numbers."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))
        return np.fromiter(chain.from_iterable(ids), dtype=np.uint32, count=int(lengths.sum())), lengths

    def _latin_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that each follow a blank; an id whose bytes start with the blank starts a word."""
        if not words:
            return np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64)
        ids = self.latin.encode_to_numpy(" " + " ".join(words), disallowed_special=())
        return ids, np.diff(np.flatnonzero(self.after_blank[ids]), append=len(ids))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, joined, and the offset of each text's ids (one more than texts)."""
        offsets, values = flat_lists(pc.split_pattern(texts, " "))
        encoded = values.dictionary_encode()
        entries, words = encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
        plain = pc.equal(pc.utf8_trim_whitespace(words), words).to_numpy(zero_copy_only=False)
        plain &= pc.greater(pc.binary_length(words), 0).to_numpy(zero_copy_only=False)
        odd_before = np.concatenate([[0], np.cumsum(~plain[entries])])
        whole = np.diff(odd_before[offsets]) > 0

        # Vocabulary entries: words after a blank, then one entry per text (its
        # first word, or all of it where it is encoded whole), then an empty one.
        firsts = np.where(whole, texts.to_numpy(zero_copy_only=False), words.take(encoded.indices.take(pa.array(offsets[:-1]))).to_numpy(zero_copy_only=False))
        latin = pc.match_substring_regex(words, LATIN_WORD).to_numpy(zero_copy_only=False)
        used = np.zeros(len(words), dtype=bool)
        inner = np.repeat(~whole, np.diff(offsets))
        inner[offsets[:-1]] = False
        used[entries[inner]] = True
        fast, slow = np.flatnonzero(used & latin), np.flatnonzero(used & ~latin)
        place = np.zeros(len(words), dtype=np.int64)
        place[np.concatenate([fast, slow])] = np.arange(len(fast) + len(slow))
        fast_ids, fast_lengths = self._latin_words(words.take(pa.array(fast)).to_pylist())
        other = [" " + w for w in words.take(pa.array(slow)).to_pylist()]
        other_ids, other_lengths = self._each([*other, *firsts])
        ids = np.concatenate([fast_ids, other_ids])
        lengths = np.concatenate([fast_lengths, other_lengths, [0]])
        starts = np.cumsum(lengths) - lengths
        entries = np.where(inner, place[entries], len(lengths) - 1)
        entries[offsets[:-1]] = len(fast) + len(slow) + np.arange(len(texts))
        taken = lengths[entries]
        ends = np.concatenate([[0], np.cumsum(taken)])
        return ragged_take(ids, starts[entries], taken), ends[offsets]


def with_end_ids(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return np.insert(ids, offsets[1:], np.uint32(end_id)), offsets + np.arange(len(offsets))
