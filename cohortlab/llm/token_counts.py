"""Token counts of whole texts under a SentencePiece model, without building their ids.

The model writes a blank as a mark that only ever begins a piece, so the pieces
of a text are the pieces of its blank-separated pre-tokens. Each slice of texts
counts the pieces of every distinct pre-token once, joins the counts to the
pre-tokens of each document and sums them. Nothing is shuffled.

A null text counts as empty and has no tokens. Rows are counted one by one, so
repeated rows and null ids come back as they are; other columns are dropped.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cohortlab.llm.text import flat_lists, text_slices

#: How the model writes a blank.
BLANK_MARK = "▁"


class PieceCounter:
    """Numbers of pieces per text under a SentencePiece model file."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.separable = not any(BLANK_MARK in p.lstrip(BLANK_MARK) for p in pieces)

    def _lengths(self, texts: pa.Array) -> np.ndarray:
        ids = self.model.encode(texts.to_pylist(), num_threads=1)
        return np.fromiter(map(len, ids), dtype=np.int64, count=len(ids))

    def count(self, texts: pa.Array) -> np.ndarray:
        if not self.separable:
            return self._lengths(texts)
        offsets, values = flat_lists(pc.split_pattern(texts, " "))
        encoded = values.dictionary_encode()
        entries, pre_tokens = encoded.indices.to_numpy(), encoded.dictionary
        # A run of blanks, or the mark itself, can merge with what follows: such texts are counted whole.
        odd = pc.or_(pc.equal(pre_tokens, ""), pc.match_substring(pre_tokens, BLANK_MARK)).to_numpy(zero_copy_only=False)
        pieces = self._lengths(pre_tokens)
        total = np.concatenate([[0], np.cumsum(pieces[entries])])
        counts = np.diff(total[offsets])
        odd_total = np.concatenate([[0], np.cumsum(odd[entries])])
        whole = np.flatnonzero(np.diff(odd_total[offsets]))
        counts[whole] = self._lengths(texts.take(pa.array(whole)))
        return counts


def count_tokens(docs: DataFrame, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(path)
        for part in text_slices(batches):
            texts = part.column("text")
            n_tokens = counter.count(texts)
            columns = [part.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), n_tokens, n_tokens > limit]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) if isinstance(c, np.ndarray) else c for c in columns],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
