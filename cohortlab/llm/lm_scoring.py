"""Masked pseudo-likelihood of texts under a small bidirectional network.

The network predicts every character from the three before and the three after
it. Spark counts all character windows of the corpus; the network is trained on
those counts where they lie, each task going over its share and the tasks'
weights being averaged after every round. A document's score is the sum of the
log-probabilities of its characters, each masked in turn.

A null or empty text has no characters and a score of 0. Repeated rows and null
ids are scored one by one; other columns are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.symbols import SYMBOLS, WordSymbols, count_windows, sums_by_text, word_symbols
from cohortlab.llm.text import split_words, text_slices
from cohortlab.sources.store import write_table

#: Characters that the network sees on each side.
REACH = 3
EMBEDDING, HIDDEN = 8, 48
BATCH = 4096
SCORE_SCHEMA = "doc_id long, n_symbols long, log_likelihood double, mean_log_likelihood double"


def masked_windows(symbols: WordSymbols) -> np.ndarray:
    """Each symbol packed with its neighbours, which are 0 outside its word; the masked one is last."""
    flat = np.concatenate([np.zeros(REACH, np.uint64), symbols.flat, np.zeros(REACH, np.uint64)])
    n = len(symbols.flat) - 1
    packed = np.zeros(n, dtype=np.uint64)
    for k in [*range(-REACH, 0), *range(1, REACH + 1)]:
        inside = symbols.from_start >= -k if k < 0 else symbols.to_end >= k
        packed = (packed << np.uint64(8)) | np.where(inside, flat[REACH + 1 + k : REACH + 1 + k + n], np.uint64(0))
    return ((packed << np.uint64(8)) | symbols.flat[1:]).astype(np.int64)


def unpack(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Context symbols and masked symbol of each window."""
    shifts = 8 * np.arange(2 * REACH, 0, -1)
    return (windows[:, None] >> shifts) & 0xFF, windows & 0xFF


class Network(NamedTuple):
    embedding: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def forward(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Embedded contexts, hidden layer and log-probability of every symbol."""
        inputs = self.embedding[contexts].reshape(len(contexts), 2 * REACH * EMBEDDING)
        middle = np.tanh(inputs @ self.hidden + self.hidden_bias)
        logits = middle @ self.output + self.output_bias
        logits -= logits.max(axis=1, keepdims=True)
        return inputs, middle, logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def log_probability(self, windows: np.ndarray) -> np.ndarray:
        """Of the masked symbol of each window."""
        found = np.zeros(len(windows))
        for k in range(0, len(windows), BATCH):
            contexts, masked = unpack(windows[k : k + BATCH])
            found[k : k + BATCH] = self.forward(contexts)[2][np.arange(len(masked)), masked]
        return found

    def gradient(self, windows: np.ndarray, weights: np.ndarray) -> Network:
        """Of the mean weighted negative log-likelihood."""
        contexts, masked = unpack(windows)
        inputs, middle, log_p = self.forward(contexts)
        error = np.exp(log_p)
        error[np.arange(len(masked)), masked] -= 1
        error *= (weights / weights.sum())[:, None].astype(np.float32)
        back = (error @ self.output.T) * (1 - middle**2)
        embedding = np.zeros_like(self.embedding)
        np.add.at(embedding, contexts.ravel(), (back @ self.hidden.T).reshape(-1, EMBEDDING))
        return Network(embedding, inputs.T @ back, back.sum(axis=0), middle.T @ error, error.sum(axis=0))


def new_network(seed: int = 0) -> Network:
    draw = np.random.default_rng(seed)
    shapes = [(SYMBOLS, EMBEDDING), (2 * REACH * EMBEDDING, HIDDEN), (HIDDEN,), (HIDDEN, SYMBOLS), (SYMBOLS,)]
    return Network(*(draw.normal(0, 0.3 if k == 0 else 0.1, s).astype(np.float32) for k, s in enumerate(shapes)))


def flatten(network: Network) -> np.ndarray:
    return np.concatenate([x.ravel() for x in network])


def restore(values: np.ndarray) -> Network:
    parts, start = [], 0
    for like in new_network():
        parts.append(values[start : start + like.size].reshape(like.shape).astype(np.float32))
        start += like.size
    return Network(*parts)


class Trainer:
    """Adam steps on batches of windows."""

    def __init__(self, network: Network, pace: float):
        self.values, self.pace, self.steps = flatten(network), pace, 0
        self.mean, self.square = np.zeros_like(self.values), np.zeros_like(self.values)

    def learn(self, windows: np.ndarray, weights: np.ndarray) -> None:
        slope = flatten(restore(self.values).gradient(windows, weights))
        self.steps += 1
        self.mean += 0.1 * (slope - self.mean)
        self.square += 0.01 * (slope**2 - self.square)
        scale = np.sqrt(self.square / (1 - 0.99**self.steps)) + 1e-8
        self.values -= self.pace * self.mean / (1 - 0.9**self.steps) / scale


def train_network(windows: DataFrame, rounds: int = 3, pace: float = 0.01) -> Network:
    """Train on counted windows: ``window``, ``n``."""
    network = new_network()
    for k in range(rounds):

        def learn(batches: Iterator[pa.RecordBatch], start=network, pace=pace / (k + 1)) -> Iterator[pa.RecordBatch]:
            trainer, seen = Trainer(start, pace), 0
            for batch in batches:
                found, n = (batch.column(c).to_numpy() for c in ("window", "n"))
                for i in range(0, len(found), BATCH):
                    # Very frequent windows would drown all others in a batch: their count enters by its root.
                    trainer.learn(found[i : i + BATCH], np.sqrt(n[i : i + BATCH]))
                seen += len(found)
            if seen:
                place = np.arange(len(trainer.values))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(place), pa.array(trainer.values.astype(float) * seen), pa.array(np.full(len(place), float(seen)))],
                    ["place", "value", "seen"],
                )

        learned = windows.mapInArrow(learn, "place long, value double, seen double")
        mean = learned.groupBy("place").agg((F.sum("value") / F.sum("seen")).alias("value")).toPandas().sort_values("place")
        if len(mean):
            network = restore(mean["value"].to_numpy())
    return network


def score_documents(docs: DataFrame, network: Network) -> DataFrame:
    """Summed and mean log-probability of the characters of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(part.column("text"))
            symbols = word_symbols(words.vocabulary)
            windows, place = np.unique(masked_windows(symbols), return_inverse=True)
            log_p = np.bincount(symbols.word, weights=network.log_probability(windows)[place], minlength=len(words.vocabulary))
            sizes = np.bincount(symbols.word, minlength=len(words.vocabulary))
            total, n = sums_by_text(words, log_p), sums_by_text(words, sizes)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n.astype(np.int64)), pa.array(total), pa.array(total / np.maximum(n, 1))],
                ["doc_id", "n_symbols", "log_likelihood", "mean_log_likelihood"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, SCORE_SCHEMA)


def pseudo_likelihood(docs: DataFrame) -> DataFrame:
    """Train the network on all texts and score each of them."""
    return score_documents(docs, train_network(write_table(count_windows(docs, masked_windows), "lm_windows")))
