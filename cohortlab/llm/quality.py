"""Quality rules: base counts of every text and bands of character n-gram perplexity.

Spark counts all character trigrams of the corpus, and from them a modified
Kneser-Ney model is derived and kept as sorted arrays. It has at most 2^24
trigrams, so it fits every task. Each text gets a perplexity, and each language
its own band around the middle of its texts; texts outside fail.

A null or empty text has no words and fails the base rule. A null language is a
language of its own. Repeated rows are judged one by one; other columns are
dropped by ``judge_quality`` and kept by ``keep_good_documents``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.symbols import SYMBOLS, WordSymbols, count_windows, sums_by_text, word_symbols
from cohortlab.llm.text import Words, flat_lists, split_words, text_slices
from cohortlab.sources.store import write_table

SYMBOL_CHARACTERS = "[#*$%&|<>]"
#: At this number of words a band is wider by the square root of two.
SHORT_WORDS = 100
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SCORED_SCHEMA = "doc_id long, lang string, text_key long, " + ", ".join(f"{c} long" for c in COUNTS) + ", log_perplexity double"


def trigrams(symbols: WordSymbols) -> np.ndarray:
    """Each symbol after the first blank with the two before it, 0 where they lie outside its word."""
    flat = symbols.flat
    before = np.where(symbols.from_start >= 2, np.concatenate([[0], flat[:-2]]).astype(np.uint64), 0)
    return ((before << np.uint64(16)) | (flat[:-1] << np.uint64(8)) | flat[1:]).astype(np.int64)


class KneserNey(NamedTuple):
    """Trigram probabilities in the order of sorted keys, and what unseen trigrams fall back to."""

    keys: np.ndarray
    log_p: np.ndarray
    context_rest: np.ndarray
    pair_p: np.ndarray

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        fallback = np.log(self.context_rest[keys >> 8] * self.pair_p[keys & 0xFFFF])
        if not len(self.keys):
            return fallback
        place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[place] == keys, self.log_p[place], fallback)


def discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2, and 3 or more."""
    n = [max(int((counts == k).sum()), 1) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([0.0, 1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0, [0, 0.95, 1.9, 2.85])


def smoothed(contexts: np.ndarray, counts: np.ndarray, lower: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Interpolated probability of each entry, and per context the share left to the lower order."""
    off = discounts(counts)[np.minimum(counts, 3)]
    totals = np.bincount(contexts, weights=counts, minlength=size)
    rest = np.divide(np.bincount(contexts, weights=off, minlength=size), totals, out=np.ones(size), where=totals > 0)
    return (counts - off) / totals[contexts] + rest[contexts] * lower, rest


def fit_kneser_ney(keys: np.ndarray, counts: np.ndarray) -> KneserNey:
    """The model of trigram counts; ``keys`` are sorted."""
    pairs, pair_counts = np.unique(keys & 0xFFFF, return_counts=True)
    singles, single_counts = np.unique(pairs & 0xFF, return_counts=True)
    single_p = np.full(SYMBOLS, 1 / SYMBOLS)
    if len(keys):
        seen, rest = smoothed(np.zeros(len(singles), dtype=np.int64), single_counts, single_p[singles], 1)
        single_p = single_p * rest[0]
        single_p[singles] = seen
    seen, pair_rest = smoothed(pairs >> 8, pair_counts, single_p[pairs & 0xFF], SYMBOLS)
    pair_p = (pair_rest[:, None] * single_p).ravel()
    pair_p[pairs] = seen
    p, context_rest = smoothed(keys >> 8, counts, pair_p[keys & 0xFFFF], SYMBOLS**2)
    return KneserNey(keys, np.log(p), np.maximum(context_rest, 1e-9), pair_p)


def repeated_within(texts: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For entries in text order: whether the text has the value earlier, and whether it has it elsewhere at all."""
    order = np.argsort(values, kind="stable")
    same = (np.diff(values[order]) == 0) & (np.diff(texts[order]) == 0)
    earlier, anywhere = np.zeros(len(values), dtype=bool), np.zeros(len(values), dtype=bool)
    earlier[order[1:]] = same
    anywhere[order[1:]] = same
    anywhere[order[:-1]] |= same
    return earlier, anywhere


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, its lines with a word that equal an earlier line."""
    offsets, lines = flat_lists(pc.split_pattern(texts, "\n"))
    encoded = lines.dictionary_encode()
    worded = pc.match_substring_regex(encoded.dictionary, r"[^ \t-\r]").to_numpy(zero_copy_only=False)
    ids = encoded.indices.to_numpy()
    earlier, _ = repeated_within(np.repeat(np.arange(len(texts)), np.diff(offsets)), ids)
    return np.diff(np.concatenate([[0], np.cumsum(earlier & worded[ids])])[offsets])


def repeated_words(words: Words) -> np.ndarray:
    """Per text, its words in three-word windows that occur at least twice in it."""
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    inside = text[2:] == text[:-2]
    ids = words.ids.astype(np.int64)
    _, pairs = np.unique(ids[:-1] * len(words.vocabulary) + ids[1:], return_inverse=True) if len(ids) > 1 else (None, ids[:0])
    starts = np.flatnonzero(inside)
    _, again = repeated_within(text[starts], pairs[starts] * len(words.vocabulary) + ids[starts + 2])
    covered = np.zeros(len(ids), dtype=bool)
    for k in range(3):
        covered[starts[again] + k] = True
    return np.diff(np.concatenate([[0], np.cumsum(covered)])[words.offsets])


def score_texts(docs: DataFrame, model: KneserNey) -> DataFrame:
    """Base counts and log-perplexity of every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = part.column("text")
            words = split_words(texts)
            vocabulary = words.vocabulary
            symbols = word_symbols(vocabulary)
            log_p = np.bincount(symbols.word, weights=model.log_probability(trigrams(symbols)), minlength=len(vocabulary))
            chars = pc.utf8_length(vocabulary).to_numpy(zero_copy_only=False).astype(np.int64)
            marks = pc.count_substring_regex(vocabulary, SYMBOL_CHARACTERS).to_numpy(zero_copy_only=False).astype(np.int64)
            n_words = np.diff(words.offsets)
            word_chars = sums_by_text(words, chars)
            counts = [n_words, word_chars, sums_by_text(words, marks), repeated_lines(texts), repeated_words(words)]
            log_perplexity = -sums_by_text(words, log_p) / np.maximum(word_chars + n_words, 1)
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("doc_id", "lang", "text_key")), *map(pa.array, counts), pa.array(log_perplexity)],
                ["doc_id", "lang", "text_key", *COUNTS, "log_perplexity"],
            )

    keyed = docs.select("doc_id", "lang", F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(score, SCORED_SCHEMA)


def judge_quality(docs: DataFrame, width: float = 5.0) -> DataFrame:
    """Base counts, perplexity and verdict of every document.

    A language's band reaches ``width`` times the distance from the median to the
    quartile on each side, over its texts that pass the base rule. It is wider
    for short texts, whose perplexity varies more by chance.
    """
    table = count_windows(docs, trigrams).toPandas().sort_values("window")
    model = fit_kneser_ney(table["window"].to_numpy(), table["n"].to_numpy())
    scored = write_table(score_texts(docs, model), "quality_scores")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = scored.withColumn("base_failed", failed)
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 10_000)
    bands = judged.where("not base_failed").groupBy(F.col("lang").alias("band_lang")).agg(quartiles.alias("q"))
    reach = width * F.sqrt(1 + SHORT_WORDS / F.greatest("n_words", F.lit(1)))
    low = F.col("q")[1] - reach * (F.col("q")[1] - F.col("q")[0])
    high = F.col("q")[1] + reach * (F.col("q")[2] - F.col("q")[1])
    inside = F.col("log_perplexity").between(low, high)
    return judged.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
        F.exp("log_perplexity").alias("perplexity"), "lang", "text_key",
    )


def keep_good_documents(docs: DataFrame, width: float = 5.0) -> DataFrame:
    """The documents that the quality rules keep, with all their columns."""
    kept = judge_quality(docs, width).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key"))
    return docs.join(
        kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_key")), "left_semi"
    )
