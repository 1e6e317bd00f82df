"""Toxicity scores by a support vector machine over a subsequence string kernel.

The kernel compares words by their common subsequences of letters, gaps and
inserted characters weighing them down, so "idi-ot" still resembles "idiot".
Landmarks, the words that set toxic training texts apart, span a Nyström
approximation of the kernel; a text is its closest word to every landmark. A
linear support vector machine separates the texts there and a logistic curve
turns its margin into a score.

The model learns from a bounded sample of labelled texts. A null or empty text
gets the score of a text without any resemblance. Repeated rows and null ids are
scored one by one; other columns are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.text import Words, split_words, text_slices

ORDER = 3
DECAY = 0.7
#: Resemblance below this counts as none.
LEAST_KERNEL = 0.6
SHARPNESS = 8
#: Words that only insert up to two letters keep most of a landmark's weight.
INSERTED, SHARPNESS_INSERTED = 2, 0.25
#: Shorter landmarks stand in too many plain words, such as "ass" in "class".
LEAST_INSERTABLE = 4
#: Pairs compared at a time.
CHUNK = 8192


class Model(NamedTuple):
    landmarks: list[str]
    projection: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def score(self, features: np.ndarray) -> np.ndarray:
        margin = features @ self.projection @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.intercept, -30, 30)))


def letters(words: list[str], width: int) -> np.ndarray:
    """Code points of words, one row each, 0 behind the end."""
    joined = "".join(w.ljust(width, "\0") for w in words)
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(len(words), width)


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Weighted number of common subsequences of ``ORDER`` letters, row by row."""
    n, la, lb = len(a), a.shape[1], b.shape[1]
    same = (a[:, :, None] == b[:, None, :]) & (a[:, :, None] > 0)
    inner = np.ones((n, la + 1, lb + 1), dtype=np.float32)
    for order in range(ORDER):
        if order == ORDER - 1:
            return DECAY**2 * (same * inner[:, :-1, :-1]).sum(axis=(1, 2))
        following = np.zeros_like(inner)
        for i in range(la):
            row = np.zeros(n, dtype=np.float32)
            for j in range(lb):
                row = DECAY * row + DECAY**2 * same[:, i, j] * inner[:, i, j]
                following[:, i + 1, j + 1] = DECAY * following[:, i, j + 1] + row
        inner = following
    raise AssertionError


def only_inserted(texts: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether each text is its landmark with at most ``INSERTED`` letters put in, row by row."""
    rows, marks = np.arange(len(marks)), np.pad(marks, ((0, 0), (0, 1)))
    place = np.zeros(len(marks), dtype=np.int64)
    for column in texts.T:
        place += (column > 0) & (marks[rows, place] == column)
    size = (marks > 0).sum(axis=1)
    return (place == size) & (size >= LEAST_INSERTABLE) & ((texts > 0).sum(axis=1) - size <= INSERTED)


def masks(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters and the letter pairs of each word as bit masks."""
    codes = letters(words, max(map(len, words), default=1) + 1).astype(np.uint64)
    one, size = np.uint64(1), np.uint64(64)
    single = np.where(codes > 0, one << (codes % size), np.uint64(0))
    pairs = np.where(codes[:, 1:] > 0, one << ((codes[:, :-1] * np.uint64(31) + codes[:, 1:]) % size), np.uint64(0))
    return np.bitwise_or.reduce(single, axis=1), np.bitwise_or.reduce(pairs, axis=1)


def resemblance(words: list[str], landmarks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised kernel of words and landmarks that are close: word, landmark, value.

    Only words of up to twice a landmark's length, with nearly all of its letters
    and all but a few of its letter pairs, are compared. A power sharpens the kernel
    where it reaches ``LEAST_KERNEL``, and a root lifts it where letters are only inserted.
    """
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    short = np.flatnonzero((lengths >= ORDER) & (lengths <= 2 * max(map(len, landmarks), default=0)))
    short = short[np.argsort(lengths[short], kind="stable")]
    single, pairs = masks([words[k] for k in short])
    near = []
    for landmark, wanted, wanted_pairs in zip(landmarks, *masks(landmarks)):
        fits = np.bitwise_count(wanted & ~single) <= len(landmark) // 6
        fits &= np.bitwise_count(wanted_pairs & ~pairs) <= max(INSERTED, len(landmark) // 3)
        near.append(fits & (lengths[short] <= 2 * len(landmark)))
    place, mark = np.nonzero(np.array(near).reshape(len(landmarks), len(short)).T)
    word = short[place]
    marks = letters(landmarks, max(map(len, landmarks), default=1))
    mark_own = subsequence_kernel(marks, marks)
    value, inserted = np.zeros(len(word)), np.zeros(len(word), dtype=bool)
    for k in range(0, len(word), CHUNK):
        part, m = word[k : k + CHUNK], mark[k : k + CHUNK]
        distinct, back = np.unique(part, return_inverse=True)
        texts = letters([words[i] for i in distinct], int(lengths[part].max()))
        own = subsequence_kernel(texts, texts)[back] * mark_own[m]
        value[k : k + CHUNK] = subsequence_kernel(texts[back], marks[m]) / np.sqrt(own)
        inserted[k : k + CHUNK] = only_inserted(texts[back], marks[m])
    close = inserted | (value >= LEAST_KERNEL)
    return word[close], mark[close], value[close] ** np.where(inserted[close], SHARPNESS_INSERTED, SHARPNESS)


def plain_vocabulary(words: Words) -> list[str]:
    """Words in lower case without punctuation, also inside them."""
    return pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[^\p{L}\p{N}]+", "").to_pylist()


def text_features(words: Words, landmarks: list[str]) -> np.ndarray:
    """Each text's closest word to every landmark."""
    n_texts = len(words.offsets) - 1
    features = np.zeros((n_texts, len(landmarks)))
    word, landmark, value = resemblance(plain_vocabulary(words), landmarks)
    order = np.argsort(word, kind="stable")
    word, landmark, value = word[order], landmark[order], value[order]
    bounds = np.searchsorted(word, np.arange(len(words.vocabulary) + 1))
    counts = np.diff(bounds)
    at = np.flatnonzero(counts[words.ids] > 0) if len(word) else np.zeros(0, dtype=np.int64)
    ids, text = words.ids[at], np.searchsorted(words.offsets, at, side="right") - 1
    sizes = counts[ids]
    entry = np.arange(sizes.sum()) + np.repeat(bounds[ids] - (np.cumsum(sizes) - sizes), sizes)
    np.maximum.at(features, (np.repeat(text, sizes), landmark[entry]), value[entry])
    return features


def choose_landmarks(words: Words, toxic: np.ndarray, most: int) -> list[str]:
    """Words found in clearly more toxic than clean texts."""
    text = np.repeat(np.arange(len(toxic)), np.diff(words.offsets))
    vocabulary, ids = np.unique(np.array(plain_vocabulary(words), dtype=object).astype(str), return_inverse=True)
    pairs = np.unique(text * len(vocabulary) + ids[words.ids])
    inside = toxic[pairs // len(vocabulary)]
    hits, misses = (np.bincount(pairs[x] % len(vocabulary), minlength=len(vocabulary)) for x in (inside, ~inside))
    share = toxic.mean()
    surprise = (hits - share * (hits + misses)) / np.sqrt(share * (1 - share) * (hits + misses) + 1e-9)
    lengths = np.char.str_len(vocabulary)
    chosen = np.argsort(-surprise, kind="stable")[:most]
    return [str(vocabulary[k]) for k in chosen if surprise[k] > 3 and hits[k] > 1 and lengths[k] >= ORDER]


def fit(texts: pa.Array, toxic: np.ndarray, most_landmarks: int, steps: int = 2000) -> Model:
    words = split_words(texts)
    landmarks = choose_landmarks(words, toxic, most_landmarks) if toxic.any() else []
    features = text_features(words, landmarks)
    a, b, value = resemblance(landmarks, landmarks)
    gram = np.eye(len(landmarks))
    gram[a, b] = value
    gram = np.maximum(gram, gram.T)
    spread, axes = np.linalg.eigh(gram)
    projection = axes / np.sqrt(np.maximum(spread, 0.05)) if len(landmarks) else np.zeros((0, 0))
    rows = np.hstack([features @ projection, np.ones((len(toxic), 1))])
    side = np.where(toxic, 1.0, -1.0)
    # Toxic texts are rare: their errors weigh more, by the square root of the balance.
    weight = np.where(toxic, 1 / max(toxic.mean(), 1e-9), 1 / max(1 - toxic.mean(), 1e-9)) ** 0.5 if len(toxic) else side
    weights = np.zeros(rows.shape[1])
    for step in range(1, steps + 1):
        inside = side * (rows @ weights) < 1
        pull = ((weight * side)[inside, None] * rows[inside]).sum(axis=0) / max(len(side), 1)
        weights += (pull - 1e-4 * weights) * 5 / np.sqrt(step)
    margin = rows @ weights
    slope, intercept = 1.0, 0.0
    for _ in range(500):
        miss = toxic - 1 / (1 + np.exp(-np.clip(slope * margin + intercept, -30, 30)))
        slope, intercept = slope + (miss * margin).mean(), intercept + miss.mean()
    return Model(landmarks, projection, weights, float(slope), float(intercept))


def fold(doc_id: Column) -> Column:
    """A fifth of the ids has fold 0, which is held out from training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def train(docs: DataFrame, labels: DataFrame, most_texts: int = 6000, most_landmarks: int = 64) -> Model:
    """Learn from labelled texts outside fold 0: at most ``most_texts``, drawn by a hash of their ids."""
    usable = labels.select(F.col("doc_id").alias("label_id"), "toxic").dropna().where(fold(F.col("label_id")) != 0)
    sample = usable.dropDuplicates(["label_id"]).orderBy(F.xxhash64("label_id"), "label_id").limit(most_texts)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("label_id"))
    table = rows.select("doc_id", "text", "toxic").dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    return fit(pa.array(table["text"].fillna(""), pa.string()), table["toxic"].to_numpy() == 1, most_landmarks)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Score from 0 to 1 for every document, and the label it predicts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            scores = model.score(text_features(split_words(part.column("text")), model.landmarks))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"]
            )

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, predicted int")
    return scored.select("doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), "score", "predicted")
