"""Benchmark passages in documents, found by a BM25 index of the test items.

Every passage of every document queries an inverted index of the items. Item
scores are BM25, as a share of what the item scores against itself, and all items
above a threshold are retrieved. The search is a block-max WAND over many
passages at once: the largest weight of each word per block of items bounds what
a passage can score there, and only passages whose bound reaches the threshold
are scored. A retrieved item counts when both its question and its answer are in
the passage.

Items are indexed in parts of bounded size, so a large benchmark means more scans,
not more memory. Null and empty texts, of items too, match nothing. Repeated rows
and null ids are searched one by one; each item is reported once per row.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.rows import number_rows
from cohortlab.llm.text import Words, split_words, text_slices

#: Bytes of item texts in one index.
INDEX_BYTES = 16 << 20
#: Items per block of the index.
BLOCK_ITEMS = 4
#: Words in more than this share of the blocks only enter the bounds as a sum per block,
#: except in blocks where that sum alone could retrieve an item.
COMMON_SHARE = 0.1
#: Sums of weights in another order differ by less.
ROUNDING = 1e-9
K1, B = 1.2, 0.75
NOT_IN_WORDS = r"[^\p{L}\p{N}]+"
MATCH_SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def plain_words(words: pa.Array) -> pa.Array:
    """Words in lower case without punctuation."""
    return pc.replace_substring_regex(pc.utf8_lower(words), NOT_IN_WORDS, "")


def text_words(texts: list[str]) -> list[list[str]]:
    """The plain words of each text."""
    words = split_words(pa.array(texts, pa.string()))
    plain = plain_words(words.vocabulary).take(pa.array(words.ids)).to_pylist()
    return [[w for w in plain[a:b] if w] for a, b in zip(words.offsets.tolist(), words.offsets[1:].tolist())]


def question_and_answer(text: str) -> tuple[str, str]:
    """The last sentence of an item is its answer; a single sentence is its own answer."""
    sentences = re.split(r"(?<=[.!?])\s+", text.strip())
    return " ".join(sentences[:-1]) or text, sentences[-1]


def grams(words: list[str]) -> set[tuple[str, ...]]:
    n = min(3, len(words))
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if n else set()


def overlap(part: list[str], passage: list[str]) -> float:
    """Share of a part's word triples that the passage has; shorter parts must be there whole."""
    n = min(3, len(part))
    wanted = grams(part)
    return len(wanted & {tuple(passage[k : k + n]) for k in range(len(passage) - n + 1)}) / len(wanted) if wanted else 1.0


class ItemIndex:
    """Postings of the items with the largest weight per block.

    An item that reaches ``threshold`` in a passage has at least one word there with a posting of its block.
    """

    def __init__(self, items: list[tuple[int, str]], threshold: float):
        self.ids = [i for i, _ in items]
        questions, answers = zip(*(question_and_answer(text) for _, text in items))
        self.parts = list(zip(text_words(list(questions)), text_words(list(answers))))
        words = text_words([text for _, text in items])
        self.longest = max(map(len, words), default=0)
        mean = sum(map(len, words)) / max(len(words), 1)
        document_frequency = Counter(w for item in words for w in set(item))
        self.postings: dict[str, dict[int, float]] = defaultdict(dict)
        for k, item in enumerate(words):
            weights = {}
            for word, n in Counter(item).items():
                df = document_frequency[word]
                idf = np.log(1 + (len(items) - df + 0.5) / (df + 0.5))
                weights[word] = idf * n * (K1 + 1) / (n + K1 * (1 - B + B * len(item) / mean))
            total = sum(weights.values())
            for word, weight in weights.items():
                self.postings[word][k] = weight / total
        n_blocks = -(-len(items) // BLOCK_ITEMS)
        essential, common = {}, np.zeros(len(items))
        summed: dict[str, dict[int, float]] = {}
        for word, found in self.postings.items():
            most: dict[int, float] = defaultdict(float)
            for k, weight in found.items():
                most[k // BLOCK_ITEMS] = max(most[k // BLOCK_ITEMS], weight)
            if len(most) <= max(COMMON_SHARE * n_blocks, 1):
                essential[word] = most
            else:
                common[list(found)] += list(found.values())
                summed[word] = most
        for k in np.flatnonzero(common >= threshold - ROUNDING).tolist():
            block = k // BLOCK_ITEMS
            for word in sorted(summed.keys() & set(words[k]), key=lambda w: (document_frequency[w], w)):
                if common[k] < threshold - ROUNDING:
                    break
                if block in essential.get(word, {}):
                    continue
                essential.setdefault(word, {})[block] = summed[word][block]
                for other in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(items))):
                    common[other] -= self.postings[word].get(other, 0)
        self.common = np.array([common[k : k + BLOCK_ITEMS].max() for k in range(0, len(items), BLOCK_ITEMS)])
        self.vocabulary = pa.array(list(essential), pa.string())
        sizes = np.array([len(b) for b in essential.values()], dtype=np.int64)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.block = np.array([k for b in essential.values() for k in b], dtype=np.int64)
        self.bound = np.array([w for b in essential.values() for w in b.values()])

    def promising(self, words: Words, plain: pa.Array, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Passages and blocks where the summed bounds reach the threshold.

        Passage p covers the words from ``p * longest`` on, twice as many as the longest item has.
        """
        term = pc.index_in(plain, self.vocabulary).fill_null(-1).to_numpy()[words.ids]
        at = np.flatnonzero(term >= 0)
        first = self.starts[term[at]]
        sizes = self.starts[term[at] + 1] - first
        posting = np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)
        blocks = len(self.common)
        key = np.repeat(at // self.longest, sizes) * blocks + self.block[posting]
        keys, place = np.unique(key, return_inverse=True)
        sums = np.bincount(place, weights=self.bound[posting], minlength=len(keys))
        # A passage is two stretches: add up what a block gets in a stretch and in the next one.
        passages = np.unique(np.concatenate([keys, keys - blocks]))
        bounds = self.common[passages % blocks]
        for stretch in (passages, passages + blocks):
            spot = np.minimum(np.searchsorted(keys, stretch), max(len(keys) - 1, 0))
            bounds += np.where(keys[spot] == stretch, sums[spot], 0) if len(keys) else 0
        found = passages[bounds >= threshold - ROUNDING]
        return np.maximum(found // blocks, 0), found % blocks

    def scores(self, passage: list[str], block: int) -> dict[int, float]:
        """BM25 shares of the items of one block."""
        sums: dict[int, float] = defaultdict(float)
        for word in set(passage):
            for k, weight in self.postings.get(word, {}).items():
                if k // BLOCK_ITEMS == block:
                    sums[k] += weight
        return sums


def search(docs: DataFrame, index: ItemIndex, threshold: float, least_overlap: float) -> DataFrame:
    """Items of one index in each document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(part.column("text"))
            plain = plain_words(words.vocabulary)
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            doc_ids = part.column("doc_id").to_pylist()
            for passage, block in zip(*(x.tolist() for x in index.promising(words, plain, threshold))):
                start, end = passage * index.longest, min((passage + 2) * index.longest, len(words.ids))
                first = int(np.searchsorted(words.offsets, start, side="right")) - 1
                # A passage can hold the end of one text and the beginning of others.
                for row in range(first, len(doc_ids)):
                    a, b = max(start, int(words.offsets[row])), min(end, int(words.offsets[row + 1]))
                    if a >= end:
                        break
                    own = [w for w in plain.take(pa.array(words.ids[a:b])).to_pylist() if w]
                    for item, score in index.scores(own, block).items():
                        if score >= threshold:
                            question, answer = (overlap(x, own) for x in index.parts[item])
                            if min(question, answer) >= least_overlap:
                                best[row, item] = max(best.get((row, item), (0.0, 0.0, 0.0)), (score, question, answer))
            rows = [(doc_ids[row], index.ids[item], *found) for (row, item), found in best.items()]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(["doc_id", "item_id", "score", "question_overlap", "answer_overlap"], r)) for r in rows],
                schema=pa.schema(
                    [("doc_id", pa.int64()), ("item_id", pa.int64())]
                    + [(c, pa.float64()) for c in ("score", "question_overlap", "answer_overlap")]
                ),
            )

    return docs.select("doc_id", "text").mapInArrow(find, MATCH_SCHEMA)


def find_benchmark_items(docs: DataFrame, items: DataFrame, threshold: float = 0.6, least_overlap: float = 0.6) -> DataFrame:
    """Documents that hold benchmark items: one row per document and item, with score and overlaps.

    ``items`` has item_id and text.
    """
    texts = items.select("item_id", "text").where(F.regexp_replace("text", r"[^\p{L}\p{N}]+", "") != "")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // INDEX_BYTES + 1
    found = []
    for k in range(parts):
        part = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k) if parts > 1 else texts
        rows = sorted((tuple(r) for r in part.distinct().collect()), key=repr)
        if rows:
            found.append(search(docs, ItemIndex(rows, threshold), threshold, least_overlap))
    return reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], MATCH_SCHEMA)


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without benchmark items, with all their columns; each row is judged by its own text."""
    rows = number_rows(docs)
    found = find_benchmark_items(rows.select(F.col("row").alias("doc_id"), "doc.text"), items)
    return rows.join(found.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")
