"""How the vocabulary of each source differs from the other sources of its language.

Term frequencies come from an index that is built in one pass over the texts. Every
task counts terms in memory until the counts fill its block, then hands the block
over as a run sorted by term. Spark deals the runs out by a hash of the term and
merges them in sorted order (``merge_runs``), so neither side ever holds the whole
vocabulary.

A source and a term that it lacks have the smoothed share of a count of 0, which is
the same for all such terms. Two sources are therefore compared as if they had no
terms at all, and the index is read once more for corrections: one for every term
that the first has, one for every term that the second has, and one for every term
of both. The first two depend only on how often each count occurs. The last one is
summed inside the tasks. No step visits a term for sources without it.

All shares are whole billionths and all arithmetic is on whole numbers, so results do
not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.llm.text import text_slices
from cohortlab.sources.store import write_table

#: A language keeps the terms that this many of its documents hold.
LEAST_DOCS = 3
#: Distinguishing terms listed for each source.
TOP_TERMS = 200
#: Counted (language, source, term) rows that a task holds before it hands over a run.
BLOCK_ROWS = 4_000_000
#: Rows of a run handed over at once.
RUN_ROWS = 50_000
#: Pairs of sources compared at once in a task.
PAIR_ROWS = 1 << 20

RUN_SCHEMA = "lang string, source string, term string, n long, docs long"

#: What each byte becomes: terms are runs of letters and non-ASCII bytes, A-Z in lower case; 0 ends a term.
_LETTERS = np.array([b if b >= 0x80 or chr(b).isalpha() else 0 for b in range(256)], np.uint8)
_LETTERS[ord("A") : ord("Z") + 1] += 32


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All terms of some texts and the number of the text that each is from."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    # A blank behind every text keeps its last term apart from the next text's first.
    closed = pc.binary_join_element_wise(texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type))
    letters = _LETTERS[np.frombuffer(b"".join(closed.cast(pa.large_binary()).to_pylist()), np.uint8)]
    inside = letters != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    terms = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters[inside])
    )
    return np.searchsorted(np.cumsum(lengths + 1), starts, side="right"), terms


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, with the sum of each key's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[begins], *(np.add.reduceat(value[order], begins) for value in values)


class TermBlock:
    """Counts of a task's terms by (language, source), kept as numbers until the block is handed over."""

    def __init__(self) -> None:
        self.groups: dict[tuple[str, str], int] = {}
        self.slices: list[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        self.rows = 0

    def add(self, batch: pa.RecordBatch) -> None:
        text, terms = split_terms(batch.column("text"))
        if not len(terms):
            return
        names = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        group = np.array([self.groups.setdefault(name, len(self.groups)) for name in names])
        coded = terms.dictionary_encode()
        size, texts = len(coded.dictionary), batch.num_rows
        # Sorted by group, term and text, a term's texts are the distinct keys among its occurrences.
        keys = np.sort((group[text] * size + coded.indices.to_numpy()) * texts + text)
        in_text = np.flatnonzero(np.diff(keys, prepend=-1))
        group_term = keys[in_text] // texts
        begins = np.flatnonzero(np.diff(group_term, prepend=-1))
        n = np.diff(np.append(in_text[begins], len(keys)))
        docs = np.diff(np.append(begins, len(in_text)))
        self.slices.append((coded.dictionary, group_term[begins] // size, group_term[begins] % size, n, docs))
        self.rows += len(begins)

    def merge(self) -> None:
        """Join the slices' counts to one entry for each group and term."""
        if len(self.slices) < 2:
            return
        starts = np.cumsum([0] + [len(part[0]) for part in self.slices[:-1]])
        coded = pa.concat_arrays([part[0] for part in self.slices]).dictionary_encode()
        number, size = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
        term = np.concatenate([number[part[2] + start] for part, start in zip(self.slices, starts)])
        group, n, docs = (np.concatenate([part[i] for part in self.slices]) for i in (1, 3, 4))
        keys, n, docs = _summed(group * size + term, n, docs)
        self.slices = [(coded.dictionary, keys // size, keys % size, n, docs)]
        self.rows = len(keys)

    def sorted_run(self) -> Iterator[pa.RecordBatch]:
        """All counts in order of their terms; neighbours then compress well in the shuffle."""
        self.merge()
        for terms, group, term, n, docs in self.slices:
            rank = np.empty(len(terms), np.int64)
            rank[pc.sort_indices(terms).to_numpy()] = np.arange(len(terms))
            order = np.argsort(rank[term], kind="stable")
            langs, sources = (pa.array(names) for names in zip(*self.groups))
            for at in range(0, len(order), RUN_ROWS):
                rows = order[at : at + RUN_ROWS]
                names = pa.array(group[rows])
                yield pa.RecordBatch.from_arrays(
                    [
                        langs.take(names),
                        sources.take(names),
                        terms.take(pa.array(term[rows])).cast(pa.string()),
                        pa.array(n[rows].astype(np.int64)),
                        pa.array(docs[rows].astype(np.int64)),
                    ],
                    names=["lang", "source", "term", "n", "docs"],
                )


def term_runs(docs: DataFrame) -> DataFrame:
    """Term counts of (text, lang, source) as runs: each term may occur in several of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TermBlock()
        for batch in text_slices(batches):
            block.add(batch)
            if block.rows > BLOCK_ROWS:
                block.merge()
                if block.rows > BLOCK_ROWS // 2:
                    yield from block.sorted_run()
                    block = TermBlock()
        yield from block.sorted_run()

    return docs.select("text", "lang", "source").mapInArrow(count, RUN_SCHEMA)


def merge_runs(runs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """Index of the kept terms: (lang, term, postings), where a posting is (source, n).

    Runs are dealt out by term and merged in sorted order. A term's postings are at
    most one for each source.
    """
    merged = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    counts = merged.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("postings")
    )
    return terms.where(F.col("docs") >= least_docs).drop("docs")


def share(n: str, total: str, terms: str) -> Column:
    """Smoothed share of a count in billionths, rounded down, plus 1.

    It is 1 + floor(10^9 (n + 1) / (total + terms)), divided in two steps that fit 64 bits.
    """
    whole = f"({total} + {terms})"
    scaled = f"(({n} + 1) * 31250L)"
    return F.expr(f"1 + ({scaled} div {whole}) * 32000 + (({scaled} % {whole}) * 32000) div {whole}")


def distance(p: str, q: str) -> Column:
    """Squared difference of two shares relative to the second, rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _shared_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum, for every pair of sources, what the terms of both add to the one-sided corrections."""
    for batch in batches:
        lists = batch.column("postings")
        bounds = lists.offsets.to_numpy().astype(np.int64)
        postings = lists.flatten()
        names = postings.field("source").dictionary_encode()
        source, size = names.indices.to_numpy().astype(np.int64), len(names.dictionary)
        p, p0 = (postings.field(name).to_numpy() for name in ("p", "p0"))
        ends = np.repeat(bounds[1:] - bounds[0], np.diff(bounds))
        begins = np.repeat(bounds[:-1] - bounds[0], np.diff(bounds))
        partners = np.cumsum(ends - begins)
        coded = batch.column("lang").dictionary_encode()
        langs = np.repeat(coded.indices.to_numpy().astype(np.int64), np.diff(bounds))
        at = 0
        while at < len(p):
            done = partners[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(partners, done + PAIR_ROWS, side="right")))
            count = (ends - begins)[at:to]
            first = np.repeat(np.arange(at, to), count)
            second = np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count) + begins[first]
            at = to

            def far(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                return (a - b) ** 2 // b

            value = far(p[first], p[second]) - far(p[first], p0[second]) - far(p0[first], p[second])
            value += far(p0[first], p0[second])
            pair = (langs[first] * size + source[first]) * size + source[second]
            pairs, where = np.unique(pair, return_inverse=True)
            total = np.zeros(len(pairs), np.int64)
            np.add.at(total, where, value)
            yield pa.RecordBatch.from_arrays(
                [
                    coded.dictionary.take(pa.array(pairs // size**2)),
                    names.dictionary.take(pa.array(pairs // size % size)),
                    names.dictionary.take(pa.array(pairs % size)),
                    pa.array(total),
                ],
                names=["lang", "source", "item", "value"],
            )


def _pair_values(index: DataFrame, postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Distance of every source to each other source of its language, over all kept terms."""
    mine = groups.select("lang", "source", "terms", F.col("p0").alias("own0"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("other0"))
    pairs = mine.join(other, "lang").where("source != item")
    empty = distance("own0", "other0")

    # Terms of a source with the same count have the same share.
    counts = postings.groupBy("lang", "source", "p", "p0").agg(F.count("*").alias("same"))
    has_mine = counts.join(other, "lang").where("source != item")
    has_mine = has_mine.select("lang", "source", "item", ((distance("p", "other0") - distance("p0", "other0")) * F.col("same")).alias("value"))
    owner = mine.drop("terms").withColumnRenamed("source", "_owner")
    has_other = counts.join(owner, "lang").where("source != _owner")
    has_other = has_other.select(
        "lang",
        F.col("_owner").alias("source"),
        F.col("source").alias("item"),
        ((distance("own0", "p") - distance("own0", "p0")) * F.col("same")).alias("value"),
    )
    by_term = postings.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "p0")).alias("postings"))
    shared = by_term.select("lang", "postings").mapInArrow(
        _shared_corrections, "lang string, source string, item string, value long"
    )
    base = pairs.select("lang", "source", "item", (empty * F.col("terms")).alias("value"))
    corrections = has_mine.unionByName(has_other).unionByName(shared.where("source != item"))
    return base.unionByName(corrections).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    Takes (text, lang, source) and ignores other columns; nulls count as ''. Returns
    (lang, source, part, item, value, rank). With part ``pair``, item is another
    source of the language and value their distance over all kept terms: 0 where the
    language keeps none. With part ``term``, item is a term that the source uses more
    than its language does, and value how much; the ``top_terms`` highest are listed.
    Ranks go from the highest value down, ties by item. Repeated rows count each
    time. A source without any terms is compared like others, and an empty table
    gives an empty result.
    """
    docs = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("text", "lang", "source")))
    index = write_table(merge_runs(term_runs(docs), least_docs), "source_terms")
    counts = index.select("lang", "term", F.inline("postings"))
    sizes = index.groupBy("lang").agg(F.count("*").alias("terms"))
    used = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(sizes, "lang", "left")
    # A language without kept terms has no shares; its sources keep 0 terms of share 1.
    groups = groups.fillna(0, ["total", "terms"]).withColumn(
        "p0", F.when(F.col("terms") > 0, share("0L", "total", "terms")).otherwise(F.lit(1).cast("long"))
    )
    groups = write_table(groups, "source_groups")
    whole = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))

    postings = counts.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "terms"))
    pairs = _pair_values(index, postings, groups).withColumn("part", F.lit("pair"))

    term_totals = index.join(whole, "lang").join(sizes, "lang")
    in_lang = F.aggregate("postings", F.lit(0).cast("long"), lambda total, posting: total + posting["n"])
    lang_share = term_totals.withColumn("_n", in_lang).withColumn("q", share("_n", "lang_total", "terms"))
    marked = (
        lang_share.select("lang", "term", "q", F.inline("postings"))
        .join(groups.drop("p0"), ["lang", "source"])
        .withColumn("p", share("n", "total", "terms"))
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance("p", "q").alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = marked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    pairs = pairs.withColumn("rank", F.row_number().over(order))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.select(columns).unionByName(terms.select(columns))
