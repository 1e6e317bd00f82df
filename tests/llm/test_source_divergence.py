"""Source divergence against plain counts over all terms and pairs."""

import random
import re
from collections import Counter, defaultdict

import pytest
from cohortlab.llm import source_divergence as module
from cohortlab.llm.source_divergence import source_divergence

SCHEMA = "text string, lang string, source string, term string, n int, value string"


def plain_divergence(rows):
    used, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [term.translate({c: c + 32 for c in range(65, 91)}) for term in found]
        used[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    result = set()
    for lang, docs in holders.items():
        kept = [term for term, n in docs.items() if n >= 3]
        sources = [source for at, source in used if at == lang]

        def shares(counts):
            total = sum(counts[term] for term in kept) + len(kept)
            return {term: 1 + 10**9 * (counts[term] + 1) // total for term in kept}

        p = {source: shares(used[lang, source]) for source in sources}
        q = shares(sum((used[lang, source] for source in sources), Counter()))
        for source in sources:
            far = {o: sum((p[source][t] - p[o][t]) ** 2 // p[o][t] for t in kept) for o in sources if o != source}
            more = {
                t: (p[source][t] - q[t]) ** 2 // q[t] for t in kept if used[lang, source][t] and p[source][t] > q[t]
            }
            for part, values, most in (("pair", far, None), ("term", more, 200)):
                order = sorted(values, key=lambda item: (-values[item], item.encode()))[:most]
                result |= {(lang, source, part, item, values[item], i + 1) for i, item in enumerate(order)}
    return result


def found_rows(spark, rows):
    docs = spark.createDataFrame([(*row, "x", 1, "y") for row in rows], SCHEMA)
    found = [tuple(row) for row in source_divergence(docs.repartition(3)).collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equals_plain_counts(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(module, "BLOCK_ROWS", 50)
        monkeypatch.setattr(module, "RUN_ROWS", 7)
        monkeypatch.setattr(module, "PAIR_ROWS", 20)
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("Ab", "é", "zu", "TO", "日本", "q") for b in "abcdefghijklmnopqrstuvwxyzäöü"]
    rows = [
        (" ".join(rng.choices(words, k=rng.randint(0, 40))) + rng.choice(["", ".", "1x"]), rng.choice(["en", "fr"]), source)
        for source in "aaaaaaaabcdé"
        for _ in range(12)
    ]
    rows += [(None, "en", "silent"), ("", "en", None), ("one two", None, "a"), ("three", None, None), ("Abb", "en", "a")]
    assert found_rows(spark, rows) == plain_divergence(rows)


def test_language_without_kept_terms(spark):
    rows = [("alpha", "xx", "a"), ("beta", "xx", "b")]
    assert found_rows(spark, rows) == {("xx", "a", "pair", "b", 0, 1), ("xx", "b", "pair", "a", 0, 1)}


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_of_very_large_counts(spark):
    n, total, terms = 7 * 10**12, 10**13, 10**7
    row = spark.createDataFrame([(n, total, terms)], "n long, total long, terms long")
    got = row.select(module.share("n", "total", "terms")).first()[0]
    assert got == 1 + 10**9 * (n + 1) // (total + terms)
