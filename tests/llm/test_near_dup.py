import random

import numpy as np
import pyarrow as pa
import pytest

from cohortlab.llm import near_dup
from cohortlab.llm.near_dup import keep_one_of_each_group, near_duplicate_groups


def words_of(text):
    """Words as defined: blanks and the controls from tab to carriage return part them."""
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in text.split(" ") if w]


def groups_by_comparing_all(rows):
    sets = {}
    for i, text in rows:
        w = words_of(text or "")
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return [(i, len(sets[i]), find(i), find(i) == i) for i in ids]


def edited(draw, words, changes):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return words


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies with a few words changed, a group larger than a small node, a shared passage."""
    draw = random.Random(4)
    new = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    passage, texts = new(60), []
    for n in (8, 20, 60, 200, 800):
        for _ in range(6):
            base = new(n)
            texts += [edited(draw, base, draw.randrange(1 + n // 18)) for _ in range(5)]
    large = new(150)
    texts += [edited(draw, large, 2) for _ in range(70)]
    texts += [new(120) + passage for _ in range(60)] + [new(100) for _ in range(60)]
    joined = [" ".join(t) for t in texts] + ["", None, "One two", "one\ttwo", " one  two ", "É x", "é x", "the " * 900]
    draw.shuffle(joined)
    return [(7 * i, t) for i, t in enumerate(joined)]


def test_groups_equal_comparing_all_pairs(spark, rows):
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, class long, a long")
    got = sorted(tuple(r) for r in near_duplicate_groups(docs).collect())
    assert got == groups_by_comparing_all(rows)
    kept = {r.doc_id for r in keep_one_of_each_group(docs).collect()}
    assert kept == {i for i, _, _, keep in got if keep}


def test_repeated_texts_are_split_once(monkeypatch):
    texts, split = pa.array(["a b c d e f", "", "x y", "a b c d e f", "x y", "A b c d e f"] * 3), []
    want = [s.tolist() for s in near_dup.shingle_sets(texts)]
    plain = near_dup.shingle_sets
    monkeypatch.setattr(near_dup, "shingle_sets", lambda some: split.extend(some.to_pylist()) or plain(some))
    assert [s.tolist() for s in near_dup.sets_of_repeated(texts)] == want
    assert sorted(split) == ["", "A b c d e f", "a b c d e f", "x y"]
    assert list(near_dup.sets_of_repeated(texts[:0])) == []


def test_rows_without_or_with_shared_ids(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(3, text), (3, text), (3, "other"), (None, text), (None, ""), (5, text)], "doc_id long, text string")
    got = [tuple(r) for r in near_duplicate_groups(docs).collect()]
    want = [(3, 3, 3, True), (3, 3, 3, True), (3, 1, 3, True), (None, 3, 3, False), (None, 0, None, True), (5, 3, 3, False)]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert near_duplicate_groups(docs.where("doc_id > 9")).count() == 0


@pytest.mark.parametrize("depth", [16, 1])
def test_pairs_in_a_large_family_meet(spark, monkeypatch, depth):
    """Sets made up to share 70 % with each other, and with one partner 77 %; a depth of 1 compares large nodes in blocks."""
    monkeypatch.setattr(near_dup, "SMALL_NODE", 64)
    monkeypatch.setattr(near_dup, "BLOCK", 100)
    monkeypatch.setattr(near_dup, "DEPTH", depth)
    draw = np.random.default_rng(5)
    new = lambda n: draw.integers(0, 2**63, n, dtype=np.uint64)
    base, rows = new(2000), []
    for pair in range(200):
        shared = np.where(draw.random(2000) < 0.055, new(2000), base)
        for member in range(2):
            lowest = near_dup.minwise(np.unique(np.where(draw.random(2000) < 0.04, new(2000), shared)))
            paths = lowest[np.arange(near_dup.TREES) * (near_dup.POSITIONS // near_dup.TREES)].view(np.int64).tolist()
            rows.append((2 * pair + member, 2000, bytearray((lowest & np.uint64(0xFF)).astype(np.uint8).tobytes()), paths))
    schema = "class long, n_shingles long, signature binary, paths array<long>"
    classes = near_dup.write_table(spark.createDataFrame(rows, schema), "test_classes")
    nodes = near_dup.shared_nodes(classes).selectExpr("class", "node", "class AS root")
    found = near_dup.pairs_in_blocks(near_dup.small_blocks(near_dup.write_table(nodes, "test_nodes"), classes), classes)
    assert found.where("a % 2 = 0 AND b = a + 1").count() >= 190


def test_one_of_repeated_rows_and_rows_without_id_stays(spark):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(3, text, 1), (3, text, 1), (None, text, 2), (None, "", 3), (4, None, 4)], "doc_id long, text string, row long")
    got = sorted((tuple(r) for r in keep_one_of_each_group(docs).collect()), key=repr)
    assert got == [(3, text, 1), (4, None, 4), (None, "", 3)]
