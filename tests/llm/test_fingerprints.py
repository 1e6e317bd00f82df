"""Fingerprints against the full sets of shingles."""

import random

import pyarrow as pa
from cohortlab.llm.fingerprints import (
    LEAST,
    SHINGLE_BYTES,
    add_fingerprints,
    containment,
    fingerprint_texts,
    likeness,
    merged,
)


def made_up_text(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeéfghilmnorstu", k=rng.randint(2, 9))) for _ in range(words))


def shingles(text):
    data = b"\0" * (SHINGLE_BYTES - 1) + text.encode()
    return {data[i : i + SHINGLE_BYTES] for i in range(len(text.encode()))}


def compared(spark, pairs):
    rows = [(i, a, b, "x") for i, (a, b) in enumerate(pairs)]
    prints = add_fingerprints(spark.createDataFrame(rows, "id int, a string, b string, f string"), {"a": "pa", "b": "pb"})
    assert prints.columns == ["id", "pa", "pb", "f"]
    return prints.select("id", likeness("pa", "pb"), containment("pa", "pb"), merged("pa", "pb")).orderBy("id").collect()


def test_estimates_follow_the_full_sets(spark):
    pairs = []
    for seed in range(60):
        text, other = made_up_text(seed, 700), made_up_text(1000 + seed, 700)
        pairs.append((text[: 60 * seed + 80], text[: 40 * seed + 40] + other[: 20 * seed]))
    misses = []
    for (a, b), (_, like, inside, _) in zip(pairs, compared(spark, pairs)):
        in_a, in_b = shingles(a), shingles(b)
        misses += [abs(like - len(in_a & in_b) / len(in_a | in_b)), abs(inside - len(in_a & in_b) / len(in_a))]
    assert max(misses) < 0.25
    assert sum(misses) / len(misses) < 0.06


def test_a_paragraph_is_found_in_a_long_text(spark):
    book = made_up_text(1, 60_000)
    pairs = [(book[200_000:206_000], book), (made_up_text(2, 900), book)]
    (_, like, inside, _), (_, _, strange, _) = compared(spark, pairs)
    assert like < 0.05 and inside > 0.9 and strange == 0


def test_merged_fingerprint_is_that_of_the_joint_shingles(spark):
    pairs = [(made_up_text(s, n), made_up_text(s + 50, m)) for s, (n, m) in enumerate([(3, 4), (5, 900), (2000, 900)])]
    for (a, b), row in zip(pairs, compared(spark, pairs)):
        # Joint text, with the filling between the two, so that no shingle crosses over.
        joint = a + "\0" * (SHINGLE_BYTES - 1) + b
        extra = shingles(joint) - shingles(a) - shingles(b)
        want = set(eights(fingerprint_texts(pa.array([joint]))[0]))
        found = set(eights(row[3]))
        assert len(want ^ found) <= 2 * len(extra)
        assert found <= set(eights(fingerprint_texts(pa.array([a]))[0])) | set(eights(fingerprint_texts(pa.array([b]))[0]))


def eights(fingerprint):
    return [fingerprint[i : i + 8] for i in range(0, len(fingerprint), 8)]


def test_odd_texts(spark):
    long_repeated = "ha " * 100_000
    texts = [None, "", "a", "a", "b", long_repeated, long_repeated]
    prints = fingerprint_texts(pa.array(texts))
    assert prints[0] == prints[1] == ""
    assert prints[2] == prints[3] != prints[4]
    assert prints[5] == prints[6] and 8 <= len(prints[5]) < 8 * LEAST
    rows = compared(spark, [(None, ""), ("", "a"), ("a", "a"), ("a", None)])
    assert [(r[1], r[2]) for r in rows] == [(1.0, 1.0), (0.0, 1.0), (1.0, 1.0), (0.0, 0.0)]
    empty = spark.createDataFrame([], "a string, n int")
    assert add_fingerprints(empty, {"a": "p"}).collect() == []


def test_fingerprints_do_not_depend_on_neighbours():
    texts = [made_up_text(s, n) for s, n in enumerate([1, 300, 2, 5000, 40, 700])]
    together = fingerprint_texts(pa.array(texts))
    assert together == [fingerprint_texts(pa.array([text]))[0] for text in texts]
