"""Vector codes against a plain search over all codebook entries."""

import hashlib

import numpy as np
import pytest
from cohortlab.llm.vector_codes import EntrySearch, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string, _whole int"


def plain_codes(vectors):
    """{vec_id: (code, error)} and the digest, by comparing every part with every entry."""
    ids = sorted(vectors)
    whole = np.floor(1024 * np.array([vectors[i] for i in ids], np.float64)).astype(np.int64)
    parts = np.split(whole, 4, axis=1)
    books = [part[:256].copy() for part in parts]
    for round_ in range(5):
        chosen, errors = [], 0
        for part, book in zip(parts, books):
            squares = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            chosen.append(squares.argmin(axis=1))
            errors = errors + squares.min(axis=1)
            for entry in set(chosen[-1].tolist()) if round_ < 4 else ():
                members = part[chosen[-1] == entry]
                book[entry] = members.sum(axis=0) // len(members)
    codes = ["".join(f"{column[row]:02x}" for column in chosen) for row in range(len(ids))]
    text = ",".join(str(x) for book in books for x in book.ravel().tolist())
    return dict(zip(ids, zip(codes, errors.tolist()))), hashlib.sha256(text.encode()).hexdigest()


def test_codes_equal_a_plain_search(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(0, 0.3, 16).astype(np.float32).tolist() for i in range(700)}
    vectors |= {i: vectors[3] for i in range(700, 900)}
    labels = {i: None if i % 3 == 0 else i % 5 for i in vectors}
    rows = [(i, v, labels[i], "x", 1) for i, v in vectors.items()]
    rows += [
        (-1, None, 1, "x", 1),
        (-2, [None] + [0.0] * 15, 1, "x", 1),
        (-3, [float("nan")] * 16, 1, "x", 1),
        (-4, [float("inf")] * 16, 1, "x", 1),
    ]
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    want, digest = plain_codes(vectors)
    assert {r.vec_id: (r.code, r.error) for r in found} == want
    assert {r.codebooks_sha256 for r in found} == {digest}
    for r in found:
        assert r.label_error == sum(want[i][1] for i in want if labels[i] == labels[r.vec_id])


@pytest.mark.parametrize("count", [1, 2, 64, 65, 256])
def test_search_is_exact_with_ties(count):
    rng = np.random.default_rng(count)
    entries, points = rng.integers(-6, 6, (count, 3)), rng.integers(-40, 40, (1500, 3))
    chosen, distance = EntrySearch(entries).nearest(points)
    squares = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (chosen == squares.argmin(axis=1)).all()
    assert (distance == squares.min(axis=1)).all()


def test_odd_tables(spark):
    assert compress_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(1, [0.5, 3e38, -3e38], 1, "x", 1), (1, [0.5, 3e38, -3e38], 1, "x", 1), (2, [1.0], 1, "x", 1)]
    found = compress_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.vec_id, r.code, r.error) for r in found] == [(1, "00000000", 0)] * 2
