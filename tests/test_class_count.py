"""Number of latent classes on made-up students with a known number of classes."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from cohortlab.plans.class_count import STARTS, Mixture, class_counts

STATES = ["*", "0-29", "50-59", "75+"]


def made_up_patterns(classes, students=900, features=4, seed=1):
    """Students of each class mostly show that class's own state of every feature."""
    rng = random.Random(seed)
    own = [[(c + f * (c + 1)) % len(STATES) for f in range(features)] for c in range(classes)]
    found = Counter()
    for i in range(students):
        states = [STATES[s] if rng.random() < 0.85 else rng.choice(STATES) for s in own[i % classes]]
        found["|".join(states)] += 1
    return found


def plain_em(patterns, classes, seed, steps=150):
    """Log-likelihood of one fit from random chances, one pattern and feature at a time."""
    rng = random.Random(seed)
    rows = [(pattern.split("|"), n) for pattern, n in patterns.items()]
    width, total = len(rows[0][0]), sum(patterns.values())
    shares = [1 / classes] * classes
    chances = [[{s: rng.random() + 0.1 for s in STATES} for _ in range(width)] for _ in range(classes)]
    for _ in range(steps):
        size, shown, likelihood = [0.0] * classes, [[Counter() for _ in range(width)] for _ in range(classes)], 0.0
        for states, n in rows:
            joint = [shares[c] * math.prod(chances[c][f][s] for f, s in enumerate(states)) for c in range(classes)]
            likelihood += n * math.log(sum(joint))
            for c in range(classes):
                part = n * joint[c] / sum(joint)
                size[c] += part
                for f, s in enumerate(states):
                    shown[c][f][s] += part
        shares = [x / total for x in size]
        chances = [[{s: shown[c][f][s] / size[c] for s in STATES} for f in range(width)] for c in range(classes)]
    return likelihood


@pytest.fixture(scope="module")
def found(spark):
    groups = {"two": made_up_patterns(2), "three": made_up_patterns(3)}
    rows = [(name, pattern, n) for name, patterns in groups.items() for pattern, n in patterns.items()]
    features = spark.createDataFrame([(g, f) for g in groups for f in "dbac"], "factor string, feature string")
    results = []
    for order in (1, -1):
        patterns = spark.createDataFrame(rows[::order], "factor string, pattern string, n long").repartition(3)
        results.append({(r.factor, r.k): r for r in class_counts(patterns, features).collect()})
    return groups, *results


def test_planted_number_is_chosen(found):
    _, rows, _ = found
    assert {key for key, r in rows.items() if r.chosen} == {("two", 2), ("three", 3)}
    assert all(r.features == ["a", "b", "c", "d"] for r in rows.values())


def test_parameters_and_criterion(found):
    groups, rows, _ = found
    for (name, k), r in rows.items():
        states = sum(len(set(column)) - 1 for column in zip(*(p.split("|") for p in groups[name])))
        assert r.n_parameters == k - 1 + k * states
        assert r.bic == pytest.approx(r.n_parameters * math.log(900) - 2 * r.log_likelihood)


def test_likelihood_is_the_best_and_never_falls(found):
    groups, rows, _ = found
    for name, patterns in groups.items():
        for k in (2, 3):
            best = max(plain_em(patterns, k, seed) for seed in range(6))
            assert rows[name, k].log_likelihood >= best - 0.0005 * abs(best)
        reached = [rows[name, k].log_likelihood for k in (2, 3, 4, 5)]
        assert all(b >= a - 1e-6 for a, b in zip(reached, reached[1:]))


def test_row_order_changes_nothing(found):
    _, rows, again = found
    assert rows == again


def test_starts_of_a_group_are_fitted_together(monkeypatch):
    patterns = made_up_patterns(3)
    mixture = Mixture(patterns, list(patterns.values()))
    begin = np.random.default_rng(1).dirichlet(np.ones(4), (STARTS, len(patterns))).transpose(0, 2, 1)
    alone = [mixture.fit(one[None])[0][0] for one in begin]
    calls, expect = [], mixture.expect
    monkeypatch.setattr(mixture, "expect", lambda models: calls.append(len(models)) or expect(models))
    reached, models = mixture.fit(begin)
    assert reached == pytest.approx(alone)
    assert expect(models)[1] == pytest.approx(reached)
    # As many steps as the slowest start needs, not as all of them need one after the other.
    assert calls[0] == STARTS and len(calls) < sum(calls) / 2
