import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlab.llm.lm_scoring import BATCH, Network, masked_windows, new_network, pseudo_likelihood, unpack
from cohortlab.llm.quality import fit_kneser_ney, judge_quality
from cohortlab.llm.symbols import word_symbols
from cohortlab.llm.toxicity import letters, score_toxicity, subsequence_kernel, train
from cohortlab.sources.tables import read_table

ODD_ROWS = [(None, None), (None, ""), (-1, None), (-2, ""), (-3, "  \n "), (-3, "日本 🙂"), (-4, "x" * 50_000)]


def odd_documents(spark):
    return spark.createDataFrame([(i, t, None, "x") for i, t in ODD_ROWS], "doc_id long, text string, lang string, score string")


def test_network_gradient_equals_small_steps():
    network = Network(*(x.astype(np.float64) for x in new_network(1)))
    windows = masked_windows(word_symbols(pa.array(["hello", "été", "a"])))
    contexts, masked = unpack(windows)
    assert [bytes(row[row > 0].astype(np.uint8).tolist()) for row in contexts[:2]] == [b" ell", b" hllo"] and masked[0] == ord("h")
    assert np.allclose(np.exp(network.forward(contexts)[2]).sum(axis=1), 1)
    weights = np.arange(1.0, len(windows) + 1)
    slope = network.gradient(windows, weights)
    for part, of_part in zip(network, slope):
        spot = np.unravel_index(np.argmax(abs(of_part)), part.shape)
        losses = []
        for step in (1e-5, -1e-5):
            part[spot] += step
            losses.append(-(network.log_probability(windows) * weights).sum() / weights.sum())
            part[spot] -= step
        assert of_part[spot] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-2)
    assert BATCH > len(windows)


def test_likelihood_prefers_text_to_shuffled_text(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.001"), "documents").where("length(text) > 500").select("doc_id", "text")
    draw = random.Random(0)
    shuffled = [(-1000 - r.doc_id, "".join(draw.sample(r.text, len(r.text)))) for r in docs.limit(20).collect()]
    mixed = docs.union(spark.createDataFrame(shuffled, docs.schema)).union(odd_documents(spark).select("doc_id", "text"))
    scores = defaultdict(list)
    for r in pseudo_likelihood(mixed).collect():
        scores["none" if not r.n_symbols else "shuffled" if (r.doc_id or 0) <= -1000 else "odd" if r.doc_id is None or r.doc_id < 0 else "text"].append(r)
    assert [r.log_likelihood for r in scores["none"]] == [0] * 5 and len(scores["odd"]) == 2
    assert np.median([r.mean_log_likelihood for r in scores["text"]]) > max(r.mean_log_likelihood for r in scores["shuffled"]) + 0.5


def test_kneser_ney_sums_to_one_in_every_context():
    draw = np.random.default_rng(2)
    keys, counts = np.unique(draw.zipf(1.3, 5000) % 2**12 * 37 % 2**24, return_counts=True)
    model = fit_kneser_ney(keys, counts)
    for context in [0, int(keys[0] >> 8), int(keys[50] >> 8), 65535]:
        assert np.exp(model.log_probability((context << 8) + np.arange(256))).sum() == pytest.approx(1, abs=1e-6)


def base_counts(text):
    """The base counts of one text in plain Python."""
    split = lambda s: [w for w in s.translate({c: " " for c in range(9, 14)}).split(" ") if w]
    words, lines = split(text), text.split("\n")
    windows = defaultdict(list)
    for k in range(len(words) - 2):
        windows[tuple(words[k : k + 3])].append(k)
    covered = {k + i for ks in windows.values() if len(ks) > 1 for k in ks for i in range(3)}
    doubles = sum(bool(split(x)) and x in lines[:k] for k, x in enumerate(lines))
    marks = Counter(c in "#*$%&|<>" for c in text)[True]
    return len(words), sum(map(len, words)), marks, doubles, len(covered)


def test_quality_counts_and_verdicts(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.001"), "documents").select("doc_id", "text", "lang", F.lit("x").alias("score"))
    docs = docs.union(odd_documents(spark)).union(spark.createDataFrame([(-9, "qx " + "Zqxj#Kvw " * 3 + " ".join(f"Q{k}xZ" for k in range(80)), "en", "")], docs.schema))
    texts = docs.collect()
    got = judge_quality(docs).collect()
    count = lambda t: (n := base_counts(t or ""), n[0] < 50 or 100 * n[4] > 50 * n[0])
    want = [(r.doc_id, *count(r.text)[0], count(r.text)[1]) for r in texts]
    assert sorted((tuple(r[:7]) for r in got), key=repr) == sorted(want, key=repr)
    assert not any(r.kept and r.base_failed for r in got) and not next(r.kept for r in got if r.doc_id == -9)
    passing = [r.kept for r in got if not r.base_failed and r.doc_id != -9]
    assert sum(passing) > 0.9 * len(passing)


def test_subsequence_kernel_equals_listing_subsequences():
    def listed(a, b, decay=0.7):
        from itertools import combinations

        spans = lambda s: [("".join(s[i] for i in c), c[-1] - c[0] + 1) for c in combinations(range(len(s)), 3)]
        return sum(decay ** (m + n) for x, m in spans(a) for y, n in spans(b) if x == y)

    pairs = [("idiot", "id-iot"), ("banana", "ananas"), ("abc", "cba"), ("aaaa", "aaa")]
    got = subsequence_kernel(letters([a for a, _ in pairs], 7), letters([b for _, b in pairs], 8))
    assert got == pytest.approx([listed(a, b) for a, b in pairs], rel=1e-4)


def test_toxicity_on_held_out_and_disguised_texts(spark):
    """Insults and sentences are made up for the test."""
    draw = random.Random(8)
    filler = ["the", "tower", "under", "letter", "winter", "market", "green", "window", "again", "never", "idea", "motion"]
    insults = ["dumbhead", "fatfool", "nitwit"]
    rows = []
    for i in range(600):
        words = draw.choices(filler, k=30)
        if toxic := i % 5 == 0:
            words[draw.randrange(30)] = draw.choice(insults)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([*[(i, y) for i, _, y in rows], (None, 1), (5000, None), (0, 1)], "doc_id long, toxic int")
    model = train(docs, labels)
    got = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    held_out = [(got[i].predicted, y) for i, _, y in rows if got[i].held_out]
    assert 80 < len(held_out) < 160 and sum(p == y for p, y in held_out) > 0.97 * len(held_out)
    disguised = spark.createDataFrame([(1, "the Dumb-Head again"), (2, "never n.i.t.w.i.t."), (3, "a dumbxhead"), (4, "the market")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(disguised, model).collect()}
    assert min(scores[1], scores[2]) > 0.5 and scores[3] > 2 * scores[4]
    inserted = ["a dumbxhead", "the duxmbhqead", "never nitxwit", "a nxitwxit", "fatfqool again", "fxatfoxol"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(inserted)], "doc_id long, text string")
    assert [r.predicted for r in score_toxicity(table, model).collect()] == [1] * len(inserted)
    odd = score_toxicity(odd_documents(spark), model).collect()
    assert len(odd) == len(ODD_ROWS) and all(0 <= r.score < 0.5 for r in odd)
    nothing = train(docs, labels.where("toxic = 0"))
    assert score_toxicity(docs, nothing).where("predicted = 1").count() == 0
