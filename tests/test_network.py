"""Module-state models checked against brute-force versions over a full
students x features table with the not-taken state ``*`` filled in."""

import math
import random

import pytest

from cohortlab.operators import pairs
from cohortlab.plans import network, profiling

FEATURES = ["F1", "F2", "F3", "F4", "F5"]
CLASSES = ["X", "Y", "Z"]


def _made_up_states(seed=7, n=60):
    rng = random.Random(seed)
    students, rows = [], []
    for sid in range(1, n + 1):
        cls = CLASSES[sid % 3]
        students.append((sid, cls))
        base = rng.random()
        for i, f in enumerate(FEATURES):
            if rng.random() < 0.25:
                continue  # not taken
            # Bands that depend on the class and on a shared student effect.
            score = base + 0.3 * CLASSES.index(cls) + 0.2 * rng.random() + 0.1 * i
            rows.append((sid, f, "ABC"[min(2, int(score * 1.5))], cls))
    rows.append((n + 1, "F1", "A", "Z"))  # a student with a single observed state
    students.append((n + 1, "Z"))
    students.append((n + 2, "Y"))  # a student with no kept feature
    return students, rows


@pytest.fixture(scope="module")
def made_up(spark):
    students, rows = _made_up_states()
    states = spark.createDataFrame(rows, "student_id bigint, feature string, state string, class string")
    population = spark.createDataFrame(students, "student_id bigint, class string")
    full = {sid: {f: "*" for f in FEATURES} for sid, _ in students}
    for sid, f, s, _ in rows:
        full[sid][f] = s
    return profiling.StateModel(states, population), dict(students), full


def _mi(pairs):
    n = len(pairs)
    joint, left, right = {}, {}, {}
    for a, b in pairs:
        joint[(a, b)] = joint.get((a, b), 0) + 1
        left[a] = left.get(a, 0) + 1
        right[b] = right.get(b, 0) + 1
    return sum(c / n * math.log2((c / n) / (left[a] / n * right[b] / n)) for (a, b), c in joint.items())


def test_pair_information(made_up):
    model, _, full = made_up
    got = {(r["feature_a"], r["feature_b"]): r["mi"] for r in network.feature_pair_information(model).collect()}
    assert len(got) == len(FEATURES) * (len(FEATURES) - 1) // 2
    for (a, b), mi in got.items():
        assert a < b
        assert mi == pytest.approx(_mi([(full[s][a], full[s][b]) for s in full]), abs=1e-12)


def _kruskal(weights):
    parent = {f: f for f in FEATURES}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    chosen = set()
    for (a, b), _ in sorted(weights.items(), key=lambda kv: (-kv[1], kv[0])):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
            chosen.add((a, b))
    return chosen


def _orient(edges, root):
    adj = {}
    for a, b in edges:
        adj.setdefault(a, []).append(b)
        adj.setdefault(b, []).append(a)
    out, seen, todo = set(), {root}, [root]
    while todo:
        u = todo.pop()
        for v in adj.get(u, []):
            if v not in seen:
                seen.add(v)
                out.add((u, v))
                todo.append(v)
    return out


def test_dependency_tree_is_chow_liu(made_up):
    model, _, full = made_up
    weights = {(a, b): _mi([(full[s][a], full[s][b]) for s in full]) for i, a in enumerate(FEATURES) for b in FEATURES[i + 1 :]}
    tree = network.dependency_tree(model).collect()
    assert {(r["parent"], r["child"]) for r in tree} == _orient(_kruskal(weights), min(FEATURES))


def test_tan_structure_uses_class_conditional_information(made_up):
    model, classes, full = made_up
    n = len(full)

    def cmi(a, b):
        total = 0.0
        for c in CLASSES:
            members = [s for s in full if classes[s] == c]
            total += len(members) / n * _mi([(full[s][a], full[s][b]) for s in members])
        return total

    weights = {(a, b): cmi(a, b) for i, a in enumerate(FEATURES) for b in FEATURES[i + 1 :]}
    rows = network.tan_structure(model).collect()
    tree = {(r["parent"], r["child"]) for r in rows if r["parent"] != network.TARGET_NODE}
    assert tree == _orient(_kruskal(weights), min(FEATURES))
    assert {r["child"] for r in rows if r["parent"] == network.TARGET_NODE} == set(FEATURES)


def test_naive_bayes_against_brute_force(made_up):
    model, classes, full = made_up
    n = len(full)
    size = {c: sum(1 for s in full if classes[s] == c) for c in CLASSES}
    states_of = {f: {full[s][f] for s in full} for f in FEATURES}
    got = {(r["student_id"], r["class_label"]): r for r in network.predict_naive_bayes(model).collect()}
    assert len(got) == n * len(CLASSES)
    for s in full:
        score = {}
        for c in CLASSES:
            v = size[c] / n
            for f in FEATURES:
                count = sum(1 for t in full if classes[t] == c and full[t][f] == full[s][f])
                v *= (count + 1) / (size[c] + len(states_of[f]))
            score[c] = v
        z = sum(score.values())
        best = min(CLASSES, key=lambda c: (-score[c], c))
        for c in CLASSES:
            assert got[(s, c)]["p"] == pytest.approx(score[c] / z, rel=1e-9)
            assert got[(s, c)]["predicted"] == best
            assert got[(s, c)]["actual"] == classes[s]


def test_mutual_information_ranking(made_up):
    model, classes, full = made_up
    n = len(full)
    dist = profiling.state_distributions(model)
    got = {r["feature"]: r for r in profiling.mutual_information_ranking(dist, model.n_students(), 3).collect()}
    expected = {}
    for f in FEATURES:
        observed = [(full[s][f], classes[s]) for s in full if full[s][f] != "*"]
        expected[f] = len(observed) / n * _mi(observed)
        assert got[f]["n_observed"] == len(observed)
        assert got[f]["mi"] == pytest.approx(expected[f], abs=1e-12)
        assert got[f]["mi_normalised"] == pytest.approx(expected[f] / math.log2(3))
    order = sorted(FEATURES, key=lambda f: (-expected[f], f))
    assert [got[f]["rank"] for f in order] == [1, 2, 3, 4, 5]
    assert got[order[0]]["significance"] == pytest.approx(1.0)


def test_naive_bayes_with_no_kept_feature_scores_priors(spark):
    states = spark.createDataFrame([], "student_id bigint, feature string, state string, class string")
    population = spark.createDataFrame([(1, "X"), (2, "X"), (3, "Y")], "student_id bigint, class string")
    got = {(r["student_id"], r["class_label"]): r["p"] for r in network.predict_naive_bayes(profiling.StateModel(states, population)).collect()}
    assert len(got) == 6
    assert got[(3, "X")] == pytest.approx(2 / 3) and got[(3, "Y")] == pytest.approx(1 / 3)


def test_holdout_naive_bayes_against_brute_force(made_up):
    model, classes, full = made_up
    train, test = network.holdout_split(model, folds=3)
    train_ids = {r["student_id"] for r in train.population.collect()}
    test_ids = {r["student_id"] for r in test.population.collect()}
    assert train_ids and test_ids and not train_ids & test_ids and train_ids | test_ids == set(full)
    base, delta, cls = network.naive_bayes_tables(train)
    got = {(r["student_id"], r["class_label"]): r["p"] for r in network.score_naive_bayes(base, delta, cls, test.states, test.population).collect()}
    n = len(train_ids)
    size = {c: sum(1 for s in train_ids if classes[s] == c) for c in CLASSES}
    seen = {f: {full[s][f] for s in train_ids} for f in FEATURES}
    for s in test_ids:
        score = {}
        for c in CLASSES:
            v = size[c] / n
            for f in FEATURES:
                x = full[s][f] if full[s][f] in seen[f] else "*"  # unseen states score as not taken
                count = sum(1 for t in train_ids if classes[t] == c and full[t][f] == x)
                v *= (count + 1) / (size[c] + len(seen[f]))
            score[c] = v
        z = sum(score.values())
        for c in CLASSES:
            assert got[(s, c)] == pytest.approx(score[c] / z, rel=1e-9)


def test_naive_bayes_keeps_a_feature_every_student_took(spark):
    # Made-up states: everyone took G; the not-taken state of G never occurs.
    rows = [(1, "G", "A", "X"), (2, "G", "A", "X"), (3, "G", "B", "Y"), (4, "G", "A", "Y"), (1, "H", "A", "X")]
    states = spark.createDataFrame(rows, "student_id bigint, feature string, state string, class string")
    population = spark.createDataFrame([(1, "X"), (2, "X"), (3, "Y"), (4, "Y")], "student_id bigint, class string")
    got = {(r["student_id"], r["class_label"]): r["p"] for r in network.predict_naive_bayes(profiling.StateModel(states, population)).collect()}
    full = {1: {"G": "A", "H": "A"}, 2: {"G": "A", "H": "*"}, 3: {"G": "B", "H": "*"}, 4: {"G": "A", "H": "*"}}
    cls = {1: "X", 2: "X", 3: "Y", 4: "Y"}
    r = {"G": 2, "H": 2}
    for s in full:
        score = {}
        for c in ("X", "Y"):
            v = 0.5
            for f in ("G", "H"):
                count = sum(1 for t in full if cls[t] == c and full[t][f] == full[s][f])
                v *= (count + 1) / (2 + r[f])
            score[c] = v
        for c in ("X", "Y"):
            assert got[(s, c)] == pytest.approx(score[c] / sum(score.values()))


def test_tan_tables_and_scores_against_brute_force(made_up):
    model, classes, full = made_up
    n = len(full)
    structure = network.tan_structure(model)
    edges = {r["child"]: r["parent"] for r in structure.collect() if r["parent"] != network.TARGET_NODE}
    root = min(FEATURES)
    assert root not in edges and set(edges) == set(FEATURES) - {root}
    cpt_rows = network.tan_conditional_tables(model, structure).collect()
    cpt = {(r["node"], r["class"], r["parent_state"], r["state"]): r["p"] for r in cpt_rows}
    occurring = {f: {full[s][f] for s in full} for f in FEATURES}
    size = {c: sum(1 for s in full if classes[s] == c) for c in CLASSES}
    for c in CLASSES:
        assert cpt[(network.TARGET_NODE, None, None, c)] == pytest.approx(size[c] / n)
        for x in occurring[root]:
            count = sum(1 for s in full if classes[s] == c and full[s][root] == x)
            assert cpt[(root, c, None, x)] == pytest.approx((count + 1) / (size[c] + len(occurring[root])))
        for child, parent in edges.items():
            for g in occurring[parent]:
                ng = sum(1 for s in full if classes[s] == c and full[s][parent] == g)
                total = 0.0
                for x in occurring[child]:
                    count = sum(1 for s in full if classes[s] == c and full[s][parent] == g and full[s][child] == x)
                    p = cpt[(child, c, g, x)]
                    assert p == pytest.approx((count + 1) / (ng + len(occurring[child])))
                    total += p
                assert total == pytest.approx(1.0)
    got = {(r["student_id"], r["class_label"]): r["p"] for r in network.predict_tan(model, structure, network.tan_conditional_tables(model, structure)).collect()}
    for s in full:
        score = {}
        for c in CLASSES:
            v = cpt[(network.TARGET_NODE, None, None, c)] * cpt[(root, c, None, full[s][root])]
            for child, parent in edges.items():
                v *= cpt[(child, c, full[s][parent], full[s][child])]
            score[c] = v
        z = sum(score.values())
        for c in CLASSES:
            assert got[(s, c)] == pytest.approx(score[c] / z, rel=1e-9)


def test_pair_tables_are_built_without_sorting(spark):
    rows = [(s, f, "A" if s % 3 else "B", "X" if s % 2 else "Y") for s in range(12) for f in ("f", "g", "h") if s % 5 or f == "g"]
    states = spark.createDataFrame(rows, "student_id long, feature string, state string, class string")
    tables = network.PairTables(profiling.StateModel(states, states.select("student_id", "class").distinct()), conditional=True)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables.marginals()
        plan = tables._build_cells()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    pair_part = plan[: plan.index("MapInPandas")]
    assert "SortMergeJoin" not in pair_part
    cells = tables.cells().groupBy("class", "a", "b").sum("n").collect()
    sizes = {"X": 6, "Y": 6}
    assert len(cells) == 6 and all(r["sum(n)"] == sizes[r["class"]] for r in cells)


def test_information_over_several_blocks_and_parts(made_up, monkeypatch):
    model, classes, full = made_up
    monkeypatch.setattr(pairs, "BLOCK_FEATURES", 2)
    monkeypatch.setattr(pairs, "ROWS_PER_PART", 50)
    sizes = {c: sum(k == c for k in classes.values()) for c in CLASSES}
    got = {(r.a, r.b): (r.mi, r.n_both) for r in pairs.pair_information(model.states, sizes).collect()}
    assert len(got) == len(FEATURES) * (len(FEATURES) - 1) // 2
    for (a, b), (mi, n_both) in got.items():
        within = {c: [(full[s][a], full[s][b]) for s in full if classes[s] == c] for c in CLASSES}
        assert mi == pytest.approx(sum(_mi(of) * len(of) for of in within.values()) / len(full), abs=1e-12)
        assert n_both == sum("*" not in pair for of in within.values() for pair in of)


def test_a_module_with_many_children_adds_no_rows_for_each_of_them(spark):
    children = [f"c{k}" for k in range(30)]
    taken = {s: {"hub": "A", **{c: "B" for c in children[s : s + 2]}} for s in range(5)} | {5: {"c1": "B"}}
    rows = [(s, f, x) for s, of in taken.items() for f, x in of.items()]
    weight = {("*", "*"): 0.0, ("*", "B"): 0.5, ("A", "*"): 1.0, ("A", "B"): 3.0}
    delta = [("hub", c, "X", g, x, d * (k + 1)) for k, c in enumerate(children) for (g, x), d in weight.items()]
    found = network.edge_changes(
        spark.createDataFrame(rows, "student_id long, feature string, state string"),
        spark.createDataFrame([("hub", c) for c in children], "parent string, child string"),
        spark.createDataFrame(delta, "parent string, child string, class string, parent_state string, state string, d double"),
    ).collect()
    assert len(found) <= 2 * len(rows)
    for s, of in taken.items():
        want = sum(weight[of.get("hub", "*"), of.get(c, "*")] * (k + 1) for k, c in enumerate(children))
        assert sum(r.d for r in found if r.student_id == s) == pytest.approx(want)
