"""The cohort chain run on the given tables, checked against plain-Python
versions of its rules over the collected intermediate results."""

import os
from collections import Counter

import pytest

from cohortlab import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def chain(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    clean = [r.asDict() for r in jobs.clean_marks(spark, data_dir).collect()]
    labels = {r["student_id"]: r["target"] for r in jobs.label_outcomes(spark, data_dir).collect()}
    matrix = [r.asDict() for r in jobs.build_feature_matrix(spark, data_dir).collect()]
    history = [r.asDict() for r in jobs.select_cohort(spark, data_dir).collect()]
    return clean, labels, matrix, history


def test_one_outcome_per_member_with_marks(chain):
    clean, labels, _, history = chain
    members = {r["student_id"] for r in history}
    with_marks = {r["student_id"] for r in clean}
    assert set(labels) <= members
    assert with_marks <= set(labels)


def test_matrix_cells_are_best_marks_of_labelled_students(chain):
    clean, labels, matrix, _ = chain
    best = {}
    for r in clean:
        if r["final_mark"] is not None:
            key = (r["student_id"], r["label"])
            best[key] = max(best.get(key, r["final_mark"]), r["final_mark"])
    expected = {k: v for k, v in best.items() if labels.get(k[0]) not in (None, "Discontinued")}
    got = {(r["student_id"], r["feature"]): r["value"] for r in matrix}
    assert len(got) == len(matrix)
    assert got == expected
    for r in matrix:
        assert r["target"] == labels[r["student_id"]]


def test_repeat_flags_follow_attempt_order(chain):
    clean, _, _, _ = chain
    per_course = Counter((r["student_id"], r["course_code"]) for r in clean if not r["is_repeat"])
    assert all(n == 1 for n in per_course.values())
    assert all(("(R)" in r["label"]) == r["is_repeat"] for r in clean)


def test_history_keys_are_unique(chain):
    _, _, _, history = chain
    keys = Counter((r["student_id"], r["term"]) for r in history)
    assert all(n == 1 for n in keys.values())


def _undergraduate(plan):
    return plan is not None and (plan.startswith("B") or plan.startswith("L")) and "Hons" not in plan


def test_outcome_rules(chain):
    clean, labels, _, history = chain
    with_marks = {r["student_id"] for r in clean}
    rows = [r for r in history if r["student_id"] in with_marks]
    base_year = min(r["term"] for r in rows)
    last_year = max(r["term"] for r in rows)
    expected = {}
    for sid in {r["student_id"] for r in rows}:
        ug = sorted((r for r in rows if r["student_id"] == sid and _undergraduate(r["plan"])), key=lambda r: r["term"])
        if not ug:
            continue
        graduated = [r for r in ug if r["status"] == "F"]
        if graduated:
            first = graduated[0]
            if first["plan"].startswith("BEng"):
                expected[sid] = f"Graduated_{first['term'] - base_year - 4 + 1}"
            else:
                expected[sid] = "Graduated (T)"
        elif ug[-1]["term"] == last_year:
            expected[sid] = "Active (BEng)" if ug[-1]["plan"].startswith("BEng") else "Active (Other)"
        else:
            expected[sid] = "Discontinued"
    assert labels == expected
