"""Whole studies against the same rules in plain Python."""

import os
from collections import Counter

import pytest

from cohortlab import jobs
from cohortlab.plans import catalogue, early_warning
from cohortlab.sources import tables
from plain_study import PlainStudy, best_marks, early_warnings

RAW = [tables.PLAN_LINES, tables.ENROLMENT_LINES, tables.MARK_ROWS]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def study(spark, data_dir):
    return PlainStudy(*(tables.read_table(spark, data_dir, name).collect() for name in RAW))


def test_the_engineering_study(spark, data_dir, study):
    members = study.history(2011, study.codes())
    clean, advanced = study.clean(members)
    found = {(r.student_id, r.term): (r.plan, r.status) for r in jobs.select_cohort(spark, data_dir).collect()}
    assert found == {(s, t): row for s, terms in members.items() for t, row in terms.items()}
    assert {r.student_id for r in jobs.advanced_entrants(spark, data_dir).collect()} == advanced
    columns = ["student_id", "term", "course_code", "is_repeat", "label", "final_mark"]
    assert Counter(map(tuple, jobs.clean_marks(spark, data_dir).select(columns).collect())) == Counter(clean)
    outcomes = study.outcomes(members, clean)
    binary = {r.student_id: r.target == "Graduated" for r in jobs.label_outcomes_binary(spark, data_dir).collect()}
    assert binary == {s: graduated for s, (_, graduated) in outcomes.items()}
    cells = {k: v for k, v in best_marks(clean).items() if outcomes.get(k[0], ("Discontinued",))[0] != "Discontinued"}
    support = Counter(label for _, label in cells)
    pruned = {(r.student_id, r.feature): r.value for r in jobs.prune_sparse_features(spark, data_dir).collect()}
    assert pruned == {k: v for k, v in cells.items() if support[k[1]] >= 10}
    shapes = {r.threshold: (r.n_students, r.n_features) for r in jobs.threshold_shapes(spark, data_dir).collect()}
    students = len({s for s, _ in cells})
    assert shapes == {t: (students, sum(n >= t for n in support.values())) for t in (0, 10, 20, 50, 100, 150, 200, 300)}


def test_every_rule_had_something_to_remove(study):
    rules = ["second registrations", "no commencement", "other or short programmes", "excluded programmes", "not first year"]
    rules += ["early graduates", "advanced entrants", "recoded", "status codes", "postgraduate modules", "unknown sessions"]
    for cohort in range(2011, 2018):
        study.clean(study.history(cohort, study.codes()))
    assert [rule for rule in rules if not study.removed[rule]] == []


def test_outcomes_by_programme_family(spark, data_dir, study):
    want = {}
    for family in catalogue.FAMILIES:
        members = study.history(2011, study.codes(family.prefix, family.exclude))
        outcomes = study.outcomes(members, study.clean(members)[0], family.prefix, family.min_years)
        for target, n in Counter(outcome for outcome, _ in outcomes.values()).items():
            want[family.prefix, target] = n, n / len(outcomes)
    rows = jobs.outcomes_by_programme_family(spark, data_dir).collect()
    assert {(r.family, r.target): (r.n_students, r.share) for r in rows} == want
    assert len({family for family, _ in want}) > 3


def test_early_warning_scores(spark, data_dir, study):
    rows = jobs.early_warning_scores(spark, data_dir).collect()
    want = early_warnings(study, range(2011, 2018))
    assert {(r.cohort, r.student_id): r.n_modules for r in rows} == {k: n for k, (_, n) in want.items()}
    for r in rows:
        assert r.p_graduate == pytest.approx(want[r.cohort, r.student_id][0], abs=1e-9)


@pytest.mark.parametrize("targets, chance", [(["Graduated"] * 2, 1.0), (["Not Graduated"] * 2, 0.0), ([], None)])
def test_training_students_of_one_class_or_none(spark, targets, chance):
    training = spark.createDataFrame([(i, t) for i, t in enumerate(targets)], "student_id long, target string")
    states = spark.createDataFrame([(2011, 0, "A", "75+")], "cohort int, student_id long, feature string, state string")
    later = spark.createDataFrame([(2012, 9)], "cohort int, student_id long")
    rows = early_warning.GraduationModel(training, states, 1).score(later, states.where("false")).collect()
    assert [tuple(r) for r in rows] == ([] if chance is None else [(2012, 9, chance, 0)])
