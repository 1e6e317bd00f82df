"""Standings and module sequences on small made-up rows, against plain-Python rules."""

import random

from cohortlab.functions.columns import MARK_BANDS
from cohortlab.operators import pairs
from cohortlab.plans import progress


def test_standings_by_year(spark):
    rows = [
        (2011, 1, 2011, "E", ""), (2011, 1, 2012, "E", "F"), (2011, 1, 2013, "X", ""),  # graduated, then another programme
        (2011, 2, 2011, "E", None), (2011, 2, 2013, "X", ""),  # away for a year, back elsewhere
        (2011, 3, 2011, "E", "f"),  # left; a small f is no graduation
        (2012, 4, 2012, "E", ""), (2012, 4, 2013, None, ""),
    ]
    history = spark.createDataFrame(rows, "cohort int, student_id long, term int, quali_code string, status string")
    codes = spark.createDataFrame([("E",)], "quali_code string")
    got = {(r.cohort, r.term, r.standing): (r.n_students, round(r.share, 3)) for r in progress.cohort_retention(history, codes, history).collect()}
    assert got == {
        (2011, 2011, "Enrolled"): (3, 1.0),
        (2011, 2012, "Graduated"): (1, 0.333), (2011, 2012, "Interrupted"): (1, 0.333), (2011, 2012, "Left"): (1, 0.333),
        (2011, 2013, "Graduated"): (1, 0.333), (2011, 2013, "Transferred"): (1, 0.333), (2011, 2013, "Left"): (1, 0.333),
        (2012, 2012, "Enrolled"): (1, 1.0), (2012, 2013, "Transferred"): (1, 1.0),
    }


def test_module_progression_against_plain_rules(spark):
    draw = random.Random(3)
    rows = [
        (draw.choice([None, *range(40)]), draw.randrange(2011, 2015), draw.choice("ABCD"), draw.choice([None, 0.0, 49.0, 49.5, 62.0, 100.0, 988.0]))
        for _ in range(600)
    ]
    taken = {}
    for student, term, module, mark in rows:
        if student is not None and mark is not None and mark <= 100:
            terms = taken.setdefault(student, {}).setdefault(module, {})
            terms[term] = max(mark, terms.get(term, mark))
    found = {}
    for modules in taken.values():
        for b, terms_b in modules.items():
            entry = min(terms_b)
            for a, terms_a in modules.items():
                before = [m for t, m in terms_a.items() if t < entry]
                if a != b and before:
                    band = next(name for lo, hi, name in MARK_BANDS if lo < max(before) <= hi)
                    found.setdefault((a, b, band), []).append(terms_b[entry] > 49)
    want = {k: (len(v), round(sum(v) / len(v), 9)) for k, v in found.items() if len(v) >= 3}
    marks = spark.createDataFrame(rows + rows[:50], "student_id long, term int, course_code string, final_mark double")
    got = {(r.module_a, r.module_b, r.band_a): (r.n_students, round(r.pass_rate, 9)) for r in progress.module_progression(marks, 3).collect()}
    assert want and got == want


def test_module_progression_leaves_out_marks_without_a_term(spark):
    rows = [(s, t, m, mark) for s in range(3) for t, m, mark in [(2011, "A", 80.0), (None, "A", 20.0), (2012, "B", 50.0), (None, "B", 10.0), (None, "C", 60.0)]]
    marks = spark.createDataFrame(rows, "student_id long, term int, course_code string, final_mark double")
    assert [tuple(r) for r in progress.module_progression(marks, 3).collect()] == [("A", "B", "75+", 3, 1.0)]


def test_module_progression_reads_and_deals_out_marks_once(spark):
    """One shuffle finds the best marks, one deals them out by student, and one counts the pairs."""
    marks = spark.createDataFrame([(1, 2011, "A", 50.0), (1, 2012, "B", 50.0)], "student_id long, term int, course_code string, final_mark double")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = progress.module_progression(marks, 1)
        assert len(found.collect()) == 1
        plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert plan.count("Exchange hashpartitioning") - plan.count("ReusedExchange") == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_pair_counts_over_several_tiles(spark):
    draw = random.Random(8)
    n_states = 2 * pairs.TILE + 50
    rows = [(s, f"m{draw.randrange(n_states):05}", "A", "XY"[s % 2]) for s in range(60) for _ in range(40)]
    rows = sorted(set(rows) | {(900 + k, f"m{k:05}", "A", "X") for k in range(n_states)})
    states = spark.createDataFrame(rows, "student_id long, feature string, state string, class string")
    want, of_student = {}, {}
    for s, f, _, c in rows:
        for g in of_student.setdefault(s, []):
            want[c, g, f] = want.get((c, g, f), 0) + 1
        of_student[s].append(f)
    got = pairs.pair_counts(states, pairs.index_states(states), ["X", "Y"], len(rows)).collect()
    assert {(r["class"], r.feature_i, r.feature_j): r.n for r in got} == want
