import datetime as dt

from cohortlab.plans import ingest, panel

MARK_SCHEMA = (
    "file_name string, line_no bigint, student_id bigint, term int, course_code string, session_desc string, "
    "semester_mark string, final_mark string, course_title string, captured_at timestamp, remark string"
)


def _marks(spark, rows):
    return spark.createDataFrame(rows, MARK_SCHEMA)


def test_mark_values_repeats_and_quarantine(spark):
    t = dt.datetime(2012, 1, 1)
    f = "marks/2012/results_000.csv"
    rows = [
        (f, 1, 11, 2012, "ABC 101", "First Semester", "61.5", " 70 ", "x", t, None),
        (f, 1, 11, 2012, "ABC 101", "First Semester", "61.5", " 70 ", "x", t, None),  # repeated load
        (f, 2, 12, 2011, " ABC 102", "first semester", "NA", "ABS", "x", t, None),  # late row, odd text
        (f, 3, 13, 2012, "ABC 103", "Year", "-", "", "x", t, None),
        (f, 4, 14, 2012, "ABC 104", "Year", "NaN", "n/a", "x", t, None),
        (f, 5, None, 2012, "ABC 105", "Year", "50", "50", "x", t, None),  # no student number
        (f, 6, 16, 2012, "ABC 106", "Year", None, "*", "x", t, None),
        (f, 7, 17, 2012, "ABC 107", "Year", "1e3", "7.", "x", t, None),
    ]
    good, bad = ingest.parse_mark_rows(_marks(spark, rows))
    got = {r["line_no"]: r for r in good.collect()}
    assert sorted(got) == [1, 2, 3, 4, 6, 7]
    assert got[1]["semester_mark"] == 61.5 and got[1]["final_mark"] == 70.0
    assert got[1]["file_term"] == 2012 and got[1]["is_late"] is False
    assert got[2]["is_late"] is True
    assert got[2]["course_code"] == " ABC 102" and got[2]["session_desc"] == "first semester"
    for line in (2, 3, 4, 6):
        assert got[line]["semester_mark"] is None and got[line]["final_mark"] is None
    assert got[7]["semester_mark"] is None
    assert [r["line_no"] for r in bad.collect()] == [5]


def _line(student, quali, commencement, status):
    # Fixed-width layout: student 0-15, quali 30-45, commencement 45-53, status 88-89.
    buf = [" "] * 100
    for start, text in ((0, student), (30, quali), (45, commencement), (88, status)):
        for i, ch in enumerate(text):
            buf[start + i] = ch
    return "".join(buf)


def test_enrolment_panel_against_brute_force(spark):
    lines = [
        ("students/2012/extract_000.txt", 1, _line("101", "EN1", "20110301", "A")),
        ("students/2012/extract_001.txt", 1, _line("101", "EN2", "20110301", "B")),  # tie: later file loses
        ("students/2012/extract_000.txt", 2, _line("102", "EN1", "", "A")),  # null commencement only
        ("students/2012/extract_000.txt", 3, _line("103", "EN1", "", "A")),
        ("students/2012/extract_000.txt", 4, _line("103", "EN3", "20100601", "C")),  # non-null wins
        ("students/2013/extract_000.txt", 5, _line("101", "EN1", "2011XX01", "A")),  # n_years null
        ("students/2013/extract_000.txt", 6, _line("abc", "EN1", "20110301", "A")),  # quarantined
        ("students/2013/extract_000.txt", 7, _line("104", "EN1", "20130501", "A")),  # May: next year
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    good, bad = ingest.parse_enrolment_lines(df)
    assert [r["line_no"] for r in bad.collect()] == [6]
    got = {(r["student_id"], r["term"]): r for r in panel.enrolment_panel(good).collect()}

    parsed = [r.asDict() for r in good.collect()]
    expected = {}
    for key in {(r["student_id"], r["term"]) for r in parsed}:
        cands = [r for r in parsed if (r["student_id"], r["term"]) == key]
        win = min(cands, key=lambda r: (r["commencement"] is None, r["commencement"] or "", r["file_name"], r["line_no"]))
        if win["commencement"] is not None:
            expected[key] = win
    assert set(got) == set(expected) == {(101, 2012), (103, 2012), (101, 2013), (104, 2013)}
    for key, win in expected.items():
        assert got[key]["line_no"] == win["line_no"] and got[key]["file_name"] == win["file_name"]
    assert got[(101, 2012)]["n_years"] == 2
    assert got[(103, 2012)]["n_years"] == 2  # start 2010 + 1 (June)
    assert got[(101, 2013)]["n_years"] is None
    assert got[(104, 2013)]["n_years"] == 0
