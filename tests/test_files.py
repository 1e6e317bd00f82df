"""Reading extract files; all lines are made up for the test."""

import pytest

from cohortlab.plans.context import MARK_FILE_COLUMNS, FileExtracts
from cohortlab.sources.files import read_delimited, read_lines

COLUMNS = {"Student Number": "student", "Course Code": "course", "Mark": "mark"}


@pytest.fixture(params=["128m", "64"])
def split(request, spark):
    """Reads files whole, then in splits of 64 bytes."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def write(root, name, text):
    path = root / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8", newline="")


def test_lines_keep_their_numbers(spark, tmp_path, split):
    files = {
        "students/2011/a b+c.txt": [f"{'x' * (i % 40)}{i}" for i in range(300)],
        "students/2012/é.txt": ["one", "", "  three "],
        "students/short.txt": ["only"],
    }
    for name, lines in files.items():
        write(tmp_path, name, "\n".join(lines) + "\n")
    write(tmp_path, "marks/2011/other.txt", "not of this folder\n")
    found = {(r.file_name, r.line_no): r.line for r in read_lines(spark, str(tmp_path), "students").collect()}
    assert found == {(name, i + 1): line for name, lines in files.items() for i, line in enumerate(lines)}


def test_columns_are_matched_by_header_name(spark, tmp_path, split):
    write(tmp_path, "marks/2011/a.csv", 'Student Number;Course Code;Mark\n1;"A;B ""C""";62\n2; ABC 110 ;NA\n3;"";\n\n')
    write(tmp_path, "marks/2012/b.csv", '﻿mark;Extra; Course Code ;STUDENT NUMBER\r\n7.5;x;" q ";4\r\n')
    rows, unreadable = read_delimited(spark, str(tmp_path), "marks", COLUMNS)
    found = sorted((r.file_name, r.line_no, r.student, r.course, r.mark) for r in rows.collect())
    assert found == [
        ("marks/2011/a.csv", 2, "1", 'A;B "C"', "62"),
        ("marks/2011/a.csv", 3, "2", " ABC 110 ", None),
        ("marks/2011/a.csv", 4, "3", None, None),
        ("marks/2012/b.csv", 2, "4", " q ", "7.5"),
    ]
    assert unreadable.count() == 0


def test_unreadable_lines_are_set_aside(spark, tmp_path):
    write(tmp_path, "marks/a.csv", 'Student Number;Course Code;Mark\n1;A\n2;"A;5\n3;A;5;6\n4;A"B;5\n5;A;5\n')
    write(tmp_path, "marks/b.csv", "Student Number;Mark\n1;50\n")
    rows, unreadable = read_delimited(spark, str(tmp_path), "marks", COLUMNS)
    assert [r.student for r in rows.orderBy("line_no").collect()] == ["4", "5"]
    found = {(r.file_name[-5:], r.line_no): r.reason for r in unreadable.collect()}
    assert found == {
        ("a.csv", 2): "not as many fields as the header",
        ("a.csv", 3): "quotes do not match up",
        ("a.csv", 4): "not as many fields as the header",
        ("b.csv", 2): "a column is missing from the header",
    }


def test_mark_files_are_judged_in_one_pass(spark, tmp_path):
    """Rows and rejected lines both come from the table of judged lines, not from the files' lines again."""
    header = ";".join(MARK_FILE_COLUMNS)
    write(tmp_path, "marks/2011/a.csv", f'{header}\n7;2011;ABC 110;Year;50;60\nx;2011;ABC 110;Year;50;60\n8;"2011\n\n9;;NA;Year;;70\n')
    write(tmp_path, "plans/2011/a.txt", "\n")
    write(tmp_path, "students/2011/a.txt", f"{'7':15}\n")
    extracts = FileExtracts(spark, str(tmp_path))
    rows = extracts.raw("mark_rows")
    found = [(r.line_no, r.student_id, r.term, r.course_code, r.final_mark, r.line) for r in rows.orderBy("line_no").collect()]
    assert found == [(2, 7, 2011, "ABC 110", "60", None), (3, None, 2011, "ABC 110", "60", "x;2011;ABC 110;Year;50;60"), (6, 9, None, None, "70", None)]
    rejected = extracts.rejected().where("file_name LIKE 'marks%'")
    assert {(r.line_no, r.line, r.reason) for r in rejected.collect()} == {
        (3, "x;2011;ABC 110;Year;50;60", "no student number"), (4, '8;"2011', "quotes do not match up")
    }
    for part in (rows, extracts.raw("unreadable")):
        assert all("/stages/mark_file_rows/" in name for name in part.inputFiles())


def test_reading_files_joins_no_lines_by_shuffle(spark, tmp_path):
    write(tmp_path, "marks/a.csv", "Student Number;Course Code;Mark\n1;A;5\n")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows, _ = read_delimited(spark, str(tmp_path), "marks", COLUMNS)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
        assert [r.student for r in rows.collect()] == ["1"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
