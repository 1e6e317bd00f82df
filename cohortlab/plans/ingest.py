"""Parsing the raw extracts into typed tables, with bad rows set aside.

Every parser returns ``(accepted, quarantined)``; both are lazy DataFrames, so
a caller that only needs the accepted rows pays nothing for the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import (
    decimal_or_null,
    fixed_span,
    term_from_path,
    whole_number_or_null,
)

# Fixed-width layout of the plan catalogue: column -> 0-based half-open span.
PLAN_SPANS = {"quali_code": (0, 15), "min_grad": (98, 99), "plan": (106, 171)}

# Fixed-width layout of enrolment lines: column -> 0-based half-open span.
ENROLMENT_SPANS = {
    "student_id": (0, 15),
    "quali_code": (30, 45),
    "commencement": (45, 53),
    "status": (88, 89),
}


def parse_plan_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed plan rows tagged with the file's term and a first-in-file flag.

    ``first_in_file`` marks, per file and code, the line with the smallest
    line number; later repeats of a code in the same file are kept but flagged.
    The catalogue is a fixed, small table, so one window over (file, code) is cheap.
    """
    parsed = lines.select(
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
        term_from_path("file_name", "plans").alias("term"),
        fixed_span("line", *PLAN_SPANS["quali_code"]).alias("quali_code"),
        fixed_span("line", *PLAN_SPANS["plan"]).alias("plan"),
        fixed_span("line", *PLAN_SPANS["min_grad"]).alias("min_grad_text"),
        "line",
    ).withColumn(
        "min_grad",
        F.when(F.col("min_grad_text").rlike(r"^[0-9]$"), F.col("min_grad_text").cast("int")),
    )
    good = parsed.where(F.col("quali_code").isNotNull())
    first = F.min("line_no").over(Window.partitionBy("file_name", "quali_code"))
    good = good.select(
        "file_name",
        "line_no",
        "term",
        "quali_code",
        "plan",
        "min_grad",
        (F.col("line_no") == first).alias("first_in_file"),
    )
    bad = parsed.where(F.col("quali_code").isNull()).select(
        "file_name", "line_no", "line", F.lit("no quali_code").alias("reason")
    )
    return good, bad


def parse_enrolment_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed registration rows; lines without an integer student number are quarantined.

    Repeated identical lines stay: each has its own line number.
    """
    parsed = lines.select(
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        term_from_path("file_name", "students").alias("term"),
        whole_number_or_null(F.substring("line", 1, 15)).alias("student_id"),
        fixed_span("line", *ENROLMENT_SPANS["quali_code"]).alias("quali_code"),
        fixed_span("line", *ENROLMENT_SPANS["commencement"]).alias("commencement"),
        fixed_span("line", *ENROLMENT_SPANS["status"]).alias("status"),
        "line",
    )
    good = parsed.where(F.col("student_id").isNotNull()).drop("line")
    bad = parsed.where(F.col("student_id").isNull()).select(
        "file_name", "line_no", "line", F.lit("student number is not an integer").alias("reason")
    )
    return good, bad


MARK_COLUMNS = [
    "file_name",
    "line_no",
    "student_id",
    "term",
    "file_term",
    "course_code",
    "session_desc",
    "semester_mark",
    "final_mark",
    "is_late",
    "captured_at",
]


def type_mark_rows(rows: DataFrame) -> DataFrame:
    """Numeric marks, the file's year and the late-row flag, without deduplication."""
    file_term = term_from_path("file_name", "marks")
    return rows.select(
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col("student_id").cast("bigint").alias("student_id"),
        F.col("term").cast("int").alias("term"),
        file_term.alias("file_term"),
        "course_code",
        "session_desc",
        decimal_or_null("semester_mark").alias("semester_mark"),
        decimal_or_null("final_mark").alias("final_mark"),
        (F.col("term") < file_term).alias("is_late"),
        "captured_at",
    )


def parse_mark_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One typed row per file line; rows without a student number are quarantined.

    Repeated loads of a line are copies, so distinct rows are distinct lines. That
    runs as a hash aggregate, which collapses copies before the shuffle.
    """
    typed = type_mark_rows(rows).distinct()
    good = typed.where(F.col("student_id").isNotNull())
    bad = typed.where(F.col("student_id").isNull()).withColumn(
        "reason", F.lit("no student number")
    )
    return good, bad


def parse_outcome_scores(scores: DataFrame, tolerance: float = 0.001) -> tuple[DataFrame, DataFrame]:
    """Validated class probabilities, one row per run, student and class.

    Exact duplicate rows count once. Rows with a missing or out-of-range ``p``
    are quarantined, and so are all rows of a key that still has several rows.
    ``p_sum`` adds the accepted probabilities of a run and student.
    """
    distinct = scores.select("run_id", "student_id", "class_label", "actual", "p").distinct()
    in_range = F.col("p").isNotNull() & (F.col("p") >= 0) & (F.col("p") <= 1)
    valid = distinct.where(in_range)
    invalid = distinct.where(~F.coalesce(in_range, F.lit(False))).withColumn(
        "reason", F.lit("missing or out-of-range p")
    )
    key = ["run_id", "student_id", "class_label"]
    counted = valid.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("actual").alias("actual"),
        F.first("p").alias("p"),
    )
    single = counted.where(F.col("n") == 1).drop("n")
    conflicting = valid.join(counted.where(F.col("n") > 1).select(*key), key, "left_semi").withColumn(
        "reason", F.lit("several rows for one key")
    )
    sums = single.groupBy("run_id", "student_id").agg(F.sum("p").alias("p_sum"))
    good = single.join(sums, ["run_id", "student_id"]).select(
        "run_id",
        "student_id",
        "class_label",
        "actual",
        "p",
        "p_sum",
        (F.abs(F.col("p_sum") - 1) <= tolerance).alias("sum_ok"),
    )
    return good, invalid.unionByName(conflicting)


# The parsed mark rows stated in SQL over the raw ``mark_rows`` table: one row
# per file line, marks as plain decimals or null, the file's year and the
# late-row flag, rows without a student number left out.
PARSED_MARKS_SQL = r"""
SELECT file_name, line_no, student_id, term, file_term, course_code, session_desc,
       semester_mark, final_mark, term < file_term AS is_late, captured_at
FROM (
    SELECT file_name, line_no, student_id, term,
           CAST(NULLIF(regexp_extract(file_name, 'marks/([0-9]{4})', 1), '') AS INTEGER) AS file_term,
           course_code, session_desc,
           CASE WHEN regexp_full_match(trim(semester_mark), '[0-9]+(\.[0-9]+)?')
                THEN CAST(trim(semester_mark) AS DOUBLE) END AS semester_mark,
           CASE WHEN regexp_full_match(trim(final_mark), '[0-9]+(\.[0-9]+)?')
                THEN CAST(trim(final_mark) AS DOUBLE) END AS final_mark,
           captured_at,
           row_number() OVER (PARTITION BY file_name, line_no ORDER BY captured_at) AS copy_no
    FROM mark_rows
) AS lines
WHERE copy_no = 1 AND student_id IS NOT NULL
"""
