"""Cohort marks: collection, advanced-entrant removal and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import (
    DROPPED_STATUS_CODES,
    FAILED_ATTEMPT_CODES,
    course_level,
    module_label,
    recode_failed_marks,
    session_tag,
)
from cohortlab.operators.filters import study_keys

COHORT_MARK_COLUMNS = [
    "cohort",
    "file_name",
    "line_no",
    "student_id",
    "term",
    "course_code",
    "session_desc",
    "semester_mark",
    "final_mark",
]

CLEAN_COLUMNS = [
    "cohort",
    "file_name",
    "line_no",
    "student_id",
    "term",
    "course_code",
    "is_repeat",
    "label",
    "final_mark",
]


def member_marks(marks: DataFrame, members: DataFrame) -> DataFrame:
    """Parsed mark rows of cohort members, one copy per cohort the student belongs to."""
    keys = members.select(*study_keys(members, "student_id")).distinct()
    return marks.join(keys, "student_id").select(*study_keys(keys, *COHORT_MARK_COLUMNS[1:]))


def base_terms(rows: DataFrame) -> DataFrame:
    """Earliest marked term of each cohort (one small row per cohort)."""
    return rows.groupBy(*study_keys(rows)).agg(F.min("term").alias("base_term"))


def advanced_entrants(rows: DataFrame) -> DataFrame:
    """Members with a module in the cohort's earliest marked term whose level is
    not 1 (a non-digit level counts as not 1; rows with no mark count too)."""
    with_base = rows.join(F.broadcast(base_terms(rows)), study_keys(rows))
    level = course_level("course_code")
    hits = with_base.where((F.col("term") == F.col("base_term")) & ~F.coalesce(level == 1, F.lit(False)))
    return hits.groupBy(*study_keys(hits, "student_id", "base_term")).agg(F.count(F.lit(1)).alias("n_modules"))


def cohort_marks(marks: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept mark rows, advanced entrants) of the cohort members."""
    rows = member_marks(marks, members)
    advanced = advanced_entrants(rows)
    keys = study_keys(rows, "student_id")
    kept = rows.join(advanced.select(*keys), keys, "left_anti")
    return kept.select(*rows.columns), advanced


def flag_repeats(rows: DataFrame) -> DataFrame:
    """``is_repeat``: the attempt is not the student's first at that exact course code,
    ordering attempts by term, file name and line number.

    The first attempt per (cohort, student, course) comes from an aggregate
    (combined map-side) joined back on the same keys, so Spark shuffles the
    rows once and a very popular module never needs one task to sort it whole.
    """
    order = F.struct("term", "file_name", "line_no")
    keys = study_keys(rows, "student_id", "course_code")
    firsts = rows.groupBy(*keys).agg(F.min(order).alias("first_attempt"))
    joined = rows.join(firsts, keys)
    return joined.withColumn("is_repeat", order != F.col("first_attempt")).drop("first_attempt")


def clean_marks(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned attempts, rows with an unknown session).

    In order: drop rows without a final mark; recode failed-attempt codes;
    drop status codes (nulls from the recoding stay); keep undergraduate levels
    (a digit below 5); flag repeats; label by module and session. Rows with an
    unknown session still count as earlier attempts before they are set aside.
    """
    present = rows.where(F.col("final_mark").isNotNull())
    recoded = present.withColumn("final_mark", recode_failed_marks("final_mark", "semester_mark", FAILED_ATTEMPT_CODES))
    dropped = F.col("final_mark").isin(*[float(c) for c in DROPPED_STATUS_CODES])
    kept = recoded.where(F.col("final_mark").isNull() | ~dropped)
    undergrad = kept.where(F.coalesce(course_level("course_code") < 5, F.lit(False)))
    flagged = flag_repeats(undergrad).withColumn("tag", session_tag("session_desc"))
    labelled = flagged.withColumn("label", module_label("course_code", "is_repeat", "tag"))
    good = labelled.where(F.col("tag").isNotNull()).select(*study_keys(labelled, *CLEAN_COLUMNS[1:]))
    bad = labelled.where(F.col("tag").isNull()).select(
        *study_keys(labelled, *[c for c in CLEAN_COLUMNS[1:] if c != "label"]), "session_desc", F.lit("unknown session").alias("reason")
    )
    return good, bad
