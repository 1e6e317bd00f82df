"""The enrolment panel: one registration per student and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlab.functions.columns import years_in_programme
from cohortlab.sources.keyed import KeyedTable

PANEL_COLUMNS = [
    "student_id",
    "term",
    "quali_code",
    "commencement",
    "status",
    "n_years",
    "file_name",
    "line_no",
]


def winner_key() -> F.Column:
    """Ordering of competing lines of one (student, term): earliest commencement
    in text order, a null commencement last, then file name, then line number."""
    return F.struct(
        F.col("commencement").isNull().alias("no_commencement"),
        F.col("commencement"),
        F.col("file_name"),
        F.col("line_no"),
        F.col("quali_code"),
        F.col("status"),
    )


def pick_winners(candidates: DataFrame) -> DataFrame:
    """The winning line per (student_id, term), null-commencement winners included.

    A ``min`` over an ordering struct is an ordinary aggregate: Spark combines it
    map-side, so a student or year with very many lines never lands whole in
    one task, and the result does not depend on the order rows arrive in.
    """
    picked = candidates.groupBy("student_id", "term").agg(F.min(winner_key()).alias("w"))
    return picked.select(
        "student_id",
        "term",
        F.col("w.quali_code").alias("quali_code"),
        F.col("w.commencement").alias("commencement"),
        F.col("w.status").alias("status"),
        F.col("w.file_name").alias("file_name"),
        F.col("w.line_no").alias("line_no"),
    )


def finish_panel(winners: DataFrame) -> DataFrame:
    """Drop pairs whose winner has no commencement and add years in programme."""
    kept = winners.where(F.col("commencement").isNotNull())
    return kept.withColumn("n_years", years_in_programme("term", "commencement")).select(*PANEL_COLUMNS)


def enrolment_panel(enrolments: DataFrame) -> DataFrame:
    """One row per (student_id, term) from parsed enrolment lines."""
    return finish_panel(pick_winners(enrolments))


#: What competes for a place in the panel, as stored between arrivals.
CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("student_id", T.LongType()),
        T.StructField("term", T.IntegerType()),
        *(T.StructField(name, T.StringType()) for name in ("quali_code", "commencement", "status", "file_name")),
        T.StructField("line_no", T.LongType()),
    ]
)


def panel_table(spark: SparkSession, root: str) -> KeyedTable:
    """The winning line of each student and year, kept up to date as extract files arrive.

    All lines of a file are of one year, so a new file rewrites that year only. Winners
    without a commencement stay in the table, since later lines must beat them too;
    ``finish_panel`` leaves them out. A line wins by its own values, so the order of
    arrival does not matter, and files may arrive again.
    """
    return KeyedTable(spark, root, CANDIDATE_SCHEMA, "term", pick_winners)
