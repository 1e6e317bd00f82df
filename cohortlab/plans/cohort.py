"""Cohort selection over the enrolment panel.

Every function works on a set of intake years at once: rows carry a ``cohort``
column, so selecting one cohort or all of them is the same plan. A student who
enters as a first-year more than once belongs to each of those cohorts. Codes of
several study populations carry a ``population`` column, and so does what is
selected by them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.filters import study_keys

DEFAULT_COHORT = 2011
ALL_COHORTS = tuple(range(2011, 2018))
EARLY_WINDOW = 3

HISTORY_COLUMNS = ["cohort", "student_id", "term", "quali_code", "status", "plan", "n_years"]


def _cohort_list(cohorts: int | Iterable[int]) -> list[int]:
    return [cohorts] if isinstance(cohorts, int) else list(cohorts)


def registrations_in_codes(panel: DataFrame, codes: DataFrame, cohorts) -> DataFrame:
    """Panel rows of the cohort years in one of the selected programme codes.

    ``codes`` holds every code once, or once for each population. It comes from the
    plan catalogue, a fixed-size table, so it is broadcast.
    """
    years = _cohort_list(cohorts)
    rows = panel.where(F.col("term").isin(*years))
    return rows.join(F.broadcast(codes), "quali_code").withColumn("cohort", F.col("term"))


def graduations(panel: DataFrame) -> DataFrame:
    """(student_id, grad_term) for every panel row with status exactly ``F``."""
    return panel.where(F.col("status") == "F").select("student_id", F.col("term").alias("grad_term"))


def _in_early_window(window: int) -> F.Column:
    return (F.col("grad_term") >= F.col("cohort")) & (F.col("grad_term") <= F.col("cohort") + (window - 2))


def early_graduates(panel: DataFrame, codes: DataFrame, cohorts=DEFAULT_COHORT, window: int = EARLY_WINDOW) -> DataFrame:
    """Students registered in a selected code in the cohort year (any year of study)
    who graduate, in any programme, between the cohort year and ``cohort + window - 2``.

    Returns (cohort, student_id, grad_term), grad_term the earliest such term.
    """
    registered = registrations_in_codes(panel, codes, cohorts)
    candidates = registered.select(*study_keys(registered, "student_id")).distinct()
    joined = candidates.join(graduations(panel), "student_id").where(_in_early_window(window))
    return joined.groupBy(*study_keys(joined, "student_id")).agg(F.min("grad_term").alias("grad_term"))


def entrants(panel: DataFrame, codes: DataFrame, cohorts=DEFAULT_COHORT) -> DataFrame:
    """Distinct (cohort, student_id) of first-year registrations in a selected code."""
    rows = registrations_in_codes(panel, codes, cohorts).where(F.col("n_years") == 1)
    return rows.select(*study_keys(rows, "student_id")).distinct()


def cohort_members(panel: DataFrame, codes: DataFrame, cohorts=DEFAULT_COHORT, window: int = EARLY_WINDOW) -> DataFrame:
    """Entrants minus those who graduate within the early window."""
    ent = entrants(panel, codes, cohorts)
    cond = (ent["student_id"] == F.col("g.student_id")) & (F.col("g.grad_term") >= ent["cohort"]) & (
        F.col("g.grad_term") <= ent["cohort"] + (window - 2)
    )
    return ent.join(graduations(panel).alias("g"), cond, "left_anti")


def cohort_history(panel: DataFrame, members: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every panel row of each member from the cohort year on, in any programme,
    with the plan name of its code (null for an unknown code)."""
    rows = members.join(panel, "student_id").where(F.col("term") >= F.col("cohort"))
    named = rows.join(F.broadcast(lookup.select("quali_code", "plan")), "quali_code", "left")
    return named.select(*study_keys(named, *HISTORY_COLUMNS[1:]))


def select_cohorts(
    panel: DataFrame,
    codes: DataFrame,
    lookup: DataFrame,
    cohorts=DEFAULT_COHORT,
    window: int = EARLY_WINDOW,
) -> DataFrame:
    """Member histories of the given intake years, tagged with ``cohort``."""
    members = cohort_members(panel, codes, cohorts, window)
    return cohort_history(panel, members, lookup)


def entrants_per_plan(
    panel: DataFrame,
    codes: DataFrame,
    lookup: DataFrame,
    cohorts=ALL_COHORTS,
    window: int = EARLY_WINDOW,
) -> DataFrame:
    """Per intake year and selected code: first-year entrants and how many remain
    after removing early graduates."""
    rows = registrations_in_codes(panel, codes, cohorts).where(F.col("n_years") == 1)
    pairs = rows.select("cohort", "quali_code", "student_id").distinct()
    members = cohort_members(panel, codes, cohorts, window).withColumn("member", F.lit(1))
    flagged = pairs.join(members, ["cohort", "student_id"], "left")
    counts = flagged.groupBy("cohort", "quali_code").agg(
        F.count(F.lit(1)).alias("n_entrants"), F.count("member").alias("n_members")
    )
    named = counts.join(F.broadcast(lookup.select("quali_code", "plan")), "quali_code", "left")
    return named.select("cohort", "quali_code", "plan", "n_entrants", "n_members")
