"""Study outcome labels of cohort members."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import undergraduate_plan
from cohortlab.operators.filters import study_keys
from cohortlab.plans.catalogue import ENGINEERING, Population

DISCONTINUED = "Discontinued"
GRADUATED = "Graduated"
NOT_GRADUATED = "Not Graduated"


def labelled_history(history: DataFrame, clean: DataFrame) -> DataFrame:
    """History rows of members that still have a cleaned mark row."""
    keys = study_keys(history, "student_id")
    return history.join(clean.select(*keys).distinct(), keys, "left_semi")


def year_bounds(rows: DataFrame) -> DataFrame:
    """First and last term per cohort (one small row per cohort)."""
    return rows.groupBy(*study_keys(rows)).agg(F.min("term").alias("base_year"), F.max("term").alias("last_year"))


def _study_value(rows: DataFrame, populations: Iterable[Population], value) -> F.Column:
    """``value`` of the population that a row belongs to; of the only one if rows don't name theirs."""
    if "population" not in rows.columns:
        (only,) = populations
        return F.lit(value(only))
    pairs = [F.lit(part) for each in populations for part in (each.prefix, value(each))]
    return F.element_at(F.create_map(*pairs), F.col("population"))


def label_outcomes(
    history: DataFrame, clean: DataFrame, populations: Iterable[Population] = (ENGINEERING,)
) -> DataFrame:
    """One outcome per member with marks: ``Graduated_<x>`` (graduated in a plan of
    the study, x years beyond its minimum), ``Graduated (T)`` (graduated in another
    plan), ``Active (<prefix>)``, for engineering ``Active (BEng)``, ``Active (Other)``
    or ``Discontinued``.

    Year bounds come from all rows of labelled members; the rules then look at
    undergraduate rows only (plan starting ``B`` or ``L`` without ``Hons``).
    One grouped aggregate per student replaces any per-student loop.
    """
    rows = labelled_history(history, clean)
    bounds = year_bounds(rows)
    ug = rows.where(undergraduate_plan("plan"))
    per = ug.groupBy(*study_keys(ug, "student_id")).agg(
        F.min(F.when(F.col("status") == "F", F.struct("term", "plan"))).alias("grad"),
        F.max(F.struct("term", "plan")).alias("last"),
    )
    per = per.join(F.broadcast(bounds), study_keys(ug))
    prefix = _study_value(per, populations, lambda each: each.prefix)
    min_years = _study_value(per, populations, lambda each: each.min_years)
    years = (F.col("grad.term") - F.col("base_year") - min_years + 1).cast("string")

    def of_study(plan: str) -> F.Column:
        return F.coalesce(F.col(plan).startswith(prefix), F.lit(False))

    target = (
        F.when(F.col("grad").isNotNull() & of_study("grad.plan"), F.concat(F.lit("Graduated_"), years))
        .when(F.col("grad").isNotNull(), F.lit("Graduated (T)"))
        .when((F.col("last.term") == F.col("last_year")) & of_study("last.plan"), F.concat(F.lit("Active ("), prefix, F.lit(")")))
        .when(F.col("last.term") == F.col("last_year"), F.lit("Active (Other)"))
        .otherwise(F.lit(DISCONTINUED))
    )
    return per.select(*study_keys(per, "student_id"), target.alias("target"))


def label_outcomes_binary(history: DataFrame, clean: DataFrame) -> DataFrame:
    """``Graduated`` when any undergraduate row of the member has status ``F``."""
    ug = labelled_history(history, clean).where(undergraduate_plan("plan"))
    per = ug.groupBy("cohort", "student_id").agg(
        F.max(F.coalesce(F.col("status") == "F", F.lit(False))).alias("graduated")
    )
    target = F.when(F.col("graduated"), F.lit(GRADUATED)).otherwise(F.lit(NOT_GRADUATED))
    return per.select("cohort", "student_id", target.alias("target"))


def merge_outcome_states(labels: DataFrame) -> DataFrame:
    """Collapse outcomes into a graduated and a not-graduated group.

    ``merged`` is ``_`` plus the labels of the student's group that occur in the
    data, sorted and joined by ``+``. The distinct labels are few (one row per
    outcome), so they are gathered once and broadcast.
    """
    group = F.col("target").startswith("Graduated")
    names = labels.select("cohort", "target").distinct().withColumn("grad_group", group)
    merged = names.groupBy("cohort", "grad_group").agg(
        F.concat(F.lit("_"), F.array_join(F.sort_array(F.collect_set("target")), "+")).alias("merged")
    )
    out = labels.withColumn("grad_group", group).join(F.broadcast(merged), ["cohort", "grad_group"])
    return out.select("cohort", "student_id", "target", "merged")


def outcome_distribution(labels: DataFrame) -> DataFrame:
    """Students per cohort and outcome, and their share of the cohort's labelled students."""
    counts = labels.groupBy(*study_keys(labels, "target")).agg(F.count(F.lit(1)).alias("n_students"))
    totals = labels.groupBy(*study_keys(labels)).agg(F.count(F.lit(1)).alias("total"))
    return counts.join(F.broadcast(totals), study_keys(labels)).select(
        *study_keys(labels, "target"), "n_students", (F.col("n_students") / F.col("total")).alias("share")
    )
