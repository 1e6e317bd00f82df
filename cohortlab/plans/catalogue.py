"""The programme catalogue: cohort programme selection and code -> name lookup."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.operators.filters import plan_filter


@dataclass(frozen=True)
class Population:
    """Programmes studied together: their name prefix, an excluded pattern and the minimum duration."""

    prefix: str
    exclude: str | None
    min_years: int


ENGINEERING = Population("BEng", "Engage", 4)

#: Programme families with their minimum years.
FAMILIES = (
    ENGINEERING,
    Population("BEng Engage", None, 5),
    Population("BSc", None, 3),
    Population("BCom", None, 3),
    Population("BA", None, 3),
    Population("BEd", None, 4),
    Population("LLB", None, 4),
)


def plan_catalogue(
    plans: DataFrame,
    prefix="BEng",
    exclude="Engage",
    codes=None,
    contains=None,
    min_grad_above: int = 2,
) -> DataFrame:
    """Catalogue rows of the study programmes.

    Input: parsed plan rows. Only the first row of a code within a file counts;
    the same code in other files stays. Keeps minimum duration above
    ``min_grad_above`` and the plan-name tests of ``plan_filter``.
    """
    first = plans.where(F.col("first_in_file"))
    kept = first.where(
        plan_filter(min_grad_above=min_grad_above, prefix=prefix, exclude=exclude, codes=codes, contains=contains)
    )
    return kept.select("file_name", "line_no", "term", "quali_code", "plan", "min_grad")


def selected_codes(catalogue: DataFrame) -> DataFrame:
    """Distinct programme codes of a filtered catalogue."""
    return catalogue.select("quali_code").distinct()


def population_codes(plans: DataFrame, populations: Iterable[Population]) -> DataFrame:
    """Distinct (population, quali_code) of several populations, named by prefix, in one pass."""
    found = [
        F.when(plan_filter(prefix=each.prefix, exclude=each.exclude), F.lit(each.prefix)) for each in populations
    ]
    first = plans.where(F.col("first_in_file"))
    return first.select(F.explode(F.array_compact(F.array(*found))).alias("population"), "quali_code").distinct()


def plan_name_lookup(plans: DataFrame) -> DataFrame:
    """Name of each code from the unfiltered catalogue; the latest year's file wins.

    ``max(struct(term, plan))`` keeps the plan of the largest term even when it
    is null (a cut line): the struct itself is never null.
    """
    first = plans.where(F.col("first_in_file"))
    latest = first.groupBy("quali_code").agg(F.max(F.struct("term", "plan")).alias("latest"))
    return latest.select("quali_code", F.col("latest.plan").alias("plan"), F.col("latest.term").alias("term"))
