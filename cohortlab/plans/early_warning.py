"""Scores of first-year students by their chance to graduate.

A naive Bayes model of one intake's first-year results is applied to later intakes.
Only marks of a student's first year count, on both sides, so a score can be given as
soon as that year's marks are in, and later marks never change it.
"""

from __future__ import annotations

from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.columns import mark_band
from cohortlab.plans.matrix import best_mark_cells
from cohortlab.plans.outcomes import GRADUATED

#: Students of the training intake that must have a result in a module for it to count.
MIN_STUDENTS = 10


def first_year_states(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(students, states) of every intake's first year, from cleaned marks.

    Students, as (cohort, student_id), have any row in that year. States, as (cohort,
    student_id, feature, state), are the bands of their best marks; a module without
    a mark or a band has no row.
    """
    rows = clean.where(F.col("term") == F.col("cohort"))
    banded = best_mark_cells(rows).withColumn("state", mark_band("value"))
    students = rows.select("cohort", "student_id").distinct()
    return students, banded.where(F.col("state") != "NA").drop("value")


class GraduationModel:
    """How each first-year result shifts the odds to graduate.

    Trained on students (student_id, target) and their states. The chance of state x
    in a class is (students with x + 1) / (students of the class + states that occur),
    where having no result in a module is a state as well. A student's log odds are
    those of somebody without results, plus one shift for each result: what its
    module's states have in common cancels out.
    """

    def __init__(self, training: DataFrame, states: DataFrame, min_students: int = MIN_STUDENTS):
        graduated = F.coalesce(F.sum((F.col("target") == GRADUATED).cast("long")), F.lit(0))
        self.yes, everyone = training.agg(graduated, F.count(F.lit(1))).first()
        self.no = everyone - self.yes
        shown = states.join(training, "student_id").groupBy("feature", "state").agg(
            graduated.alias("yes"), (F.count(F.lit(1)) - graduated).alias("no")
        )
        self.shown = shown
        without = [(F.lit(total) - F.sum(name)).alias(f"{name}_without") for name, total in (("yes", self.yes), ("no", self.no))]
        modules = shown.groupBy("feature").agg(*without, F.count(F.lit(1)).alias("n_states"))
        enough = F.col("yes_without") + F.col("no_without") <= everyone - min_students
        self.modules = modules.where(enough)

    def log_odds_without_results(self) -> float:
        states = F.col("n_states") + F.when(F.col("yes_without") + F.col("no_without") > 0, 1).otherwise(0)
        module = F.log((F.col("yes_without") + 1) / (self.yes + states)) - F.log((F.col("no_without") + 1) / (self.no + states))
        return log(self.yes / self.no) + (self.modules.agg(F.sum(module)).first()[0] or 0.0)

    def score(self, students: DataFrame, states: DataFrame) -> DataFrame:
        """(cohort, student_id, p_graduate, n_modules) of all ``students``; none without training students."""
        known = states.join(self.modules, "feature").join(self.shown, ["feature", "state"], "left").fillna(0, ["yes", "no"])
        shift = F.log((F.col("yes") + 1) / (F.col("yes_without") + 1)) - F.log((F.col("no") + 1) / (F.col("no_without") + 1))
        keys = ["cohort", "student_id"]
        shifts = known.groupBy(*keys).agg(F.sum(shift).alias("shift"), F.count(F.lit(1)).cast("int").alias("n_modules"))
        found = students.join(shifts, keys, "left").fillna(0, ["shift", "n_modules"])
        if self.yes and self.no:
            chance = 1 / (1 + F.exp(-(F.col("shift") + self.log_odds_without_results())))
        else:
            found = found.where(F.lit(self.yes + self.no > 0))
            chance = F.lit(1.0 if self.yes else 0.0)
        return found.select(*keys, chance.alias("p_graduate"), "n_modules")


def early_warning_scores(clean: DataFrame, labels: DataFrame, training_cohort: int) -> DataFrame:
    """Chance to graduate of every first-year student of the intakes after ``training_cohort``.

    Takes cleaned marks and binary outcomes of all intakes.
    """
    students, states = first_year_states(clean)
    own = F.col("cohort") == training_cohort
    training = students.where(own).join(labels.where(own), ["cohort", "student_id"]).select("student_id", "target")
    model = GraduationModel(training, states.where(own))
    later = F.col("cohort") > training_cohort
    return model.score(students.where(later), states.where(later))
