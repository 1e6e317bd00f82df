"""How students move on: standings of each intake by year, and results along module sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlab.functions.columns import mark_band

#: Entry marks above this pass.
PASS_ABOVE = 49
LEAST_STUDENTS = 10


def cohort_retention(history: DataFrame, codes: DataFrame, panel: DataFrame) -> DataFrame:
    """Members of each intake by standing, for every year up to the last one in the panel.

    ``history`` holds the members' panel rows from their intake year on. Graduated
    comes before all else and lasts; Enrolled is a registration in one of ``codes``,
    Transferred in any other; a member who returns later is Interrupted, else Left.
    """
    keys = ["cohort", "student_id"]
    members = history.groupBy(*keys).agg(
        F.min(F.when(F.col("status") == "F", F.col("term"))).alias("graduated"), F.max("term").alias("last_seen")
    )
    registered = history.join(codes.select("quali_code", F.lit(True).alias("selected")), "quali_code", "left").select(
        *keys, "term", F.coalesce("selected", F.lit(False)).alias("selected")
    )
    years = members.withColumn("term", F.explode(F.sequence("cohort", panel.agg(F.max("term")).scalar())))
    standing = (
        F.when(F.col("graduated") <= F.col("term"), "Graduated")
        .when(F.col("selected"), "Enrolled")
        .when(~F.col("selected"), "Transferred")
        .when(F.col("last_seen") > F.col("term"), "Interrupted")
        .otherwise("Left")
    )
    counts = (
        years.join(registered, [*keys, "term"], "left")
        .groupBy("cohort", "term", standing.alias("standing"))
        .agg(F.count(F.lit(1)).alias("n_students"))
    )
    sizes = members.groupBy("cohort").agg(F.count(F.lit(1)).alias("size"))
    return counts.join(sizes, "cohort").select(
        "cohort", "term", "standing", "n_students", (F.col("n_students") / F.col("size")).alias("share")
    )


def module_progression(marks: DataFrame, least_students: int = LEAST_STUDENTS) -> DataFrame:
    """Pass rate on first taking module B, by the band of the best earlier mark in module A.

    Only marks from 0 to 100 count, and repeated rows change nothing. A student's
    modules are paired within the student, so no module's students are ever paired.
    """
    valid = marks.where("student_id IS NOT NULL AND term IS NOT NULL AND final_mark BETWEEN 0 AND 100")
    # Dealt out by student once, the best marks need no other shuffle until pairs are counted.
    # Repeated rows collapse before that, so a student with very many of them stays small.
    best = valid.groupBy("student_id", "course_code", "term").agg(F.max("final_mark").alias("mark")).repartition("student_id")
    taken = Window.partitionBy("student_id", "course_code").orderBy("term")
    entries = best.withColumn("nth", F.row_number().over(taken)).where("nth = 1").select(
        "student_id", F.col("course_code").alias("module_b"), F.col("term").alias("entry_term"), F.col("mark").alias("entry_mark")
    )
    # A module's best mark so far holds until its next one, so a student's pair of modules
    # comes from one row each, and no table of all these pairs is ever grouped by student.
    so_far = best.withColumns({"mark": F.max("mark").over(taken), "next_term": F.lead("term").over(taken)}).withColumnRenamed(
        "course_code", "module_a"
    )
    pairs = so_far.join(entries, "student_id").where("term < entry_term AND (next_term IS NULL OR entry_term <= next_term)")
    return (
        pairs.groupBy("module_a", "module_b", mark_band("mark").alias("band_a"))
        .agg(
            F.count(F.lit(1)).alias("n_students"),
            (F.count_if(F.col("entry_mark") > PASS_ABOVE) / F.count(F.lit(1))).alias("pass_rate"),
        )
        .where(F.col("n_students") >= least_students)
    )
