"""The student-by-module feature matrix, kept in long form.

A cell is (cohort, student_id, feature, value). Missing cells are absent rows,
so support counting and pruning run on long cells before anything is widened.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import mark_band
from cohortlab.plans.outcomes import DISCONTINUED
from cohortlab.sources.store import write_table

THRESHOLDS = (0, 10, 20, 50, 100, 150, 200, 300)
ID_HEADER = "Student Number"
TARGET_HEADER = "Target"


def best_mark_cells(clean: DataFrame) -> DataFrame:
    """Best final mark per student and module label; labels with only null marks give no cell."""
    rows = clean.where(F.col("final_mark").isNotNull())
    cells = rows.groupBy("cohort", "student_id", F.col("label").alias("feature"))
    return cells.agg(F.max("final_mark").alias("value"))


def feature_matrix(
    cells: DataFrame, labels: DataFrame, keep_discontinued: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(labelled cells, students with cells but no outcome label).

    Unless ``keep_discontinued``, students labelled ``Discontinued`` are left out.
    """
    labelled = cells.join(labels.select("cohort", "student_id", "target"), ["cohort", "student_id"])
    if not keep_discontinued:
        labelled = labelled.where(F.col("target") != DISCONTINUED)
    unlabelled = cells.select("cohort", "student_id").distinct().join(
        labels.select("cohort", "student_id"), ["cohort", "student_id"], "left_anti"
    )
    return labelled.select("cohort", "student_id", "feature", "value", "target"), unlabelled


def banded_matrix(matrix: DataFrame) -> DataFrame:
    """Each cell's mark band instead of its value."""
    return matrix.select("cohort", "student_id", "feature", mark_band("value").alias("band"), "target")


def feature_support(matrix: DataFrame) -> DataFrame:
    """Students per feature (one cell per student and feature)."""
    return matrix.groupBy("cohort", "feature").agg(F.count(F.lit(1)).alias("support"))


def prune_sparse_features(matrix: DataFrame, threshold: int = 10) -> DataFrame:
    """Cells of features with support of at least ``threshold``."""
    kept = feature_support(matrix).where(F.col("support") >= threshold).select("cohort", "feature")
    return matrix.join(kept, ["cohort", "feature"], "left_semi").select(*matrix.columns)


def threshold_shapes(matrix: DataFrame, thresholds: Iterable[int] = THRESHOLDS) -> DataFrame:
    """Students and features kept at each support threshold.

    The support table has one row per feature; each row is expanded over the
    short threshold list and counted, so the matrix is scanned once.
    """
    ts = [int(t) for t in thresholds]
    support = feature_support(matrix)
    counts = (
        support.select("cohort", "support", F.explode(F.array(*[F.lit(t) for t in ts])).alias("threshold"))
        .where(F.col("support") >= F.col("threshold"))
        .groupBy("cohort", "threshold")
        .agg(F.count(F.lit(1)).alias("n_features"))
    )
    students = matrix.groupBy("cohort").agg(F.countDistinct("student_id").alias("n_students"))
    grid = students.select("cohort", "n_students", F.explode(F.array(*[F.lit(t) for t in ts])).alias("threshold"))
    shaped = grid.join(counts, ["cohort", "threshold"], "left")
    return shaped.select(
        "cohort", "threshold", "n_students", F.coalesce("n_features", F.lit(0)).cast("bigint").alias("n_features")
    )


def wide_feature_matrix(matrix: DataFrame) -> DataFrame:
    """One row per student with all of their cells in a map."""
    per = matrix.groupBy("cohort", "student_id").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "value"))).alias("cells"),
        F.first("target").alias("target"),
    )
    return per.select("cohort", "student_id", "cells", F.size("cells").alias("n_cells"), "target")


def dataset_name(threshold: int, banded: bool) -> str:
    base = "all_modules" if threshold == 0 else f"{threshold}_modules"
    return base + ("_(dsc)" if banded else "")


def export_threshold_family(
    matrix: DataFrame,
    out_dir: str,
    thresholds: Iterable[int] = THRESHOLDS,
) -> DataFrame:
    """Write raw and banded semicolon datasets for each support threshold.

    Each dataset has a header in every file: ``Student Number``, the kept features
    sorted by code point, ``Target``; absent cells read ``NA``. A student's row holds
    only the cells there are, each with its column in every dataset, so its size does not
    grow with the number of features; the gaps are filled as a line is written. Labels may
    differ in case or blanks only. Only the feature names and their support reach the
    driver, never student rows.

    Returns a manifest (dataset, threshold, banded, n_rows, n_columns, path).
    Expects one cohort; filter ``matrix`` first.
    """
    spark = matrix.sparkSession
    matrix = matrix.drop("cohort")
    support = {
        r["feature"]: r["support"]
        for r in matrix.groupBy("feature").agg(F.count(F.lit(1)).alias("support")).collect()
    }
    features = sorted(support)
    thresholds = [int(t) for t in thresholds]
    kept = [[f for f in features if support[f] >= t] for t in thresholds]
    columns = [{name: k for k, name in enumerate(names, 1)} for names in kept]
    places = spark.createDataFrame(
        [(name, k, [of.get(name) for of in columns]) for k, name in enumerate(features)],
        "feature string, number int, places array<int>",
    )
    raw = F.coalesce(F.col("value").cast("string"), F.lit("NA")).alias("raw")
    cell = F.struct("places", raw, F.coalesce(mark_band("value"), F.lit("NA")).alias("band"))
    taken = matrix.join(F.broadcast(places), "feature").groupBy("student_id", "target").agg(
        F.map_from_entries(F.collect_list(F.struct("number", cell))).alias("taken")
    )
    cells = F.sort_array(F.map_entries("taken"))["value"]
    students = write_table(taken.select("student_id", "target", cells.alias("cells")), "matrix_students")
    n_rows = students.count()
    # Lines are put together here and written as the one column of a table, which spares
    # Spark thousands of columns. No line holds this separator or this quote.
    as_is = {"header": True, "sep": "\x01", "quote": "\x02", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rows = []
    for number, (t, names) in enumerate(zip(thresholds, kept)):
        header = ";".join(_quoted(name) for name in [ID_HEADER, *names, TARGET_HEADER])
        for banded in (False, True):
            name = dataset_name(t, banded)
            path = f"{out_dir.rstrip('/')}/{name}"
            lines = _dataset_lines(students, number, len(names), "band" if banded else "raw")
            lines.toDF(header).write.options(**as_is).csv(path)
            rows.append((name, t, banded, n_rows, len(names) + 2, path))
    schema = "dataset string, threshold int, banded boolean, n_rows bigint, n_columns bigint, path string"
    return spark.createDataFrame(rows, schema)


def _dataset_lines(students: DataFrame, number: int, width: int, field: str) -> DataFrame:
    """Each student's line in dataset ``number``, which has ``width`` features."""
    here = F.filter("cells", lambda cell: cell["places"][number].isNotNull())
    found = students.select("student_id", "target", here.alias("here")).select(
        "student_id",
        "target",
        F.transform("here", lambda cell: cell["places"][number]).alias("places"),
        F.col("here")[field].alias("texts"),
    )
    ends = F.concat("places", F.array(F.lit(width + 1)))
    missing = F.zip_with(
        ends, F.concat(F.array(F.lit(0)), "places"), lambda place, before: F.repeat(F.lit("NA;"), place - before - 1)
    )
    # There is one gap more than cells: the one before the target.
    values = F.zip_with(missing, "texts", lambda gap, text: F.concat(gap, F.coalesce(F.concat(text, F.lit(";")), F.lit(""))))
    return found.select(
        F.concat(F.col("student_id").cast("string"), F.lit(";"), F.array_join(values, ""), F.coalesce("target", F.lit("NA")))
    )


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"' if ";" in name or '"' in name else name


def exported_sizes(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the datasets below ``out_dir`` hold, counted from their files.

    Returns (dataset, n_rows, n_columns, n_values): lines without headers, fields of a
    line, and cells other than ``NA`` between the id and the target.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    # Lines are counted as text: they have thousands of fields, too many to split each line.
    # Quoted names may hold separators, so only their quotes are kept.
    plain = F.when(F.contains("value", F.lit('"')), F.regexp_replace("value", '"[^"]*"', '"')).otherwise(F.col("value"))
    lines = spark.read.option("recursiveFileLookup", True).text(out_dir).select(
        F.element_at(F.split(path, "/"), -2).alias("dataset"),
        F.startswith("value", F.lit(f"{ID_HEADER};")).alias("header"),
        _occurrences(plain, ";").alias("separators"),
        # Doubled separators keep neighbouring cells apart. The target has none behind it.
        _occurrences(F.replace("value", F.lit(";"), F.lit(";;")), ";NA;").alias("missing"),
    )
    return lines.groupBy("dataset").agg(
        F.count_if(~F.col("header")).alias("n_rows"),
        F.max(F.col("separators") + 1).cast("bigint").alias("n_columns"),
        F.coalesce(F.sum(F.when(~F.col("header"), F.col("separators") - 1 - F.col("missing"))), F.lit(0)).alias("n_values"),
    )


def _occurrences(text: F.Column, part: str) -> F.Column:
    """How often ``part``, which is ASCII, stands in ``text``."""
    return ((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit("")))) / len(part)).cast("int")
