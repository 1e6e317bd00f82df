"""Rows that once broke a job, each made up for its test."""

import glob
import random

import pytest
from pyspark.sql import functions as F

from cohortlab.plans import  latent, matrix, profiling
from cohortlab.sources import store


def test_more_than_a_thousand_classes(spark):
    states = spark.range(1001).select(
        F.col("id").alias("student_id"), F.lit("ABC 101").alias("feature"), F.lit("A").alias("state"), F.col("id").cast("string").alias("class")
    )
    model = profiling.StateModel(states, states.select("student_id", "class"))
    taken = profiling.state_distributions(model).where("state = 'A'")
    assert taken.select("class").distinct().where(F.col("class") != profiling.ALL_CLASSES).count() == 1001


def test_export_keeps_labels_that_differ_in_case_only(spark, tmp_path):
    rows = [(1, "ABC 101 (S1)", 50.0, "Active"), (1, "abc 101 (S1)", 60.0, "Active"), (2, "ABC 101 (S1)", 71.5, "Active")]
    cells = spark.createDataFrame(rows, "student_id long, feature string, value double, target string")
    out = matrix.export_threshold_family(cells, str(tmp_path), thresholds=[0, 2]).collect()
    assert [(r.dataset, r.n_rows, r.n_columns) for r in out if not r.banded] == [("all_modules", 2, 4), ("2_modules", 2, 3)]
    lines = [line for f in sorted(glob.glob(f"{tmp_path}/all_modules/*.csv")) for line in open(f).read().splitlines()]
    assert set(lines) == {"Student Number;ABC 101 (S1);abc 101 (S1);Target", "1;50.0;60.0;Active", "2;71.5;NA;Active"}


def test_export_holds_only_the_cells_there_are(spark, tmp_path):
    names = [f"ABC {k}" for k in range(100, 400)]
    rows = [(k, names[k], 50.0, "Active") for k in range(300)] + [(7, names[299], 900.0, "Active"), (7, names[0], None, "Active")]
    cells = spark.createDataFrame(rows, "student_id long, feature string, value double, target string")
    spark.conf.set(store.OUTPUT_DIR_CONF, f"{tmp_path}/tables")
    try:
        matrix.export_threshold_family(cells, f"{tmp_path}/out", thresholds=[0, 2])
    finally:
        spark.conf.unset(store.OUTPUT_DIR_CONF)
    written = spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_path}/tables")
    assert written.agg(F.sum(F.size("cells"))).first()[0] == len(rows)

    def line(dataset):
        lines = [line for f in glob.glob(f"{tmp_path}/out/{dataset}/*.csv") for line in open(f).read().splitlines()]
        return next(x for x in lines if x.startswith("7;"))

    assert line("all_modules") == ";".join(["7", "NA", *["NA"] * 6, "50.0", *["NA"] * 291, "900.0", "Active"])
    assert line("2_modules") == "7;NA;900.0;Active"


@pytest.fixture(scope="module")
def patterns():
    """A mixture of two classes with four modules each."""
    draw, counts = random.Random(5), {}
    for _ in range(600):
        usual = draw.choice("AC")
        pattern = latent.SEP.join(usual if draw.random() < 0.95 else "B" for _ in range(4))
        counts[pattern] = counts.get(pattern, 0) + 1
    return [("f", p, n) for p, n in counts.items()]


def test_latent_classes_do_not_depend_on_row_order(spark, patterns):
    fits = []
    for rows in (patterns, patterns[::-1]):
        trials = latent.latent_class_trials(spark.createDataFrame(rows, "factor string, pattern string, n long").coalesce(1), k=2, trials=3)
        fits.append(sorted((r.trial, r.pattern, r.cluster, r.posterior, r.accepted) for r in trials.collect()))
    assert fits[0] == fits[1] and any(r[-1] for r in fits[0])
    best = {(r[1], r[2]): r[3] for r in fits[0] if r[0] == 1}
    all_a, all_c = (latent.SEP.join(x * 4) for x in "AC")
    assert abs(best[all_a, 1] - best[all_c, 1]) > 0.99


def test_unconverged_trials_are_not_accepted(spark, patterns):
    counts = spark.createDataFrame(patterns, "factor string, pattern string, n long")
    trials = latent.latent_class_trials(counts, k=2, trials=2, max_iter=1)
    assert trials.where("converged or accepted").count() == 0


def test_exported_sizes_are_those_of_the_files(spark, tmp_path):
    rows = [
        (1, "ABC 101 (S1)", 50.0, "Active"),
        (1, " ABC 101 (S1)", 60.0, "Active"),
        (2, 'odd; "name"', 900.0, "Active"),
        (2, "ABC 101 (S1)", 5000.0, "Active"),
    ]
    cells = spark.createDataFrame(rows, "student_id long, feature string, value double, target string").repartition(3)
    matrix.export_threshold_family(cells, str(tmp_path), thresholds=[0, 2, 9])
    found = {r.dataset: (r.n_rows, r.n_columns, r.n_values) for r in matrix.exported_sizes(spark, str(tmp_path)).collect()}
    assert found == {
        "all_modules": (2, 5, 4),
        "all_modules_(dsc)": (2, 5, 2),
        "2_modules": (2, 3, 2),
        "2_modules_(dsc)": (2, 3, 1),
        "9_modules": (2, 2, 0),
        "9_modules_(dsc)": (2, 2, 0),
    }


def test_exported_sizes_count_lines_with_a_lone_quote(spark, tmp_path):
    rows = [(1, "ABC 101", 50.0, 'Active 2" intake'), (2, "ABC 102", None, "NA"), (2, "ABC 101", None, "NA")]
    cells = spark.createDataFrame(rows, "student_id long, feature string, value double, target string")
    matrix.export_threshold_family(cells, str(tmp_path), thresholds=[0])
    found = {r.dataset: (r.n_rows, r.n_columns, r.n_values) for r in matrix.exported_sizes(spark, str(tmp_path)).collect()}
    assert found == {"all_modules": (2, 4, 1), "all_modules_(dsc)": (2, 4, 1)}
