"""Lazily parsed extracts and cohort chains shared by the jobs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.functions.columns import whole_number_or_null
from cohortlab.operators.filters import study_keys
from cohortlab.plans import catalogue, cohort, ingest, marks, matrix, outcomes, panel
from cohortlab.sources import files, store, tables


class Extracts:
    """The parsed extract tables of one data folder. Nothing runs until an action."""

    def __init__(
        self, spark: SparkSession, data_dir: str, materialize: bool = True, names: dict[str, str] | None = None
    ):
        """``names`` gives other names to some tables, like those of a single faculty."""
        self.spark = spark
        self.names = names or {}
        self.data_dir = data_dir
        self.materialize = materialize

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result used by several later steps and read it back.

        This cuts the lineage (a lost executor recomputes from the written
        table, not from the raw extracts) and keeps later plans short.
        """
        if not self.materialize:
            return df
        return store.write_table(df, f"stages/{name}")

    def raw(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, self.names.get(name, name))

    @cached_property
    def plans(self) -> DataFrame:
        return ingest.parse_plan_lines(self.raw(tables.PLAN_LINES))[0]

    @cached_property
    def enrolments(self) -> DataFrame:
        return ingest.parse_enrolment_lines(self.raw(tables.ENROLMENT_LINES))[0]

    @cached_property
    def marks(self) -> DataFrame:
        return ingest.parse_mark_rows(self.raw(tables.MARK_ROWS))[0]

    @cached_property
    def mark_codes(self) -> DataFrame:
        return self.raw(tables.MARK_CODES)

    @cached_property
    def scores(self) -> DataFrame:
        return self.raw(tables.OUTCOME_SCORES)

    @cached_property
    def panel(self) -> DataFrame:
        return self.stage(panel.enrolment_panel(self.enrolments), "enrolment_panel")

    @cached_property
    def catalogue(self) -> DataFrame:
        return catalogue.plan_catalogue(self.plans)

    @cached_property
    def codes(self) -> DataFrame:
        return catalogue.selected_codes(self.catalogue)

    @cached_property
    def lookup(self) -> DataFrame:
        return catalogue.plan_name_lookup(self.plans)

    def chain(self, cohorts=cohort.DEFAULT_COHORT, populations=None) -> "CohortChain":
        return CohortChain(self, cohorts, populations)


#: Header names of the mark files and the columns they fill.
MARK_FILE_COLUMNS = {
    "Student Number": "student_id",
    "Term": "term",
    "Course Code": "course_code",
    "Session Desc": "session_desc",
    "Semester Mark": "semester_mark",
    "Final Mark": "final_mark",
}


class FileExtracts(Extracts):
    """The same tables, read from the extract files themselves.

    ``data_dir`` holds the folders ``plans``, ``students`` and ``marks`` with files
    as ``<folder>/<year>...``; every file in them is read.
    """

    @cached_property
    def _files(self) -> dict[str, DataFrame]:
        def typed(rows: DataFrame) -> DataFrame:
            numbers = {"student_id": whole_number_or_null("student_id"), "term": whole_number_or_null("term").try_cast("int")}
            # Only rejected rows are reported with their line.
            rejected = F.col("student_id").isNull() | F.col("reason").isNotNull()
            return self.stage(rows.withColumns(numbers).withColumn("line", F.when(rejected, F.col("line"))), "mark_file_rows")

        rows, unreadable = files.read_delimited(self.spark, self.data_dir, "marks", MARK_FILE_COLUMNS, stage=typed)
        return {
            tables.PLAN_LINES: files.read_lines(self.spark, self.data_dir, "plans"),
            tables.ENROLMENT_LINES: files.read_lines(self.spark, self.data_dir, "students"),
            tables.MARK_ROWS: rows,
            "unreadable": unreadable,
        }

    def raw(self, name: str) -> DataFrame:
        return self._files[name]

    def rejected(self) -> DataFrame:
        """Lines that cannot be parsed: (file_name, line_no, line, reason)."""
        no_student = self.raw(tables.MARK_ROWS).where("student_id IS NULL")
        found = [
            ingest.parse_plan_lines(self.raw(tables.PLAN_LINES))[1],
            ingest.parse_enrolment_lines(self.raw(tables.ENROLMENT_LINES))[1],
            no_student.select("file_name", "line_no", "line", F.lit("no student number").alias("reason")),
            self.raw("unreadable"),
        ]
        return reduce(DataFrame.unionByName, found)


class CohortChain:
    """Cohort selection through to the labelled matrix for a set of intake years.

    With ``populations``, the studies of all of them run in one plan, and every table
    carries the column ``population``.
    """

    def __init__(self, extracts: Extracts, cohorts, populations: Iterable[catalogue.Population] | None = None):
        self.x = extracts
        self.cohorts = cohorts
        self.populations = populations

    @cached_property
    def history(self) -> DataFrame:
        codes = catalogue.population_codes(self.x.plans, self.populations) if self.populations else self.x.codes
        history = cohort.select_cohorts(self.x.panel, codes, self.x.lookup, self.cohorts)
        return self.x.stage(history, "cohort_history")

    @cached_property
    def _cohort_marks(self):
        members = self.history.select(*study_keys(self.history, "student_id")).distinct()
        # Repeated loads of a line are exact copies, so the raw rows can be cut
        # to the members' rows before they are deduplicated: only the cohort's
        # rows are shuffled, never the whole mark table.
        member_ids = members.select("student_id").distinct()
        rows = self.x.raw(tables.MARK_ROWS).join(member_ids, "student_id", "left_semi")
        parsed = ingest.parse_mark_rows(rows)[0]
        kept, advanced = marks.cohort_marks(parsed, members)
        return self.x.stage(kept, "cohort_marks"), advanced

    @property
    def cohort_marks(self) -> DataFrame:
        return self._cohort_marks[0]

    @property
    def advanced(self) -> DataFrame:
        return self._cohort_marks[1]

    @cached_property
    def _clean(self):
        good, bad = marks.clean_marks(self.cohort_marks)
        return self.x.stage(good, "clean_marks"), bad

    @property
    def clean(self) -> DataFrame:
        return self._clean[0]

    @property
    def unknown_sessions(self) -> DataFrame:
        return self._clean[1]

    @cached_property
    def labels(self) -> DataFrame:
        return outcomes.label_outcomes(self.history, self.clean, self.populations or (catalogue.ENGINEERING,))

    @cached_property
    def binary_labels(self) -> DataFrame:
        return outcomes.label_outcomes_binary(self.history, self.clean)

    @cached_property
    def cells(self) -> DataFrame:
        return matrix.best_mark_cells(self.clean)

    def matrix(self, keep_discontinued: bool = False, binary: bool = False):
        labels = self.binary_labels if binary else self.labels
        return matrix.feature_matrix(self.cells, labels, keep_discontinued)


def drop_cohort(df: DataFrame) -> DataFrame:
    return df.drop("cohort")
