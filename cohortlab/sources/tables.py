"""Loading the raw extract tables from a folder of parquet files.

Each table is one ``<name>.parquet`` below the data folder. Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PLAN_LINES = "plan_lines"
ENROLMENT_LINES = "enrolment_lines"
MARK_ROWS = "mark_rows"
MARK_CODES = "mark_codes"
OUTCOME_SCORES = "outcome_scores"

#: The same extracts of one faculty with a large intake.
FACULTY = {ENROLMENT_LINES: "faculty_enrolment_lines", MARK_ROWS: "faculty_mark_rows"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract table (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(data_dir, name))
