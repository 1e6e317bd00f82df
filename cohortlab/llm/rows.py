"""Row numbers for decisions about single rows, whatever ids the rows carry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.sources.store import write_table


def number_rows(docs: DataFrame) -> DataFrame:
    """The rows as a written table of ``row``, a number of its own for each, and ``doc``, all its columns."""
    return write_table(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered_rows")
