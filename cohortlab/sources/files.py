"""Reading folders of extract files: fixed-width lines and delimited rows.

Spark splits large files and packs small ones, so a line arrives without its place
in the file. The place matters, since the first line of a programme and the first
attempt at a module count. It is recovered from what every line does carry: the
block of the file it was read from, and a number that rises within a block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlab.sources.store import write_table

#: Field texts that stand for a missing value, outer blanks aside.
MISSING = ("", "NA")


def read_lines(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Every line of every file below ``<root>/<folder>``: (file_name, line_no, line, captured_at).

    ``file_name`` is the path from ``folder`` on, ``line_no`` counts from 1 and
    ``captured_at`` is when the file was last written. The lines are written as a
    table first, so numbering reads them in the order they were found.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    found = (
        spark.read.option("recursiveFileLookup", True)
        .text(f"{root.rstrip('/')}/{folder}")
        .select(
            F.concat(F.lit(f"{folder}/"), F.substring_index(path, f"/{folder}/", -1)).alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("at"),
            F.col("value").alias("line"),
            F.col("_metadata.file_modification_time").alias("captured_at"),
        )
    )
    lines = write_table(found, f"stages/lines_{folder}")
    blocks = lines.groupBy("file_name", "block").agg(F.min("at").alias("first_at"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # One row per block, and below one per file, so the lines themselves need no shuffle.
    return lines.join(F.broadcast(blocks), ["file_name", "block"]).select(
        "file_name", (F.col("before") + F.col("at") - F.col("first_at") + 1).alias("line_no"), "line", "captured_at"
    )


def split_fields(line: str, separator: str = ";") -> Column:
    """Fields of a delimited line, or null if its quotes do not match up.

    A field in double quotes may hold separators, and doubled quotes stand for one.
    Blanks around a value belong to it.
    """
    sep = "\\" + separator
    quoted = r'"[^"]*+(?:""[^"]*+)*+"'
    closed = F.concat(F.lit(separator), F.col(line))
    raw = F.regexp_extract_all(closed, F.lit(rf'({sep}(?:{quoted}|[^"{sep}][^{sep}]*+|))'), F.lit(1))

    def unquoted(field: Column) -> Column:
        text = F.substring(field, F.lit(2), F.length(field))
        inner = F.substring(text, F.lit(2), F.length(text) - 2)
        return F.when(text.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(text)

    return F.when(F.array_join(raw, "") == closed, F.transform(raw, unquoted))


def read_delimited(
    spark: SparkSession,
    root: str,
    folder: str,
    columns: dict[str, str],
    separator: str = ";",
    stage: Callable[[DataFrame], DataFrame] = lambda judged: judged,
) -> tuple[DataFrame, DataFrame]:
    """(rows, lines that cannot be read) of all delimited files below ``<root>/<folder>``.

    ``columns`` maps header names to column names. Each file's first line says where
    its columns stand, in any order and among others; letter case and outer blanks of
    the names do not count. Values stay text, and blank ones and ``NA`` are null. A
    line is set aside, as (file_name, line_no, line, reason), if its quotes or its
    number of fields are wrong or its file lacks one of the columns.

    ``stage`` gets all lines in one table, with a ``reason`` where they are set aside. If it
    writes them and returns the written table, both results come from one pass over the files.
    """
    lines = read_lines(spark, root, folder).withColumn("fields", split_fields("line", separator))
    names = F.transform("fields", lambda name: F.lower(F.trim(F.replace(name, F.lit("\ufeff"), F.lit("")))))
    headers = lines.where("line_no = 1").select("file_name", names.alias("names"))
    rows = lines.where((F.col("line_no") > 1) & (F.trim("line") != "")).join(F.broadcast(headers), "file_name")

    places = {name: F.array_position("names", header.lower()).cast("int") for header, name in columns.items()}
    lacking = F.lit(False)
    for place in places.values():
        lacking = lacking | F.coalesce(place == 0, F.lit(True))
    reason = (
        F.when(lacking, "a column is missing from the header")
        .when(F.col("fields").isNull(), "quotes do not match up")
        .when(F.size("fields") != F.size("names"), "not as many fields as the header")
    )

    def value(place: Column) -> Column:
        text = F.get("fields", place - 1)
        return F.when(~F.trim(text).isin(*MISSING), text)

    judged = stage(
        rows.select(
            "file_name",
            "line_no",
            *(value(place).alias(name) for name, place in places.items()),
            "line",
            "captured_at",
            reason.alias("reason"),
        )
    )
    good = judged.where("reason IS NULL").drop("reason")
    return good, judged.where("reason IS NOT NULL").select("file_name", "line_no", "line", "reason")
