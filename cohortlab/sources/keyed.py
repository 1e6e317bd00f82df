"""Tables that take in new rows by key and rewrite only the partitions they touch.

A merge reads the touched partitions, joins the new rows to them and writes the result
to a fresh folder. One row for each of these partitions in the table's list of commits
then makes it the current one. So a merge that fails halfway changes nothing, readers
keep what they opened, and no file is ever overwritten. One writer at a time may merge.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS_SCHEMA = "number long, part string, folder string"


class KeyedTable:
    """Rows below ``root`` in partitions by the column ``partition``.

    ``merge`` gets stored and new rows of the touched partitions in one table and keeps
    what belongs there, in the same columns. It must give the same result for rows that
    were merged before, which makes a repeated merge harmless.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, partition: str, merge: Callable[[DataFrame], DataFrame]
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition = partition
        self.merge = merge

    def _commits(self) -> list:
        """Number and folder of each partition's latest version; there are as many as partitions."""
        try:
            commits = self.spark.read.schema(COMMITS_SCHEMA).parquet(f"{self.root}/commits")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        latest = F.max(F.struct("number", "folder"))
        return commits.groupBy("part").agg(latest.alias("latest")).select("part", "latest.*").collect()

    def _rows(self, commits: list) -> DataFrame:
        if not commits:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{c.folder}/_part={c.part}" for c in commits))

    def read(self) -> DataFrame:
        """All current rows."""
        return self._rows(self._commits())

    def upsert(self, rows: DataFrame) -> list[str]:
        """Merge new rows into the table and return the partitions that were rewritten."""
        rows = rows.select(self.schema.names)
        part = F.coalesce(F.col(self.partition).cast("string"), F.lit("none"))
        touched = sorted(r[0] for r in rows.select(part).distinct().collect())
        if not touched:
            return []
        commits = self._commits()
        stored = self._rows([c for c in commits if c.part in touched])
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        merged = self.merge(stored.unionByName(rows)).withColumn("_part", part)
        merged.write.mode("errorifexists").partitionBy("_part").parquet(folder)
        number = max((c.number for c in commits), default=0) + 1
        made = self.spark.createDataFrame([(number, name, folder) for name in touched], COMMITS_SCHEMA)
        made.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        return touched
