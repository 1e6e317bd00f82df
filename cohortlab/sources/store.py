"""Writing job outputs as versioned parquet tables.

Every write goes to a fresh ``run-<id>`` folder below ``<root>/<table>``, so a
job never overwrites or deletes an earlier output, and a rerun after a lost
executor simply writes a new version. Reading back the written table also cuts
the lineage of long plans.

The output root is ``spark.cohortlab.outputDir`` when set, else a ``cohortlab``
folder inside the session's checkpoint folder (a shared folder on a cluster).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import ensure_checkpoint_dir

OUTPUT_DIR_CONF = "spark.cohortlab.outputDir"
QUARANTINED = "quarantined"


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/cohortlab"


def new_version_path(spark: SparkSession, table: str, root: str | None = None) -> str:
    base = (root or output_root(spark)).rstrip("/")
    return f"{base}/{table}/run-{uuid.uuid4().hex}"


def write_table(
    df: DataFrame,
    table: str,
    root: str | None = None,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and return the written rows."""
    spark = df.sparkSession
    path = new_version_path(spark, table, root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def write_with_quarantine(
    good: DataFrame,
    bad: DataFrame,
    table: str,
    root: str | None = None,
) -> DataFrame:
    """Write the accepted and the quarantined rows in one pass and return the accepted ones.

    Both land in one new version of ``table`` as its two partitions
    ``quarantined=false`` and ``quarantined=true``. It is one Spark job, and
    adaptive execution reuses the shuffle of the shared parse for the second
    branch, so the deduplication behind both runs once. Columns of one side
    that the other lacks are null there.
    """
    spark = good.sparkSession
    path = new_version_path(spark, table, root)
    both = good.withColumn(QUARANTINED, F.lit(False)).unionByName(
        bad.withColumn(QUARANTINED, F.lit(True)), allowMissingColumns=True
    )
    both.write.mode("errorifexists").partitionBy(QUARANTINED).parquet(path)
    written = spark.read.schema(both.schema).parquet(path)
    return written.where(~F.col(QUARANTINED)).select(*good.columns)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined rows of a table version written by ``write_with_quarantine``."""
    return spark.read.parquet(path).where(F.col(QUARANTINED)).drop(QUARANTINED)
