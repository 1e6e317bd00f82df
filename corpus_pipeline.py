"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir) and works on everything the one before it
kept. ``run`` writes every stage's result as Parquet and reads it back, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.decontaminate import drop_contaminated
from cohortlab.llm.line_dedup import remove_repeated_lines
from cohortlab.llm.near_dup import keep_one_of_each_group
from cohortlab.llm.packing import pack_documents
from cohortlab.llm.quality import keep_good_documents
from cohortlab.sources.store import write_table
from cohortlab.sources.tables import read_table

#: Remains of a copy with fewer words than this are not worth keeping.
LEAST_WORDS = 50


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later occurrences of repeated passages out of the texts.

    Documents that lose more than half of their text and keep fewer than ``LEAST_WORDS``
    words were copies; their remains are dropped.
    """
    before = docs.withColumn("chars_before", F.length("text"))
    shortened = write_table(remove_repeated_lines(before), "corpus_shortened_texts")
    remains = (2 * F.length("text") < F.col("chars_before")) & (F.regexp_count("text", F.lit(r"[^ \t-\r]+")) < LEAST_WORDS)
    kept = shortened.where(~F.coalesce(remains, F.lit(False))).drop("n_lines_removed", "chars_before")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
