"""One function per corpus job; each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the corpus tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.llm.decontaminate import find_benchmark_items
from cohortlab.llm.line_dedup import remove_repeated_lines
from cohortlab.llm.lm_scoring import pseudo_likelihood
from cohortlab.llm.near_dup import near_duplicate_groups
from cohortlab.llm.packing import pack_documents
from cohortlab.llm.quality import judge_quality
from cohortlab.llm.source_divergence import source_divergence
from cohortlab.llm.token_counts import count_tokens
from cohortlab.llm.token_files import read_token_files, write_token_files
from cohortlab.llm.toxicity import score_toxicity, train
from cohortlab.llm.url_rules import judge_urls
from cohortlab.llm.vector_codes import compress_vectors
from cohortlab.sources.tables import read_table

#: Host, path and verdict of the standing crawl rules.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; one row per placed piece."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens of every document and flag those over 4096."""
    return count_tokens(read_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and list what the files hold, read back from them."""
    return read_token_files(write_token_files(read_table(spark, data_dir, "documents")))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standing crawl rules to the URL of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later occurrences of repeated passages."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts, perplexity and quality verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near copies of every document, and the one of each group to keep."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items they hold."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the toxicity model on labelled documents and score all documents."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train(docs, read_table(spark, data_dir, "labels")))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Masked pseudo-likelihood of every document."""
    return pseudo_likelihood(read_table(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress every embedding to four bytes and report what that loses."""
    return compress_vectors(read_table(spark, data_dir, "embeddings"))


def source_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the vocabulary of every source with the other sources of its language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
