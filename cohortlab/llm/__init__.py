"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. ``jobs`` has one function per job
over a folder of tables; the top-level ``corpus_pipeline`` chains five of them.
"""
