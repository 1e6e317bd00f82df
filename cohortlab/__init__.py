"""cohortlab: cohort analytics and categorical modelling on Spark DataFrames.

The package turns raw university extracts (a fixed-width plan catalogue,
fixed-width enrolment lines and semicolon mark rows) into an intake cohort,
cleans the marks, labels each student's study outcome, builds a long-form
student-by-module feature matrix, and runs categorical profiling, Bayesian
network learning, latent class models and classifier evaluation on it.

Layout:
  sources/    reading and writing tables (fixed-width parsing, delimited export,
              versioned parquet outputs, quarantine)
  functions/  Column builders: years in programme, course level, mark recoding,
              session tags, mark bands, safe numeric parsing, statistics
  operators/  reusable DataFrame operators: filters, keyed picks, running sums,
              pair counts, spanning forests
  plans/      the jobs: ingest, cohort selection, marks, outcomes, matrix,
              exploration, profiling, networks, latent classes, evaluation
  streaming/  incremental ingest of enrolment and mark extracts
  jobs.py     one function per job taking (spark, data_dir)
"""

import sys

from pyspark import cloudpickle

# Python tasks (pandas UDFs, grouped maps) receive this package's functions by
# value, so executors run them without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["jobs"]
