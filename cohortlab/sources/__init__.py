"""Readers and writers: raw extract tables, fixed-width spans, delimited export,
and versioned parquet outputs with quarantine tables."""
