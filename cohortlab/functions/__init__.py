"""Column builders (native Spark expressions, no Python UDFs) and statistics helpers."""
