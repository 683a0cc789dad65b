"""Column-level building blocks: predicates and whole-row column rewrites.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push down to the Parquet scan where Spark can push them.
"""
