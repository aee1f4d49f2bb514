"""Runnable jobs: each function takes a SparkSession and the folder of stored tables.

The functions return lazy DataFrames; the ``run_*`` jobs also write their
outputs. Paths always come from the caller.
"""
