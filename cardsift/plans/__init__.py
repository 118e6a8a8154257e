"""Batch jobs that chain operators and write the results to a ``Warehouse``.

Each job takes the warehouse and its input DataFrames, writes its tables, logs a short report, and
returns the data it wrote. Every job is safe to interrupt and rerun.
"""
