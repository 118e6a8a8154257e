"""Transformations from DataFrames to DataFrames.

Operators know nothing of table names or locations. Those built on ``history`` or ``lookup`` run
small jobs when they are called, to learn which keys are too large for one task.
"""
