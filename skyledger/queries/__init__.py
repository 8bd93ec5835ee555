"""Predefined queries: functions that take ``(spark, data_dir)`` and read a directory of input tables.

Each runs a job or an operator end to end and returns the result. Jobs write to a scratch warehouse on
shared storage; call the functions in ``skyledger.plans`` with your own warehouse to persist their tables.
Dates are keyword arguments that default to the summer of 2025.

Queries with an exact result have a reference implementation in DuckDB SQL, in a constant next to the function,
written for clarity rather than scale. The tests compare the two.
"""
