"""Batch jobs. Each reads its inputs, applies operators, commits tables to a warehouse and reports the results."""
