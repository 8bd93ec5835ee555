"""Readers and writers for input tables, the weather archive API, CSV files and the warehouse."""
