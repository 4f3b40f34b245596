"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory is never modified. Queries that write use a working copy in the shared directory.
"""
