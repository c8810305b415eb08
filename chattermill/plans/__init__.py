"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that run a job give it a new directory under ``spark.checkpoint.dir`` and return the output
written there.
"""
