"""Batch analytics. Each analysis takes DataFrames with the schemas in ``sources.tables`` and returns a DataFrame."""
