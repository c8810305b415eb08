"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. ``queries`` applies each operator to stored tables.

Unless noted otherwise, operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column.
Each row is a separate document, even if its ID is null or duplicated. Additional columns may have any name:
reports ignore them, and functions that return documents pass them through.
"""
