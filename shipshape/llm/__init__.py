"""Operators and jobs that turn a document corpus into training data.

Each operator works on any DataFrame with the columns it is told about; the
jobs in ``jobs`` apply them to the corpus tables.
"""
