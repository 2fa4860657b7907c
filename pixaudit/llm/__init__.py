"""Operators that prepare text for training language models.

Every module holds one operator: DataFrames in, DataFrames out.  ``jobs`` runs
them over the tables of a data folder.
"""
