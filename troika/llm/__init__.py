"""Operators that prepare text and vectors for training language models.

Each module holds one operator as functions over DataFrames; ``jobs`` applies
them to a folder of tables. Nothing else in the library imports this package.
"""
