"""Operators that turn a raw corpus into training data for language models.

Each operator takes DataFrames and selects only the columns it needs, so extra input columns cannot
collide with its internal ones. Nothing else in the library imports this package.
"""
