"""Operators that prepare text collections for training language models.

Every operator takes DataFrames and plain parameters and returns a DataFrame. The
modules hold one operator each; ``jobs`` binds them to tables in a folder.
"""
