"""Operators that prepare text corpora and vectors for training language models.

Every operator takes and returns DataFrames; ``jobs`` applies them to a folder
of tables. Nothing outside this subpackage imports it.
"""
