"""Operators that prepare text and vectors as training data for language models.

Each module holds one operator: a function on DataFrames with its parameters
as arguments. :mod:`tasador.llm.queries` applies them to stored tables.
"""
