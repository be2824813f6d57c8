"""Prepare a text corpus for training a language model: clean, deduplicate, mix, encode, export.

The operators take and return DataFrames. :mod:`fundgauge.llm.queries` applies each of them to the
tables in a data directory. Nothing else in the library depends on this package.
"""
