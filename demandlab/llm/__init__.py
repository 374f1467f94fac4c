"""Operators for preparing text corpora that train language models.

Nothing else in the library imports this subpackage.  Each module holds one
operator on DataFrames; ``queries`` applies them to whole tables.
"""
