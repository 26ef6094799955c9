"""Operators that prepare a text corpus for training language models.

They take DataFrames with conventional column names (``doc_id``, ``text``, ...) and read only the
columns they need, so extra columns are safe to include. The rest of the library does not depend on
this package.
"""
