"""Operators that prepare a text corpus for training language models.

They take DataFrames with a long ``doc_id`` and a string ``text``. Nothing else in the package
depends on this subpackage.
"""
