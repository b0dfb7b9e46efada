"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface on DataFrames; ``jobs``
applies them to whole tables.  Nothing else in the library imports this package.
"""
