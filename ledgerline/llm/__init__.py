"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its own general interface, and beside it the
named job that applies the operator to a whole table of a folder.
"""
