"""Operators that prepare text collections for training language models.

Each module holds one operator over a table of texts; ``jobs`` applies them to
the tables of a folder.
"""
