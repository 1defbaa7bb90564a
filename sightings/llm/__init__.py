"""Operators that prepare text for training language models.

Each module holds one operator over columns or tables; `queries` applies them to the tables of
one folder.
"""
