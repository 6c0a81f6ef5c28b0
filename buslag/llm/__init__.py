"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``queries`` applies them
to a folder of stored tables.  Nothing else in ``buslag`` imports this package.
"""
