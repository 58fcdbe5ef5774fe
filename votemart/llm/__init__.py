"""Operators that prepare text corpora for training language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Each operator has its own module, and
``queries`` applies them to the tables in an input directory. Nothing else in the package depends on this subpackage.
"""
