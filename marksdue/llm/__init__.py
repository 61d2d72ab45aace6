"""Operators that prepare a text corpus for training a language model.

Operators take and return DataFrames. Documents have an integer ``doc_id`` and a ``text``, and null
text is treated as an empty string. ``queries`` applies each operator to the tables in a directory.
Nothing else in the library depends on this package.
"""
