"""Operators that turn a raw document table into training data, and the queries that apply them.

The document table has the columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
Nothing else in the library imports this package.
"""
