"""Operators that turn a table of documents into language-model training data.

The modules take and return DataFrames over ``documents`` (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) and its companion tables.  Nothing else in the
library imports this subpackage.
"""
