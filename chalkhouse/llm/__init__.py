"""Operators that turn a raw corpus into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. No other part of the library imports
this package.
"""
