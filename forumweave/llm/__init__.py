"""Operators that turn a text corpus into training data for language models.

They take a DataFrame of documents with ``doc_id`` and ``text``. Nothing else in the library
depends on this package.
"""
