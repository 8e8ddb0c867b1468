"""Operators that turn a corpus of documents and web pages into training data for language models.

Nothing else in the library depends on this subpackage.
"""
