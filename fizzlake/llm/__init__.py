"""Operators that turn a crawled corpus into training data for language models.

Nothing else in the library depends on this package.
"""
