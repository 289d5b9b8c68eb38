"""Operators that turn a text corpus into training data for language models.

Inputs have ``doc_id`` and ``text`` columns unless documented otherwise. Null text is treated as
empty, text is never truncated, and IDs are not primary keys: they may be null or duplicated.
Nothing else in the library depends on this package.
"""
