"""Operators for preparing documents as training data for language models.

Each module holds one operator on a table of documents; ``queries`` applies them to a
landing folder. Nothing else in the library depends on this subpackage.
"""
