"""Operators for preparing language-model training data from a table of documents.

Each module holds one operator with its own general interface; ``jobs`` applies
them to whole tables. Nothing else in the library depends on this subpackage.
"""
