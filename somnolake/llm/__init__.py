"""Operators that turn a text corpus into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. The rest of the library does not depend on this package.
"""
