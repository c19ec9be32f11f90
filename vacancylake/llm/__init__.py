"""Operators that turn a corpus of documents and embeddings into language-model training data.

Documents are rows with ``doc_id`` and ``text``; vectors are rows with ``vec_id`` and ``embedding``.
Nothing else in the library depends on this package.
"""
