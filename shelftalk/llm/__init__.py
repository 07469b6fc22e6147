"""Corpus preparation for language model training: extraction, language ID, deduplication, mixing and tokenization.

The operators expect documents with an integer ``doc_id`` and a ``text`` column. They read only the columns they
reference, so other columns may have any name. Nothing else in the library depends on this package.
"""
