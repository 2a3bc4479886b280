"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and encoding.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in the library depends on this package.
"""
