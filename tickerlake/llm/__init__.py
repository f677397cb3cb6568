"""Text corpus preprocessing for language-model training: filtering, deduplication, scoring, tokenisation, packing.

Every operator takes a DataFrame with ``doc_id`` and ``text``. Nothing else in the library depends on this package.
"""
