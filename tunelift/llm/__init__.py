"""Text corpus preprocessing for language model training.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Nothing else in the library depends on this package.
"""
