"""Corpus preparation for language-model training: filtering, deduplication, search and mixing.

Operators take DataFrames and use the same key column names as the input tables (``doc_id``,
``text``). Other columns pass through unchanged, unless they share a name with one of the
operator's output columns, in which case they are overwritten.
"""
