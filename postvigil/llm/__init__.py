"""Corpus preparation for language-model training: filtering, deduplication, profiling and mixing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and return it with added columns. An
input column with the same name as an added column is overwritten; all others pass through.
"""
