"""Operators for preparing text corpora for language-model training.

Each module holds one operator with its own general interface; ``jobs`` applies
them to whole tables and ``corpus_pipeline`` (at the repository top) chains them.
"""
