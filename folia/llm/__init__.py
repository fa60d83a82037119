"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables (``documents``, ``labels``, ``benchmark``,
``conversations``, ``embeddings``).
"""
