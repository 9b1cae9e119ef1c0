"""Preparation of text corpora for training language models.

Each module holds one operator with its own parameters, and a query that applies it to a
folder of tables (``documents``, ``pages``, ``benchmark``, ``labels``).
"""
