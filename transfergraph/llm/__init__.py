"""Operators that prepare text and vectors for language-model training.

Each module holds one operator; ``queries`` applies them to the standard
tables (``documents``, ``embeddings``, ``pages``, ``labels``).  Nothing else in
the library imports this package.
"""
