"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator with its own interface; ``jobs`` has a short
function per operator that applies it to the shared tables.
"""
