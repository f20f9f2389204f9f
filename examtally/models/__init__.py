"""Statistical models of schools and candidates.

Functions that take ``grades`` expect it to be filtered to rows with ``grade > 0``.
"""
