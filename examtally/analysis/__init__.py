"""Analyses beyond the two main reports: breakdowns, rankings, distributions, trends and appeals.

Functions that take a ``grades`` DataFrame expect it to be filtered to ``grade > 0``.
"""
