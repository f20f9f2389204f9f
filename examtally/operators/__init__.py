"""Reusable DataFrame transformations for the loads, reports and analyses."""
