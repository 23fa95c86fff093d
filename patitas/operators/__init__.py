"""Reusable DataFrame operators: history, incremental loads, lookups, checks."""
