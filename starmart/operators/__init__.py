"""Reusable DataFrame operators: keys, joins, deduplication, profiles, checks."""
