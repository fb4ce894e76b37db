"""Reusable DataFrame operators: keyed dedup, merges, joins, ordering, checks."""
