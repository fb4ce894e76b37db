"""Curated star schema, Gold reporting tables and analytical marts."""
