"""Audited stages and full or incremental runs over a zone warehouse."""
