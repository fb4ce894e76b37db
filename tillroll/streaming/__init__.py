"""Structured Streaming: drop-file ingestion and continuously updated tables.

Streams read a landing folder of drop files, one sub-folder per source, and
keep their progress and state in a checkpoint folder, so a stopped stream
restarts where it left off without losing or repeating a file.
"""
