"""tillroll: a Spark-native retail sales warehouse.

Raw CSV drops of customers, products, orders, order lines and payments are
ingested with lineage columns (Raw), conformed into a star schema (Curated)
and summarised into reporting tables (Gold). Every stage is audited in an
append-only event ledger with per-stage bookmarks, loads can run in full or
incrementally, and a set of checks reconciles the layers.

Sub-packages:

* ``sources``   - declared source schemas, drop-file readers, the zone warehouse.
* ``functions`` - column expressions: date parsing, money coercion, text cleaning.
* ``operators`` - reusable DataFrame operators: keyed dedup, merges, joins, checks.
* ``plans``     - the Curated and Gold tables and the analytical marts.
* ``jobs``      - audited stages (Raw, dimensions, facts, Gold) and full or
                  incremental runs.
* ``streaming`` - Structured Streaming ingestion and continuously updated tables.
* ``queries``   - ready-to-run reports over a folder of source tables.
"""

__version__ = "0.1.0"
