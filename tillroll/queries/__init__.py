"""Ready-to-run reports and jobs over a folder of source tables.

Every function takes ``(spark, source_dir)``: ``source_dir`` holds the five
sales sources (``shop_customers``, ``shop_products``, ``shop_orders``,
``shop_order_lines``, ``shop_payments``) and, for the audit reports, the
stage event ledger (``stage_events``) and bookmark history (``bookmarks``),
each as a Parquet table.  Each returns a lazy DataFrame.
"""

from importlib import resources


def result_sql(name: str) -> str:
    """Plain SQL stating what report ``name`` returns, over the source tables
    registered as views under their own names (used to test the reports)."""
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()


def result_sql_names() -> list[str]:
    """Reports that have a plain-SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def stamped_sql(name: str) -> str:
    """Plain SQL stating every column of report ``name`` except its run-time
    stamp (``aggregation_timestamp``), which differs on every run."""
    return resources.files(__name__).joinpath("sql_stamped", f"{name}.sql").read_text()


def stamped_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).joinpath("sql_stamped").iterdir()
                  if p.name.endswith(".sql"))
