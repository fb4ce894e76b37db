"""Plan checks: no Python in the hot path, pruned scans, pushed filters,
broadcasts only of dimensions, and top-n without a global sort."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tillroll.queries import checks, incremental, reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    reports.sales_summary_daily, reports.reporting_sales_wide, reports.reporting_customer_stats,
    reports.top_sales_days, reports.order_payment_balance, reports.monthly_sales_by_state,
    reports.standardize_text_report, reports.coerce_numeric, checks.data_quality_report,
    checks.execution_log, incremental.late_arriving_orders, incremental.refresh_gold_period,
])
def test_reports_run_without_python_nodes(spark, fn):
    plan = _plan(fn(spark, f"{data_dir()}/sf0.01"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_daily_summary_reads_only_the_columns_it_needs(spark):
    plan = _plan(reports.sales_summary_daily(spark, f"{data_dir()}/sf0.01"))
    assert "ReadSchema: struct<order_id:string,order_date:string,total_amount:decimal(18,2)>" in plan


def test_delta_filter_reaches_the_scan(spark):
    plan = _plan(incremental.delta_extract(spark, f"{data_dir()}/sf0.01"))
    assert "PushedFilters: [IsNotNull(landed_at), GreaterThan(landed_at," in plan


def test_top_days_use_a_per_partition_top_n(spark):
    plan = reports.top_sales_days(spark, f"{data_dir()}/sf0.01")._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_customer_stats_aggregate_before_the_join(spark):
    plan = _plan(reports.reporting_customer_stats(spark, f"{data_dir()}/sf0.01"))
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:]


def test_quality_report_reads_no_table_more_than_three_times(spark):
    plan = _plan(checks.data_quality_report(spark, f"{data_dir()}/sf0.01"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 12
    for table in ("customers", "products", "orders", "order_lines", "payments"):
        assert 1 <= sum(f"/shop_{table}.parquet" in line for line in scans) <= 3
