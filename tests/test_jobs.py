"""Audited stages, full runs, failures, resumes and incremental runs."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from tests.compare import duck
from tests.conftest import data_dir
from tillroll.jobs import stages
from tillroll.jobs.audit_log import AuditLog
from tillroll.plans.audit import INITIAL_BOOKMARK
from tillroll.queries import runs
from tillroll.sources.drops import FrameSources
from tillroll.sources.warehouse import Warehouse


def _wh(spark, scratch):
    return Warehouse(spark, f"{scratch}/wh")


def test_full_run_logs_four_successful_stages(spark):
    folder = f"{data_dir()}/sf0.001"
    log = {r["process_name"]: r for r in runs.full_run(spark, folder).collect()}
    assert [log[p]["layer"] for p, _ in stages.STAGES] == ["Raw", "Curated", "Curated", "Gold"]
    assert {r["status"] for r in log.values()} == {"SUCCESS"}
    con = duck(folder)
    sources = sum(con.execute(f"SELECT count(*) FROM shop_{n}").fetchone()[0] for n in stages.RAW_TABLES)
    assert log["Extract_Source_to_Raw"]["rows_processed"] == sources


def test_failed_stage_is_logged_keeps_bookmark_and_resumes(spark, scratch):
    wh = _wh(spark, scratch)
    # A made-up order row with an impossible date breaks the fact load.
    bad = fixtures.ORDER_ROWS + [("O7", "C1", "2024-02-30 10:00:00", "Shipped", Decimal("1.00"),
                                  "orders_5.csv", datetime(2024, 1, 5))]
    ctx = stages.RunContext(wh, "b1")
    with pytest.raises(Exception, match="2024-02-30"):
        stages.full_run(ctx, FrameSources(fixtures.frames(spark, bad)))
    log = {r["process_name"]: r for r in stages.run_log(ctx.audit, "b1").collect()}
    assert log["Load_Facts"]["status"] == "FAILED" and log["Load_Facts"]["rows_processed"] == 0
    assert "Aggregate_Gold" not in log
    failed = AuditLog(wh).execution_log().where(F.col("status") == "FAILED").first()
    assert "2024-02-30" in failed["error_message"]
    assert AuditLog(wh).bookmark("Load_Facts") == INITIAL_BOOKMARK
    assert AuditLog(wh).bookmark("Load_Dimensions") > INITIAL_BOOKMARK



def test_rerun_after_withheld_source_matches_uninterrupted_run(spark, scratch):
    wh = _wh(spark, scratch)
    withheld = fixtures.frames(spark)
    del withheld["payments"]
    with pytest.raises(FileNotFoundError):
        stages.full_run(stages.RunContext(wh, "b1"), FrameSources(withheld))
    audit = AuditLog(Warehouse(spark, wh.root))
    log = {r["process_name"]: r for r in stages.run_log(audit, "b1").collect()}
    assert log["Load_Facts"]["status"] == "FAILED" and log["Load_Facts"]["rows_processed"] == 0
    assert audit.bookmark("Load_Facts") == INITIAL_BOOKMARK

    good = FrameSources(fixtures.frames(spark))
    rerun = stages.RunContext(Warehouse(spark, wh.root), "b1")
    result = {r["process_name"]: r["status"] for r in stages.full_run(rerun, good).collect()}
    assert set(result.values()) == {"SUCCESS"}
    clean = stages.RunContext(Warehouse(spark, f"{scratch}/clean"), "b2")
    stages.full_run(clean, good)
    assert _counts(runs.inventory(rerun.warehouse)) == _counts(runs.inventory(clean.warehouse))


def _counts(df):
    return {(r["zone"], r["table_name"]): r["row_count"] for r in df.collect()
            if r["zone"] != "System"}


def test_missing_source_is_skipped_and_reported(spark, scratch):
    frames = fixtures.frames(spark)
    del frames["payments"]
    ctx = stages.RunContext(_wh(spark, scratch), "b1")
    report = stages.extract_to_raw(ctx, FrameSources(frames))
    assert report.skipped == ["payments"]
    assert dict(report.tables)["orders"] == len(fixtures.ORDER_ROWS)


def _expected_current_summary(orders):
    latest = {}
    for row in orders:
        if row[0] not in latest or row[6] >= latest[row[0]][6]:
            latest[row[0]] = row
    out = {}
    for row in latest.values():
        text = row[2].strip()
        if text in ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "NaT"):
            continue
        day = date.fromisoformat(text[:10])
        sales, n = out.get(day, (Decimal("0.00"), 0))
        out[day] = (sales + (row[4] or Decimal("0")), n + 1)
    return out


@pytest.mark.parametrize("days_per_run", [1, 2, 10])
def test_incremental_run_matches_current_orders_for_any_batching(spark, scratch, days_per_run):
    wh = _wh(spark, scratch)
    src = FrameSources(fixtures.frames(spark))
    summary = stages.incremental_run(spark, src, wh, days_per_run=days_per_run)
    got = {r["order_date"]: (r["total_sales"], r["total_orders"]) for r in summary.collect()}
    assert got == _expected_current_summary(fixtures.ORDER_ROWS)
    orders = wh.read("curated", "fact_orders")
    assert orders.count() == orders.select("order_id").distinct().count() == 6
    assert wh.read("curated", "fact_order_lines").count() == len(fixtures.LINE_ROWS)
    dim = {r["customer_id"]: r["city"] for r in wh.read("curated", "dim_customers").collect()}
    assert dim == {"C1": "Dallas", "C2": "Reno", "C3": "Boise"}
    # A second run finds nothing new and changes nothing.
    again = stages.incremental_run(spark, src, Warehouse(spark, wh.root), days_per_run=days_per_run)
    assert {r["order_date"]: (r["total_sales"], r["total_orders"]) for r in again.collect()} == got
    assert Warehouse(spark, wh.root).read("curated", "fact_order_lines").count() == len(fixtures.LINE_ROWS)


def test_replayed_batch_replaces_its_partition(spark, scratch):
    wh = _wh(spark, scratch)
    lines = fixtures.frames(spark)["order_lines"]
    wh.append_batch(lines, "raw", "order_lines", "b1")
    wh.append_batch(lines, "raw", "order_lines", "b1")
    wh.append_batch(lines.limit(2), "raw", "order_lines", "b2")
    assert wh.read("raw", "order_lines").count() == len(fixtures.LINE_ROWS) + 2


def test_loads_write_their_batch_without_sorting(spark, scratch, monkeypatch):
    """Loads of one batch have no task that holds and sorts its rows."""
    plans, write = {}, Warehouse._observed_write

    def watched(self, df, writer, label="", *only_batch):
        def planned(rows):
            writer(rows)
            runs = spark._jsparkSession.sharedState().statusStore().executionsList()
            plans.update({run.description(): run.physicalPlanDescription() for run in (runs.apply(k) for k in range(runs.size()))})
        return write(self, df, planned, label, *only_batch)

    monkeypatch.setattr(Warehouse, "_observed_write", watched)
    wh = _wh(spark, scratch)
    ctx = stages.RunContext(wh, "sorted: never")
    stages.extract_to_raw(ctx, FrameSources(fixtures.frames(spark)))
    stages.load_facts(ctx)
    wh.append_batch(fixtures.frames(spark)["payments"], "raw", "payments", "next one")
    for label in ("replace raw.order_lines", "replace curated.fact_payments", "append raw.payments next one"):
        assert "WriteFiles" in plans[label] and "Sort" not in plans[label]
    assert {r[0] for r in wh.read("raw", "payments").select("batch_id").distinct().collect()} == {"sorted: never", "next one"}


def test_fact_bookmark_moves_to_latest_landed_row_only_after_load(spark, scratch):
    wh = _wh(spark, scratch)
    orders = fixtures.frames(spark)["orders"]
    ctx = stages.RunContext(wh, "d1")
    stages.load_fact_delta(ctx, orders)
    assert AuditLog(wh).bookmark("Load_Facts") == max(r[6] for r in fixtures.ORDER_ROWS)
    assert wh.read("curated", "fact_orders").count() == 6
    # Nothing new: the bookmark and the table stay as they are.
    stages.load_fact_delta(stages.RunContext(Warehouse(spark, wh.root), "d2"), orders)
    marks = AuditLog(Warehouse(spark, wh.root)).bookmarks().where("process_name = 'Load_Facts'").first()
    assert marks["last_batch_id"] == "d1"


def test_verify_data_flags_sales_mismatch_only(spark):
    folder = f"{data_dir()}/sf0.001"
    checks = {r["check_name"]: r for r in runs.verify_data(spark, folder).collect()}
    assert not checks["sales_totals"]["passed"]
    assert checks["order_counts"]["passed"] and checks["customer_keys"]["passed"]
    assert checks["product_keys"]["passed"]
    con = duck(folder)
    assert checks["sales_totals"]["right_value"] == con.execute("SELECT sum(total_amount) FROM shop_orders").fetchone()[0]


def test_resume_runs_only_the_stages_not_yet_succeeded(spark, scratch):
    wh = _wh(spark, scratch)
    src = FrameSources(fixtures.frames(spark))
    first = stages.RunContext(wh, "b1")
    stages.extract_to_raw(first, src)
    stages.load_dimensions(first)
    again = stages.RunContext(Warehouse(spark, wh.root), "b1")
    log = {r["process_name"]: r["status"] for r in stages.full_run(again, src, resume=True).collect()}
    assert set(log.values()) == {"SUCCESS"} and len(log) == 4
    runs_per_stage = {r["process_name"]: r["count"] for r in
                      AuditLog(Warehouse(spark, wh.root)).execution_log().groupBy("process_name").count().collect()}
    assert runs_per_stage == {"Extract_Source_to_Raw": 1, "Load_Dimensions": 1, "Load_Facts": 1, "Aggregate_Gold": 1}


def test_incremental_recovers_after_a_run_failed_before_gold(spark, scratch, monkeypatch):
    wh = _wh(spark, scratch)
    src = FrameSources(fixtures.frames(spark))
    real_full, real_refresh = stages.gold.sales_summary_daily, stages.incremental.refresh_gold_period
    calls = {"n": 0}

    def failing_on_third_run(fn):
        def wrapped(*args, **kwargs):
            calls["n"] += 1
            if calls["n"] == 3:
                raise RuntimeError("Gold unavailable")
            return fn(*args, **kwargs)
        return wrapped

    monkeypatch.setattr(stages.gold, "sales_summary_daily", failing_on_third_run(real_full))
    monkeypatch.setattr(stages.incremental, "refresh_gold_period", failing_on_third_run(real_refresh))
    with pytest.raises(RuntimeError, match="Gold unavailable"):
        stages.incremental_run(spark, src, wh, days_per_run=1, refresh_reports=False)
    monkeypatch.setattr(stages.gold, "sales_summary_daily", real_full)
    monkeypatch.setattr(stages.incremental, "refresh_gold_period", real_refresh)
    summary = stages.incremental_run(spark, src, Warehouse(spark, wh.root), days_per_run=1)
    got = {r["order_date"]: (r["total_sales"], r["total_orders"]) for r in summary.collect()}
    assert got == _expected_current_summary(fixtures.ORDER_ROWS)


def test_incremental_recovers_after_a_run_failed_in_the_fact_stage(spark, scratch, monkeypatch):
    wh = _wh(spark, scratch)
    src = FrameSources(fixtures.frames(spark))
    real = stages.merge.upsert_by_key
    calls = {"n": 0}

    def fails_on_third_run(*args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 3:
            raise RuntimeError("facts unavailable")
        return real(*args, **kwargs)

    monkeypatch.setattr(stages.merge, "upsert_by_key", fails_on_third_run)
    with pytest.raises(RuntimeError, match="facts unavailable"):
        stages.incremental_run(spark, src, wh, days_per_run=1, refresh_reports=False)
    monkeypatch.setattr(stages.merge, "upsert_by_key", real)
    summary = stages.incremental_run(spark, src, Warehouse(spark, wh.root), days_per_run=1)
    got = {r["order_date"]: (r["total_sales"], r["total_orders"]) for r in summary.collect()}
    assert got == _expected_current_summary(fixtures.ORDER_ROWS)
    final = Warehouse(spark, wh.root)
    assert final.read("curated", "fact_order_lines").count() == len(fixtures.LINE_ROWS)
    assert final.read("curated", "fact_orders").count() == 6


def test_system_zone_views_for_sql(spark, scratch):
    wh = _wh(spark, scratch)
    stages.full_run(stages.RunContext(wh, "v1"), FrameSources(fixtures.frames(spark)))
    names = AuditLog(Warehouse(spark, wh.root)).register_views()
    assert set(names) == {"stage_events", "bookmarks", "pipeline_execution_log", "pipeline_watermark"}
    rows = spark.sql("SELECT status, count(*) AS n FROM pipeline_execution_log GROUP BY status").collect()
    assert [(r["status"], r["n"]) for r in rows] == [("SUCCESS", 4)]
    assert spark.sql("SELECT count(*) FROM stage_events").first()[0] == 8


def test_every_zone_table_is_queryable_by_name(spark, scratch):
    wh = _wh(spark, scratch)
    stages.full_run(stages.RunContext(wh, "z1"), FrameSources(fixtures.frames(spark)))
    names = set(Warehouse(spark, wh.root).register_views())
    assert {"customers", "orders", "dim_customers", "fact_orders", "sales_summary_daily",
            "reporting_sales_wide", "reporting_customer_stats"} <= names
    row = spark.sql("""
        SELECT (SELECT sum(total_sales) FROM sales_summary_daily) AS gold,
               (SELECT sum(total_amount) FROM fact_orders WHERE order_date IS NOT NULL) AS curated
    """).first()
    assert row["gold"] == row["curated"]


def _raw_and_fact_rows(wh):
    wh = Warehouse(wh.spark, wh.root)
    return {name: wh.read(zone, name).count() for zone, name in [
        *[("raw", n) for n in ("customers", "products", "orders", "order_lines", "payments")],
        ("curated", "fact_order_lines"), ("curated", "fact_payments")]}


def _all_rows():
    return {"customers": len(fixtures.CUSTOMER_ROWS), "products": len(fixtures.PRODUCT_ROWS), "orders": len(fixtures.ORDER_ROWS),
            "order_lines": len(fixtures.LINE_ROWS), "payments": len(fixtures.PAYMENT_ROWS),
            "fact_order_lines": len(fixtures.LINE_ROWS), "fact_payments": len(fixtures.PAYMENT_ROWS)}


def _landed_before(spark, end):
    return FrameSources({n: df.where(F.col("landed_at") < F.lit(end).cast("timestamp_ntz"))
                         for n, df in fixtures.frames(spark).items()})


def test_incremental_run_after_a_full_load_keeps_every_row(spark, scratch):
    wh = _wh(spark, scratch)
    stages.full_run(stages.RunContext(wh, "2024-01-02"), _landed_before(spark, "2024-01-03 00:00:00"))
    stages.incremental_run(spark, FrameSources(fixtures.frames(spark)), Warehouse(spark, wh.root))
    assert _raw_and_fact_rows(wh) == _all_rows()
    wide = Warehouse(spark, wh.root).read("gold", "reporting_sales_wide")
    assert {r["order_id"] for r in wide.collect()} >= {"O1", "O2"}


def test_two_incremental_runs_on_one_landing_day(spark, scratch):
    wh = _wh(spark, scratch)
    for end in ("2024-01-01 11:30:00", "2024-01-01 12:30:00", "2024-01-09 00:00:00"):
        stages.incremental_run(spark, _landed_before(spark, end), Warehouse(spark, wh.root))
    assert _raw_and_fact_rows(wh) == _all_rows()


def test_fact_delta_leaves_lines_and_payments_to_the_next_run(spark, scratch):
    wh = _wh(spark, scratch)
    stages.incremental_run(spark, _landed_before(spark, "2024-01-02 00:00:00"), wh)
    stages.load_fact_delta(stages.RunContext(Warehouse(spark, wh.root), "d1"), fixtures.frames(spark)["orders"])
    stages.incremental_run(spark, FrameSources(fixtures.frames(spark)), Warehouse(spark, wh.root))
    assert _raw_and_fact_rows(wh) == _all_rows()


def test_last_failed_run_is_finished_without_new_files(spark, scratch, monkeypatch):
    wh, src, real = _wh(spark, scratch), FrameSources(fixtures.frames(spark)), stages.merge.upsert_by_key

    def fails(*args, **kwargs):
        raise RuntimeError("facts unavailable")

    monkeypatch.setattr(stages.merge, "upsert_by_key", fails)
    with pytest.raises(RuntimeError, match="facts unavailable"):
        stages.incremental_run(spark, src, wh, days_per_run=10)
    monkeypatch.setattr(stages.merge, "upsert_by_key", real)
    summary = stages.incremental_run(spark, src, Warehouse(spark, wh.root), days_per_run=10)
    got = {r["order_date"]: (r["total_sales"], r["total_orders"]) for r in summary.collect()}
    assert got == _expected_current_summary(fixtures.ORDER_ROWS)
    assert _raw_and_fact_rows(wh) == _all_rows()


def _latest(rows, key=0):
    """Latest landed row per non-null key; the landing time comes last."""
    out = {}
    for row in rows:
        if row[key] is not None and (row[key] not in out or row[-1] >= out[row[key]][-1]):
            out[row[key]] = row
    return out


def _expected_wide():
    customers, products, orders = (_latest(r) for r in (fixtures.CUSTOMER_ROWS, fixtures.PRODUCT_ROWS, fixtures.ORDER_ROWS))
    wide = []
    for order_id, product_id, quantity, line_total, *_ in fixtures.LINE_ROWS:
        order, product = orders.get(order_id), products.get(product_id)
        customer = order and customers.get(order[1])
        if order and product and customer:
            for method, amount in [r[1:3] for r in fixtures.PAYMENT_ROWS if r[0] == order_id] or [(None, None)]:
                wide.append((order_id, order[3], order[4], *product[1:5], quantity, line_total, *customer[1:3], *customer[4:7], method, amount))
    return sorted(wide, key=repr)


@pytest.mark.parametrize("full_until, then", [
    ("2024-01-04 12:00:00", []), ("2024-01-01 11:30:00", ["2024-01-03 00:00:00"]), (None, ["2024-01-04 07:30:00"])])
def test_gold_equals_current_data_after_any_full_and_incremental_runs(spark, scratch, full_until, then):
    wh = _wh(spark, scratch)
    if full_until:
        stages.full_run(stages.RunContext(wh, "full"), _landed_before(spark, full_until))
    for end in [*then, "2024-02-01 00:00:00", "2024-02-01 00:00:00"]:
        stages.incremental_run(spark, _landed_before(spark, end), Warehouse(spark, wh.root), days_per_run=10)
    wh = Warehouse(spark, wh.root)
    wide = wh.read("gold", "reporting_sales_wide").drop("order_date", "batch_id", "aggregation_timestamp")
    assert sorted((tuple(r) for r in wide.collect()), key=repr) == _expected_wide()
    summary = wh.read("gold", "sales_summary_daily").collect()
    assert {r["order_date"]: (r["total_sales"], r["total_orders"]) for r in summary} == _expected_current_summary(fixtures.ORDER_ROWS)
    customers, orders = _latest(fixtures.CUSTOMER_ROWS), _latest(fixtures.ORDER_ROWS).values()
    stats = {r["customer_id"]: (r["total_spend"], r["orders_count"], r["email"]) for r in wh.read("gold", "reporting_customer_stats").collect()}
    assert stats == {c: (sum((o[4] or 0 for o in orders if o[1] == c), Decimal(0)), sum(o[1] == c for o in orders), customers[c][3])
                     for c in customers if any(o[1] == c for o in orders)}


def test_only_affected_orders_are_rebuilt_in_the_wide_table(spark, scratch):
    wh = _wh(spark, scratch)
    # After the first run only O2 is delivered again, and O6, whose customer is unknown.
    for end in ("2024-01-04 06:00:00", "2024-02-01 00:00:00"):
        stages.incremental_run(spark, _landed_before(spark, end), Warehouse(spark, wh.root), days_per_run=10)
    batches = {r["order_id"]: r["batch_id"] for r in Warehouse(spark, wh.root).read("gold", "reporting_sales_wide").collect()}
    assert set(batches) == {"O1", "O2"} and batches["O1"] < batches["O2"]
