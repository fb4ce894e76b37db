"""Operators against brute-force versions on small built rows."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from tests.conftest import data_dir
from tillroll.operators import quality
from tillroll.operators.dedup import first_per_key, latest_per_key
from tillroll.operators.joins import hot_keys, join_dimension, join_with_suffix, select_existing
from tillroll.operators.ordering import top_n, with_position
from tillroll.plans import curated, gold, history
from tillroll.queries import reports
from tillroll.sources.drops import csv_scan
from tillroll.sources.schemas import CUSTOMERS


def _rows(n=400, keys=30, seed=7):
    rnd = random.Random(seed)
    base = datetime(2024, 1, 1)
    out = []
    for i in range(n):
        key = None if i % 37 == 0 else f"K{rnd.randrange(keys):02d}"
        out.append((key, rnd.choice(["a", "b", None]), base + timedelta(hours=rnd.randrange(200))))
    out += out[:20]  # exact copies
    return out


def test_first_and_latest_per_key_match_brute_force_under_repartition(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, v string, landed_at timestamp_ntz")
    for pick, fn in ((min, first_per_key), (max, latest_per_key)):
        want = {}
        for k, v, t in rows:
            cand = (t, v or "")
            if k not in want or pick(want[k], cand) == cand:
                want[k] = cand
        for frame in (df, df.repartition(13), df.repartition(3, "v")):
            got = {r["k"]: (r["landed_at"], r["v"] or "") for r in fn(frame, "k").collect()}
            assert got == want


def test_salted_dimension_join_equals_plain_join(spark):
    rnd = random.Random(1)
    facts = [(("HOT" if rnd.random() < 0.4 else f"C{rnd.randrange(20)}"), i) for i in range(500)]
    facts += [(None, 999)]
    fact = spark.createDataFrame(facts, "customer_id string, n int")
    dim = spark.createDataFrame([("HOT", "x")] + [(f"C{i}", f"n{i}") for i in range(15)],
                                "customer_id string, name string")
    hot = hot_keys(fact, "customer_id", 100)
    assert [r[0] for r in hot.collect()] == ["HOT"]
    salted = join_dimension(fact, dim, "customer_id", "inner", broadcast_limit=0, hot=hot, salt_buckets=8)
    plain = fact.join(dim, "customer_id", "inner")
    assert sorted(map(tuple, salted.select(*plain.columns).collect())) == sorted(map(tuple, plain.collect()))
    broadcast = join_dimension(fact, dim, "customer_id", "inner")
    assert broadcast.count() == plain.count()


def test_only_small_dimensions_pass_through_the_driver(spark):
    fact, dim = spark.range(9).withColumnRenamed("id", "k"), spark.range(9).withColumnRenamed("id", "k")
    for rows, sent in ((100_000, True), (1_900_000, False)):
        plan = join_dimension(fact, dim, "k", dim_rows=rows)._jdf.queryExecution().analyzed().toString()
        assert ("strategy=broadcast" in plan) == sent
        assert ("strategy=merge" in plan) != sent


def test_large_dimensions_in_small_files_are_not_broadcast(spark, scratch):
    spark.range(500).selectExpr("id AS k", "'same' AS name").write.parquet(f"{scratch}/dim")
    fact, dim = spark.range(900).selectExpr("id % 600 AS k"), spark.read.parquet(f"{scratch}/dim")
    hot = spark.createDataFrame([(7,)], "k long")
    for found in (None, hot):
        joined = join_dimension(fact, dim, "k", broadcast_limit=499, hot=found)
        assert joined.count() == 800
        assert "SortMergeJoin [k" in joined._jdf.queryExecution().executedPlan().toString()


def test_pairing_gets_more_tasks_with_more_lines(spark, monkeypatch):
    lines = spark.range(300).selectExpr("cast(id % 100 AS string) AS order_id", "cast(id % 7 AS string) AS product_id")
    monkeypatch.setattr(history, "PAIRED_LINES", 10)
    pairs = history.products_bought_together(lines)
    assert "hashpartitioning(order_id" in pairs._jdf.queryExecution().toString()
    assert ", 30)" in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.agg({"orders_together": "sum"}).first()[0] == 300


def test_join_with_suffix_and_select_existing(spark):
    left = spark.createDataFrame([(1, "L")], "k int, status string")
    right = spark.createDataFrame([(1, "R", "x")], "k int, status string, other string")
    joined = join_with_suffix(left, right, "k", "inner", "_r")
    assert joined.columns == ["k", "status", "status_r", "other"]
    assert select_existing(joined, ["other", "missing", "status"]).columns == ["other", "status"]


def test_positions_and_top_n(spark):
    vals = [(i % 17, f"id{i:03d}") for i in range(300)]
    df = spark.createDataFrame(vals, "score int, id string").repartition(9)
    order = [F.desc("score"), F.asc("id")]
    ranked = {r["id"]: r["pos"] for r in with_position(df, order, "pos").collect()}
    expected = sorted(vals, key=lambda r: (-r[0], r[1]))
    assert ranked == {rid: i + 1 for i, (_, rid) in enumerate(expected)}
    top = [(r["id"], r["rank"]) for r in top_n(df, order, 5, "rank").orderBy("rank").collect()]
    assert top == [(rid, i + 1) for i, (_, rid) in enumerate(expected[:5])]


def test_quality_checks_match_brute_force(spark):
    frames = fixtures.frames(spark)
    orders = frames["orders"]
    dup = {(r["table_name"], r["key_value"]): (r["occurrences"], r["versions"])
           for r in quality.duplicate_keys(orders, "order_id", "orders").collect()}
    assert dup == {("orders", "O2"): (2, 2), ("orders", "O5"): (2, 1)}
    copies = quality.exact_duplicate_rows(frames["order_lines"], "order_lines").first()
    assert (copies["rows"], copies["distinct_rows"], copies["surplus"]) == (7, 6, 1)
    lost = {(r["key_value"], r["rows"]) for r in quality.orphan_records(
        orders, "customer_id", frames["customers"], "customer_id", "orders.customer_id").collect()}
    assert lost == {("C9", 1), (None, 1)}
    missing = {r["order_id"]: r["order_rows"] for r in quality.orders_without_lines(
        orders, frames["order_lines"]).collect()}
    assert missing == {"O4": 1}


def test_csv_scan_binds_by_header_and_reads_tokens_as_null(spark, scratch):
    # Made-up drop files: one with the declared column order, one reordered,
    # with quoted commas, doubled quotes and null tokens.
    header = ",".join(CUSTOMERS.columns)
    with open(f"{scratch}/a.csv", "w") as f:
        f.write(header + "\n")
        f.write('C1,"Ann, Jr.","O""Hara",a@x.test,Austin,TX,Consumer,c1.csv,2024-01-01 10:00:00.123456\n')
        f.write("C2,Bo,NULL,,Reno,NV,N/A,c1.csv,2024-01-01 10:00:00\n")
    reordered = list(reversed(CUSTOMERS.columns))
    with open(f"{scratch}/b.csv", "w") as f:
        f.write(",".join(reordered) + "\n")
        f.write("2024-01-02 08:00:00,c2.csv,Corporate,ID,Boise,c@x.test,Roy,Cy,C3\n")
    got = {r["customer_id"]: r for r in csv_scan(spark, scratch, CUSTOMERS).collect()}
    assert got["C1"]["first_name"] == "Ann, Jr." and got["C1"]["last_name"] == 'O"Hara'
    assert got["C1"]["landed_at"] == datetime(2024, 1, 1, 10, 0, 0, 123456)
    assert got["C2"]["last_name"] is None and got["C2"]["email"] is None and got["C2"]["segment"] is None
    assert (got["C3"]["first_name"], got["C3"]["city"], got["C3"]["file_name"]) == ("Cy", "Boise", "c2.csv")


def test_approximate_reports_stay_within_bounds(spark):
    folder = f"{data_dir()}/sf0.01"
    exact = {r["date"]: r["unique_customers"] for r in reports.daily_unique_customers(spark, folder).collect()}
    approx = {r["date"]: r["approx_unique_customers"]
              for r in reports.approx_daily_unique_customers(spark, folder).collect()}
    assert set(exact) == set(approx)
    errors = [abs(approx[d] - n) / n if n else approx[d] for d, n in exact.items()]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)

    lines = spark.read.parquet(f"{folder}/shop_order_lines.parquet").where("product_id IS NOT NULL")
    counts = Counter(r["product_id"] for r in lines.select("product_id").collect())
    total = sum(counts.values())
    top = {r["product_id"]: r["approx_lines"] for r in reports.approx_top_products(spark, folder).collect()}
    assert all(p in top for p, c in counts.items() if c >= 0.01 * total)
    assert all(counts[p] >= 0.005 * total and abs(top[p] - counts[p]) <= 0.001 * total for p in top)

    pct = {r["month"]: r for r in reports.approx_order_value_percentiles(spark, folder).collect()}
    values = {}
    parsed = reports._current_orders_parsed(spark, folder).where("order_date IS NOT NULL AND total_amount IS NOT NULL")
    for r in parsed.select(F.trunc("order_date", "month").cast("date").alias("m"), "total_amount").collect():
        values.setdefault(r["m"], []).append(r["total_amount"])
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        assert pct[month]["orders"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == pct[month][col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_csv_scan_renames_drifted_headers_and_rejects_headerless_files(spark, scratch):
    # Made-up drop file whose key and email headers drifted.
    cols = ["client_id" if c == "customer_id" else "e_mail" if c == "email" else c for c in CUSTOMERS.columns]
    with open(f"{scratch}/drift.csv", "w") as f:
        f.write(",".join(cols) + "\n")
        f.write("C7,Di,Fox,d@x.test,Lima,LM,Consumer,c7.csv,2024-01-03 00:00:00\n")
    got = csv_scan(spark, scratch, CUSTOMERS, {"client_id": "customer_id", "e_mail": "email"}).collect()
    assert [(r["customer_id"], r["email"]) for r in got] == [("C7", "d@x.test")]
    bare = f"{scratch}/bare"
    os.makedirs(bare)
    with open(f"{bare}/x.csv", "w") as f:
        f.write("C8,Ed,Oak,e@x.test,Rome,RM,Consumer,c8.csv,2024-01-03 00:00:00\n")
    with pytest.raises(Exception, match="without a header"):
        csv_scan(spark, bare, CUSTOMERS).collect()


def test_wide_table_is_the_same_when_customers_are_shuffled_and_salted(spark):
    frames = fixtures.frames(spark)
    facts = curated.fact_orders(frames["orders"], "b")
    lines = curated.fact_order_lines(frames["order_lines"], "b")
    payments = curated.fact_payments(frames["payments"], "b")
    products = curated.dim_products(frames["products"], "b")
    customers = curated.dim_customers(frames["customers"], "b")
    args = (facts, lines, products, customers, payments, "b")
    plain = gold.reporting_sales_wide(*args).drop("aggregation_timestamp")
    # Claim the dimensions are huge so neither is broadcast, and treat any
    # customer with two or more orders as hot.
    salted = gold.reporting_sales_wide(*args, hot_customer_rows=2, product_rows=10**9,
                                       customer_rows=10**9).drop("aggregation_timestamp")
    assert sorted(map(str, salted.collect())) == sorted(map(str, plain.collect()))
    assert plain.count() > 0
