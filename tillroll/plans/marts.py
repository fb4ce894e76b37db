"""Analytical marts over the Curated and Gold tables.

Each function takes DataFrames and returns a DataFrame; none collects data
to the driver.  Rankings use a per-partition top-n (``top_n``) or a
partition-offset numbering (``with_position``) rather than a global window.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import coerce_money, normalize_label
from tillroll.operators.dedup import latest_per_key
from tillroll.operators.joins import attach_scalar, join_dimension
from tillroll.operators.ordering import top_n, with_position
from tillroll.plans.gold import money_sum
from tillroll.sources.schemas import SUM_MONEY


def daily_sales_with_customers(fact_orders: DataFrame) -> DataFrame:
    """Per calendar day: total_sales, total_orders and distinct buying customers.

    Two-level aggregation: first per (day, customer) - which combines map-side
    and absorbs a hot day or a hot customer - then per day over those small
    partial rows.  This avoids the row expansion of a DISTINCT aggregate."""
    per_customer = (
        fact_orders.where(F.col("order_date").isNotNull())
        .groupBy(F.to_date("order_date").alias("date"), "customer_id")
        .agg(F.sum("total_amount").alias("_sales"), F.count("order_id").alias("_orders"))
    )
    return per_customer.groupBy("date").agg(
        F.coalesce(F.sum("_sales"), F.lit(0)).cast(SUM_MONEY).alias("total_sales"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.count("customer_id").alias("unique_customers"),
    )


def daily_unique_customers(fact_orders: DataFrame) -> DataFrame:
    """Daily sales with the number of distinct non-null customer ids per day."""
    return daily_sales_with_customers(fact_orders).select("date", "total_sales", "unique_customers")


def top_sales_days(fact_orders: DataFrame, n: int = 5) -> DataFrame:
    """The n days with the greatest total_sales (earlier date first on ties)."""
    daily = daily_sales_with_customers(fact_orders)
    return top_n(daily, [F.desc("total_sales"), F.asc("date")], n, "sales_rank").select(
        "date", "total_sales", "total_orders", "unique_customers", "sales_rank")


def daily_sales_series(sales_summary: DataFrame) -> DataFrame:
    """Date-ordered daily revenue with day_index; days without orders are absent."""
    return with_position(sales_summary.select("date", "total_sales"), [F.asc("date")], "day_index")


def product_category_performance(fact_order_lines: DataFrame, dim_products: DataFrame,
                                 dim_rows: int | None = None) -> DataFrame:
    """Revenue per (category, sub_category) from order lines joined to products.

    Lines are pre-aggregated per product before the join, so the join sees one
    row per product (a product on a large share of lines costs nothing extra)."""
    per_product = (fact_order_lines.where(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(F.sum("line_total").alias("_revenue")))
    joined = join_dimension(per_product, dim_products.select("product_id", "category", "sub_category"),
                            "product_id", "inner", dim_rows=dim_rows)
    return joined.groupBy("category", "sub_category").agg(
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(SUM_MONEY).alias("total_revenue"))


def category_ranking(category_performance: DataFrame) -> DataFrame:
    """Categories by revenue, highest first; ranks 1..n without gaps or ties."""
    order = [F.desc("total_revenue"), F.asc_nulls_last("category"), F.asc_nulls_last("sub_category")]
    return with_position(category_performance, order, "revenue_rank")


def brand_revenue(fact_order_lines: DataFrame, dim_products: DataFrame, dim_rows: int | None = None) -> DataFrame:
    """Lines, units and revenue per brand (null brand its own group)."""
    per_product = (fact_order_lines.where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"),
                        F.sum("line_total").alias("_revenue")))
    joined = join_dimension(per_product, dim_products.select("product_id", "brand"), "product_id", "inner",
                            dim_rows=dim_rows)
    return joined.groupBy("brand").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(SUM_MONEY).alias("total_revenue"))


def customer_churn_recency(customer_stats: DataFrame, as_of: date = date(2025, 1, 1),
                           threshold_days: int = 90) -> DataFrame:
    """Days since each customer's last order and whether that exceeds the threshold."""
    days = F.datediff(F.lit(as_of), F.to_date("last_order"))
    return customer_stats.select(
        "customer_id", "last_order", days.cast("int").alias("days_since_last_order"),
        (days > F.lit(threshold_days)).alias("at_risk"))


def customer_ltv_ranking(customer_stats: DataFrame, n: int = 100) -> DataFrame:
    """The n customers with the highest lifetime spend (customer_id breaks ties)."""
    cols = ["customer_id", "first_name", "last_name", "total_spend", "orders_count"]
    return top_n(customer_stats.select(*cols), [F.desc("total_spend"), F.asc("customer_id")], n,
                 "spend_rank")


def current_orders(orders: DataFrame) -> DataFrame:
    """The latest delivered row per order_id (restatements replace earlier rows)."""
    return latest_per_key(orders, "order_id", "landed_at")


def customer_rfm_scores(current_orders_parsed: DataFrame) -> DataFrame:
    """Score customers from 1 to 5 on last order time, number of orders and spend.

    A score is 1 plus the whole part of 5 L / N, with L customers of N strictly below.
    So it rises by one above each of four values, which stand at fixed places in the
    measure's sorted order."""
    scored = current_orders_parsed.where("customer_id IS NOT NULL AND order_date IS NOT NULL").groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.count("*").alias("orders"), money_sum("total_amount").alias("total_spend"))
    scores = {"recency_score": "last_order", "frequency_score": "orders", "spend_score": "total_spend"}
    for score, measure in scores.items():
        placed = with_position(scored, [F.asc(measure), F.asc("customer_id")], "_place")
        customers = placed.count()
        steps = placed.agg(*[F.max(F.when(F.col("_place") == -(-customers * k // 5), F.col(measure))).alias(f"_step{k}") for k in range(1, 5)])
        above = sum((F.when(F.col(measure) > F.col(f"_step{k}"), 1).otherwise(0) for k in range(1, 5)), F.lit(1))
        scored = attach_scalar(placed, steps).withColumn(score, above.cast("int")).drop("_place", *[f"_step{k}" for k in range(1, 5)])
    return scored.select("customer_id", "last_order", "orders", "total_spend", *scores)


def payment_method_mix(payments: DataFrame) -> DataFrame:
    """Payments and amounts per method, case and outer spaces merged."""
    amount = coerce_money("payment_amount")
    return (payments.select(normalize_label("payment_method").alias("method"), amount.alias("_amount"))
            .groupBy("method")
            .agg(F.count(F.lit(1)).alias("payments"), money_sum("_amount").alias("amount"),
                 F.count_if(F.col("_amount").isNull()).alias("unusable")))


def order_status_summary(current: DataFrame) -> DataFrame:
    """Current orders and their value per normalised status."""
    return (current.select(normalize_label("status").alias("status"), "total_amount")
            .groupBy("status")
            .agg(F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("total_amount")))


def monthly_sales_by_state(current_orders_parsed: DataFrame, current_customers: DataFrame,
                           dim_rows: int | None = None) -> DataFrame:
    """Monthly sales of current orders per customer state (current address).

    Orders are first reduced to (month, customer) totals, so the join with
    customers carries one row per customer and month and a hot customer is
    absorbed map-side."""
    per_customer = (
        current_orders_parsed.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(F.trunc("order_date", "month").cast("date").alias("month"), "customer_id")
        .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_sales"))
    )
    joined = join_dimension(per_customer, current_customers.select("customer_id", "state"),
                            "customer_id", "inner", dim_rows=dim_rows)
    return joined.groupBy("month", "state").agg(
        F.sum("_orders").cast("bigint").alias("orders"),
        F.coalesce(F.sum("_sales"), F.lit(0)).cast(SUM_MONEY).alias("total_sales"))


def new_customers_by_month(customer_stats: DataFrame) -> DataFrame:
    """Customers per month of their first order."""
    return (customer_stats.where(F.col("first_order").isNotNull())
            .groupBy(F.trunc("first_order", "month").cast("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_customers")))


def order_payment_balance(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Per current order: distinct payment rows, amount paid and the balance left.

    Payments are reduced to one row per order before the join, so the join is
    one-to-one on order_id; payments of unknown orders drop out."""
    paid = (payments.distinct()
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum(coerce_money("payment_amount")).alias("paid")))
    joined = current.select("order_id", "total_amount").join(paid, "order_id", "left")
    paid_total = F.coalesce(F.col("paid"), F.lit(0)).cast(SUM_MONEY)
    return joined.select(
        "order_id", "total_amount", F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments"),
        paid_total.alias("paid"), (F.col("total_amount") - paid_total).alias("balance"))


def approx_daily_unique_customers(fact_orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily sales with a HyperLogLog++ estimate of distinct customers per day."""
    return (fact_orders.where(F.col("order_date").isNotNull())
            .groupBy(F.to_date("order_date").alias("date"))
            .agg(money_sum("total_amount").alias("total_sales"),
                 F.approx_count_distinct("customer_id", rsd).alias("approx_unique_customers")))


def approx_order_value_percentiles(current_orders_parsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month of order time: exact order count and estimated median and p95 order value."""
    valid = current_orders_parsed.where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull())
    return (valid.groupBy(F.trunc("order_date", "month").cast("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.percentile_approx("total_amount", 0.5, accuracy).alias("p50"),
                 F.percentile_approx("total_amount", 0.95, accuracy).alias("p95")))


def approx_top_products(order_lines: DataFrame, min_share: float = 0.0075, tracked: int = 10_000) -> DataFrame:
    """Products carried by about ``min_share`` of order lines or more.

    A frequent-items sketch of ``tracked`` entries per task estimates the counts, so
    memory and shuffle do not grow with the catalog; at most ``1 / min_share``
    products can reach the share.  The threshold sits between the 0.5% share a
    product must exceed to be worth reporting and the 1% share that must always be
    reported; the sketch errs by far less than that."""
    top = F.expr(f"approx_top_k(product_id, {int(1 / min_share) + 1}, {tracked})")
    sketch = (order_lines.where(F.col("product_id").isNotNull())
              .agg(top.alias("top"), F.count("*").alias("_n")))
    return (sketch.select(F.explode("top").alias("top"), "_n")
            .select(F.col("top.item").alias("product_id"), F.col("top.count").alias("approx_lines"),
                    (F.col("top.count") / F.col("_n")).alias("share"))
            .where(F.col("share") >= min_share))


def returns_by_category(fact_order_lines: DataFrame, dim_products: DataFrame,
                        dim_rows: int | None = None) -> DataFrame:
    """Returned lines (negative quantity) per category and sub-category:
    lines, units returned and value returned.  Reduced per product before
    the join, like the revenue marts."""
    returns = fact_order_lines.where((F.col("quantity") < 0) & F.col("product_id").isNotNull())
    per_product = returns.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"), F.sum("line_total").alias("_value"))
    joined = join_dimension(per_product, dim_products.select("product_id", "category", "sub_category"),
                            "product_id", "inner", dim_rows=dim_rows)
    return joined.groupBy("category", "sub_category").agg(
        F.sum("_lines").cast("bigint").alias("return_lines"),
        (-F.coalesce(F.sum("_units"), F.lit(0))).cast("bigint").alias("units_returned"),
        F.coalesce(F.sum("_value"), F.lit(0)).cast(SUM_MONEY).alias("value_returned"))


def repeat_customers_by_cohort(customer_stats: DataFrame) -> DataFrame:
    """Per month of first order: customers won and how many of them ordered
    again on a later day."""
    won = customer_stats.where(F.col("first_order").isNotNull())
    again = F.to_date("last_order") > F.to_date("first_order")
    return (won.groupBy(F.trunc("first_order", "month").cast("date").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("customers"), F.count_if(again).alias("repeat_customers"))
            .withColumn("repeat_rate", F.round(F.col("repeat_customers") / F.col("customers"), 4)))


def basket_size_by_month(current_orders_parsed: DataFrame, fact_order_lines: DataFrame) -> DataFrame:
    """Per month of order time over current orders: orders, their lines and
    units, lines per order and mean order value.

    Lines are reduced to one row per order before the join, so the join is
    one-to-one on order_id; orders without lines count with zero lines."""
    per_order = (fact_order_lines.where(F.col("order_id").isNotNull()).groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units")))
    orders = current_orders_parsed.where(F.col("order_date").isNotNull()).select(
        "order_id", F.trunc("order_date", "month").cast("date").alias("month"), "total_amount")
    joined = orders.join(per_order, "order_id", "left")
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
        F.round(F.coalesce(F.sum("_lines"), F.lit(0)) / F.count(F.lit(1)), 4).alias("lines_per_order"),
        F.avg("total_amount").cast("decimal(22,6)").alias("mean_order_value"))


def payment_status_by_month(balance: DataFrame, current_orders_parsed: DataFrame) -> DataFrame:
    """Per month of order time: current orders that are unpaid (no payment
    row), underpaid, overpaid or settled, from the payment balance."""
    months = current_orders_parsed.where(F.col("order_date").isNotNull()).select(
        "order_id", F.trunc("order_date", "month").cast("date").alias("month"))
    joined = balance.join(months, "order_id", "inner")
    has_total = F.col("balance").isNotNull()
    paid_any = F.col("payments") > 0
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(~paid_any).alias("unpaid"),
        F.count_if(paid_any & has_total & (F.col("balance") > 0)).alias("underpaid"),
        F.count_if(paid_any & has_total & (F.col("balance") < 0)).alias("overpaid"),
        F.count_if(paid_any & has_total & (F.col("balance") == 0)).alias("settled"))
