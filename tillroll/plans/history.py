"""Reports over delivered versions: price periods, changed fields, discounts, refunds and shared baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_label
from tillroll.operators.joins import attach_scalar, hot_keys, join_dimension
from tillroll.plans.gold import money_sum

# Products of one order that one task pairs with others at a time.
BASKET_BLOCK = 1000
# Order lines whose products one task pairs, so that its pairs fit in memory however many lines there are.
PAIRED_LINES = 250_000


def _month(column: str) -> F.Column:
    return F.trunc(column, "month").cast("date").alias("month")


def product_price_history(products: DataFrame) -> DataFrame:
    """Each catalog revision with the period its price was current; the latest has no end."""
    revisions = products.groupBy("product_id", F.col("landed_at").alias("valid_from")).agg(
        F.max(F.struct("unit_price")).alias("revision"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return revisions.select("product_id", "revision.unit_price", "valid_from", following.alias("valid_to"))


def dimension_change_log(rows: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """One row per field that differs between neighbouring delivered versions of a key; a change to or from null counts."""
    versions = rows.where(F.col(key).isNotNull()).groupBy(key, "landed_at").agg(F.max(F.struct(*fields)).alias("new"))
    versions = versions.withColumn("old", F.lag("new").over(Window.partitionBy(key).orderBy("landed_at"))).where("old IS NOT NULL")
    changes = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"old.{f}").alias("old_value"), F.col(f"new.{f}").alias("new_value"))
                                  for f in fields])).alias("change")
    return (versions.select(key, F.col("landed_at").alias("changed_at"), changes).select(key, "changed_at", "change.*")
            .where("NOT old_value <=> new_value"))


def discounts_by_month(lines: DataFrame, current_orders_parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Per month and category, the value of order lines at the list price of their order time against what was charged.

    A product's catalog revisions travel as one sorted list, so lines meet their price in
    a plain key join, and later revisions never change earlier figures."""
    revisions = (products.groupBy("product_id", "landed_at").agg(F.max(F.struct("unit_price", "category")).alias("r"))
                 .groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct("landed_at", "r.unit_price", "r.category"))).alias("revisions")))
    sold = lines.where("product_id IS NOT NULL AND quantity IS NOT NULL AND line_total IS NOT NULL").select(
        "order_id", "product_id", "quantity", "line_total")
    times = current_orders_parsed.where("order_date IS NOT NULL").select("order_id", F.col("order_date").alias("order_time"))
    priced = join_dimension(sold.join(times, "order_id"), revisions, "product_id", hot=hot_keys(sold, "product_id"))
    current = F.try_element_at(F.filter("revisions", lambda r: r["landed_at"] <= F.col("order_time")), F.lit(-1))
    priced = priced.withColumn("price", current).where("price.unit_price IS NOT NULL")
    totals = priced.groupBy(_month("order_time"), F.col("price.category").alias("category")).agg(
        F.count("*").alias("lines"), F.sum(F.col("quantity") * F.col("price.unit_price")).cast("decimal(38,2)").alias("list_value"),
        money_sum("line_total").alias("charged"))
    return totals.withColumn("discount", (F.col("list_value") - F.col("charged")).cast("decimal(38,2)"))


def sales_restated_after_close(orders_parsed: DataFrame) -> DataFrame:
    """Orders and sales of every closed month as each later monthly report gave them.

    Reports are made on the first of a month from the rows landed before that day, with
    the latest version of each order.  A version counts from its first report to that of
    the next version; these changes are summed before they are carried on from report to
    report, so the work doesn't grow with the number of reports an order appears in."""
    next_month = F.add_months(F.trunc("landed_at", "month"), 1)
    versions = orders_parsed.groupBy("order_id", next_month.alias("reported_on")).agg(
        F.max(F.struct("landed_at", "order_date", "total_amount")).alias("v"))
    replaced_on = F.lead("reported_on").over(Window.partitionBy("order_id").orderBy("reported_on"))
    amount = F.coalesce("v.total_amount", F.lit(0))
    changes = F.array(F.struct(F.col("reported_on"), F.lit(1).alias("orders"), amount.alias("sales")),
                      F.struct(F.col("replaced_on").alias("reported_on"), F.lit(-1).alias("orders"), (-amount).alias("sales")))
    summed = (versions.withColumn("replaced_on", replaced_on).where("v.order_date IS NOT NULL")
              .select(_month("v.order_date"), F.explode(changes).alias("change")).where("change.reported_on IS NOT NULL")
              .groupBy("month", "change.reported_on").agg(F.sum("change.orders").alias("orders"), F.sum("change.sales").alias("sales")))
    last = orders_parsed.agg(F.add_months(F.trunc(F.max("landed_at"), "month"), 1).alias("last"))
    first = F.least(F.min("reported_on"), F.add_months("month", 1)).alias("first")
    reports = attach_scalar(summed.groupBy("month").agg(first), last).select(
        "month", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("reported_on"))
    so_far = Window.partitionBy("month").orderBy("reported_on").rowsBetween(Window.unboundedPreceding, 0)
    return (reports.join(summed, ["month", "reported_on"], "left")
            .select("month", "reported_on", F.sum("orders").over(so_far).alias("orders"),
                    F.sum("sales").over(so_far).cast("decimal(28,2)").alias("total_sales"))
            .where("orders > 0 AND reported_on > last_day(month)"))


def refund_summary(current_orders_parsed: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month, current orders returned, cancelled and sold, and their lines with a negative quantity."""
    orders = current_orders_parsed.where("order_date IS NOT NULL").select("order_id", _month("order_date"), "total_amount", F.coalesce(
        normalize_label("status"), F.lit("")).alias("status"))
    refunds = lines.where("quantity < 0").groupBy("order_id").agg(F.count("*").alias("refund_lines"), F.sum("line_total").alias("refund_value"))
    kinds = {"returned": F.col("status") == "returned", "cancelled": F.col("status") == "cancelled",
             "sales": ~F.col("status").isin("returned", "cancelled")}
    figures = []
    for kind, fits in kinds.items():
        figures += [F.count_if(fits).alias(f"{kind}_orders"), money_sum(F.when(fits, F.col("total_amount"))).alias(f"{kind}_value")]
    return orders.join(refunds, "order_id", "left").groupBy("month").agg(
        *figures, F.coalesce(F.sum("refund_lines"), F.lit(0)).alias("refund_lines"), money_sum("refund_value").alias("refund_value"))


def products_bought_together(lines: DataFrame, basket_block: int = BASKET_BLOCK) -> DataFrame:
    """For each pair of products in a common order, how many orders hold both, and the lift over chance.

    The products of very large orders are dealt over blocks, each paired with all others
    in a task of its own.  Products bring their order counts along, so that the pairs, by
    far the most rows, are grouped once and joined with nothing."""
    baskets = lines.where("product_id IS NOT NULL").select("order_id", "product_id").distinct()
    sizes = baskets.groupBy("order_id").agg(F.ceil(F.count("*") / basket_block).alias("blocks"))
    counted = baskets.join(baskets.groupBy("product_id").agg(F.count("*").alias("orders")), "product_id")
    dealt = counted.join(sizes.where("blocks > 1"), "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    first = dealt.select("order_id", F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"),
                         F.pmod(F.xxhash64("product_id"), "blocks").alias("block"))
    second = dealt.select("order_id", F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"),
                          F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    tasks = max(int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-lines.count() // PAIRED_LINES))
    first, second = (side.repartition(tasks, "order_id", "block") for side in (first, second))
    pairs = (first.join(second, ["order_id", "block"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("orders_together"), F.max("orders_a").alias("orders_a"), F.max("orders_b").alias("orders_b")))
    lift = F.col("orders_together").cast("double") * F.col("all_orders") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    total = sizes.agg(F.count("*").alias("all_orders"))
    return attach_scalar(pairs, total).select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
