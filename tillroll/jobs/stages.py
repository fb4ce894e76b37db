"""The four audited stages and the runs that chain them.

* ``extract_to_raw``  - every source row as delivered, plus lineage columns.
* ``load_dimensions`` - dim_customers and dim_products, first delivered row per key.
* ``load_facts``      - fact_orders (dates parsed), fact_order_lines, fact_payments.
* ``aggregate_gold``  - sales_summary_daily, reporting_sales_wide, reporting_customer_stats.

``full_run`` chains them under one batch id and stops at the first failure;
``incremental_run`` processes the landing days after the bookmark, merging
each run into Curated and Gold by key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.time import ntz
from tillroll.jobs.audit_log import AuditLog, StageOutcome
from tillroll.operators import merge
from tillroll.operators.dedup import latest_per_key
from tillroll.plans import curated, gold, incremental
from tillroll.plans.audit import INITIAL_BOOKMARK
from tillroll.sources.schemas import STAGES
from tillroll.sources.warehouse import Warehouse, utc_now

RAW_TABLES = ["customers", "orders", "order_lines", "payments", "products"]
CURATED_TABLES = ["dim_customers", "dim_products", "fact_orders", "fact_order_lines", "fact_payments"]
GOLD_TABLES = ["sales_summary_daily", "reporting_sales_wide", "reporting_customer_stats"]
LAYERS = dict(STAGES)
SOURCE_SYSTEM = "CSV_Source"


@dataclass
class RunContext:
    """One run: where it writes, its batch id and its fixed run time."""

    warehouse: Warehouse
    batch_id: str
    run_ts: datetime = field(default_factory=utc_now)
    _audit: AuditLog | None = None

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    @property
    def audit(self) -> AuditLog:
        if self._audit is None:
            self._audit = AuditLog(self.warehouse)
        return self._audit


@dataclass
class StageReport:
    """Tables a stage wrote with their row counts, and sources it skipped."""

    process_name: str
    tables: list[tuple[str, int]] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)

    def to_frame(self, spark: SparkSession, batch_id: str) -> DataFrame:
        rows = [(name, n, batch_id) for name, n in self.tables]
        return spark.createDataFrame(rows, "table_name string, row_count bigint, batch_id string")


def in_parallel(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent table writes as concurrent Spark jobs (the scheduler
    shares the cluster between them); the first error is raised."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def _later(a: datetime | None, b: datetime | None) -> datetime | None:
    return b if a is None else a if b is None else max(a, b)


def max_landed(frames: Sequence[DataFrame]) -> datetime | None:
    """Greatest landing time over some inputs (one small aggregate)."""
    out = None
    for df in frames:
        out = _later(out, df.agg(F.max("landed_at")).first()[0])
    return out


def recorded_max_landed(wh: Warehouse, zone: str, tables: Sequence[str]) -> datetime | None:
    """Greatest landing time of some tables, as recorded when they were written."""
    out = None
    for t in tables:
        info = wh.info(zone, t)
        out = _later(out, info.max_landed_at if info else None)
    return out


def with_lineage(df: DataFrame, ctx: RunContext) -> DataFrame:
    """Raw lineage columns: ingestion time, batch, source system, source file."""
    return df.withColumns({
        "ingestion_timestamp": ntz(ctx.run_ts),
        "batch_id": F.lit(ctx.batch_id),
        "source_system": F.lit(SOURCE_SYSTEM),
        "source_filename": F.col("file_name"),
    })


# -- stages -------------------------------------------------------------------

def extract_to_raw(ctx: RunContext, sources) -> StageReport:
    """Load every source into its Raw table, replacing earlier contents.

    A source that is missing is skipped and reported; the stage still succeeds."""
    report = StageReport("Extract_Source_to_Raw")

    def work() -> StageOutcome:
        frames = {}
        for name in RAW_TABLES:
            df = sources.read(name)
            if df is None:
                report.skipped.append(name)
            else:
                frames[name] = with_lineage(df, ctx)
        return _write_all(ctx, report, "raw", frames, one_batch=True)

    ctx.audit.run_stage(report.process_name, "Raw", ctx.batch_id, work)
    return report


def _write_all(ctx: RunContext, report: StageReport, zone: str, frames: dict[str, DataFrame],
               replace: bool = True, until: datetime | None = None, one_batch: bool = False) -> StageOutcome:
    """Write a stage's tables concurrently and record them with one append.

    ``until`` is the greatest landing time that tables without one of their own reflect;
    ``one_batch`` says that no row is of an earlier batch."""
    wh = ctx.warehouse

    def writer(name: str, df: DataFrame):
        if replace:
            return lambda: wh.replace(df, zone, name, ctx.batch_id, until, one_batch)
        return lambda: wh.append_batch(df, zone, name, ctx.batch_id)

    with wh.recording_together():
        results = in_parallel({name: writer(name, df) for name, df in frames.items()})
    total = 0
    for name in frames:
        res = results[name]
        report.tables.append((name, res.rows))
        total += res.rows
        until = _later(until, res.max_landed_at)
    return StageOutcome(total, until)


def _raw_rows(wh: Warehouse, name: str, only: str | None) -> DataFrame:
    rows = wh.read("raw", name)
    return rows if only is None else rows.where(only)


def load_dimensions(ctx: RunContext, only: str | None = None) -> StageReport:
    """Build dim_customers and dim_products from Raw (first delivered row per key).

    ``only`` is a SQL condition that Raw rows must meet."""
    report = StageReport("Load_Dimensions")

    def work() -> StageOutcome:
        wh = ctx.warehouse
        raw_c, raw_p = _raw_rows(wh, "customers", only), _raw_rows(wh, "products", only)
        dims = {
            "dim_customers": curated.dim_customers(raw_c, ctx.batch_id, ctx.run_ts, True, keep_landed_at=True),
            "dim_products": curated.dim_products(raw_p, ctx.batch_id, ctx.run_ts, True, keep_landed_at=True),
        }
        outcome = _write_all(ctx, report, "curated", dims)
        return StageOutcome(outcome.rows, recorded_max_landed(wh, "raw", ["customers", "products"]))

    ctx.audit.run_stage(report.process_name, "Curated", ctx.batch_id, work)
    return report


def load_facts(ctx: RunContext, only: str | None = None) -> StageReport:
    """Build the three fact tables from Raw; an unparseable order date fails the stage.

    ``only`` is a SQL condition that Raw rows must meet."""
    report = StageReport("Load_Facts")

    def work() -> StageOutcome:
        wh = ctx.warehouse
        facts = {
            "fact_orders": curated.fact_orders(_raw_rows(wh, "orders", only), ctx.batch_id, ctx.run_ts, True),
            "fact_order_lines": curated.fact_order_lines(_raw_rows(wh, "order_lines", only), ctx.batch_id,
                                                         ctx.run_ts, True),
            "fact_payments": curated.fact_payments(_raw_rows(wh, "payments", only), ctx.batch_id, ctx.run_ts, True),
        }
        return _write_all(ctx, report, "curated", facts, one_batch=True)

    ctx.audit.run_stage(report.process_name, "Curated", ctx.batch_id, work)
    return report


def gold_tables(wh: Warehouse, batch_id: str, run_ts: datetime) -> dict[str, DataFrame]:
    """The three Gold tables over the current Curated tables."""
    orders = wh.read("curated", "fact_orders")
    lines = wh.read("curated", "fact_order_lines")
    payments = wh.read("curated", "fact_payments")
    dim_c = wh.read("curated", "dim_customers")
    dim_p = wh.read("curated", "dim_products")
    sizes = {"product_rows": _rows(wh, "dim_products"), "customer_rows": _rows(wh, "dim_customers")}
    return {
        "sales_summary_daily": gold.sales_summary_daily(orders, batch_id, run_ts),
        "reporting_sales_wide": gold.reporting_sales_wide(orders, lines, dim_p, dim_c, payments, batch_id, run_ts,
                                                          **sizes),
        "reporting_customer_stats": gold.reporting_customer_stats(orders, dim_c, batch_id, run_ts,
                                                                  customer_rows=sizes["customer_rows"]),
    }


def _rows(wh: Warehouse, table: str) -> int | None:
    info = wh.info("curated", table)
    return info.rows if info else None


def aggregate_gold(ctx: RunContext, tables: Sequence[str] = tuple(GOLD_TABLES)) -> StageReport:
    """Build and write the Gold tables from Curated."""
    report = StageReport("Aggregate_Gold")

    def work() -> StageOutcome:
        wh = ctx.warehouse
        built = gold_tables(wh, ctx.batch_id, ctx.run_ts)
        outcome = _write_all(ctx, report, "gold", {name: built[name] for name in tables})
        return StageOutcome(outcome.rows, recorded_max_landed(wh, "curated", ["fact_orders"]))

    ctx.audit.run_stage(report.process_name, "Gold", ctx.batch_id, work)
    return report


# -- runs ---------------------------------------------------------------------

def run_log(audit: AuditLog, batch_id: str) -> DataFrame:
    """The run's execution log: the latest execution of each stage in the batch."""
    log = audit.execution_log().where(F.col("batch_id") == batch_id)
    latest = latest_per_key(log.select("process_name", "layer", "status", "rows_processed", "batch_id",
                                       "start_time"), "process_name", "start_time")
    return latest.select("process_name", "layer", "status", "rows_processed", "batch_id")


def full_run(ctx: RunContext, sources, resume: bool = False) -> DataFrame:
    """Raw, dimensions, facts and Gold in order under one batch id.

    Each stage is logged; the first failure is logged as FAILED, keeps the
    tables already written and that stage's bookmark, and is re-raised.  With
    ``resume`` the stages that already succeeded for this batch id are not run
    again; every stage replaces its tables, so a rerun never loads rows twice."""
    audit = ctx.audit
    done = audit.succeeded(ctx.batch_id) if resume else set()
    steps = [
        ("Extract_Source_to_Raw", lambda: extract_to_raw(ctx, sources)),
        ("Load_Dimensions", lambda: load_dimensions(ctx)),
        ("Load_Facts", lambda: load_facts(ctx)),
        ("Aggregate_Gold", lambda: aggregate_gold(ctx)),
    ]
    for process, step in steps:
        if process not in done:
            step()
    return run_log(audit, ctx.batch_id)


# -- incremental --------------------------------------------------------------

def pending_days(frames: dict[str, DataFrame], since: datetime) -> list[date]:
    """Landing days with rows after the bookmark, in order (one row per day)."""
    days = None
    for df in frames.values():
        d = df.where(F.col("landed_at") > ntz(since)) \
            .select(F.to_date("landed_at").alias("day")).distinct()
        days = d if days is None else days.unionByName(d)
    if days is None:
        return []
    return sorted(r["day"] for r in days.distinct().collect())


def _window(df: DataFrame, lower: datetime, upper: datetime) -> DataFrame:
    ts = F.col("landed_at")
    return df.where((ts > ntz(lower)) & (ts < ntz(upper)))


def incremental_increment(ctx: RunContext, frames: dict[str, DataFrame], lower: datetime, upper: datetime,
                          refresh_reports: bool) -> None:
    """One incremental run over rows landed in (lower, upper)."""
    wh, audit = ctx.warehouse, ctx.audit

    def raw_work() -> StageOutcome:
        report = StageReport("Extract_Source_to_Raw")
        frames_now = {name: with_lineage(_window(df, lower, upper), ctx).drop("batch_id")
                      for name, df in frames.items()}
        wrote = {}
        with wh.recording_together():
            results = in_parallel({name: (lambda n=name, d=df: wh.append_batch(d, "raw", n, ctx.batch_id))
                                   for name, df in frames_now.items()})
        total, until = 0, None
        for name, res in results.items():
            wrote[name] = res.rows
            total += res.rows
            until = _later(until, res.max_landed_at)
        report.tables.extend(wrote.items())
        return StageOutcome(total, until)

    def pending_rows(name: str, since: datetime) -> DataFrame:
        """Raw rows not merged yet, those of an earlier run that stopped too."""
        ts = F.col("landed_at")
        return wh.read("raw", name).where((ts > ntz(since)) & (ts < ntz(upper)))

    def pending_facts(name: str, fact: str) -> DataFrame:
        """Raw rows landed after the newest row of their own fact table: one table's
        progress says nothing about another's."""
        return pending_rows(name, recorded_max_landed(wh, "curated", [fact]) or INITIAL_BOOKMARK)

    def dims_work() -> StageOutcome:
        new_dims = {}
        for dim, raw, key in (("dim_customers", "customers", "customer_id"),
                              ("dim_products", "products", "product_id")):
            if raw not in frames:
                continue
            current = wh.read_optional("curated", dim)
            if merge.holds_latest(current, key):
                rows = _dim_rows(pending_rows(raw, audit.bookmark("Load_Dimensions")), dim, ctx)
                merged = merge.scd1_merge(current, rows.select(*current.columns), key)
            else:
                # A full load keeps the first delivered rows, so the latest come from all of Raw.
                rows = _dim_rows(pending_rows(raw, INITIAL_BOOKMARK), dim, ctx)
                merged = latest_per_key(rows.where(F.col(key).isNotNull()), key, "landed_at")
            new_dims[dim] = merge.marked_latest(merged, key)
        outcome = _write_all(ctx, StageReport("Load_Dimensions"), "curated", new_dims)
        return StageOutcome(outcome.rows, recorded_max_landed(wh, "raw", ["customers", "products"]))

    def facts_work() -> StageOutcome:
        delta = curated.fact_orders(pending_facts("orders", "fact_orders"), ctx.batch_id, ctx.run_ts, True)
        current = wh.read_optional("curated", "fact_orders")
        if current is not None:
            _upsert_state["before"] = current
            _upsert_state["before_batch"] = wh.info("curated", "fact_orders").batch_id
        _upsert_state["delta"] = delta
        new_orders = merge.marked_latest(
            merge.upsert_by_key(current if current is not None else delta.limit(0), delta, "order_id"), "order_id")
        # Lines and payments keep the Raw batch they landed in as their
        # partition, so re-running a batch replaces rather than repeats them.
        appended = {}
        for fact, raw, builder in (("fact_order_lines", "order_lines", curated.fact_order_lines),
                                   ("fact_payments", "payments", curated.fact_payments)):
            if raw in frames:
                rows = pending_facts(raw, fact).withColumnRenamed("batch_id", "landed_batch")
                appended[fact] = (builder(rows, ctx.batch_id, ctx.run_ts, True, carry=("landed_batch",))
                                  .drop("batch_id").withColumnRenamed("landed_batch", "batch_id"))
        with wh.recording_together():
            tasks = {"fact_orders": lambda: wh.replace(new_orders, "curated", "fact_orders", ctx.batch_id)}
            tasks.update({fact: (lambda f=fact, d=df: wh.append_batches(d, "curated", f, ctx.batch_id))
                          for fact, df in appended.items()})
            results = in_parallel(tasks)
        total = sum(r.rows for r in results.values())
        return StageOutcome(total, recorded_max_landed(wh, "raw", ["orders", "order_lines", "payments"]))

    def gold_work() -> StageOutcome:
        current_orders = wh.read("curated", "fact_orders")
        summary = wh.read_optional("gold", "sales_summary_daily")
        summary_info = wh.info("gold", "sales_summary_daily")
        # The summary can be refreshed by period only if it was built from the
        # very fact_orders version this run merged into; after an earlier run
        # failed between its fact and Gold stages it is recomputed in full, and so
        # is one over a full load, which counts every delivered version of an order.
        in_step = (summary_info is not None and merge.holds_latest(_upsert_state.get("before"), "order_id")
                   and summary_info.batch_id == _upsert_state.get("before_batch"))
        if summary is None or not in_step:
            new_summary = gold.sales_summary_daily(current_orders, ctx.batch_id, ctx.run_ts)
        else:
            # Untouched days keep their rows, stamps included; recomputed days
            # are stamped with this run.
            refreshed, _ = incremental.refresh_gold_period(summary, _upsert_state["before"], _upsert_state["delta"])
            new_summary = refreshed.withColumns({
                "date": F.col("order_date"),
                "batch_id": F.coalesce(F.col("batch_id"), F.lit(ctx.batch_id)),
                "aggregation_timestamp": F.coalesce(F.col("aggregation_timestamp"),
                                                    ntz(ctx.run_ts))})
        tables = {"sales_summary_daily": new_summary}
        if refresh_reports:
            built = gold_tables(wh, ctx.batch_id, ctx.run_ts)
            tables["reporting_customer_stats"] = built["reporting_customer_stats"]
            refreshed_wide = _refreshed_wide(ctx, upper)
            tables["reporting_sales_wide"] = merge.marked_latest(
                built["reporting_sales_wide"] if refreshed_wide is None else refreshed_wide, "order_id")
        outcome = _write_all(ctx, StageReport("Aggregate_Gold"), "gold", tables,
                             until=recorded_max_landed(wh, "raw", RAW_TABLES))
        return StageOutcome(outcome.rows, recorded_max_landed(wh, "raw", ["orders"]))

    _upsert_state: dict[str, DataFrame] = {}
    audit.run_stage("Extract_Source_to_Raw", "Raw", ctx.batch_id, raw_work)
    audit.run_stage("Load_Dimensions", "Curated", ctx.batch_id, dims_work)
    audit.run_stage("Load_Facts", "Curated", ctx.batch_id, facts_work)
    audit.run_stage("Aggregate_Gold", "Gold", ctx.batch_id, gold_work)


def _refreshed_wide(ctx: RunContext, upper: datetime) -> DataFrame | None:
    """The wide table brought up to date with the Raw rows landed since it was built;
    None if it was not built over current data or a source has never been loaded."""
    wh = ctx.warehouse
    info, wide = wh.info("gold", "reporting_sales_wide"), wh.read_optional("gold", "reporting_sales_wide")
    changed = {name: wh.read_optional("raw", name) for name in RAW_TABLES}
    if not merge.holds_latest(wide, "order_id") or info.max_landed_at is None or None in changed.values():
        return None
    changed = {name: _window(rows, info.max_landed_at, upper) for name, rows in changed.items()}
    facts = [wh.read("curated", name) for name in ("fact_orders", "fact_order_lines", "dim_products", "dim_customers", "fact_payments")]
    return gold.refreshed_sales_wide(wide, changed, *facts, ctx.batch_id, ctx.run_ts, product_rows=_rows(wh, "dim_products"),
                                     customer_rows=_rows(wh, "dim_customers"))


def _dim_rows(changes: DataFrame, dim: str, ctx: RunContext) -> DataFrame:
    """Raw dimension rows shaped like the dimension table (no dedup)."""
    cols = curated.DIM_CUSTOMER_COLUMNS if dim == "dim_customers" else curated.DIM_PRODUCT_COLUMNS
    stamped = changes.select(*[c for c in cols if c in changes.columns], "landed_at").withColumns({
        "batch_id": F.lit(ctx.batch_id),
        "transformation_timestamp": ntz(ctx.run_ts)})
    if dim == "dim_customers":
        stamped = stamped.withColumn("process_name", F.lit("Load_Dimensions"))
        tail = ["batch_id", "process_name", "transformation_timestamp", "landed_at"]
    else:
        tail = ["batch_id", "transformation_timestamp", "landed_at"]
    return stamped.select(*[c for c in cols if c in changes.columns], *tail)


def _last_run_finished(audit: AuditLog) -> bool:
    """Whether every stage of the most recently started batch has succeeded."""
    last = audit.events().agg(F.max_by("batch_id", "event_time")).first()[0]
    return last is None or set(LAYERS) <= audit.succeeded(last)


def incremental_run(spark: SparkSession, sources, warehouse: Warehouse, days_per_run: int = 1,
                    batch_prefix: str = "inc", refresh_reports: bool = True) -> DataFrame:
    """Process the landing days after the Raw bookmark in day order.

    Rows are grouped by landing day; ``days_per_run`` consecutive days are
    processed as one audited run (1 = one run per landing day).  Each run
    appends its Raw rows (replay-safe per batch), merges dimensions Type 1 and
    order facts by key (latest landed row wins), appends its lines and
    payments once, refreshes the touched days of the daily summary and then
    advances the bookmarks.  Without new days it finishes a last run that
    failed, and brings tables of a full load to the latest delivered rows.  The end state does not depend on how the days are grouped.  Returns the final daily summary."""
    frames = {n: df for n in RAW_TABLES if (df := sources.read(n)) is not None}
    since = AuditLog(warehouse).bookmark("Extract_Source_to_Raw")
    days = pending_days(frames, since)
    ends = [datetime.combine(days[min(i + days_per_run, len(days)) - 1] + timedelta(days=1), datetime.min.time())
            for i in range(0, len(days), days_per_run)]
    loaded = warehouse.read_optional("curated", "fact_orders")
    if not ends and (not _last_run_finished(AuditLog(warehouse))
                     or loaded is not None and not merge.holds_latest(loaded, "order_id")):
        ends = [since + timedelta(microseconds=1)]
    for upper in ends:
        # A batch is named by the bookmark it starts from: a retry replaces its own
        # rows, and a later run on the same landing day adds to them.
        lower = AuditLog(warehouse).bookmark("Extract_Source_to_Raw")
        ctx = RunContext(warehouse, f"{batch_prefix}-{lower:%Y%m%dT%H%M%S%f}")
        incremental_increment(ctx, frames, lower, upper, refresh_reports and upper == ends[-1])
    summary = warehouse.read("gold", "sales_summary_daily")
    return summary.select("order_date", "total_sales", "total_orders")


def load_fact_delta(ctx: RunContext, orders: DataFrame) -> StageReport:
    """Merge the order rows landed after the Load_Facts bookmark into fact_orders.

    The bookmark moves to the greatest landing time merged, and only after
    fact_orders is written; an empty delta leaves it where it was."""
    report = StageReport("Load_Facts")
    audit = ctx.audit
    since = audit.bookmark("Load_Facts")

    def work() -> StageOutcome:
        wh = ctx.warehouse
        delta = curated.fact_orders(incremental.delta_extract(orders, since), ctx.batch_id, ctx.run_ts, True)
        current = wh.read_optional("curated", "fact_orders")
        merged = merge.upsert_by_key(current if current is not None else delta.limit(0), delta, "order_id")
        res = wh.replace(merged, "curated", "fact_orders", ctx.batch_id)
        report.tables.append(("fact_orders", res.rows))
        return StageOutcome(res.rows, max_landed([delta]))

    audit.run_stage(report.process_name, LAYERS[report.process_name], ctx.batch_id, work)
    return report
