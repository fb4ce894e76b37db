"""The run ledger: stage events and bookmarks, both append-only.

A stage writes a STARTED event, does its work, and then either a SUCCESS
event with the rows it wrote or a FAILED event with 0 rows and the error.
Its bookmark - the greatest ``landed_at`` it processed - is appended only
after its tables are written, and never moves backwards.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.plans.audit import INITIAL_BOOKMARK, execution_log, watermark_read
from tillroll.sources.schemas import BOOKMARKS, STAGE_EVENTS
from tillroll.sources.warehouse import Warehouse, literal_row, utc_now


@dataclass
class StageOutcome:
    """What a stage's work reports back: rows written and the greatest
    landing time processed (None when nothing was processed)."""

    rows: int
    processed_until: datetime | None


class AuditLog:
    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.spark = warehouse.spark
        self._current: dict[str, datetime] | None = None

    # -- ledger -------------------------------------------------------------
    def events(self) -> DataFrame:
        return self.wh.read_rows("system", "stage_events", STAGE_EVENTS)

    def bookmark_history(self) -> DataFrame:
        return self.wh.read_rows("system", "bookmarks", BOOKMARKS)

    def execution_log(self) -> DataFrame:
        """One row per stage execution (the pipeline_execution_log view)."""
        return execution_log(self.events())

    def bookmarks(self) -> DataFrame:
        """Current bookmark per stage (the pipeline_watermark view)."""
        return watermark_read(self.bookmark_history())

    def register_views(self) -> list[str]:
        """Expose the System zone for ad-hoc SQL: the raw ledger tables and
        their folded views, as temporary views named after them."""
        views = {
            "stage_events": self.events(),
            "bookmarks": self.bookmark_history(),
            "pipeline_execution_log": self.execution_log(),
            "pipeline_watermark": self.bookmarks(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)

    def _event(self, execution_id: str, batch_id: str, process: str, layer: str, status: str,
               rows: int | None, error: str | None) -> None:
        row = (execution_id, batch_id, process, layer, status, utc_now(), rows, error)
        self.wh.append_rows(literal_row(self.spark, STAGE_EVENTS, row), "system", "stage_events")

    def bookmark(self, process: str) -> datetime:
        """Current bookmark of a stage (read once, then kept by this object)."""
        if self._current is None:
            if not self.wh.path_exists(f"{self.wh.root}/system/bookmarks"):
                self._current = {}
            else:
                self._current = {r["process_name"]: r["last_processed_timestamp"]
                                 for r in self.bookmarks().collect()}
        return self._current.get(process) or INITIAL_BOOKMARK

    def advance_bookmark(self, process: str, until: datetime | None, batch_id: str) -> None:
        """Move a stage's bookmark forward to ``until``; no-op when nothing was
        processed or the bookmark is already later."""
        if until is None or until <= self.bookmark(process):
            return
        row = (process, until, batch_id, utc_now())
        self.wh.append_rows(literal_row(self.spark, BOOKMARKS, row), "system", "bookmarks")
        self._current[process] = until

    # -- running a stage ----------------------------------------------------
    def run_stage(self, process: str, layer: str, batch_id: str,
                  work: Callable[[], StageOutcome]) -> StageOutcome:
        """Run ``work`` as one audited stage execution.

        On failure the FAILED event (0 rows, the error text) is written, the
        bookmark is left unchanged and the error is re-raised."""
        execution_id = str(uuid.uuid4())
        self._event(execution_id, batch_id, process, layer, "STARTED", None, None)
        try:
            outcome = work()
        except Exception as exc:
            self._event(execution_id, batch_id, process, layer, "FAILED", 0, f"{type(exc).__name__}: {exc}")
            raise
        self.advance_bookmark(process, outcome.processed_until, batch_id)
        self._event(execution_id, batch_id, process, layer, "SUCCESS", outcome.rows, None)
        return outcome

    def succeeded(self, batch_id: str) -> set[str]:
        """Stages whose latest execution for ``batch_id`` succeeded."""
        log = self.execution_log().where(F.col("batch_id") == batch_id)
        latest = log.groupBy("process_name").agg(F.max(F.struct("start_time", "status")).alias("s"))
        return {r["process_name"] for r in latest.where(F.col("s.status") == "SUCCESS").collect()}
