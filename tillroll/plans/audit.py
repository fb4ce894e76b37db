"""Reports over the stage event ledger and the bookmark history.

The ledger is append-only: each stage execution writes a STARTED event and,
when it ends, a SUCCESS or FAILED event.  ``execution_log`` folds it into one
row per execution.  Bookmarks are appended too; the latest row per process
is current.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.time import ntz
from tillroll.operators.dedup import latest_per_key
from tillroll.operators.ordering import top_n
from tillroll.sources.schemas import STAGES

INITIAL_BOOKMARK = datetime(1900, 1, 1)
END_STATUSES = ["SUCCESS", "FAILED"]


def execution_log(events: DataFrame) -> DataFrame:
    """One row per execution_id with its start, end, outcome, rows and error.

    A single grouped aggregate, so exact copy events collapse: batch_id,
    process_name and layer come from the execution's earliest event (its
    STARTED event), start_time is the earliest STARTED time, and the end
    columns come from the latest SUCCESS/FAILED event; an execution without
    one keeps status STARTED."""
    is_end = F.col("status").isin(END_STATUSES)
    end_event = F.when(is_end, F.struct("event_time", "status", "rows_processed", "error_message"))
    folded = events.groupBy("execution_id").agg(
        F.min(F.struct("event_time", "batch_id", "process_name", "layer")).alias("_first"),
        F.min(F.when(F.col("status") == "STARTED", F.col("event_time"))).alias("start_time"),
        F.max(end_event).alias("_end"),
    )
    return folded.select(
        "execution_id", F.col("_first.batch_id").alias("batch_id"),
        F.col("_first.process_name").alias("process_name"), F.col("_first.layer").alias("layer"),
        F.coalesce(F.col("_end.status"), F.lit("STARTED")).alias("status"),
        F.col("start_time").cast("timestamp_ntz").alias("start_time"),
        F.col("_end.event_time").cast("timestamp_ntz").alias("end_time"),
        F.col("_end.rows_processed").cast("bigint").alias("rows_processed"),
        F.col("_end.error_message").alias("error_message"),
    )


def recent_stage_runs(log: DataFrame, n: int = 5) -> DataFrame:
    """The n most recently started executions (execution_id breaks ties)."""
    cols = ["execution_id", "process_name", "status", "rows_processed", "start_time"]
    return top_n(log.select(*cols), [F.desc_nulls_last("start_time"), F.asc("execution_id")], n, "run_rank")


def stage_health_summary(log: DataFrame) -> DataFrame:
    """Per stage: executions by outcome, mean duration and rows of successful runs."""
    seconds = F.timestamp_diff("MICROSECOND", F.col("start_time"), F.col("end_time")) / 1e6
    return log.groupBy("process_name").agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_if(F.col("status") == "SUCCESS").alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "STARTED").alias("unfinished"),
        F.avg(F.when(F.col("end_time").isNotNull(), seconds)).alias("mean_seconds"),
        F.coalesce(F.sum(F.when(F.col("status") == "SUCCESS", F.col("rows_processed"))), F.lit(0))
        .cast("bigint").alias("rows_succeeded"),
    )


def stage_frame(spark) -> DataFrame:
    """The four stages and their layers."""
    return spark.createDataFrame(STAGES, "process_name string, layer string")


def watermark_read(bookmarks: DataFrame) -> DataFrame:
    """Current bookmark of each of the four stages, 1900-01-01 where none is set."""
    latest = latest_per_key(bookmarks.select("process_name", "last_processed_timestamp", "last_batch_id",
                                             "updated_at"), "process_name", "updated_at")
    stages = stage_frame(bookmarks.sparkSession).select("process_name")
    return stages.join(latest, "process_name", "left").select(
        "process_name",
        F.coalesce(F.col("last_processed_timestamp"), ntz(INITIAL_BOOKMARK))
        .alias("last_processed_timestamp"),
        "last_batch_id",
    )
