"""The zone warehouse: Raw, Curated, Gold and System tables as Parquet.

Layout under one root folder::

    {root}/{zone}/{table}/v-{stamp}-{id}/   one version per replace
    {root}/system/table_versions/          which folder holds each table now, and its schema

Plain Parquet has no MERGE and a folder must not be overwritten while it is
read, so replacing a table writes a new version folder and then appends one
row to ``table_versions``; readers take the latest row per table.  A failed
write therefore never damages the current version.  Appends go to one folder
partitioned by ``batch_id`` with dynamic partition overwrite, so writing the
same batch again replaces that batch instead of adding it twice.
"""

from __future__ import annotations

import json
import threading
import uuid
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.time import ntz

ZONES = ["raw", "curated", "gold", "system"]

_VERSIONS = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("max_landed_at", T.TimestampNTZType()),
    T.StructField("written_at", T.TimestampNTZType()),
    T.StructField("schema", T.StringType()),
])

# Curated tables that runs append to; so do they to all Raw tables.
_GROWING_FACTS = ("fact_order_lines", "fact_payments")


def grows_by_batch(zone: str, table: str) -> bool:
    return zone == "raw" or table in _GROWING_FACTS


def utc_now() -> datetime:
    """Zone-less wall-clock time in UTC."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def literal_row(spark: SparkSession, schema: T.StructType, values: tuple) -> DataFrame:
    """A one-row DataFrame of literals in one partition, built on the JVM side."""
    def literal(v, f: T.StructField):
        if isinstance(v, datetime):
            return ntz(v).cast(f.dataType).alias(f.name)
        return F.lit(v).cast(f.dataType).alias(f.name)

    return spark.range(0, 1, 1, 1).select(*[literal(v, f) for v, f in zip(values, schema.fields)])


@dataclass
class WriteResult:
    path: str
    rows: int | None
    max_landed_at: datetime | None
    batch_id: str | None = None
    schema: str | None = None


class Warehouse:
    """Tables of the four zones under ``root`` (a folder every executor can reach)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[tuple[str, str], WriteResult] | None = None
        self._pending: list[tuple] | None = None
        self._lock = threading.Lock()

    def path_exists(self, path: str) -> bool:
        """Whether a file or folder exists, asked of the Hadoop file system."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        return hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)

    # -- locations ----------------------------------------------------------
    def _versions_path(self) -> str:
        return f"{self.root}/system/table_versions"

    def versions(self) -> DataFrame:
        """Latest location of every table (one row per zone and table)."""
        if not self.path_exists(self._versions_path()):
            return self.spark.createDataFrame([], _VERSIONS)
        log = self.spark.read.schema(_VERSIONS).parquet(self._versions_path())
        latest = log.groupBy("zone", "table_name").agg(
            F.max(F.struct("written_at", "path", "batch_id", "rows", "max_landed_at", "schema")).alias("v"))
        return latest.select("zone", "table_name", "v.path", "v.batch_id", "v.rows", "v.max_landed_at",
                             "v.written_at", "v.schema")

    def location(self, zone: str, table: str) -> str | None:
        """Folder of a table's current version (looked up once per Warehouse
        object, then kept up to date by its own writes)."""
        info = self.info(zone, table)
        return info.path if info else None

    def info(self, zone: str, table: str) -> WriteResult | None:
        """Location, row count and greatest landing time of a table's current
        version, as recorded when it was written (no scan)."""
        if self._tables is None:
            if not self.path_exists(self._versions_path()):
                self._tables = {}
            else:
                self._tables = {(r["zone"], r["table_name"]): WriteResult(r["path"], r["rows"],
                                                                          r["max_landed_at"], r["batch_id"], r["schema"])
                                for r in self.versions().collect()}
        return self._tables.get((zone, table))

    def _record(self, zone: str, table: str, result: WriteResult, batch_id: str) -> None:
        row = (zone, table, result.path, batch_id, result.rows, result.max_landed_at, utc_now(), result.schema)
        with self._lock:
            if self._tables is not None:
                self._tables[(zone, table)] = WriteResult(result.path, result.rows, result.max_landed_at, batch_id,
                                                            result.schema)
            if self._pending is not None:
                self._pending.append(row)
                return
        self._append_versions([row])

    def _append_versions(self, rows: list[tuple]) -> None:
        if not rows:
            return
        frame = literal_row(self.spark, _VERSIONS, rows[0])
        for row in rows[1:]:
            frame = frame.unionByName(literal_row(self.spark, _VERSIONS, row))
        self.spark.sparkContext.setJobDescription("record table versions")
        frame.coalesce(1).write.mode("append").parquet(self._versions_path())

    @contextmanager
    def recording_together(self):
        """Record the versions written inside the block with one append when it
        ends - also when it ends with an error, so tables already written stay
        current as they would one by one."""
        self.info("raw", "")  # load the current locations before writes start
        self._pending = []
        try:
            yield self
        finally:
            rows, self._pending = self._pending, None
            self._append_versions(rows)

    # -- reads --------------------------------------------------------------
    def exists(self, zone: str, table: str) -> bool:
        return self.location(zone, table) is not None

    def read(self, zone: str, table: str) -> DataFrame:
        df = self.read_optional(zone, table)
        if df is None:
            raise FileNotFoundError(f"table {zone}.{table} does not exist")
        return df

    def read_optional(self, zone: str, table: str) -> DataFrame | None:
        """The current rows, with the schema recorded when they were written, so
        that a table without rows can be read too."""
        info = self.info(zone, table)
        if info is None:
            return None
        if info.schema is None:
            return self.spark.read.parquet(info.path)
        schema = T.StructType.fromJson(json.loads(info.schema))
        return self.spark.read.schema(schema).parquet(info.path).select(*schema.names)

    # -- writes -------------------------------------------------------------
    def _observed_write(self, df: DataFrame, writer, label: str = "",
                        only_batch: str | None = None) -> tuple[int, datetime | None]:
        """Write and count rows.  Where all are of ``only_batch``, Spark needs no sort by partition."""
        # Named jobs make the event log and stage timings readable per table.
        self.spark.sparkContext.setJobDescription(label or None)
        metrics = [F.count(F.lit(1)).alias("rows")]
        if "landed_at" in df.columns:
            metrics.append(F.max("landed_at").alias("max_landed_at"))
        obs = Observation()
        counted = df.observe(obs, *metrics)
        # Spark sees that a partition column is constant only if it is set after the count.
        writer(counted if only_batch is None else counted.withColumn("batch_id", F.lit(only_batch)))
        got = obs.get
        return int(got.get("rows", 0) or 0), got.get("max_landed_at")

    def replace(self, df: DataFrame, zone: str, table: str, batch_id: str, until: datetime | None = None,
                one_batch: bool = False) -> WriteResult:
        """Write ``df`` as the new version of a table; counted during the write.

        ``until`` is the greatest landing time the rows reflect, where they do not carry one.
        ``one_batch`` says that all rows are of this batch, and none of an earlier one."""
        stamp = utc_now().strftime("%Y%m%dT%H%M%S%f")
        path = f"{self.root}/{zone}/{table}/v-{stamp}-{uuid.uuid4().hex[:8]}"
        by = ["batch_id"] if grows_by_batch(zone, table) and "batch_id" in df.columns else []
        rows, max_landed = self._observed_write(
            df, lambda d: d.write.mode("errorifexists").partitionBy(*by).parquet(path), f"replace {zone}.{table}",
            batch_id if by and one_batch else None)
        result = WriteResult(path, rows, max_landed or until, schema=df.schema.json())
        self._record(zone, table, result, batch_id)
        return result

    def append_batch(self, df: DataFrame, zone: str, table: str, batch_id: str) -> WriteResult:
        """Write ``df`` as the ``batch_id`` partition of an append-only table.

        Writing the same batch again replaces that partition (dynamic
        partition overwrite), so a replayed batch adds nothing."""
        return self.append_batches(df.withColumn("batch_id", F.lit(batch_id)), zone, table, batch_id, batch_id)

    def append_batches(self, df: DataFrame, zone: str, table: str, label: str, only_batch: str | None = None) -> WriteResult:
        """Write rows that carry their own ``batch_id`` into an append-only
        table, replacing exactly the batch partitions they belong to.

        ``only_batch`` names the batch if all rows are of one."""
        before = self.info(zone, table)
        path = before.path if before else f"{self.root}/{zone}/{table}/v-{uuid.uuid4().hex}"
        rows, max_landed = self._observed_write(
            df,
            lambda d: d.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(path), f"append {zone}.{table} {label}", only_batch)
        latest = max([t for t in (max_landed, before.max_landed_at if before else None) if t], default=None)
        schema = df.schema
        if before and before.schema:
            schema = T.StructType.fromJson(json.loads(before.schema))
            schema = T.StructType(schema.fields + [f for f in df.schema.fields if f.name not in schema.names])
        # A replayed batch replaces its partition, so the table total is not
        # known without a count; it is recorded as unknown.
        self._record(zone, table, WriteResult(path, None, latest, schema=schema.json()), label)
        return WriteResult(path, rows, max_landed)

    def append_rows(self, df: DataFrame, zone: str, table: str) -> None:
        """Append small bookkeeping rows (events, bookmarks) to a fixed folder."""
        self.spark.sparkContext.setJobDescription(f"append {zone}.{table}")
        df.coalesce(1).write.mode("append").parquet(f"{self.root}/{zone}/{table}")

    def read_rows(self, zone: str, table: str, schema: T.StructType) -> DataFrame:
        """Bookkeeping rows of a fixed folder; empty when nothing was written yet."""
        path = f"{self.root}/{zone}/{table}"
        if not self.path_exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def register_views(self, zone: str | None = None) -> list[str]:
        """Expose the current tables (of one zone, or all) as temporary views
        named after the tables, for ad-hoc SQL; returns the view names."""
        names = []
        for row in self.versions().collect():
            if zone is None or row["zone"] == zone:
                self.read(row["zone"], row["table_name"]).createOrReplaceTempView(row["table_name"])
                names.append(row["table_name"])
        return names
