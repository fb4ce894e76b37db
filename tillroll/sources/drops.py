"""Reading source drops: declared schemas, header-bound CSV and conforming.

A source is a folder (or table) of drop files.  ``SourceSet`` finds the five
sources under one root; ``csv_scan`` reads headed CSV files binding columns
by header name; ``conform`` renames drifted headers back and checks that the
required columns are present.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.text import null_if_token
from tillroll.sources.schemas import SOURCES, SourceSpec


class MissingColumnError(ValueError):
    """A source lacks a column its declared schema requires."""


def conform(df: DataFrame, spec: SourceSpec | T.StructType, renames: Mapping[str, str] | None = None,
            required: Sequence[str] | None = None) -> DataFrame:
    """Rename drifted headers, check required columns, order and type the rest.

    Returns the declared columns that are present, in declared order and
    type, followed by unknown columns unchanged.  Header names match exactly,
    case included.  A missing required column raises ``MissingColumnError``.
    """
    schema = spec.schema if isinstance(spec, SourceSpec) else spec
    if required is None:
        required = spec.required if isinstance(spec, SourceSpec) else schema.fieldNames()
    renames = {k: v for k, v in (renames or {}).items() if k in df.columns}
    if renames:
        df = df.withColumnsRenamed(renames)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"source is missing required column(s): {', '.join(missing)}")
    declared = [f for f in schema.fields if f.name in df.columns]
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared],
                     *[F.col("`" + c.replace("`", "``") + "`") for c in extra])


FILE_MODIFIED = "file_modified_at"
# Place of a row in its file; orders rows that share their file's landing time.
FILE_POSITION = "file_position"
_LINE = "_unfit_line"
# Where text stays exactly as delivered, only an unquoted empty field is null,
# while a quoted empty field ("") stays an empty string.  The CSV reader
# turns any field equal to its null marker into null, so the marker is a
# control character that never occurs in drop files.
NO_NULL_MARKER = "\u0001"
# Columns that loading adds to the rows; a file's own columns of these names get a number.
ADDED = ("ingestion_timestamp", "transformation_timestamp", "batch_id", "source_system", "source_filename", "process_name")


def literal_path(path: str) -> str:
    """A file path with the characters escaped that Spark would read as a pattern."""
    return re.sub(r"([\[\]{}*?\\])", r"\\\1", path)


def csv_scan(spark: SparkSession, path: str | Sequence[str], schema: SourceSpec | T.StructType,
             renames: Mapping[str, str] | None = None, multi_line: bool = False,
             modified_after: str | None = None, with_file_time: bool = False, null_tokens: bool = True) -> DataFrame:
    """Read headed CSV files, binding columns by header name in every file.

    A file's header is its first line that is not blank.  A first pass over the plain
    lines finds the headers; files with equal headers are then parsed together, so
    files may have any number of columns in any order.  Returned are the declared
    columns, typed, then the unknown ones as text.  A declared column that a file
    lacks is null, but ``file_name`` and ``landed_at`` then come from the file itself
    (its name and modification time), and ``file_position`` tells the order of its rows.

    An empty field is null, as are the null tokens in declared columns unless ``null_tokens`` is off;
    then a quoted empty field is an empty text.  Fields are
    comma separated, text may be double-quoted with inner quotes doubled.  Rows
    shorter than their header end in nulls; a longer row fails the query, as do
    files whose header lacks a required column.  ``renames`` maps drifted header
    names to declared ones.  ``multi_line`` allows line breaks inside quoted fields
    (not in headers) but makes each file a single split.  ``modified_after``
    (``yyyy-MM-ddTHH:mm:ss`` in the session time zone) lists only files changed
    after it; ``with_file_time`` adds each file's modification time as
    ``file_modified_at``.
    """
    declared = schema.schema if isinstance(schema, SourceSpec) else schema
    required = schema.required if isinstance(schema, SourceSpec) else declared.fieldNames()
    reader = spark.read.option("modifiedAfter", modified_after) if modified_after else spark.read
    parts = [_scan_alike(spark, header, files, declared, required, renames or {}, multi_line, with_file_time, null_tokens)
             for header, files in _files_by_header(reader.text([path] if isinstance(path, str) else list(path)))]
    if not parts:
        times = [T.StructField(FILE_MODIFIED, T.TimestampType())] if with_file_time else []
        return spark.createDataFrame([], T.StructType(declared.fields + times))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return conform(rows, declared, None, required)


def _files_by_header(lines: DataFrame) -> list[tuple[str, list[str]]]:
    """Every different header line with the files that start with it (files without text are left out)."""
    firsts = (lines.where((F.col("_metadata.file_block_start") == 0) & F.col("value").rlike(r"\S"))
              .select("value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("at"))
              .groupBy("file").agg(F.min_by("value", "at").alias("header")))
    return [(r.header, sorted(map(unquote, r.files))) for r in
            firsts.groupBy("header").agg(F.collect_list("file").alias("files")).orderBy("header").collect()]


def _apart(names: Sequence[str], taken: Sequence[str] = ()) -> list[str]:
    """The names with a number added where one repeats an earlier or a taken one, whatever the case."""
    seen, out = {t.lower() for t in taken}, []
    for name in names:
        new, number = name or "unnamed", 1
        while new.lower() in seen:
            number += 1
            new = f"{name or 'unnamed'}_{number}"
        seen.add(new.lower())
        out.append(new)
    return out


def _scan_alike(spark: SparkSession, header: str, files: Sequence[str], declared: T.StructType, required: Sequence[str],
                renames: Mapping[str, str], multi_line: bool, with_file_time: bool, null_tokens: bool) -> DataFrame:
    """Rows of the files that share a header line, all columns still text."""
    names = [name.strip() for name in next(csv.reader([header.removeprefix("\ufeff")]))]
    spelled = {f.name: [f.name, *(old for old, new in renames.items() if new == f.name)] for f in declared.fields}
    places = {name: next((names.index(s) for s in known if s in names), None) for name, known in spelled.items()}
    missing = [name for name in required if places.get(name) is None]
    if missing:
        raise MissingColumnError(f"CSV file without a header naming the required column(s) {', '.join(missing)}: {files[0]}")

    columns = _apart(names, [_LINE])
    rows = (spark.read.schema(T.StructType([T.StructField(name, T.StringType()) for name in [*columns, _LINE]]))
            .option("header", True).option("quote", '"').option("escape", '"').option("multiLine", multi_line)
            .option("nullValue", "" if null_tokens else NO_NULL_MARKER)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("maxColumns", max(20480, 2 * len(columns))).option("columnPruning", False)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _LINE)
            .csv([literal_path(f) for f in files]))
    text = [F.col("`" + name.replace("`", "``") + "`") for name in columns]
    # Rows that do not fit their header also come as a whole line; its fields are counted outside quotes.
    # Spark notices them only if it parses all columns, and reads that line only with a data column, hence the first field in the message.
    fields = F.size(F.split(F.regexp_replace(_LINE, '"[^"]*"', ""), ","))
    too_long = F.raise_error(F.concat_ws("", F.lit("CSV row with more fields than its header in "), F.col("_metadata.file_path"),
                                         F.lit(", first field "), text[0], F.lit(": "), F.col(_LINE)))
    rows = rows.where(F.when(F.col(_LINE).isNotNull() & (fields > len(columns)), too_long.cast("boolean")).otherwise(True))

    # File names come URL-encoded, but with plain plus signs.
    absent = {"file_name": F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))),
              "landed_at": F.col("_metadata.file_modification_time").cast("timestamp_ntz")}
    picked = [(absent.get(name, F.lit(None).cast("string")) if at is None else null_if_token(text[at]) if null_tokens else text[at]).alias(name)
              for name, at in places.items()]
    unknown = [at for at in range(len(names)) if at not in places.values()]
    extra = _apart([names[at] for at in unknown], [*places, FILE_MODIFIED, FILE_POSITION, *ADDED])
    picked += [text[at].alias(name) for at, name in zip(unknown, extra, strict=True)]
    if "landed_at" in places and places["landed_at"] is None:
        picked.append(F.struct(F.col("_metadata.file_block_start").alias("block"),
                               F.monotonically_increasing_id().alias("row")).alias(FILE_POSITION))
    if with_file_time:
        picked.append(F.col("_metadata.file_modification_time").alias(FILE_MODIFIED))
    return rows.select(*picked)


@dataclass(frozen=True)
class SourceSet:
    """The five sales sources under one root folder.

    ``fmt='parquet'``: each source is ``{root}/{prefix}{name}.parquet``.
    ``fmt='csv'``: each source is a folder ``{root}/{name}`` of headed CSV drops.
    A source whose path does not exist reads as ``None`` (skipped and reported
    by the Raw stage).
    """

    spark: SparkSession
    root: str
    fmt: str = "parquet"
    prefix: str = "shop_"
    renames: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        if self.fmt == "csv":
            return f"{self.root}/{name}"
        return f"{self.root}/{self.prefix}{name}.parquet"

    def read(self, name: str) -> DataFrame | None:
        spec = SOURCES[name]
        try:
            if self.fmt == "csv":
                return csv_scan(self.spark, self.path(name), spec, self.renames)
            return conform(self.spark.read.parquet(self.path(name)), spec, self.renames)
        except (FileNotFoundError, AnalysisException) as exc:
            if isinstance(exc, AnalysisException) and "PATH_NOT_FOUND" not in str(exc):
                raise
            return None

    def require(self, name: str) -> DataFrame:
        df = self.read(name)
        if df is None:
            raise FileNotFoundError(f"source {name} not found at {self.path(name)}")
        return df


@dataclass
class FrameSources:
    """Sources given directly as DataFrames (already read); missing names read as None."""

    frames: Mapping[str, DataFrame]

    def read(self, name: str) -> DataFrame | None:
        df = self.frames.get(name)
        return None if df is None else conform(df, SOURCES[name])

    def require(self, name: str) -> DataFrame:
        df = self.read(name)
        if df is None:
            raise FileNotFoundError(f"source {name} not given")
        return df
