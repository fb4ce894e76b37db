"""WARC archives with an index, written and read in parallel.

Every task writes an archive of its own under a name that no other attempt uses,
one gzip member per record, and returns the place of each record.  The index of
these places is a Parquet table that Spark commits; an archive left behind by a
lost executor is in no index row and so never read.  Readers take selected index
rows, sort them by place and fetch neighbours in one request.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tillroll.llm.shared import saved

ARCHIVE_BYTES = 1 << 30
GAP_BYTES = 64 << 10
REQUEST_BYTES = 8 << 20
INDEX = ("page_id long, url string, payload_digest string, payload_bytes long, record_type string, refers_to long, "
         "archive string, offset long, length long")
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def file_system(path: str):
    """The Arrow file system of a folder in Spark's notation, and the folder's path in it."""
    from pyarrow import fs

    if path.startswith(("s3a:", "s3n:")):
        path = "s3:" + path[4:]
    if path.startswith("file:") and not path.startswith("file://"):
        path = path[5:]
    return fs.FileSystem.from_uri(path)


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column: 40 bits, or ten hexadecimal digits, at a time."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*digits)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def plan_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose payload equals that of a page with a smaller id: ``page_id``, ``payload_digest``, ``refers_to``."""
    digests = saved(pages.where(F.col("payload_bytes") >= least_bytes).select("page_id", "payload_digest"), "digests")
    firsts = saved(digests.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
                   .where("last > refers_to").select("payload_digest", "refers_to"), "digests")
    return digests.join(firsts, "payload_digest").where("page_id > refers_to").distinct()


def _record(row: dict) -> bytes:
    """One WARC record, headers and block."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <urn:page:{row['page_id']}>", f"WARC-Date: {row['date']}",
             "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{row['payload_digest']}"]
    if row["url"]:
        lines.append("WARC-Target-URI: " + "".join(c if c.isprintable() and c != " " else f"%{ord(c):02X}" for c in row["url"]))
    if row["refers_to"] is not None:
        lines += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {_PROFILE}"]
    block = http if row["record_type"] == "revisit" else http + row["payload"]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _write(folder: str):
    columns = [name.split()[0] for name in INDEX.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        file, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if file is None or offset >= ARCHIVE_BYTES:
                    if file is not None:
                        file.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    file = system.open_output_stream(f"{root}/{name}", compression=None)
                data = gzip.compress(_record(row), 6, mtime=0)
                file.write(data)
                rows.append(row | {"archive": name, "offset": offset, "length": len(data)})
                offset += len(data)
            yield pa.RecordBatch.from_pydict({column: [row[column] for row in rows] for column in columns},
                                             pa.schema([(c, pa.string() if t == "string" else pa.int64())
                                                        for c, t in (field.split() for field in INDEX.split(", "))]))
        if file is not None:
            file.close()
    return run


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 1) -> DataFrame:
    """Write a record for every page into a new folder and return the index, which is saved beside the archives.

    Takes ``page_id``, ``url`` and ``html`` and ignores other columns; ``date`` is the
    capture time (``2024-01-31T00:00:00Z``).  Of equal payloads of ``least_bytes`` or more
    the one with the smallest ``page_id`` is a response and the others revisit it.  A
    null html is an empty payload, a null url is left out of the record; rows without
    a ``page_id`` are left out.
    """
    spark = pages.sparkSession
    system, root = file_system(folder)
    system.create_dir(f"{root}/archives", recursive=True)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = (pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
             .withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn("payload_digest", sha1_base32(F.col("payload"))))
    records = (pages.join(plan_revisits(pages, least_bytes), ["page_id", "payload_digest"], "left")
               .withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")).withColumn("date", F.lit(date)))
    records.mapInArrow(_write(f"{folder}/archives"), INDEX).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark, folder: str) -> DataFrame:
    """The saved index; filter it to select records."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _parse(data: bytes) -> tuple:
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    page = lambda name: int(fields[name][10:-1]) if name in fields else None
    return (page("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], page("WARC-Refers-To"),
            fields["WARC-Payload-Digest"][5:], size, None if fields["WARC-Type"] == "revisit" else payload)


def _ranges(places: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Group sorted places (archive, offset, length) into runs that one request covers."""
    run: list[tuple[str, int, int]] = []
    for place in places:
        if run and (place[0] != run[0][0] or place[1] - run[-1][1] - run[-1][2] > GAP_BYTES or place[1] + place[2] - run[0][1] > REQUEST_BYTES):
            yield run
            run = []
        run.append(place)
    if run:
        yield run


def _read(folder: str):
    names = [field.split()[0] for field in RECORD.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in RECORD.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        for batch in batches:
            for places in _ranges(list(zip(*(column.to_pylist() for column in batch.columns), strict=True))):
                with system.open_input_file(f"{root}/{places[0][0]}") as file:
                    start = places[0][1]
                    data = file.read_at(places[-1][1] + places[-1][2] - start, start)
                rows = [_parse(data[offset - start:offset - start + length]) for _, offset, length in places]
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows, strict=True)), strict=True)), schema)
    return run


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records of selected index rows; the payload of a revisit is null, its digest and size are the full payload's."""
    places = index.select("archive", "offset", "length").repartition("archive", F.floor(F.col("offset") / (8 * REQUEST_BYTES)))
    return places.sortWithinPartitions("archive", "offset").mapInArrow(_read(f"{folder}/archives"), RECORD)
