"""Archives read back record by record, whole and in part."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

from tillroll.llm import warc

DATE = "2024-01-31T00:00:00Z"
#: Made-up pages, among them equal, empty and odd ones.
PAGES = [(7, "http://a.example/x y\r\nEvil: 1", "<p>one</p>"), (3, None, "<p>one</p>"), (9, "u", None), (8, "u", ""), (1, "é", "é\r\n\r\nWARC/1.1\r\n"),
         (12, "u", "long " * 90000), (11, "u", "long " * 90000), (10, "u", " ")]


def _expected(least):
    rows = {}
    for page_id, _, html in PAGES:
        data = (html or "").encode()
        first = min(p for p, _, h in PAGES if (h or "") == (html or ""))
        revisit = len(data) >= least and first != page_id
        rows[page_id] = (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                         "revisit" if revisit else "response", first if revisit else None, None if revisit else data)
    return rows


def _found(records):
    return {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload is None else bytes(r.payload))
            for r in records.collect()}


def test_round_trip(spark, scratch_path):
    pages = spark.createDataFrame([(*row, 1) for row in PAGES], "page_id long, url string, html string, payload int").repartition(3)
    for least in (0, 1):
        folder = f"{scratch_path}-{least}"
        index = warc.write_archives(pages, folder, DATE, least)
        assert _found(warc.read_records(index, folder)) == _expected(least)
        some = warc.read_index(spark, folder).where("page_id IN (1, 12)")
        assert set(_found(warc.read_records(some, folder))) == {1, 12}
    for name in os.listdir(f"{folder}/archives"):
        if name.endswith(".gz"):
            assert gzip.open(f"{folder}/archives/{name}").read().startswith(b"WARC/1.1\r\n")


def test_neighbours_are_fetched_together():
    places = [("a", 0, 10), ("a", 10, 10), ("a", 20 + warc.GAP_BYTES, 5), ("a", 10**9, 5), ("b", 10**9 + 5, 5)]
    assert [len(run) for run in warc._ranges(places)] == [3, 1, 1]


def test_no_pages(spark, scratch_path):
    index = warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch_path, DATE)
    assert warc.read_records(index, scratch_path).count() == 0
