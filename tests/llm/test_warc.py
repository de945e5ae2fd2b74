"""Pages come back from their archives unchanged, and the index is in order."""

from __future__ import annotations

import base64
import hashlib
import os
from datetime import datetime

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fourfold.llm import warc

# Made-up pages: payloads that hold record starts and header ends, odd URLs, missing values and repeated rows.
PAGES = [
    (5, "http://a.example/x", "<p>one</p>"), (3, "http://b.example/", "<p>one</p>"), (9, "http://a.example/x", "<p>one</p>"),
    (7, "http://a.example/WARC/1.1", "see WARC/1.1\r\nWARC-Type: response\r\n\r\n and WARC/1.1\r\n"), (8, "http://b.example:8080/q?x=1", "ends in WARC/1.1"),
    (1, "no url\r\nat all", ""), (2, None, None), (None, "http://c.example/", "<p>one</p>"), (None, "http://d.example/", "alone"),
    (11, "HTTP://A.Example/é", "naïve 日本語 🙂\r\n\r\n"), (12, "http://a.example/long", "word\r\n" * 50_000),
    (13, "http://e.example/", "twice"), (13, "http://e.example/", "twice"), (14, "http://[broken/", "WARC/1.1\r\n" * 5),
]


def archived(spark, rows, folder, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    warc.write_archives(pages, folder, captured=datetime(2026, 1, 2, 3, 4, 5), **options)
    return warc.read_archives(spark, folder)


def test_pages_come_back_from_small_splits(spark, tmp_path):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700b")
    try:
        found = archived(spark, [(*p, 0) for p in PAGES], str(tmp_path / "warc")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    first = {}
    for page, _, html in PAGES:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    want = []
    for page, _, html in PAGES:
        data = (html or "").encode()
        refers = first.get(html or "")
        revisit = refers is not None and page != refers
        want.append((page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if revisit else "response",
                     refers if revisit else None, None if revisit else data))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in found]
    def key(row):
        return repr([x or "" for x in row])
    assert sorted(((*g[:5], g[5] or b"" if g[3] == "response" else None) for g in got), key=key) == sorted(want, key=key)
    urls = {r.page_id: r.url for r in found}
    assert (urls[1], urls[2], urls[7]) == ("no%20url%0D%0Aat%20all", None, "http://a.example/WARC/1.1")


def test_small_payloads_are_stored_each_time(spark, tmp_path):
    found = archived(spark, [(i, "http://a.example/", "x" * (i // 2), 0) for i in range(8)], str(tmp_path / "warc"), least_bytes=2)
    assert sorted((r.page_id, r.refers_to) for r in found.collect()) == [
        (0, None), (1, None), (2, None), (3, None), (4, None), (5, 4), (6, None), (7, 6)]


def test_index_is_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "MERGED_ROWS", 100)
    rows = [(i * 37 % 1000, f"http://{'hot' if i % 3 else i % 7}.example/{i % 5}", str(i), 0) for i in range(1000)]
    found = archived(spark, rows, str(tmp_path / "warc")).drop("payload")
    index = warc.merge_index(found.repartition(9)).orderBy("place").collect()
    keys = [(r.url_key, r.captured, r.page_id) for r in index]
    assert len(keys) == 1000 and keys == sorted(keys)
    assert len({r.place for r in index}) == 1000


def test_records_of_other_writers():
    # A record made up for the test.
    http = b"HTTP/1.0 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n4\r\nWiki\r\n5\r\npedia\r\n0\r\n\r\n"
    digest = base64.b32encode(hashlib.sha1(b"Wikipedia").digest())
    record = (b"WARC-Type: response\r\nWARC-Record-ID: <urn:uuid:ab-12>\r\nWARC-Date: 2026-01-01T00:00:00Z\r\n"
              b"WARC-Payload-Digest: sha1:" + digest + b"\r\nContent-Length: %d\r\n\r\n" % len(http) + http + b"\r\n\r\n")
    assert warc.read_record(record)["payload"] == b"Wikipedia"
    assert warc.read_record(b"WARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nab\r\n\r\n") is None


def test_empty_table(spark, tmp_path):
    found = archived(spark, [], str(tmp_path / "warc"))
    assert warc.merge_index(found.drop("payload")).count() == 0


def test_all_pages(spark, sf001):
    pages = spark.read.parquet(os.path.join(sf001, "pages.parquet"))
    want = pages.select("page_id", F.octet_length("html"), F.sha1("html")).collect()
    got = warc.archive_pages(spark, sf001).collect()
    assert sorted((r.page_id, r.payload_bytes, base64.b32decode(r.payload_digest).hex()) for r in got) == sorted(map(tuple, want))


@given(st.lists(st.lists(st.integers(0, 20), max_size=8), max_size=9))
def test_runs_merge_in_order(lists):
    keys = [k for run in lists for k in sorted(run)]
    merged = list(warc.merge_runs(keys, warc.runs_of(keys)))
    assert merged == sorted(range(len(keys)), key=keys.__getitem__)
