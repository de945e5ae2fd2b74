"""Web archives of pages, and one index of all their captures.

Pages are written as WARC records: a payload that several pages share is stored once, as a response, and
the others refer to it as revisits. The archives are read back record by record; each reading task
sorts the captures it finds, and the sorted runs are merged by the pages' URL keys and times, so that
the captures of a page stand together in the order of their times.

Spark writes and reads the archives itself, as text with separators of its own choice, so they can lie
in any store that it reaches, and a large archive is read by many tasks.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fourfold.sources.workspace import new_folder

#: The line that starts a record. It never occurs inside one that is written here.
START = "WARC/1.1\r\n"
#: Captures that are merged in one task.
MERGED_ROWS = 200_000

CAPTURES = ("url_key string, captured string, page_id bigint, url string, record_type string, refers_to bigint, "
            "payload_bytes bigint, payload_digest string, payload binary")


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in base32, computed from its hexadecimal digits, 40 bits at a time."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), digits, letters)


def _body(payload: Column) -> tuple[Column, Column]:
    """How a response says the length of its payload, and the payload as it is sent.

    A payload that holds the start of a record, or would together with the line end behind it, is sent in chunks that cut
    it in two.
    """
    chunks = F.transform(F.split(payload, r"(?<=WARC/1\.)(?=1(?:\r\n|\z))"),
                         lambda c: F.concat(F.lower(F.hex(F.octet_length(c))), F.lit("\r\n"), c, F.lit("\r\n")))
    chunked = F.contains(F.concat(payload, F.lit("\r\n")), F.lit(START))
    plain = F.concat(F.lit("Content-Length: "), F.octet_length(payload).cast("string"))
    return (F.when(chunked, "Transfer-Encoding: chunked").otherwise(plain),
            F.when(chunked, F.concat(F.array_join(chunks, ""), F.lit("0\r\n\r\n"))).otherwise(payload))


def write_archives(pages: DataFrame, folder: str, captured: datetime | None = None, page: str = "page_id", url: str = "url",
                   payload: str = "html", least_bytes: int = 0) -> None:
    """Write one record for each row of ``pages`` to WARC files in the new ``folder``.

    Of the pages with the same payload of at least ``least_bytes`` bytes, that with the smallest id is the response and the
    others revisit it. ``captured`` is the time of the records, by default now. A null payload counts as empty. Rows
    without an id revisit a page that has one, or are responses if none has; repeated rows of a response are responses too.
    In URLs, white space and control characters, which they can't hold, are percent-encoded; a null URL is left out.
    """
    rows = pages.select(F.col(f"`{page}`").cast("long").alias("page"), F.col(f"`{url}`").alias("url"),
                        F.coalesce(F.col(f"`{payload}`"), F.lit("")).alias("payload"))
    rows = rows.withColumn("digest", base32_sha1(F.col("payload")))
    # Stored first, so that the planner knows how small it is and need not shuffle the payloads.
    known = new_folder(pages.sparkSession, "repeated-payloads")
    (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
     .agg(F.min("page").alias("first"), F.count(F.lit(1)).alias("n"))
     .where("n > 1 and first is not null").drop("n").write.parquet(known))
    rows = rows.join(pages.sparkSession.read.parquet(known), "digest", "left")

    revisit = F.col("first").isNotNull() & ~F.col("page").eqNullSafe(F.col("first"))
    length, body = _body(F.col("payload"))
    plain_length = F.concat(F.lit("Content-Length: "), F.octet_length("payload").cast("string"))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                     F.when(revisit, plain_length).otherwise(length), F.lit("\r\n\r\n"), F.when(revisit, "").otherwise(body))
    name = F.coalesce(F.col("page").cast("string"), F.lit(""))
    address = F.col("url")
    for c in [*map(chr, range(33)), "\x7f"]:
        address = F.replace(address, F.lit(c), F.lit(f"%{ord(c):02X}"))
    address = F.when(F.col("url").rlike(r"[\x00-\x20\x7f]"), address).otherwise(F.col("url"))
    time = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = rows.select("*", block.alias("block"), revisit.alias("revisit"), address.alias("address"), name.alias("name"))
    record = F.concat(
        F.lit(START), F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("name"), F.lit(f">\r\nWARC-Date: {time}\r\n"),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), F.col("address"), F.lit(" \r\n")), F.lit("")),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"
                                                "WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">\r\n")))
        .otherwise(""),
        F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length("block").cast("string"), F.lit("\r\n\r\n"), F.col("block"))
    # The space behind the URL keeps it from making the start of a record. Two line ends stand behind every record.
    rows.select(record).write.option("lineSep", "\r\n\r\n").text(folder)


def _fields(head: bytes) -> dict[str, str]:
    """The named fields of a header, by their names in lower case."""
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.lower(): value.strip(" \t") for name, colon, value in lines if colon}


def _number(name: str | None) -> int | None:
    found = re.search(r"(-?\d+)>$", name or "")
    return int(found[1]) if found else None


def url_key(url: str) -> str:
    """A URL with its host from the right to the left and in lower case, so that pages of one site stand together."""
    try:
        parts = urlsplit(url)
        host, port = parts.hostname, parts.port
    except ValueError:
        host = None
    if not host:
        return url
    rest = parts.path or "/"
    return ",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + rest + (f"?{parts.query}" if parts.query else "")


def read_record(record: bytes) -> dict | None:
    """The capture that a record holds, given what follows its first line; ``None`` for records of other kinds."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields["content-length"])
    if len(rest) != size + 4:
        raise ValueError(f"the record {fields.get('warc-record-id')} holds {len(rest) - 4} bytes, not {size}")
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    revisit = fields["warc-type"] == "revisit"
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    http = _fields(http)
    if http.get("transfer-encoding") == "chunked":
        chunks, at = [], 0
        while True:
            end = payload.index(b"\r\n", at)
            n = int(payload[at:end], 16)
            if not n:
                break
            chunks.append(payload[end + 2:end + 2 + n])
            at = end + 4 + n
        payload = b"".join(chunks)
    digest = b32encode(sha1(payload).digest()).decode()
    said = fields["warc-payload-digest"].removeprefix("sha1:")
    if not revisit and digest != said:
        raise ValueError(f"the payload of {fields.get('warc-record-id')} has the digest {digest}, not {said}")
    url = fields.get("warc-target-uri")
    return {"url_key": url_key(url or ""), "captured": fields["warc-date"], "page_id": _number(fields.get("warc-record-id")),
            "url": url, "record_type": fields["warc-type"], "refers_to": _number(fields.get("warc-refers-to")),
            "payload_bytes": int(http["content-length"]) if revisit else len(payload), "payload_digest": said,
            "payload": None if revisit else payload}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The captures in the uncompressed WARC files of ``folder``, with their payloads if asked; revisits have none.

    A record that is shorter or longer than it says, or whose payload has another digest, is an error.
    """
    schema = T._parse_datatype_string(CAPTURES)
    arrow = to_arrow_schema(schema)

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Nothing stands before the first record of a file.
            found = [read_record(record) for record in batch.column(0).to_pylist() if record]
            yield pa.RecordBatch.from_pylist([c if payloads else c | {"payload": None} for c in found if c], schema=arrow)

    pieces = spark.read.option("lineSep", START).text(folder)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(captures, schema)


def runs_of(keys: Sequence) -> list[tuple[int, int]]:
    """Where the ascending runs of ``keys`` start and end."""
    cuts = [i for i in range(1, len(keys)) if keys[i] < keys[i - 1]]
    return list(zip([0, *cuts], [*cuts, len(keys)])) if len(keys) else []


def merge_runs(keys: Sequence, runs: Sequence[tuple[int, int]]) -> Iterator[int]:
    """The places of ``keys`` in ascending order, by a tree of losers over their ascending ``runs``.

    Each inner node of the tree keeps the run that lost there, so the run whose key was taken plays only against
    those on its way up. Of equal keys, that of the earlier run comes first.
    """
    n = len(runs)
    at = [start for start, _ in runs]
    # A run that has ended loses to all others.
    heads = [(0, keys[start], i) for i, (start, _) in enumerate(runs)]
    losers = [-1] * n

    def play(run: int) -> int:
        """Let a run play from its leaf to the top; the first one to reach an empty node waits there."""
        node = (run + n) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if heads[losers[node]] < heads[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(n):
        winner = max(winner, play(run))
    while n and heads[winner][0] == 0:
        yield at[winner]
        at[winner] += 1
        ended = at[winner] == runs[winner][1]
        heads[winner] = (1, None, winner) if ended else (0, keys[at[winner]], winner)
        winner = play(winner)


def merge_index(captures: DataFrame) -> DataFrame:
    """``captures`` in the order of their URL keys, times and page ids, with their number ``place`` in that order.

    Numbers ascend over the whole index, with gaps; null ids come first and repeated rows all stay. Every task of
    the first step sorts its captures. They are dealt by ranges of keys, in which those of each task still are in order,
    and every range is merged in one task. A page that was captured very often is spread over several ranges by its times.
    """
    order = ["url_key", "captured", "page_id"]
    spark = captures.sparkSession
    runs = new_folder(spark, "capture-runs")
    captures.sortWithinPartitions(*order).write.parquet(runs)
    captures = spark.read.parquet(runs)
    schema = captures.schema

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if not rows:
            return
        rows = pa.Table.from_batches(rows)
        keys = [(key, time, page is not None, page or 0) for key, time, page in zip(*[rows[c].to_pylist() for c in order])]
        yield from rows.take(pa.array(merge_runs(keys, runs_of(keys)))).to_batches(max_chunksize=10_000)

    ranges = captures.count() // MERGED_ROWS + 1
    # Captures that are equal in all this may fill more than one range.
    dealt = captures.withColumn("_salt", F.monotonically_increasing_id()).repartitionByRange(ranges, *order, "_salt")
    return dealt.drop("_salt").mapInArrow(merged, schema).withColumn("place", F.monotonically_increasing_id())


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page and return the merged index of what the archives hold."""
    archives = new_folder(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), archives)
    index = merge_index(read_archives(spark, archives, payloads=False).drop("payload"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "url", "place")
