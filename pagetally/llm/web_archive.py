"""Web archives (WARC 1.1): write pages as transactions and read captures back.

A page is written as a request, a response and a metadata record; the other two name the
response by ``WARC-Concurrent-To``. A payload that another page has too is stored once,
and the others are ``revisit`` records that refer to it. Files are written and read by
Spark's own sources, so they can lie in any store.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pagetally.session import fresh_dir

# Payload bytes from which a repeated payload is stored once, and payload bytes per file, which
# is read whole by one task.
LEAST_REVISIT = 1000
FILE_BYTES = 64 << 20
BATCH_BYTES = 8 << 20
# About what the headers of one transaction take.
HEAD_BYTES = 1500

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = pa.schema(
    [
        ("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()),
        ("refers_to", pa.string()), ("url", pa.string()), ("date", pa.string()), ("http_head", pa.string()),
        ("fields", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("payload", pa.binary()),
    ]
)
_RECORD_DDL = (
    "record_id string, record_type string, concurrent_to string, refers_to string, url string, date string, "
    "http_head string, fields map<string, string>, payload_bytes long, payload_digest string, payload binary"
)


def _urn(kind: str, key: Column) -> Column:
    h = F.md5(F.concat(F.lit(f"{kind}:"), key.cast("string")))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(headers: dict[str, Column | str], block: Column) -> Column:
    """One record without its last line break; headers that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), v if isinstance(v, Column) else F.lit(v)) for name, v in headers.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, length), F.lit("\r\n\r\n"), block, F.lit("\r\n"))


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    least_revisit: int = LEAST_REVISIT, file_bytes: int = FILE_BYTES,
) -> None:
    """Write one transaction per row to gzip files in the new folder ``path``, each of about
    ``file_bytes`` of payload before compression.

    Of rows with equal payloads of ``least_revisit`` bytes or more, the one with the largest
    id keeps the payload and the others revisit it. A null payload is empty, a null url is
    left out, and blanks and line breaks in a url are percent-encoded. Ids must be unique
    and not null; other columns are ignored; an empty table writes no record.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html")
    )
    for character in " \r\n":
        rows = rows.withColumn("url", F.replace("url", F.lit(character), F.lit(f"%{ord(character):02X}")))
    rows = rows.withColumn("digest", F.sha1("html")).withColumn("size", F.octet_length("html"))
    small = rows.where(F.col("size") >= least_revisit).select("id", "digest")
    stored = small.groupBy("digest").agg(F.max("id").alias("of"), F.count("*").alias("n")).where("n > 1")
    revisits = small.join(stored, "digest").where("id <> of").select("id", "of")
    # The join keeps this partitioning, and each part becomes a file.
    total = rows.agg(F.sum(F.octet_length("html") + HEAD_BYTES)).first()[0] or 0
    rows = rows.repartition(total // file_bytes + 1, "id").join(revisits, "id", "left")

    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    revisit, response_id = F.col("of").isNotNull(), _urn("response", F.col("id"))
    common = {"WARC-Target-URI": F.col("url"), "WARC-Date": date}
    head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("size").cast("string"), F.lit("\r\n\r\n"),
    )
    response = {
        "WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": response_id, **common,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
        "WARC-Profile": F.when(revisit, _PROFILE), "WARC-Refers-To": F.when(revisit, _urn("response", F.col("of"))),
        "Content-Type": "application/http; msgtype=response",
    }
    target = F.coalesce(F.nullif(F.regexp_extract("url", r"^[a-z]+://[^/]*(/[^#]*)", 1), F.lit("")), F.lit("/"))
    host = F.coalesce(F.regexp_extract("url", r"^[a-z]+://([^/]*)", 1), F.lit(""))
    request = F.concat(F.lit("GET "), target, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n"))
    other = lambda kind, content: {
        "WARC-Type": kind, "WARC-Record-ID": _urn(kind, F.col("id")), **common, "WARC-Concurrent-To": response_id,
        "Content-Type": content,
    }
    records = F.array(
        _record(other("request", "application/http; msgtype=request"), request),
        _record(response, F.when(revisit, head).otherwise(F.concat(head, "html"))),
        _record(other("metadata", "application/warc-fields"), F.concat(F.lit("id: "), F.col("id").cast("string"), F.lit("\r\n"))),
    )
    rows.select(F.explode(records).alias("value")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        yield headers, block


def _row(headers: dict[str, str], block: bytes, payloads: bool) -> dict:
    kind = headers.get("warc-type")
    row = {
        "record_id": headers.get("warc-record-id"), "record_type": kind, "url": headers.get("warc-target-uri"),
        "concurrent_to": headers.get("warc-concurrent-to"), "refers_to": headers.get("warc-refers-to"),
        "date": headers.get("warc-date"),
    }
    named = lambda text: [tuple(x.strip() for x in line.split(":", 1)) for line in text.splitlines() if ":" in line]
    if kind == "metadata":
        row["fields"] = list(dict(named(block.decode("utf-8"))).items())
    elif headers.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        row["http_head"] = head.decode("latin-1")
        if kind == "response":
            row |= {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}
            row |= {"payload": payload} if payloads else {}
        elif kind == "revisit":
            sizes = [v for k, v in named(row["http_head"]) if k.lower() == "content-length"]
            row["payload_bytes"] = int(sizes[0]) if sizes else None
            row["payload_digest"] = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return row


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in a folder, gzip or plain. Digests of responses are
    those of the payload as read; without ``payloads`` the payload itself is left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (x.as_buffer() for batch in batches for x in batch.column("content")):
            stream: BinaryIO = pa.BufferReader(content)
            if content[:2].to_pybytes() == b"\x1f\x8b":
                stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
            rows, size = [], 0
            for headers, block in parse_records(stream):
                rows.append(_row(headers, block, payloads))
                size += len(block)
                if size > BATCH_BYTES or len(rows) == 5000:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _RECORD)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,warc,txt}").load(path)
    return files.select("content").mapInArrow(run, _RECORD_DDL)


def read_captures(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per response or revisit, with its request and metadata nested.

    Returns ``record_id, record_type, url, date, refers_to, http_head, payload_bytes,
    payload_digest, payload, request (record_id, http_head), metadata (record_id, fields)``.
    Requests and metadata are joined by the record they name as concurrent; where one is
    missing its struct is null, and of several the one with the smallest id is taken. Archives
    are parsed once, and their records kept in the shared folder.
    """
    parsed = fresh_dir(spark, "records")
    read_records(spark, path, payloads).write.parquet(parsed)
    records = spark.read.parquet(parsed)
    one = lambda kind, *columns: F.min_by(
        F.struct("record_id", *columns), F.when(F.col("record_type") == kind, F.col("record_id"))
    ).alias(kind)
    others = records.where("concurrent_to is not null and record_type in ('request', 'metadata')").groupBy("concurrent_to").agg(
        one("request", "http_head"), one("metadata", "fields")
    )
    main = records.where("record_type in ('response', 'revisit')")
    return main.drop("concurrent_to", "fields").join(
        others, F.col("record_id") == F.col("concurrent_to"), "left"
    ).drop("concurrent_to")
