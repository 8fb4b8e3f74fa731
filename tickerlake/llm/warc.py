"""Web captures as WARC archives: writing, reading and transaction assembly.

Each capture is a request, a response and a metadata record; request and
metadata name their response in ``WARC-Concurrent-To``. A payload that an
earlier capture already has is stored once: later captures are revisit
records that refer to it. Archives are gzip text files, written and listed
by Spark, so any shared store will do.

A NULL payload is stored as an empty one and a NULL address as an empty one.
Line ends, tabs and blanks of an address are percent-encoded.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
CAPTURES_PER_FILE = 2_000
BATCH_BYTES = 8_000_000
RECORD = "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, payload_digest string, payload string"
_FIELDS = {"WARC-Record-ID": 0, "WARC-Type": 1, "WARC-Concurrent-To": 2, "WARC-Refers-To": 3, "WARC-Target-URI": 4, "WARC-Payload-Digest": 5}


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32."""
    digits = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_originals(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload``, its digest and ``original``: the smallest page_id with an equal payload."""
    payload = F.coalesce("html", F.lit(""))
    captures = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"), payload_digest(payload).alias("digest"))
    shared = pages.select("page_id", payload_digest(payload).alias("digest")).groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
    found = captures.join(shared.where("n > 1").drop("n"), "digest", "left")
    return found.withColumn("original", F.coalesce("original", "page_id"))


def _record(kind: str, identifier: Column, headers: list[tuple[str, Column | str]], block: Column) -> Column:
    """A record without the blank lines that end it."""
    parts = [F.lit(f"WARC/1.1{CRLF}WARC-Type: {kind}{CRLF}WARC-Record-ID: "), identifier]
    for name, value in headers:
        parts += [F.lit(f"{CRLF}{name}: "), value if isinstance(value, Column) else F.lit(value)]
    return F.concat(*parts, F.lit(f"{CRLF}Content-Length: "), F.octet_length(block).cast("string"), F.lit(CRLF * 2), block)


def write_archives(pages: DataFrame, path: str, captured_at: str = "2024-01-01T00:00:00Z") -> None:
    """Write one transaction per row of ``page_id``, ``url``, ``html`` under ``path``."""

    def identifier(kind: str, key: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.col(key).cast("string"), F.lit(f":{kind}>"))

    rows = with_originals(pages)
    uri = F.col("url")
    for blank in "\t\n\r ":
        uri = F.replace(uri, F.lit(blank), F.lit(f"%{ord(blank):02X}"))
    date = ("WARC-Date", captured_at)
    head = F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF * 2}")
    common = [date, ("WARC-Target-URI", uri), ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), ("Content-Type", "application/http; msgtype=response")]
    response = _record("response", identifier("response", "page_id"), common, F.concat(head, F.col("payload")))
    profile = ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    revisit = _record("revisit", identifier("response", "page_id"), [*common, profile, ("WARC-Refers-To", identifier("response", "original"))], head)
    partner = ("WARC-Concurrent-To", identifier("response", "page_id"))
    request = _record("request", identifier("request", "page_id"), [date, ("WARC-Target-URI", uri), partner, ("Content-Type", "application/http; msgtype=request")], F.concat(F.lit("GET "), uri, F.lit(f" HTTP/1.1{CRLF * 2}")))
    metadata = _record("metadata", identifier("metadata", "page_id"), [date, partner, ("Content-Type", "application/warc-fields")], F.concat(F.lit("pageId: "), F.col("page_id").cast("string"), F.lit(CRLF)))
    end = F.lit(CRLF * 2)
    captures = rows.select(F.concat(request, end, F.when(F.col("original") == F.col("page_id"), response).otherwise(revisit), end, metadata).alias("value"))
    captures.write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", CAPTURES_PER_FILE).text(path)


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple[str | None, ...]]:
    """The records of an archive, in the columns of ``RECORD``."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        values: list[str | None] = [None] * 7
        length = 0
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            if name == "Content-Length":
                length = int(value)
            elif name in _FIELDS:
                values[_FIELDS[name]] = value.strip().removeprefix("sha1:")
        block = stream.read(length).decode("utf-8", "replace")
        values[6] = block if values[1] == "metadata" else block.partition(CRLF * 2)[2]
        yield tuple(values)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``."""
    names = [c.split()[0] for c in RECORD.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse_archive(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                    rows.append(record)
                    size += len(record[6] or "")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows, strict=True)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*rows, strict=True)], names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id`` and its ``request``, ``response`` and ``metadata`` records.

    Records belong together through the identifier of the response that they
    name. Of several records of one kind the one with the smallest identifier
    is taken; a missing kind is NULL. Columns beyond the identifiers go along.
    """
    record = F.struct("record_id", *(c for c in records.columns if c not in ("record_id", "concurrent_to")))
    kinds = {"request": ["request"], "response": ["response", "revisit"], "metadata": ["metadata"]}
    capture = F.coalesce("concurrent_to", "record_id").alias("capture_id")
    return records.groupBy(capture).agg(*(F.min(F.when(F.col("record_type").isin(types), record)).alias(kind) for kind, types in kinds.items()))


def capture_payloads(records: DataFrame) -> DataFrame:
    """Per capture the size and digest of its full payload, following revisits."""
    slim = records.select(
        "record_id", "record_type", "concurrent_to", "refers_to", F.octet_length("payload").cast("long").alias("bytes"),
        F.when(F.col("record_type") == "response", payload_digest(F.col("payload"))).otherwise(F.col("payload_digest")).alias("digest"),
        F.when(F.col("record_type") == "metadata", F.regexp_extract("payload", r"pageId: (-?\d+)", 1).cast("long")).alias("page_id"),
    )
    captures = assemble(slim).select("capture_id", "metadata.page_id", "response.record_type", "response.refers_to", "response.bytes", "response.digest")
    referred = captures.where("record_type = 'response'").select(F.col("capture_id").alias("refers_to"), F.col("page_id").alias("original"), F.col("bytes").alias("original_bytes"))
    # a response refers to itself here, so that responses don't all meet under NULL
    followed = captures.withColumn("refers_to", F.coalesce("refers_to", "capture_id")).join(referred, "refers_to", "left")
    revisits = F.col("record_type") == "revisit"
    return followed.select(
        "page_id", F.when(revisits, F.col("original_bytes")).otherwise(F.col("bytes")).alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", F.when(revisits, F.col("original")).alias("refers_to"),
    )
