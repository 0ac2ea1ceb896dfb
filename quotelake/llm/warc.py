"""Write captured pages to WARC archives, and read archives back as captures.

Each page becomes a request, a response and a metadata record. Of pages with
equal payloads one is stored in full; the others are revisit records that
refer to it. Archives are written by Spark's own text writer, so they land in
any store that Spark can write, and a lost task leaves no half-written file.

Reading parses every record by its declared length and joins the records of a
transaction through ``WARC-Concurrent-To``, which names the response or
revisit record, into one nested row per capture.

A null payload is an empty one. Rows that repeat a page's id, URL and payload
are one capture. Line breaks in a URL are stored percent-encoded.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EOL = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PAGES_PER_FILE = 5_000
BATCH_BYTES = 16 << 20

RECORDS = "type string, record_id string, concurrent_to string, refers_to string, target_uri string, payload_digest string, payload_bytes long, content binary"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of ``payload`` in upper-case base 32; 10 hex digits make 8 of these."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 10 * i + 1, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def with_roles(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``pages`` with payload length, digest, capture ids, and the capture that a revisit refers to."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A").alias("url"), payload.alias("html"))
    pages = pages.withColumn("bytes", F.octet_length("html").cast("long")).withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    name = F.concat(F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), F.md5(F.concat_ws("\n", "url", "digest").cast("binary")))
    pages = pages.withColumn("capture", name)
    first = F.max_by("capture", F.struct("page_id", "capture"))
    shared = pages.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.count(F.lit(1)).alias("n"), first.alias("original"))
    shared = shared.where("n > 1").select("digest", "original")
    return pages.join(shared, "digest", "left").withColumn("original", F.when(F.col("original") != F.col("capture"), F.col("original")))


def record(kind: str | Column, name: Column, block: Column, *headers: Column) -> Column:
    """A whole record without its last line break; null headers are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    head = F.concat_ws(EOL, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), name), *headers)
    return F.concat(head, F.lit(f"{EOL}Content-Length: "), F.octet_length(block).cast("string"), F.lit(EOL * 2), block, F.lit(EOL))


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> None:
    """Write ``page_id``, ``url`` and ``html`` of every row to gzipped archives in a new ``folder``.

    ``date`` is the capture time in the form ``2025-01-31T12:00:00Z``. Equal
    payloads of at least ``least_bytes`` bytes are stored once, with the
    largest page id.
    """

    def named(header: str, value: Column) -> Column:
        return F.concat(F.lit(f"{header}: "), value)

    def identifier(capture: str, kind: str) -> Column:
        return F.concat(F.lit("<urn:capture:"), F.col(capture), F.lit(f":{kind}>"))

    revisit = F.col("original").isNotNull()
    main, when, target = identifier("capture", "response"), F.lit(f"WARC-Date: {date}"), named("WARC-Target-URI", F.col("url"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{EOL}Content-Type: text/html; charset=utf-8{EOL}Content-Length: "), F.col("bytes").cast("string"), F.lit(EOL * 2))
    response = record(
        F.when(revisit, "revisit").otherwise("response"), main, F.concat(http, F.when(revisit, "").otherwise(F.col("html"))),
        when, target, named("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), F.lit("Content-Type: application/http; msgtype=response"),
        F.when(revisit, named("WARC-Refers-To", identifier("original", "response"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
    )
    partner = named("WARC-Concurrent-To", main)
    asked = F.regexp_replace(F.regexp_replace("url", "^[^:]*://[^/?#]*", ""), "#.*$", "")
    get = F.concat(F.lit("GET "), F.when(asked.startswith("/"), asked).otherwise(F.concat(F.lit("/"), asked)), F.lit(f" HTTP/1.1{EOL}Host: "), F.regexp_extract("url", "://([^/?#]*)", 1), F.lit(EOL * 2))
    request = record("request", identifier("capture", "request"), get, when, target, partner, F.lit("Content-Type: application/http; msgtype=request"))
    fields = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(EOL))
    metadata = record("metadata", identifier("capture", "metadata"), fields, when, target, partner, F.lit("Content-Type: application/warc-fields"))
    rows = with_roles(pages, least_bytes).select(F.concat_ws(EOL, request, response, metadata))
    rows.write.option("lineSep", EOL).option("compression", "gzip").option("maxRecordsPerFile", PAGES_PER_FILE).text(folder)


def parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and the block of each record; plain or gzipped, one member or many."""
    file = io.BytesIO(archive)
    stream = gzip.GzipFile(fileobj=file) if archive[:2] == b"\x1f\x8b" else file
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # the blank lines after a record
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def as_row(headers: dict[str, str], block: bytes, keep_payload: bool) -> tuple:
    """A record as a row of ``RECORDS``; its payload is the HTTP body of a response, or what a revisit says of it."""
    kind, digest, size, content = headers.get("warc-type"), None, None, block
    if kind in ("response", "revisit"):
        head, _, payload = block.partition(b"\r\n\r\n")
        if kind == "response":
            digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        else:
            digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
            size = next((int(x[15:]) for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
        content = payload if keep_payload else None
    return kind, headers.get("warc-record-id"), headers.get("warc-concurrent-to"), headers.get("warc-refers-to"), headers.get("warc-target-uri"), digest, size, content


def read_records(spark: SparkSession, folder: str, keep_payload: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``; an archive must fit into a task's memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORDS.split(", ")]
        kinds = [pa.string()] * 6 + [pa.int64(), pa.binary()]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

        for batch in batches:
            for archive in batch.column(0):
                rows, held = [], 0
                for headers, block in parse(archive.as_py()):
                    rows.append(as_row(headers, block, keep_payload))
                    held += len(rows[-1][-1] or b"") + 500
                    if held > BATCH_BYTES:
                        yield packed(rows)
                        rows, held = [], 0
                if rows:
                    yield packed(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, RECORDS)


def captures(records: DataFrame) -> DataFrame:
    """``capture_id`` with its ``response`` (or revisit), ``request`` and ``metadata`` records, each nested or null."""

    def of(*kinds: str) -> Column:
        fields = F.struct("type", "record_id", "target_uri", "refers_to", "payload_digest", "payload_bytes", "content")
        return F.first(F.when(F.col("type").isin(*kinds), fields), ignorenulls=True)

    grouped = records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
    return grouped.agg(of("response", "revisit").alias("response"), of("request").alias("request"), of("metadata").alias("metadata"))
