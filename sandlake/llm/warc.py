"""Web captures as WARC archives: writing them, reading them back, assembling transactions.

Each capture is three records: the request, the response and a metadata record,
the first and last of which name the response as concurrent.  A payload that
occurs more than once is stored once; its other captures are revisit records
that refer to it.
"""

from __future__ import annotations

import gzip
import io
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sandlake.llm.texts import for_join, written

HEX_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Pages in one archive, which a reader holds whole.
FILE_PAGES = 5000
#: Records handed over at once while an archive is read.
BATCH = 500
RECORD = pa.schema([(c, pa.string()) for c in ("record_id", "type", "concurrent_to", "refers_to", "target_uri", "date",
                                               "payload_digest")]
                   + [("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
RECORD_DDL = ("record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
              "payload_digest string, payload_bytes long, fields map<string,string>, payload binary")


def payload_digest(payload: Column) -> Column:
    """Base32 of the SHA-1 of a text's UTF-8 bytes: every five hex digits are four base32 digits."""
    code = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(code, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32_DIGITS)


def record_id(page: Column, kind: str) -> Column:
    """A lasting identifier in the form of a UUID, from the page's id and the kind of record."""
    code = F.md5(F.concat(F.coalesce(page.cast("string"), F.lit("")), F.lit(f"/{kind}")))
    return F.regexp_replace(code, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record; headers with a null value are left out."""
    lines = [F.coalesce(F.concat(F.lit(f"{k}: "), v, F.lit("\r\n")), F.lit("")) for k, v in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, length, block, F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, path: str) -> None:
    """Writes ``pages`` (page_id, url, html) as gzipped WARC files under ``path``.

    Of pages with equal html, the one with the largest page_id keeps the payload
    and the others revisit it.  Null html is an empty payload.  Only ids and
    digests are aggregated, and only repeated payloads are joined, so a payload on
    very many pages stays spread over the files that their rows came in.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    digested = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), html.alias("html"),
                            payload_digest(html).alias("digest"))
    holders = for_join(written(digested.groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("pages")).where("pages > 1").drop("pages"), "payload_holders"))
    first = ~(F.col("page_id") < F.col("holder"))
    response = F.when(F.coalesce(first, F.lit(True)), F.lit("response")).otherwise(F.lit("revisit"))
    own, date = record_id(F.col("page_id"), "response"), F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    common = [("WARC-Target-URI", F.col("url")), ("WARC-Date", date)]
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("html").cast("string"), F.lit("\r\n\r\n"),
                    F.when(F.col("kind") == "response", F.col("html")).otherwise(""))
    site = F.regexp_extract("url", "://([^/?#]*)", 1)
    records = [
        record([("WARC-Type", F.lit("request")), ("WARC-Record-ID", record_id(F.col("page_id"), "request")),
                ("WARC-Concurrent-To", own), *common, ("Content-Type", F.lit("application/http; msgtype=request"))],
               F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(" HTTP/1.1\r\nHost: "),
                        F.coalesce(site, F.lit("")), F.lit("\r\n\r\n"))),
        record([("WARC-Type", F.col("kind")), ("WARC-Record-ID", own),
                ("WARC-Refers-To", F.when(F.col("kind") == "revisit", record_id(F.col("holder"), "response"))), *common,
                ("WARC-Profile", F.when(F.col("kind") == "revisit", F.lit(
                    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
                ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
                ("Content-Type", F.lit("application/http; msgtype=response"))], http),
        record([("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", record_id(F.col("page_id"), "metadata")),
                ("WARC-Concurrent-To", own), *common, ("Content-Type", F.lit("application/warc-fields"))],
               F.concat(F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit("\r\n")), F.lit("")),
                        F.coalesce(F.concat(F.lit("refers-to-page-id: "), F.when(
                            F.col("kind") == "revisit", F.col("holder").cast("string")), F.lit("\r\n")), F.lit("")))),
    ]
    # The text writer ends each row with the last newline of its last record.
    digested.join(holders, "digest", "left").withColumn("kind", response).select(
        F.regexp_replace(F.concat(*records), r"\n\z", "").alias("value")).write.option("compression", "gzip").option(
        "maxRecordsPerFile", FILE_PAGES).text(path)


def parse(stream) -> Iterator[dict]:
    """The records of one open archive, in order; lengths, not markers, tell where each ends."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue  # blank lines between records
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        block, kind = stream.read(int(headers.get("content-length", 0))), headers.get("warc-type")
        fields, payload = block, None
        if headers.get("content-type", "").startswith("application/http"):
            fields, _, payload = block.partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in fields.decode("utf-8", "replace").split("\r\n") if ": " in x)
        digest, size = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None, None
        if kind == "response":
            digest, size = b32encode(sha1(payload).digest()).decode(), len(payload)
        elif kind == "revisit":
            payload, size = None, int(fields.get("Content-Length", 0))
        yield {"record_id": headers.get("warc-record-id"), "type": kind, "concurrent_to": headers.get("warc-concurrent-to"),
               "refers_to": headers.get("warc-refers-to"), "target_uri": headers.get("warc-target-uri"),
               "date": headers.get("warc-date"), "payload_digest": digest, "payload_bytes": size, "fields": fields,
               "payload": payload}


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC files under ``path``, gzipped or not.

    Digest and length of a response are of the payload as read.  Without
    ``payloads`` the payloads themselves stay behind.
    """
    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                raw, rows = io.BytesIO(content.as_py()), []
                stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw
                for row in parse(stream):
                    rows.append(row if payloads else row | {"payload": None})
                    if len(rows) == BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema=RECORD)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=RECORD)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORD_DDL)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: nested ``response`` (or revisit), ``request`` and ``metadata``.

    Requests and metadata join the response that they name as concurrent; either
    may be missing.  Records that repeat an identifier count once.
    """
    columns = [c for c in records.columns if c != "concurrent_to"]
    capture = F.when(F.col("type").isin("response", "revisit"), F.col("record_id")).otherwise(F.col("concurrent_to"))
    part = lambda *kinds: F.first(F.when(F.col("type").isin(*kinds), F.struct(*columns)), ignorenulls=True)
    return records.where(capture.isNotNull()).groupBy(capture.alias("capture_id")).agg(
        part("response", "revisit").alias("response"), part("request").alias("request"),
        part("metadata").alias("metadata")).where(F.col("response").isNotNull())
