"""Write captures as WARC 1.1 archives and assemble them again.

Each capture is a request, a response (or a revisit of an equal payload) and a
metadata record. Request and metadata name the response in WARC-Concurrent-To, by
which the reader brings the three together into one nested row.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import ROW, numbered, written
from staylens.session import run_folder

CRLF = "\r\n"
#: Payloads shorter than this are stored again rather than revisited.
MIN_REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = (
    "record_id string, concurrent_to string, type string, uri string, refers_to string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def _record(kind: str, ident: Column, block: Column, *more: Column) -> Column:
    """One record without its closing line ends; null header lines are left out."""
    return F.concat(
        F.concat_ws(
            CRLF, F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: <"), ident, F.lit(">")),
            F.lit("WARC-Date: 2025-01-01T00:00:00Z"), *more, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
        ),
        F.lit(CRLF * 2), block,
    )


def write_archives(captures: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES, records_per_file: int = 30_000) -> None:
    """Write (capture_id, url, payload) as gzipped archives below ``folder``.

    Of captures with equal payloads of at least ``min_revisit_bytes`` the one with the
    largest id is stored, the others revisit it. A null payload is empty, a null url
    leaves out the target line, white space in a url is percent-encoded. Record ids hold
    the capture's id ("none" for null) and a number of its row, so each row is a capture.
    """
    captures = numbered(captures.select(
        F.coalesce(F.col("capture_id").cast("string"), F.lit("none")).alias("id"), F.col("capture_id").cast("long").alias("number"),
        "url", F.coalesce("payload", F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha1("payload")), "captures").withColumn("name", F.concat_ws(":", F.lit("urn:capture"), "id", ROW))
    groups = written(
        captures.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("digest")
        .agg(F.max_by("name", F.struct("number", ROW)).alias("stored"), F.count("*").alias("n")).where("n > 1").select("digest", "stored"),
        "payload-groups",
    )
    rows = captures.join(groups, "digest", "left")
    revisit = F.col("stored").isNotNull() & (F.col("name") != F.col("stored")) & (F.octet_length("payload") >= min_revisit_bytes)
    name = F.col("name")
    main, target = F.concat(name, F.lit(":response")), F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "%20"))
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(CRLF * 2))
    with_response = F.concat(F.lit("WARC-Concurrent-To: <"), main, F.lit(">"))
    response = F.when(
        revisit,
        _record("revisit", main, http, target, digest, F.lit(f"WARC-Profile: {REVISIT_PROFILE}"),
                F.concat(F.lit("WARC-Refers-To: <"), F.col("stored"), F.lit(":response>")),
                F.lit("Content-Type: application/http; msgtype=response")),
    ).otherwise(_record("response", main, F.concat(http, F.col("payload")), target, digest, F.lit("Content-Type: application/http; msgtype=response")))
    request = _record("request", F.concat(name, F.lit(":request")), F.lit(f"GET / HTTP/1.1{CRLF * 2}"), target, with_response,
                      F.lit("Content-Type: application/http; msgtype=request"))
    metadata = _record("metadata", F.concat(name, F.lit(":metadata")), F.concat(F.lit("captureId: "), F.col("id"), F.lit(CRLF)), target,
                       with_response, F.lit("Content-Type: application/warc-fields"))
    # The line separator of the text writer is the pair of line ends that closes a record.
    (rows.select(F.explode(F.array(request, response, metadata)).alias("record")).write.option("lineSep", CRLF * 2)
     .option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(folder))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """Headers (names in lower case) and block of every record of one archive, plain or gzipped."""
    data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
    at, view = 0, memoryview(data)
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split(CRLF)[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(headers["content-length"])
        yield headers, view[end + 4 : end + 4 + size]
        at = end + 4 + size


def _fields(headers: dict[str, str], block: memoryview, payloads: bool) -> tuple:
    kind, size, digest, payload = headers["warc-type"], None, None, None
    if kind in ("response", "revisit"):
        ends = re.search(rb"\r\n\r\n", block)
        cut = ends.end() if ends else 0
        body = block[cut:]
        if kind == "response":
            size, digest, payload = len(body), hashlib.sha1(body).hexdigest(), bytes(body) if payloads else None
        else:
            length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", bytes(block[:cut]))
            size, digest = int(length[1]) if length else None, headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        payload = bytes(block) if payloads else None
    trim = lambda name: headers[name].strip("<>") if name in headers else None
    return trim("warc-record-id"), trim("warc-concurrent-to"), kind, headers.get("warc-target-uri"), trim("warc-refers-to"), size, digest, payload


def read_records(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives below ``folder``.

    Size and SHA-1 of a response are taken from its payload, those of a revisit from
    its headers. One task reads an archive whole, so keep archives well below its
    memory. Without ``payloads`` the blocks themselves stay behind.
    """
    schema = pa.schema([("record_id", pa.string()), ("concurrent_to", pa.string()), ("type", pa.string()), ("uri", pa.string()),
                        ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["content"]:
                rows = []
                for headers, block in parse_archive(archive.as_py()):
                    rows.append(_fields(headers, block, payloads))
                    if len(rows) == 2000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD_FIELDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: capture (the response's record id), request, response and metadata as structs.

    Requests and metadata join the response that they name in concurrent_to; all three
    meet under its id in a single shuffle. A part that is absent is null; of parts that
    repeat, one stays.
    """
    part = F.struct("record_id", "type", "uri", "refers_to", "payload_bytes", "payload_digest", "payload")
    pick = lambda kind, *types: F.max(F.when(F.col("type").isin(*types), part)).alias(kind)
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture")).agg(
        pick("request", "request"), pick("response", "response", "revisit"), pick("metadata", "metadata")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page and read it back: payload size and SHA-1, record type and the page a revisit refers to."""
    folder = run_folder(spark, "warc")
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    write_archives(pages.select(F.col("page_id").alias("capture_id"), "url", F.col("html").alias("payload")), folder)
    number = lambda column: F.expr(f"try_cast(split({column}, ':')[2] AS BIGINT)")
    return assemble_captures(read_records(spark, folder, payloads=False)).select(
        number("capture").alias("page_id"), "response.payload_bytes", "response.payload_digest",
        F.col("response.type").alias("record_type"), number("response.refers_to").alias("refers_to"),
    )
