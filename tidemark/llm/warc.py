"""WARC archives of web pages: writing them, reading them back and putting captures together.

Each page becomes a request, a response and a metadata record.  A page whose
payload another page already holds gets a revisit record without a payload
instead of a response.  Archives are text files in the sense of Spark's writer:
a record ends with two line breaks, which is the row separator here.  So any
storage that Spark can write can hold them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import Workspace

BREAK = "\r\n"
END = BREAK * 2
SMALLEST_SHARED = 100
RECORDS = "record_id string, record_type string, concurrent_to array<string>, target_uri string, payload_digest string, fields map<string, string>, payload binary"


def _record(kind: str, record_id: Column, content_type: str, block: Column, **headers: Column) -> Column:
    """Text of a record up to its final line breaks.  A header whose value is NULL is left out."""
    named = [("WARC-Record-ID", record_id), *((name.replace("_", "-"), value) for name, value in headers.items())]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in named]
    return F.concat(F.concat_ws(BREAK, F.lit(f"WARC/1.1{BREAK}WARC-Type: {kind}"), *lines, F.lit(f"Content-Type: {content_type}"),
                                F.concat(F.lit("Content-Length: "), F.octet_length(block))), F.lit(END), block)


def write_archive(pages: DataFrame, path: str) -> None:
    """Write three records for each page: request, response or revisit, and metadata.

    Of pages with equal payloads of at least ``SMALLEST_SHARED`` bytes, the one
    with the smallest ``page_id`` keeps the payload.  A NULL html is an empty
    payload, and a NULL url an empty target.  Record ids are random, so repeated
    rows are captures of their own.
    """
    html = F.coalesce("html", F.lit(""))
    page = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"\s", "%20").alias("url"), html.alias("html"),
                        F.sha2(html, 256).alias("digest"))
    shared = (pages.where(F.octet_length(html) >= SMALLEST_SHARED).groupBy(F.sha2(html, 256).alias("digest"))
              .agg(F.min(F.struct("page_id", F.coalesce("url", F.lit("")).alias("url"))).alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "first"))
    # Few payloads are shared, and a frequent one is a single row here: Spark can split its pages over many tasks.
    page = page.join(shared, "digest", "left").withColumn("id", F.expr("uuid()"))
    revisit = F.coalesce(F.col("first.page_id") != F.col("page_id"), F.lit(False))
    name = lambda part: F.concat(F.lit("<urn:uuid:"), F.concat(F.substring("id", 1, 35), F.lit(part)), F.lit(">"))
    # The last digit tells the three records of a capture apart.
    request, response, metadata = name("0"), name("1"), name("2")
    target = {"WARC_Target_URI": F.col("url"), "WARC_Date": F.lit("1970-01-01T00:00:00Z")}
    digest = F.concat(F.lit("sha256:"), F.col("digest"))
    answer = F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{END}")
    about = F.concat_ws(BREAK, F.concat(F.lit("pageId: "), F.col("page_id")),
                        F.concat(F.lit("payloadLength: "), F.octet_length("html")),
                        F.when(revisit, F.concat(F.lit("refersToPage: "), F.col("first.page_id"))), F.lit(""))
    path_part = F.regexp_replace("url", r"^[a-z]+://[^/]*", "")
    records = F.array(
        _record("request", request, "application/http; msgtype=request",
                F.concat(F.lit("GET "), path_part, F.lit(f" HTTP/1.1{END}")), WARC_Concurrent_To=response, **target),
        F.when(revisit, _record("revisit", response, "application/http; msgtype=response", answer, WARC_Payload_Digest=digest,
                                WARC_Profile=F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                                WARC_Refers_To_Target_URI=F.col("first.url"), **target))
        .otherwise(_record("response", response, "application/http; msgtype=response", F.concat(answer, F.col("html")),
                           WARC_Payload_Digest=digest, **target)),
        _record("metadata", metadata, "application/warc-fields", about, WARC_Concurrent_To=response, **target))
    (page.select(F.explode(records).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path))


def _lines(text: str) -> list[tuple[str, str]]:
    return [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in text.split(BREAK)) if k.strip()]


def _parse(header: bytes, block: bytes) -> tuple:
    lines = _lines(header.decode(errors="replace").partition(BREAK)[2])
    head = dict(lines)
    kind, fields, payload = head.get("WARC-Type"), {}, None
    if kind == "response":
        payload = block.partition(END.encode())[2]
    elif kind == "metadata":
        fields = dict(_lines(block.decode(errors="replace")))
    # The only header that a record may repeat.
    concurrent = [value for name, value in lines if name == "WARC-Concurrent-To"]
    return (head.get("WARC-Record-ID"), kind, concurrent, head.get("WARC-Target-URI"),
            head.get("WARC-Payload-Digest"), list(fields.items()), payload)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the pieces between double line breaks to records again, by the length that each header states."""
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.list_(pa.string())), ("target_uri", pa.string()),
                        ("payload_digest", pa.string()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
    separator, header, parts, missing = END.encode(), b"", [], 0
    for whole in batches:
        for at in range(0, whole.num_rows, 512):
            rows = []
            for piece in whole.column(0).slice(at, 512).to_pylist():
                if not header:
                    header = piece.lstrip(b"\r\n")
                    length = re.search(rb"(?mi)^content-length: *(\d+)", header)
                    missing = int(length[1]) if length else 0
                    continue
                parts.append(piece)
                missing -= len(piece)
                if missing > 0:
                    parts.append(separator)
                    missing -= len(separator)
                if missing <= 0:
                    # A block that ends with line breaks has them cut off or split between two pieces.
                    block = b"".join(parts)
                    rows.append(_parse(header, block[:len(block) + missing] if missing < 0 else block))
                    header, parts = b"", []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives below ``path``, with the payload of responses and the fields of metadata records."""
    lines = spark.read.option("lineSep", END).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(_records, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: its answer with the request and the metadata that are concurrent to it.

    Either record may name the other.  The nested columns hold all columns of
    ``records``, which are read several times, so they are best stored.  A capture
    without a request or metadata record has NULL there; of several, the one with the smallest id counts.
    """
    row = F.struct(*records.columns)
    is_answer = F.col("record_type").isin("response", "revisit")
    answers = records.where(is_answer).select(F.col("record_id").alias("capture_id"), row.alias("answer"))
    others = records.where(F.col("record_type").isin("request", "metadata")).select("record_id", "concurrent_to", row.alias("other"))
    naming = others.select(F.explode("concurrent_to").alias("capture_id"), "other")
    named = answers.select("capture_id", F.explode("answer.concurrent_to").alias("record_id")).join(others, "record_id").select("capture_id", "other")
    first = lambda kind: F.min_by("other", F.when(F.col("other.record_type") == kind, F.col("other.record_id"))).alias(kind)
    parts = naming.union(named).groupBy("capture_id").agg(first("request"), first("metadata"))
    return answers.join(parts, "capture_id", "left")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives in the shared checkpoint folder and report what reading them back gives."""
    space = Workspace(pages.sparkSession)
    write_archive(pages, f"{space.path}/archive")
    records = read_archive(pages.sparkSession, f"{space.path}/archive")
    # The payload itself stays out of the joins, and the archive is unpacked once.
    light = space.store(records.select("record_id", "record_type", "concurrent_to", "target_uri", "payload_digest", "fields",
                                       F.length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("computed")), "records")
    fields = F.col("metadata.fields")
    return assemble_captures(light).select(
        fields["pageId"].cast("long").alias("page_id"),
        F.coalesce("answer.payload_bytes", fields["payloadLength"].cast("long")).alias("payload_bytes"),
        F.coalesce("answer.computed", F.regexp_replace("answer.payload_digest", "^sha256:", "")).alias("payload_digest"),
        F.col("answer.record_type").alias("record_type"), fields["refersToPage"].cast("long").alias("refers_to"))
