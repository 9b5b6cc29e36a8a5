"""WARC archives without repeated payloads.

Only headers are compared: the digest and size of each payload are shuffled,
and every later copy becomes a revisit record that names the original
response. Archives are written by Spark's text writer with the WARC record
end as its line end, so files are committed as a whole, on any file system
that Spark writes to, and a lost executor leaves no half-written archive.
Payloads are text here; their bytes are written as they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.work import free_name, table
from tributary.session import work_dir

RECORD_END = "\r\n\r\n"
VERSION = "WARC/1.1\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_PAYLOAD_BYTES = 100


def resolve_revisits(records: DataFrame, min_bytes: int = MIN_PAYLOAD_BYTES) -> DataFrame:
    """Add ``payload_digest``, ``payload_bytes``, ``record_type`` and ``refers_to``.

    ``records`` has ``record_id`` and ``payload``. Of records with equal
    payloads of ``min_bytes`` or more, the one with the smallest id is the
    response and the others revisit it; a smaller payload is always a
    response. A null payload is empty. Records that repeat the smallest id
    with the same payload, and records without an id where none has one, are
    responses too. Other columns are kept.
    """
    payload = F.coalesce("payload", F.lit(""))
    full = records.withColumns({"payload_digest": F.sha2(payload, 256),
                                "payload_bytes": F.octet_length(payload).cast("long")})
    headers = full.select("record_id", "payload_digest", "payload_bytes").filter(F.col("payload_bytes") >= min_bytes)
    first = (headers.groupBy("payload_digest")
             .agg(F.min("record_id").alias("refers_to"), F.min("payload_bytes").alias("payload_bytes"),
                  F.count("*").alias("copies")).filter("copies > 1 and refers_to is not null"))
    # Joined on the size too, so that both sides are exchanged and the headers
    # of a payload with very many copies can be split over tasks.
    link = free_name("link", full)
    revisits = (headers.join(first, ["payload_digest", "payload_bytes"])
                .filter(~F.col("record_id").eqNullSafe(F.col("refers_to")))
                .select("record_id", "payload_digest", "refers_to").distinct()
                .select(F.struct("record_id", "payload_digest", "refers_to").alias(link)))
    # Payloads move once, by record, which spreads the copies of a hot payload.
    return (full.join(revisits, F.col("record_id").eqNullSafe(F.col(f"{link}.record_id"))
                      & (F.col("payload_digest") == F.col(f"{link}.payload_digest")), "left")
            .withColumn("refers_to", F.col(f"{link}.refers_to")).drop(link)
            .withColumn("record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")))


def _header(name: str, value: Column) -> Column:
    """``name: value`` and its line end; nothing for a null. Line ends inside a value become blanks."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), "[\\r\\n]+", " "),
                               F.lit("\r\n")), F.lit(""))


def write_archives(resolved: DataFrame, path: str, captured_at: str) -> None:
    """Write the records of :func:`resolve_revisits`, with ``url``, as gzipped WARC files.

    A response holds the HTTP headers and the payload, a revisit the HTTP
    headers alone. The HTTP content length is always that of the full payload.
    """
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit("\r\n\r\n"))
    revisit = F.col("record_type") == "revisit"
    block = F.concat(http, F.when(revisit, "").otherwise(F.coalesce("payload", F.lit(""))))
    record = F.concat(
        F.lit(VERSION), _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:record:"), F.col("record_id").cast("string"), F.lit(">"))),
        _header("WARC-Date", F.lit(captured_at)), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        _header("WARC-Profile", F.when(revisit, PROFILE)),
        _header("WARC-Refers-To", F.concat(F.lit("<urn:record:"), F.col("refers_to").cast("string"), F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)
    resolved.select(record.alias("value")).write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


FIELDS = ("record_id", "record_type", "url", "payload_digest", "refers_to")
HEADERS = ("warc-record-id", "warc-type", "warc-target-uri", "warc-payload-digest", "warc-refers-to")


def _complete(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record.

    ``pieces`` are the parts of archives between record boundaries. A payload
    may hold the boundary's bytes itself; the content length tells, and the
    next piece is then joined on again. A boundary right after a line end can
    be missed, so what follows a record in its piece is the next record.
    """
    boundary = (RECORD_END + VERSION).encode()
    for piece in pieces:
        rest = piece.removeprefix(VERSION.encode())
        while rest:
            head, _, block = rest.partition(b"\r\n\r\n")
            fields = {k.strip().lower(): v.strip() for k, _, v in
                      (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")) if k}
            if "content-length" not in fields:
                raise ValueError("archive holds bytes that are no record")
            length, parts = int(fields["content-length"]), [block]
            have = len(block)
            while have < length:
                more = next(pieces, None)
                if more is None:
                    raise ValueError(f"archive ends inside record {fields.get('warc-record-id')}")
                parts += [boundary, more]
                have += len(boundary) + len(more)
            block = b"".join(parts)
            yield fields, block[:length]
            rest = block[length:]
            if rest and rest != RECORD_END.encode():
                if not rest.startswith(boundary):
                    raise ValueError(f"archive holds bytes that are no record after record {fields.get('warc-record-id')}")
                rest = rest[len(boundary):]
            else:
                rest = b""


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives below ``path``, one row each.

    ``payload_bytes`` is that of the full payload, ``payload`` is null for a
    revisit. A response whose payload does not match its digest is an error,
    and so are bytes that belong to no record. Empty archives give no rows.
    """
    pieces = (spark.read.option("lineSep", RECORD_END + VERSION).text(path)
              .select(F.col("value").cast("binary").alias("value")))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [*FIELDS, "payload_bytes", "payload"]
        rows: list[tuple] = []
        size = 0

        def out() -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [()] * len(names)
            kinds = [pa.string()] * len(FIELDS) + [pa.int64(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for fields, block in _complete(value.as_py() for batch in batches for value in batch.column("value")):
            http, _, payload = block.partition(b"\r\n\r\n")
            length = int(http.lower().rpartition(b"content-length:")[2].split(b"\r\n")[0])
            values = [fields.get(h) for h in HEADERS]
            if values[1] == "response" and values[3] != "sha256:" + hashlib.sha256(payload).hexdigest():
                raise ValueError(f"payload of record {values[0]} does not match its digest")
            rows.append((*values, length, payload.decode("utf-8", "replace") if values[1] == "response" else None))
            size += len(payload)
            if size > 1 << 24 or len(rows) >= 5000:
                yield out()
                rows, size = [], 0
        yield out()

    return pieces.mapInArrow(parse, ", ".join(f"{f} string" for f in FIELDS) + ", payload_bytes long, payload string")


def page_archive_records(spark: SparkSession, root: str, captured_at: str = "2026-03-15T00:00:00Z") -> DataFrame:
    """Archive every page, with repeated payloads as revisits, and report what the archives hold."""
    pages = table(spark, root, "pages").select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload"))
    path = work_dir(spark, "warc")
    write_archives(resolve_revisits(pages), path, captured_at)

    def page(column: str) -> Column:
        return F.expr(f"try_cast(nullif(regexp_extract({column}, '^<urn:record:(-?[0-9]+)>$', 1), '') as bigint)")

    return read_archives(spark, path).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.regexp_replace("payload_digest", "^sha256:", "").alias("payload_digest"), "record_type",
        page("refers_to").alias("refers_to"))
