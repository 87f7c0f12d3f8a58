"""Archive pages as WARC files and read them back.

``write_archive`` turns each page into a WARC/1.1 record: an HTTP response
with a chunked body, or a short ``revisit`` of an earlier equal payload.
Blocks longer than a segment continue in further records, which may end up
in any file.  Records are written by Spark's own file writer, so the archive
can lie in any store that Spark reaches.

``read_archive`` parses the files, brings the segments of a record together
by the identifier of its first one, joins them in order of their number,
checks the total length and decodes the chunked body.  Records that were never
cut are decoded where they are read.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapselens.runtime import ship_library

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Bytes of a block that one record holds, and of a body in one chunk.
SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 16
# Bytes of records that one file holds, about, before compression.
FILE_BYTES = 64 << 20


def base32_sha1(data: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32, as WARC digests are written."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(data), 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _parts(data: Column, size: int) -> Column:
    """A binary value cut into strings of ``size`` bytes (characters may be cut too); one at least."""
    last = F.greatest(F.floor((F.octet_length(data) - 1) / size), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(data, i * size + 1, F.lit(size)).cast("string"))


def _lines(*lines: Column) -> Column:
    """Header lines, each with its end; null lines are left out."""
    return F.concat_ws("", *[F.concat(line, F.lit(CRLF)) for line in lines])


def first_holders(pages: DataFrame, min_bytes: int, id_col: str = "page_id") -> DataFrame:
    """Payloads that repeat one of another page: ``id_col``, ``digest`` and ``refers_to``, the smallest id that holds it."""
    payloads = pages.where(F.octet_length("payload") >= min_bytes).select(id_col, "digest")
    shared = payloads.groupBy("digest").agg(F.min(id_col).alias("refers_to"), F.max(id_col).alias("last"))
    shared = shared.where(F.col("refers_to") < F.col("last")).drop("last")
    return (
        payloads.join(shared, "digest").where(F.col(id_col) != F.col("refers_to"))
        .select(id_col, "digest", "refers_to").distinct()
    )


def write_archive(
    pages: DataFrame, path: str, min_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    fetched_at: datetime.datetime | None = None,
) -> None:
    """Write one record per page to gzip files in the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the smallest id is a response and the others revisit it.  A null
    text is an empty payload, a null address is left out of the headers, and
    repeated rows of one id and payload are one record.  Rows without an id have
    no record, as nothing could name them.  ``fetched_at`` (with a time zone;
    by default now) is the date of all records.
    """
    pages = pages.where(F.col(id_col).isNotNull()).select(
        id_col, F.col(url_col).alias("url"), F.coalesce(html_col, F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", base32_sha1(F.col("payload")))
    size = pages.agg(F.avg(F.octet_length("payload"))).first()[0] or 0
    revisits = first_holders(pages, min_revisit_bytes, id_col)
    digest, refers_to = F.col("digest"), F.col("refers_to")
    # A page fetched again may hold another payload under the same id.
    pages = pages.dropDuplicates([id_col, "digest"]).join(revisits, [id_col, "digest"], "left")

    chunks = F.transform(_parts(F.col("payload"), chunk_bytes),
                         lambda c: F.concat(F.hex(F.octet_length(c)), F.lit(CRLF), c, F.lit(CRLF)))
    body = F.when(F.octet_length("payload") > 0, F.array_join(chunks, "")).otherwise(F.lit(""))
    kind = "Content-Type: text/html; charset=utf-8"
    response = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}{kind}{CRLF}Transfer-Encoding: chunked{CRLF}{CRLF}"),
                        body, F.lit(f"0{CRLF}{CRLF}"))
    head_only = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}{kind}{CRLF}Content-Length: "),
                         F.octet_length("payload").cast("string"), F.lit(CRLF + CRLF))
    block = F.when(refers_to.isNull(), response).otherwise(head_only)

    name = F.concat(F.lit("<urn:page:"), F.col(id_col).cast("string"), F.lit(":"), digest)
    segments = pages.select(
        id_col, "url", "digest", "refers_to", name.alias("name"), F.octet_length(block).alias("total"),
        F.posexplode(_parts(block.cast("binary"), segment_bytes)).alias("number", "part"),
    )
    date = (fetched_at or datetime.datetime.now(datetime.timezone.utc)).astimezone(datetime.timezone.utc)
    first, cut = F.col("number") == 0, F.col("total") > segment_bytes
    last = (F.col("number") + 1) * segment_bytes >= F.col("total")
    header = _lines(
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(~first, "continuation").when(refers_to.isNull(), "response").otherwise("revisit")),
        F.concat(F.lit("WARC-Record-ID: "), F.col("name"), F.when(first, ">").otherwise(F.concat(F.lit(":"), F.col("number"), F.lit(">")))),
        F.lit(f"WARC-Date: {date:%Y-%m-%dT%H:%M:%SZ}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        F.when(first, F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest)),
        F.when(first, F.concat(F.lit("WARC-Refers-To: <urn:page:"), refers_to.cast("string"), F.lit(":"), digest, F.lit(">"))),
        F.when(first & refers_to.isNotNull(), f"WARC-Profile: {REVISIT_PROFILE}"),
        F.when(first, "Content-Type: application/http; msgtype=response"),
        F.when(cut, F.concat(F.lit("WARC-Segment-Number: "), F.col("number") + 1)),
        F.when(~first, F.concat(F.lit("WARC-Segment-Origin-ID: "), F.col("name"), F.lit(">"))),
        F.when(cut & last, F.concat(F.lit("WARC-Segment-Total-Length: "), F.col("total"))),
        F.concat(F.lit("Content-Length: "), F.octet_length("part")),
    )
    # A record ends with two line ends; the writer adds the second.
    record = F.concat(header, F.lit(CRLF), F.col("part"), F.lit(CRLF))
    per_file = max(1, int(FILE_BYTES // (min(size, segment_bytes) + 600)))
    (segments.select(record.alias("record")).write.option("lineSep", CRLF).option("compression", "gzip")
     .option("maxRecordsPerFile", per_file).text(path))


def _unzipped(data: bytes) -> Iterator[bytes]:
    """Pieces of a gzip file, whatever number of members it has."""
    while data:
        reader = zlib.decompressobj(31)
        while data and not reader.eof:
            yield reader.decompress(data, 1 << 22)
            data = reader.unconsumed_tail
        data = reader.unused_data


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a gzip WARC file."""
    pieces, buffer = _unzipped(data), bytearray()

    def fill(enough) -> bool:
        while not enough():
            piece = next(pieces, None)
            if piece is None:
                return False
            buffer.extend(piece)
        return True

    while fill(lambda: b"\r\n\r\n" in buffer):
        end = buffer.index(b"\r\n\r\n")
        lines = bytes(buffer[:end]).decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {lines[0][:60]!r}")
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        start, length = end + 4, int(headers["content-length"])
        if not fill(lambda: len(buffer) >= start + length + 4):
            raise ValueError("the file ends inside a record")
        yield headers, bytes(buffer[start : start + length])
        del buffer[: start + length + 4]


def unchunk(body: bytes) -> bytes:
    """The payload of a chunked body, which must end with an empty chunk."""
    at, parts = 0, []
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
        if len(parts[-1]) != size or body[at - 2 : at] != b"\r\n":
            raise ValueError("a chunk is shorter than its size says")


SEGMENTS = pa.schema([("origin", pa.string()), ("segment", pa.int32()), ("total", pa.int64()), ("type", pa.string()),
                      ("digest", pa.string()), ("refers_to", pa.string()), ("block", pa.binary())])
PAGES = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                   ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
_SEGMENTS_SQL = "origin string, segment int, total long, type string, digest string, refers_to string, block binary"
_PAGES_SQL = ("record_id string, record_type string, refers_to string, payload_bytes long, "
              "payload_digest string, payload binary")


def _batches(rows: Iterator[tuple], schema: pa.Schema, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``limit`` bytes of the last column, or 5,000 rows."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"")
        if size >= limit or len(held) == 5000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _found(batches: Iterator[pa.RecordBatch], cut: bool) -> Iterator[tuple]:
    """Rows of ``SEGMENTS`` from the records that are segments (``cut``), or from all others."""
    for batch in batches:
        for data in batch.column(0):
            for headers, block in records(data.as_py()):
                if ("warc-segment-number" in headers) == cut:
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    total = headers.get("warc-segment-total-length")
                    yield (headers.get("warc-segment-origin-id", headers["warc-record-id"]),
                           int(headers.get("warc-segment-number", 1)), int(total) if total else None,
                           headers["warc-type"], digest, headers.get("warc-refers-to"), block)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches(_found(batches, True), SEGMENTS)


def _whole_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (page_of(origin, *about, block) for origin, _, _, *about, block in _found(batches, False))
    return _batches(rows, PAGES)


def page_of(origin: str, kind: str, digest: str | None, refers_to: str | None, block: bytes) -> tuple:
    """One row of ``read_archive`` from a whole record."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    if kind == "revisit":
        return origin, kind, refers_to, int(fields[b"content-length"]), digest, None
    payload = unchunk(body) if fields.get(b"transfer-encoding", b"").lower() == b"chunked" else body
    found = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if digest not in (None, found):
        raise ValueError(f"the payload of {origin} does not match its digest")
    return origin, kind, refers_to, len(payload), found, payload


def _reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records from segments that arrive in order of origin and number."""
    def rows() -> Iterator[tuple]:
        first: tuple | None = None
        parts: list[bytes] = []
        number = total = None
        def whole() -> tuple:
            block = b"".join(parts)
            if total is not None and len(block) != total or total is None and len(parts) > 1:
                raise ValueError(f"{first[0]} has {len(block)} bytes in {len(parts)} segments, not {total}")
            return page_of(*first, block)

        for batch in batches:
            for origin, segment, length, kind, digest, refers_to, block in zip(*(c.to_pylist() for c in batch.columns)):
                if first is None or origin != first[0]:
                    if first is not None:
                        yield whole()
                    first, parts, number, total = (origin, kind, digest, refers_to), [], 0, None
                if segment == number:  # an exact repeat
                    continue
                if segment != number + 1:
                    raise ValueError(f"{origin} lacks segment {number + 1}")
                parts.append(block)
                number, total = segment, length if length is not None else total
        if first is not None:
            yield whole()

    yield from _batches(rows(), PAGES)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive folder, with its full payload.

    Returns ``record_id``, ``record_type`` (response or revisit),
    ``refers_to``, ``payload_bytes``, ``payload_digest`` and ``payload`` (null
    for a revisit, whose size and digest are those of the payload it repeats).
    A missing segment, a wrong length or a wrong digest fails the job.
    """
    ship_library(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    whole = files.mapInArrow(_whole_records, _PAGES_SQL)
    # Only segments travel: the files are read twice instead of shuffled whole.
    ordered = files.mapInArrow(_segments, _SEGMENTS_SQL).repartition("origin").sortWithinPartitions("origin", "segment")
    return whole.unionByName(ordered.mapInArrow(_reassemble, _PAGES_SQL))
