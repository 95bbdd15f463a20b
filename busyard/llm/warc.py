"""Web archives: write captures as WARC records and put them together again.

A capture is a transaction of several records: the request, the response (or a
revisit, when the same payload is already archived) and metadata.  Records
name each other through ``WARC-Concurrent-To``; nothing else ties them
together, and they may lie in different files.

Archives are gzip files, as is usual for WARC.  Spark reads them line by line,
one file per task from start to end, and a parser in the task cuts records by
their stated length.  So a payload may hold any bytes, and a task holds one
record at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from busyard.llm.tables import saved

CRLF = "\r\n"
#: Payloads below this many bytes are archived again rather than referred to.
MIN_REVISIT_BYTES = 100
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Record types that stand for a capture; all others belong to one.
CAPTURE_TYPES = ("response", "revisit", "resource")

_RECORDS = pa.schema({
    "record_id": pa.string(), "type": pa.string(), "url": pa.string(), "date": pa.string(), "concurrent_to": pa.list_(pa.string()),
    "refers_to": pa.string(), "http": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(),
})
_RECORD_TYPES = (
    "record_id string, type string, url string, date string, concurrent_to array<string>, refers_to string, http string, "
    "payload_bytes long, payload_digest string, payload binary"
)


def record_id(capture_id: Column, part: str) -> Column:
    """Identifier of one record of a capture, e.g. ``<urn:capture:17:response>``."""
    return F.concat(F.lit("<urn:capture:"), F.coalesce(capture_id.cast("string"), F.lit("")), F.lit(f":{part}>"))


def capture_id(record: Column) -> Column:
    """The capture's id within an identifier made by ``record_id``; NULL where it has none."""
    return F.nullif(F.regexp_extract(record, r"^<urn:capture:(.*):\w+>$", 1), F.lit(""))


def _record(headers: list[tuple[str, Column | str]], block: Column) -> Column:
    """A record without the two line ends that close it; a header with a NULL value is left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit(CRLF)) for name, value in headers]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(CRLF * 2))
    return F.concat(F.lit(f"WARC/1.1{CRLF}"), F.concat_ws("", *lines), length, block)


def first_captures(captures: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``capture_id`` and ``first_id`` of captures whose payload an earlier one (a smaller id) already has."""
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    digests = captures.where("capture_id is not null").select("capture_id", F.octet_length(payload).alias("n"), F.sha2(payload, 256).alias("digest"))
    long_ones = digests.where(F.col("n") >= min_bytes).select("capture_id", "digest")
    repeated = long_ones.groupBy("digest").agg(F.min("capture_id").alias("first_id"), F.max("capture_id").alias("last_id"))
    return long_ones.join(repeated.where("first_id < last_id"), "digest").where("capture_id > first_id").select("capture_id", "first_id").distinct()


def write_captures(captures: DataFrame, path: str, *, date: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Archive ``capture_id``, ``url`` and ``payload`` (text or binary) under ``path``.

    Each row gives a request, a metadata and a response record.  Payloads of at
    least ``min_revisit_bytes`` that a capture with a smaller id has too are
    not stored again: the row gives a revisit record that refers to the
    response.  ``date`` (ISO 8601, UTC) is the capture time.  A NULL payload is
    empty, a NULL url is left out; rows without an id are always responses.
    Line ends in urls are percent-encoded.
    """
    # The table of revisits is saved first: its size then decides how it is joined.
    revisits = saved(first_captures(captures, min_revisit_bytes), "revisits")
    rows = captures.select("capture_id", "url", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.join(revisits, "capture_id", "left")
    own = lambda part: record_id(F.col("capture_id"), part)
    is_revisit = F.col("first_id").isNotNull()
    digest = F.concat(F.lit("sha256:"), F.sha2("payload", 256))
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    common = [("WARC-Target-URI", url), ("WARC-Date", date)]
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=UTF-8{CRLF}Content-Length: "),
        F.octet_length("payload").cast("string"), F.lit(CRLF * 2),
    )
    response = _record(
        [
            ("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")), ("WARC-Record-ID", own("response")), *common,
            ("WARC-Payload-Digest", digest), ("WARC-Refers-To", F.when(is_revisit, record_id(F.col("first_id"), "response"))),
            ("WARC-Profile", F.when(is_revisit, SAME_PAYLOAD)), ("Content-Type", "application/http; msgtype=response"),
        ],
        F.when(is_revisit, http.cast("binary")).otherwise(F.concat(http.cast("binary"), F.col("payload"))).cast("string"),
    )
    target = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^:]*://[^/?#]*([^#]*)", 1)
    request = _record(
        [("WARC-Type", "request"), ("WARC-Record-ID", own("request")), ("WARC-Concurrent-To", own("response")), *common,
         ("Content-Type", "application/http; msgtype=request")],
        F.concat(F.lit("GET "), F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target)), F.lit(f" HTTP/1.1{CRLF * 2}")),
    )
    metadata = _record(
        [("WARC-Type", "metadata"), ("WARC-Record-ID", own("metadata")), ("WARC-Concurrent-To", own("response")), *common,
         ("Content-Type", "application/warc-fields")],
        F.concat(F.lit("payloadLength: "), F.octet_length("payload").cast("string"), F.lit(CRLF)),
    )
    records = rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("compression", "gzip").option("lineSep", CRLF * 2).text(path)


def _parse(head: bytes, block: bytes) -> tuple:
    fields: dict[str, list[str]] = {}
    for line in head.decode("utf-8", "replace").split(CRLF)[1:]:
        name, _, value = line.partition(":")
        fields.setdefault(name.strip().lower(), []).append(value.strip())
    first = lambda name: fields.get(name, [None])[0]
    http, payload = None, block
    if (first("content-type") or "").startswith("application/http"):
        top, _, payload = block.partition(b"\r\n\r\n")
        http = top.decode("utf-8", "replace")
    size, digest = len(payload), sha256(payload).hexdigest()
    if first("warc-type") == "revisit":
        # The payload lies elsewhere; the record says what it was.
        lengths = [line.partition(":")[2].strip() for line in (http or "").split(CRLF) if line.lower().startswith("content-length:")]
        size = int(lengths[0]) if lengths and lengths[0].isdigit() else None
        digest = (first("warc-payload-digest") or "").removeprefix("sha256:") or None
    return (
        first("warc-record-id"), first("warc-type"), first("warc-target-uri"), first("warc-date"), fields.get("warc-concurrent-to", []),
        first("warc-refers-to"), http, size, digest, payload,
    )


class RecordCutter:
    """Cuts a stream of bytes into WARC records by their ``Content-Length``."""

    def __init__(self) -> None:
        self.held, self.need = bytearray(), 0

    def feed(self, data: bytes) -> Iterator[tuple]:
        self.held += data
        at = 0
        while len(self.held) - at >= self.need:
            while self.held[at:at + 2] == b"\r\n":
                at += 2
            end = self.held.find(b"\r\n\r\n", at)
            if end < 0:
                self.need = 0
                break
            head = bytes(self.held[at:end])
            if not head.startswith(b"WARC/"):
                raise ValueError(f"no WARC record begins here: {head[:60]!r}")
            length = next((int(line[15:]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")), 0)
            self.need = end + 4 + length - at
            if len(self.held) - at < self.need:
                break
            yield _parse(head, bytes(self.held[end + 4:end + 4 + length]))
            at, self.need = end + 4 + length, 0
            if at >= len(self.held):
                break
        del self.held[:at]

    def close(self) -> None:
        if self.held.strip():
            raise ValueError("the archive ends within a record")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzip-compressed WARC files under ``path``.

    ``payload`` is what follows the HTTP header, or the whole block of other
    records.  A revisit has an empty payload, and the size and digest of the
    one it refers to.  An archive that is cut off or damaged raises an error.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, current = RecordCutter(), None
        for batch in batches:
            lines, files = batch.column(0).to_pylist(), batch.column(1).to_numpy()
            edges = [0, *(i for i in range(1, len(files)) if files[i] != files[i - 1]), len(files)] if files[0] != files[-1] else [0, len(files)]
            for start, end in zip(edges, edges[1:]):
                if files[start] != current:
                    cutter.close()
                    cutter, current = RecordCutter(), files[start]
                records = list(cutter.feed(b"\n".join(lines[start:end]) + b"\n"))
                if records:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*records), _RECORDS)], schema=_RECORDS)
        cutter.close()

    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("value").cast("binary").alias("value"), F.xxhash64("_metadata.file_path").alias("file")).mapInArrow(cut, _RECORD_TYPES)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture from ``records`` (as ``read_records`` returns them).

    The link between a capture's response and its other records may stand on
    either side.  Returns ``capture`` (the response, revisit or resource
    record), ``requests`` and ``metadata`` (arrays of records, by identifier).
    Records that name no capture present in the archives form rows of their
    own, with a NULL ``capture``.
    """
    fields = [F.col(name) for name in records.columns]
    captures = records.where(F.col("type").isin(*CAPTURE_TYPES))
    others = records.where(~F.col("type").isin(*CAPTURE_TYPES) | F.col("type").isNull())
    named = captures.select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("named_by")).distinct()
    linked = others.join(named, "record_id", "left").select(
        F.coalesce("named_by", F.get("concurrent_to", F.lit(0)), "record_id").alias("of"), F.struct(*fields).alias("record")
    )
    parts = linked.groupBy("of").agg(
        F.sort_array(F.collect_list(F.when(F.col("record.type") == "request", F.col("record")))).alias("requests"),
        F.sort_array(F.collect_list(F.when(~F.col("record.type").eqNullSafe("request"), F.col("record")))).alias("metadata"),
    )
    whole = captures.select(F.col("record_id").alias("capture_record"), F.struct(*fields).alias("capture"))
    return whole.join(parts, F.col("capture_record") == F.col("of"), "full").select("capture", "requests", "metadata")
