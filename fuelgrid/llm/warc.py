r"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a record about itself that names its version, 1 or 2.
Each record is a header line, whose fields depend on that version and whose last
one declares the content's length, then the content and a line break. WARC
records state more, which is derived here: an identifier from the record's place,
an ISO time from the 14-digit date, the record's type, and the payload's digest.

Equal payloads are stored once: one record is the response, the others revisit it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelgrid.llm.batches import slices

#: Fields of a header line after the URL, by version.
FIELDS = {
    b"1": ("ip", "date", "mime", "length"),
    b"2": ("ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"),
}
RECORD = "record_id string, type string, url string, ip string, date string, mime string, http_header string, payload binary, digest string"
#: Bytes of payload in a batch of records.
BATCH_BYTES = 16 << 20


def batched(records: Iterator[dict], schema: str, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Record batches of about ``BATCH_BYTES`` of payload."""
    types = {"binary": pa.binary(), "string": pa.string(), "boolean": pa.bool_()}
    fields = pa.schema([(name, types[kind]) for name, kind in (field.split() for field in schema.split(", "))])
    rows, size = [], 0
    for record in records:
        rows.append({name: record.get(name) for name in names})
        size += len(record.get("payload") or b"")
        if size > BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, fields)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, fields)


def split_http(content: bytes) -> tuple[bytes | None, bytes]:
    """The HTTP header with its closing blank line, and the payload; without a header all is payload."""
    if not content.startswith(b"HTTP/"):
        return None, content
    end = re.search(rb"\r?\n\r?\n", content)
    return (content[: end.end()], content[end.end() :]) if end else (content, b"")


def warc_date(date: str, fallback: str = "19700101000000") -> str:
    """ISO time of an ARC date, which may lack its last digits."""
    if not re.fullmatch(r"\d{4,14}", date):
        date = fallback
    date += "00000101000000"[len(date) :]
    return f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_arc(path: str, data: bytes) -> Iterator[dict]:
    """The archive's records; it may be gzipped, as a whole or record by record.

    A record whose declared length goes beyond the file's end has what is there.
    A header line with too few fields ends the archive with a ValueError.
    """
    if data.startswith(b"\x1f\x8b"):
        data = gzip.decompress(data)
    at, fields, opened = 0, FIELDS[b"1"], "19700101000000"
    while at < len(data):
        end = data.find(b"\n", at)
        line = data[at : end if end >= 0 else len(data)].strip()
        if not line:
            at += 1
            continue
        start = at + len(data[at:end]) + 1 if end >= 0 else len(data)
        if line.startswith(b"filedesc:"):
            fields = FIELDS.get(data[start : start + 1], FIELDS[b"1"])
            # The line about the file itself has the fields of version 1 in some archives of version 2.
            url, *values = line.rsplit(b" ", len(fields)) if line.count(b" ") >= len(fields) else line.rsplit(b" ", 4)
        else:
            url, *values = line.rsplit(b" ", len(fields))
        if len(values) not in (4, len(fields)) or not values[-1].isdigit():
            raise ValueError(f"{path}: no header line at byte {at}: {line[:80]!r}")
        named = dict(zip(fields if len(values) == len(fields) else FIELDS[b"1"], (x.decode("utf-8", "replace") for x in values), strict=True))
        content = data[start : start + int(named["length"])]
        about = url.startswith(b"filedesc:")
        opened = named["date"] if about else opened
        header, payload = split_http(content)
        yield {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}>",
            "type": "warcinfo" if about else "response" if header else "resource",
            "url": url.decode("utf-8", "replace"), "ip": named["ip"], "date": warc_date(named["date"], opened), "mime": named["mime"],
            "http_header": header and header.decode("latin-1"), "payload": payload, "digest": sha1(payload),
        }
        at = start + int(named["length"])


def read_arcs(files: DataFrame) -> DataFrame:
    """The records of ARC files given as ``path`` and ``content``, as Spark's binaryFile source reads them."""
    names = [field.split()[0] for field in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (
            record
            for batch in batches
            for i in range(batch.num_rows)
            for record in parse_arc(batch.column("path")[i].as_py(), batch.column("content")[i].as_py() or b"")
        )
        return batched(found, RECORD, names)

    return files.select("path", "content").mapInArrow(run, RECORD)


def warc_record(x: dict) -> bytes:
    """A WARC record without the two line breaks that end it."""
    header = (x["http_header"] or "").encode("latin-1")
    block = header + (b"" if x["refers_to"] else x["payload"])
    http = bool(header)
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if x['refers_to'] else x['type']}", f"WARC-Record-ID: {x['record_id']}", f"WARC-Date: {x['date']}",
        f"WARC-Target-URI: {x['url']}" if x["type"] != "warcinfo" else f"WARC-Filename: {x['url'].removeprefix('filedesc://')}",
        f"WARC-IP-Address: {x['ip']}" if x["type"] != "warcinfo" else "", f"WARC-Payload-Digest: sha1:{x['digest']}",
        f"WARC-Refers-To: {x['refers_to']}" if x["refers_to"] else "",
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if x["refers_to"] else "",
        f"Content-Type: {'application/http; msgtype=response' if http else x['mime']}", f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(filter(None, lines)).encode() + b"\r\n\r\n" + block


def write_warcs(records: DataFrame, path: str, order: str = "record_id", smallest: int = 0) -> None:
    """Write the records as gzipped WARC files into the new folder ``path``.

    Of responses with equal payloads of at least ``smallest`` bytes, the one with
    the largest ``order`` (null is lowest, the record's id breaks ties) stays a
    response and the others revisit it. An empty table gives no records.
    """
    order_key = F.struct(F.col(order), "record_id")
    eligible = (F.col("type") == "response") & (F.octet_length("payload") >= smallest)
    first = records.where(eligible).groupBy("digest").agg(F.max(order_key).alias("kept")).select("digest", F.col("kept.record_id").alias("kept"))
    marked = records.join(first, "digest", "left").withColumn("refers_to", F.when(eligible & (F.col("kept") != F.col("record_id")), F.col("kept")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "payload", BATCH_BYTES):
                yield pa.RecordBatch.from_pydict({"record": pa.array([warc_record(x) for x in part.to_pylist()], pa.binary())})

    names = [field.split()[0] for field in RECORD.split(", ")]
    packed = marked.select(*names, "refers_to").mapInArrow(pack, "record binary")
    # Spark's text writer puts bytes through unchanged, and the separator that ends a WARC record after each.
    packed.select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


READ = "record_id string, type string, url string, date string, http_header string, payload binary, digest string, refers_to string, intact boolean"


def parse_warc(data: bytes) -> Iterator[dict]:
    """The records of a gzipped WARC file; ``intact`` tells if a stored payload has its stated digest."""
    data, at = gzip.decompress(data), 0
    while at < len(data):
        start = data.index(b"\r\n\r\n", at) + 4
        lines = data[at:start].decode().split("\r\n")[1:]
        named = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines if line)}
        end = start + int(named["content-length"])
        header, payload = split_http(data[start:end])
        kind, digest = named["warc-type"], named["warc-payload-digest"].removeprefix("sha1:")
        yield {
            "record_id": named["warc-record-id"], "type": kind, "url": named.get("warc-target-uri"), "date": named["warc-date"],
            "http_header": header and header.decode("latin-1"), "payload": None if kind == "revisit" else payload, "digest": digest,
            "refers_to": named.get("warc-refers-to"), "intact": kind == "revisit" or sha1(payload) == digest,
        }
        at = end + 4


def read_warcs(spark: SparkSession, path: str) -> DataFrame:
    """The records of the gzipped WARC files in a folder; a revisit has no payload of its own."""
    names = [field.split()[0] for field in READ.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batched((x for batch in batches for i in range(batch.num_rows) for x in parse_warc(batch.column("content")[i].as_py())), READ, names)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(run, READ)
