"""Write pages to WARC archives and read archives back, also damaged ones.

Every record is a gzip member of its own.  When a record fails its checks, the reader looks
for the next member or version line that starts a valid record, goes on from there and
reports the bytes it had to leave out.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quarry.llm.batches import map_slices

GZIP_START = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
CHUNK = 1 << 16
# Records that a reading task hands on together.
ROWS_AT_ONCE = 64

SCHEMA = ("path string, start bigint, end bigint, problem string, record_type string, page_id bigint, "
          "refers_to bigint, url string, payload_digest string, payload_bytes bigint, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int, url: str | None, html: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the page's HTTP header and leaves its payload out."""
    payload = html.encode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    fields += [f"WARC-Payload-Digest: sha1:{digest(payload)}",
               "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0,
                   records_per_file: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of (page_id, url, html) to archives in the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest
    page_id becomes a response and the others revisits that refer to it.  A null html is an
    empty payload.  Rows that repeat a whole page are all written, with the same type.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    keys = rows.filter(F.octet_length("html") >= min_revisit_bytes).select("page_id", F.sha1("html").alias("sha"))
    first = keys.groupBy("sha").agg(F.min("page_id").alias("refers_to"))
    # Only page ids and digests meet here; the pages join on their own ids, which are not skewed.
    revisits = (keys.join(first, "sha").filter("page_id > refers_to")
                .select("page_id", "refers_to").distinct())

    def run(page_id, url, html, refers_to):
        members = []
        for row in zip(page_id, url, html, refers_to):
            member = gzip.compress(build_record(*row, date), 6, mtime=0)
            if member[-1]:
                member += gzip.compress(b"", mtime=0)
            members.append(member[:-1])
        return {"value": members}

    # A member ends in the high byte of its length, 0 below 16 MiB (longer ones get an empty
    # member after them).  The text writer puts exactly that byte after every row.
    (map_slices(rows.join(revisits, "page_id", "left"), run, "value binary")
     .select(F.col("value").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path))


def _unpack(data: bytes, start: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``start`` and the place after it."""
    member, content, at = zlib.decompressobj(31), [], start
    while not member.eof:
        if at >= len(data):
            raise ValueError("the member is cut off")
        content.append(member.decompress(data[at:at + CHUNK]))
        at += CHUNK
    return b"".join(content), min(at, len(data)) - len(member.unused_data)


def _page_number(value: str | None) -> int | None:
    return int(value.removeprefix("<urn:page:").removesuffix(">")) if value else None


def parse_record(data: bytes, start: int) -> tuple[dict, int]:
    """The record at ``start`` and the place after it; a ValueError or zlib.error if it is not valid."""
    packed = data.startswith(GZIP_START, start)
    content, end = _unpack(data, start) if packed else (data, start)
    if packed and not content:
        return {}, end
    at = 0 if packed else start
    split = content.find(b"\r\n\r\n", at)
    if not content.startswith(VERSION, at) or split < 0:
        raise ValueError("no record header")
    lines = content[at:split].decode().split("\r\n")[1:]
    fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
    close = split + 4 + int(fields["content-length"])
    if content[close:close + 4] != b"\r\n\r\n":
        raise ValueError("the record's length is wrong")
    http, _, payload = content[split + 4:close].partition(b"\r\n\r\n")
    record = {"record_type": fields["warc-type"], "page_id": _page_number(fields["warc-record-id"]),
              "refers_to": _page_number(fields.get("warc-refers-to")),
              "url": fields.get("warc-target-uri"),
              "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:")}
    if record["record_type"] == "revisit":
        size = next(int(line[15:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length:"))
        return record | {"payload_bytes": size}, end if packed else close + 4
    if digest(payload) != record["payload_digest"]:
        raise ValueError("the payload does not match its digest")
    return (record | {"payload_bytes": len(payload), "payload": payload},
            end if packed else close + 4)


def salvage(data: bytes) -> Iterator[dict]:
    """Every valid record of an archive with its place, and every gap between them with its problem."""
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            record, end = parse_record(data, at)
        except (ValueError, KeyError, StopIteration, zlib.error) as error:
            if gap is None:
                gap, problem = at, f"{type(error).__name__}: {error}"
            starts = [data.find(mark, at + 1) for mark in (GZIP_START, VERSION)]
            at = min((start for start in starts if start >= 0), default=len(data))
            continue
        if gap is not None:
            yield {"start": gap, "end": at, "problem": problem}
            gap = None
        if record:
            yield record | {"start": at, "end": end}
        at = end
    if gap is not None:
        yield {"start": gap, "end": len(data), "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of the archives under ``path``, gzipped by record or plain.

    A gap has a ``problem`` and no page.  Revisits have the size and digest of the payload
    they refer to, but no ``payload``.  One task reads an archive whole and unpacks a few records
    at a time, so archives should stay well under an executor's memory.
    """
    schema = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def run(batches):
        for batch in batches:
            for name, data in zip(*(batch[column] for column in ("path", "content"))):
                rows = ({"path": name.as_py()} | row for row in salvage(data.as_py()))
                while some := list(islice(rows, ROWS_AT_ONCE)):
                    yield pa.RecordBatch.from_pylist(some, schema=schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, SCHEMA)
