"""Web archives: pages written as WARC records, and a reader that gets past damage.

Every record is a gzip member of its own, so a damaged stretch costs only the records it touches. The reader checks the
member's checksum, the record's length and both digests. Where a check fails, it looks for the next
member or version line that passes all of them, goes on there, and reports the bytes between as a gap.
Archives may also be uncompressed, or hold several records in a member.

Spark writes and reads the files, so they can lie in any store it knows. A task holds one archive at a time.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

#: Payload for each archive file that is written: as many records as have so many bytes on average.
ARCHIVE_BYTES = 32 << 20
#: Parts into which the pages of one payload are dealt when they look up its first page.
LOOKUP_PARTS = 32

VERSION = b"WARC/1."
MEMBER = b"\x1f\x8b\x08"
_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_FIELD = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)\r\n")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return b32encode(sha1(data).digest()).decode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One record as a gzip member: the page's response, or a revisit of the page it ``refers_to``, without the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>"}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f-\x9f]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode()), url)
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


class Damaged(Exception):
    """Why no record can be read at a place."""


@dataclass
class Record:
    fields: dict[str, str]
    payload: bytes
    payload_bytes: int


def read_record(data: bytes, at: int) -> tuple[Record, int]:
    """The uncompressed record that begins at ``at``, fully checked, and where it ends."""
    header = _HEADER.match(data, at)
    if not header:
        raise Damaged("no record header")
    fields = {name.decode("latin-1").lower(): value.decode("utf-8", "replace") for name, value in _FIELD.findall(header[1])}
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise Damaged("no content length")
    end = header.end() + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("wrong content length")
    block = data[header.end():end]
    if fields.get("warc-block-digest", "").startswith("sha1:") and fields["warc-block-digest"][5:] != digest(block):
        raise Damaged("wrong block digest")
    http, payload = (block.split(b"\r\n\r\n", 1) + [b""])[:2] if "application/http" in fields.get("content-type", "") else (b"", block)
    size = len(payload)
    if fields.get("warc-type") == "revisit":
        told = re.search(rb"(?i)\r\ncontent-length:[ \t]*([0-9]{1,18})", http)
        size = int(told[1]) if told else 0
    elif fields.get("warc-payload-digest", "").startswith("sha1:") and fields["warc-payload-digest"][5:] != digest(payload):
        raise Damaged("wrong payload digest")
    return Record(fields, payload, size), end + 4


def read_member(data: bytes, at: int) -> tuple[list[Record], int]:
    """The records of the gzip member that begins at ``at``, and where it ends."""
    unpacker = zlib.decompressobj(31)
    parts, place = [], at
    try:
        while not unpacker.eof:
            if place >= len(data):
                raise Damaged("member cut short")
            parts.append(unpacker.decompress(data[place:place + (1 << 16)]))
            place += 1 << 16
    except zlib.error:
        raise Damaged("damaged member") from None
    end = min(place, len(data)) - len(unpacker.unused_data)
    plain, records, next_at = b"".join(parts), [], 0
    while next_at < len(plain):
        record, next_at = read_record(plain, next_at)
        records.append(record)
    return records, end


def read_archive(data: bytes) -> Iterator[tuple[int, int, Record | str]]:
    """Everything in an archive in order: start, end and the record there, or the reason why these bytes are a gap."""
    at, gap, reason = 0, None, ""
    ahead = {MEMBER: -1, VERSION: -1}  # where each kind of start is next; searched once for each
    while at < len(data):
        try:
            if data[at:at + 3] == MEMBER:
                records, end = read_member(data, at)
            else:
                record, end = read_record(data, at)
                records = [record]
        except Damaged as damage:
            if gap is None:
                gap, reason = at, str(damage)
            for mark, place in ahead.items():
                if place <= at:
                    found = data.find(mark, at + 1)
                    ahead[mark] = found if found >= 0 else len(data)
            at = min(ahead.values())
            continue
        if gap is not None:
            yield gap, at, reason
            gap = None
        for record in records:
            yield at, end, record
        at = end
    if gap is not None:
        yield gap, len(data), reason


def write_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write a record for each row of (page_id, url, html) to archive files in the new folder ``path``.

    Of pages with the same payload the one with the smallest id is a response and the others revisit it, if the
    payload has at least ``min_revisit_bytes`` bytes. Null html is an empty payload; a null url is left out, and blanks and
    control characters in one are percent-encoded. Rows that repeat the smallest id are responses too. A page
    without an id has an empty one and revisits one that has, if any. An empty table writes no records.

    Files are named by Spark, and each is a usual ``.warc.gz`` file.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    keyed = rows.withColumn("key", F.when(F.length("payload") >= min_revisit_bytes, F.sha1("payload"))) \
        .withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(LOOKUP_PARTS)))
    first = (keyed.filter("key IS NOT NULL").groupBy("key").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
             .select("key", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(LOOKUP_PARTS - 1).cast("long"))).alias("part")))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    average = rows.agg(F.avg(F.length("payload"))).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for row in zip(*[batch.column(name) for name in ("page_id", "url", "payload", "refers_to")]):
                record = write_record(*[value.as_py() for value in row])
                # an empty member after a very long one, since the last byte must be zero
                records.append(record if record[-1] == 0 else record + zlib.compress(b"", wbits=31))
            yield pa.RecordBatch.from_arrays([pa.array([r[:-1] for r in records], pa.binary())], ["record"])

    # a member ends in its length, whose last byte is zero below 16 MB: that byte is the separator that Spark writes after rows
    (keyed.join(first, ["key", "part"], "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))
     .mapInArrow(pack, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", int(ARCHIVE_BYTES / max(average, 1)) + 1).text(path))


READ = ("archive string, start long, end long, damage string, record_type string, page_id long, url string, refers_to long, "
        "payload_digest string, payload_bytes long, payload binary")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, and one row for each gap.

    ``start`` and ``end`` are bytes of the file ``archive``. A gap has a ``damage`` and nothing else; what it held is lost, but for
    records that stand elsewhere. A revisit has no ``payload``, only its digest and size, and the page it ``refers_to``.
    Ids are those that ``write_pages`` gives; records from elsewhere have none.
    """
    def page(name: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?[0-9]+)>", name or "")
        return int(found[1]) if found else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, held = [], 0
                for start, end, found in read_archive(content.as_py()):
                    if isinstance(found, str):
                        rows.append((archive, start, end, found, *[None] * 7))
                    else:
                        f, revisit = found.fields, found.fields.get("warc-type") == "revisit"
                        rows.append((archive, start, end, None, f.get("warc-type"), page(f.get("warc-record-id")), f.get("warc-target-uri"),
                                     page(f.get("warc-refers-to")), f.get("warc-payload-digest", "").removeprefix("sha1:") or digest(found.payload),
                                     found.payload_bytes, None if revisit else found.payload))
                        held += len(found.payload)
                    if held > 4 << 20:
                        yield _batch(rows)
                        rows, held = [], 0
                yield _batch(rows)

    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path", "content")
            .mapInArrow(read, READ))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in READ.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(list(c), types[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])
