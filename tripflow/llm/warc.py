"""WARC archives of web pages: write them, and read them back even where they are damaged.

Each record is a gzip member of its own. A page whose payload another page
already has becomes a revisit record, which names that page instead of holding
the payload again. The reader checks every record. Where a check fails it looks
for the next gzip member or version line that starts a sound record, goes on
from there, and reports the bytes in between.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.frames import cut, map_rows, quoted

#: Characters that a URI may hold as they are.
URI = "!#$%&'()*+,-./:;=?@[]_~"
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
#: What may start a record.
START = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))
#: Bytes unpacked at a time.
STEP = 1 << 16
FIELDS = "record_type string, record_id string, target_uri string, payload_bytes bigint, payload_digest string, refers_to string, payload binary"


def record_name(key: object) -> str:
    """URI of the record of a page; null has its own."""
    return "<urn:record>" if key is None else f"<urn:record:{quote(str(key), safe='')}>"


def record_key(name: str | None) -> str | None:
    """The page that a record's URI names; other URIs stay as they are."""
    if name is None or name == "<urn:record>":
        return None
    return unquote(name[len("<urn:record:") : -1]) if name.startswith("<urn:record:") else name.strip("<>")


def labelled(digest: bytes) -> str:
    """A SHA-1 digest as a header field states it."""
    return "sha1:" + base64.b32encode(digest).decode()


def record(key: object, url: str | None, payload: bytes, first: object, revisit: bool, date: str) -> bytes:
    """The gzip member of one page; a revisit refers to `first` and has only the HTTP header of its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_name(key)}", f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {quote(url, safe=URI)}"] if url is not None else []),
        *([f"WARC-Refers-To: {record_name(first)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        f"WARC-Payload-Digest: {labelled(hashlib.sha1(payload).digest())}", f"WARC-Block-Digest: {labelled(hashlib.sha1(block).digest())}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
    least_shared: int = 1000, archive_bytes: int = 16 << 20,
) -> None:
    """Write a record for every row of pages into new archives in `folder`.

    Of the rows with one payload of least_shared bytes or more, those with the
    largest id hold it and the others are revisits of it; smaller payloads are
    always held. So repeated rows are alike, and rows with a null id revisit one
    that has an id. A null payload counts as empty; a null URL is left out. An
    archive is closed at archive_bytes, a longer record having one to itself.
    """
    payload = F.encode(F.coalesce(quoted(payload_column).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(quoted(id_column).alias("key"), quoted(url_column).cast("string").alias("url"), payload.alias("payload"))
    digest = F.when(F.octet_length("payload") >= least_shared, F.sha1("payload"))
    shared = rows.select("key", digest.alias("digest")).where("digest is not null").groupBy("digest")
    shared = cut(shared.agg(F.count("*").alias("n"), F.max("key").alias("first")).where("n > 1"))

    # fewer than 1,000 payloads have over a thousandth of all repeats each; those are looked up where the pages are read,
    # and the pages that need no other lookup are dealt by their own hash
    repeats = shared.agg(F.sum("n")).first()[0] or 0
    common = shared.where(F.col("n") * 1000 > repeats).select(F.col("digest").alias("common"), F.col("first").alias("common_first"))
    rare = shared.where(F.col("n") * 1000 <= repeats).select(F.col("digest").alias("rare"), F.col("first").alias("rare_first"))
    rows = rows.withColumn("digest", digest).join(F.broadcast(common), F.col("digest") == F.col("common"), "left")
    alone = F.concat(F.lit("page "), F.xxhash64("key", "url"))
    rows = rows.withColumn("place", F.when(F.col("common").isNull() & F.col("digest").isNotNull(), F.col("digest")).otherwise(alone))
    rows = rows.join(rare, F.col("place") == F.col("rare"), "left").select("key", "url", "payload", F.coalesce("common_first", "rare_first").alias("first"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[dict]) -> Iterable[dict]:
        archive, held = [], 0
        for batch in batches:
            for key, url, payload, first in zip(batch["key"], batch["url"], batch["payload"], batch["first"]):
                member = record(key, url, payload, first, first is not None and key != first, date)
                if archive and held + len(member) > archive_bytes:
                    yield {"archive": [b"".join(archive)]}
                    archive, held = [], 0
                archive.append(member)
                held += len(member)
        if archive:
            yield {"archive": [b"".join(archive)]}

    # one row is one file; the zero byte that ends it is padding to gzip readers
    packed = map_rows(rows, pack, "archive binary", rows_per_batch=200).select(F.col("archive").cast("string"))
    packed.write.option("maxRecordsPerFile", 1).option("lineSep", "\0").text(folder)


def unpacked(data: bytes, at: int) -> tuple[bytes, int | None, str | None]:
    """The gzip member that starts at a place as far as it can be unpacked, its end, and what is wrong with it."""
    unpacker, out, place, view = zlib.decompressobj(31), [], at, memoryview(data)
    while not unpacker.eof:
        if place >= len(data):
            return b"".join(out), None, "the gzip member has no end"
        try:
            out.append(unpacker.decompress(view[place : place + STEP]))
        except zlib.error:
            return b"".join(out), None, "the gzip member can't be unpacked"
        place += STEP
    return b"".join(out), min(place, len(data)) - len(unpacker.unused_data), None


def fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is skipped."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def plain_record(data: bytes, at: int) -> tuple[dict | None, int | None, str | None]:
    """The record whose version line is at a place, its end, and the check that it fails.

    There is no end where the header doesn't lead to one.
    """
    head_end = data.find(b"\r\n\r\n", at) if data.startswith(VERSION, at) else -1
    if head_end < 0:
        return None, None, "no version line and header"
    named = fields(data[at:head_end])
    start, size = head_end + 4, named.get("content-length", "")
    if not size.isdecimal() or not data.startswith(b"\r\n\r\n", start + int(size)):
        return None, None, "the record doesn't end where its length says"
    block = data[start : start + int(size)]
    end, kind, payload, length = start + len(block) + 4, named.get("warc-type"), block, len(block)
    if named.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = fields(http).get("content-length", "")
        length = int(stated) if stated.isdecimal() else len(payload)
    digest = named.get("warc-payload-digest", "")
    known = base64.b32decode(digest[5:]) if re.fullmatch("sha1:[A-Z2-7]{32}", digest) else b""
    sha1 = known if kind == "revisit" else hashlib.sha1(payload).digest()
    if known and sha1 != known:
        return None, end, "the payload's digest differs"
    if named.get("warc-block-digest", "").startswith("sha1:") and named["warc-block-digest"] != labelled(hashlib.sha1(block).digest()):
        return None, end, "the block's digest differs"
    return {
        "record_type": kind, "record_id": record_key(named.get("warc-record-id")), "target_uri": named.get("warc-target-uri"),
        "payload_bytes": length if kind == "revisit" else len(payload), "payload_digest": sha1.hex() or None,
        "refers_to": record_key(named.get("warc-refers-to")), "payload": None if kind == "revisit" else payload,
    }, end, None


def salvage(data: bytes) -> Iterator[dict]:
    """Sound records of an archive in order and, in their midst, its gaps.

    All have `start` and `end`; a gap has `problem`, the first check that failed
    in it, and no record_type. Members and plain records may be mixed. What can
    be unpacked of a damaged member is searched too, the member then being a gap
    as well.
    """
    at, lost, problem = 0, None, None
    while at < len(data):
        if lost is None and data[at] in b"\0\r\n":
            at += 1  # padding between records
            continue
        if data.startswith(MEMBER, at):
            inside, end, wrong = unpacked(data, at)
            rows = list(salvage(inside))
            wrong = wrong or next((r["problem"] for r in rows if "problem" in r), None)
            rows = [r for r in rows if "problem" not in r]
        else:
            row, end, wrong = plain_record(data, at)
            rows = [row] if row else []
        if lost is not None and (rows or not wrong):
            yield {"start": lost, "end": at, "problem": problem}
            lost = None
        if wrong and lost is None:
            lost, problem = at, wrong
        if end is None:
            ahead = START.search(data, at + 1)
            end = ahead.start() if ahead else len(data)
        yield from (r | {"start": at, "end": end} for r in rows)
        at = end
    if lost is not None:
        yield {"start": lost, "end": len(data), "problem": problem}


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """Every record of the archives in `folder`, and every gap that no record could be read from.

    Columns: path, start and end (bytes in the file), problem (null for
    records), record_type, record_id, target_uri, payload_bytes, payload_digest
    (SHA-1 in hexadecimal), refers_to and payload (only if asked for; revisits
    have none). payload_bytes and the digest of a revisit are those of the
    payload that it refers to. An empty file has no rows.
    """
    schema = f"path string, start bigint, end bigint, problem string, {FIELDS if payloads else FIELDS.rpartition(',')[0]}"
    names = [part.split()[0] for part in schema.split(", ")]

    def unpack(batches: Iterator[dict]) -> Iterable[dict]:
        for files in batches:
            for path, content in zip(files["path"], files["content"]):
                rows = []
                for row in salvage(content):
                    rows.append({"path": path} | row)
                    if len(rows) == 500:
                        yield {name: [r.get(name) for r in rows] for name in names}
                        rows = []
                yield {name: [r.get(name) for r in rows] for name in names}

    return map_rows(spark.read.format("binaryFile").load(folder).select("path", "content"), unpack, schema, rows_per_batch=1)
