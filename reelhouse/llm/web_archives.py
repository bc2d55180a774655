"""Web archives (WARC): write pages as gzip members, one per record, and read them back in ranges.

The reader splits archives of any size. A task scans its byte range for the start of a gzip
member, accepts it only if it decodes to a record header, and then reads every record that starts
inside the range, the last one past its end if need be.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import save, table
from reelhouse.sources.files import fresh_dir

#: Payloads of at least this many bytes are stored once; later equal ones refer to them.
SMALLEST_SHARED = 0
ARCHIVE_BYTES = 256 << 20
RANGE_BYTES = 32 << 20
#: More ranges than this share tasks.
MOST_TASKS = 1 << 16
_MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 18
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _file(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a URI or a local path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _record(kind: str, page: str, number: int, url: str | None, digest: str, payload: bytes,
            original: tuple[str, str] | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if kind == "response" else b"")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page}:{number}>",
             "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
             f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if original:
        lines += [f"WARC-Refers-To: <urn:page:{original[0]}:{original[1]}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _write(folder: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, inner = _file(folder)
        out, path, size = None, "", 0
        for frame in frames:
            for r in frame.itertuples(index=False):
                if out is None:
                    path, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{inner}/{path}", compression=None)
                digest = base64.b32encode(hashlib.sha1(r.payload).digest()).decode()
                first = None if r.original is None else (r.original["page"], r.original["number"])
                kind = "response" if first is None else "revisit"
                squeeze = zlib.compressobj(1, wbits=31)
                member = squeeze.compress(_record(kind, r.page, r.number, r.url, digest, r.payload, first))
                member += squeeze.flush()
                out.write(member)
                size += len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [f"{folder}/{path}"], "bytes": [size]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{path}"], "bytes": [size]})

    return write


def _name(page_id: str) -> F.Column:
    return F.coalesce(F.col(page_id).cast("string"), F.lit(""))


def write_archives(pages: DataFrame, folder: str, smallest_shared: int = SMALLEST_SHARED) -> DataFrame:
    """Write ``pages`` (page_id, url, html) under ``folder``; return the archives (path, bytes).

    Of records with equal payloads of at least ``smallest_shared`` bytes, the one with the largest
    page_id is a response and the others revisit it. A null html is an empty payload; a null
    page_id counts as smallest. Among rows that repeat a page_id and payload one is chosen.
    Only listed archives count: a task that ran twice leaves a second file that no list names.
    """
    rows = save(pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
                .withColumn("number", F.monotonically_increasing_id()), "pages")
    keyed = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    first = save(keyed.where(F.octet_length("payload") >= smallest_shared).groupBy("digest")
                 .agg(F.max(F.struct("page_id", "number")).alias("original"), F.count("*").alias("n"))
                 .where("n > 1").select("digest", "original"), "originals")
    other = F.when(F.col("original.number") != F.col("number"),
                   F.struct(_name("original.page_id").alias("page"), _name("original.number").alias("number")))
    records = keyed.join(first, "digest", "left").select(_name("page_id").alias("page"), "number", "url", "payload",
                                                         other.alias("original"))
    _, inner = _file(folder)
    _file(folder)[0].create_dir(inner)
    return save(records.mapInPandas(_write(folder), "path string, bytes long"), "archives")


def _members(stream, start: int, stop: int) -> Iterator[bytes]:
    """The decoded WARC members that start in [start, stop)."""
    at, held, known = start, b"", False
    stream.seek(start)
    while at < stop:
        if len(held) < len(_MAGIC):
            more = stream.read(_CHUNK)
            held += more
            if len(held) < len(_MAGIC):
                return
        if not known:
            skip = held.find(_MAGIC)
            if skip != 0:
                skip = skip if skip > 0 else len(held) - len(_MAGIC) + 1
                at, held = at + skip, held[skip:]
                continue
        decoder, used, parts, good = zlib.decompressobj(31), held, [], True
        length = 0
        try:
            while True:
                parts.append(decoder.decompress(used))
                length += len(used)
                if not known and sum(map(len, parts)) >= 5:
                    if not b"".join(parts).startswith(b"WARC/"):
                        good = False
                        break
                    known = True
                if decoder.eof:
                    break
                used = stream.read(_CHUNK)
                if not used:
                    good = False
                    break
                held += used
        except zlib.error:
            good = False
        if good and known:
            size = length - len(decoder.unused_data)
            yield b"".join(parts)
            at, held = at + size, held[size:]
        else:
            at, held, known = at + 1, held[1:], False


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in x)
    block = rest[: int(fields.get("Content-Length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length: *([0-9]+)", http)
    return {"record_type": fields.get("WARC-Type"), "record_id": fields.get("WARC-Record-ID"),
            "refers_to_id": fields.get("WARC-Refers-To"), "url": fields.get("WARC-Target-URI"),
            "payload_digest": fields.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None,
            "payload_bytes": int(length[1]) if length else len(payload), "payload": payload}


def _read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["record_type", "record_id", "refers_to_id", "url", "payload_digest", "payload_bytes", "payload"]
    for frame in frames:
        for r in frame.itertuples(index=False):
            system, inner = _file(r.path)
            with system.open_input_file(inner) as stream:
                held, size = [], 0
                for record in _members(stream, r.start, r.stop):
                    held.append(_parse(record))
                    size += len(record)
                    if size >= 4 << 20:
                        yield pd.DataFrame(held, columns=names)
                        held, size = [], 0
                yield pd.DataFrame(held, columns=names)


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of ``archives`` (path, bytes), read in ranges of ``range_bytes``.

    Returns record_type, record_id, refers_to_id, url, payload_digest, payload_bytes and payload.
    Bytes that belong to no record are skipped. No archives give no records.
    """
    ranges = (archives.withColumn("start", F.explode(F.expr(f"sequence(0L, greatest(bytes - 1, 0L), {range_bytes}L)")))
              .select("path", "start", F.least("bytes", F.col("start") + range_bytes).alias("stop")))
    # Ranges are tiny rows: without a number of partitions, adaptive execution would merge them into few tasks.
    tasks = min(max(ranges.count(), 1), MOST_TASKS)
    return ranges.repartition(tasks, "path", "start").mapInPandas(
        _read, "record_type string, record_id string, refers_to_id string, url string, "
               "payload_digest string, payload_bytes long, payload binary")


def _page_id(column: str) -> F.Column:
    return F.expr(f"try_cast(regexp_extract({column}, '^<urn:page:(-?[0-9]*):', 1) as long)")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages under ``root``, read the archives back and tell what each record holds."""
    archives = write_archives(table(spark, root, "pages"), fresh_dir(spark, "warc"))
    return read_archives(archives).select(
        _page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        _page_id("refers_to_id").alias("refers_to"))
