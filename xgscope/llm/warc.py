"""WARC archives of web pages: a writer that stores equal pages once, and a splittable reader.

Every record is a gzip member of its own. A reader task gets a byte range of a file: it
looks for the first bytes of a gzip member, accepts a place only if what unpacks there is
a WARC header, and reads all records that start inside its range, also where they end
beyond it. So large archives are read by many tasks without an index.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from hashlib import sha256
from uuid import UUID, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from xgscope.llm.storage import file_folder, open_folder, written

#: Payloads below this size are always stored.
LEAST_SHARED_BYTES = 100
FILE_BYTES, SPLIT_BYTES, READ_BYTES = 256 << 20, 64 << 20, 1 << 20
#: Content that a reader task holds before it passes its records on.
BATCH_BYTES = 4 << 20
_MEMBER = b"\x1f\x8b\x08"
_PAGES = UUID("5f0e6c1e-52b3-4f0a-9a67-2f1d7f2d0b11")
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def warc_record(headers: dict[str, str], content: bytes) -> bytes:
    """One record as a gzip member."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    pack = zlib.compressobj(6, wbits=31)
    head = f"WARC/1.1\r\n{lines}Content-Length: {len(content)}\r\n\r\n"
    return pack.compress(head.encode() + content + b"\r\n\r\n") + pack.flush()


def write_warc(pages: DataFrame) -> DataFrame:
    """Write a record for every page and return a row per file: folder, path, size.

    Needs page_id, url and html; other columns are ignored. The payload is the html in
    UTF-8, empty for null. Of pages with equal payloads of at least 100 bytes, that with the
    smallest page_id becomes a response record and the others revisit records, which name
    it and carry only the payload's size and digest. Rows with that same smallest page_id
    all are responses; so are rows without a page_id.
    """
    spark = pages.sparkSession
    pages = pages.select(
        F.col("page_id").cast("long"), "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    )
    digests = written(
        pages.select("page_id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size")), "page-digests"
    ).where(F.col("size") >= LEAST_SHARED_BYTES)
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    # Few pages repeat; only their numbers travel, and each page's text once.
    revisits = digests.join(shared.drop("n"), "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to")
    marked = pages.join(revisits.distinct().groupBy("page_id").agg(F.map_from_entries(
        F.collect_set(F.struct("digest", "refers_to"))).alias("seen")), "page_id", "left")
    folder = file_folder(spark, "warc")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_folder(folder)
        store.create_dir(base)
        path = file = None
        for batch in batches:
            for page_id, url, payload, seen in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file is None:
                    path = f"{base}/{uuid4().hex}.warc.gz"
                    file = store.open_output_stream(path, compression=None)
                file.write(_page_record(page_id, url, payload, dict(seen or ())))
                if file.tell() >= FILE_BYTES:
                    yield _listed(path, file)
                    file = None
        if file is not None:
            yield _listed(path, file)

    files = marked.select("page_id", "url", "payload", "seen").mapInArrow(write, "path string, size long")
    return written(files, "warc-list").withColumn("folder", F.lit(folder))


def _listed(path: str, file) -> pa.RecordBatch:
    size = file.tell()
    file.close()
    return pa.record_batch([pa.array([path]), pa.array([size], pa.int64())], ["path", "size"])


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid5(_PAGES, str(page_id))}>"


def _page_record(page_id: int | None, url: str | None, payload: bytes, seen: dict[str, int]) -> bytes:
    digest = sha256(payload).hexdigest()
    first = seen.get(digest)
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "text/html;charset=utf-8",
        "X-Page-ID": "" if page_id is None else str(page_id),
        "X-Payload-Length": str(len(payload)),
    }
    if first is not None:
        headers |= {"WARC-Profile": _REVISIT, "WARC-Refers-To": _record_id(first), "X-Refers-To-Page-ID": str(first)}
    return warc_record(headers, payload if first is None else b"")


def read_warc(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read archives in byte ranges: a row per record.

    ``files`` has a row per file, as write_warc returns them: folder, path and size. The
    archives can be of any origin whose records are gzip members of their own. Returns
    record_type, url (null if the record names none), headers (all of them by name in lower
    case; values of a repeated one are joined by commas) and content: the whole block, which
    is the page itself in archives of write_warc, and head and body where a server's
    response was stored. A revisit's content is in the record that it refers to. A record that
    its file's end cuts off has what is left of its content, and a header warc-truncated.
    """
    splits = files.select("folder", "path", F.explode(F.sequence(F.lit(0), F.greatest("size", F.lit(1)) - 1, F.lit(split_bytes))).alias("low"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, _ = open_folder(row["folder"])
            with store.open_input_file(row["path"]) as file:
                rows, held = [], 0
                for headers, content in records(file, row["low"], row["low"] + split_bytes):
                    url = headers.get("warc-target-uri")
                    # Some writers put the address in angle brackets.
                    rows.append({
                        "record_type": headers.get("warc-type"), "url": url and url.removeprefix("<").removesuffix(">"),
                        "headers": list(headers.items()), "content": content,
                    })
                    held += len(content)
                    if len(rows) == 10_000 or held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _RECORDS)

    return splits.repartition(max(1, splits.count())).mapInArrow(
        read, "record_type string, url string, headers map<string, string>, content binary"
    )


_RECORDS = pa.schema([
    ("record_type", pa.string()), ("url", pa.string()), ("headers", pa.map_(pa.string(), pa.string())), ("content", pa.binary()),
])


def _headers(head: str) -> dict[str, str]:
    """A record's headers by name in lower case; a line that begins with white space goes on with the one before."""
    out: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", head).split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            out[name] = f"{out[name]}, {value}" if name in out else value
    return out


def records(file, low: int, high: int) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of the records that start in the bytes low:high of a seekable file."""
    file.seek(low)
    held, at = b"", low
    ahead: list[bytes] = []

    def more() -> bytes:
        ahead.append(file.read(READ_BYTES))
        return ahead[-1]

    while at < high:
        found = held.find(_MEMBER)
        if found < 0:
            drop = max(0, len(held) - len(_MEMBER) + 1)
            held, at = held[drop:], at + drop
            if not more():
                return
            held += ahead.pop()
            continue
        held, at = held[found:], at + found
        if at >= high:
            return
        record = _unpack(held, more)
        held = b"".join([held, *ahead])
        ahead.clear()
        if record is None:
            held, at = held[1:], at + 1
            continue
        headers, content, size = record
        held, at = held[size:], at + size
        yield headers, content


def _unpack(start: bytes, more: Callable[[], bytes]) -> tuple[dict[str, str], bytes, int] | None:
    """The record that begins here and its packed size, or None if this isn't the start of one."""
    unpack, parts, size, feed, checked, cut = zlib.decompressobj(wbits=31), [], 0, start, False, False
    try:
        while not unpack.eof:
            if not feed and not (feed := more()):
                cut = checked
                break
            size += len(feed)
            parts.append(unpack.decompress(feed))
            feed = b""
            if not checked and len(parts[0]) >= 5:
                if not parts[0].startswith(b"WARC/"):
                    return None
                checked = True
    except zlib.error:
        return None
    head, gap, content = b"".join(parts).partition(b"\r\n\r\n")
    headers = _headers(head.decode(errors="replace"))
    if cut:
        return {"warc-truncated": "unspecified", **headers}, content, size
    if not gap or not head.startswith(b"WARC/") or "warc-type" not in headers or "content-length" not in headers:
        return None
    return headers, content[: int(headers["content-length"])], size - len(unpack.unused_data)
