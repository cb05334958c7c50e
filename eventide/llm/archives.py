"""Web archives packaged in ZIP files: written per task, read back by byte ranges without extraction."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.skew import look_up
from eventide.llm.store import saved
from eventide.session import run_dir

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.txt"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ENTRY = struct.Struct("<I6H3I5H2I")  # central directory entry without its name
RANGE_BYTES = 1 << 20
PAGE_RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _store(uri: str):
    """File system and path of a URI or plain path; any store that Arrow can open."""
    from pyarrow import fs

    uri = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), uri) if uri.startswith("/") else fs.FileSystem.from_uri(uri)


def warc_record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip member with a response record, or a revisit record that leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', '', url or '')}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def parse_record(data: bytes) -> tuple:
    """Page id, payload size, digest, type and referred page of a compressed record; the payload's digest is checked."""
    head, _, body = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page, refers = (int(m[1]) if (m := re.search(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
                    for name in ("WARC-Record-ID", "WARC-Refers-To"))
    return page, size, digest, kind, refers


def zip_members(file) -> dict[str, tuple[int, int]]:
    """Offset and size of each stored member, from the central directory of an open ZIP or ZIP64 file.

    ``file`` offers ``size()`` and ``read_at(count, offset)``. Compressed
    members have no bytes to read in place and are left out.
    """
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<H2I", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        locator = file.read_at(20, tail_at + end - 20)
        if not locator.startswith(b"PK\x06\x07"):
            raise ValueError("ZIP64 locator missing")
        count, length, start = struct.unpack_from("<3Q", file.read_at(56, struct.unpack_from("<Q", locator, 8)[0]), 32)
    directory, at, members = file.read_at(length, start), 0, {}
    for _ in range(count):
        if directory[at:at + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        values = ENTRY.unpack_from(directory, at)
        method, stored, full, name_size, extra_size, note_size, local = (values[i] for i in (4, 8, 9, 10, 11, 12, 16))
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, stored, local = (next(wide) if x == 0xFFFFFFFF else x for x in (full, stored, local))
            extra = extra[4 + n:]
        if method == zipfile.ZIP_STORED:
            skip = sum(struct.unpack("<2H", file.read_at(4, local + 26)))
            members[name] = (local + 30 + skip, full)
        at += 46 + name_size + extra_size + note_size
    return members


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to ZIP-packaged archives, one per task, and return their ``path`` column.

    Reads ``page_id, url, html, refers_to``. A task that runs again writes a
    new file; only files named in the result belong to the archive.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = (b for b in batches if len(b))
        first = next(batches, None)
        if first is None:
            return
        path, index, at = f"{folder}/{uuid.uuid4().hex}.zip", [], 0
        store, place = _store(path)
        with store.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as records:
                while first is not None:
                    for page, url, html, refers in zip(*(first[c] for c in ("page_id", "url", "html", "refers_to"))):
                        record = warc_record(page, url, (html or "").encode(), refers)
                        records.write(record)
                        index.append(f"{at} {len(record)}\n")
                        at += len(record)
                    first = next(batches, None)
            package.writestr(INDEX, "".join(index))
        yield pd.DataFrame({"path": [path]})

    # A column of numbers with nulls reaches pandas as floats, which cannot hold every id, so ids travel as text.
    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "refers_to")]
    return pages.select("url", "html", *ids).mapInPandas(write, "path string")


def read_archives(paths: DataFrame) -> DataFrame:
    """Read every record of the ZIP-packaged archives named in ``path``.

    Returns ``page_id, payload_bytes, payload_digest, record_type,
    refers_to``. A first pass reads only each file's directory and index; the
    records are then shared out in ranges of about a megabyte, so a large file is read by many tasks.
    """
    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for b in batches for p in b["path"]):
            store, place = _store(path)
            with store.open_input_file(place) as file:
                members = zip_members(file)
                base, (at, size) = members[RECORDS][0], members[INDEX]
                rows, sizes = [], []
                for line in file.read_at(size, at).split(b"\n")[:-1]:
                    offset, length = map(int, line.split())
                    if not sizes or offset + length - rows[-1] > RANGE_BYTES:
                        rows.append(offset)
                        sizes.append([])
                    sizes[-1].append(length)
            yield pd.DataFrame({"path": path, "offset": [base + r for r in rows], "sizes": sizes})

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, offset, sizes in zip(batch["path"], batch["offset"], batch["sizes"]):
                store, place = _store(path)
                with store.open_input_file(place) as file:
                    data = file.read_at(int(sum(sizes)), int(offset))
                ends = sizes.cumsum().tolist()
                found = [parse_record(data[a:b]) for a, b in zip([0, *ends], ends)]
                names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                kinds = ["Int64", "int64", object, object, "Int64"]
                yield pd.DataFrame({name: pd.array(column, kind) for name, kind, column in zip(names, kinds, zip(*found))})

    return (paths.mapInPandas(ranges, "path string, offset long, sizes array<long>").repartition("path", "offset")
            .mapInPandas(records, PAGE_RECORDS))


def archive_pages(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Write all pages to archives, store equal payloads once, and read every record back.

    Reads ``page_id, url, html``; a null page is an empty payload. Of pages
    whose payloads are equal and have at least ``least_bytes`` bytes, the one
    with the largest id holds the payload as a response and the others revisit
    it. Copies of that row, id included, are responses too, as is every row without an id.
    Archives go to ``folder``, or to a new one under the shared folder.
    """
    folder = folder or run_dir(pages.sparkSession, "archives")
    body = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", "html", F.sha1(body.cast("binary")).alias("digest"), F.octet_length(body).alias("size"))
    shared = (rows.where(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "holder", "n"))
    refers = F.when(F.col("page_id") < F.col("holder"), F.col("holder"))
    rows = look_up(rows, saved(shared, "shared-payloads"), "digest", "n", "left").withColumn("refers_to", refers)
    return read_archives(saved(write_archives(rows, folder), "archive-list"))
