"""Web archives in ZIP packages: WARC records written by Spark tasks and read by byte range.

A package holds a WARC file, whose records are compressed one by one, and an
index of their offsets.  Both are stored, not compressed, in a ZIP file; so a record is
a byte range of the package.  A reader parses the ZIP directories (ZIP64 ones for
large packages), locates the members and fetches only the ranges that it needs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored
from tarmac.plans.storage import default_root

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of a package that one read fetches.
RANGE = 8_000_000
#: What one task reads, about.
TASK = 4 * RANGE


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if re.match(r"\w+:/", path) else (fs.LocalFileSystem(), path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class Member(NamedTuple):
    method: int
    size: int
    header: int


class Package:
    """Members of a ZIP file and byte ranges of the stored ones."""

    def __init__(self, file):
        self.file = file
        self.members = {name: m for name, m in self._directory()}

    def _read(self, at: int, length: int) -> bytes:
        self.file.seek(at)
        return self.file.read(length)

    def _directory(self) -> Iterator[tuple[str, Member]]:
        total = self.file.size()
        tail_at = max(0, total - 22 - 65535 - 20)  # the end record, the longest comment, the ZIP64 locator
        tail = self._read(tail_at, total - tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("not a ZIP file: it has no end record")
        count, size, at = struct.unpack("<10xHII", tail[end : end + 20])
        if (count == 0xFFFF or size == 0xFFFFFFFF or at == 0xFFFFFFFF) and tail[end - 20 : end - 16] == b"PK\x06\x07":
            (end64,) = struct.unpack("<Q", tail[end - 12 : end - 4])
            count, size, at = struct.unpack("<32xQQQ", self._read(end64, 56))
        directory, k = self._read(at, size), 0
        for _ in range(count):
            method, packed, plain, names, extras, comment, header = struct.unpack("<10xH8xIIHHH8xI", directory[k : k + 46])
            name = directory[k + 46 : k + 46 + names].decode()
            extra = directory[k + 46 + names : k + 46 + names + extras]
            yield name, Member(method, *self._wide(extra, plain, packed, header))
            k += 46 + names + extras + comment

    @staticmethod
    def _wide(extra: bytes, plain: int, packed: int, header: int) -> tuple[int, int]:
        """Packed size and header offset, from the ZIP64 field where 32 bits do not hold them."""
        k = 0
        while k + 4 <= len(extra):
            kind, length = struct.unpack("<HH", extra[k : k + 4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{length // 8}Q", extra[k + 4 : k + 4 + length // 8 * 8]))
                plain, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
            k += 4 + length
        return packed, header

    def start(self, name: str) -> int:
        """Offset of a stored member's first byte."""
        member = self.members[name]
        if member.method:
            raise ValueError(f"{name} is compressed; its records cannot be read by range")
        names, extras = struct.unpack("<26xHH", self._read(member.header, 30))
        return member.header + 30 + names + extras

    def content(self, name: str) -> bytes:
        return self._read(self.start(name), self.members[name].size)


def record(page_id: int, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers and leaves the payload out."""
    payload = (html or "").encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Target-URI": target,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parsed(raw: bytes) -> tuple[int, str, str, int | None, int, str, bytes | None]:
    """Page id, URL, type, page referred to, payload size and digest, and payload of a record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(warc["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = int(warc["WARC-Record-ID"].removeprefix("<urn:page:").rstrip(">"))
    if warc["WARC-Type"] == "response":
        return page, warc["WARC-Target-URI"], "response", None, len(payload), payload_digest(payload), payload
    size = int(re.search(rb"(?i)content-length: (\d+)", http)[1])
    refers_to = int(warc["WARC-Refers-To"].removeprefix("<urn:page:").rstrip(">"))
    return page, warc["WARC-Target-URI"], "revisit", refers_to, size, warc["WARC-Payload-Digest"].removeprefix("sha1:"), None


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages``; returns ``archive``, ``records`` and ``bytes`` of each package.

    Of pages with equal payloads of at least ``least_revisit_bytes``, the one with the largest id
    holds the payload and the others refer to it.  A null ``html`` is an empty
    payload.  Rows without ``page_id`` get no record.  Every attempt of a task writes a package of its
    own, and only those of successful attempts are listed.
    """
    html = F.coalesce("html", F.lit(""))
    own = pages.where("page_id is not null").select("page_id", "url", "html", F.sha1(html).alias("digest"))
    repeated = (
        own.where(F.octet_length(html) >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "response_id")
    )
    refers_to = F.when(F.col("response_id") != F.col("page_id"), F.col("response_id")).cast("string").alias("refers_to")  # pandas would round long ids beside nulls
    rows = own.join(stored(repeated, "repeated_payloads"), "digest", "left").select("page_id", "url", "html", refers_to)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batches = (b for b in batches if len(b))
        first = next(batches, None)
        if first is None:
            return
        system, root = file_system(folder)
        system.create_dir(root)
        name, index, offset = f"{uuid.uuid4().hex}.wacz", [], 0
        with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(RECORDS, "w", force_zip64=True) as member:
                batch: pd.DataFrame | None = first
                while batch is not None:
                    for page, url, text, refers in batch.itertuples(index=False):
                        packed = gzip.compress(record(page, url, text, int(refers) if isinstance(refers, str) else None, date), 1, mtime=0)
                        member.write(packed)
                        index.append(json.dumps({"page": int(page), "offset": offset, "length": len(packed)}))
                        offset += len(packed)
                    batch = next(batches, None)
            package.writestr(INDEX, "\n".join(index))
        yield pd.DataFrame({"archive": [f"{folder}/{name}"], "records": [len(index)], "bytes": [offset]})

    return stored(rows.mapInPandas(write, "archive string, records long, bytes long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the packages that ``archives`` lists, with its payload.

    ``archives`` has ``archive`` and ``bytes``.  A first step reads only directories and indexes and cuts each package into ranges;
    a second one reads the ranges in parallel.
    """

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["archive"]:
                system, name = file_system(path)
                with system.open_input_file(name) as file:
                    package = Package(file)
                    start = package.start(RECORDS)
                    entries = [json.loads(line) for line in package.content(INDEX).decode().splitlines()]
                found, at, lengths = [], 0, []
                for e in entries:
                    if lengths and e["offset"] + e["length"] - at > RANGE:
                        found.append((path, start + at, lengths))
                        lengths = []
                    if not lengths:
                        at = e["offset"]
                    lengths.append(e["length"])
                yield pd.DataFrame(found + [(path, start + at, lengths)] * bool(lengths), columns=["archive", "start", "lengths"])

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
        for batch in batches:
            for path, start, lengths in batch.itertuples(index=False):
                system, name = file_system(path)
                with system.open_input_file(name) as file:
                    file.seek(int(start))
                    rows = [parsed(gzip.decompress(file.read(int(n)))) for n in lengths]
                yield pd.DataFrame(rows, columns=columns, dtype=object).astype({"refers_to": "Int64"})

    found = archives.select("archive").mapInPandas(ranges, "archive string, start long, lengths array<long>")
    total = archives.agg(F.sum("bytes")).first()[0] or 0
    spread = found.repartition(ceil(total / TASK) or 1, "archive", "start")  # the list is tiny, what it names is not
    return spread.mapInPandas(
        records,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary",
    )


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """``pages`` as archives in the shared checkpoint folder, and what reading them gives for each page."""
    written = write_archives(pages, f"{default_root(pages.sparkSession)}/packages")
    return read_archives(written).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
