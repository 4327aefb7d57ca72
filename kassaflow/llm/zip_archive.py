"""Web archives packed in ZIP files: written from pages, and read by byte range without unpacking.

A package holds stored members: ``archive/data.warc.gz``, one gzip member a
record, and ``indexes/index.cdxj``, one JSON line a record with its place.  The
reader finds members through the central directory (ZIP64 where sizes need it),
so it reads the end of a file, its index, and then only the records' ranges.

Pages with equal html share one response; the others are revisits that name it.
A null html is an empty one, a null url leaves no target, and rows that repeat a
page id each give a record (those of the smallest id are all responses).
Columns other than ``page_id``, ``url`` and ``html`` are ignored.

Packages go to a folder that all executors share, under names of their own, so
a task that runs again leaves the listed packages whole.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassaflow.session import new_work_dir
from kassaflow.sinks.stage import stage

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Bytes of records in a package before the next one is begun.
PACKAGE_BYTES = 256 << 20
#: Bytes of adjoining records that are read at once.
READ_BYTES = 8 << 20
#: Such ranges that one task reads.
RANGES = 4
RECORD = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


class Member(NamedTuple):
    """A file inside a package: where its bytes begin and how many there are."""

    name: str
    start: int
    size: int


def _zip64(extra: bytes, values: list[int]) -> list[int]:
    """Sizes and offset of a directory entry, those of 0xFFFFFFFF taken from its ZIP64 field."""
    at = 0
    while at + 4 <= len(extra):
        tag, size = struct.unpack_from("<HH", extra, at)
        if tag == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def list_members(file) -> list[Member]:
    """Stored members of the ZIP file that a seekable ``file`` holds."""
    file.seek(0, 2)
    length = file.tell()
    file.seek(tail := max(0, length - 65_557))
    end = file.read(length - tail)
    at = end.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, size, start = struct.unpack_from("<HII", end, at + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (size, start):
        file.seek(tail + at - 20)
        mark, _, where, _ = struct.unpack("<4sIQI", file.read(20))
        if mark != b"PK\x06\x07":
            raise ValueError("the ZIP64 locator is missing")
        file.seek(where)
        count, size, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, members = file.read(size), 0, []
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, names, extras, notes = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + names].decode()
        extra = directory[at + 46 + names : at + 46 + names + extras]
        full, packed, offset = _zip64(extra, [full, packed, offset])
        at += 46 + names + extras + notes
        if method != zipfile.ZIP_STORED:
            continue  # only stored members can be read by range
        file.seek(offset + 26)
        members.append(Member(name, offset + 30 + sum(struct.unpack("<HH", file.read(4))), packed))
    return members


def make_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP head only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in lines}


def read_record(data: bytes) -> tuple:
    """Columns of ``RECORD`` from the bytes of one record."""
    number = lambda text: int(n) if (n := text.removeprefix("<urn:page:").rstrip(">")) else None
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
    page, kind = number(warc["warc-record-id"]), warc["warc-type"]
    if kind == "revisit":
        return page, kind, number(warc["warc-refers-to"]), int(_fields(http)["content-length"]), warc["warc-payload-digest"][5:], None
    return page, kind, None, len(payload), sha1_base32(payload), payload


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``payload`` and ``refers_to``: the smallest page id with an equal payload, null for that page itself."""
    taken = pages.select("page_id", "url", F.coalesce(F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    taken = taken.withColumn("digest", F.sha1("payload"))
    first = taken.where(F.octet_length("payload") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    return taken.join(first, "digest", "left").withColumn(
        "refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))).drop("first", "digest")


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per page to packages in ``folder``; returns their paths."""

    def close(package: zipfile.ZipFile, data, index: list[str], raw) -> None:
        data.close()
        package.writestr(INDEX, "".join(index))
        package.close()
        raw.close()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, at = fs.FileSystem.from_uri(folder)
        store.create_dir(at, recursive=True)
        package = None
        for batch in batches:
            for page, url, payload, first in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to")), strict=True):
                if package is None:
                    path = f"{at}/{uuid.uuid4().hex}.zip"
                    raw = store.open_output_stream(path)
                    package = zipfile.ZipFile(raw, "w", zipfile.ZIP_STORED)
                    data, index, offset = package.open(DATA, "w", force_zip64=True), [], 0
                page, first = (None if pd.isna(x) else int(x) for x in (page, first))
                record = gzip.compress(make_record(page, url, payload, len(payload), sha1_base32(payload), first), 1, mtime=0)
                data.write(record)
                index.append(json.dumps({"page": page, "offset": offset, "length": len(record)}) + "\n")
                offset += len(record)
                if offset >= PACKAGE_BYTES:
                    close(package, data, index, raw)
                    package = None
                    yield pd.DataFrame({"path": [path]})
        if package is not None:
            close(package, data, index, raw)
            yield pd.DataFrame({"path": [path]})

    return stage(mark_revisits(pages, least_bytes).mapInPandas(write, "path string"), "packages")


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """Every record of the packages, as the columns of ``RECORD``."""

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store = fs.FileSystem.from_uri(folder)[0]
        for batch in batches:
            for path in batch["path"]:
                with store.open_input_file(path) as file:
                    members = {m.name: m for m in list_members(file)}
                    file.seek(members[INDEX].start)
                    lines = io.BytesIO(file.read(members[INDEX].size))
                out, start, size, lengths = [], members[DATA].start, 0, []
                for line in lines:
                    lengths.append(json.loads(line)["length"])
                    size += lengths[-1]
                    if size >= READ_BYTES:
                        out.append((path, start, lengths))
                        start, size, lengths = start + size, 0, []
                yield pd.DataFrame([*out, (path, start, lengths)], columns=["path", "start", "lengths"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store = fs.FileSystem.from_uri(folder)[0]
        for batch in batches:
            for path, start, lengths in batch.itertuples(index=False):
                with store.open_input_file(path) as file:
                    file.seek(start)
                    data, at, out = file.read(int(sum(lengths))), 0, []
                for n in lengths:
                    out.append(read_record(gzip.decompress(data[at : at + n])))
                    at += n
                yield pd.DataFrame(out, columns=[c.split()[0] for c in RECORD.split(", ")]).astype({"page_id": "Int64", "refers_to": "Int64"})

    ranges = stage(packages.mapInPandas(plan, "path string, start long, lengths array<long>"), "ranges")
    tasks = max(1, -(-ranges.count() // RANGES))  # the table of ranges is small, so its own size would give one
    return ranges.repartition(tasks, "path", "start").mapInPandas(read, RECORD)


def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and read the archives back: size, digest and kind of each record."""
    folder = new_work_dir(spark, "archives")
    packages = write_packages(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return read_packages(packages, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
