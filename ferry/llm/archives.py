"""Web archives (WARC 1.1): write pages, repeated payloads as references, and read records back.

``WarcSource`` is a Spark data source for both.  Every record is compressed on its
own, as archive tools expect, and says how long it is.  When reading, files become
partitions, conditions on record headers reach the reader, and payloads of
records that fail them are skipped without being decompressed.
"""

from __future__ import annotations

import gzip
import io
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyarrow import RecordBatch, fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    WriterCommitMessage,
)

from ferry.workspace import stored

CRLF = "\r\n"
RECORD_END = CRLF * 2
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Column, type, and the record header that holds it.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "record_date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
SCHEMA = ", ".join(
    [*(f"{name} string" for name in HEADER_COLUMNS), "payload_length long", "payload binary"]
)


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32, as archives write digests."""
    hexed = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(hexed, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    digits = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
    return F.translate(F.concat(*groups), digits, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def header(name: str, value: Column) -> Column:
    """A header line; nothing for a null value, line breaks percent-encoded."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit(CRLF)), F.lit(""))


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    records_per_file: int = 50_000,
) -> None:
    """Write ``pages`` (page_id, url, html) to ``folder`` as compressed WARC files.

    Of pages with equal html of at least ``min_revisit_bytes``, those with the
    smallest page_id are written whole and the others refer to it.  Null html
    is empty; a null url leaves out its header; a page without an id never
    replaces one that has one.
    """
    page = pages.select(
        F.col("page_id").cast("string").alias("id"),
        "page_id",
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("body"),
    ).withColumn("digest", base32_sha1(F.col("body").cast("binary")))
    size = F.octet_length("body")
    firsts = (
        page.where(size >= min_revisit_bytes)
        .groupBy(F.col("digest").alias("first_digest"))
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages"))
        .where((F.col("pages") > 1) & F.col("first_id").isNotNull())
        .drop("pages")
    )
    # Written first, so Spark knows its size: few repeats are broadcast, many are not.
    firsts = stored(firsts, "first-payloads")
    repeated = (F.col("digest") == F.col("first_digest")) & (size >= min_revisit_bytes)
    page = page.join(firsts, repeated, "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first_id")), F.lit(False)) & (
        F.col("first_id").isNotNull()
    )
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
        header("Content-Length", size.cast("string")),
        F.lit(CRLF),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("body")))
    urn = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.coalesce(urn(F.col("id")), F.lit("<urn:page:>"))),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Date", F.lit(captured_at)),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Refers-To", F.when(revisit, urn(F.col("first_id")))),
        header("WARC-Profile", F.when(revisit, SAME_PAYLOAD)),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(CRLF),
        block,
    )
    pages.sparkSession.dataSource.register(WarcSource)
    written = page.select(record.cast("binary").alias("record")).write.format("warc")
    written.option("recordsPerFile", records_per_file).mode("append").save(folder)


# A gzip header with the extra field "sl": the record's length compressed, all headers included, and plain.
MEMBER_START = struct.Struct("<4s6sH2sHII")
GZIP_WITH_EXTRA = b"\x1f\x8b\x08\x04"
NO_TIME = b"\0\0\0\0\0\xff"


def compressed(record: bytes) -> bytes:
    """A record as a gzip member of its own that says its length, unless that passes 32 bits."""
    packer = zlib.compressobj(wbits=-zlib.MAX_WBITS)
    packed = packer.compress(record) + packer.flush()
    end = struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    length = MEMBER_START.size + len(packed) + len(end)
    if max(length, len(record)) >= 1 << 32:
        return gzip.compress(record, mtime=0)
    return MEMBER_START.pack(GZIP_WITH_EXTRA, NO_TIME, 12, b"sl", 8, length, len(record)) + packed + end


def member_length(start: bytes) -> int | None:
    """The compressed length that a gzip member beginning with ``start`` gives, if it does."""
    if len(start) < MEMBER_START.size:
        return None
    magic, _, _, name, _, length, _ = MEMBER_START.unpack(start)
    return length if (magic, name) == (GZIP_WITH_EXTRA, b"sl") else None


@dataclass
class Written(WriterCommitMessage):
    """Files that a task has finished."""

    paths: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes the column ``record``; files get the name that readers look for once all tasks are done."""

    def __init__(self, path: str, records_per_file: int) -> None:
        self.path = path
        self.records_per_file = records_per_file

    def write(self, iterator: Iterator[RecordBatch]) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root, recursive=True)
        paths, file, count = [], None, 0
        for batch in iterator:
            for record in batch.column("record"):
                if file is None:
                    paths.append(f"{root}/_{uuid.uuid4().hex}.warc.gz")
                    file = store.open_output_stream(paths[-1], compression=None)
                file.write(compressed(record.as_py() + RECORD_END.encode()))
                count += 1
                if count % self.records_per_file == 0:
                    file.close()
                    file = None
        if file is not None:
            file.close()
        return Written(paths)

    def commit(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in (path for message in messages if message for path in message.paths):
            folder, _, name = path.rpartition("/")
            store.move(path, f"{folder}/part-{name[1:]}")

    def abort(self, messages: list[Written | None]) -> None:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in (path for message in messages if message for path in message.paths):
            store.delete_file(path)


class Files(InputPartition):
    """Archive files that one task reads one after the other."""

    def __init__(self, paths: list[str]) -> None:
        self.paths = paths


class Condition(NamedTuple):
    """A header column and the values it may have; none given: any but null."""

    column: str
    values: frozenset | None

    def holds(self, headers: dict[str, str]) -> bool:
        value = headers.get(HEADER_COLUMNS[self.column].lower())
        return value is not None if self.values is None else value in self.values


def parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Header lines as a dictionary with lower-case names."""
    fields = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def header_lines(stream: io.BufferedIOBase) -> list[bytes]:
    """The lines up to the empty line that ends a header."""
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    return lines


def records(stream: io.BufferedIOBase, conditions: list[Condition]) -> Iterator[tuple]:
    """Rows of ``SCHEMA`` for the records whose headers meet all conditions."""
    while line := stream.readline():
        if not re.match(rb"WARC/\d", line):
            continue  # the empty lines between records
        headers = parse_headers(header_lines(stream))
        length = int(headers.get("content-length", 0))
        if not all(condition.holds(headers) for condition in conditions):
            stream.seek(length, io.SEEK_CUR)
            continue
        payload, size = stream.read(length), None
        if headers.get("content-type", "").startswith("application/http"):
            http, _, payload = payload.partition((CRLF * 2).encode())
            size = parse_headers(http.split(CRLF.encode())[1:]).get("content-length")
        values = [headers.get(name.lower()) for name in HEADER_COLUMNS.values()]
        is_revisit = headers.get("warc-type") == "revisit"
        yield (*values, int(size or 0) if is_revisit else len(payload), None if is_revisit else payload)


def compressed_records(file: io.BufferedReader, conditions: list[Condition]) -> Iterator[tuple]:
    """Like ``records`` for a gzip file.

    Of members that give their length only the headers are decompressed before the
    conditions are tested.  From the first other member on, the file is read through.
    """
    while start := file.read(MEMBER_START.size):
        file.seek(-len(start), io.SEEK_CUR)
        length = member_length(start)
        if length is None:
            yield from records(io.BufferedReader(gzip.GzipFile(fileobj=file), 1 << 20), conditions)
            return
        end = file.tell() + length
        unpacker, text = zlib.decompressobj(zlib.MAX_WBITS | 16), b""
        while RECORD_END.encode() not in text and (piece := file.read(min(1024, end - file.tell()))):
            text += unpacker.decompress(piece)
        headers = parse_headers(text.partition(RECORD_END.encode())[0].splitlines()[1:])
        if all(condition.holds(headers) for condition in conditions):
            text += unpacker.decompress(file.read(end - file.tell()))
            if not unpacker.eof:
                raise EOFError("the archive ends inside a record")
            yield from records(io.BytesIO(text), [])
        file.seek(end)


class WarcReader(DataSourceReader):
    """Plans files as partitions and keeps the conditions Spark hands over."""

    def __init__(self, path: str, partition_bytes: int) -> None:
        self.path = path
        self.partition_bytes = partition_bytes
        self.conditions: list[Condition] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for condition in filters:
            column = ".".join(getattr(condition, "attribute", ()))
            if column not in HEADER_COLUMNS:
                yield condition
            elif isinstance(condition, EqualTo):
                self.conditions.append(Condition(column, frozenset([condition.value])))
            elif isinstance(condition, In):
                self.conditions.append(Condition(column, frozenset(condition.value)))
            elif isinstance(condition, IsNotNull):
                self.conditions.append(Condition(column, None))
            else:
                yield condition

    def partitions(self) -> list[Files]:
        """Files in order of their names, small ones together."""
        store, root = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(root, recursive=True))
        groups, filled = [[]], 0
        for file in sorted(found, key=lambda info: info.path):
            if not file.is_file or file.base_name.startswith(("_", ".")):
                continue
            if groups[-1] and filled + file.size > self.partition_bytes:
                groups.append([])
                filled = 0
            groups[-1].append(file.path)
            filled += file.size
        return [Files(paths) for paths in groups]

    def read(self, partition: Files) -> Iterator[tuple]:
        store, _ = fs.FileSystem.from_uri(self.path)
        for path in partition.paths:
            with store.open_input_file(path) as file:
                read = compressed_records if path.endswith(".gz") else records
                yield from read(io.BufferedReader(file, 1 << 20), self.conditions)


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``partitionBytes`` sizes the partitions.

    Writing appends whole records, given as bytes in the column ``record``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], int(self.options.get("recordsPerFile", 50_000)))

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], int(self.options.get("partitionBytes", 128 << 20)))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of the archives in ``folder``; filters on headers are pushed into the reader."""
    spark.dataSource.register(WarcSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").load(folder)
