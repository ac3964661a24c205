"""Avro files: read with the writer's or a given reader schema, and write.

Spark's Avro support is addressed by the class name of its file format, which
needs no ``format("avro")`` alias to be registered.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ferry.sources.files import list_in_few_tasks

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def _paths(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def read_avro(
    spark: SparkSession,
    paths: str | Iterable[str],
    reader_schema: str | None = None,
    *,
    base_path: str | None = None,
) -> DataFrame:
    """All records of the Avro files at ``paths`` (files, folders or globs).

    Without ``reader_schema`` the columns come from the files themselves.  With
    it (Avro schema JSON) every file is resolved against that schema: fields a
    file lacks take their default, so files of older writer versions line up.
    A malformed or cut file fails the read; nothing is skipped.
    """
    reader = spark.read.format(AVRO_FORMAT).option("ignoreCorruptFiles", "false")
    if reader_schema is not None:
        reader = reader.option("avroSchema", reader_schema)
    if base_path is not None:
        reader = reader.option("basePath", base_path)
    list_in_few_tasks(spark)
    return reader.load(_paths(paths))


def blocks_complete(data: bytes) -> bool:
    """Whether the blocks of an Avro file follow each other up to its end; their contents are not looked at."""
    at = 4

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return (value >> 1) ^ -(value & 1)

    try:
        while entries := number():
            if entries < 0:
                number()
            for _ in range(2 * abs(entries)):
                length = number()
                at += length
        sync = data[at : at + 16]
        at += 16
        while at < len(data):
            number()
            length = number()
            at += length + 16
            if length < 0 or data[at - 16 : at] != sync:
                return False
        return data[:4] == b"Obj\x01" and len(sync) == 16
    except IndexError:
        return False


def avro_schema(spark: SparkSession, paths: str | Iterable[str]) -> StructType:
    """Column names and types taken from the Avro files (no data is read)."""
    return read_avro(spark, paths).schema


def write_avro(
    df: DataFrame,
    path: str,
    *,
    compression: str = "snappy",
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    avro_schema_json: str | None = None,
) -> None:
    """Write ``df`` as Avro files compressed with ``compression``."""
    writer = df.write.format(AVRO_FORMAT).mode(mode).option("compression", compression)
    if avro_schema_json is not None:
        writer = writer.option("avroSchema", avro_schema_json)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def record_schema_json(
    fields: Sequence[tuple[str, str, str | None]], name: str = "person"
) -> str:
    """Avro record schema JSON from (field name, Avro type JSON, default JSON) triples."""
    out = []
    for field_name, type_json, default_json in fields:
        field = {"name": field_name, "type": json.loads(type_json)}
        if default_json is not None:
            field["default"] = json.loads(default_json)
        out.append(field)
    return json.dumps({"type": "record", "name": name, "fields": out})
