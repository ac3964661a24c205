"""Avro input beyond the person fields: its type system, schema drift and junk files."""

import datetime as dt
import decimal
import json
import os

from pyspark.sql import types as T

from ferry.plans import loads
from ferry.sources.avro import avro_schema, read_avro, record_schema_json, write_avro
from ferry.workspace import run_folder, work_database

TYPES_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "all_types",
        "fields": [
            {"name": "b", "type": "boolean"},
            {"name": "i", "type": "int"},
            {"name": "l", "type": "long"},
            {"name": "f", "type": "float"},
            {"name": "d", "type": "double"},
            {"name": "s", "type": "string"},
            {"name": "e", "type": {"type": "enum", "name": "colour", "symbols": ["RED", "GREEN"]}},
            {"name": "raw", "type": "bytes"},
            {"name": "fx", "type": {"type": "fixed", "name": "two", "size": 2}},
            {"name": "rec", "type": {"type": "record", "name": "inner", "fields": [{"name": "x", "type": "int"}]}},
            {"name": "arr", "type": {"type": "array", "items": "string"}},
            {"name": "m", "type": {"type": "map", "values": "long"}},
            {"name": "opt", "type": ["null", "string"], "default": None},
            {"name": "dec", "type": {"type": "bytes", "logicalType": "decimal", "precision": 10, "scale": 2}},
            {"name": "day", "type": {"type": "int", "logicalType": "date"}},
            {"name": "ts_us", "type": {"type": "long", "logicalType": "timestamp-micros"}},
            {"name": "ts_ms", "type": {"type": "long", "logicalType": "timestamp-millis"}},
            {"name": "local", "type": {"type": "long", "logicalType": "local-timestamp-micros"}},
        ],
    }
)

SPARK_TYPES = {
    "b": "boolean", "i": "int", "l": "bigint", "f": "float", "d": "double", "s": "string", "e": "string",
    "raw": "binary", "fx": "binary", "rec": "struct<x:int>", "arr": "array<string>", "m": "map<string,bigint>",
    "opt": "string", "dec": "decimal(10,2)", "day": "date", "ts_us": "timestamp", "ts_ms": "timestamp",
    "local": "timestamp_ntz",
}


def test_avro_type_system_reads_as_spark_types(spark):
    schema = (
        "b boolean, i int, l bigint, f float, d double, s string, e string, raw binary, fx binary, "
        "rec struct<x:int>, arr array<string>, m map<string,bigint>, opt string, dec decimal(10,2), "
        "day date, ts_us timestamp, ts_ms timestamp, local timestamp_ntz"
    )
    row = (
        True, 1, 2, 1.5, 2.5, "s", "GREEN", b"ab", b"xy", (7,), ["a", ""], {"k": 3}, None,
        decimal.Decimal("12.34"), dt.date(1900, 1, 1), dt.datetime(2026, 1, 5, 1, 2, 3, 456789),
        dt.datetime(2026, 1, 5, 1, 2, 3, 456000), dt.datetime(2026, 7, 1, 0, 0, 0, 1),
    )
    df = spark.createDataFrame([row], schema)
    out = run_folder(spark, "types")
    write_avro(df, out, avro_schema_json=TYPES_SCHEMA)
    got = avro_schema(spark, out)
    assert {f.name: f.dataType.simpleString() for f in got.fields} == SPARK_TYPES
    back = read_avro(spark, out).collect()[0]
    assert back.e == "GREEN" and bytes(back.fx) == b"xy" and back.dec == decimal.Decimal("12.34")
    assert back.ts_us == dt.datetime(2026, 1, 5, 1, 2, 3, 456789) and back.local == dt.datetime(2026, 7, 1, 0, 0, 0, 1)


def test_reader_schema_fills_fields_older_files_lack(spark):
    root = run_folder(spark, "drift")
    old = record_schema_json([("i", '"int"', None)], name="r")
    new = record_schema_json([("i", '"int"', None), ("st", '["null","string"]', "null")], name="r")
    write_avro(spark.createDataFrame([(1,)], "i int"), f"{root}/file_id=1", avro_schema_json=old)
    write_avro(spark.createDataFrame([(2, "x")], "i int, st string"), f"{root}/file_id=2", avro_schema_json=new)
    got = sorted(tuple(r) for r in read_avro(spark, root, new, base_path=root).select("i", "st").collect())
    assert got == [(1, None), (2, "x")]


def test_a_text_file_named_avro_fails_alone(spark):
    root = run_folder(spark, "junk")
    schema = record_schema_json([("id", '["null","long"]', "null")], name="r")
    for file_id in (1, 2, 3):
        write_avro(spark.createDataFrame([(file_id,)], "id bigint"), f"{root}/file_id={file_id}", avro_schema_json=schema)
    junk = f"{root}/file_id=2"
    for name in os.listdir(junk):
        if name.startswith("part-"):
            with open(os.path.join(junk, name), "w") as fh:
                fh.write("this is not avro\n")
        elif name.endswith(".crc"):
            os.remove(os.path.join(junk, name))
    files = [loads.LandedFile(i, f"{root}/file_id={i}") for i in (1, 2, 3)]
    database = work_database(spark)
    report = {r.file_id: (r.status, r.rows_loaded) for r in loads.load_files(
        spark, files, f"{database}.t", schema, f"{database}.bad").collect()}
    assert report == {1: ("loaded", 1), 2: ("failed", 0), 3: ("loaded", 1)}
    assert sorted(r.id for r in spark.table(f"{database}.t").collect()) == [1, 3]
    assert isinstance(spark.table(f"{database}.t").schema["file_id"].dataType, T.LongType)


def test_reader_schema_from_the_schema_registry(spark):
    from ferry.functions.schema import PERSON_SCHEMA
    from ferry.sources.landing import reader_schema, writer_schemas
    from tests.conftest import tables_dir

    fields = spark.read.parquet(f"{tables_dir('sf0.001')}/schema_fields.parquet")
    schemas = writer_schemas(fields)
    assert schemas[1][0] == ["id", "first_name", "last_name", "country", "updated_at"]
    newest = json.loads(reader_schema(fields))
    assert [f["name"] for f in newest["fields"]][-1] == "record_pos"
    # A file of the oldest writer version, read with the newest reader schema.
    root = run_folder(spark, "v1")
    old = spark.createDataFrame(
        [(1, "a", "b", "Peru", dt.datetime(2026, 1, 5), 0)],
        "id bigint, first_name string, last_name string, country string, updated_at timestamp, record_pos bigint",
    )
    write_avro(old, f"{root}/file_id=7", avro_schema_json=schemas[1][1])
    back = read_avro(spark, root, reader_schema(fields), base_path=root)
    types = {f.name: f.dataType for f in back.schema.fields}
    assert all(types[f.name] == f.dataType for f in PERSON_SCHEMA.fields if f.name != "file_id")
    row = back.first()
    assert row.country == "Peru" and row.balance is None and row.tags is None and row.file_id == 7
