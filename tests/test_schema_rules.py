"""Schema rules for appends and CSV encodings."""

import pytest
from pyspark.sql import types as T

from ferry.functions.schema import (
    PERSON_SCHEMA,
    SchemaMismatch,
    align_to,
    check_append,
    csv_safe,
    csv_text_schema,
    from_csv_safe,
    is_lossless,
)
from ferry.sources.export import read_csv, write_csv
from ferry.workspace import run_folder


def test_lossless_conversions():
    assert is_lossless(T.IntegerType(), T.LongType())
    assert is_lossless(T.FloatType(), T.DoubleType())
    assert is_lossless(T.DateType(), T.TimestampType())
    assert not is_lossless(T.DoubleType(), T.LongType())
    assert not is_lossless(T.LongType(), T.IntegerType())
    assert not is_lossless(T.StringType(), T.LongType())
    nested_a = T.StructType([T.StructField("x", T.StringType(), False)])
    nested_b = T.StructType([T.StructField("x", T.StringType(), True)])
    assert is_lossless(nested_a, nested_b)
    assert is_lossless(T.ArrayType(T.StringType(), False), T.ArrayType(T.StringType(), True))
    assert not is_lossless(T.ArrayType(T.LongType()), T.ArrayType(T.StringType()))


def test_check_append_reports_every_problem():
    table = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    incoming = T.StructType([T.StructField("id", T.DoubleType()), T.StructField("extra", T.StringType())])
    with pytest.raises(SchemaMismatch) as err:
        check_append(incoming, table)
    assert "id" in str(err.value) and "extra" in str(err.value)
    assert [f.name for f in check_append(
        T.StructType([T.StructField("id", T.IntegerType()), T.StructField("extra", T.StringType())]),
        table,
        allow_new_columns=True,
    )] == ["extra"]


def test_align_fills_missing_columns(spark):
    df = spark.createDataFrame([(1, "x")], "record_pos bigint, country string")
    aligned = align_to(df, PERSON_SCHEMA)
    assert aligned.columns == [f.name for f in PERSON_SCHEMA.fields]
    row = aligned.first()
    assert row.country == "x" and row.record_pos == 1 and row.address is None and row.tags is None


def test_binary_and_maps_survive_csv(spark):
    schema = T.StructType(
        [
            T.StructField("raw", T.BinaryType()),
            T.StructField("m", T.MapType(T.StringType(), T.LongType())),
            T.StructField("s", T.StringType()),
        ]
    )
    # Made-up bytes, including a quote, a separator and a line break.
    rows = [(bytes([0, 34, 44, 10, 255]), {"a": 1, "b": None}, "x"), (None, None, None), (b"", {}, "")]
    df = spark.createDataFrame(rows, schema)
    assert [f.dataType for f in csv_safe(df).schema.fields] == [T.StringType()] * 3
    assert [f.dataType for f in csv_text_schema(schema).fields] == [T.StringType()] * 3
    out = run_folder(spark, "binary")
    write_csv(df, out, lossless=True)
    back = read_csv(spark, out, schema, lossless=True)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    assert from_csv_safe(csv_safe(df), schema).schema == df.schema
