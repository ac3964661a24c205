"""Edge cases of the building blocks, on small rows built here (made up for the tests)."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.schema import SchemaMismatch
from ferry.functions.text import folder_key, from_folder_key, render_records
from ferry.operators import select
from ferry.plans.extract import staged_extract
from ferry.sources.avro import read_avro, write_avro
from ferry.sources.export import (
    NullMarkerInData,
    OverlappingOutput,
    read_csv,
    write_csv,
)
from ferry.sources.tables import load_table, table_exists
from ferry.workspace import run_folder, unique_name, work_database

EDGE_SCHEMA = "id bigint, first_name string, last_name string, country string"
# Made-up people covering duplicates, nulls, padding, quotes, line breaks and near-miss countries.
EDGE_ROWS = [
    (1, "Ayu", "Lestari", "Indonesia"),
    (1, "Ayu", "Lestari", "Indonesia"),
    (2, None, "", "Indonesia"),
    (3, " pad ", "a,b", "Indonesia"),
    (4, 'say "hi"', "x\ny", "Indonesia"),
    (5, "Zoë", "a\\b", "Indonesia"),
    (6, "Lower", "Case", "indonesia"),
    (7, "Trailing", "Space", "Indonesia "),
    (8, "No", "Country", None),
    (9, "Other", "Country", "Peru"),
]


@pytest.fixture(scope="module")
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA)


def _part_texts(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return parts, "".join(open(p, encoding="utf-8").read() for p in parts)


def test_exact_filter_keeps_six_rows(edge):
    got = select.select_where(edge, ["id"], {"country": "Indonesia"})
    assert sorted(r.id for r in got.collect()) == [1, 1, 2, 3, 4, 5]


def test_default_csv_text(spark, edge):
    out = run_folder(spark, "csv")
    matches = select.select_where(edge, ["id", "first_name", "last_name"], {"country": "Indonesia"})
    write_csv(matches, out, single_file=True)
    parts, text = _part_texts(out)
    assert len(parts) == 1
    lines = text.split("\n")
    assert lines[0] == "id,first_name,last_name"
    body = text[len(lines[0]) + 1:]
    for record in ["1,Ayu,Lestari\n", "2,,\"\"\n", "3,pad,\"a,b\"\n", '4,"say \\"hi\\"","x\ny"\n', "5,Zoë,a\\b\n"]:
        assert record in body
    assert body.count("1,Ayu,Lestari\n") == 2


def test_rendered_records(edge):
    got = {r.record for r in render_records(edge.where("id in (1, 2)")).collect()}
    assert got == {"id:1\nfirst_name:Ayu\nlast_name:Lestari\n", "id:2\nfirst_name:null\nlast_name:\n"}


def test_folded_extract_tolerates_case_and_spaces(spark, edge):
    extra = spark.createDataFrame(
        [(10, "A", "B", " INDONESIA　"), (11, "C", "D", "Indonésia"), (12, "E", "F", "")],
        EDGE_SCHEMA,
    )
    got = select.filter_country_folded(edge.unionByName(extra), "indonesia ")
    assert sorted(r.id for r in got.collect()) == [1, 1, 2, 3, 4, 5, 6, 7, 10]


def test_folder_keys_round_trip(spark):
    values = ["", "~", "~~x", None, " Indonesia ", "Indonesia", "a/b", "x=y", "NULL"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    back = df.select(from_folder_key(folder_key(F.col("v"))).alias("v")).collect()
    assert [r.v for r in back] == values


def test_country_folders_keep_empty_apart_from_null(spark):
    from ferry.plans.extract import export_by_folder_key, read_by_folder_key

    rows = [(1, "a", "b", ""), (2, "a", "b", None), (3, "a", "b", "~x"), (4, "a", "b", "")]
    df = spark.createDataFrame(rows, EDGE_SCHEMA)
    out = run_folder(spark, "folders")
    export_by_folder_key(df, out)
    counts = {r.country: r.n for r in read_by_folder_key(spark, out).groupBy("country").agg(F.count("*").alias("n")).collect()}
    assert counts == {"": 2, None: 1, "~x": 1}


def test_load_rejects_narrowing_and_unknown_columns(spark):
    table = f"{work_database(spark)}.people"
    load_table(spark.createDataFrame([(1, 2.5)], "id bigint, balance double"), table)
    with pytest.raises(SchemaMismatch):
        load_table(spark.createDataFrame([(2.5, 3.0)], "id double, balance double"), table)
    with pytest.raises(SchemaMismatch):
        load_table(spark.createDataFrame([(2, 3.0, "x")], "id bigint, balance double, extra string"), table)
    assert spark.table(table).count() == 1


def test_load_matches_columns_by_name_and_widens_safely(spark):
    table = f"{work_database(spark)}.people"
    load_table(spark.createDataFrame([(1, "a")], "id bigint, name string"), table)
    n = load_table(spark.createDataFrame([("b", 2)], "name string, id int"), table)
    assert n == 1
    assert sorted(tuple(r) for r in spark.table(table).collect()) == [(1, "a"), (2, "b")]
    assert load_table(spark.createDataFrame([], "id bigint, name string"), table) == 0


def test_lossless_csv_refuses_null_marker_and_overlap(spark, edge):
    out = run_folder(spark, "lossless")
    marked = spark.createDataFrame([(1, "\\N", "x", "y")], EDGE_SCHEMA)
    with pytest.raises(NullMarkerInData):
        write_csv(marked, out, lossless=True)
    source = run_folder(spark, "source")
    edge.write.parquet(source)
    with pytest.raises(OverlappingOutput):
        write_csv(spark.read.parquet(source), source)


def test_lossless_csv_round_trip_keeps_everything(spark):
    schema = T.StructType(
        [
            T.StructField("s", T.StringType()),
            T.StructField("tags", T.ArrayType(T.StringType())),
            T.StructField("ts", T.TimestampType()),
        ]
    )
    import datetime as dt

    rows = [
        (" pad\t", [], dt.datetime(2026, 1, 5, 1, 2, 3, 456789)),
        ("", None, None),
        (None, ["", None, "a,b"], dt.datetime(1900, 1, 1)),
        ('q"uote\r\nline', ["x"], dt.datetime(2026, 7, 1, 23, 59, 59, 1)),
    ]
    df = spark.createDataFrame(rows, schema)
    out = run_folder(spark, "lossless")
    write_csv(df, out, lossless=True)
    back = read_csv(spark, out, schema, lossless=True)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_staging_table_dropped_on_failure(spark, edge):
    database = work_database(spark)
    out = run_folder(spark, "extract")
    os.makedirs(out)
    before = {t.name for t in spark.catalog.listTables(database)}
    # The query fails while it is being staged.
    failing = edge.select("id", F.assert_true(F.col("id") < 0).alias("check"))
    with pytest.raises(Exception):
        staged_extract(spark, failing, out, database)
    assert {t.name for t in spark.catalog.listTables(database)} == before


def test_staged_extract_counts_and_writes_one_file(spark, edge):
    database = work_database(spark)
    out = run_folder(spark, "extract")
    result = staged_extract(spark, select.select_where(edge, ["id", "first_name", "last_name"], {"country": "Indonesia"}), out, database)
    assert result.staged_rows == 6
    parts, _ = _part_texts(out)
    assert len(parts) == 1
    back = spark.read.options(header="true", multiLine="true").csv(out)
    assert back.count() == 6
    assert not [t for t in spark.catalog.listTables(database) if t.name.startswith("stage")]


def test_snappy_avro_round_trip(spark, edge):
    out = run_folder(spark, "avro")
    write_avro(edge, out, compression="snappy")
    parts = glob.glob(os.path.join(out, "part-*.avro"))
    assert parts and all(b"snappy" in open(p, "rb").read(400) for p in parts)
    back = read_avro(spark, out)
    assert back.exceptAll(edge).count() == 0 and edge.exceptAll(back).count() == 0


def test_parameterized_query_binds_names_and_values(spark, edge):
    table = f"{work_database(spark)}.people"
    load_table(edge, table)
    assert select.country_query(spark, table, "Indonesia").count() == 6
    # A value that would break pasted SQL is just a value here.
    assert select.country_query(spark, table, "x' OR '1'='1").count() == 0
    assert table_exists(spark, table)


def test_unique_names_differ():
    assert unique_name("stage") != unique_name("stage")


def test_marker_inside_nested_values_round_trips(spark):
    schema = T.StructType([T.StructField("tags", T.ArrayType(T.StringType())), T.StructField("s", T.StringType())])
    df = spark.createDataFrame([(["\\N", "x"], "a"), (None, None)], schema)
    out = run_folder(spark, "lossless")
    write_csv(df, out, lossless=True)
    back = read_csv(spark, out, schema, lossless=True)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_failed_first_load_leaves_an_empty_table(spark):
    table = f"{work_database(spark)}.people"
    # The load fails while its rows are computed.
    failing = spark.createDataFrame([(1, "a")], "id bigint, name string").withColumn(
        "name", F.when(F.assert_true(F.col("id") < 0).isNull(), F.col("name"))
    )
    with pytest.raises(Exception):
        load_table(failing, table)
    assert table_exists(spark, table) and spark.table(table).count() == 0
    assert load_table(spark.createDataFrame([(2, "b")], "id bigint, name string"), table) == 1
    assert [tuple(r) for r in spark.table(table).collect()] == [(2, "b")]


def test_country_audit_suggests_canonical_names(spark):
    from ferry.operators.profile import country_value_audit

    countries = spark.createDataFrame(
        [("Indonesia", "ID", "Asia", 1), ("Côte d'Ivoire", "CI", "Africa", 2)],
        "country_name string, iso2 string, region_name string, population bigint",
    )
    # Made-up stored spellings: exact, case, padding with a no-break space, decomposed accent, unknown, empty, null.
    stored = ["Indonesia", "INDONESIA", "\xa0Indonesia ", "Côte d'Ivoire", "UK", "", None, "Indonesia"]
    records = spark.createDataFrame([(i, c) for i, c in enumerate(stored)], "id bigint, country string")
    got = {r.country: (r.n_rows, r.normalized_match) for r in country_value_audit(records, countries).collect()}
    assert got == {
        "INDONESIA": (1, "Indonesia"),
        "\xa0Indonesia ": (1, "Indonesia"),
        "Côte d'Ivoire": (1, "Côte d'Ivoire"),
        "UK": (1, None),
        "": (1, None),
        None: (1, None),
    }


def test_files_of_an_undefined_version_lack_every_field(spark):
    from ferry.operators.quality import schema_gaps

    fields = spark.createDataFrame(
        [(1, "id", None), (2, "id", None), (2, "email", "null")], "schema_version int, field_name string, default_json string"
    )
    files = spark.createDataFrame([(10, 1), (11, 2), (12, 7)], "file_id long, schema_version int")
    gaps = {(r.file_id, r.missing_field) for r in schema_gaps(files, fields).collect()}
    assert gaps == {(10, "email"), (12, "id"), (12, "email")}
