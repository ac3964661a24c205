"""The command line runs the whole load-and-export on files built here (made-up people)."""

import glob
import json
import zlib

import pytest

from ferry.__main__ import main
from ferry.functions.schema import SchemaMismatch
from ferry.plans.extract import listed_extract
from ferry.sources.avro import write_avro
from ferry.workspace import run_folder, work_database


def test_cli_ingest(spark, capsys):
    rows = [(1, "Ayu", "Lestari", "Indonesia"), (2, "Bo", "Ng", "Peru"), (3, " x ", "y", "Indonesia")]
    data = run_folder(spark, "in")
    write_avro(spark.createDataFrame(rows, "id bigint, first_name string, last_name string, country string"), data)
    out, text = run_folder(spark, "out"), run_folder(spark, "text")
    table = f"{work_database(spark)}.person"
    assert main(["ingest", data, "--table", table, "--output", out, "--records-output", text]) == 0
    assert json.loads(capsys.readouterr().out.strip().splitlines()[-1]) == {"rows_loaded": 3, "rows_exported": 2}
    assert len(glob.glob(f"{out}/part-*.csv")) == 1
    records = "".join(open(p).read() for p in glob.glob(f"{text}/part-*"))
    assert "id:1\nfirst_name:Ayu\nlast_name:Lestari\n\n" in records


def test_cli_runs_a_report_job(spark, capsys):
    from tests.conftest import tables_dir

    out = run_folder(spark, "report")
    assert main(["run", "country_row_counts", "--tables", tables_dir("sf0.001"), "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["country", "n_rows", "n_ids"]
    total = spark.read.parquet(f"{tables_dir('sf0.001')}/person_records.parquet").count()
    assert written.agg({"n_rows": "sum"}).first()[0] == total


def test_cli_loads_files_of_any_schemas(spark, capsys):
    root, table = run_folder(spark, "in"), f"{work_database(spark)}.person"
    parts = [
        spark.sql("SELECT 1 AS id, 'Ayu' AS name, named_struct('city', 'Lima') AS address"),
        spark.sql("SELECT 5000000000 AS id, named_struct('zip', '7', 'city', 'Bogor') AS address, 2.5D AS balance"),
        spark.sql("SELECT 3 AS id, array('x') AS tags").limit(0).coalesce(1),
    ]
    for at, part in enumerate(parts):
        write_avro(part, f"{root}/file_id={at}")
    assert main(["load", f"{root}/file_id=2", f"{root}/file_id=1", f"{root}/file_id=0", "--table", table, "--base-path", root]) == 0
    printed = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert printed["rows_loaded"] == 2
    assert printed["files_with_column"] == {"id": 3, "name": 1, "address": 2, "balance": 1, "tags": 1}
    rows = {r.file_id: r for r in spark.table(table).collect()}
    assert (rows[0].id, rows[0].name, rows[0].address.city, rows[0].balance, rows[0].tags) == (1, "Ayu", "Lima", None, None)
    assert (rows[1].id, rows[1].address.zip, rows[1].address.city, rows[1].name) == (5_000_000_000, "7", "Bogor", None)
    write_avro(spark.sql("SELECT 'seven' AS id, 1 AS more"), f"{root}/file_id=3")
    with pytest.raises(SchemaMismatch, match="id"):
        main(["load", root, "--table", table])
    assert spark.table(table).count() == 2 and "more" not in spark.table(table).columns


def test_cli_extracts_without_loading(spark, capsys, tmp_path):
    rows = [(1, "Ayu", "Lestari", "Indonesia"), (2, "Bo", "Ng", "Peru"), (3, 'a "b"', None, "Indonesia")]
    people = spark.createDataFrame(rows, "id bigint, first_name string, last_name string, country string")
    database, store = work_database(spark), run_folder(spark, "store")
    people.write.saveAsTable(f"{database}.person")
    people.write.parquet(store)
    secret = tmp_path / "options.json"
    secret.write_text(json.dumps({"path": store, "password": "made-up"}))  # made up for the test
    for source in (["--table", f"{database}.person"], ["--format", "parquet", "--options-file", str(secret)]):
        out = run_folder(spark, "out")
        assert main(["extract", *source, "--output", out, "--staging-database", database]) == 0
        printed = capsys.readouterr().out
        assert "id:1\nfirst_name:Ayu\nlast_name:Lestari\n" in printed and 'first_name:a "b"\nlast_name:null' in printed
        assert printed.endswith('{"rows_exported": 2}\n') and "made-up" not in printed
        (part,) = glob.glob(f"{out}/part-*.csv")
        assert open(part).read().startswith("id,first_name,last_name\n")
        assert [t.name for t in spark.catalog.listTables(database)] == ["person"]
    with pytest.raises(Exception, match="no_such"):
        main(["extract", "--table", f"{database}.no_such", "--output", out])


def test_listed_records_travel_compressed(spark, monkeypatch):
    database, shown, sent = work_database(spark), [], []
    decompress = zlib.decompress
    monkeypatch.setattr(zlib, "decompress", lambda packed: (sent.append(len(packed)), decompress(packed))[1])
    people = spark.range(5000).selectExpr("id", "'Ayu' AS first_name", "'a\\nb' AS last_name", "'Peru' AS country")
    assert listed_extract(spark, people, run_folder(spark, "out"), database, "Peru", shown.append) == 5000
    assert sorted(shown) == sorted(f"id:{i}\nfirst_name:Ayu\nlast_name:a\nb\n" for i in range(5000))
    assert 0 < sum(sent) < sum(map(len, shown)) / 4
