"""Command line for the flagship run: load Avro files, then export one country's records.

    python -m ferry ingest --table landing.person --output /extracts/indonesia \\
        --base-path /landing /landing/file_id=1 /landing/file_id=2

The session comes from ``SparkSession.builder.getOrCreate()``, so the
cluster settings of the environment (``spark-defaults.conf``,
``PYSPARK_SUBMIT_ARGS``) apply.

Files given together must share one writer schema; repeat ``--group`` to
load several groups of differing schemas in one run.

Files of any schemas are loaded together with ``load``, and one country's
records are taken from a table loaded earlier, or from an external store, with
``extract``.  Options of a store, credentials among them, come from a JSON file:

    python -m ferry load --table landing.person /landing
    python -m ferry extract --table landing.person --country Peru --output /extracts/peru
    python -m ferry extract --format jdbc --options-file store.json --output /extracts/indonesia

The daily run loads what landed by the end of a UTC date and writes the
extracts requested on it; dates can be run again, and missed files are loaded as well:

    python -m ferry daily --date 2026-03-14 --landing /landing --files /logs/load_files \\
        --requests /logs/extract_requests --table landing.person --output /extracts

Any report or extract job runs over a folder of tables with ``run``:

    python -m ferry run country_row_counts --tables /data/tables --output /reports/counts
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from ferry.plans import extracts, loads, reports
from ferry.plans.daily import run_day
from ferry.plans.extract import listed_extract
from ferry.sources.landing import with_locations
from ferry.sources.tables import read_table


def _jobs() -> dict:
    """Report and extract jobs of the form ``job(spark, tables_dir)``, by name."""
    out = {}
    for module in (reports, extracts):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            returns = signature.return_annotation
            if list(signature.parameters)[:2] == ["spark", "tables_dir"] and returns in ("DataFrame", DataFrame):
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ferry")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("ingest", help="load Avro files into a table and export a country's records")
    run.add_argument("paths", nargs="*", help="Avro files or folders of one writer schema")
    run.add_argument("--group", action="append", default=[], help="comma-separated paths of one more schema group")
    run.add_argument("--table", required=True, help="catalog table to append to, e.g. landing.person")
    run.add_argument("--output", required=True, help="folder for the single CSV file (overwritten)")
    run.add_argument("--records-output", help="folder for labelled text records of the matches")
    run.add_argument("--country", default="Indonesia")
    run.add_argument("--base-path", help="landing root, to take file ids from file_id=N folders")
    load = sub.add_parser("load", help="load Avro files of any schemas into a table")
    load.add_argument("paths", nargs="+", help="Avro files, folders or globs")
    load.add_argument("--table", required=True, help="catalog table to append to, e.g. landing.person")
    load.add_argument("--base-path", help="landing root, to take file ids from file_id=N folders")
    out = sub.add_parser("extract", help="list and export a country's records without loading anything")
    source = out.add_mutually_exclusive_group(required=True)
    source.add_argument("--table", help="catalog table loaded earlier")
    source.add_argument("--format", help="connector of an external store")
    out.add_argument("--options-file", help="JSON file with the connector's options")
    out.add_argument("--country", default="Indonesia")
    out.add_argument("--output", required=True, help="folder for the single CSV file (overwritten)")
    out.add_argument("--staging-database", default="default", help="where the matches are staged meanwhile")
    day = sub.add_parser("daily", help="load a date's files, then write the extracts requested on it")
    day.add_argument("--date", required=True, type=dt.date.fromisoformat, help="UTC date, e.g. 2026-03-14")
    day.add_argument("--landing", required=True, help="landing root with a folder file_id=N for each file")
    day.add_argument("--files", required=True, help="Parquet folder of the landing log")
    day.add_argument("--requests", required=True, help="Parquet folder of the extract requests")
    day.add_argument("--table", required=True, help="catalog table to append to, e.g. landing.person")
    day.add_argument("--output", required=True, help="folder below which each request has its output path")
    day.add_argument("--reader-schema", help="file with the Avro schema to read all files with")
    day.add_argument("--staging-database", default="default", help="where requested records are staged meanwhile")
    job = sub.add_parser("run", help="run a report or extract job over a folder of tables")
    job.add_argument("job", choices=sorted(_jobs()))
    job.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    job.add_argument("--output", required=True, help="folder for the job's result (overwritten)")
    job.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)

    if args.command == "run":
        spark = SparkSession.builder.appName(f"ferry-{args.job}").getOrCreate()
        result = _jobs()[args.job](spark, args.tables)
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
        print(json.dumps({"job": args.job, "output": args.output}))
        return 0

    if args.command == "load":
        spark = SparkSession.builder.appName("ferry-load").getOrCreate()
        loaded = loads.load_mixed(spark, args.paths, args.table, base_path=args.base_path)
        print(json.dumps({"rows_loaded": loaded.rows_loaded, "files_with_column": loaded.files_with_column}))
        return 0

    if args.command == "extract":
        options = {}
        if args.options_file:
            with open(args.options_file) as file:
                options = json.load(file)
        spark = SparkSession.builder.appName("ferry-extract").getOrCreate()
        source = read_table(spark, args.table, args.format, **options)
        rows = listed_extract(spark, source, args.output, args.staging_database, args.country, print)
        print(json.dumps({"rows_exported": rows}))
        return 0

    if args.command == "daily":
        schema = None
        if args.reader_schema:
            with open(args.reader_schema) as file:
                schema = file.read()
        spark = SparkSession.builder.appName("ferry-daily").getOrCreate()
        files = with_locations(spark.read.parquet(args.files), args.landing)
        requests = spark.read.parquet(args.requests)
        report = run_day(args.date, files, requests, args.table, args.output, args.staging_database, schema)
        written = report.selectExpr("count(*) AS requests", "coalesce(sum(n_rows), 0) AS rows_exported").first()
        print(json.dumps({"date": str(args.date), **written.asDict()}))
        return 0

    groups = ([args.paths] if args.paths else []) + [g.split(",") for g in args.group]
    if not groups:
        parser.error("no input paths")
    spark = SparkSession.builder.appName("ferry-ingest").getOrCreate()
    result = loads.ingest(
        spark,
        groups,
        args.table,
        args.output,
        country=args.country,
        records_output=args.records_output,
        base_path=args.base_path,
    )
    print(json.dumps({"rows_loaded": result.rows_loaded, "rows_exported": result.staged_rows}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
