"""Extract jobs: country extracts from the loaded person table, in every output form.

Each job takes a session and the folder of Parquet tables, writes its output
under a fresh folder of the shared root (``spark.checkpoint.dir``) and
returns a DataFrame of what it produced.  SQL constants state the expected
results over the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.schema import (
    EXTRACT_COLUMNS,
    PERSON_COLUMNS,
    PERSON_SCHEMA,
    apply_schema as to_all_strings,
    csv_safe,
)
from ferry.functions.text import folder_key, folder_key_literal, from_folder_key, render_records
from ferry.operators import select, versions
from ferry.operators.layout import spread_by_value
from ferry.plans.extract import (
    count_part_files,
    export_by_folder_key,
    read_by_folder_key,
    small_side,
    staged_extract,
)
from ferry.plans.requests import (
    audit_request_outputs,
    output_files,
    read_request_outputs,
    run_extract_requests,
    well_formed,
    with_forms,
)
from ferry.sources.avro import AVRO_FORMAT, read_avro, write_avro
from ferry.sources.export import count_csv_records, read_csv, write_csv, write_text_records
from ferry.sources.tables import (
    drop_table,
    load_table,
    materialize,
    read_tables,
    register_table,
    table_exists,
)
from ferry.workspace import run_folder, unique_name, work_database

COUNTRY = "Indonesia"


def person_table(spark: SparkSession, tables_dir: str, database: str | None = None) -> str:
    """Register the person records of a folder as a catalog table; return its name."""
    database = database or work_database(spark)
    name = f"{database}.person"
    register_table(spark, name, f"{tables_dir.rstrip('/')}/person_records.parquet")
    return name


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_tables(spark, tables_dir, "person_records")[0]


MATCHES_SQL = """
SELECT id, first_name, last_name FROM person_records WHERE country = 'Indonesia'
"""


# --- single-table extracts -------------------------------------------------

def country_extract_normalized(spark: SparkSession, tables_dir: str, country: str = COUNTRY) -> DataFrame:
    """Records of one country, tolerating case, surrounding spaces and Unicode form."""
    records = _records(spark, tables_dir)
    return select.filter_country_folded(records, country).select("id", "first_name", "last_name", "country")


COUNTRY_EXTRACT_NORMALIZED_SQL = """
SELECT id, first_name, last_name, country FROM person_records
WHERE lower(nfc_normalize(trim(country, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||
      chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||
      chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))))
      = 'indonesia'
"""


def region_extract(spark: SparkSession, tables_dir: str, region_name: str = "Asia") -> DataFrame:
    """Records of every country of a region, with the country's two-letter code."""
    records, countries = read_tables(spark, tables_dir, "person_records", "countries")
    region = countries.where(F.col("region_name") == F.lit(region_name)).select("country_name", "iso2")
    return records.join(small_side(region), records["country"] == region["country_name"]).select(
        "id", "first_name", "last_name", "country", "iso2"
    )


REGION_EXTRACT_SQL = """
SELECT p.id, p.first_name, p.last_name, p.country, c.iso2
FROM person_records p JOIN countries c ON p.country = c.country_name
WHERE c.region_name = 'Asia'
"""


def sampled_country_extract(
    spark: SparkSession, tables_dir: str, country: str = COUNTRY, fraction: float = 0.01, seed: int = 20260105
) -> DataFrame:
    """A preview: each matching record kept independently with probability ``fraction``."""
    matches = select.select_where(_records(spark, tables_dir), EXTRACT_COLUMNS, {"country": country})
    return select.sample_rows(matches, fraction, seed)


def apply_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record's id and names in the all-string result schema."""
    return to_all_strings(_records(spark, tables_dir))


APPLY_SCHEMA_SQL = "SELECT CAST(id AS VARCHAR) AS id, first_name, last_name FROM person_records"


def project_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id and names of every record."""
    return select.project_columns(_records(spark, tables_dir), EXTRACT_COLUMNS)


PROJECT_COLUMNS_SQL = "SELECT id, first_name, last_name FROM person_records"


def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the records whose country is exactly Indonesia."""
    return select.filter_equals(_records(spark, tables_dir), {"country": COUNTRY})


FILTER_EQUALS_SQL = "SELECT * FROM person_records WHERE country = 'Indonesia'"


def cast_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Indonesia matches with every field as text."""
    matches = select.select_where(_records(spark, tables_dir), EXTRACT_COLUMNS, {"country": COUNTRY})
    return to_all_strings(matches)


CAST_TO_STRING_SQL = """
SELECT CAST(id AS VARCHAR) AS id, first_name, last_name FROM person_records WHERE country = 'Indonesia'
"""


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of Indonesia matches."""
    matches = select.select_where(_records(spark, tables_dir), EXTRACT_COLUMNS, {"country": COUNTRY})
    return matches.agg(F.count(F.lit(1)).alias("n_rows"))


ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM person_records WHERE country = 'Indonesia'"


# --- extracts through the catalog -----------------------------------------

def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole person table, read by catalog name."""
    return spark.table(person_table(spark, tables_dir))


TABLE_SCAN_SQL = "SELECT * FROM person_records"


def sql_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extract query, with table and country bound as parameters."""
    return select.country_query(spark, person_table(spark, tables_dir), COUNTRY)


def country_record_listing(spark: SparkSession, tables_dir: str, country: str = COUNTRY) -> DataFrame:
    """Labelled text records of one country's matches, also written as a text file."""
    database = work_database(spark)
    matches = select.country_query(spark, person_table(spark, tables_dir, database), country)
    result = f"{database}.{unique_name('records')}"
    materialize(render_records(matches, EXTRACT_COLUMNS), result)
    write_text_records(spark.table(result), run_folder(spark, "records"))
    return spark.table(result)


COUNTRY_RECORD_LISTING_SQL = """
SELECT 'id:' || coalesce(CAST(id AS VARCHAR), 'null') || chr(10) ||
       'first_name:' || coalesce(first_name, 'null') || chr(10) ||
       'last_name:' || coalesce(last_name, 'null') || chr(10) AS record
FROM person_records WHERE country = 'Indonesia'
"""


def query_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Indonesia matches stored in a new destination table, read back."""
    database = work_database(spark)
    table = person_table(spark, tables_dir, database)
    destination = f"{database}.{unique_name('matches')}"
    materialize(select.country_query(spark, table, COUNTRY), destination)
    return spark.table(destination)


def staged_country_extract(spark: SparkSession, tables_dir: str, country: str = COUNTRY) -> DataFrame:
    """Stage the matches, count them, export one CSV file with header, drop the stage.

    Returns the staged rows (stored values, spaces kept): the query result
    over the loaded table, which the dropped stage held.
    """
    database = work_database(spark)
    table = person_table(spark, tables_dir, database)
    result = select.country_query(spark, table, country)
    staged_extract(spark, result, run_folder(spark, "extract"), database)
    return result


def staged_extract_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single CSV file of a staged extract, read back after the stage is dropped."""
    database = work_database(spark)
    table = person_table(spark, tables_dir, database)
    output = run_folder(spark, "extract")
    staged_extract(spark, select.country_query(spark, table, COUNTRY), output, database)
    return _read_matches_csv(spark, output)


def _read_matches_csv(spark: SparkSession, output: str) -> DataFrame:
    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("first_name", T.StringType()),
         T.StructField("last_name", T.StringType())]
    )
    return read_csv(spark, output, schema)


def extract_count_check(spark: SparkSession, tables_dir: str, country: str = COUNTRY) -> DataFrame:
    """Staged row count against the records parsed from the single written CSV file."""
    database = work_database(spark)
    table = person_table(spark, tables_dir, database)
    output = run_folder(spark, "extract")
    staged = staged_extract(spark, select.country_query(spark, table, country), output, database)
    file_records = count_csv_records(spark, output).first()["n_records"]
    n_files = count_part_files(spark, output)
    schema = "staged_rows bigint, file_records bigint, n_files bigint, consistent boolean"
    return spark.createDataFrame(
        [(staged.staged_rows, file_records, n_files, staged.staged_rows == file_records)], schema
    )


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Indonesia matches exported as CSV with header, read back."""
    output = run_folder(spark, "csv")
    matches = select.select_where(_records(spark, tables_dir), EXTRACT_COLUMNS, {"country": COUNTRY})
    write_csv(matches, output)
    return _read_matches_csv(spark, output)


def csv_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Part files and records after exporting the whole multi-partition table as one file."""
    output = run_folder(spark, "csv")
    records = _records(spark, tables_dir).select(*EXTRACT_COLUMNS)
    # The table is the whole result, so the one writer reads its compressed columns, not shuffled rows.
    write_csv(records, output, single_file=True, staged=True)
    n_rows = count_csv_records(spark, output).first()["n_records"]
    return spark.createDataFrame([(count_part_files(spark, output), n_rows)], "n_files bigint, n_rows bigint")


CSV_SINGLE_FILE_SQL = "SELECT CAST(1 AS BIGINT) AS n_files, count(*) AS n_rows FROM person_records"


def csv_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output folder after exporting all records, then only the matches, to the same path."""
    output = run_folder(spark, "csv")
    records = _records(spark, tables_dir)
    write_csv(records.select(*EXTRACT_COLUMNS), output)
    write_csv(select.select_where(records, EXTRACT_COLUMNS, {"country": COUNTRY}), output)
    return _read_matches_csv(spark, output)


def table_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a staged table of the matches exists before and after it is dropped."""
    database = work_database(spark)
    stage = f"{database}.{unique_name('stage')}"
    materialize(select.select_where(_records(spark, tables_dir), EXTRACT_COLUMNS, {"country": COUNTRY}), stage)
    before = table_exists(spark, stage)
    drop_table(spark, stage)
    after = table_exists(spark, stage)
    return spark.createDataFrame([(before, after)], "existed_before boolean, exists_after boolean")


def table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person table after loading the person records twice (appends double the rows)."""
    table = f"{work_database(spark)}.person"
    records = _records(spark, tables_dir)
    load_table(records, table)
    load_table(records, table)
    return spark.table(table)


TABLE_LOAD_SQL = "SELECT * FROM person_records UNION ALL SELECT * FROM person_records"


def load_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written by the second of two loads, and the table total after it."""
    table = f"{work_database(spark)}.person"
    records = _records(spark, tables_dir)
    load_table(records, table)
    second = load_table(records, table)
    total = spark.table(table).count()
    return spark.createDataFrame([(second, total)], "rows_loaded bigint, rows_in_table bigint")


LOAD_ROW_COUNT_SQL = """
SELECT count(*) AS rows_loaded, 2 * count(*) AS rows_in_table FROM person_records
"""


def current_person_country_extract(spark: SparkSession, tables_dir: str, country: str = COUNTRY) -> DataFrame:
    """Persons whose current record is in the country, one row each, exported as one CSV file.

    The result is stored once in a table; the single CSV file is gathered
    from that table, and the table is what the job returns, so the snapshot
    is computed once.
    """
    records, files = read_tables(spark, tables_dir, "person_records", "load_files")
    current = versions.latest_snapshot(records, files)
    matches = select.select_where(current, ("id", "first_name", "last_name", "updated_at"), {"country": country})
    result = f"{work_database(spark)}.{unique_name('current_matches')}"
    materialize(matches, result)
    write_csv(spark.table(result), run_folder(spark, "extract"), single_file=True, staged=True)
    return spark.table(result)


CURRENT_PERSON_COUNTRY_EXTRACT_SQL = """
SELECT id, first_name, last_name, updated_at FROM (
  SELECT p.*, row_number() OVER (
    PARTITION BY p.id ORDER BY p.updated_at DESC NULLS LAST, l.landed_at DESC NULLS LAST,
                               p.file_id DESC, p.record_pos DESC) AS rn
  FROM person_records p LEFT JOIN load_files l USING (file_id)
  WHERE p.id IS NOT NULL)
WHERE rn = 1 AND country = 'Indonesia'
"""


# --- whole-table exports --------------------------------------------------

def table_dump_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the whole person table and write it as headerless CSV parts in parallel."""
    table = spark.table(person_table(spark, tables_dir))
    output = run_folder(spark, "dump")
    n_rows = dump_csv(table, output)
    return spark.createDataFrame([(n_rows,)], "n_rows bigint")


def dump_csv(df: DataFrame, output: str) -> int:
    """Write ``df`` as headerless CSV parts in parallel (nested values as JSON); return its rows."""
    observation = Observation(unique_name("dump"))
    csv_safe(df).observe(observation, F.count(F.lit(1)).alias("n")).write.mode("overwrite").csv(output)
    return int(observation.get["n"])


TABLE_DUMP_CSV_SQL = "SELECT count(*) AS n_rows FROM person_records"


def csv_lossless_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole person table written as lossless CSV and parsed back with its schema."""
    records = _records(spark, tables_dir)
    output = run_folder(spark, "lossless")
    write_csv(records, output, lossless=True)
    return read_csv(spark, output, PERSON_SCHEMA, lossless=True)


PERSON_RECORDS_SQL = "SELECT * FROM person_records"


def avro_write_snappy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole person table written as snappy Avro and read back."""
    records = _records(spark, tables_dir)
    output = run_folder(spark, "avro")
    write_avro(records, output, compression="snappy")
    return read_avro(spark, output).select(*PERSON_COLUMNS)


def avro_archive_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole table archived as snappy Avro, one folder per country, read back."""
    records = _records(spark, tables_dir)
    output = run_folder(spark, "archive")
    keyed = spread_by_value(records.withColumn("country", folder_key(F.col("country"))), "country")
    write_avro(keyed, output, compression="snappy", partition_by=["country"])
    back = spark.read.format(AVRO_FORMAT).schema(PERSON_SCHEMA).load(output)
    return back.withColumn("country", from_folder_key(F.col("country"))).select(*PERSON_COLUMNS)


def all_country_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every country's records as CSV in one folder per country; records per folder."""
    records = _records(spark, tables_dir)
    output = run_folder(spark, "by-country")
    export_by_folder_key(records, output)
    back = read_by_folder_key(spark, output)
    return back.groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"))


ALL_COUNTRY_EXTRACT_SQL = "SELECT country, count(*) AS n_rows FROM person_records GROUP BY country"


def partitioned_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person table loaded partitioned by country; records per partition."""
    records = _records(spark, tables_dir)
    table = f"{work_database(spark)}.person_by_country"
    keyed = spread_by_value(records.withColumn("country", folder_key(F.col("country"))), "country")
    load_table(keyed, table, partition_by=["country"])
    return (
        spark.table(table)
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(from_folder_key(F.col("country")).alias("country"), "n_rows")
    )


def read_country_partition(spark: SparkSession, table: str, country: str | None) -> DataFrame:
    """The records of one country from a country-partitioned table; reads only that folder."""
    key = F.col("country")
    cond = key.isNull() if country is None else key == F.lit(folder_key_literal(country))
    return spark.table(table).where(cond).withColumn("country", from_folder_key(key))


def extract_request_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run every queued extract request and report its status and row count."""
    records, requests = read_tables(spark, tables_dir, "person_records", "extract_requests")
    return run_extract_requests(spark, records, requests, run_folder(spark, "requests"), work_database(spark))


def extract_request_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the queued extract requests, then parse each written output back and compare counts."""
    records, requests = read_tables(spark, tables_dir, "person_records", "extract_requests")
    root = run_folder(spark, "requests")
    report = run_extract_requests(spark, records, requests, root, work_database(spark))
    return audit_request_outputs(spark, report, requests, root)


EXTRACT_REQUEST_BATCH_SQL = """
WITH r AS (
  SELECT request_id, country,
         country IS NOT NULL AND list_bool_and(list_transform(columns, lambda c: c IN (
           'id','first_name','last_name','country','balance','email','birth_date','updated_at',
           'address','tags','file_id','record_pos'))) AS ok
  FROM extract_requests
), c AS (SELECT country, count(*) AS n FROM person_records GROUP BY country)
SELECT request_id, CASE WHEN ok THEN 'done' ELSE 'rejected' END AS status,
       CASE WHEN ok THEN coalesce(n, 0) END AS n_rows
FROM r LEFT JOIN c USING (country)
"""


def _finished_requests(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, str]:
    """Run the queue; return its records, the requests that have output of a form, and where."""
    records, requests = read_tables(spark, tables_dir, "person_records", "extract_requests")
    usable = well_formed(requests)
    root = run_folder(spark, "requests")
    report = run_extract_requests(spark, records, usable, root, work_database(spark))
    done = usable.join(report.where("status = 'done'").select("request_id"), "request_id", "left_semi")
    return records, done, root


def extract_request_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record that the queued requests wrote, read back by each request's own form."""
    records, done, root = _finished_requests(spark, tables_dir)
    return read_request_outputs(spark, done, root, records.schema, run_folder(spark, "outputs"))


def extract_request_grouped_writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The folder of each queued request, written together with others of its form: records and files."""
    records, done, root = _finished_requests(spark, tables_dir)
    read = read_request_outputs(spark, done, root, records.schema, run_folder(spark, "outputs"))
    counts = read.groupBy("request_id").agg(F.count("*").alias("n"))
    return (
        output_files(spark, with_forms(done), root)
        .join(counts, "request_id", "left")
        .select(
            "request_id",
            "form_id",
            F.coalesce("n", F.lit(0)).alias("n_records"),
            F.when(F.col("single_file"), F.col("n_files") == 1).alias("one_file"),
        )
    )


_DONE_REQUESTS_SQL = """
WITH done AS (
  SELECT * FROM extract_requests
  WHERE country IS NOT NULL AND len(columns) > 0 AND len(columns) = len(list_distinct(columns))
    AND output_format IN ('csv', 'records', 'avro')
    AND list_bool_and(list_transform(columns, lambda c: c IN (
      'id','first_name','last_name','country','balance','email','birth_date','updated_at',
      'address','tags','file_id','record_pos')))),
blanks AS (SELECT string_agg(chr(CAST(i AS INTEGER)), '') AS b FROM range(1, 33) AS t(i))
"""

EXTRACT_REQUEST_GROUPED_WRITES_SQL = f"""{_DONE_REQUESTS_SQL}
SELECT request_id, min(request_id) OVER (PARTITION BY columns, output_format, header, sep, single_file) AS form_id,
       (SELECT count(*) FROM person_records p WHERE p.country = done.country) AS n_records,
       CASE WHEN single_file THEN true END AS one_file
FROM done
"""


def _request_outputs_sql() -> str:
    columns = []
    for field in PERSON_SCHEMA.fields:
        value = f"p.{field.name}"
        if isinstance(field.dataType, T.StringType):
            value = f"nullif(trim({value}, b), '')"
            value = f"CASE WHEN output_format = 'records' THEN nullif({value}, 'null') ELSE {value} END"
        columns.append(f"CASE WHEN list_contains(columns, '{field.name}') THEN {value} END AS {field.name}")
    return f"""{_DONE_REQUESTS_SQL}
SELECT request_id, {", ".join(columns)} FROM done JOIN person_records p USING (country), blanks
"""


EXTRACT_REQUEST_OUTPUTS_SQL = _request_outputs_sql()

CHANGES_SINCE = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def country_extract_changes(
    spark: SparkSession, tables_dir: str, country: str = COUNTRY, cutoff: dt.datetime = CHANGES_SINCE
) -> DataFrame:
    """Persons added to, removed from or renamed in a country's extract since the previous one."""
    records, files = read_tables(spark, tables_dir, "person_records", "load_files")
    changes = f"{work_database(spark)}.changes"
    materialize(versions.extract_changes(records, files, country, cutoff), changes)
    write_csv(spark.table(changes), run_folder(spark, "changes"), single_file=True, staged=True)
    return spark.table(changes)


COUNTRY_EXTRACT_CHANGES_SQL = """
WITH landed AS (SELECT * FROM person_records JOIN load_files USING (file_id) WHERE id IS NOT NULL),
new AS (
  SELECT id, country, first_name, last_name FROM landed
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, landed_at DESC, file_id DESC,
                                                      record_pos DESC) = 1),
old AS (
  SELECT id, country, first_name, last_name FROM landed WHERE landed_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, landed_at DESC, file_id DESC,
                                                      record_pos DESC) = 1),
n AS (SELECT * FROM new WHERE country = 'Indonesia'),
o AS (SELECT * FROM old WHERE country = 'Indonesia')
SELECT id, CASE WHEN o.country IS NULL THEN 'added' WHEN n.country IS NULL THEN 'removed' ELSE 'changed' END AS change,
       n.first_name, n.last_name, o.first_name AS old_first_name, o.last_name AS old_last_name
FROM n FULL JOIN o USING (id)
WHERE o.country IS NULL OR n.country IS NULL OR n.first_name IS DISTINCT FROM o.first_name
   OR n.last_name IS DISTINCT FROM o.last_name
"""


HIGH_MARK_SCHEMA = "high_mark timestamp, recorded_at timestamp"


def incremental_extract(
    spark: SparkSession,
    records: DataFrame,
    files: DataFrame,
    country: str,
    state_table: str,
    output: str,
    default_mark: dt.datetime,
) -> DataFrame:
    """Matches of files landed after the last recorded high mark, exported as one CSV file.

    The new high mark (the latest landing time) is read before the export, so
    files logged meanwhile are left for the next run, and recorded only after
    the export succeeded, so a failed run is simply repeated.
    """
    mark = default_mark
    if table_exists(spark, state_table):
        last = spark.table(state_table).agg(F.max("high_mark")).first()[0]
        mark = last or default_mark
    new_files = files.where(F.col("landed_at") > F.lit(mark)).select("file_id", "landed_at")
    high = new_files.agg(F.max("landed_at")).first()[0]
    new_files = new_files.where(F.col("landed_at") <= F.lit(high))
    matches = (
        records.where(F.col("country") == F.lit(country))
        .join(new_files, "file_id")
        .select("id", "first_name", "last_name", "landed_at")
    )
    database = state_table.rsplit(".", 1)[0]
    stage = f"{database}.{unique_name('incremental')}"
    materialize(matches, stage)
    write_csv(spark.table(stage), output, single_file=True, staged=True)
    if high is not None:
        load_table(
            spark.createDataFrame([(high, dt.datetime.now(dt.timezone.utc))], HIGH_MARK_SCHEMA),
            state_table,
        )
    return spark.table(stage)


def incremental_country_extract(
    spark: SparkSession,
    tables_dir: str,
    country: str = COUNTRY,
    cutoff: dt.datetime = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Indonesia records of files landed after the previous run's high mark."""
    records, files = read_tables(spark, tables_dir, "person_records", "load_files")
    state = f"{work_database(spark)}.extract_high_mark"
    return incremental_extract(spark, records, files, country, state, run_folder(spark, "incremental"), cutoff)


INCREMENTAL_COUNTRY_EXTRACT_SQL = """
SELECT p.id, p.first_name, p.last_name, l.landed_at
FROM person_records p JOIN load_files l USING (file_id)
WHERE p.country = 'Indonesia' AND l.landed_at > TIMESTAMPTZ '2026-04-01 00:00:00+00'
"""
