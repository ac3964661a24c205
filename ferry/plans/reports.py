"""Report jobs over the landed person records and the landing log.

Each job takes a session and the folder holding the Parquet tables
(``person_records``, ``load_files``, ``countries``, ``schema_fields``,
``extract_requests``) and returns a lazy DataFrame.  The SQL constants state
the same results in portable SQL over those tables, for checking the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.operators import approx, profile, quality, versions
from ferry.operators.disclosures import disclosures
from ferry.operators.movements import country_movements
from ferry.plans.requests import request_status, well_formed
from ferry.sources.tables import load_table, materialize, read_tables
from ferry.workspace import work_database

# Trimming set for folding country text in SQL: the Unicode White_Space characters.
_SQL_WHITE_SPACE = (
    "chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(32)||chr(133)||chr(160)||chr(5760)||"
    "chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||"
    "chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)"
)


def sql_fold(expr: str) -> str:
    """SQL for trimming, NFC-normalising and lower-casing a text expression."""
    return f"lower(nfc_normalize(trim({expr}, {_SQL_WHITE_SPACE})))"


def country_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct ids per stored country text: the sizing step before extracts."""
    (records,) = read_tables(spark, tables_dir, "person_records")
    return profile.country_counts(records)


COUNTRY_ROW_COUNTS_SQL = """
SELECT country, count(*) AS n_rows, count(DISTINCT id) AS n_ids
FROM person_records GROUP BY country
"""


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, empties and distinct values per column of the person table."""
    (records,) = read_tables(spark, tables_dir, "person_records")
    return profile.column_profile(records)


def _profile_sql() -> str:
    columns = [
        ("id", None), ("first_name", "text"), ("last_name", "text"), ("country", "text"),
        ("balance", None), ("email", "text"), ("birth_date", None), ("updated_at", None),
        ("address", None), ("tags", "list"), ("file_id", None), ("record_pos", None),
    ]
    parts = []
    for name, kind in columns:
        if kind == "text":
            empty = f"count(*) FILTER (WHERE {name} = '')"
        elif kind == "list":
            empty = f"count(*) FILTER (WHERE len({name}) = 0)"
        else:
            empty = "0"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS n_null, CAST({empty} AS BIGINT) AS n_empty, "
            f"count(DISTINCT {name}) AS n_distinct FROM person_records"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = _profile_sql()


def load_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, empty files, records, persons and bytes landed per UTC day."""
    records, files = read_tables(spark, tables_dir, "person_records", "load_files")
    return profile.daily_landing_summary(records, files)


LOAD_DAILY_SUMMARY_SQL = """
WITH f AS (
  SELECT file_id, CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, size_bytes FROM load_files
), per_file AS (
  SELECT file_id, count(*) AS n FROM person_records GROUP BY file_id
), files_side AS (
  SELECT landed_date, count(*) AS n_files, count(*) FILTER (WHERE n IS NULL) AS n_empty_files,
         CAST(coalesce(sum(n), 0) AS BIGINT) AS n_records, CAST(sum(size_bytes) AS BIGINT) AS n_bytes
  FROM f LEFT JOIN per_file USING (file_id) GROUP BY landed_date
), ids AS (
  SELECT landed_date, count(DISTINCT id) AS n_ids FROM person_records JOIN f USING (file_id) GROUP BY landed_date
)
SELECT landed_date, n_files, n_empty_files, n_records, coalesce(n_ids, 0) AS n_ids, n_bytes
FROM files_side LEFT JOIN ids USING (landed_date)
"""


def reconcile_manifests(
    records: DataFrame, files: DataFrame, table: str, quarantine_table: str
) -> DataFrame:
    """Write the per-file reconciliation as a table and list disagreeing files in a quarantine.

    Files whose records fall short of or exceed their manifest go to
    ``quarantine_table``; files that match or have no manifest do not.
    """
    materialize(profile.manifest_reconciliation(records, files), table)
    reconciled = records.sparkSession.table(table)
    materialize(reconciled.where(F.col("status").isin("short", "extra")), quarantine_table)
    return reconciled


def load_manifest_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records present per landed file against the producer's manifest count."""
    records, files = read_tables(spark, tables_dir, "person_records", "load_files")
    database = work_database(spark)
    return reconcile_manifests(records, files, f"{database}.manifest_check", f"{database}.manifest_quarantine")


LOAD_MANIFEST_RECONCILIATION_SQL = """
WITH c AS (SELECT file_id, count(*) AS n FROM person_records GROUP BY file_id)
SELECT file_id, path, coalesce(n, 0) AS rows_loaded, manifest_rows,
       coalesce(n, 0) - manifest_rows AS difference,
       CASE WHEN manifest_rows IS NULL THEN 'no_manifest'
            WHEN coalesce(n, 0) = manifest_rows THEN 'match'
            WHEN coalesce(n, 0) < manifest_rows THEN 'short' ELSE 'extra' END AS status
FROM load_files LEFT JOIN c USING (file_id)
"""


def country_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored country texts that are not canonical names, with counts and a suggested name."""
    records, countries = read_tables(spark, tables_dir, "person_records", "countries")
    return profile.country_value_audit(records, countries)


COUNTRY_VALUE_AUDIT_SQL = f"""
WITH counts AS (SELECT country, count(*) AS n_rows FROM person_records GROUP BY country),
odd AS (SELECT * FROM counts WHERE country IS NULL OR country NOT IN (SELECT country_name FROM countries)),
names AS (SELECT {sql_fold('country_name')} AS folded, min(country_name) AS normalized_match
          FROM countries GROUP BY 1)
SELECT o.country, o.n_rows, n.normalized_match
FROM odd o LEFT JOIN names n ON {sql_fold('o.country')} = n.folded
"""


def file_schema_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file, the current-schema fields its writer version lacks."""
    files, fields = read_tables(spark, tables_dir, "load_files", "schema_fields")
    return quality.schema_gaps(files, fields)


FILE_SCHEMA_GAP_REPORT_SQL = """
WITH cur AS (
  SELECT DISTINCT field_name, default_json FROM schema_fields
  WHERE schema_version = (SELECT max(schema_version) FROM schema_fields)
)
SELECT f.file_id, f.schema_version, c.field_name AS missing_field, c.default_json AS field_default
FROM load_files f, cur c
WHERE NOT EXISTS (SELECT 1 FROM schema_fields s
                  WHERE s.schema_version = f.schema_version AND s.field_name = c.field_name)
"""


def extract_request_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each queued request with the earliest identical request, so each extract runs once."""
    (requests,) = read_tables(spark, tables_dir, "extract_requests")
    return quality.canonical_requests(requests)


EXTRACT_REQUEST_DEDUP_SQL = """
SELECT request_id, canonical_request_id, request_id <> canonical_request_id AS is_repeat FROM (
  SELECT request_id, first_value(request_id) OVER (
    PARTITION BY country, columns, output_format, header, sep, single_file
    ORDER BY requested_at, request_id) AS canonical_request_id
  FROM extract_requests)
"""


def exact_duplicate_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct person record once, as left by landing blocks appended twice."""
    (records,) = read_tables(spark, tables_dir, "person_records")
    return quality.drop_exact_duplicates(records)


EXACT_DUPLICATE_DROP_SQL = "SELECT DISTINCT * FROM person_records"


def latest_person_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of each person, whatever order its versions landed in."""
    records, files = read_tables(spark, tables_dir, "person_records", "load_files")
    return versions.latest_snapshot(records, files)


LATEST_PERSON_SNAPSHOT_SQL = """
SELECT id, first_name, last_name, country, balance, email, birth_date, updated_at, address, tags,
       file_id, record_pos
FROM (
  SELECT p.*, l.landed_at, row_number() OVER (
    PARTITION BY p.id ORDER BY p.updated_at DESC NULLS LAST, l.landed_at DESC NULLS LAST,
                               p.file_id DESC, p.record_pos DESC) AS rn
  FROM person_records p LEFT JOIN load_files l USING (file_id)
  WHERE p.id IS NOT NULL)
WHERE rn = 1
"""


def person_complete_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person's fullest profile: every field from the newest record that has it."""
    records, files = read_tables(spark, tables_dir, "person_records", "load_files")
    return versions.fullest_profiles(records, files)


def _complete_profile_sql() -> str:
    names = [name for name in versions.PROFILE_COLUMNS if name != "id"]
    order = "updated_at DESC NULLS LAST, landed_at DESC, file_id DESC, record_pos DESC"
    newest = (f"first({name} ORDER BY {order}) FILTER ({name} IS NOT NULL) AS {name}" for name in names)
    return f"""
SELECT id, {", ".join(newest).replace("ORDER BY updated_at", "ORDER BY r.updated_at")}
FROM person_records r JOIN load_files f USING (file_id)
WHERE id IS NOT NULL GROUP BY id
"""


PERSON_COMPLETE_PROFILE_SQL = _complete_profile_sql()


def person_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each person with its validity interval (type-2 history)."""
    records, files = read_tables(spark, tables_dir, "person_records", "load_files")
    return versions.version_history(records, files)


PERSON_VERSION_HISTORY_SQL = """
WITH v AS (
  SELECT p.*, l.landed_at FROM person_records p LEFT JOIN load_files l USING (file_id)
  WHERE p.id IS NOT NULL AND p.updated_at IS NOT NULL
), w AS (
  SELECT *, row_number() OVER (PARTITION BY id, updated_at
    ORDER BY landed_at DESC NULLS LAST, file_id DESC, record_pos DESC) AS rn FROM v
)
SELECT id, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) IS NULL AS is_current,
       first_name, last_name, country, balance, email
FROM w WHERE rn = 1
"""


def late_version_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that landed after a newer version of the same person had landed."""
    records, files = read_tables(spark, tables_dir, "person_records", "load_files")
    return versions.late_versions(records, files)


LATE_VERSION_REPORT_SQL = """
WITH v AS (
  SELECT p.file_id, p.record_pos, p.id, p.updated_at, l.landed_at
  FROM person_records p JOIN load_files l USING (file_id)
  WHERE p.id IS NOT NULL AND p.updated_at IS NOT NULL
), s AS (
  SELECT r.*, (SELECT max(e.updated_at) FROM v e WHERE e.id = r.id AND e.landed_at < r.landed_at)
         AS newest_seen
  FROM v r
)
SELECT DISTINCT file_id, record_pos, id, updated_at, landed_at, newest_seen
FROM s WHERE updated_at < newest_seen
"""


def country_movement_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons of each country over time, with those who arrived and left on each date."""
    records, files = read_tables(spark, tables_dir, "person_records", "load_files")
    return country_movements(records, files)


COUNTRY_MOVEMENT_HISTORY_SQL = """
WITH newest AS (
  SELECT id, CAST(timezone('UTC', updated_at) AS DATE) AS change_date, country
  FROM person_records JOIN load_files USING (file_id)
  WHERE id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, change_date
                             ORDER BY updated_at DESC, landed_at DESC, file_id DESC, record_pos DESC) = 1),
steps AS (
  SELECT *, lag(country) OVER w AS old_country, row_number() OVER w AS step
  FROM newest WINDOW w AS (PARTITION BY id ORDER BY change_date)),
moves AS (
  SELECT change_date, country, 1 AS arrived, 0 AS departed FROM steps
  WHERE step = 1 OR country IS DISTINCT FROM old_country
  UNION ALL
  SELECT change_date, old_country, 0, 1 FROM steps WHERE step > 1 AND country IS DISTINCT FROM old_country)
SELECT change_date, country, CAST(sum(arrived) AS BIGINT) AS n_arrived, CAST(sum(departed) AS BIGINT) AS n_left,
       CAST(sum(sum(arrived) - sum(departed)) OVER (PARTITION BY country ORDER BY change_date) AS BIGINT) AS n_persons
FROM moves GROUP BY change_date, country
"""


def person_disclosure_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often, when and with which columns each person's data was sent out in extracts."""
    records, files, requests = read_tables(spark, tables_dir, "person_records", "load_files", "extract_requests")
    answered = request_status(well_formed(requests), records.columns).where("status = 'done'")
    return disclosures(records, files, answered)


PERSON_DISCLOSURE_REPORT_SQL = """
WITH done AS (
  SELECT * FROM extract_requests
  WHERE country IS NOT NULL AND len(columns) > 0 AND len(columns) = len(list_distinct(columns))
    AND output_format IN ('csv', 'records', 'avro')
    AND list_bool_and(list_transform(columns, lambda c: c IN (
      'id','first_name','last_name','country','balance','email','birth_date','updated_at',
      'address','tags','file_id','record_pos')))),
sent AS (
  SELECT DISTINCT id, request_id, requested_at, columns
  FROM person_records JOIN load_files USING (file_id) JOIN done USING (country)
  WHERE id IS NOT NULL AND landed_at <= requested_at)
SELECT id, count(*) AS n_extracts, min(requested_at) AS first_sent_at, max(requested_at) AS last_sent_at,
       list_sort(list_distinct(flatten(list(columns)))) AS columns_sent
FROM sent GROUP BY id
"""


def quarantine_records(records: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Load records with a usable person id; write the others, once each, with a reason.

    Returns the quarantine table: ``file_id, record_pos, id, reason``.
    """
    loadable, quarantined = quality.split_quarantine(records)
    load_table(loadable, table)
    materialize(
        quarantined.dropDuplicates(["file_id", "record_pos"]).select("file_id", "record_pos", "id", "reason"),
        quarantine_table,
    )
    return records.sparkSession.table(quarantine_table)


def record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records without a usable person id, once per (file, position), with the reason."""
    (records,) = read_tables(spark, tables_dir, "person_records")
    database = work_database(spark)
    return quarantine_records(records, f"{database}.person", f"{database}.person_quarantine")


RECORD_QUARANTINE_SQL = """
SELECT DISTINCT file_id, record_pos, id,
       CASE WHEN id IS NULL THEN 'null_id' ELSE 'default_id' END AS reason
FROM person_records WHERE id IS NULL OR id <= 0
"""


def approx_distinct_persons_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact records and estimated distinct persons per stored country text."""
    (records,) = read_tables(spark, tables_dir, "person_records")
    return approx.approx_distinct_by(records, "country", "id")


def approx_balance_quantiles_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and upper quantiles of account balance per stored country text."""
    (records,) = read_tables(spark, tables_dir, "person_records")
    return approx.approx_quantiles_by(records, "country", "balance")


def approx_frequent_last_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last names making up at least 0.1% of all records, with their counts."""
    (records,) = read_tables(spark, tables_dir, "person_records")
    return approx.frequent_values(records, "last_name", 0.001)


FREQUENT_LAST_NAMES_SQL = """
SELECT last_name, count(*) AS approx_count FROM person_records
WHERE last_name IS NOT NULL GROUP BY last_name
HAVING count(*) >= 0.001 * (SELECT count(*) FROM person_records)
"""
