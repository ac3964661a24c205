"""Report jobs against the same results stated in SQL, on small and on odd tables."""

import pytest

from ferry.plans import reports
from tests.conftest import tables_dir
from tests.oracle import assert_matches_sql

CASES = [
    (reports.country_row_counts, reports.COUNTRY_ROW_COUNTS_SQL),
    (reports.column_null_profile, reports.COLUMN_NULL_PROFILE_SQL),
    (reports.load_daily_summary, reports.LOAD_DAILY_SUMMARY_SQL),
    (reports.load_manifest_reconciliation, reports.LOAD_MANIFEST_RECONCILIATION_SQL),
    (reports.country_value_audit, reports.COUNTRY_VALUE_AUDIT_SQL),
    (reports.file_schema_gap_report, reports.FILE_SCHEMA_GAP_REPORT_SQL),
    (reports.extract_request_dedup, reports.EXTRACT_REQUEST_DEDUP_SQL),
    (reports.exact_duplicate_drop, reports.EXACT_DUPLICATE_DROP_SQL),
    (reports.latest_person_snapshot, reports.LATEST_PERSON_SNAPSHOT_SQL),
    (reports.person_complete_profile, reports.PERSON_COMPLETE_PROFILE_SQL),
    (reports.person_version_history, reports.PERSON_VERSION_HISTORY_SQL),
    (reports.late_version_report, reports.LATE_VERSION_REPORT_SQL),
    (reports.country_movement_history, reports.COUNTRY_MOVEMENT_HISTORY_SQL),
    (reports.person_disclosure_report, reports.PERSON_DISCLOSURE_REPORT_SQL),
    (reports.record_quarantine, reports.RECORD_QUARANTINE_SQL),
    (reports.approx_frequent_last_names, reports.FREQUENT_LAST_NAMES_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, job, sql, dataset):
    folder = tables_dir(dataset)
    assert_matches_sql(job(spark, folder), sql, folder)
