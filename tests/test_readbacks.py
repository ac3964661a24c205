"""Extracts written with the default text options, parsed back.

The default CSV writer trims characters up to the space from both ends of
every value, and an empty value reads back as null; the stored rows are
compared with the parsed ones under exactly that rule.
"""

from collections import Counter

import pytest

from ferry.plans import extracts
from tests.conftest import tables_dir

TRIMMED = "".join(chr(i) for i in range(33))


def _as_written(value):
    if value is None:
        return None
    return value.strip(TRIMMED) or None


def _matches(spark, folder):
    rows = spark.read.parquet(f"{folder}/person_records.parquet").where("country = 'Indonesia'")
    return Counter((r.id, _as_written(r.first_name), _as_written(r.last_name)) for r in rows.collect())


@pytest.mark.parametrize("job", [extracts.csv_export, extracts.csv_overwrite, extracts.staged_extract_readback])
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_readback_equals_matches_as_written(spark, job, dataset):
    folder = tables_dir(dataset)
    back = Counter((r.id, r.first_name, r.last_name) for r in job(spark, folder).collect())
    assert back == _matches(spark, folder)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_count_check_is_consistent(spark, dataset):
    folder = tables_dir(dataset)
    row = extracts.extract_count_check(spark, folder).first()
    want = sum(_matches(spark, folder).values())
    assert (row.staged_rows, row.file_records, row.n_files, row.consistent) == (want, want, 1, True)


def test_dump_parts_parse_to_the_row_count(spark):
    from ferry.workspace import run_folder

    folder = tables_dir("odd")
    records = spark.read.parquet(f"{folder}/person_records.parquet")
    out = run_folder(spark, "dump")
    n = extracts.dump_csv(records, out)
    assert n == records.count() == extracts.table_dump_csv(spark, folder).first().n_rows
    parsed = spark.read.options(header="false", multiLine="true").csv(out)
    assert parsed.count() == n
