"""Values that file formats tend to drop or confuse with null."""

from ferry.plans.extract import export_by_folder_key, read_by_folder_key
from ferry.sources.export import count_csv_records, write_csv
from ferry.workspace import run_folder


def test_null_records_of_a_single_column_are_written(spark):
    path = run_folder(spark, "one-column")
    rows = spark.createDataFrame([("a",), (None,), ("",), (None,)], "name string")
    for header in (True, False):
        write_csv(rows, path, header=header)
        assert count_csv_records(spark, path, header=header).first()[0] == 4


def test_name_of_the_null_folder_is_an_ordinary_value(spark):
    path = run_folder(spark, "folders")
    values = ["__HIVE_DEFAULT_PARTITION__", "", "~x", None, "Peru"]
    rows = [(i, "a", "b", value) for i, value in enumerate(values)]
    records = spark.createDataFrame(rows, "id long, first_name string, last_name string, country string")
    export_by_folder_key(records, path)
    read = read_by_folder_key(spark, path)
    assert {(int(r.id), r.country) for r in read.collect()} == set(enumerate(values))


def test_a_single_column_is_formatted_like_others(spark):
    values = spark.sql(
        "SELECT TIMESTAMP '2026-04-01 10:00:00.123456' AS at, DATE '2026-04-01' AS day, 12345678.9D AS sum, "
        "7L AS id, true AS flag, TIMESTAMP_NTZ '2026-04-01 10:00:00.123456' AS local"
    )
    for name in values.columns:
        lines = []
        for columns in ([name], [name, name]):
            path = run_folder(spark, "format")
            write_csv(values.toDF(*values.columns).select(*columns).toDF(*"ab"[: len(columns)]), path, header=False)
            lines.append(spark.read.text(path).first()[0])
        assert lines[1] == f"{lines[0]},{lines[0]}"
