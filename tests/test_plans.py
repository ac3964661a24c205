"""Physical plans: filters reach the scan, columns are pruned, Python stays off the row path."""

from ferry.plans import extracts, reports
from tests.conftest import tables_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_scan(spark):
    plan = plan_of(extracts.row_count(spark, tables_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(country), EqualTo(country,Indonesia)]" in plan
    assert "ReadSchema: struct<country:string>" in plan


def test_counts_aggregate_before_the_shuffle(spark):
    plan = plan_of(reports.country_row_counts(spark, tables_dir("sf0.001")))
    assert "partial_count" in plan
    plan = plan_of(reports.latest_person_snapshot(spark, tables_dir("sf0.001")))
    assert "partial_max_by" in plan


def test_no_row_at_a_time_python(spark):
    folder = tables_dir("sf0.001")
    for job in (extracts.filter_equals, extracts.region_extract, reports.country_row_counts,
                reports.latest_person_snapshot, extracts.country_extract_normalized):
        assert "BatchEvalPython" not in plan_of(job(spark, folder))


def test_folding_leaves_records_in_place(spark):
    """Spellings are folded beforehand; records meet no Python and no shuffle."""
    plan = plan_of(extracts.country_extract_normalized(spark, tables_dir("sf0.001")))
    assert "ArrowEvalPython" not in plan
    assert "hashpartitioning" not in plan and "BroadcastHashJoin" in plan


def test_connector_read_receives_filter_and_columns(spark):
    from ferry.operators import select
    from ferry.workspace import run_folder

    store = run_folder(spark, "store")
    spark.read.parquet(f"{tables_dir('odd')}/person_records.parquet").write.parquet(store)
    # Made-up credentials for the test; the local file store ignores them.
    source = spark.read.format("parquet").options(path=store, **{"fs.example.credentials": "made-up"}).load()
    plan = plan_of(select.select_where(source, ["id", "first_name", "last_name"], {"country": "Indonesia"}))
    assert "EqualTo(country,Indonesia)" in plan
    assert "ReadSchema: struct<id:bigint,first_name:string,last_name:string,country:string>" in plan
    assert "made-up" not in plan
