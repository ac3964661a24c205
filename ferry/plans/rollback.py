"""Take faulty landed files back out of a table that holds each person's newest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ferry.functions.schema import PERSON_COLUMNS
from ferry.operators.versions import latest_versions, with_landed_at
from ferry.sources.current import CurrentState
from ferry.sources.tables import load_table, replace_rows, table_exists
from ferry.workspace import stored


def withdraw_files(
    table: str, withdrawn: DataFrame, landed: DataFrame, files: DataFrame, columns: Sequence[str] = PERSON_COLUMNS
) -> DataFrame:
    """Give each person in ``table`` the state it would have without the ``withdrawn`` files.

    ``table`` is one that ``merge_newest`` fills, ``withdrawn`` lists file ids,
    ``landed`` has the records of all landed files and ``files`` their landing
    times.  Only persons whose row came from a withdrawn file are looked up in the
    other files; those found in no other file go.

    The new rows are written aside and take effect in one catalog update, so
    readers see the table before or after it, and a repeated run finishes what
    a stop left open.  Afterwards the withdrawn files count as not merged and
    can be merged again.  Returns the persons whose rows were taken back, now
    or in an earlier run: ``id, file_id``, from the table ``<table>__withdrawn``.
    """
    spark = landed.sparkSession
    withdrawn = stored(withdrawn.select("file_id").distinct(), "withdrawn-files")
    taken_back, merged = f"{table}__withdrawn", f"{table}__merged"
    current = with_landed_at(spark.table(table), files)
    faulty = stored(current.join(withdrawn, "file_id", "left_semi").select("id", "file_id"), "withdrawn-rows")
    load_table(faulty, taken_back)
    if faulty.limit(1).count():
        state = CurrentState(spark, table, columns)
        others = landed.join(withdrawn, "file_id", "left_anti").join(faulty.select("id"), "id", "left_semi")
        restored = latest_versions(with_landed_at(others, files), state.stored)
        whole = current.join(withdrawn, "file_id", "left_anti")
        state.compact(whole.select(*state.stored).unionByName(restored))
    if table_exists(spark, merged):
        replace_rows(merged, spark.table(merged).join(withdrawn, "file_id", "left_anti"))
    return spark.table(taken_back).join(withdrawn, "file_id", "left_semi").select("id", "file_id").distinct()
