"""Person versions: the current record, the validity history and late arrivals.

A person (``id``) has many records.  Records are ordered by ``updated_at``
(null counts as oldest), then by the landing time of their file, the file id
and the record position; exact repeats are the same record.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.functions.schema import LINEAGE_COLUMNS, PERSON_COLUMNS
from ferry.operators.windows import DEFAULT_MAX_ROWS, max_before, next_value

VERSION_ORDER = ("updated_at", "landed_at", "file_id", "record_pos")


def with_landed_at(records: DataFrame, files: DataFrame) -> DataFrame:
    """Records with the landing time of their file.

    ``files`` has one row per landed file, far fewer than records; Spark
    broadcasts it when its measured size is under the broadcast threshold and
    uses a shuffle join otherwise, splitting a file that holds many records.
    """
    return records.join(files.select("file_id", "landed_at"), "file_id", "left")


def version_key(order: Sequence[str] = VERSION_ORDER):
    """A struct that compares records in version order (nulls first, so oldest)."""
    return F.struct(*[F.col(c) for c in order])


def latest_versions(
    landed: DataFrame, columns: Sequence[str] = PERSON_COLUMNS, key: str = "id"
) -> DataFrame:
    """The newest record of each non-null ``key``.

    ``max_by`` is a partial aggregate: each task keeps only its newest record
    per id before the shuffle, so a person with very many versions costs one
    row per task, not a group in one task.
    """
    newest = F.max_by(F.struct(*[F.col(c) for c in columns]), version_key())
    return (
        landed.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(newest.alias("__newest"))
        .select("__newest.*")
    )


def latest_snapshot(records: DataFrame, files: DataFrame, columns: Sequence[str] = PERSON_COLUMNS) -> DataFrame:
    """Current state of each person, whatever order the versions landed in."""
    return latest_versions(with_landed_at(records, files), columns)


PROFILE_COLUMNS = tuple(c for c in PERSON_COLUMNS if c not in LINEAGE_COLUMNS)


def fullest_profiles(records: DataFrame, files: DataFrame, columns: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Each person with every column from the newest record that has it.

    Records of files written before a column existed thus do not hide what is known
    from older records.  Empty texts and lists are values; nested values are taken whole.  Only
    records of files in the landing log count.  One partial aggregate finds
    all columns, so a person with many records costs one row per task.
    """
    landed = records.join(files.select("file_id", "landed_at"), "file_id").where(F.col("id").isNotNull())
    newest = [
        F.max_by(name, F.when(F.col(name).isNotNull(), version_key())).alias(f"newest_{name}")
        for name in columns
        if name != "id"
    ]
    found = landed.groupBy("id").agg(*newest)
    return found.select(*(F.col(name if name == "id" else f"newest_{name}").alias(name) for name in columns))


def extract_changes(records: DataFrame, files: DataFrame, country: str, cutoff: dt.datetime) -> DataFrame:
    """What changed in a country's extract of current persons since ``cutoff``.

    A person is in an extract if the newest of its records, among the files
    landed by then, names exactly this country.  Persons that came, left or
    changed their name give a row each: ``id``, ``change`` (added, removed or
    changed), the names now, and the names in the old extract.  Both extracts
    come from one partial aggregate over the records.
    """
    landed = records.join(files.select("file_id", "landed_at"), "file_id").where(F.col("id").isNotNull())
    state = F.struct("country", "first_name", "last_name")
    by_then = F.when(F.col("landed_at") <= F.lit(cutoff), version_key())
    states = landed.groupBy("id").agg(
        F.max_by(state, version_key()).alias("new"), F.max_by(state, by_then).alias("old")
    )
    here = lambda extract: F.coalesce(F.col(f"{extract}.country") == country, F.lit(False))
    renamed = ~(
        F.col("new.first_name").eqNullSafe(F.col("old.first_name"))
        & F.col("new.last_name").eqNullSafe(F.col("old.last_name"))
    )
    change = (
        F.when(here("new") & ~here("old"), "added")
        .when(here("old") & ~here("new"), "removed")
        .when(here("new") & here("old") & renamed, "changed")
    )
    name = lambda extract, column: F.when(here(extract), F.col(f"{extract}.{column}"))
    return states.select(
        "id",
        change.alias("change"),
        name("new", "first_name").alias("first_name"),
        name("new", "last_name").alias("last_name"),
        name("old", "first_name").alias("old_first_name"),
        name("old", "last_name").alias("old_last_name"),
    ).where("change IS NOT NULL")


HISTORY_VALUES = ("first_name", "last_name", "country", "balance", "email")


def version_history(records: DataFrame, files: DataFrame, *, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """A type-2 history: one row per (id, updated_at) with its validity interval.

    Versions sharing an (id, updated_at) are first reduced to their winner by
    a partial aggregate; the next version of each is then found in ordered
    pieces, so a person with very many versions is spread over many tasks.
    """
    landed = with_landed_at(
        records.where(F.col("id").isNotNull() & F.col("updated_at").isNotNull()), files
    )
    winners = (
        landed.groupBy("id", "updated_at")
        .agg(
            F.max_by(
                F.struct(*[F.col(c) for c in HISTORY_VALUES]),
                version_key(("landed_at", "file_id", "record_pos")),
            ).alias("__v")
        )
    )
    ordered = next_value(winners, "id", "updated_at", "valid_to", max_rows=max_rows)
    return ordered.select(
        "id",
        F.col("updated_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *[F.col(f"__v.{c}").alias(c) for c in HISTORY_VALUES],
    )


def late_versions(records: DataFrame, files: DataFrame, *, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Records that landed after a newer version of the same person had landed.

    The newest version seen before each file is a running maximum over files
    in landing order.  It is computed on one row per (id, file) rather than
    per record, in ordered pieces for persons with very many files; only the
    (id, file) pairs whose oldest record is older than it are joined back to
    their records.
    """
    landed = with_landed_at(
        records.where(F.col("id").isNotNull() & F.col("updated_at").isNotNull()), files
    )
    per_file = landed.groupBy("id", "file_id", "landed_at").agg(
        F.max("updated_at").alias("__file_newest"), F.min("updated_at").alias("__file_oldest")
    )
    seen = (
        max_before(
            per_file,
            "id",
            "landed_at",
            "__file_newest",
            "newest_seen",
            order_number=F.unix_micros(F.col("landed_at")),
            max_rows=max_rows,
        )
        .where(F.col("newest_seen") > F.col("__file_oldest"))
        .select("id", "file_id", "newest_seen")
    )
    return (
        landed.join(seen, ["id", "file_id"])
        .where(F.col("updated_at") < F.col("newest_seen"))
        .dropDuplicates(["file_id", "record_pos"])
        .select("file_id", "record_pos", "id", "updated_at", "landed_at", "newest_seen")
    )
