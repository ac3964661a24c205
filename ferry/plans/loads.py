"""Load jobs: landed Avro files into the person table.

The landed file is the unit of success: every file is counted, and fails or
loads, on its own.  Files are committed in groups, each group one parallel
Spark job (Avro splits at block boundaries) that checks the schema against
the table and appends; a failing group is split until the damaged files
stand alone.  Whole-folder loads read every file in one job.  Files come in
landing order from the landing log, a control table with one row per file;
row data never passes through the Spark driver.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.schema import EXTRACT_COLUMNS, PERSON_COLUMNS, merge_fields
from ferry.functions.text import render_records
from ferry.operators import select
from ferry.plans.repair import repair_files
from ferry.sources.avro import AVRO_FORMAT, blocks_complete, read_avro
from ferry.sources.current import POSITION, CurrentState
from ferry.sources.export import write_csv, write_text_records
from ferry.sources.landing import file_fields, read_landed
from ferry.sources.tables import (
    load_table,
    materialize,
    replace_rows,
    staging_table,
    table_exists,
)
from ferry.workspace import quote_name, unique_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandedFile:
    file_id: int
    location: str
    landed_at: object = None
    path: str | None = None
    schema_version: int | None = None


def landed_files(files: DataFrame) -> Iterator[LandedFile]:
    """The landing log in landing order (ties by file id), streamed to the driver.

    The log has one row per landed file, not per record, and rows arrive
    one partition at a time, so a long log is never held whole.
    """
    cols = [c for c in ("file_id", "location", "landed_at", "path", "schema_version") if c in files.columns]
    ordered = files.select(*cols).orderBy("landed_at", "file_id")
    for r in ordered.toLocalIterator():
        yield LandedFile(**r.asDict())


def landed_in_order(files: DataFrame) -> list[LandedFile]:
    """The landing log as a list in landing order (for logs of one batch)."""
    return list(landed_files(files))


def chunks(items: Iterable[LandedFile], size: int) -> Iterator[list[LandedFile]]:
    """Consecutive lists of at most ``size`` items."""
    chunk: list[LandedFile] = []
    for item in items:
        chunk.append(item)
        if len(chunk) == size:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


# --- whole-run ingest -------------------------------------------------------

@dataclass
class IngestResult:
    rows_loaded: int
    staged_rows: int
    matches: DataFrame


def ingest(
    spark: SparkSession,
    inputs: Sequence[str | Sequence[str]],
    table: str,
    output: str,
    *,
    country: str = "Indonesia",
    records_output: str | None = None,
    staging_database: str | None = None,
    base_path: str | None = None,
) -> IngestResult:
    """Load Avro files into ``table``, then list and export the country's records.

    ``inputs`` holds groups of paths; the files of a group share one writer
    schema, which is taken from the files.  Each group is read in one
    parallel job and appended by column name, the table widening when a
    group brings new fields, so no column of any file is lost.

    1. append every group, creating database and table when missing;
    2. run the parameterized country query on the table and stage the
       matches in a run-unique table, counting them;
    3. from the stage, write each match as labelled text records to
       ``records_output`` and one CSV file with header to ``output``
       (overwriting it); drop the stage, also on failure.

    Errors reach the caller; a failed extract keeps the load.
    """
    rows_loaded = 0
    for group in inputs:
        landed = read_avro(spark, group, base_path=base_path)
        rows_loaded += load_table(landed, table, allow_new_columns=True)
    log.info("loaded %d records into %s", rows_loaded, table)
    matches = select.country_query(spark, table, country)
    database = staging_database or table.rsplit(".", 1)[0]
    # The table is scanned once for the matches: the labelled records and the
    # CSV file are both written from the staging table.
    with staging_table(spark, database) as stage:
        staged_rows = materialize(matches, stage)
        log.info("staged %d matches", staged_rows)
        staged = spark.table(stage)
        # The single CSV writer and the labelled records read the stage
        # independently, so the two jobs run side by side.
        with ThreadPoolExecutor(max_workers=2) as pool:
            writes = [pool.submit(write_csv, staged, output, single_file=True, staged=True)]
            if records_output is not None:
                writes.append(
                    pool.submit(write_text_records, render_records(staged, EXTRACT_COLUMNS), records_output)
                )
            for done in writes:
                done.result()
    return IngestResult(rows_loaded, staged_rows, matches)


def inputs_by_version(files: Iterable[LandedFile]) -> list[list[str]]:
    """Landed file folders grouped by the writer schema version the landing log names."""
    groups: dict[int, list[str]] = {}
    for f in files:
        groups.setdefault(f.schema_version, []).append(f.location)
    return [groups[v] for v in sorted(groups)]


def load_landing_folder(spark: SparkSession, root: str, table: str, reader_schema: str) -> int:
    """Load every landed file under ``root`` in one job, all read with one reader schema.

    Fields a file's writer lacks take the reader schema's default, so no
    column vanishes when files disagree.  Returns the rows written.
    """
    return load_table(read_landed(spark, root, reader_schema), table)


@dataclass
class MixedLoad:
    rows_loaded: int
    files_with_column: dict[str, int]


def load_mixed(
    spark: SparkSession, paths: Sequence[str], table: str, *, base_path: str | None = None
) -> MixedLoad:
    """Append Avro files of any writer schemas to ``table`` in one commit, keeping every column.

    ``paths`` are files, folders or globs in any order.  The schemas are taken
    from the files' headers and merged: the table gains every field of every
    file, and a file without a field gives null there.  Where files disagree on a
    type, the wider one holds if it keeps all values; else ``SchemaMismatch`` is
    raised and the table stays as it is.  ``base_path`` adds the columns in
    folder names below it, such as ``file_id=7``.

    Returns the rows loaded and, per column, the files that have it.
    """
    files = [
        row["path"]
        for row in spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths)).select("path").toLocalIterator()
    ]
    with ThreadPoolExecutor(max_workers=16) as pool:
        schemas = list(pool.map(lambda path: read_avro(spark, path).schema, files))
    groups: dict[str, list[str]] = {}
    kinds: dict[str, T.StructType] = {}
    columns: dict[str, int] = {}
    for path, schema in zip(files, schemas):
        groups.setdefault(schema.json(), []).append(path)
        kinds[schema.json()] = schema
        for name in schema.names:
            columns[name] = columns.get(name, 0) + 1
    merged = merge_fields(list(kinds.values()))
    landed = None
    for name in sorted(groups):
        part = read_avro(spark, groups[name], base_path=base_path)
        folders = [field for field in part.schema.fields if field.name not in kinds[name].names]
        part = part.to(T.StructType([*merged.fields, *folders]))
        landed = part if landed is None else landed.unionByName(part, allowMissingColumns=True)
    rows = load_table(landed, table, allow_new_columns=True) if landed is not None else 0
    return MixedLoad(rows, columns)


# --- one load per file --------------------------------------------------------

def _landing_root(files: Sequence[LandedFile]) -> str:
    roots = {f.location.rstrip("/").rsplit("/file_id=", 1)[0] for f in files}
    if len(roots) != 1:
        raise ValueError("landed files of one load must share one landing folder")
    return roots.pop()


def _read_group(spark: SparkSession, group: Sequence[LandedFile], reader_schema: str | None) -> DataFrame:
    df = read_avro(spark, [f.location for f in group], reader_schema, base_path=_landing_root(group))
    return df.withColumn("file_id", F.col("file_id").cast("bigint"))


def _rows_per_file(spark: SparkSession, table: str, file_ids: Sequence[int]) -> dict[int, int]:
    """Rows per landed file in ``table``, for the given files only.

    The id list is a filter the Parquet scan receives, so the row-group
    statistics skip every data file that holds none of these landed files:
    counting the files of a load reads what that load wrote, not the table.
    """
    if not table_exists(spark, table) or not file_ids:
        return {}
    counts = (
        spark.table(table)
        .where(F.col("file_id").isin(list(file_ids)))
        .groupBy("file_id")
        .count()
    )
    return {r["file_id"]: r["count"] for r in counts.toLocalIterator()}


def load_files(
    spark: SparkSession,
    files: Iterable[LandedFile],
    table: str,
    reader_schema: str | None = None,
    quarantine_table: str | None = None,
    *,
    batch_files: int = 10_000,
    report_table: str | None = None,
) -> DataFrame:
    """Load landed files as few Spark jobs as their health allows; report each file.

    The whole batch is appended in one parallel job.  If that job fails, the
    files are looked through for broken ones in one more job, and those are
    tried alone, several at once.  If the rest fails as well, it is split in two
    and each half is tried again, down to single files.  So a good file always
    lands with a successful group, and a damaged file fails alone and leaves the
    table unchanged, since a failed job commits nothing.  Failures go to ``quarantine_table`` with
    their error.

    Files are taken ``batch_files`` at a time, so the driver holds one
    batch of the landing log.  Returns ``file_id, status, rows_loaded`` per
    file in the given order, rows counted per file in the table before and
    after its batch.  With ``report_table`` each batch's report is appended
    there and the table is returned, so a long log's report is not kept on
    the driver either.
    """
    schema = "file_id bigint, status string, rows_loaded bigint"
    out: list[tuple] = []
    for batch in chunks(files, batch_files):
        rows = _load_batch(spark, batch, table, reader_schema, quarantine_table)
        if report_table is None:
            out += rows
        else:
            load_table(spark.createDataFrame(rows, schema), report_table)
    if report_table is not None and table_exists(spark, report_table):
        return spark.table(report_table)
    return spark.createDataFrame(out, schema)


# What Spark and its Avro reader report when a file cannot be read.
DAMAGE = (
    "FAILED_READ_FILE",
    "PATH_NOT_FOUND",
    "Not an Avro data file",
    "AvroRuntimeException",
    "Invalid sync",
    "EOFException",
)


def is_damage(error: Exception) -> bool:
    """Whether a load failed because of a file, not because of the cluster or the table."""
    return any(sign in str(error) for sign in DAMAGE)


# Larger files are not held in memory to look through their blocks.
LARGEST_LOOKED_THROUGH = 1 << 28


def _broken_files(spark: SparkSession, files: Sequence[LandedFile]) -> list[LandedFile]:
    """Those of the landed files whose Avro blocks break off; damage inside a block is not seen."""

    @F.udf("boolean")
    def complete(content):
        return blocks_complete(bytes(content))

    found = (
        spark.read.format("binaryFile")
        .option("ignoreCorruptFiles", "true")
        .load([f.location for f in files])
        .where(F.col("length").between(1, LARGEST_LOOKED_THROUGH))
        .where(~complete("content"))
        .select(F.regexp_extract("path", "/file_id=([^/]+)/[^/]*$", 1).cast("bigint").alias("file_id"))
        .distinct()
    )
    ids = {r.file_id for r in found.toLocalIterator()}
    return [f for f in files if f.file_id in ids]


def _load_batch(
    spark: SparkSession,
    files: list[LandedFile],
    table: str,
    reader_schema: str | None,
    quarantine_table: str | None,
) -> list[tuple]:
    ids = [f.file_id for f in files]
    before = _rows_per_file(spark, table, ids)
    failed: dict[int, str] = {}

    def fail(file: LandedFile, err: Exception) -> None:
        log.warning("file %s failed to load: %s", file.file_id, err)
        failed[file.file_id] = str(err).splitlines()[0]

    def read_alone(file: LandedFile) -> None:
        try:
            _read_group(spark, [file], reader_schema).write.format("noop").mode("overwrite").save()
        except Exception as err:
            if not is_damage(err):
                raise
            fail(file, err)

    def attempt(group: list[LandedFile], looked_through: bool = False) -> None:
        try:
            load_table(_read_group(spark, group, reader_schema), table)
        except Exception as err:
            if not is_damage(err):
                raise
            if len(group) == 1:
                fail(group[0], err)
                return
            if not looked_through:
                try:
                    broken = _broken_files(spark, group)
                except Exception as unreadable:
                    if not is_damage(unreadable):
                        raise
                    broken = []  # such as a missing file: halving finds it
                with ThreadPoolExecutor(max_workers=16) as pool:
                    list(pool.map(read_alone, broken))
                if rest := [f for f in group if f.file_id not in failed]:
                    attempt(rest, True)
                return
            middle = len(group) // 2
            attempt(group[:middle], True)
            attempt(group[middle:], True)

    if reader_schema is None:
        # Without a reader schema one file's schema is used for the whole
        # read, so files of different writer versions are read apart.
        by_version: dict[object, list[LandedFile]] = {}
        for f in files:
            by_version.setdefault(f.schema_version, []).append(f)
        for group in by_version.values():
            attempt(group)
    else:
        attempt(files)
    after = _rows_per_file(spark, table, ids)
    if failed and quarantine_table is not None:
        rows = [(f.file_id, f.location, failed[f.file_id]) for f in files if f.file_id in failed]
        load_table(spark.createDataFrame(rows, "file_id bigint, location string, error string"), quarantine_table)
    return [
        (f.file_id, "failed", 0)
        if f.file_id in failed
        else (f.file_id, "loaded", after.get(f.file_id, 0) - before.get(f.file_id, 0))
        for f in files
    ]


def load_each_file(
    spark: SparkSession,
    files: Iterable[LandedFile],
    table: str,
    reader_schema: str | None = None,
    quarantine_table: str | None = None,
    *,
    batch_files: int = 10_000,
) -> DataFrame:
    """Load files in landing order, each counted as its own load.

    Returns ``file_id, rows_loaded, rows_in_table``: the rows each file's
    load wrote and the table's row count right after it, the running total
    in the given order.  Files are committed with ``load_files``, in groups
    of up to ``batch_files`` (``batch_files=1`` commits every file on its
    own); a damaged file writes nothing (0 rows) and is listed in
    ``quarantine_table``.
    """
    rows_in_table = spark.table(table).count() if table_exists(spark, table) else 0
    out = []
    for batch in chunks(files, batch_files):
        for file_id, _, rows in _load_batch(spark, batch, table, reader_schema, quarantine_table):
            rows_in_table += rows
            out.append((file_id, rows, rows_in_table))
    return spark.createDataFrame(out, "file_id bigint, rows_loaded bigint, rows_in_table bigint")


def load_files_isolated(
    spark: SparkSession,
    files: Iterable[LandedFile],
    table: str,
    quarantine_table: str,
    reader_schema: str | None = None,
) -> DataFrame:
    """Load a batch where some files may be damaged; see ``load_files``."""
    return load_files(spark, list(files), table, reader_schema, quarantine_table)


def first_delivery_per_path(files: DataFrame) -> DataFrame:
    """Of the landed files sharing a path, the earliest delivery (ties: smaller file id)."""
    first = F.min(F.struct("landed_at", "file_id")).alias("__first")
    return files.groupBy("path").agg(first).select(
        F.col("__first.file_id").alias("file_id")
    ).join(files, "file_id")


def load_paths_once(
    spark: SparkSession,
    files: DataFrame,
    table: str,
    ledger_table: str,
    reader_schema: str | None = None,
) -> DataFrame:
    """Load each landing path once, safe to stop at any point and rerun.

    Only the first delivery of each path is loaded, also when a later run
    brings the path again.  The ledger table lists loaded files.  Before a file
    is loaded, its path is written to the table ``<ledger_table>__started``.  A
    later run finds there what an earlier one left unfinished, whatever files
    it is given itself: it compares those files with the table, completes
    them, and enters them in the ledger.
    Returns ``file_id, status, rows_loaded`` for the files this run loaded.
    """
    started_table = f"{ledger_table}__started"
    ledger_schema = "file_id bigint, path string, rows_loaded bigint"
    if table_exists(spark, started_table):
        started = spark.table(started_table).dropDuplicates(["file_id"])
        if table_exists(spark, ledger_table):
            started = started.join(spark.table(ledger_table), "path", "left_anti")
        open_files = [LandedFile(**r.asDict()) for r in started.toLocalIterator()]
        if open_files:
            _finish(spark, open_files, table, ledger_table, reader_schema)
    planned = first_delivery_per_path(files)
    if table_exists(spark, ledger_table):
        loaded = spark.table(ledger_table).select("path").distinct()
        planned = planned.join(loaded, "path", "left_anti")
    todo = landed_in_order(planned)
    if todo:
        entries = [(f.file_id, f.location, f.path, f.schema_version) for f in todo]
        schema = "file_id bigint, location string, path string, schema_version int"
        load_table(spark.createDataFrame(entries, schema), started_table)
    # Rows of these files can only come from loads that kept no record of their start.
    present = _rows_per_file(spark, table, [f.file_id for f in todo])
    _finish(spark, [f for f in todo if f.file_id in present], table, ledger_table, reader_schema)
    todo = [f for f in todo if f.file_id not in present]
    report = load_files(spark, todo, table, reader_schema)
    paths = {f.file_id: f.path for f in todo}
    ledger = [
        (r["file_id"], paths[r["file_id"]], r["rows_loaded"])
        for r in report.where(F.col("status") == "loaded").collect()
    ]
    if ledger:
        load_table(spark.createDataFrame(ledger, ledger_schema), ledger_table)
    return report


def _finish(
    spark: SparkSession,
    files: list[LandedFile],
    table: str,
    ledger_table: str,
    reader_schema: str | None,
) -> None:
    """Complete files that a stopped run may have loaded in part, and enter them in the ledger.

    Files of which the table has nothing are left to be loaded as usual.
    """
    present = _rows_per_file(spark, table, [f.file_id for f in files])
    files = [f for f in files if f.file_id in present]
    if not files:
        return
    names = spark.createDataFrame([(f.file_id, f.path) for f in files], "file_id bigint, path string")
    report = repair_files(_read_group(spark, files, reader_schema), names.select("file_id"), table)
    entries = report.join(names, "file_id").select("file_id", "path", F.col("rows_after").alias("rows_loaded"))
    load_table(entries, ledger_table)


def append_widening(spark: SparkSession, files: Iterable[LandedFile], table: str) -> DataFrame:
    """Append files with their own schemas; new fields widen the table.

    Files of one writer version share their schema and are appended in one
    job, versions in the order in which they first appear.  Rows already in the table read a new column as
    null, and a file lacking a column writes null there.  A narrowing type
    change is rejected and the table stays unchanged.  Returns
    ``file_id, rows_loaded``.
    """
    files = list(files)
    if not files:
        return spark.createDataFrame([], "file_id bigint, rows_loaded bigint")
    ids = [f.file_id for f in files]
    before = _rows_per_file(spark, table, ids)
    for group in _by_version(files):
        load_table(_read_group(spark, group, None), table, allow_new_columns=True)
    after = _rows_per_file(spark, table, ids)
    out = [(f.file_id, after.get(f.file_id, 0) - before.get(f.file_id, 0)) for f in files]
    return spark.createDataFrame(out, "file_id bigint, rows_loaded bigint")


# --- merges and rewrites ------------------------------------------------------

def merge_newest(
    spark: SparkSession,
    files: Iterable[LandedFile],
    table: str,
    landed_at: DataFrame,
    reader_schema: str | None = None,
    columns: Sequence[str] = PERSON_COLUMNS,
    *,
    compact_every: int = 64,
    files_per_commit: int = 1,
) -> int:
    """Merge files in order into ``table``: each person's newest version.

    ``table`` is a view over a compacted base and a change log
    (``CurrentState``): a merge adds the files' records to the log (with each
    file's landing time, from the file list or else ``landed_at``), so it costs
    the size of its files, not of the table.  An incoming record replaces the
    stored row of its id only if it is newer in version order.  By default every
    file is its own atomic commit; ``files_per_commit`` groups consecutive files
    into one.  The records of many commits are read and written by one job, which
    leaves only a catalog update to each commit.

    Merged files are listed by id in the table ``<table>__merged`` after their
    commits, so a later run merges exactly the files it has not seen, whatever
    list it gets; a file committed but not yet listed is merged again, which
    changes nothing.  A damaged file raises after the files before it are merged.
    The log is folded into the base after ``compact_every`` commits, then after
    twice as many and so on, and at the end, so rewriting the base costs no more
    than the merges do.  Returns the number of files merged.
    """
    state = CurrentState(spark, table, columns)
    files = list(files)
    progress = f"{table}__merged"
    done: set[int] = set()
    if table_exists(spark, progress):
        seen = spark.table(progress).join(
            spark.createDataFrame([(f.file_id,) for f in files], "file_id bigint"), "file_id", "left_semi"
        )
        done = {r.file_id for r in seen.toLocalIterator()}
    new = [f for f in files if f.file_id not in done]

    def merge(commits: list[list[LandedFile]]) -> None:
        first = state.last_position() + 1
        entries = [(f.file_id, first + at, f.landed_at) for at, commit in enumerate(commits) for f in commit]
        log_entries = spark.createDataFrame(entries, f"file_id bigint, {POSITION} bigint, landed_at timestamp")
        if any(landed is None for _, _, landed in entries):
            times = landed_at.select("file_id", F.col("landed_at").alias("__known"))
            log_entries = log_entries.join(times, "file_id", "left").select(
                "file_id", POSITION, F.coalesce("landed_at", "__known").alias("landed_at")
            )
        try:
            landed = _read_in_own_schemas(spark, [f for commit in commits for f in commit], reader_schema)
            state.merge_each(landed.join(F.broadcast(log_entries), "file_id"), range(first, first + len(commits)))
        except Exception as err:
            if len(commits) == 1 or not is_damage(err):
                raise
            merge(commits[: len(commits) // 2])
            merge(commits[len(commits) // 2 :])
            return
        load_table(log_entries.select("file_id"), progress)

    commits = list(chunks(new, files_per_commit))
    size = compact_every
    while commits:
        merge(commits[:size])
        state.compact()
        commits, size = commits[size:], 2 * size
    return len(new)


def _read_in_own_schemas(spark: SparkSession, files: Sequence[LandedFile], reader_schema: str | None) -> DataFrame:
    """The records of landed files; without a reader schema each writer version is read by its own."""
    if reader_schema is not None:
        return _read_group(spark, files, reader_schema)
    groups = _by_version(files)
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), (_read_group(spark, group, None) for group in groups)
    )


def _by_version(files: Iterable[LandedFile]) -> list[list[LandedFile]]:
    """Files by writer version, in the order in which versions first appear; files of unknown version stay alone."""
    groups: dict[tuple, list[LandedFile]] = {}
    for f in files:
        key = ("file", f.file_id) if f.schema_version is None else ("version", f.schema_version)
        groups.setdefault(key, []).append(f)
    return list(groups.values())


def compact_table(spark: SparkSession, table: str, target_file_bytes: int = 128 * 1024 * 1024) -> int:
    """Rewrite a table into fewer, larger files without changing its rows.

    An unpartitioned table gets files of about ``target_file_bytes``, by its
    size on disk; each partition of a partitioned one gets as few files as
    adaptive execution makes of it.  See ``replace_rows`` for what readers see and
    what stays behind.  Returns the number of files afterwards.
    """
    rows = spark.table(table)
    if not any(column.isPartition for column in spark.catalog.listColumns(table)):
        spark.sql(f"ANALYZE TABLE {quote_name(table)} COMPUTE STATISTICS NOSCAN")
        stats = (
            spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(table)}")
            .where(F.col("col_name") == "Statistics")
            .select("data_type")
            .first()
        )
        size = int(stats[0].split(" ")[0]) if stats else target_file_bytes
        rows = rows.repartition(max(1, -(-size // target_file_bytes)))
    replace_rows(table, rows)
    return len(spark.table(table).inputFiles())


# --- schemas of landed files --------------------------------------------------

def landed_schemas(spark: SparkSession, files: Iterable[LandedFile]) -> DataFrame:
    """Column names and types taken from the landed files, per writer schema version.

    Files are grouped by the version the landing log names, each file's
    schema is read from its header (several at a time), and a field counts
    when any file of the version has it.  Lineage fields are left out.
    """
    by_version: dict[int, list[str]] = {}
    for f in files:
        by_version.setdefault(f.schema_version, []).append(f.location)

    def header(location: str) -> T.StructType:
        return spark.read.format(AVRO_FORMAT).load(location).schema

    rows = []
    for version, locations in sorted(by_version.items()):
        seen: dict[str, tuple[int, T.StructField]] = {}
        with ThreadPoolExecutor(max_workers=16) as pool:
            schemas = list(pool.map(header, locations))
        for schema in schemas:
            for pos, field in enumerate(file_fields(schema)):
                seen.setdefault(field.name, (pos, field))
        for name, (pos, field) in seen.items():
            rows.append((version, pos, name, field.dataType.simpleString(), field.nullable))
    return spark.createDataFrame(
        rows, "schema_version int, field_pos int, column_name string, data_type string, nullable boolean"
    )


# --- external stores ----------------------------------------------------------

def external_extract(
    spark: SparkSession,
    format: str,
    options: dict[str, str],
    output: str,
    *,
    country: str = "Indonesia",
    staging_database: str,
) -> IngestResult:
    """The country extract against a table held in an external store.

    The table is read whole through a connector named by ``format`` with the
    caller's ``options`` (location or table name, credentials); the filter
    and the three columns are handed to the connector, which pushes them to
    the store where it can.  Credentials stay in the options: they are never
    logged or written.  The matches are read from the store once, kept in a
    table of ``staging_database``, and written from there as one CSV file.
    """
    source = spark.read.format(format).options(**options).load()
    matches = select.select_where(source, EXTRACT_COLUMNS, {"country": country})
    result = f"{staging_database}.{unique_name('external_matches')}"
    rows = materialize(matches, result)
    write_csv(spark.table(result), output, single_file=True, staged=True)
    return IngestResult(0, rows, spark.table(result))
