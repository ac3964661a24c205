"""Catalog tables: load with a row count, read, stage, drop and swap.

A load appends by column name after checking that no column would be
narrowed or invented, and reports the rows that load wrote, observed on the
write itself so the data is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.schema import align_to, check_append
from ferry.workspace import create_database, quote_name, sql_string, unique_name


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """The named Parquet tables of a folder (``<dir>/<name>.parquet``)."""
    return [spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet") for name in names]


def read_table(spark: SparkSession, table: str, format: str | None = None, **options) -> DataFrame:
    """A whole table: by catalog name, or through a connector by format and options."""
    if format is None:
        return spark.table(table)
    return spark.read.format(format).options(**options).load()


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def _ensure_database(spark: SparkSession, table: str) -> None:
    parts = table.split(".")
    if len(parts) > 1:
        create_database(spark, ".".join(parts[:-1]))


def write_counted(df: DataFrame, write) -> int:
    """Write ``df`` by calling ``write`` with it; return the rows that were written."""
    observation = Observation(unique_name("rows"))
    write(df.observe(observation, F.count(F.lit(1)).alias("rows")))
    return int(observation.get["rows"])


def create_table(df: DataFrame, table: str, *, partition_by: Sequence[str] = (), format: str = "parquet") -> None:
    """Create an empty table with the columns of ``df``, and its database if that is missing."""
    _ensure_database(df.sparkSession, table)
    df.limit(0).write.format(format).partitionBy(*partition_by).saveAsTable(table)


def load_table(
    df: DataFrame,
    table: str,
    *,
    partition_by: Sequence[str] = (),
    allow_new_columns: bool = False,
    format: str = "parquet",
) -> int:
    """Append ``df`` to ``table`` by column name and return the rows this load wrote.

    The database and table are created when missing.  Columns the table has
    and ``df`` lacks are written as null.  An unknown column or a narrowing
    type change raises before anything is written, unless
    ``allow_new_columns`` lets the table gain the new columns first.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        # Create the table empty first: a failed first load then leaves an
        # empty table, not a folder that blocks the next attempt.
        create_table(df, table, partition_by=partition_by, format=format)
    table_schema = spark.table(table).schema
    new_fields = check_append(df.schema, table_schema, allow_new_columns=allow_new_columns)
    if new_fields:
        add_columns(spark, table, new_fields)
        table_schema = spark.table(table).schema
    aligned = align_to(df, table_schema)
    return write_counted(aligned, lambda d: d.write.insertInto(table))


def add_columns(spark: SparkSession, table: str, fields: Sequence[T.StructField]) -> None:
    """Widen a table with new nullable columns; rows already there read them as null."""
    columns = ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in fields)
    spark.sql(f"ALTER TABLE {quote_name(table)} ADD COLUMNS ({columns})")
    spark.catalog.refreshTable(table)


def materialize(df: DataFrame, table: str) -> int:
    """Store a query result in a new table, failing if the name is taken; return its rows."""
    _ensure_database(df.sparkSession, table)
    return write_counted(df, lambda d: d.write.mode("errorifexists").saveAsTable(table))


def drop_table(spark: SparkSession, table: str) -> None:
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": table})


@contextmanager
def staging_table(spark: SparkSession, database: str, prefix: str = "stage"):
    """A run-unique staging table name that is dropped on exit, also on failure."""
    name = f"{database}.{unique_name(prefix)}"
    try:
        yield name
    finally:
        drop_table(spark, name)


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(table)}").where(
        F.col("col_name") == "Location"
    ).select("data_type").collect()
    return rows[0][0]


def swap_location(spark: SparkSession, table: str, location: str) -> None:
    """Point ``table`` at files written elsewhere in one catalog update.

    Readers resolve the table either before or after the update, so they see
    the old files or the new ones, never a mix.
    """
    spark.sql(f"ALTER TABLE {quote_name(table)} SET LOCATION {sql_string(location)}")
    spark.catalog.refreshTable(table)


class TableChanged(RuntimeError):
    """Rows were added or removed while a table was being rewritten."""


def _partitions(spark: SparkSession, table: str) -> set[str]:
    """Partition folders of a table as its catalog names them, e.g. ``country=Peru``."""
    return {r[0] for r in spark.sql(f"SHOW PARTITIONS {quote_name(table)}").toLocalIterator()}


def _partition_clause(folder: str) -> str:
    pairs = (part.split("=", 1) for part in folder.split("/"))
    return ", ".join(f"{quote_name(unquote(name))} = {sql_string(unquote(value))}" for name, value in pairs)


def _swap_partitions(spark: SparkSession, table: str, folder: str, keys: Sequence[str]) -> None:
    """Point every partition of ``table`` at its part of ``folder``, one after the other."""
    written = f"{table}_{unique_name('written')}"
    columns = ", ".join(
        f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in spark.table(table).schema.fields
    )
    spark.sql(
        f"CREATE TABLE {quote_name(written)} ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(map(quote_name, keys))}) LOCATION {sql_string(folder)}"
    )
    try:
        spark.sql(f"MSCK REPAIR TABLE {quote_name(written)}")
        new = _partitions(spark, written)
    finally:
        drop_table(spark, written)  # external: its files stay
    old = _partitions(spark, table)
    for part in sorted(old | new):
        location = sql_string(f"{folder}/{part}" if part in new else f"{folder}/_empty/{part}")
        clause = f"PARTITION ({_partition_clause(part)})"
        if part in old:
            spark.sql(f"ALTER TABLE {quote_name(table)} {clause} SET LOCATION {location}")
        else:
            spark.sql(f"ALTER TABLE {quote_name(table)} ADD IF NOT EXISTS {clause} LOCATION {location}")
    spark.catalog.refreshTable(table)


def replace_rows(table: str, rows: DataFrame) -> None:
    """Let ``table`` hold ``rows``, which may be computed from its present ones.

    The rows are written to a new folder first, so a stop before the end leaves
    the table as it is.  Then the table is pointed at the new folder: in one
    catalog update, or for a partitioned table in one for each partition.  The
    old files stay where they are, for readers still using them; removing them
    later is left to the table's owner.  Raises ``TableChanged`` and keeps the
    present rows if others write to the table meanwhile.
    """
    spark = rows.sparkSession
    keys = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    folder = f"{table_location(spark, table).rstrip('/')}-versions/{unique_name('rows')}"
    before = set(spark.table(table).inputFiles())
    rows = align_to(rows, spark.table(table).schema)
    if keys:
        rows = rows.hint("rebalance", *(F.col(key) for key in keys))
    rows.write.mode("errorifexists").partitionBy(*keys).parquet(folder)
    spark.catalog.refreshTable(table)
    if set(spark.table(table).inputFiles()) != before:
        raise TableChanged(f"{table} changed while it was rewritten; it keeps its present files")
    if keys:
        _swap_partitions(spark, table, folder, keys)
    else:
        swap_location(spark, table, folder)


def register_table(spark: SparkSession, table: str, location: str, format: str = "parquet") -> None:
    """Register existing files as a catalog table over their folder."""
    _ensure_database(spark, table)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_name(table)} USING {format} LOCATION {sql_string(location)}"
    )


def row_count(df: DataFrame) -> DataFrame:
    """The number of rows of ``df`` as a one-row DataFrame (column ``n_rows``)."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))
