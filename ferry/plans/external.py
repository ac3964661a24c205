"""Load landed records into a table that an external store holds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions.schema import LINEAGE_COLUMNS
from ferry.sources.tables import write_counted
from ferry.workspace import stored

# What connectors report for a table that is not there yet.
MISSING = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA", "TABLE_OR_VIEW_NOT_FOUND")


def load_external(landed: DataFrame, format: str, options: Mapping[str, str]) -> int:
    """Append the records of ``landed`` that the store lacks; return how many were written.

    The store is reached by ``format`` and ``options`` alone and gets the table if
    it has none.  Stores may keep part of a load that broke off, so files the
    store already knows are compared record by record, by ``file_id`` and
    ``record_pos``, and only missing copies are sent.  Files it does not know are sent as they are.
    A load can thus be repeated until it succeeds.

    Credentials stay in the options.  Errors of the store reach the caller.
    """
    spark = landed.sparkSession
    try:
        present = spark.read.format(format).options(**options).load().select(*LINEAGE_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() not in MISSING:
            raise
        missing = landed
    else:
        files = landed.select("file_id").distinct()
        kept = present.join(files, "file_id", "left_semi").groupBy(*LINEAGE_COLUMNS).agg(F.count("*").alias("kept"))
        # Written first: the append below must not read what it is adding.
        kept = stored(kept, "kept-records")
        known = kept.select("file_id").distinct()
        copies = Window.partitionBy(*LINEAGE_COLUMNS).orderBy(F.lit(0))
        open_copies = (
            landed.join(known, "file_id", "left_semi")
            .withColumn("copy", F.row_number().over(copies))
            .join(kept, [*LINEAGE_COLUMNS], "left")
            .where("kept IS NULL OR copy > kept")
        )
        missing = landed.join(known, "file_id", "left_anti").select(*landed.columns)
        missing = missing.unionByName(open_copies.select(*landed.columns))
    return write_counted(missing, lambda rows: rows.write.format(format).options(**options).mode("append").save())
