"""The landing folder: one sub-folder per landed Avro file.

A landed file with id ``N`` lies in ``<root>/file_id=N/``.  Reading the root
gives every record with the ``file_id`` of its folder; a producer-written
``record_pos`` field gives the record's position inside its file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.sources.avro import read_avro, record_schema_json

LINEAGE_FIELD = "record_pos"
# The producer's record position field that every landed file carries.
LINEAGE_AVRO_FIELD = (LINEAGE_FIELD, '"long"', None)


def landed_file_location(root: str, file_id: int) -> str:
    return f"{root.rstrip('/')}/file_id={file_id}"


def with_locations(files: DataFrame, root: str) -> DataFrame:
    """The landing log with the folder of each landed file (column ``location``)."""
    return files.withColumn(
        "location", F.concat(F.lit(root.rstrip("/") + "/file_id="), F.col("file_id").cast("string"))
    )


def read_landed(spark: SparkSession, root: str, reader_schema: str | None = None) -> DataFrame:
    """Every record of every landed file, with ``file_id`` taken from its folder."""
    df = read_avro(spark, root, reader_schema, base_path=root)
    return df.withColumn("file_id", F.col("file_id").cast("bigint"))


def file_fields(schema: T.StructType, exclude: Sequence[str] = (LINEAGE_FIELD, "file_id")) -> list[T.StructField]:
    """The data fields of a landed file's schema (lineage fields left out)."""
    return [f for f in schema.fields if f.name not in exclude]


def writer_schemas(fields: DataFrame) -> dict[int, tuple[list[str], str]]:
    """Per writer schema version: its field names in order and its Avro schema.

    ``fields`` is the schema registry (``schema_version, field_pos,
    field_name, avro_type, default_json``), a small fixed table; each schema
    gets the lineage field appended.
    """
    rows = (
        fields.dropDuplicates(["schema_version", "field_pos"])
        .orderBy("schema_version", "field_pos")
        .select("schema_version", "field_name", "avro_type", "default_json")
        .collect()
    )
    out: dict[int, list[tuple]] = {}
    for r in rows:
        out.setdefault(r["schema_version"], []).append((r["field_name"], r["avro_type"], r["default_json"]))
    return {
        v: ([name for name, _, _ in fs], record_schema_json(fs + [LINEAGE_AVRO_FIELD]))
        for v, fs in out.items()
    }


def reader_schema(fields: DataFrame, version: int | None = None) -> str:
    """The Avro reader schema of a writer version (default: the newest), for reading every version."""
    schemas = writer_schemas(fields)
    return schemas[max(schemas) if version is None else version][1]
