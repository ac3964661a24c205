"""Find the records of one person under changing ids."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.operators.components import components
from ferry.workspace import stored


def _make_case_fold():
    """Unicode case folding as an Arrow-batched UDF that ships to workers by value."""

    def case_fold(values: pd.Series) -> pd.Series:
        return values.map(lambda text: text.casefold(), na_action="ignore")

    return F.pandas_udf(case_fold, T.StringType())


case_fold = _make_case_fold()


def resolve_identities(records: DataFrame) -> DataFrame:
    """The person of each record: ``file_id, record_pos, source_id, person_id``.

    Records with the same ``source_id`` belong to one person, and so do those with
    the same ``email`` but for its case, also through a chain of other records.
    ``person_id`` is the smallest source id of the person, by code point, and
    null if none of its records has one.  Null source ids and null or empty
    emails connect nothing.  Copies of a record (same file and position) give one row.

    Records that share a key are never paired with each other: each source id is
    linked to the smallest one that has its email, and linked source ids make a person.
    """
    email = F.nullif(F.col("email"), F.lit(""))
    keyed = records.dropDuplicates(["file_id", "record_pos"]).select(
        "file_id", "record_pos", "source_id", case_fold(email).alias("email")
    )
    keyed = stored(keyed, "keyed-records")
    both = keyed.where("source_id IS NOT NULL AND email IS NOT NULL")
    smallest = stored(both.groupBy("email").agg(F.min("source_id").alias("node")), "smallest-ids")
    persons = components(both.join(smallest, "email").select(F.col("source_id").alias("a"), F.col("node").alias("b")))
    columns = ["file_id", "record_pos", "source_id", "node"]
    own = keyed.where("source_id IS NOT NULL").withColumn("node", F.col("source_id")).select(*columns)
    found = keyed.where("source_id IS NULL").join(smallest, "email", "left").select(*columns)
    return own.unionByName(found).join(persons, "node", "left").select(
        "file_id", "record_pos", "source_id", F.coalesce("component", "node").alias("person_id")
    )
