"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents its predecessor kept and the folder
of tables.  All but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ferry.llm import fingerprints, mixing, packing, personal, quality
from ferry.workspace import stored


def clean(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop failing lines, and documents that fail or lose too much text."""
    return quality.keep_clean(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with near-equal fingerprints."""
    return fingerprints.keep_one_each(docs)


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal.redact(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out or repeat documents until sources have their target weights."""
    return mixing.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack; tokenizers lie in the folder ``TOKENIZER_DIR``."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", clean),
    ("near-duplicates", deduplicate),
    ("personal data", redact),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the table ``documents``, each written before the next one starts."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
