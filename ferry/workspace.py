"""Shared folders and names for the intermediate data of a job.

Staging tables, landing copies and streaming checkpoints must live in a folder
that every executor can reach.  The cluster names that folder in the session
setting ``spark.checkpoint.dir``; jobs read it from there.  Only a local-mode
session without the setting gets a fresh folder of this machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (session, then context)."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # In local mode every task runs in this process, so a folder of this
        # machine is shared by all of them.
        root = tempfile.mkdtemp(prefix="ferry-")
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set: jobs need a shared folder for intermediate data"
        )
    return root.rstrip("/")


def unique_suffix() -> str:
    return uuid.uuid4().hex[:12]


def unique_name(prefix: str) -> str:
    """A name no other run uses, e.g. for a staging table."""
    return f"{prefix}_{unique_suffix()}"


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{checkpoint_root(spark)}/ferry/{label}-{unique_suffix()}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that survive lost executors, Spark knows
    their size, and what made the rows is not computed a second time.
    """
    folder = run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def sql_string(value: str) -> str:
    """A SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_name(name: str) -> str:
    """A multi-part table name with each part back-quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create the database if missing, optionally at a given folder."""
    sql = f"CREATE DATABASE IF NOT EXISTS {quote_name(name)}"
    if location:
        sql += f" LOCATION {sql_string(location)}"
    spark.sql(sql)
    return name


def work_database(spark: SparkSession, label: str = "ferry") -> str:
    """A database of its own for one run, stored under the shared root."""
    name = unique_name(label)
    return create_database(spark, name, run_folder(spark, "db"))
