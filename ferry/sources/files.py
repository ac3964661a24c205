"""Moving finished outputs to where they belong, through the file system Spark uses."""

from __future__ import annotations

from pyspark.sql import SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def list_in_few_tasks(spark: SparkSession) -> None:
    """Let the session list many folders in a few tasks for each core, not in one task for each folder.

    Listing one folder takes less time than starting a task.  The setting stays,
    as a stream lists the folders of every micro-batch with that of its session.
    """
    few = 4 * spark.sparkContext.defaultParallelism
    if int(spark.conf.get(LISTING_TASKS)) > few:
        spark.conf.set(LISTING_TASKS, str(few))


def _open(spark: SparkSession, path: str):
    """The file system of a path, and the path as it knows it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def folder_exists(spark: SparkSession, path: str) -> bool:
    files, found = _open(spark, path)
    return files.exists(found)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder; the target must not exist yet."""
    files, found = _open(spark, source)
    _, wanted = _open(spark, target)
    files.mkdirs(wanted.getParent())
    if files.exists(wanted) or not files.rename(found, wanted):
        raise OSError(f"could not move {source} to {target}")


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small folder; the target must not exist yet."""
    files, found = _open(spark, source)
    _, wanted = _open(spark, target)
    files.mkdirs(wanted.getParent())
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    if files.exists(wanted) or not copy(files, found, files, wanted, False, spark._jsc.hadoopConfiguration()):
        raise OSError(f"could not copy {source} to {target}")


def count_data_files(spark: SparkSession, folder: str) -> int:
    """Data files in a folder, files without a byte included; 0 if there is no such folder."""
    files, found = _open(spark, folder)
    if not files.exists(found):
        return 0
    return sum(status.getPath().getName().startswith("part-") for status in files.listStatus(found))
