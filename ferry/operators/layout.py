"""Arranging rows for writes partitioned by a column (one folder per value).

Left as they are, the tasks of a partitioned write each open one file per
value they hold: many small files.  Shuffled by the value alone, a value
holding a third of the rows lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_by_value(df: DataFrame, column: str) -> DataFrame:
    """``df`` shuffled once so that each value of ``column`` is in few tasks.

    Adaptive execution measures the shuffled partitions and splits large ones,
    so a hot value is written by many tasks; their size follows
    ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    return df.hint("rebalance", F.col(column))
