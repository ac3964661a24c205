"""How many persons each country has over time, and who came and left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions.text import utc_date
from ferry.operators.versions import version_key


def country_movements(records: DataFrame, files: DataFrame) -> DataFrame:
    """Arrivals, departures and persons of each country on each UTC date that changed them.

    At the end of a date a person has the country of the newest record changed
    by then; null is a country of its own.  Records without an id or a change
    time, and those of files missing from the landing log, do not count.

    A partial aggregate first leaves one row for each person and date, so even
    the windows over a person or a country with very many records hold no more
    rows than there are dates.
    """
    dated = records.where("id IS NOT NULL AND updated_at IS NOT NULL")
    landed = dated.join(files.select("file_id", "landed_at"), "file_id")
    per_date = landed.groupBy("id", utc_date(F.col("updated_at")).alias("change_date")).agg(
        F.max_by(F.struct("country"), version_key()).alias("now")
    )
    before = F.lag("now").over(Window.partitionBy("id").orderBy("change_date"))
    moves = per_date.withColumn("before", before).where("before IS NULL OR NOT (now.country <=> before.country)")
    arrival = F.struct(F.col("now.country").alias("country"), F.lit(1).alias("arrived"), F.lit(0).alias("left"))
    departure = F.struct(F.col("before.country").alias("country"), F.lit(0).alias("arrived"), F.lit(1).alias("left"))
    sides = F.when(F.col("before").isNull(), F.array(arrival)).otherwise(F.array(arrival, departure))
    counts = (
        moves.select("change_date", F.inline(sides))
        .groupBy("change_date", "country")
        .agg(F.sum("arrived").alias("n_arrived"), F.sum("left").alias("n_left"))
    )
    so_far = Window.partitionBy("country").orderBy("change_date")
    return counts.withColumn("n_persons", F.sum(F.col("n_arrived") - F.col("n_left")).over(so_far))
