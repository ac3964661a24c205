"""Which persons' data was sent out by extracts, how often, when and with which columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.functions.text import utc_date


def disclosures(records: DataFrame, files: DataFrame, requests: DataFrame) -> DataFrame:
    """Each person that an extract disclosed, with the extracts counted and their columns named.

    A request sent every person with a record of exactly its country in a file
    landed by ``requested_at``, even if a newer record names another country.
    ``requests`` are those answered (``country``, ``requested_at``,
    ``columns``).  Returns ``id, n_extracts, first_sent_at, last_sent_at,
    columns_sent``, the columns in code point order.

    Persons never meet the single requests.  All requests for a country from
    the landing of a person's first record there on disclose the person, so they are summed up
    once for each country and landing time, and persons look up that sum.
    """
    first_landed = (
        records.where("id IS NOT NULL AND country IS NOT NULL")
        .join(files.select("file_id", "landed_at"), "file_id")
        .join(requests.select("country").distinct(), "country", "left_semi")
        .groupBy("id", "country")
        .agg(F.min("landed_at").alias("at"))
    )
    sent = _sent_from(requests, first_landed.select("country", "at").distinct())
    return (
        first_landed.join(sent, ["country", "at"])
        .groupBy("id")
        .agg(
            F.sum("n").alias("n_extracts"),
            F.min("first").alias("first_sent_at"),
            F.max("last").alias("last_sent_at"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("columns")))).alias("columns_sent"),
        )
    )


def _sent_from(requests: DataFrame, times: DataFrame) -> DataFrame:
    """The requests for a country from a time on: number ``n``, ``first``, ``last`` and ``columns``.

    ``times`` (``country, at``) are the times asked for; those after the last request give no row.

    Running sums go backwards within single days first, then over the days of a
    country, so that no task holds all requests of a country.
    """
    # Each column with its latest request: it was sent after a time if that request came after it.
    latest = (
        requests.select("country", "requested_at", F.explode("columns").alias("name"))
        .groupBy("country", "name")
        .agg(F.max("requested_at").alias("until"))
        .groupBy("country")
        .agg(F.max("until").alias("last"), F.collect_list(F.struct("name", "until")).alias("names"))
    )
    asked = requests.groupBy("country", F.col("requested_at").alias("at")).agg(F.count("*").alias("asked"))
    looked_up = times.join(latest.select("country", "last"), "country").where("at <= last")
    moments = (
        asked.select("country", "at", "asked", F.col("at").alias("first"))
        .unionByName(looked_up.select("country", "at", F.lit(0).alias("asked"), F.lit(None).alias("first")))
        .withColumn("day", utc_date(F.col("at")))
    )
    backwards = Window.partitionBy("country", "day").orderBy(F.desc("at"))
    within = moments.select(
        "country", "day", "at", F.sum("asked").over(backwards).alias("n"), F.min("first").over(backwards).alias("first")
    ).distinct()
    later = Window.partitionBy("country").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (
        moments.groupBy("country", "day")
        .agg(F.sum("asked").alias("asked"), F.min("first").alias("first"))
        .select("country", "day", F.sum("asked").over(later).alias("n_later"), F.min("first").over(later).alias("next"))
    )
    still_sent = F.filter("names", lambda c: c["until"] >= F.col("at"))
    return (
        within.join(days, ["country", "day"])
        .join(latest, "country")
        .select(
            "country",
            "at",
            (F.col("n") + F.coalesce("n_later", F.lit(0))).alias("n"),
            F.coalesce("first", "next").alias("first"),
            "last",
            F.array_sort(F.transform(still_sent, lambda c: c["name"])).alias("columns"),
        )
    )
