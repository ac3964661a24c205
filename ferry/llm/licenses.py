"""Find licenses in texts with Spark's own functions only.

Whole license texts and the usual notices that name a license are the templates.
Every five-word shingle of a text is looked up among those of all templates; the
share of a template's shingles that stand close together then decides.  The
lookup is exact, so no template with a sufficient share is missed.
"""

from __future__ import annotations

from functools import cache
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5

# Ways to say that a work is under a license, and the names licenses go by there.
VERBS = ("licensed", "released", "distributed", "available", "provided", "published")
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License version 3", "GNU AGPL v3", "AGPL 3.0 license"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 license"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v. 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2", "GNU GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3", "GNU GPL v3"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "MPL 2.0 license"],
    "Unlicense": ["Unlicense license"],
}

# Notices that licenses ask to be put into each file, and their well-known openings.
GNU = (
    "you can redistribute it and/or modify it under the terms of the GNU {} General Public License "
    "as published by the Free Software Foundation; either version {} of the License, or (at your option) "
    "any later version"
)
HEADERS = {
    "AGPL-3.0": [GNU.format("Affero", "3")],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted"
    ],
    "CC0-1.0": [
        "has waived all copyright and related or neighboring rights to",
        "dedicated to the public domain under CC0 1.0",
    ],
    "GPL": ["under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "GPL-2.0": [GNU.format("", "2")],
    "GPL-3.0": [GNU.format("", "3")],
    "LGPL-2.1": [GNU.format("Lesser", "2.1")],
    "LGPL-3.0": [GNU.format("Lesser", "3")],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


@cache
def known_licenses() -> dict[str, list[str]]:
    """The templates of each license: its whole text, if at hand, and its notices."""
    known = {license: list(texts) for license, texts in HEADERS.items()}
    for license, names in NAMES.items():
        # Names of four words or more say enough without a verb.
        known.setdefault(license, []).extend(
            f"{start} the {name}"
            for name in names
            for start in ([f"{verb} under" for verb in VERBS] if len(name.split()) < 4 else ["under", "terms of"])
        )
    for terms, name in CREATIVE_COMMONS.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            known[f"CC-{terms}-{version}"] = [
                f"under a Creative Commons {name} {version}",
                f"under the Creative Commons {name} {version}",
                f"under CC {terms} {version}",
                f"under a CC {terms} {version} license",
                f"under the CC {terms} {version} license",
            ]
    for file in files(__package__).joinpath("license_texts").iterdir():
        if file.name.endswith(".txt"):
            license = file.name.removesuffix(".txt")
            known.setdefault(license, []).append(file.read_text(encoding="utf-8"))
    return known


def shingles(words: str) -> Column:
    """Hashes of the five-word shingles of an array column of words."""
    at = lambda i, k: F.get(words, i + k)
    last = F.size(words) - SHINGLE
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(at(i, k) for k in range(SHINGLE))))
    return F.when(last >= 0, hashes).otherwise(F.array().cast("array<bigint>"))


def computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once for each row.

    As the output of a generator it is not copied into the filters and lambda
    functions that use it, where it would be computed for every element.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def with_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``; words are runs of letters and digits, their case does not count."""
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), "")
    split = computed(texts, "words", words).drop("text")
    return computed(split, "shingles", shingles("words")).drop("words")


def template_table(spark: SparkSession, licenses: dict[str, list[str]]) -> DataFrame:
    """A row for each different shingle of each template, with the template's number and size."""
    texts = [(license, text) for license, own in licenses.items() for text in own]
    rows = [
        F.struct(F.lit(i).alias("template"), F.lit(license).alias("license"), F.lit(text).alias("text"))
        for i, (license, text) in enumerate(texts)
    ]
    known = with_shingles(spark.range(1).select(F.inline(F.array(*rows))))
    known = computed(known, "held", F.array_distinct("shingles"))
    return known.select("template", "license", F.size("held").alias("size"), F.explode("held").alias("shingle"))


def find_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    licenses: dict[str, list[str]] | None = None,
    min_share: float = 0.8,
) -> DataFrame:
    """``key``, ``license``, ``share`` and ``word``: each license a document holds or names, once.

    ``share`` is the highest share of a template's shingles found within twice
    its length, and ``word`` the place of the first of them.  Licenses have
    passages in common: one is left out when another in the same text explains
    all its shingles and more.  Documents without a license, null and empty
    texts give no row; repeated rows count as one; templates of fewer than five
    words are not looked for.  ``licenses`` defaults to ``known_licenses()``.
    """
    licenses = known_licenses() if licenses is None else licenses
    if not any(licenses.values()):
        return docs.select(F.col(key), F.lit("").alias("license")).where("false")
    templates = template_table(docs.sparkSession, licenses)
    texts = docs.select(
        F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).cast("string").alias("text")
    )
    places = with_shingles(texts).select("key", "text_hash", F.posexplode("shingles").alias("word", "shingle"))
    # Windows are two template lengths long and begin at each length, so any stretch as
    # long as the template lies in one of them, and each place in two.
    window = F.floor(F.col("word") / F.col("size"))
    best = (
        places.join(F.broadcast(templates), "shingle")
        .withColumn("window", F.explode(F.array(window - 1, window)))
        .groupBy("key", "text_hash", "license", "template", "size", "window")
        .agg(F.collect_set("shingle").alias("held"), F.min("word").alias("word"))
        .withColumn("share", F.size("held") / F.col("size"))
        .where(F.col("share") >= min_share)
        .groupBy("key", "text_hash", "license")
        .agg(
            F.max("share").alias("share"),
            F.max_by("word", F.struct("share", -F.col("word"))).alias("word"),
            F.array_distinct(F.flatten(F.collect_list("held"))).alias("held"),
        )
    )
    match = F.struct("license", "share", "word", "held")
    more = lambda one, other: (F.size(other.held) > F.size(one.held)) & (
        F.size(F.array_except(one.held, other.held)) == 0
    )
    return (
        best.groupBy("key", "text_hash")
        .agg(F.collect_list(match).alias("all"))
        .select("key", F.inline(F.filter("all", lambda one: ~F.exists("all", lambda other: more(one, other)))))
        .groupBy("key", "license")
        .agg(F.max(F.struct("share", (-F.col("word")).alias("before"))).alias("best"))
        .select(
            F.col("key").alias(key),
            "license",
            F.col("best.share").alias("share"),
            (-F.col("best.before")).cast("long").alias("word"),
        )
    )
