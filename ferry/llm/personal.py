"""Personal data in texts: fixed patterns, and identifiers learned from the words around them.

Fixed patterns find e-mail addresses, IP addresses, payment cards and phone
numbers.  Their finds are the seeds of a bootstrap: the words in front of a
seed form a lexical pattern, patterns and the tokens they introduce form a
graph, and scores travel over it until patterns that introduce personal data
almost only are known.  Other numbers, user names and written-out addresses
behind those patterns are then personal data as well.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from ferry.workspace import stored

KINDS = ("email", "ip", "card", "phone")
LEARNED = "identifier"

LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Numbers in one piece or in groups: account numbers, digits with brackets, tokens with digits.
NUMBER = re.compile(
    r"""(?<![^\s=:"'(])(?:
    [A-Z]{2}[0-9]{2}(?:[ ][A-Z0-9]{4}){2,7}(?:[ ][A-Z0-9]{1,3})?(?!\w)
    |\(?[0-9]+\)?(?:[ ./-]{1,2}\(?[0-9]+\)?)+(?![./-]?\w)
    |[\w./-]*[0-9][\w./-]*\w)""",
    re.VERBOSE,
)
MIN_LENGTH, MIN_DIGITS = 6, 4
# Mail addresses with their signs in words: "name (at) host", "name at host dot org".
WRITTEN = re.compile(
    r"""(?<![\w.+-])[\w.+-]++(?:
    [ ]?[(\[{][ ]?at[ ]?[)\]}][ ]?[\w-]+(?:(?:\.|[ ]?[(\[{][ ]?dot[ ]?[)\]}][ ]?|[ ]dot[ ])[\w-]+)*
    |[ ]at[ ][\w-]+(?:[ ]dot[ ][\w-]+)+)""",
    re.VERBOSE | re.IGNORECASE,
)
WRITTEN_SIGN = re.compile(r"[(\[{] ?at ?[)\]}]| dot ", re.IGNORECASE)
# User names: marked by @ or an underscore, or any single word behind a label.
HANDLE = re.compile(r"(?<![^\s=:\"'(])(?:@\w[\w.-]*\w|[^\W_]\w*+)")
LABELLED = re.compile(r"[^\W\d_][:=][ ]?([^\W\d_][\w.-]*\w)")
LABEL_CHARS = 60  # what touches an identifier is a label up to this length, else data around it

_PLACE = [StructField("start", IntegerType()), StructField("end", IntegerType())]
SPANS_TYPE = ArrayType(StructType([StructField("kind", StringType()), *_PLACE]))
MENTIONS_TYPE = ArrayType(
    StructType(
        [
            StructField("seed", StringType()),
            *_PLACE,
            StructField("pattern", StringType()),
            StructField("value", StringType()),
        ]
    )
)
FOUND_TYPE = StructType([StructField("spans", SPANS_TYPE), StructField("mentions", MENTIONS_TYPE)])


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ sign so that long runs of letters cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each match of the fixed patterns, by start, then kind."""
    spans = [(0, *span) for span in emails(text)]
    for m in IP.finditer(text):
        parts = (part.lstrip("0") for part in m[0].split("."))
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            spans.append((1, *m.span()))
    for m in CARD.finditer(text):
        if 14 <= m.end() - m.start() <= 37:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append((3, *m.span()))
    spans.sort(key=lambda span: (span[1], span[0]))
    return [(KINDS[kind], start, end) for kind, start, end in spans]


def pattern_before(text: str, start: int) -> str | None:
    """The lexical pattern of a place: the two words in front of it, digits made equal.

    Places without a word in front, and those inside very long words, have none.
    """
    size = LABEL_CHARS
    while True:
        before = text[max(0, start - size) : start]
        words = before.rsplit(None, 2)
        if len(words) == 3 or size >= start:
            break
        if len(words) == 1 and len(words[0]) == len(before):
            return None
        size *= 8  # long words and long runs of blanks count whole
    apart = before[-1:].isspace()
    if len(words) < 2 and not (words and apart):
        return None
    return re.sub("[0-9]", "0", " ".join(words[-2:] if len(words) > 1 else [words[0], ""])).lower()


def candidates(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Places between ``start`` and ``end`` that may hold an identifier, the most telling kind first."""
    if WRITTEN_SIGN.search(text, start, end):
        yield from (m.span() for m in WRITTEN.finditer(text, start, end))
    for m in NUMBER.finditer(text, start, end):
        digits = sum(c.isdigit() for c in m[0])
        is_name = digits < len(m[0]) and m[0].isalnum() and m[0][0].isalpha()
        if len(m[0]) >= MIN_LENGTH and digits >= MIN_DIGITS or is_name and len(m[0]) >= MIN_DIGITS:
            yield m.span()
    if text.find("@", start, end) >= 0 or text.find("_", start, end) >= 0:
        for m in HANDLE.finditer(text, start, end):
            name = m[0].rstrip("_")
            if name[0] == "@" or "_" in name:
                yield m.start(), m.start() + len(name)
    yield from (m.span(1) for m in LABELLED.finditer(text, start, end))


def mentions(text: str, spans: list[tuple[str, int, int]]) -> list[tuple]:
    """Seeds and possible identifiers between them, with the pattern in front of each."""
    places, free_from = list(spans), 0
    for _, start, end in [*sorted(spans, key=lambda span: span[1]), (None, len(text), len(text))]:
        taken: list[tuple[int, int]] = []
        if free_from < start:
            for s, e in candidates(text, free_from, start):
                at = bisect_left(taken, (s, e))
                before = at and taken[at - 1][1] > s
                if not before and (at == len(taken) or taken[at][0] >= e):
                    taken.insert(at, (s, e))
        places += [(None, s, e) for s, e in taken]
        free_from = max(free_from, end)
    found = ((seed, s, e, pattern_before(text, s), text[s:e].lower()) for seed, s, e in places)
    return [mention for mention in found if mention[3]]


@F.pandas_udf(FOUND_TYPE)
def _find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            spans = fixed_spans(text or "")
            rows.append((spans, mentions(text or "", spans)))
        yield pd.DataFrame(rows, columns=["spans", "mentions"])


_find = _find.asNondeterministic()


def trusted_patterns(
    found: DataFrame, min_seeds: int = 3, min_confidence: float = 0.8
) -> DataFrame:
    """Patterns that introduce personal data almost only.

    ``found`` has a row per mention with ``pattern``, ``value`` and ``seed``.
    A seed value scores 1, another value the best confidence of its patterns
    that are trusted already, so no pattern lifts itself over the limit; a
    pattern's confidence is the mean score of its values, one doubtful value
    added.  At least ``min_seeds`` different seeds must stand behind a pattern.
    Scores travel until no further pattern is trusted.
    """
    edges = found.groupBy("pattern", "value").agg(F.max(F.col("seed").isNotNull()).alias("is_seed"))
    edges = stored(edges, "mention-graph")

    def confidence(scored: DataFrame) -> DataFrame:
        return scored.groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("confidence"),
            F.count_if("is_seed").alias("seeds"),
        )

    is_trusted = (F.col("seeds") >= min_seeds) & (F.col("confidence") >= min_confidence)
    patterns = confidence(edges.withColumn("score", F.col("is_seed").cast("double")))
    known = 0
    while True:
        trusted = stored(patterns.where(is_trusted), "trusted-patterns")
        # Scores only rise, so patterns are only added.
        if (now := trusted.count()) == known:
            return trusted
        known = now
        linked = edges.join(trusted.select("pattern", "confidence"), "pattern", "left")
        values = linked.groupBy("value").agg(
            F.when(F.max("is_seed"), 1.0).otherwise(F.coalesce(F.max("confidence"), F.lit(0.0))).alias("score")
        )
        patterns = confidence(edges.join(values, "value"))


def with_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, the text's digest ``text_hash``, and ``spans``: personal data by start and kind.

    One row for each input row; places count code points, the end is exclusive.  Null texts hold nothing; null keys are kept.  Spans of the
    fixed patterns carry one of ``KINDS``, learned ones ``LEARNED``.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    found = texts.select("key", F.xxhash64("text").alias("text_hash"), _find("text").alias("found"))
    found = stored(found.select("key", "text_hash", "found.*"), "personal-data")
    listed = found.select("key", "text_hash", F.inline("mentions"))
    learned = (
        listed.where("seed IS NULL")
        .join(trusted_patterns(listed).select("pattern"), "pattern")
        .groupBy(F.col("key").alias("_key"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_set(F.struct(F.lit(LEARNED).alias("kind"), "start", "end")).alias("learned"))
    )
    same = F.col("key").eqNullSafe(F.col("_key")) & (F.col("text_hash") == F.col("_hash"))
    return found.join(learned, same, "left").select(
        F.col("key").alias(key),
        "text_hash",
        F.coalesce("learned", F.array().cast(SPANS_TYPE)).alias("learned"),
        "spans",
    )


def count_kind(spans: str, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start, then kind, comma-joined."""
    order = F.array(*(F.lit(kind) for kind in (*KINDS, LEARNED)))
    rows = F.transform(
        spans, lambda s: F.struct(s.start, F.array_position(order, s.kind), s.end, s.kind)
    )
    return F.array_join(
        F.transform(
            F.array_sort(rows),
            lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]),
        ),
        ",",
    )


@F.pandas_udf(StringType())
def _mask(texts: pd.Series, learned: pd.Series) -> pd.Series:
    def masked(text: str | None, more) -> str | None:
        if text is None:
            return None
        spans = fixed_spans(text)
        if more is not None:
            spans += [(LEARNED, s["start"], s["end"]) for s in more]
        parts, end = [], 0
        for kind, start, stop in sorted(spans, key=lambda span: (span[1], -span[2])):
            if start >= end:
                parts += [text[end:start], f"<{kind}>"]
            end = max(end, stop)
        return "".join([*parts, text[end:]])

    return pd.Series([masked(*row) for row in zip(texts, learned)], dtype=object)


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with personal data replaced by its kind in angle brackets.

    Rows and columns stay as they are, repeated rows included; ``n_chars``, if
    present, follows the new text.
    """
    learned = with_personal_data(docs, key, text).where("size(learned) > 0")
    learned = learned.select(F.col(key).alias("key"), "text_hash", "learned").dropDuplicates(["key", "text_hash"])
    rows = docs.select(F.struct("*").alias("row"))
    own_text = F.col(f"row.`{text}`")
    same = F.col(f"row.`{key}`").eqNullSafe(F.col("key")) & (F.xxhash64(own_text) == F.col("text_hash"))
    masked = rows.join(learned, same, "left").select("row", _mask(own_text, F.col("learned")).alias("masked"))
    changed = {text: F.col("masked")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.coalesce(F.length("masked").cast("long"), "row.n_chars")
    return masked.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))
