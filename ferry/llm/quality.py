"""Line-first cleaning: judge each line of a text, drop the failing ones, then judge what is left.

Words are runs of characters other than space, tab, newline, vertical tab,
form feed and carriage return; lines end at a newline.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

# Marks that separate the entries of menus, breadcrumbs and link lists.
MENU_MARKS = frozenset("| / > » › • · :: - – —".encode().split())

# Marks that separate short entries at any length of line, also without spaces.
ENTRY_MARK = re.compile(r"\s*(?:[|»›•·]|::|\s[>/]\s)\s*")
# One to three words and nothing else: no closing punctuation, no marks of code.
ENTRY = re.compile(r"[^\W_][\w&'’-]*(?: [\w&'’-]+){0,2}")
MENU_ENTRIES = 3  # as many entries in a line, or lines of one entry in a row, are a menu

# Entries that site menus have and other lists do not.
MENU_WORDS = re.compile(
    r"(?:home|start|about(?: us)?|contact(?: us)?|(?:main )?menu|products|services|sitemap|search|login|log in"
    r"|sign in|register|my account|basket|cart|checkout|faq|help|imprint|impressum|kontakt|startseite"
    r"|accueil|inicio|contacto)",
    re.IGNORECASE,
)
LONG_MENU = 50  # so many lines of one entry are a menu if they are most of a page

# Phrases of site furniture.  A line is boilerplate if a third of its words are such
# phrases, or if it is short and asks the reader to do something.
BOILERPLATE = re.compile(
    r"\b(?:all rights reserved|terms of (?:use|service)|privacy policy|cookie policy|accept cookies"
    r"|click here|read more|sign up|log in|subscribe to|share this|back to top|javascript is disabled)\b",
    re.IGNORECASE,
)
REQUEST = re.compile(r"\W*(?:please )?(?:click here|read more|sign up|log in|subscribe to|share this)\b", re.IGNORECASE)
REQUEST_WORDS = 15  # longer lines are prose

MARK_RUN = re.compile(r"[^\w\s]{2}")
# Calls and assignments: in code, doubled marks and bars are no decoration.
CODE = re.compile(r"\w\([^()]*\)|\w\s*[-+*/|&]?=\s*\S")


class TextReport(NamedTuple):
    """What is measured on a text, and the text without its failing lines."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    lost_chars: int
    cleaned: str


REPORT_TYPE = StructType(
    [
        StructField(name, StringType() if name == "cleaned" else LongType())
        for name in TextReport._fields
    ]
)


def letters(text: str) -> int:
    """Code points of a text outside its blanks."""
    return len(text) - sum(map(text.count, BLANKS))


def repeated_words(words: list[bytes]) -> int:
    """Words inside any three-word window that occurs at least twice, its first place included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, end = 0, 0  # end: first word after those already counted
    for at, window in enumerate(windows):
        if counts[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def is_menu(line: str) -> bool:
    """Whether a line is a list of short entries with marks between them."""
    entries = [entry for entry in ENTRY_MARK.split(line.strip()) if entry]
    return len(entries) >= MENU_ENTRIES and all(map(ENTRY.fullmatch, entries))


def menu_lines(lines: list[str]) -> set[int]:
    """Places of lines in menus with one entry a line; blank lines may lie between them.

    Entries begin with a capital, which tells them from code and from verse in
    short lines.  Ingredients, names and other lists look the same, so a menu
    must have an entry that only menus have, or fill most of a long page.
    """
    found, run = set(), []
    filled = sum(not line.isspace() and line != "" for line in lines)
    for at, line in enumerate([*lines, "."]):
        entry = line.strip()
        if entry[:1].isupper() and ENTRY.fullmatch(entry):
            run.append(at)
        elif entry:
            known = any(MENU_WORDS.fullmatch(lines[place].strip()) for place in run)
            if len(run) >= (MENU_ENTRIES if known else max(LONG_MENU, filled / 2)):
                found.update(run)
            run = []
    return found


def line_fails(line: str, words: list[bytes], may_repeat: bool) -> bool:
    """Whether a line is decoration, navigation or boilerplate rather than text."""
    n = len(words)
    decoration = n >= 3 and 10 * len(MARK_RUN.findall(line)) > 3 * n
    menu = n >= 6 and 5 * sum(map(MENU_MARKS.__contains__, words)) >= n
    if (decoration or menu or is_menu(line)) and not CODE.search(line):
        return True
    if 3 * sum(len(m[0].split()) for m in BOILERPLATE.finditer(line)) >= n:
        return True
    if n <= REQUEST_WORDS and REQUEST.match(line):
        return True
    return may_repeat and n >= 10 and 2 * repeated_words(words) > n


def inspect(text: str | None) -> TextReport:
    """Measure a text and drop its failing lines; a null text counts as empty."""
    text = text or ""
    words = text.encode().split()  # bytes split at exactly the blanks above
    repeated = repeated_words(words)
    seen, kept = set(), []
    duplicates = lost = 0
    lines = text.split("\n")
    menus = menu_lines(lines)
    for at, line in enumerate(lines):
        own = line.encode().split()
        if own:
            duplicates += line in seen
            seen.add(line)
            if at in menus or line_fails(line, own, may_repeat=repeated > 0):
                lost += letters(line)
                continue
        kept.append(line)
    return TextReport(
        len(words),
        letters(text),
        sum(map(text.count, SYMBOLS)),
        duplicates,
        repeated,
        lost,
        "\n".join(kept),
    )


@F.pandas_udf(REPORT_TYPE)
def _inspect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([inspect(text) for text in texts], columns=TextReport._fields)


# Non-deterministic keeps a filter on the report from running the inspection twice.
_inspect = _inspect.asNondeterministic()


def base_failed(report: Column, min_words: int = 50) -> Column:
    """Too short, or mostly made of repeated passages."""
    return (report.n_words < min_words) | (100 * report.n_repeat_words > 50 * report.n_words)


def with_quality(docs: DataFrame, text: str = "text", max_lost: float = 0.3) -> DataFrame:
    """Add ``quality``: the measures of each text, ``cleaned``, ``base_failed`` and ``kept``.

    Each line is judged first; a document is kept when it passes the base
    rules and its failing lines hold at most ``max_lost`` of its characters.
    Every input row gives one row; a null or empty text measures zero and is
    not kept.  A column already named ``quality`` is replaced.
    """
    report = docs.withColumn("quality", _inspect(F.col(text).cast("string")))
    q = F.col("quality")
    failed = base_failed(q)
    return report.withColumn(
        "quality",
        q.withField("base_failed", failed).withField(
            "kept", ~failed & (q.lost_chars <= max_lost * q.word_chars)
        ),
    )


def keep_clean(docs: DataFrame, max_lost: float = 0.3) -> DataFrame:
    """The documents that pass, without their failing lines, in the columns they came with."""
    columns = docs.columns
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    kept = with_quality(rows, max_lost=max_lost).where("quality.kept")
    changed = {"text": F.col("quality.cleaned"), "n_chars": F.length("quality.cleaned").cast("long")}
    return kept.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns))
