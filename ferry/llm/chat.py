"""Chat logs as training text: fold event streams into final messages, then render them.

A conversation is kept as events: streamed pieces of a message, edits and
regenerations.  Each conversation's events are read in order and folded into
the messages a reader would see at the end; those are written with a template
that marks turns, together with the places a model should learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"
LEARN_FROM = "assistant"

# Template: <turn ROLE>, newline, TEXT, </turn>, newline.  A backslash stands
# before each angle bracket and backslash of a role or text.
CONTROL = re.compile(r"[\\<>]")
ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_BODY = r"((?:[^\\<>]++|\\.)*+)"
TURN = re.compile(rf"<turn {_BODY}>\n{_BODY}</turn>\n", re.DOTALL)

PLACES = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))
TURNS = ArrayType(StructType([StructField("role", StringType()), StructField("text", StringType())]))


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def render(messages: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the places (code points, end exclusive) to learn from."""
    parts, places, at = [], [], 0
    for role, text in messages:
        head, body = f"<turn {escape(role)}>\n", escape(text)
        if role == LEARN_FROM:
            places.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</turn>\n"]
        at += len(head) + len(body) + len("</turn>\n")
    return "".join(parts), places


def parse(formatted: str) -> list[tuple[str, str]]:
    """The messages of a formatted conversation, as they were before rendering."""
    return [(unescape(m[1]), unescape(m[2])) for m in TURN.finditer(formatted)]


class Conversation:
    """The messages of one conversation while its events are read in order."""

    def __init__(self) -> None:
        self.roles: dict[object, str] = {}
        self.pieces: dict[object, list[str]] = {}
        self.outdated: set[object] = set()

    def apply(self, event: str, message: object, role: str, text: str) -> None:
        """A delta adds text; a regeneration starts a message over; an edit replaces its text.

        What followed an edited message answered its old text, so it is dropped
        and stays away until it is regenerated or edited itself.
        """
        if event not in (DELTA, EDIT, REGENERATE):
            raise ValueError(f"unknown event {event!r}")
        self.roles.setdefault(message, role)
        if event == DELTA:
            if message not in self.outdated:
                self.pieces.setdefault(message, []).append(text)
            return
        if event == EDIT and message in self.pieces:
            began = list(self.pieces)
            for later in began[began.index(message) + 1 :]:
                del self.pieces[later]
                self.outdated.add(later)
        self.outdated.discard(message)
        self.pieces[message] = [text]

    def messages(self) -> list[tuple[str, str]]:
        """Final messages in the order in which they began."""
        return [(self.roles[m], "".join(pieces)) for m, pieces in self.pieces.items()]


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Events sorted by conversation and sequence in, one row per conversation out."""
    current, log = None, None

    def row() -> tuple:
        messages = log.messages()
        return (current[1], len(messages), *render(messages))

    columns = ["conversation", "n_messages", "formatted", "learn_from"]
    for batch in batches:
        done = []
        for key, event, message, role, text in batch.itertuples(index=False, name=None):
            key = (True, key)  # a missing key is a conversation of its own
            if log is None or key != current:
                if log is not None:
                    done.append(row())
                current, log = key, Conversation()
            log.apply(event, message, role, text)
        yield pd.DataFrame(done, columns=columns)
    if log is not None:
        yield pd.DataFrame([row()], columns=columns)


def format_conversations(events: DataFrame) -> DataFrame:
    """One formatted conversation for each ``conversation`` of an event log.

    ``events`` needs ``conversation``, ``sequence``, ``event`` (delta, edit or
    regenerate), ``message``, ``role`` and ``text``; other columns are ignored.
    Other events fail the job.  An edit drops the messages after it until they
    are regenerated.  Null roles and texts are empty, a null event is a delta, null keys form one
    conversation, events of equal sequence follow message, event and text.  The
    result has the conversation, ``n_messages``, ``formatted`` and
    ``learn_from`` (the places of assistant texts).  An event log is read in
    one pass; a task holds one conversation at a time.
    """
    kind = events.schema["conversation"].dataType
    ordered = (
        events.select(
            F.col("conversation").cast("string").alias("conversation"),
            F.coalesce("event", F.lit(DELTA)).alias("event"),
            F.col("message").cast("string").alias("message"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
            "sequence",
        )
        .repartition("conversation")
        .sortWithinPartitions("conversation", "sequence", "message", "event", "text")
        .drop("sequence")
    )
    result = StructType(
        [
            StructField("conversation", StringType()),
            StructField("n_messages", LongType()),
            StructField("formatted", StringType()),
            StructField("learn_from", PLACES),
        ]
    )
    return ordered.mapInPandas(_fold, result).withColumn(
        "conversation", F.col("conversation").cast(kind)
    )


@F.pandas_udf(StructType([StructField("turns", TURNS), StructField("learned", StringType())]))
def _read_back(formatted: pd.Series, places: pd.Series) -> pd.DataFrame:
    rows = [
        (parse(text), "".join(unescape(text[p["start"] : p["end"]]) for p in spans))
        for text, spans in zip(formatted, places)
    ]
    return pd.DataFrame(rows, columns=["turns", "learned"])


def with_turns(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role, text) and ``learned``, the text to learn from, read from ``formatted``."""
    read = _read_back.asNondeterministic()("formatted", "learn_from")
    return formatted.withColumn("_read", read).select("*", "_read.*").drop("_read")
