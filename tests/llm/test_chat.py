import pytest
from hypothesis import given
from hypothesis import strategies as st

from ferry.llm.chat import Conversation, format_conversations, parse, render, unescape, with_turns

TEXT = st.text(alphabet="a\\<>/ \nturn|é", max_size=30)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<x>\n"]), TEXT), max_size=5))
def test_rendering_is_reversible(messages):
    formatted, places = render(messages)
    assert parse(formatted) == messages
    learned = [unescape(formatted[start:end]) for start, end in places]
    assert learned == [text for role, text in messages if role == "assistant"]


def test_events_fold_into_final_messages(spark):
    # Made-up log: a streamed answer that is regenerated, an edited question, odd rows.
    log = [
        ("c1", 1, "delta", 1, "user", "Helo"),
        ("c1", 2, "edit", 1, "user", "Hello </turn>"),
        ("c1", 3, "delta", 2, "assistant", "No"),
        ("c1", 4, "regenerate", 2, "assistant", "Y"),
        ("c1", 5, "delta", 2, "assistant", "es"),
        ("c2", 1, None, 1, None, None),
        (None, 1, "delta", 1, "assistant", "alone"),
    ]
    columns = "conversation string, sequence int, event string, message int, role string, text string"
    events = spark.createDataFrame(log, columns).repartition(4)
    found = {r.conversation: r for r in with_turns(format_conversations(events)).collect()}
    turns = {key: [tuple(t) for t in row.turns] for key, row in found.items()}
    assert turns == {
        "c1": [("user", "Hello </turn>"), ("assistant", "Yes")],
        "c2": [("", "")],
        None: [("assistant", "alone")],
    }
    assert found["c1"].learned == "Yes" and found["c2"].learned == ""
    assert format_conversations(events.limit(0)).count() == 0


def test_an_edit_drops_outdated_answers():
    """Made-up turns: the question changes, its old answer goes, a new one may come."""
    log = Conversation()
    for event in [("delta", 1, "user", "2+2?"), ("delta", 2, "assistant", "4"), ("delta", 3, "user", "Thanks")]:
        log.apply(*event)
    log.apply("edit", 1, "user", "3+3?")
    log.apply("delta", 2, "assistant", "!")  # the old answer still streams
    assert log.messages() == [("user", "3+3?")]
    log.apply("regenerate", 2, "assistant", "")
    log.apply("delta", 2, "assistant", "6")
    assert log.messages() == [("user", "3+3?"), ("assistant", "6")]
    with pytest.raises(ValueError, match="rename"):
        log.apply("rename", 1, "user", "x")
