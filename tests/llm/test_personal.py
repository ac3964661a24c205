import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from ferry.llm.personal import (
    fixed_spans,
    luhn,
    mentions,
    pattern_before,
    redact,
    trusted_patterns,
    with_personal_data,
)

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def brute(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    spans += [
        (m.start(), 1, m.end()) for m in IP.finditer(text) if max(map(int, m[0].split("."))) <= 255
    ]
    spans += [
        (m.start(), 2, m.end())
        for m in CARD.finditer(text)
        if 14 <= len(digits(m)) <= 19 and luhn(digits(m))
    ]
    spans += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(digits(m)) <= 15]
    return [(("email", "ip", "card", "phone")[k], s, e) for s, k, e in sorted(spans)]


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="a1.@-+ (4_é0", max_size=60))
def test_fixed_patterns_match_brute_force(text):
    assert fixed_spans(text) == brute(text)


def test_check_digits():
    # Public test numbers of payment networks, not real cards.
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_long_runs_take_linear_time():
    assert fixed_spans("a" * 300_000) == []
    assert fixed_spans("1" * 300_000) == []
    assert fixed_spans("a." * 150_000 + "@") == []
    assert fixed_spans("1.2.3." + "0" * 9_000) == [("ip", 0, 9_006)]


def test_mentions_in_very_long_lines_take_linear_time():
    million = 1_000_000
    lines = ["a" + "_" * million, "id: " + "a_" * (million // 2), " " * million + "1234567", "1" + "." * million]
    lines += ["key=12345678;" * (million // 13), "no " + "x" * million + " 1234567", "@" + "a-" * (million // 2)]
    began = time.perf_counter()
    for line in lines:
        mentions(line, [])
    assert time.perf_counter() - began < 20


def test_pattern_is_the_whole_words_in_front():
    long = "x" * 200
    cases = {f"{long} no. ": f"{long} no.", "tel 12" + " " * 500: "tel 00", "Call: ": "call: ", "a b (": "b ("}
    cases |= {"": None, "   ": None, "word": None, "a " + "y" * 61: None}
    assert {text: pattern_before(text, len(text)) for text in cases} == cases


def test_scores_travel_to_the_end(spark):
    """Each pattern is only trusted once the three values that it shares with the one before it are."""
    rows = [("p0", f"v{i}", "email") for i in range(100)]
    for step in range(7):
        rows += [(f"p{step}", f"seed-{step}-{i}", "phone") for i in range(16 if step else 0)]
        rows += [(f"p{at}", f"shared-{step}-{i}", None) for at in (step, step + 1) for i in range(3)]
    found = spark.createDataFrame(rows, "pattern string, value string, seed string")
    assert {r.pattern for r in trusted_patterns(found).collect()} == {f"p{step}" for step in range(7)}


def test_contexts_of_known_data_reveal_other_identifiers(spark):
    """Member numbers follow the words that precede made-up mail addresses elsewhere."""
    rows = [(i, f"please contact member: user{i}@mail.example today") for i in range(20)]
    rows += [(100, "please contact member: KX-204117 today"), (101, "chapter title is 204118-77 today")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in with_personal_data(docs).collect()}
    assert [(s.start, s.end) for s in found[100].learned] == [(23, 32)]
    assert found[101].learned == [] and len(found[3].spans) == 1
    texts = {r.doc_id: r.text for r in redact(docs).collect()}
    assert texts[100] == "please contact member: <identifier> today"
    assert texts[3] == "please contact member: <email> today"
    assert texts[101] == rows[-1][1]


def test_frequent_patterns_do_not_lift_themselves(spark):
    """Two fifths of the values behind "part no" are known data, nine tenths of those behind "mail to"."""
    rows = [("part no", f"v{i}", "email" if i < 40 else None) for i in range(100)]
    rows += [("mail to", f"m{i}", "email" if i < 90 else None) for i in range(100)]
    found = spark.createDataFrame(rows, "pattern string, value string, seed string")
    assert [r.pattern for r in trusted_patterns(found).collect()] == ["mail to"]


def test_whole_identifiers_are_found_behind_trusted_words(spark):
    """All names and numbers are made up for this test."""
    values = ["123 45 6789", "DE89 3704 0044 0532 0130 00", "GB29 NWBK 6016 1331 9268 19", "(415) 555-0199"]
    values += ["jane (at) mail", "jane at mail dot example", "@jane.doe", "jane_doe", "janedoe", "jdoe92"]
    rows = [(i, f"please contact member: user{i}@mail.example today") for i in range(80)]
    rows += [(100 + i, f"please contact member: {value} today") for i, value in enumerate(values)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.text for r in redact(docs).where("doc_id >= 100").collect()}
    assert texts == {"please contact member: <identifier> today"}


def test_odd_rows(odd_docs):
    clean = redact(odd_docs)
    assert clean.columns == odd_docs.columns
    assert sorted(map(str, clean.collect())) == sorted(map(str, odd_docs.collect()))
    assert with_personal_data(odd_docs).count() == odd_docs.count()
    assert with_personal_data(odd_docs.limit(0)).count() == 0
