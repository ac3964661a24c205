import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from ferry.llm.quality import inspect, keep_clean, with_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = text.split("\n")
    repeats = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, repeats, len(covered)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab \t\n\v|#\x1c é", max_size=80))
def test_measures_match_brute_force(text):
    assert inspect(text)[:5] == brute(text)


def test_lines_are_judged_before_documents(spark, prose):
    sentence = prose(60) + "."
    menu = "Home | News | Sport | Shop | Help | About us"
    rows = [
        (1, sentence),
        (2, f"{menu}\n{sentence}\nAll rights reserved."),
        (3, f"{sentence}\n" + " ".join(f"BUY{i}!!" for i in range(90))),
        (4, "too short."),
        (5, "again and again " * 40),
        (6, None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = {r.doc_id: r.quality for r in with_quality(docs).collect()}
    assert {k for k, q in judged.items() if q.kept} == {1, 2}
    assert {k for k, q in judged.items() if q.base_failed} == {4, 5, 6}
    kept = {r.doc_id: r.text for r in keep_clean(docs).collect()}
    assert kept == {1: sentence, 2: sentence}


def test_phrases_inside_other_words_are_no_boilerplate():
    assert inspect("The weblog in question had a thread moreover.").lost_chars == 0
    assert inspect("Please log in to go on.").lost_chars > 0


def test_menus_of_any_form_are_dropped():
    menus = ["Home | News | Sport", "Home|News|Sport|Shop", "Start » Shop » Shoes", "Home\nProducts\nAbout us"]
    for menu in menus:
        assert inspect(f"{menu}\nThe shop opens at nine.").cleaned == "The shop opens at nine."
    page = "\n".join(f"Entry{i}" for i in range(60))
    assert inspect(page).lost_chars == inspect(page).word_chars


def test_prose_verse_and_code_stay():
    texts = [
        "Chapter One\n\nIt was late. The rain had stopped, and nobody spoke.\nThe End",
        "so much depends\nupon\n\na red wheel\nbarrow",
        "Tyger Tyger, burning bright,\nIn the forests of the night;\nWhat immortal hand or eye,",
        "import os\n\ndef f(x: int|str|None):\n    if x:\n        return x\n    else:\n        y = a | b | c",
    ]
    for text in texts:
        assert inspect(text).cleaned == text


def test_lists_and_sentences_about_phrases_stay():
    texts = [
        "Mix these:\nFlour\nSugar\nButter\nEggs\nBake for an hour.",
        "They visited:\nChile\nPeru\nCosta Rica\nNew Zealand",
        "Smith said the privacy policy of the firm was unlawful.",
        "Voters could sign up at the town hall until noon on the last Friday of the month.",
    ]
    for text in texts:
        assert inspect(text).cleaned == text
    for line in ("Read our privacy policy.", "Subscribe to our weekly letter for news from the harbour!"):
        assert inspect(line).cleaned == ""


def test_odd_rows(odd_docs):
    assert with_quality(odd_docs).count() == odd_docs.count()
    assert keep_clean(odd_docs).columns == odd_docs.columns
    assert with_quality(odd_docs.limit(0)).count() == 0
