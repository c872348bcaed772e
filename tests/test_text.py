"""Counters, body text and tag helpers on hand-built values, odd ones included."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from qalake.functions.tags import first_tag
from qalake.functions.text import parse_count, solved_flag, strip_html_batch, strip_html_stream

COUNTER_CASES = [
    ("42", 42), ("-3", -3), ("007", 7), (" 12 ", 12),
    ("3k", 3000), ("1.2k", 1200), ("-1.2k", -1200), ("1.2 k", 1200), ("1e3k", 1000000),
    ("2.5m", 2500000), ("3b", 3000000000),
    ("1.2345k", 1234), ("32.3k", 32299), ("4.1m", 4099999),
    ("1.5", 0), ("1,234", 0), ("1K", 0), ("1.2k ", 0), ("k", 0), ("", 0), ("n/a", 0), ("1dk", 0), ("nank", 0),
    ("1_000", 0), ("infk", 0), ("9" * 20, None), ("1e400k", None), (None, None), (".5k", 500), ("+7", 7),
]


def python_count(s):
    """Brute-force counter rule, written independently of the Spark expression."""
    import re

    if s is None:
        return None
    if re.fullmatch(r"[ ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ ]*[kmb]", s):
        value = float(s[:-1].strip(" ")) * {"k": 1e3, "m": 1e6, "b": 1e9}[s[-1]]
        if value != value or abs(value) == float("inf"):
            return None
        n = int(value)
        return n if -(2**63) <= n < 2**63 else None
    if re.fullmatch(r"[ ]*[+-]?[0-9]+[ ]*", s):
        n = int(s.strip(" "))
        return n if -(2**63) <= n < 2**63 else None
    return 0


def test_counter_cases(spark):
    df = spark.createDataFrame([(s,) for s, _ in COUNTER_CASES], "s string")
    got = [r[0] for r in df.select(parse_count(F.col("s"))).collect()]
    assert got == [v for _, v in COUNTER_CASES]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.from_regex(r"[ ]{0,2}[+-]?[0-9]{0,4}[.]?[0-9]{0,3}([eE][+-]?[0-9]{1,2})?[ ]{0,1}[kmbK]?[ ]?", fullmatch=True), min_size=1, max_size=30))
def test_counter_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_count(F.col("s"))).collect()]
    assert got == [python_count(v) for v in values]


# Deliberately broken markup and spacing, made up for these tests.
TEXT_CASES = [
    ("<p>Disk  is\n full</p> ", "Disk is full", "Disk is full"),
    ("<p>a</p><p>b</p>", "ab", "ab"),
    ("a &amp; b", "a &amp; b", "a &amp; b"),
    ("1 < 2 and 3 > 2", "1 2", "1 2"),
    ("<script>f()</script>x", "f()x", "f()x"),
    ("<a\nhref=u>x</a>", "<a href=u>x", "<a href=u>x"),
    ("<a\rhref=u>x</a>", "<a href=u>x", "x"),
    ("a\xa0b", "a\xa0b", "a b"),
    ("<br>", "", ""),
    ("unclosed <b", "unclosed <b", "unclosed <b"),
    ("a <i>b</i>", "a b", "a b"),
    (None, None, None),
]


def test_batch_and_stream_text(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in TEXT_CASES], "c string")
    rows = df.select(strip_html_batch(F.col("c")), strip_html_stream(F.col("c"))).collect()
    assert [tuple(r) for r in rows] == [(b, s) for _, b, s in TEXT_CASES]


def test_first_tag_and_solved(spark):
    df = spark.createDataFrame(
        [(["disk", "Disk", "disk"], "true"), ([None], "false"), ([], "True"), (None, None)],
        "category array<string>, solved string",
    )
    rows = df.select(first_tag("category"), solved_flag(F.col("solved"))).collect()
    assert [tuple(r) for r in rows] == [("disk", True), (None, False), (None, None), (None, None)]
