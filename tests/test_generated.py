"""Column functions against plain-Python versions of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from engagelens.functions import (
    parse_count,
    parse_publish_time,
    parse_trending_day,
)

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

COUNTER_TEXT = st.text(alphabet="0123456789+-. ,e\n\r\tN/A", max_size=22)


def py_count(text, bits=63):
    if text is None or not re.fullmatch(r"[0-9]+(\r?\n)?", text):
        return 0
    n = int(text.rstrip("\r\n"))
    return n if n < 2**bits else 0


@SLOW
@given(st.lists(st.one_of(st.none(), COUNTER_TEXT), min_size=1, max_size=300))
def test_parse_count_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.n for r in df.select(parse_count("v").alias("n")).collect()]
    assert got == [py_count(v) for v in values]


def py_time(text):
    if text is None:
        return None
    head = text[:19].replace("T", " ")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", head):
        return None
    try:
        value = dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return value


TIME_TEXT = st.builds(
    lambda y, mo, d, h, mi, s, sep, tail: (
        f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{tail}"
    ),
    st.integers(1, 9999),
    st.integers(0, 13),
    st.integers(0, 32),
    st.integers(0, 25),
    st.integers(0, 61),
    st.integers(0, 61),
    st.sampled_from(["T", " ", "t", "-"]),
    st.sampled_from(["", ".000Z", "+09:00", "-05:00", "Z", "\n"]),
)


@SLOW
@given(st.lists(st.one_of(st.none(), TIME_TEXT, st.text(max_size=25)), min_size=1, max_size=300))
def test_parse_publish_time_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.t for r in df.select(parse_publish_time("v").alias("t")).collect()]
    assert got == [py_time(v) for v in values]


def py_day(text):
    if text is None or not re.fullmatch(r"[0-9]{2}\.[0-9]{2}\.[0-9]{2}", text):
        return None
    try:
        return dt.date(2000 + int(text[:2]), int(text[6:8]), int(text[3:5]))
    except ValueError:
        return None


DAY_TEXT = st.builds(
    lambda y, d, m: f"{y:02d}.{d:02d}.{m:02d}",
    st.integers(0, 99),
    st.integers(0, 32),
    st.integers(0, 13),
)


@SLOW
@given(st.lists(st.one_of(st.none(), DAY_TEXT, st.text(max_size=9)), min_size=1, max_size=300))
def test_parse_trending_day_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(parse_trending_day("v").alias("d")).collect()]
    assert got == [py_day(v) for v in values]


# Characters from the scripts titles carry: ASCII, accented Latin, Cyrillic, Hangul,
# kana, CJK, digits in other scripts, punctuation, underscore, emoji.
TITLE_ALPHABET = st.one_of(
    st.characters(min_codepoint=0x20, max_codepoint=0x7E),
    st.sampled_from(list("éèüößçñÀÉÖ")),
    st.characters(min_codepoint=0x0430, max_codepoint=0x044F),
    st.characters(min_codepoint=0xAC00, max_codepoint=0xAC40),
    st.characters(min_codepoint=0x3041, max_codepoint=0x3096),
    st.characters(min_codepoint=0x4E00, max_codepoint=0x4E40),
    st.sampled_from(list("٣४—–…“”’_ \t\n🎵🔥")),
)
