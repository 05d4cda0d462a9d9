"""Column functions on literal rows, including the awkward values exports carry."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from engagelens.functions import (
    bucket,
    engagement,
    fill_flag,
    key_text,
    label,
    parse_category,
    parse_count,
    parse_publish_time,
    parse_trending_day,
    publish_day,
    publish_hour,
    rate,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


COUNT_CASES = [
    ("123", 123),
    ("007", 7),
    ("12\n", 12),
    ("12\r\n", 12),
    ("12\n\n", 0),
    ("-5", 0),
    ("+7", 0),
    (" 7", 0),
    ("7 ", 0),
    ("1.5", 0),
    ("1,000", 0),
    ("1e3", 0),
    ("N/A", 0),
    ("", 0),
    (None, 0),
    ("9" * 20, 0),
    ("9223372036854775807", 9223372036854775807),
    ("٣", 0),  # an Arabic-Indic digit is not an ASCII digit
]


def test_parse_count(spark):
    df = one_col(spark, [c for c, _ in COUNT_CASES]).select(parse_count("v").alias("n"))
    assert [r.n for r in df.collect()] == [n for _, n in COUNT_CASES]
    assert df.schema["n"].dataType.simpleString() == "bigint"


def test_parse_category(spark):
    cases = [("10", 10), (" 10", 0), ("10.0", 0), ("-1", 0), ("24 ", 0), ("n/a", 0),
             ("3000000000", 0), ("2147483647", 2147483647), ("", 0), (None, 0), ("007", 7)]
    df = one_col(spark, [c for c, _ in cases]).select(parse_category("v").alias("n"))
    assert [r.n for r in df.collect()] == [n for _, n in cases]
    assert df.schema["n"].dataType.simpleString() == "int"


def test_parse_publish_time(spark):
    t = dt.datetime(2026, 1, 15, 17, 13, 1)
    cases = [
        ("2026-01-15T17:13:01.000Z", t),
        ("2026-01-15T17:13:01+09:00", t),
        ("2026-01-15T17:13:01.000-05:00", t),
        ("2026-01-15 17:13:01", t),
        ("2026-01-15T17:13:01", t),
        ("2026-01-05", None),
        ("2026-1-5 1:00:00", None),
        ("unknown", None),
        ("2026-02-30T10:00:00.000Z", None),
        ("2026-01-01T24:00:00", None),
        ("2026-01-15 17:60:00", None),
        ("2025-02-29 10:00:00", None),
        ("0000-01-01 00:00:00", None),
        ("2024-02-29T10:00:00", dt.datetime(2024, 2, 29, 10, 0, 0)),
        ("", None),
        (None, None),
    ]
    df = one_col(spark, [c for c, _ in cases]).select(parse_publish_time("v").alias("t"))
    assert [r.t for r in df.collect()] == [e for _, e in cases]
    assert df.schema["t"].dataType.simpleString() == "timestamp_ntz"


def test_publish_time_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = one_col(spark, ["2018-03-11T02:30:00.000Z"]).select(
            parse_publish_time("v").alias("t")
        )
        row = df.select(publish_hour("t").alias("h"), publish_day("t").alias("d")).first()
        assert (row.h, row.d) == (2, "Sun")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_publish_calendar_values(spark):
    df = one_col(spark, ["2018-01-15T17:13:01.000Z", None]).select(
        parse_publish_time("v").alias("t")
    )
    rows = df.select(publish_hour("t").alias("h"), publish_day("t").alias("d")).collect()
    assert [(r.h, r.d) for r in rows] == [(17, "Mon"), (None, None)]


def test_parse_trending_day(spark):
    cases = [
        ("26.16.04", dt.date(2026, 4, 16)),
        ("25.14.11", dt.date(2025, 11, 14)),
        ("26.30.02", None),
        ("26.1.04", None),
        ("26.16.04\n", None),
        ("2026-03-04", None),
        (None, None),
    ]
    df = one_col(spark, [c for c, _ in cases]).select(parse_trending_day("v").alias("d"))
    assert [r.d for r in df.collect()] == [e for _, e in cases]


def test_fill_flag_keeps_text(spark):
    df = one_col(spark, [None, "TRUE", "maybe", "", "false"]).select(fill_flag("v").alias("f"))
    assert [r.f for r in df.collect()] == ["False", "TRUE", "maybe", "", "false"]


def test_label_uses_fixed_map(spark):
    df = one_col(spark, [10, 0, 44, 43, None], "int").select(label("v").alias("n"))
    assert [r.n for r in df.collect()] == ["Music", "Other", "Other", "Shows", "Other"]


def test_engagement_and_rate(spark):
    df = spark.createDataFrame(
        [(5_613_827, 1_228_655, 123_010_920), (3, 4, 0)], "likes long, comments long, views long"
    )
    rows = df.select(
        engagement("likes", "comments").alias("e"),
        rate(engagement("likes", "comments"), "views").alias("r"),
    ).collect()
    assert rows[0].e == 6_842_482
    assert rows[0].r == pytest.approx(0.05562499654502218, rel=0, abs=1e-17)
    assert (rows[1].e, rows[1].r) == (7, 0.0)


def _py_bucket(text: str, seed: int = 42) -> int:
    return int(hashlib.md5(f"{seed}:{text}".encode()).hexdigest()[:8], 16) % 10_000


def test_bucket_matches_python_md5(spark):
    rows = [("abc", "26.01.02"), ("Ünï", None), ("x", ""), ("-_A9", "1")]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [r.b for r in df.select(bucket(key_text("a", "b")).alias("b")).collect()]
    want = [_py_bucket(f"{a}:{b or ''}") for a, b in rows]
    assert got == want


def test_bucket_of_numbers_uses_decimal_text(spark):
    df = spark.createDataFrame([(1000000001060, 3000000000007), (-5, 0)], "u long, i long")
    got = [r.b for r in df.select(bucket(key_text("u", "i")).alias("b")).collect()]
    assert got == [_py_bucket("1000000001060:3000000000007"), _py_bucket("-5:0")]
