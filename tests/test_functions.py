"""Column functions on hand-written edge cases (odd rows included)."""

from __future__ import annotations

import ipaddress
import math
import statistics

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F
from quarry.functions.ipv4 import ipv4_to_long, long_to_ipv4, register_ipv4_sql
from quarry.functions.text import render_nested_pair, render_pair, split_fields, tokens
from quarry.functions.timeutil import compact_utc_timestamp, utc_date
from quarry.functions.urls import parse_url_columns


def one_col(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_name}")


@pytest.mark.parametrize("line,expected", [
    ("a b", ["a", "b"]), ("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a b  ", ["a", "b"]),
    ("", [""]), (" ", []), ("   ", []), ("a\tb", ["a\tb"]), ("a  b ", ["a", "", "b"]),
    ("x\r", ["x\r"]), (None, None),
])
def test_tokens_follow_single_space_split(spark, line, expected):
    got = one_col(spark, [line]).select(tokens(F.col("x"))).first()[0]
    assert got == expected


def test_pipe_fields_keep_trailing_empties(spark):
    got = one_col(spark, ["a||b|", "|"]).select(split_fields(F.col("x"), "|")).collect()
    assert [r[0] for r in got] == [["a", "", "b", ""], ["", ""]]


def test_render_pairs(spark):
    df = spark.createDataFrame([("java", "ann", 3)], "s string, t string, n long")
    row = df.select(render_pair("s", F.col("n")), render_nested_pair(F.col("s"), F.col("t"), F.col("n"))).first()
    assert tuple(row) == ("(java,3)", "(java,(ann,3))")


@pytest.mark.parametrize("text,expected", [
    ("0.0.0.0", 0), ("1.2.3.4", 16909060), ("192.168.1.1", 3232235777),
    ("255.255.255.255", 4294967295), ("010.002.003.004", 167904004),
    ("1.2.3", None), ("1.2.3.256", None), ("256.0.0.1", None), ("a.b.c.d", None),
    (" 1.2.3.4", None), ("1.2.3.4 ", None), ("1.2.3.4\r", None), ("::1", None), ("", None),
    ("-", None), ("1.2.3.4.5", None), ("1..2.3", None), ("+1.2.3.4", None), (None, None),
    ("0001.2.3.4", None),
])
def test_ipv4_to_long_and_sql_function_agree(spark, text, expected):
    register_ipv4_sql(spark, "ip_to_long")
    row = one_col(spark, [text]).select(
        ipv4_to_long(F.col("x")), F.call_function("ip_to_long", F.col("x"))).first()
    assert row[0] == expected
    assert row[1] == expected


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=0, max_value=2**32 - 1))
def test_ipv4_round_trip_matches_ipaddress(spark, n):
    text = str(ipaddress.IPv4Address(n))
    row = one_col(spark, [text]).select(ipv4_to_long(F.col("x")).alias("n")).select(
        "n", long_to_ipv4(F.col("n"))).first()
    assert row[0] == n and row[1] == text


@pytest.mark.parametrize("url,expected", [
    ("http://java.example.com/ann", ("java.example.com", "java", "ann", True, None)),
    ("https://WWW.Ex.com:8080/a/b%20c/?q=1#f", ("WWW.Ex.com", "WWW", "a/b%20c/", True, None)),
    ("http://u:p@a.example.com/x", ("a.example.com", "a", "x", True, None)),
    ("http://a_b.example.com/x", ("a_b.example.com", "a_b", "x", True, None)),
    ("http://a.example.com/x y", ("a.example.com", "a", "x y", True, None)),
    ("http://a.example.com/", ("a.example.com", "a", "", True, None)),
    ("http://a.example.com", (None, None, None, False, "empty_path")),
    ("http://a.example.com?q=1", (None, None, None, False, "empty_path")),
    ("http://localhost/x", (None, None, None, False, "no_dot")),
    ("nope", (None, None, None, False, "no_scheme")),
    ("  http://a.b/x", (None, None, None, False, "no_scheme")),
    ("", (None, None, None, False, "no_scheme")),
    (None, (None, None, None, False, "null")),
    ("ftp://x.y.test/t/", ("x.y.test", "x", "t/", True, None)),
    ("http://Zoë.learnhub.test/ännie ", ("Zoë.learnhub.test", "Zoë", "ännie ", True, None)),
])
def test_url_parts(spark, url, expected):
    p = parse_url_columns(F.col("x"))
    row = one_col(spark, [url]).select(p["host"], p["subject"], p["teacher"], p["ok"], p["reason"]).first()
    assert tuple(row) == expected


def test_compact_timestamp_is_utc_and_strict(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = one_col(spark, ["20260302102356626434711", "20260230102356626", "2026030210235",
                               "x0260302102356626", None]).select(
            utc_date(compact_utc_timestamp(F.col("x"))).alias("d"),
            F.unix_micros(compact_utc_timestamp(F.col("x"))).alias("us")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert str(rows[0]["d"]) == "2026-03-02"
    assert rows[0]["us"] == 1772447036626000
    assert all(r["us"] is None for r in rows[1:])
