"""Column expressions and whole-table column jobs, on invented values."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from rentstar.functions import columns as C

D = datetime.date


def test_money_dates_floats_flags(spark):
    df = spark.createDataFrame(
        [("$1,234.50", "2021-07-12", "4.87", "T"), (None, "", "", "f"), ("$0.00", None, None, "")],
        "price string, day string, rating string, flag string",
    )
    out = C.clean_flag_columns(
        C.clean_float_columns(C.clean_date_columns(C.clean_money_columns(df, ["price"]), ["day"]), ["rating"]), ["flag"]
    )
    assert [tuple(r) for r in out.collect()] == [
        (Decimal("1234.50"), D(2021, 7, 12), 4.87, True),
        (None, None, None, False),
        (Decimal("0.00"), None, None, None),
    ]


def test_strict_parsing_stops_on_bad_text(spark):
    bad = spark.createDataFrame([("07/12/2021",)], "day string")
    with pytest.raises(Exception):
        C.clean_date_columns(bad, ["day"]).collect()
    with pytest.raises(Exception):
        C.clean_money_columns(spark.createDataFrame([("",)], "price string"), ["price"]).collect()


def test_keys(spark):
    df = spark.createDataFrame([(5, D(2021, 1, 2)), (None, D(2021, 1, 2))], "id long, day date")
    out = C.add_surrogate_key(C.add_composite_key(df, ["id", "day"], "_", "pk"), ["id", "day"], "sk").collect()
    assert out[0].pk == "5_2021-01-02" and out[1].pk is None
    import hashlib

    assert out[0].sk == hashlib.md5(b"5-2021-01-02").hexdigest()
    assert out[1].sk == hashlib.md5(b"_null_-2021-01-02").hexdigest()


def test_text_match_is_case_insensitive_with_like_wildcards(spark):
    df = spark.createDataFrame(
        [('["Kitchenette"]',), ('["Pool table"]',), (None,), ('["Fast wifi \\u2013 512 Mbps"]',)], "a string"
    )
    got = [r.m for r in C.add_text_match(df, "a", "'kitchen'", "m").collect()]
    assert got == [True, False, False, False]
    got = [r.m for r in C.add_text_match(df, "a", "p_ol%ble", "m").collect()]
    assert got == [False, True, False, False]
    # The text is not decoded: an escaped dash matches only its escape text.
    got = [r.m for r in C.add_text_match(df, "a", "\\u2013", "m").collect()]
    assert got == [False, False, False, True]
    flags = C.add_amenity_flags(df, "a").first()
    assert flags.has_kitchen and not flags.has_wifi


def test_json_lists_fail_fast(spark):
    ok = spark.createDataFrame([('["a", "b \\u2013 c"]',), (None,)], "a string")
    assert [r.a for r in C.parse_json_list_columns(ok, ["a"]).collect()] == [["a", "b – c"], None]
    bad = spark.createDataFrame([('["a", ',)], "a string")
    with pytest.raises(Exception):
        C.parse_json_list_columns(bad, ["a"]).collect()


def test_dates(spark):
    df = spark.createDataFrame([(D(2021, 1, 31), D(2022, 3, 1))], "d date, e date")
    out = C.add_period_starts(df, "d", ["day", "week", "month", "quarter", "year"]).first()
    assert (out.day, out.week, out.month, out.quarter, out.year) == (
        D(2021, 1, 31), D(2021, 1, 25), D(2021, 1, 1), D(2021, 1, 1), D(2021, 1, 1)
    )
    parts = C.add_date_parts(df, "d", {"dow": "dayofweek", "doy": "dayofyear", "wk": "week", "q": "quarter"}).first()
    assert (parts.dow, parts.doy, parts.wk, parts.q) == (0, 31, 4, 1)
    shifted = C.shift_dates(C.shift_dates(df, "d", 1, "month", "m1"), "d", -2, "week", "w2").first()
    assert (shifted.m1, shifted.w2) == (D(2021, 2, 28), D(2021, 1, 17))
    diff = df
    for part in ("day", "week", "month", "year"):
        diff = C.add_date_difference(diff, part, "d", "e", part)
    r = diff.first()
    assert (r.day, r.week, r.month, r.year) == (394, 57, 14, 1)


def test_row_minimum_and_casts(spark):
    df = spark.createDataFrame([(3, 2), (None, 1)], "a int, b int")
    assert [r.m for r in C.add_row_minimum(df, ["a", "b"], "m").collect()] == [2, None]
    assert C.cast_columns(df, {"a": "string"}).schema["a"].dataType.simpleString() == "string"
