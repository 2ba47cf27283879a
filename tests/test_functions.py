"""Column functions on hand-made values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal


from strata.functions import elapsed_days, null_if_missing, parse_number, parse_timestamp, strip
from strata.functions.text import MISSING_TOKENS, WHITESPACE


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_missing_tokens_become_null(spark):
    values = list(MISSING_TOKENS) + [" NaN", "nan ", "0", "none", "x"]
    out = [r[0] for r in one_col(spark, values).select(null_if_missing("v")).collect()]
    assert out[: len(MISSING_TOKENS)] == [None] * len(MISSING_TOKENS)
    assert out[len(MISSING_TOKENS):] == [" NaN", "nan ", "0", "none", "x"]


def test_strip_matches_python(spark):
    values = [" a ", "\ta ", "　a b ", "", None, "  ", "\x1cé\x1f", "a​b"]
    out = [r[0] for r in one_col(spark, values).select(strip("v")).collect()]
    assert out == [None if v is None else v.strip() for v in values]
    assert set(WHITESPACE) == {chr(i) for i in range(0x110000) if chr(i).isspace()}


def test_parse_timestamp(spark):
    cases = {
        "2021-03-01 10:00:00": dt.datetime(2021, 3, 1, 10),
        " 2021-03-01T10:00:00Z ": dt.datetime(2021, 3, 1, 10),
        "2021-03-01 10:00:00.123456": dt.datetime(2021, 3, 1, 10, 0, 0, 123456),
        "2021-03-01": dt.datetime(2021, 3, 1),
        "2021-02-30 10:00:00": None,
        "0000-00-00 00:00:00": None,
        "16/08/2023 20:50": None,
        "NaT": None,
        "": None,
        "2021-03-01 10:00": None,
        "2021-03-01Z": None,
    }
    df = one_col(spark, list(cases) + [None]).select(parse_timestamp("v").alias("t"))
    assert dict(df.dtypes)["t"] == "timestamp_ntz"
    assert [r[0] for r in df.collect()] == list(cases.values()) + [None]


def test_parse_number(spark):
    cases = {
        "12.5": Decimal("12.50"),
        " 44.58 ": Decimal("44.58"),
        "33.03\t": Decimal("33.03"),
        "-1.005": Decimal("-1.01"),
        "0.125": Decimal("0.13"),
        "119,81": None,
        "1e400": None,
        "12..5": None,
        "-": None,
        "abc": None,
        "NaN": None,
        "": None,
        "1" + "0" * 20: None,
    }
    df = one_col(spark, list(cases)).select(parse_number("v", "decimal(18,2)").alias("d"))
    assert [r[0] for r in df.collect()] == list(cases.values())
    doubles = one_col(spark, ["12.0", "bad", "7"]).select(parse_number("v", "double")).collect()
    assert [r[0] for r in doubles] == [12.0, None, 7.0]


def test_elapsed_days_floor(spark):
    base = dt.datetime(2021, 1, 1, 23, 0)
    rows = [
        (base, base + dt.timedelta(hours=71)),
        (base, base + dt.timedelta(hours=2)),
        (base, base - dt.timedelta(hours=1)),
        (base, None),
    ]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(elapsed_days("a", "b")).collect()] == [2, 0, -1, None]


def test_calendar_names(spark):
    from strata.functions import calendar_attributes

    df = spark.createDataFrame([(dt.datetime(2018, 1, 1, 10),)], "t timestamp_ntz")
    attrs = calendar_attributes("t")
    row = df.select(*[v.alias(k) for k, v in attrs.items()]).first()
    assert (row.day, row.month_name, row.quarter, row.year, row.weekday) == (1, "January", 1, 2018, "Monday")
