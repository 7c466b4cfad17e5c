"""Tests for column expressions, using hand-written values."""

import sys
from datetime import date
from urllib.parse import quote_plus

import pytest
from pyspark.sql import functions as F

from lotwatch.functions import fields, formats, text
from tests.rows import june

CASES = {
    "asking price": (
        fields.asking_price,
        "string",
        {
            "$30,100": 30_100,
            "$ 30,100\xa0": 30_100,
            "$0": 0,
            "-$5": -5,
            "$9223372036854775807": 2**63 - 1,
            "$9223372036854775808": None,
            "$389/mo": None,
            "$31,450.50": None,
            "$\x015": None,
            "31,450": None,
            "$": None,
        },
    ),
    "sticker price": (
        fields.sticker_price,
        "string",
        {
            "MSRP $31,600": 31_600,
            "$30,000 MSRP": 30_000,
            "MSRP: $1": None,
            "$500 price drop": None,
        },
    ),
    "distance": (
        fields.distance_miles,
        "string",
        {
            "A (B) (1,204 mi.)": 1204,
            "44 mi. away": 44,
            "A (0 mi.)": 0,
            "A (12.5 mi.)": None,
        },
    ),
    "shipping": (fields.shipping_cost, "bigint", {1204: 903.0, 1: 0.75, 0: None}),
    "cheaper shipping": (
        lambda miles: fields.shipping_cost(miles, 0.7),
        "bigint",
        {3: 2.1},
    ),
    "odometer": (
        fields.odometer_miles,
        "string",
        {"1,204 mi.": 1204, "7": 7, "-7 mi.": None},
    ),
    "listing date": (
        lambda days: fields.listing_date(F.lit(june(7)), days),
        "bigint",
        {
            14: date(2025, 5, 24),
            -1: june(8),
            0: None,
            (june(7) - date.min).days: date.min,
            (june(7) - date.min).days + 1: None,
            (june(7) - date.max).days - 1: None,
            2**40: None,
        },
    ),
    "form encoding": (
        text.form_encode,
        "string",
        {value: quote_plus(value) for value in ("a b+c", "*~_.-", "%7E", "élan/4&2=")},
    ),
    "dollars": (
        formats.dollars,
        "double",
        {
            1234.5: "$1,234",
            1235.4999999999: "$1,236",
            -1234.6: "$-1,235",
            -0.3: "$-0",
            -1e-9: "$0",
        },
    ),
    "percent": (
        formats.percent,
        "double",
        {0.025: "2%", 0.035: "4%", -0.03: "-3%", 12.0: "1200%"},
    ),
    "ratio": (formats.ratio, "double", {0.125: "0.12", 1234.0: "1234.00"}),
    "time": (
        formats.minutes_and_seconds,
        "bigint",
        {125: "2m 5s", 0: "0m 0s", 7200: "120m 0s"},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression_returns_expected_values(spark, name):
    column_fn, input_type, cases = CASES[name]
    expected = {**cases, None: None}
    df = spark.createDataFrame([(value,) for value in expected], f"value {input_type}")
    assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected


def test_white_space_matches_unicode_definition():
    python_whitespace = {
        chr(code) for code in range(sys.maxunicode) if chr(code).isspace()
    }
    assert set(text.WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")
