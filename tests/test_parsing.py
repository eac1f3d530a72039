import math

import pytest
from pyspark.sql import functions as F

from eventlens.functions.formatting import plain_double, utc_date_time
from eventlens.functions.parsing import WHITESPACE, parse_double, parse_integer, split_fields


def _one(spark, expr, value, schema):
    return spark.createDataFrame([(value,)], f"x {schema}").select(expr(F.col("x")).alias("y")).first()["y"]


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a,1,2", ["a", "1", "2"]),
        ("a,1,2,,", ["a", "1", "2"]),
        (",1,2", ["", "1", "2"]),
        ("a,1,", ["a", "1"]),
        (",,", []),
        ("", [""]),
        ("a,,2", ["a", "", "2"]),
        ("a,1,2,3", ["a", "1", "2", "3"]),
        (None, None),
    ],
)
def test_split_fields_drops_trailing_empty_fields(spark, line, fields):
    assert _one(spark, split_fields, line, "string") == fields


@pytest.mark.parametrize(
    "line, tokens",
    [
        ("a b a", ["a", "b", "a"]),
        ("a \tb", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a ", ["a"]),
        ("", [""]),
        (" ", []),
        ("a b　c", ["a b　c"]),
        ("x\x0by\x0cz\r", ["x", "y", "z"]),
    ],
)
def test_whitespace_tokens(spark, line, tokens):
    assert _one(spark, lambda c: split_fields(c, WHITESPACE), line, "string") == tokens


@pytest.mark.parametrize(
    "text, value",
    [
        ("12", 12), (" 12 ", 12), ("\t-3\r", -3), ("+5", 5), ("007", 7),
        ("17.0", None), ("12x", None), ("", None), ("9223372036854775808", None),
        ("123456789012345678901", None), ("12\n", None), ("1 2", None), (None, None),
    ],
)
def test_parse_integer(spark, text, value):
    assert _one(spark, parse_integer, text, "string") == value


@pytest.mark.parametrize(
    "text, value",
    [
        ("49.6", 49.6), (" 49.6", 49.6), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0), ("-0.25", -0.25),
        ("Infinity", math.inf), ("-Infinity", -math.inf), ("1e400", math.inf),
        ("1.5d", None), ("inf", None), ("n/a", None), ("", None), ("1.2.3", None), ("0x10", None),
    ],
)
def test_parse_double(spark, text, value):
    assert _one(spark, parse_double, text, "string") == value


def test_parse_double_nan(spark):
    assert math.isnan(_one(spark, parse_double, "NaN", "string"))


@pytest.mark.parametrize(
    "value, text",
    [
        (40.0, "40.0"), (50.5, "50.5"), (-3.25, "-3.25"), (1e7, "10000000.0"), (1.0e-4, "0.0001"),
        (123456789.123, "123456789.123"), (1.5e-7, "0.00000015"), (-2.5e10, "-25000000000.0"),
        (0.002, "0.002"), (math.inf, "Infinity"), (-math.inf, "-Infinity"), (math.nan, "NaN"),
    ],
)
def test_plain_double(spark, value, text):
    assert _one(spark, plain_double, value, "double") == text


def test_utc_date_time_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        assert _one(spark, utc_date_time, 3900, "bigint") == "1970-01-01 01:05:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
