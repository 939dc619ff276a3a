"""Column expressions on small made-up values, including odd ones."""

import pytest
from pyspark.sql import functions as F

from backoffice.functions import text
from backoffice.functions.dates import twelve_hour_hhmm


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_quote_field_limits_and_doubling(spark):
    values = ["x" * 128, "x" * 129, 'a"b', "", None, "é" * 128]
    got = one_column(spark, values, text.quote_field)
    assert got == ['"' + "x" * 128 + '"', None, '"a""b"', '""', None, '"' + "é" * 128 + '"']


def test_ssn_digits_is_positional(spark):
    got = one_column(spark, ["900-12-3456", "900123456", "12", "900-12-3456  ", None], text.ssn_digits)
    assert got == ["900123456", "900233456", "1212", "900123456", None]


def test_escape_entities_escapes_ampersand_first(spark):
    got = one_column(spark, ["A&B", "<x>", "&lt;"], text.escape_entities)
    assert got == ["A&amp;B", "&lt;x&gt;", "&amp;lt;"]


def test_name_key_ignores_case_punctuation_and_spacing(spark):
    got = one_column(spark, ["  Acme, Inc. ", "ACME INC", "Smith & Sons", "O'Neil-Co", "...", None],
                     text.name_key)
    assert got == ["acme inc", "acme inc", "smith sons", "oneilco", "", None]


def test_name_forms_read_null_as_empty(spark):
    df = spark.createDataFrame([("Ann", None, 7), (None, "Lee", 8)], "f string, l string, n bigint")
    got = df.select(text.full_name("f", "l", "n"), text.identity_name("f", "l"),
                    text.compact_name("f", "l")).collect()
    assert [tuple(r) for r in got] == [("Ann  7", "Ann ", "Ann"), (" Lee 8", " Lee", "Lee")]


def test_trim_only_touches_spaces(spark):
    got = one_column(spark, ["\t a \t", "  b  "], text.trim_spaces)
    assert got == ["\t a \t", "b"]


@pytest.mark.parametrize("hour,minute,expected", [(15, 4, "0304"), (0, 5, "1205"), (12, 0, "1200"),
                                                  (9, 30, "0930")])
def test_twelve_hour_clock(hour, minute, expected):
    import datetime as dt
    assert twelve_hour_hhmm(dt.datetime(2021, 6, 15, hour, minute)) == expected
