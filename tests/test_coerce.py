"""Lenient typing of captured text: counters, timestamps, ids and UTC dates."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedstar.functions.coerce import is_uuid, iso_instant, lenient_counter, utc_date

COUNTERS = [
    ("7", 7),
    (" 7 ", 7),
    ("\t7\n", 7),
    ("3.9", 3),
    ("-3.9", -3),
    ("1e3", 1000),
    ("-1e0", -1),
    ("99e9", 99_000_000_000),
    ("5.", 5),
    ("+5", 5),
    ("-.5", 0),
    (".5", 0),
    ("2.99999999999999999999", 2),
    ("abc", 0),
    ("1d", 0),
    ("true", 0),
    ("NaN", 0),
    ("inf", 0),
    ("", 0),
    (None, 0),
    ("1_000", 0),
    ("3000000000", 3_000_000_000),
    ("9223372036854775807", 9_223_372_036_854_775_807),
    ("9223372036854775808", 0),
    ("1e19", 0),
    ("1e400", 0),
]

UTC = dt.timezone.utc
TIMESTAMPS = [
    ("2024-02-29T23:59:59.999Z", dt.datetime(2024, 2, 29, 23, 59, 59, 999000, tzinfo=UTC)),
    ("2024-02-29T22:30:00.000-03:00", dt.datetime(2024, 3, 1, 1, 30, tzinfo=UTC)),
    ("2024-03-01T04:30:00+03:00", dt.datetime(2024, 3, 1, 1, 30, tzinfo=UTC)),
    ("2024-03-01", dt.datetime(2024, 3, 1, tzinfo=UTC)),
    ("2024-03-01T10:00:00", dt.datetime(2024, 3, 1, 10, tzinfo=UTC)),
    ("2024-03-01T10:00:00.123456789Z", dt.datetime(2024, 3, 1, 10, 0, 0, 123456, tzinfo=UTC)),
    ("2023-02-29T00:00:00.000Z", None),
    ("0000-00-00", None),
    ("03/01/2024", None),
    ("31/12/2023", None),
    ("12:30:00", None),
    ("2024", None),
    ("ontem", None),
    (" 2024-03-01", None),
    ("2024-03-01\n", None),
    ("", None),
    (None, None),
]


def _one(spark, text, expr):
    df = spark.createDataFrame([(text,)], "t string")
    return df.select(expr(F.col("t")).alias("v")).first()["v"]


@pytest.mark.parametrize("text,expected", COUNTERS)
def test_lenient_counter(spark, text, expected):
    assert _one(spark, text, lenient_counter) == expected


@pytest.mark.parametrize("text,expected", TIMESTAMPS)
def test_iso_instant_in_any_session_zone(spark, text, expected):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        micros = _one(spark, text, lambda c: F.unix_micros(iso_instant(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if expected is None:
        assert micros is None
    else:
        assert micros == int(expected.timestamp() * 1_000_000)


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        d = _one(spark, "2024-02-29T23:59:59.999Z", lambda c: utc_date(iso_instant(c)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert d == dt.date(2024, 2, 29)


@pytest.mark.parametrize(
    "text,ok",
    [
        ("00000000-0000-4000-8000-000000000001", True),
        ("ABCDEF00-0000-4000-8000-00000000000A", True),
        ("post-199c7e8d", False),
        ("usr_000000000001", False),
        (" 00000000-0000-4000-8000-000000000001", False),
        ("00000000-0000-4000-8000-000000000001\n", False),
        ("00000000000040008000000000000001", False),
    ],
)
def test_is_uuid(spark, text, ok):
    assert _one(spark, text, is_uuid) is ok
