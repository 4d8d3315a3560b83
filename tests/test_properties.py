"""Generated inputs checked against plain-Python statements of the same rules."""

from __future__ import annotations

import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedstar.functions.coerce import iso_instant, lenient_counter
from feedstar.operators import reports
from feedstar import jobs
from tests.conftest import data_dir

INT64 = (-(2**63), 2**63 - 1)


def counter_rule(text: str | None) -> int:
    """A finite decimal number, trimmed, truncated toward zero; 0 for anything else or beyond 64 bits."""
    if text is None:
        return 0
    t = text.strip(" \t\n\r\f\x0b")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t, flags=re.ASCII):
        return 0
    try:
        value = int(Decimal(t))
    except (InvalidOperation, OverflowError):
        return 0
    return value if INT64[0] <= value <= INT64[1] else 0


def _days_from_civil(y: int, m: int, d: int) -> int:
    """Days since 1970-01-01 of a proleptic Gregorian date (year 0 included)."""
    y -= m <= 2
    era = (y if y >= 0 else y - 399) // 400
    yoe = y - era * 400
    doy = (153 * (m + (-3 if m > 2 else 9)) + 2) // 5 + d - 1
    return era * 146097 + yoe * 365 + yoe // 4 - yoe // 100 + doy - 719468


def _month_days(y: int, m: int) -> int:
    leap = y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)
    return [31, 29 if leap else 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][m - 1]


def instant_rule(text: str | None) -> int | None:
    """Microseconds since the epoch of an ISO 8601 date or date-time (fraction, Z or +hh:mm); no offset means UTC."""
    if text is None:
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(T(\d{2}):(\d{2}):(\d{2})(\.(\d+))?(Z|[+-]\d{2}:\d{2})?)?", text, flags=re.ASCII)
    if not m:
        return None
    y, mo, d = int(m[1]), int(m[2]), int(m[3])
    if not (1 <= mo <= 12 and 1 <= d <= _month_days(y, mo)):
        return None
    hh, mi, ss = (int(m[5]), int(m[6]), int(m[7])) if m[4] else (0, 0, 0)
    if hh > 23 or mi > 59 or ss > 59:
        return None
    offset = 0
    if m[10] and m[10] != "Z":
        oh, om = int(m[10][1:3]), int(m[10][4:6])
        if om > 59 or oh * 60 + om > 18 * 60:
            return None
        offset = (-1 if m[10][0] == "-" else 1) * (oh * 3600 + om * 60)
    micros = int((m[9] or "0")[:6].ljust(6, "0"))
    seconds = _days_from_civil(y, mo, d) * 86400 + hh * 3600 + mi * 60 + ss - offset
    return seconds * 1_000_000 + micros


number_text = st.one_of(
    st.from_regex(r"\A[ \t]?[+-]?\d{0,22}(\.\d{0,21})?([eE][+-]?\d{1,3})?[ \t\n]?\Z"),
    st.text(alphabet="0123456789.eE+- dxaNnIif_", max_size=12),
    st.none(),
)
time_text = st.one_of(
    st.from_regex(r"\A\d{4}-[01]\d-[0-3]\d(T[0-2]\d:[0-6]\d:[0-6]\d(\.\d{1,9})?(Z|[+-][012]\d:[0-6]\d)?)?\Z"),
    st.text(alphabet="0123456789-:TZ+. /", max_size=30),
    st.none(),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(number_text, min_size=50, max_size=200))
def test_counters_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", lenient_counter("t").alias("v")).collect()}
    assert got == {i: counter_rule(t) for i, t in enumerate(texts)}


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(time_text, min_size=50, max_size=200))
def test_instants_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", F.unix_micros(iso_instant("t")).alias("v")).collect()}
    assert got == {i: instant_rule(t) for i, t in enumerate(texts)}


def test_unfiltered_star_join_keeps_every_distinct_fact_row(spark):
    for folder in ("sf0.001", "odd"):
        star = jobs.read_star(spark, data_dir(folder))
        joined = reports.join_star(star)
        assert joined.count() == star["star_post"].distinct().count()
        assert joined.select("id").distinct().count() == joined.count()
