"""Column expressions that type the text fields of a captured item.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run next to the scan without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A UUID: 8-4-4-4-12 hexadecimal digits, any case, nothing around them.
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

# ISO 8601 calendar date, optionally followed by a time, a fraction and a Z or +hh:mm offset.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?\z"
_DATE_ONLY_LENGTH = len("2024-02-29")
_OFFSET_LENGTH = len("+03:00")

# A finite decimal number, optionally signed, with an optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# White space trimmed from counter text: space, tab, line feed, carriage return, form feed, vertical tab.
_WHITE_SPACE = " \t\n\r\f\x0b"

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(text: Column | str) -> Column:
    """Lenient timestamp parse: an ISO 8601 date or date-time gives its UTC instant, else null.

    A value without an offset is taken as UTC whatever the session time zone,
    because the offset is made explicit before the cast. Impossible dates such
    as 2023-02-29 fail the cast and give null.
    """
    t = _col(text)
    # Once the pattern matched, length and the last characters tell the shape apart.
    has_offset = t.endswith("Z") | F.substring(t, -_OFFSET_LENGTH, 1).isin("+", "-")
    explicit = (
        F.when(F.length(t) == _DATE_ONLY_LENGTH, F.concat(t, F.lit("T00:00:00Z")))
        .when(has_offset, t)
        .otherwise(F.concat(t, F.lit("Z")))
    )
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), explicit.try_cast("timestamp"))


def lenient_counter(text: Column | str) -> Column:
    """Lenient whole-number parse: a finite decimal number truncated toward zero, else 0.

    Numbers are truncated as text, so no digit is rounded: a plain one loses
    what follows its point; one with an exponent first has its point moved.
    Anything beyond 64 bits gives 0.
    """
    t = F.trim(_col(text), F.lit(_WHITE_SPACE))
    plain = F.substring_index(t, ".", 1).try_cast("bigint")
    number = F.when(t.rlike("[eE]"), _truncated_scientific(t)).otherwise(plain)
    return F.coalesce(F.when(t.rlike(DECIMAL_PATTERN), number), F.lit(0).cast("bigint"))


def _truncated_scientific(number: Column) -> Column:
    """The whole part of a number such as -3.9e2, null beyond 64 bits."""
    part = lambda group: F.regexp_extract(number, r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]([+-]?[0-9]+)\z", group)
    digits = F.concat(part(2), part(3))
    leading = F.ltrim(digits, F.lit("0"))
    exponent = part(4).try_cast("int")
    size = F.length(part(2)) + exponent.cast("bigint") - (F.length(digits) - F.length(leading))
    whole = F.concat(part(1), F.rpad(leading, size.cast("int"), "0")).try_cast("bigint")
    return F.when((leading == "") | (size <= 0), F.lit(0).cast("bigint")).when(size <= 19, whole)


def is_uuid(c: Column | str) -> Column:
    return _col(c).rlike(UUID_PATTERN)


def fits_int32(c: Column | str) -> Column:
    return _col(c).between(INT32_MIN, INT32_MAX)


def normalized_id(c: Column | str) -> Column:
    """The one text form ids are matched in: lower case, nothing trimmed, null kept."""
    return F.lower(_col(c))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    micros, day = F.unix_micros(_col(ts)), F.lit(_MICROS_PER_DAY)
    # Whole-number division, because a double cannot tell the last microsecond of a far-off day from the next day.
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, day), day).cast("int"))


def calendar_columns(d: Column | str, prefix: str = "") -> list[Column]:
    """Year, month, English month name, day of month and English weekday name of a date."""
    d = _col(d)
    return [
        F.year(d).alias(f"{prefix}year"),
        F.month(d).alias(f"{prefix}month"),
        F.date_format(d, "MMMM").alias(f"{prefix}month_name"),
        F.dayofmonth(d).alias(f"{prefix}day"),
        F.date_format(d, "EEEE").alias(f"{prefix}weekday_name"),
    ]
