"""Strict casts from text to the declared types.

ANSI mode raises on a bad CAST, so every cast here is guarded by a pattern
or a try_ function and gives null on bad input instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.functions.zips import SPACE_CLASS

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"
PLAIN_DECIMAL_TEXT = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
EVENT_TIME_TEXT = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"


def trim_space(text: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(text, rf"(?U)^[{SPACE_CLASS}]+|[{SPACE_CLASS}]+$", "")


def text_to_long(text: Column, trim: bool = True) -> Column:
    """Integer text (sign, digits, leading zeros) to BIGINT; else null."""
    t = trim_space(text) if trim else text
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def text_to_cents_decimal(text: Column, trim: bool = True) -> Column:
    """Plain decimal text to DECIMAL(12,2), rounded half away from zero.

    No exponent, digit grouping, decimal comma or NaN; a value that does not
    fit DECIMAL(12,2) is null. The third decimal alone decides the rounding.
    """
    t = trim_space(text) if trim else text
    wide = F.regexp_replace(t, r"(\.[0-9]{3})[0-9]+\z", "$1").try_cast("decimal(38,18)")
    return F.when(t.rlike(PLAIN_DECIMAL_TEXT), F.round(wide, 2).try_cast("decimal(12,2)"))


def event_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text to TIMESTAMP_NTZ; impossible or other text is null."""
    parts = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    ts = F.try_make_timestamp_ntz(*[F.substring(text, start, size).try_cast("int") for start, size in parts])
    return F.when(text.rlike(EVENT_TIME_TEXT), ts)


def event_time_text(time: Column) -> Column:
    """A TIMESTAMP_NTZ as 'yyyy-MM-dd HH:mm:ss', whatever the session's time zone."""
    return F.substring(time.cast("string"), 1, 19)
