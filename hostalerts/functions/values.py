"""Sample values, thresholds and the night rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hostalerts.constants import BAD_VALUE, DAY_START_HOUR, NIGHT_START_HOUR


PLAIN_INT = r"^[ \t\n\x0B\f\r]*[+-]?[0-9]+[ \t\n\x0B\f\r]*\z"


def plain_int(text: Column) -> Column:
    """``text`` as a 32-bit integer; NULL if it is not written as one.

    Leading and trailing white space is ignored; the rest must be an optional
    sign and ASCII digits within the 32-bit range.  The pattern comes first, as
    a cast also trims control characters.
    """
    return F.when(text.rlike(PLAIN_INT), text.try_cast("int"))


def safe_int(text: Column, default: int = BAD_VALUE) -> Column:
    """``text`` as a 32-bit integer, or ``default``: for decimals (``85.5``,
    ``90.0``), exponents, words, empty text, NULL and overflow."""
    return F.coalesce(plain_int(text), F.lit(default))


def is_night(clock: Column, night_start: int = NIGHT_START_HOUR, day_start: int = DAY_START_HOUR) -> Column:
    """True when the clock's hour is ``night_start`` or later, or before ``day_start``.

    The clock is read as stored wall-clock time, with no zone conversion.
    """
    hour = F.hour(clock)
    return (hour >= F.lit(night_start)) | (hour < F.lit(day_start))


def effective_limit(
    threshold: Column,
    clock: Column,
    night_start: int = NIGHT_START_HOUR,
    day_start: int = DAY_START_HOUR,
) -> Column:
    """The threshold, plus one at night (hours ``night_start``..``day_start - 1``)."""
    return threshold + F.when(is_night(clock, night_start, day_start), F.lit(1)).otherwise(F.lit(0))


def breach(value: Column, limit: Column) -> Column:
    """A value breaches when it reaches the limit; equality breaches."""
    return value >= limit


def value_delta(last_value: Column, sample_value: Column) -> Column:
    """``last_value - float(sample_value)`` in single precision, as text with one decimal."""
    diff = last_value.cast("float") - sample_value.cast("float")
    return F.format_string("%.1f", diff.cast("double"))
