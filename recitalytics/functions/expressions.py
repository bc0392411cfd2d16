"""Casts, day arithmetic, elapsed time and formatting as Spark columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any whole number a bigint holds, with room for a fraction.
_NUMBER_TEXT_TYPE = "decimal(38,18)"


def timestamp_literal(value: dt.datetime | str | Column) -> Column:
    """A zoneless timestamp literal.

    ``F.lit(datetime)`` would produce a zoned timestamp that shifts with the
    session time zone, so the value goes through its text form instead.  A
    Column (for example a scalar subquery) is passed through as a cast.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def to_date_value(value: dt.date | str | Column) -> Column:
    """A date literal, or a Column (such as a scalar subquery) cast to date."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(str(value)).cast("date")


def whole_number_from_text(text: Column, label: str = "count") -> Column:
    """Parse number text and round it to a whole number, halves away from zero.

    Surrounding white space is ignored.  Text that is not a number fails the
    job rather than turning silently into NULL, whatever the session's ANSI
    setting; NULL stays NULL.
    """
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    parsed = stripped.try_cast(_NUMBER_TEXT_TYPE)
    rounded = F.round(parsed, 0).cast("bigint")
    return F.when(text.isNull(), F.lit(None).cast("bigint")).when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"{label} is not a number: '"), text, F.lit("'"))),
    ).otherwise(rounded)


def whole_number(value: Column) -> Column:
    """Round a number to a whole number, halves away from zero."""
    return F.round(value, 0).cast("bigint")


def day_of(ts: Column) -> Column:
    """Calendar day of a zoneless timestamp."""
    return F.to_date(ts)


def week_start(day: Column) -> Column:
    """The Monday that starts the week of ``day``."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def month_start(day: Column) -> Column:
    """First day of the month of ``day``."""
    return F.trunc(day, "month")


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``; negative when reversed.

    The zoneless difference is a day-time interval; its cast to a decimal gives
    exact seconds with microseconds, independent of the session time zone.
    """
    seconds = (later - earlier).cast("decimal(38,6)")
    return seconds.cast("double") / F.lit(3600.0)


def iso_timestamp_text(ts: Column) -> Column:
    """ISO-8601 text ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` of a zoneless timestamp.

    The fraction appears only when the microseconds are not zero and then
    always has six digits, as Python's ``datetime.isoformat`` writes it.
    """
    text = F.regexp_replace(ts.cast("string"), " ", "T")
    return F.when(F.instr(text, ".") > 0, F.rpad(text, 26, "0")).otherwise(text)
