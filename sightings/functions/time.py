"""Time expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_week_start(c) -> Column:
    """Monday (UTC) of the week holding the instant. Day 0 of the Unix calendar is a Thursday."""
    day = F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def naive_as_utc(c) -> Column:
    """Read a naive timestamp as the UTC instant with the same clock reading.

    A cast or to_utc_timestamp would go through the session zone and shift times that fall
    into a daylight-saving gap, so the instant is rebuilt from its fields in UTC.
    """
    c = _col(c)
    return F.make_timestamp(
        F.year(c),
        F.month(c),
        F.dayofmonth(c),
        F.hour(c),
        F.minute(c),
        F.extract(F.lit("SECOND"), c),
        F.lit("UTC"),
    )
