"""Calendar arithmetic on day numbers and epoch milliseconds.

Birth dates are stored as days since 1970-01-01 and creation times as
milliseconds since the epoch. Everything here is plain integer and date
arithmetic, so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_AS_OF = "2023-03-01"

MILLIS_PER_DAY = 86_400_000
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_number(as_of: str) -> int:
    """Days from 1970-01-01 to an ISO date."""
    return (_dt.date.fromisoformat(as_of) - _dt.date(1970, 1, 1)).days


def birth_date(days: Column | str) -> Column:
    """1970-01-01 plus ``days`` days (proleptic Gregorian); NULL stays NULL."""
    return F.date_from_unix_date(_col(days))


def birth_month(days: Column | str) -> Column:
    """Calendar month (1 to 12) of the birth date, NULL when unknown."""
    return F.month(birth_date(days))


def birth_month_wrap32(days: Column | str) -> Column:
    """Month of birth as a 32-bit seconds field would store it.

    ``days * 86400`` seconds is wrapped to a signed 32-bit value and read back
    as a UTC date, so dates before 1901-12-14 or after 2038-01-19 move, as
    they did in older jobs that kept seconds in an ``int``.
    """
    seconds = _col(days).cast("long") * F.lit(SECONDS_PER_DAY)
    wrapped = F.pmod(seconds + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)
    whole_days = (wrapped - F.pmod(wrapped, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)
    return F.month(F.date_from_unix_date(whole_days.cast("int")))


def age_years(days: Column | str, as_of: str = DEFAULT_AS_OF) -> Column:
    """floor(days from the birth date to ``as_of`` / 365.25); NULL birth gives NULL.

    Odd and future birth dates are kept (future ones give negative ages).
    """
    elapsed = F.lit(day_number(as_of)).cast("long") - _col(days).cast("long")
    return F.floor(elapsed / F.lit(365.25)).cast("int")


def utc_year_month(millis: Column | str) -> Column:
    """'YYYY-MM' of an epoch-milliseconds instant, in UTC."""
    ms = _col(millis)
    whole_days = (ms - F.pmod(ms, F.lit(MILLIS_PER_DAY))) / F.lit(MILLIS_PER_DAY)
    return F.date_format(F.date_from_unix_date(whole_days.cast("int")), "yyyy-MM")
