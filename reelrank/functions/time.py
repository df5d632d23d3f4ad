"""Calendar expressions on epoch seconds, free of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


# The calendar repeats every 400 years.
CYCLE_YEARS, CYCLE_DAYS = 400, 146_097


def year_month(epoch_seconds: Column | str) -> Column:
    """UTC calendar month of epoch seconds as 'yyyyMM'; NULL for NULL.

    Every 64-bit number has a month: days are reduced by whole calendar cycles
    before they become a date. Built as the integer year * 100 + month and
    padded to six digits, which stays inside generated code (a per-row format
    string costs far more). Years past 9999 keep all their digits.
    """
    s = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    s = s.cast("bigint")
    day = F.call_function("div", s, F.lit(SECONDS_PER_DAY)) - (s % SECONDS_PER_DAY < 0).cast("int")
    d = F.date_from_unix_date(F.pmod(day, F.lit(CYCLE_DAYS)).cast("int"))
    ym = (F.year(d) + F.floor(day / CYCLE_DAYS) * CYCLE_YEARS) * 100 + F.month(d)
    text = ym.cast("string")
    return F.when(ym >= 100000, text).otherwise(F.lpad(text, 6, "0"))
