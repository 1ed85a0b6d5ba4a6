"""Days on which an exchange trades: Monday to Friday, less its holidays."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def closed_days(holidays: DataFrame, exchange: str) -> list[dt.date]:
    """One exchange's holidays, some ten a year, from a table of (holiday_date, exchange)."""
    days = holidays.where((F.col("exchange") == exchange) & F.col("holiday_date").isNotNull()).select("holiday_date").distinct()
    return sorted(r[0] for r in days.collect())


def is_trading_day(day: Column, closed: Sequence[dt.date]) -> Column:
    """Whether the exchange is open; after the last known holiday every weekday counts."""
    return (F.weekday(day) < 5) & ~day.isin(list(closed))


def next_trading_days(day: Column, n: Column, closed: Sequence[dt.date]) -> Column:
    """The first `n` trading days after a date, in order, so that step h stands at position h."""
    # Each holiday and weekend that could fall in between makes the span longer.
    span = (n + len(closed)) * 7 / 5 + 7
    days = F.sequence(F.date_add(day, 1), F.date_add(day, span.cast("int")))
    return F.slice(F.filter(days, lambda d: is_trading_day(d, closed)), F.lit(1), n)
