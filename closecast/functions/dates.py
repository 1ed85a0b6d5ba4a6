"""Exchange-local stamp parsing.

Quote stamps are written in the exchange's local time, optionally with an
offset.  The trade date is the calendar date written at the start of the
stamp; the offset never moves it (a 23:30 stamp at -05:00 stays on its date).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted stamp shape: YYYY-MM-DD, then optionally a space or T and HH:MM:SS
# (hours 00-23), then optionally an offset +HH:MM, -HH:MM or Z.
STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?([+-]\d{2}:\d{2}|Z)?\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_stamp(c: Column | str) -> Column:
    """True when the text has the accepted shape and names a real calendar date."""
    return parse_trade_date(c).isNotNull()


def parse_trade_date(c: Column | str) -> Column:
    """Trade date written at the start of a stamp, or null when the stamp is invalid.

    Year 0000 is not a calendar year of any quote (and has no date value in
    most clients), so it is invalid like month 00 or 30 February.
    """
    s = _as_col(c).cast("string")
    day = F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")
    return F.when(s.rlike(STAMP_PATTERN) & (F.substring(s, 1, 4) != F.lit("0000")), day)
