"""Ticker normalization and watchlist text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab, line feed, vertical tab, form
# feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line and paragraph separators, narrow no-break
# space, medium mathematical space and ideographic space.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding Unicode white space, keeping inner characters.

    A character-set trim, not a regular expression: it runs inside generated
    code and is several times cheaper per row.
    """
    return F.trim(_as_col(c).cast("string"), F.lit(WHITE_SPACE))


def normalize_symbol(c: Column | str) -> Column:
    """Upper-case a raw ticker and strip surrounding white space.

    An empty result becomes null, so that "no symbol" has one representation.
    Normalizing twice gives the same value.
    """
    s = F.upper(strip_space(c))
    return F.when(F.length(s) > 0, s)


#: Stands after a text that is read as JSON, and nowhere in it.
_END = "end of list"
_STRICT = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def parse_symbol_list(c: Column | str) -> Column:
    """Parse watchlist text into an array of normalized tickers.

    A JSON array gives its elements in order (null elements dropped, other
    non-string elements as their JSON text).  Anything else is split on commas,
    so single-quoted pseudo lists, JSON strings and objects yield raw pieces
    that match no ticker.  Entries are normalized and empty ones dropped;
    repeats stay.  Null or empty text gives an empty list.
    """
    raw = _as_col(c).cast("string")
    # Read inside another array, a text is one value if only the mark follows it.
    framed = F.from_json(F.concat(F.lit("["), raw, F.lit(f',"{_END}"]')), "array<string>", _STRICT)
    whole = (F.size(framed) == 2) & (framed[1] == _END) & ~F.contains(raw, F.lit(_END))
    as_json = F.when(F.ltrim(raw, F.lit(" \t\n\r")).startswith("[") & whole, F.from_json(raw, "array<string>", _STRICT))
    pieces = F.split(raw, ",", -1)
    entries = F.when(raw.isNull(), F.array().cast("array<string>")).otherwise(F.coalesce(as_json, pieces))
    cleaned = F.transform(entries, lambda e: normalize_symbol(e))
    return F.filter(cleaned, lambda e: e.isNotNull())


def ticker_column_prefix(symbol: str) -> str:
    """Column prefix of a ticker in wide downloads: lower case, '.' and '-' as '_'."""
    return symbol.strip().lower().replace(".", "_").replace("-", "_")
