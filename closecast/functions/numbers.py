"""Strict number parsing for quote measures delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written: optional sign, digits with an optional point,
# optional exponent.  Thousand separators, currency signs, words and two
# points are rejected.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Whole numbers as nearly all volumes are written (123 or 123.0), within the bigint range.
PLAIN_WHOLE_PATTERN = r"^\d{1,18}(\.0*)?\z"

_INF = float("inf")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Null for NaN and infinities, the value otherwise."""
    x = _as_col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(_INF)), x)


def parse_price(c: Column | str) -> Column:
    """Double from decimal text; null for anything unreadable or non-finite."""
    s = _as_col(c).cast("string")
    d = s.cast("double")
    return F.when(s.rlike(DECIMAL_PATTERN) & (F.abs(d) != F.lit(_INF)), d)


def whole_volume(d: Column | str) -> Column:
    """Bigint from a double volume when it holds a whole value in bigint range."""
    x = nan_to_null(d)
    return F.when((x == F.floor(x)) & (F.abs(x) < F.lit(9.2e18)), x.cast("bigint"))


def parse_volume(c: Column | str) -> Column:
    """Bigint from decimal text with a whole value (123 and 123.0 give 123).

    Fractional values (123.5), values outside the bigint range and
    unreadable text give null.  Wholeness is decided exactly from the text:
    writing the number as digits x 10^-scale (scale = fraction length minus
    exponent), it is whole when the digits are all zero or end in at least
    `scale` zeros.  No rounding of a long or tiny fraction can make it whole.
    Plainly written whole numbers skip these steps.
    """
    s = _as_col(c).cast("string")
    plain = F.substring_index(s, ".", 1).cast("bigint")
    # Lambdas are left out of the generated code.  With these steps in it, a stage that also
    # parses the prices has a method too long for the JVM to compile, and runs many times slower.
    exact = F.transform(F.array(s), _exact_whole)[0]
    return F.when(s.rlike(PLAIN_WHOLE_PATTERN), plain).when(s.isNotNull(), exact)


def _exact_whole(s: Column) -> Column:
    """Bigint of a decimal text with a whole value, decided from its digits."""
    valid = s.rlike(DECIMAL_PATTERN)
    mantissa = F.regexp_extract(s, r"^[+-]?([0-9.]+)", 1)
    exponent = F.coalesce(F.regexp_extract(s, r"[eE]([+-]?\d+)$", 1).try_cast("bigint"),
                          F.when(~s.rlike("[eE]"), F.lit(0)))
    fraction = F.regexp_extract(mantissa, r"\.(\d*)$", 1)
    digits = F.regexp_replace(mantissa, r"\.", "")
    significant = F.regexp_replace(digits, "^0+", "")
    trailing_zeros = F.length(significant) - F.length(F.regexp_replace(significant, "0+$", ""))
    scale = F.length(fraction).cast("bigint") - exponent
    whole = (F.length(significant) == 0) | (scale <= 0) | (trailing_zeros >= scale)
    value = F.when(F.length(significant) == 0, F.lit(0).cast("bigint")).otherwise(
        F.when(F.length(significant) - scale <= 19, s.try_cast("decimal(38,0)").try_cast("bigint"))
    )
    return F.when(valid & exponent.isNotNull() & whole, value)
