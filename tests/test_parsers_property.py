"""Parsers checked against plain-Python versions of their rules on generated text."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from closecast.functions import normalize_symbol, parse_price, parse_symbol_list, parse_trade_date, parse_volume
from closecast.functions.symbols import WHITE_SPACE

# Digits are ASCII digits only.
DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)
STAMP = re.compile(r"(\d{4})-(\d{2})-(\d{2})([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?([+-]\d{2}:\d{2}|Z)?", re.ASCII)


def py_price(s):
    if s is None or not DECIMAL.fullmatch(s):
        return None
    v = float(s)
    return v if math.isfinite(v) else None


def py_volume(s):
    from decimal import Decimal

    if s is None or not DECIMAL.fullmatch(s):
        return None
    m = re.search(r"[eE]([+-]?\d+)$", s)
    mantissa_zero = not any(ch in "123456789" for ch in re.split(r"[eE]", s)[0])
    if m and abs(int(m.group(1))) >= 10**17:
        # A huge exponent: zero stays zero, anything else is out of range or fractional.
        return 0 if mantissa_zero and abs(int(m.group(1))) < 2**63 else None
    sign, digits, exponent = Decimal(s).as_tuple()
    if not any(digits):
        return 0
    stripped = list(digits)
    while stripped[-1] == 0:
        stripped.pop()
        exponent += 1
    if exponent < 0:
        return None
    if len(stripped) + exponent > 19:
        return None
    whole = int("".join(map(str, stripped))) * 10**exponent * (-1 if sign else 1)
    return whole if -(2**63) <= whole < 2**63 else None


def py_date(s):
    m = STAMP.fullmatch(s) if s is not None else None
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def py_symbol(s):
    if s is None:
        return None
    out = s.strip(WHITE_SPACE).upper()
    return out or None


def py_list(s):
    if s is None:
        return []
    try:
        v = json.loads(s)
        entries = [e if isinstance(e, str) else json.dumps(e, separators=(",", ":")) for e in v if e is not None] if isinstance(v, list) else None
    except ValueError:
        entries = None
    if entries is None:
        entries = s.split(",")
    return [x for x in (py_symbol(e) for e in entries) if x]


numbers = st.one_of(
    st.from_regex(DECIMAL, fullmatch=True),
    st.sampled_from(["", "NaN", "nan", "null", "n/a", "-", "1,204.50", "$12.30", "12.3.4", "bad", "1e999", "Infinity", " 1.5", "1d"]),
    st.text(alphabet="0123456789.e+-", max_size=8),
)
stamps = st.one_of(
    st.builds(lambda y, m, d, t, z: f"{y:04d}-{m:02d}-{d:02d}{t}{z}",
              st.integers(0, 2100), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["", " 16:00:00", "T09:30:00", " 24:00:00", " 23:59:59", " 7:00:00"]),
              st.sampled_from(["", "-05:00", "+01:00", "Z", " ", "-5"])),
    st.sampled_from(["", "not-a-date", "#VALUE!", "N/A"]),
)
tickers = st.builds(lambda a, b, c: a + b + c, st.text(alphabet=WHITE_SPACE + " ", max_size=3),
                    st.text(alphabet="abcXYZ09.- \t", max_size=6), st.text(alphabet=WHITE_SPACE + " ", max_size=3))
lists = st.one_of(
    st.lists(st.one_of(tickers, st.none(), st.integers(-5, 5)), max_size=5).map(json.dumps),
    st.lists(tickers, max_size=5).map(",".join),
    # Texts that start as an array and go on.
    st.builds(lambda a, b: json.dumps(a) + b, st.lists(tickers, max_size=3), st.sampled_from([',"k":["B"]', ',"list":["C"]', ',["B"]', "]", "}", " x", ",1],[2", ","])),
    st.sampled_from(["[]", "", '"K3VD"', '{"symbols": ["K3VD"]}', "['A', 'B']"]),
)


@settings(max_examples=4, deadline=None, phases=[Phase.generate])
@given(st.lists(st.one_of(numbers, st.none()), min_size=50, max_size=200))
def test_number_parsing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r.p, r.q) for r in df.select(parse_price("v").alias("p"), parse_volume("v").alias("q")).collect()]
    want = [(py_price(v), py_volume(v)) for v in values]
    assert [(v, g, w) for v, g, w in zip(values, got, want) if g != w] == []


@settings(max_examples=4, deadline=None, phases=[Phase.generate])
@given(st.lists(st.one_of(stamps, st.none()), min_size=50, max_size=200))
def test_stamp_parsing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(parse_trade_date("v").alias("d")).collect()]
    assert [(v, g) for v, g in zip(values, got) if g != py_date(v)] == []


@settings(max_examples=4, deadline=None, phases=[Phase.generate])
@given(st.lists(st.one_of(tickers, st.none()), min_size=50, max_size=200))
def test_symbol_normalization(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.s for r in df.select(normalize_symbol("v").alias("s")).collect()]
    assert got == [py_symbol(v) for v in values]
    again = spark.createDataFrame([(v,) for v in got], "v string").select(normalize_symbol("v").alias("s")).collect()
    assert [r.s for r in again] == got


@settings(max_examples=4, deadline=None, phases=[Phase.generate])
@given(st.lists(st.one_of(lists, st.none()), min_size=20, max_size=100))
def test_watchlist_parsing(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [list(r.l) for r in df.select(parse_symbol_list("v").alias("l")).collect()]
    assert got == [py_list(v) for v in values]
