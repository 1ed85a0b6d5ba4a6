"""Declared-constraint checks for the stored layers.

Parquet accepts NOT NULL and primary keys in DDL but enforces neither, so
sinks run these reports before writing and refuse to write when a check
fails.  Each report is one scan with all null counts in a single aggregate,
plus one aggregation on the key; it always has one row per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """Raised when a write would break a declared constraint."""


def constraint_report(df: DataFrame, not_null=(), key=(), ranges: dict | None = None) -> DataFrame:
    """One row per check: check_name, violations, rows_involved.

    not_null:COL counts rows where COL is null (NaN is not null).  range:COL
    counts rows whose non-null value lies outside [lo, hi].  key:A,B counts
    key values occurring more than once and the rows carrying them.
    """
    ranges = ranges or {}
    aggs = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in not_null]
    aggs += [F.count_if(F.col(c).isNotNull() & ((F.col(c) < lo) | (F.col(c) > hi))).alias(f"range:{c}") for c, (lo, hi) in ranges.items()]
    parts = []
    if aggs:
        counts = df.agg(*aggs)
        names = [f"not_null:{c}" for c in not_null] + [f"range:{c}" for c in ranges]
        stack = ", ".join(f"'{n}', `{n}`" for n in names)
        parts.append(counts.selectExpr(f"stack({len(names)}, {stack}) as (check_name, violations)").withColumn("rows_involved", F.col("violations")))
    if key:
        dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        k = dup.agg(F.count(F.lit(1)).alias("violations"), F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_involved"))
        parts.append(k.select(F.lit("key:" + ",".join(key)).alias("check_name"), "violations", "rows_involved"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("violations").cast("bigint"), F.col("rows_involved").cast("bigint"))


def assert_clean(report: DataFrame, what: str) -> None:
    """Raise when any check of a (small, one row per check) report failed."""
    failed = [r for r in report.where(F.col("violations") > 0).collect()]
    if failed:
        detail = ", ".join(f"{r['check_name']}={r['violations']}" for r in failed)
        raise ConstraintViolation(f"{what} breaks declared constraints: {detail}")
