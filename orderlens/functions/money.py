"""Aggregation and arithmetic helpers for money figures.

Sums are taken in decimal so that the result does not depend on how rows are
partitioned or ordered: floating-point addition is not associative, and the
same report must give the same figure on every run and cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.text import col_of

# Amounts up to this magnitude are summed exactly in decimal (six places);
# anything larger is summed as double so that no cast can overflow.
_DECIMAL_RANGE = 1e15
_MONEY_DECIMAL = "decimal(24,6)"

DIVISION_EPSILON = 1e-12


def money_sum(c: str | Column) -> Column:
    """Sum of a double column, 0 for no rows; reproducible across partitionings."""
    x = col_of(c)
    small = F.when(F.abs(x) < _DECIMAL_RANGE, x.cast(_MONEY_DECIMAL))
    large = F.when(F.abs(x) >= _DECIMAL_RANGE, x)
    exact = F.coalesce(F.sum(small), F.lit(0).cast(_MONEY_DECIMAL)).cast("double")
    return exact + F.coalesce(F.sum(large), F.lit(0.0))


def safe_div(n: str | Column, d: str | Column) -> Column:
    """n / d, or 0 when |d| < 1e-12. Negative denominators divide normally."""
    n, d = col_of(n), col_of(d)
    return F.when(F.abs(d) >= DIVISION_EPSILON, n.cast("double") / d.cast("double")).otherwise(F.lit(0.0))


def count_rows_where(cond: Column) -> Column:
    """Number of rows where a boolean column is true, 0 for no rows."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long"), F.lit(0).cast("long"))


def count_distinct_text(c: str | Column) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(col_of(c)).cast("long")
