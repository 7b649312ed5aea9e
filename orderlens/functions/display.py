"""Display text for report figures: money, percentages and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.text import col_of

CURRENCY = "MYR"


def format_money(c: str | Column, currency: str = CURRENCY) -> Column:
    """'MYR 1,235': rounded half to even to a whole number, ',' separators.

    `format_number` rounds half to even, matching Python's own formatting;
    NULL or NaN shows as 0.
    """
    x = col_of(c).cast("double")
    x = F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)
    text = F.format_number(x, 0)
    return F.concat(F.lit(currency + " "), text)


def format_pct(c: str | Column) -> Column:
    """A fraction as a percentage with two decimals and no separators: '12.27%'."""
    x = col_of(c).cast("double")
    x = F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)
    text = F.replace(F.format_number(x * 100, 2), F.lit(","), F.lit(""))
    return F.concat(text, F.lit("%"))


def format_count(c: str | Column) -> Column:
    """A whole number with ',' thousands separators."""
    return F.format_number(col_of(c).cast("double"), 0)
