"""Parsing of raw export text into amounts and timestamps.

Both parsers accept a whole cell or nothing: a regular expression decides
whether the stripped text has one of the accepted shapes, and only then is it
cast. Spark's own string-to-double cast also accepts hexadecimal, 'NaN',
'Infinity' and type suffixes such as '12d', which are not amounts.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.text import col_of, strip

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# ISO date with optional ' ' or 'T' time: HH:MM, HH:MM:SS, HH:MM:SS.f{1,6}.
ISO_DATETIME = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?$"
)
# Month-first date with optional ' H:MM' or ' H:MM:SS'.
MONTH_FIRST_DATETIME = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
    r"(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
)


# Characters a decimal number can be written with. Text made only of these
# that Java's number parser accepts is exactly the decimal-number grammar
# above (no hexadecimal, 'NaN', 'Infinity' or type suffix can be spelt with
# them), so a character check and a cast replace a regex match per cell.
_NUMBER_CHARS = "0123456789.+-eE"
# Month-first date part, reordered to year-month-day for the cast.
_MONTH_FIRST_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"


def amount_or_null(c: str | Column) -> Column:
    """The finite double a cell holds, or NULL when it is no decimal number."""
    s = strip(col_of(c))
    number_like = (F.translate(s, _NUMBER_CHARS, "") == "") & (s != "")
    v = F.when(number_like, s.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_amount(c: str | Column) -> Column:
    """Amount text to double; NULL, blank and anything unparseable give 0."""
    if isinstance(c, str):
        return _parsed_amount_column(c)
    return F.coalesce(amount_or_null(c), F.lit(0.0))


@functools.lru_cache(maxsize=256)
def _parsed_amount_column(name: str) -> Column:
    # Building an expression costs a round trip to the JVM per function
    # call; the unresolved expression for a named column is reused instead.
    return F.coalesce(amount_or_null(name), F.lit(0.0))


def amount_is_bad(c: str | Column) -> Column:
    """True when a cell has non-blank text that does not parse as an amount."""
    s = strip(c)
    return (s != "") & amount_or_null(c).isNull()


def parse_timestamp(c: str | Column) -> Column:
    """Timestamp text to TIMESTAMP_NTZ, or NULL.

    See `_timestamp_of`; expressions for named columns are built once."""
    if isinstance(c, str):
        return _parsed_timestamp_column(c)
    return _timestamp_of(c)


@functools.lru_cache(maxsize=256)
def _parsed_timestamp_column(name: str) -> Column:
    return _timestamp_of(F.col(name))


def _timestamp_of(c: Column) -> Column:
    """Timestamp text to TIMESTAMP_NTZ, or NULL.

    The stripped text must match one of the accepted shapes exactly (ISO date
    with optional time, or month-first date with optional time); the cast
    then rejects impossible calendar dates and times. The parse of a value
    never depends on other rows.
    """
    s = strip(col_of(c))
    iso = F.when(s.rlike(ISO_DATETIME), s)
    month_first = F.when(s.rlike(MONTH_FIRST_DATETIME), F.regexp_replace(s, _MONTH_FIRST_DATE, "$3-$1-$2"))
    return F.coalesce(iso, month_first).try_cast("timestamp_ntz")


def timestamp_is_bad(c: str | Column) -> Column:
    s = strip(c)
    return (s != "") & parse_timestamp(c).isNull()
