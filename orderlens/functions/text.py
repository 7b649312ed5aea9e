"""Text expressions: Unicode-aware stripping, 'has text' tests, name normal forms.

Spark's `trim` removes only ASCII spaces, so exports padded with tabs or
no-break spaces need an explicit whitespace class. All helpers are native
`Column` expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() treats as whitespace: ASCII blanks and
# controls \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, no-break
# space, Ogham space, the  -  spaces, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
# The same characters as a plain set, for trimming without a regex.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove Unicode whitespace at both ends; NULL stays NULL."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def has_text(c: str | Column) -> Column:
    """True when the cell is not NULL and its stripped text is neither empty
    nor exactly 'nan' ('NaN' is text). Never NULL."""
    s = strip(c)
    return F.coalesce(~s.isin("", "nan"), F.lit(False))


def stripped_lower(c: str | Column) -> Column:
    return F.lower(strip(c))


def text_or_null(c: str | Column) -> Column:
    """Stripped, lowercased text when the cell has text, else NULL."""
    return F.when(has_text(c), stripped_lower(c))


def collapse_spaces(c: str | Column) -> Column:
    """Strip the ends, replace inner whitespace runs by one space, lowercase."""
    return F.lower(F.regexp_replace(strip(c), f"{WHITESPACE_CLASS}+", " "))


def header_key(c: str | Column) -> Column:
    """Normalised form of a column header.

    Strip, lowercase, '&' to 'and', runs of characters other than letters,
    digits and '_' to one '_', collapse '_' runs and trim '_' at both ends.
    'TOTAL  revenue' and 'Total Revenue' both give 'total_revenue'.
    """
    s = F.lower(strip(c))
    s = F.replace(s, F.lit("&"), F.lit("and"))
    s = F.regexp_replace(s, r"[^\p{L}\p{N}_]+", "_")
    s = F.regexp_replace(s, "_+", "_")
    return F.regexp_replace(s, "^_|_$", "")
