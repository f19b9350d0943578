"""Text helpers: Unicode-aware trimming, missing-cell tests and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace characters stripped from text: every character Python's str.isspace() accepts.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression character class, and a pattern for leading or trailing runs.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):04x}}}" for c in WHITESPACE_CHARS) + "]"
EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Text that the import checks treat as a missing cell once trimmed.
MISSING_TOKENS = ("", "nan", "NaN", "None")

# Text that cleaning turns into NULL once trimmed.
NULL_TOKENS = ("", "nan")

# A plain decimal number, optionally signed and with an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"



def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return F.trim(col_of(c), F.lit(WHITESPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Strip Unicode whitespace and turn '' or exactly 'nan' into NULL.

    Stripping looks at every character, so only text that starts or ends with whitespace is stripped.
    """
    c = col_of(c)
    s = strip_text(c)
    padded = F.substring(c, 1, 1).isin(*WHITESPACE_CHARS) | F.substring(c, -1, 1).isin(*WHITESPACE_CHARS)
    return F.when(padded, F.when(~s.isin(*NULL_TOKENS), s)).when(~c.isin(*NULL_TOKENS), c)


def is_missing(c: Column | str) -> Column:
    """True for NULL and for text that is blank, 'nan', 'NaN' or 'None' once trimmed."""
    c = col_of(c)
    return c.isNull() | strip_text(c.cast("string")).isin(*MISSING_TOKENS)


def to_number(c: Column | str) -> Column:
    """Text read as a double; anything that is not a plain number is NULL (never NaN)."""
    s = F.trim(col_of(c).cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def ratio(num: Column, den: Column, places: int | None = None) -> Column:
    """num / den as a double, NULL when den is 0 or NULL.

    With ``places`` the result is rounded half to even; the quotient is scaled
    before rounding so that exact ties stay exact.
    """
    scale = 10 ** (places or 0)
    q = F.try_divide(num.cast("double") * F.lit(float(scale)), den.cast("double"))
    if places is None:
        return F.try_divide(num.cast("double"), den.cast("double"))
    return F.bround(q, 0) / F.lit(float(scale))


def round_even(c: Column, places: int) -> Column:
    """Round half to even after scaling, matching count-ratio rounding elsewhere."""
    scale = float(10 ** places)
    return F.bround(c * F.lit(scale), 0) / F.lit(scale)
