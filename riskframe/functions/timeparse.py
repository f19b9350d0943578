"""Parsing of raw transaction times written in several layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.text import col_of

# Accepted time layouts, tried in this order; single letters take one or two digits.
TIME_LAYOUTS = (
    "yyyy-M-d H:m:s",
    "yyyy/M/d H:m:s",
    "yyyy-M-d'T'H:m:s",
    "yyyyMMddHHmmss",
    "yyyy-M-d H:m",
    "yyyy/M/d H:m",
    "yyyyMMdd",
    "yyyy-M-d",
    "yyyy/M/d",
)


def layout_shape(layout: str) -> str:
    """A regular expression for the shape of text a layout can match.

    It only screens out text that cannot match, so the parser (which is
    slow on failure) runs once per row instead of once per layout.
    """
    out, i = "^", 0
    while i < len(layout):
        ch = layout[i]
        if ch == "'":
            j = layout.index("'", i + 1)
            out += layout[i + 1:j]
            i = j + 1
            continue
        j = i
        while j < len(layout) and layout[j] == ch:
            j += 1
        n = j - i
        if ch.isalpha():
            out += r"\d{4}" if ch == "y" else (r"\d{2}" if n == 2 else r"\d{1,2}")
        else:
            out += "\\" + ch if ch in "/.-" else ch
        i = j
    return out + "$"


def parse_time(c: Column | str, layouts: tuple[str, ...] = TIME_LAYOUTS) -> Column:
    """The first layout that matches the whole text, as a zone-less timestamp.

    Text that matches none (day-first dates, fractional seconds, padding,
    impossible dates, blanks) gives NULL. The text is parsed as wall-clock time
    and returned as TIMESTAMP_NTZ, so the session time zone does not shift it
    (a UTC session also avoids daylight-saving gaps).
    """
    s = col_of(c)
    parsed = F.coalesce(*[F.when(s.rlike(layout_shape(f)), F.try_to_timestamp(s, F.lit(f))) for f in layouts])
    return parsed.cast("timestamp_ntz")
