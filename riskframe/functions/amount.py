"""Parsing of raw amount text into a decimal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.text import NUMBER_PATTERN, WHITESPACE_CLASS, col_of

AMOUNT_TYPE = "decimal(20,4)"

# Currency symbols, thousands separators and whitespace removed before parsing.
AMOUNT_NOISE = "[¥￥$," + WHITESPACE_CLASS[1:]


def parse_amount_parts(c: Column | str) -> tuple[Column, Column]:
    """Return ``(amount, reformatted)`` for raw amount text.

    Symbols, commas and whitespace are removed; ``(x)`` and ``-x`` are negative
    (always ``-abs(x)``); what remains must be a plain decimal number, with an
    optional exponent, else the amount is NULL. ``reformatted`` is true for a
    valid amount whose text carried a symbol, comma, whitespace or negative form.
    """
    raw = col_of(c)
    s = F.regexp_replace(raw, AMOUNT_NOISE, "")
    paren = s.rlike(r"^\(.*\)$")
    minus = s.startswith("-")
    inner = (
        F.when(paren, F.substring(s, F.lit(2), F.length(s) - 2))
        .when(minus, F.substring(s, F.lit(2), F.length(s)))
        .otherwise(s)
    )
    value = F.when(inner.rlike(NUMBER_PATTERN), inner.try_cast(AMOUNT_TYPE))
    negative = paren | minus
    amount = F.when(negative, -F.abs(value)).otherwise(value).cast(AMOUNT_TYPE)
    reformatted = amount.isNotNull() & (raw.rlike(AMOUNT_NOISE) | negative)
    return amount, F.coalesce(reformatted, F.lit(False))


def parse_amount(c: Column | str) -> Column:
    """Raw amount text as ``decimal(20,4)``; see :func:`parse_amount_parts`."""
    return parse_amount_parts(c)[0]


def parse_amount_literally(c: Column | str) -> Column:
    """The amount with the opposite sign of the number inside a negative form: ``-12.5`` gives 12.5, ``(12.5)`` -12.5.

    For comparison with tools that read it so; text without a negative form gives the same as :func:`parse_amount`.
    """
    s = F.regexp_replace(col_of(c), AMOUNT_NOISE, "")
    inner = F.when(s.rlike(r"^\(.*\)$"), F.substring(s, F.lit(2), F.length(s) - 2)).otherwise(s)
    value = F.when(inner.rlike(NUMBER_PATTERN), inner.try_cast(AMOUNT_TYPE))
    negative = s.startswith("-") | s.startswith("(")
    return F.when(negative, -value).otherwise(value).cast(AMOUNT_TYPE)
