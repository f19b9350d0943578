"""Word arrays and shingles as Spark expressions, shared by the operators that run on DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII characters that are neither letters nor digits separate words; every other character belongs to one.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BETWEEN_CHUNKS = r"[\x20\x09-\x0D]+"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is, so that no text changes its length."""
    return F.translate(text, _UPPER, _LOWER)


def _split(text: Column, pattern: str) -> Column:
    return F.filter(F.split(lower_ascii(F.coalesce(text, F.lit(""))), pattern), lambda word: word != "")


def words(text: Column) -> Column:
    """Lower-cased words without punctuation; an empty array for null."""
    return _split(text, _BETWEEN_WORDS)


def chunks(text: Column) -> Column:
    """Lower-cased pieces between white space, punctuation included; an empty array for null."""
    return _split(text, _BETWEEN_CHUNKS)


def word_hashes(word_array: Column) -> Column:
    """One 64-bit hash per word: fixed-size values that windows can copy and compare cheaply."""
    return F.transform(word_array, lambda word: F.xxhash64(word))


def windows(values: Column, size: int) -> Column:
    """Every run of ``size`` consecutive elements, in order; none if there are fewer."""
    starts = F.when(F.size(values) >= size, F.sequence(F.lit(1), F.size(values) - (size - 1)))
    return F.coalesce(F.transform(starts, lambda start: F.slice(values, start, size)), F.array())
