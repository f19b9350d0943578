"""Document fingerprints: the k smallest hashes of a text's distinct word shingles (a bottom-k sketch).

Two sketches merge into the sketch of the joined texts, and estimate how much
two texts have in common and how many distinct shingles a text has. All of it
is expressions, so a fingerprint is computed where the text is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.words import chunks, windows, word_hashes

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
#: Hashes are signed 64-bit values; this is the number of values from the lowest one up.
_HASH_RANGE = float(2**64)


def sketch(text: Column, size: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The ``size`` smallest distinct shingle hashes, ascending.

    A text with fewer words than a shingle counts as one shingle; null, empty
    and blank texts have an empty sketch.
    """
    hashed = word_hashes(chunks(text))

    def smallest(values: Column) -> Column:
        shingles = F.when(F.size(values) >= shingle_words, windows(values, shingle_words)) \
            .when(F.size(values) > 0, F.array(values)).otherwise(F.array())
        return F.slice(F.array_sort(F.array_distinct(F.transform(shingles, lambda s: F.xxhash64(s)))), 1, size)

    # a one-element transform names the word hashes, so that they are computed once and not once per use
    return F.transform(F.array(hashed), smallest)[0]


def merge(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together, from the sketches of the parts."""
    return F.slice(F.array_sort(F.array_union(left, right)), 1, size)


def _shared(left: Column, right: Column, within: Column) -> Column:
    return F.size(F.array_intersect(F.array_intersect(left, right), within))


def resemblance(left: Column, right: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity of the two shingle sets; two empty sets resemble each other fully."""
    union = merge(left, right, size)
    return F.when(F.size(union) == 0, 1.0).otherwise(_shared(left, right, union) / F.size(union))


def distinct_shingles(values: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch isn't full."""
    kth = F.element_at(values, -1).cast("double") + F.lit(_HASH_RANGE / 2)
    return F.when(F.size(values) < size, F.size(values).cast("double")) \
        .otherwise((size - 1) * _HASH_RANGE / kth)


def containment(part: Column, whole: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the part's shingles that the whole has too; an empty part is contained in anything."""
    both = resemblance(part, whole, size) * distinct_shingles(merge(part, whole, size), size)
    return F.when(F.size(part) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(part, size)))


def to_text(values: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits per hash, in order."""
    return F.array_join(F.transform(values, lambda v: F.lower(F.lpad(F.hex(v), 16, "0"))), "")


def fingerprint(documents: DataFrame, text_col: str = "text", output: str = "fingerprint") -> DataFrame:
    """Add each row's fingerprint as an array of hashes. A column of the output's name is replaced."""
    return documents.withColumn(output, sketch(F.col(text_col)))


def with_next_row(rows: DataFrame, order_col: str, derived: dict[str, Column], carried: list[str],
                  rows_per_range: int = 2000, max_ranges: int = 10_000) -> DataFrame:
    """Add ``next_<name>`` for each carried column: its value in the next row by ``order_col``.

    ``derived`` names columns to compute first, from a row's own columns, once
    the rows are dealt out. No task sorts all rows: they are cut into ranges at
    quantiles of the order column, and the first row of each range is also sent
    to the range before, as the end of that range, and the first of all rows to
    the last range, so that the last row is followed by the first. Rows of one
    order value follow each other by their hash; nulls come first. A single row
    is its own next row.
    """
    columns = [F.col(f"`{name}`") for name in rows.columns]
    keyed = rows.select(*columns, F.coalesce(F.col(order_col).cast("bigint"), F.lit(-(2**63))).alias("_order"))
    ranges = max(1, min(max_ranges, keyed.count() // rows_per_range))
    cuts = keyed.agg(F.min("_order").alias("least"), F.percentile_approx(
        "_order", [i / ranges for i in range(ranges)], 10 * max_ranges).alias("cuts")).first()
    starts = sorted({cuts["least"] or 0, *(cuts["cuts"] or [])})
    array = F.lit(starts).cast("array<bigint>")
    steps = F.lit([2**i for i in reversed(range(len(starts).bit_length()))])
    # binary search for the number of range starts that are not above the row's value
    own = F.aggregate(steps, F.lit(0), lambda found, step: F.when(
        (found + step <= len(starts)) & (F.get(array, found + step - 1) <= F.col("_order")), found + step)
        .otherwise(found))
    before = F.when(F.col("_range") == 1, len(starts)).otherwise(F.col("_range") - 1)
    places = F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("end")),
                     F.struct(before.alias("range"), F.lit(True).alias("end")))
    starts_range = F.get(array, F.col("_range") - 1) == F.col("_order")
    dealt = keyed.withColumn("_range", own) \
        .withColumn("_place", F.explode(F.when(starts_range, places).otherwise(F.slice(places, 1, 1)))) \
        .withColumn("_range", F.col("_place.range")).withColumn("_end", F.col("_place.end")).drop("_place") \
        .withColumn("_tie", F.xxhash64(*columns)) \
        .repartition("_range").withColumns(derived)
    ordered = Window.partitionBy("_range").orderBy("_end", "_order", "_tie")
    following = F.lead(F.struct(*[F.col(name) for name in carried])).over(ordered)
    return dealt.withColumn("_next", following).where(~F.col("_end")) \
        .withColumns({f"next_{name}": F.col(f"_next.{name}") for name in carried}) \
        .drop("_order", "_range", "_end", "_tie", "_next")
