"""Drift of feature values between batches, from summaries that are kept per batch.

A numeric feature's summary is a quantile sketch, a categorical one's its count
of rows per value. Both are small and final once a batch is complete: a new
batch is compared with the summaries of the one before it, whose rows are not
read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.text import to_number

NUMERIC_FEATURES = ("txn_amount", "risk_score", "installment", "cashback")
CATEGORICAL_FEATURES = ("channel", "mcc", "province", "city", "txn_type", "acquirer_bank")
#: Sketches of this size place a value within 0.3% of its rank.
SKETCH_SIZE = 2000
#: Two sketches are compared by their values at so many even ranks, each of which stands for an equal share of rows.
COMPARED_RANKS = 1000


def numeric_summaries(rows: DataFrame, features: tuple[str, ...] = NUMERIC_FEATURES, batch_col: str = "batch_id") -> DataFrame:
    """Per batch and numeric feature: how many finite numbers it has, and their quantile sketch."""
    def number(name: str) -> Column:
        value = to_number(F.col(name)) if rows.schema[name].dataType.simpleString() == "string" else F.col(name).cast("double")
        return F.when(F.abs(value) < float("inf"), value)  # NaN counts as greater than infinity

    values = rows.select(batch_col, *[number(name).alias(name) for name in features])
    wide = values.groupBy(batch_col).agg(*[F.struct(
        F.lit(name).alias("feature"), F.count(name).alias("n"),
        F.kll_sketch_agg_double(name, SKETCH_SIZE).alias("sketch")).alias(name) for name in features])
    return wide.select(batch_col, F.explode(F.array(*features)).alias("s")).select(batch_col, "s.*")


def value_counts(rows: DataFrame, features: tuple[str, ...] = CATEGORICAL_FEATURES, batch_col: str = "batch_id") -> DataFrame:
    """Per batch and categorical feature: the rows of each value, NULL included."""
    pairs = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).cast("string").alias("value")) for name in features])
    return rows.select(batch_col, F.explode(pairs).alias("v")).groupBy(batch_col, "v.feature", "v.value") \
        .agg(F.count("*").alias("n"))


def numeric_drift(summaries: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """The largest difference between the value distributions of each batch and the one before it."""
    before = Window.partitionBy("feature").orderBy(batch_col)
    pairs = summaries.withColumns({"old_n": F.lag("n").over(before), "old": F.lag("sketch").over(before)}).where("old is not null")
    ranks = F.array(*[F.lit(i / COMPARED_RANKS) for i in range(1, COMPARED_RANKS + 1)])

    def shares(sketch: str, sign: int) -> Column:
        """The sketch's values, each with the share of rows that it stands for."""
        return F.transform(F.kll_sketch_get_quantile_double(sketch, ranks),
                           lambda value: F.struct(value.alias("value"), F.lit(sign / COMPARED_RANKS).alias("share")))

    up_to = Window.partitionBy(batch_col, "feature").orderBy("value")
    distances = pairs.where((F.col("n") > 0) & (F.col("old_n") > 0)) \
        .select(batch_col, "feature", F.explode(F.concat(shares("sketch", 1), shares("old", -1))).alias("s")) \
        .groupBy(batch_col, "feature", "s.value").agg(F.sum("s.share").alias("gap")) \
        .withColumn("gap", F.sum("gap").over(up_to)).groupBy(batch_col, "feature").agg(F.max(F.abs("gap")).alias("distance"))
    return pairs.join(distances, [batch_col, "feature"], "left").select(
        batch_col, "feature", F.col("n").alias("value_count"), F.col("old_n").alias("previous_count"), "distance")


def categorical_drift(counts: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Half the sum of the differences between the values' shares in each batch and in the one before it."""
    sizes = counts.groupBy(batch_col, "feature").agg(F.sum("n").alias("size"))
    order = Window.partitionBy("feature").orderBy(batch_col)
    sizes = sizes.withColumns({"following": F.lead(batch_col).over(order), "old_size": F.lag("size").over(order)})
    share = F.col("n") / F.col("size")
    sides = F.array(F.struct(F.col(batch_col).alias("batch"), share.alias("share")),
                    F.struct(F.col("following").alias("batch"), (-share).alias("share")))
    gaps = counts.join(sizes, [batch_col, "feature"]).select("feature", "value", F.explode(sides).alias("s")) \
        .groupBy(F.col("s.batch").alias(batch_col), "feature", "value").agg(F.sum("s.share").alias("gap")) \
        .groupBy(batch_col, "feature").agg((F.sum(F.abs("gap")) / 2).alias("distance"))
    return sizes.where("old_size is not null").join(gaps, [batch_col, "feature"]).select(
        batch_col, "feature", F.col("size").alias("value_count"), F.col("old_size").alias("previous_count"), "distance")


def drift_between_batches(summaries: DataFrame, counts: DataFrame, alert_above: float = 0.1, batch_col: str = "batch_id") -> DataFrame:
    """Both kinds of features together, with an alert where a distance exceeds ``alert_above``.

    The first batch has none before it and gives no rows; a feature without
    values in one of two batches has no distance and no alert.
    """
    return numeric_drift(summaries, batch_col).unionByName(categorical_drift(counts, batch_col)) \
        .withColumn("alert", F.coalesce(F.col("distance") > alert_above, F.lit(False)))
