"""What chargebacks and reviews settled later: rule quality, label maturity and updated labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.text import ratio
from riskframe.functions.timeparse import parse_time
from riskframe.functions.verdicts import FRAUD, GENUINE, manual_verdict, rule_tokens
from riskframe.operators.label import chargeback_verdicts, join_chargebacks, resolve_labels


def rule_performance(cleaned: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Per rule code: transactions it hit, how many are settled, its frauds, precision and recall.

    A transaction is settled by its chargeback verdict, else by a manual review
    that found fraud or none. Every transaction also counts once under no code,
    which gives all frauds, the base of recall, in the same pass.
    """
    reviewed = manual_verdict(F.col("manual_result"))
    outcome = F.coalesce(F.col("chargeback_verdict"), F.when(reviewed.isin(FRAUD, GENUINE), reviewed))
    codes = F.array_distinct(F.filter(rule_tokens(F.col("rule_hit")), lambda code: code != ""))
    codes = F.concat(F.coalesce(codes, F.array().cast("array<string>")), F.array(F.lit(None).cast("string")))
    hits = join_chargebacks(cleaned, chargebacks).select(F.explode(codes).alias("rule"), outcome.alias("outcome"))
    per_rule = hits.groupBy("rule").agg(F.count("*").alias("hits"), F.count("outcome").alias("settled"),
                                        F.count_if(F.col("outcome") == FRAUD).alias("frauds"))
    all_frauds = F.max(F.when(F.col("rule").isNull(), F.col("frauds"))).over(Window.partitionBy())
    return per_rule.withColumn("all_frauds", all_frauds).where(F.col("rule").isNotNull()) \
        .select("rule", "hits", "settled", "frauds", ratio(F.col("frauds"), F.col("settled")).alias("precision"),
                ratio(F.col("frauds"), F.col("all_frauds")).alias("recall"))


def label_maturity(cleaned: DataFrame, chargebacks: DataFrame, days: tuple[int, ...] = (15, 30, 45, 60)) -> DataFrame:
    """Per month of the transactions and number of days: the share of its frauds that was known by then."""
    known = chargeback_verdicts(chargebacks).withColumn("known_at", parse_time(F.col("chargeback_time"))) \
        .where((F.col("verdict") == FRAUD) & F.col("known_at").isNotNull() & F.col("txn_id").isNotNull()) \
        .groupBy(F.col("txn_id").alias("charged")).agg(F.min("known_at").alias("known_at"))
    delay = F.timestamp_diff("MICROSECOND", F.col("txn_time"), F.col("known_at"))
    months = cleaned.join(known, F.col("txn_id") == F.col("charged")) \
        .groupBy(F.date_format("txn_time", "yyyy-MM").alias("month")) \
        .agg(F.count("*").alias("all_frauds"), *[F.count_if(delay <= d * 86_400_000_000).alias(f"by_{d}") for d in days])
    rows = F.explode(F.array(*[F.struct(F.lit(d).alias("days"), F.col(f"by_{d}").alias("known_frauds")) for d in days]))
    return months.select("month", "all_frauds", rows.alias("r")) \
        .select("month", "r.days", "r.known_frauds", "all_frauds",
                ratio(F.col("r.known_frauds"), F.col("all_frauds")).alias("share"))


def relabel(stored: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """The rows of a labelled set whose chargeback verdict is another one by all chargebacks known now.

    ``stored`` has kept its evidence; only the chargeback verdicts are looked up
    again. Every such row also changes its label or source: a verdict goes before all
    other evidence. The rows keep the stored columns, with the new verdict, label and
    source; the labels that they had are added as old_label and old_source.
    """
    old = stored.withColumnsRenamed({"fraud_label": "old_label", "label_source": "old_source",
                                     "chargeback_verdict": "__old_verdict"})
    changed = join_chargebacks(old, chargebacks).where(~F.col("__old_verdict").eqNullSafe(F.col("chargeback_verdict")))
    return resolve_labels(changed).select(*stored.columns, "old_label", "old_source")
