"""Labelling: evidence from chargebacks, manual review, rule hits and the blacklist, and its resolution.

Chargebacks are reduced to one verdict per transaction id before joining, so
the join never multiplies rows. Spark picks each lookup's join from real sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.verdicts import (
    FRAUD, GENUINE, HIGH_RISK_RULES, SUSPICIOUS, UNKNOWN, chargeback_verdict, manual_verdict, rule_verdict,
)

# Blacklist entity types (lower-cased, untrimmed) and the transaction column each is matched against.
BLACKLIST_TARGETS = {"card": "card_no", "phone": "phone", "id_card": "id_card", "merchant": "merchant_id"}

EVIDENCE_COLUMNS = ("chargeback_verdict", "manual_verdict", "rule_verdict", "blacklist_hit")


def chargeback_verdicts(chargebacks: DataFrame, result_col: str = "chargeback_result") -> DataFrame:
    """Chargeback rows with their verdict: 1 fraud, 0 genuine, NULL unknown."""
    return chargebacks.withColumn("verdict", chargeback_verdict(F.col(result_col)))


def last_chargeback_verdict(chargebacks: DataFrame, key: str = "txn_id", order_by: str = "row_id") -> DataFrame:
    """The last non-NULL verdict per transaction id in file order (one row per id)."""
    v = chargeback_verdicts(chargebacks).where(F.col("verdict").isNotNull() & F.col(key).isNotNull())
    return v.groupBy(key).agg(F.max_by("verdict", order_by).cast("int").alias("chargeback_verdict"))


def join_chargebacks(txns: DataFrame, chargebacks: DataFrame, key: str = "txn_id", order_by: str = "row_id") -> DataFrame:
    """Each transaction with the last non-NULL chargeback verdict for its exact id, or NULL."""
    last = last_chargeback_verdict(chargebacks, key, order_by).withColumnRenamed(key, "__cb_key")
    return txns.join(last, F.col(key) == F.col("__cb_key"), "left").drop("__cb_key")


def blacklist_entries(blacklist: DataFrame, targets: dict[str, str] = BLACKLIST_TARGETS) -> DataFrame:
    """Distinct (lower-cased type, exact value) pairs of the types that are matched."""
    t = F.lower(F.col("entity_type"))
    return (blacklist.select(t.alias("entity_type"), F.col("entity_value"))
            .where(F.col("entity_type").isin(*targets) & F.col("entity_value").isNotNull())
            .distinct())


def blacklist_hit(txns: DataFrame, blacklist: DataFrame, targets: dict[str, str] = BLACKLIST_TARGETS,
                  hit_column: str = "blacklist_hit") -> DataFrame:
    """Add ``hit_column``: true when the card, phone, id card or merchant of the row is listed.

    Types compare lower-cased but untrimmed, values exactly; NULL never
    matches; device entries, list times and risk levels play no part.
    """
    present = {t: c for t, c in targets.items() if c in txns.columns}
    if not present:
        return txns.withColumn(hit_column, F.lit(False))
    entries = blacklist_entries(blacklist, present)
    out = txns
    flags = []
    for t, c in present.items():
        one = entries.where(F.col("entity_type") == t).select(
            F.col("entity_value").alias(f"__bl_{t}"), F.lit(True).alias(f"__hit_{t}"))
        out = out.join(one, F.col(c) == F.col(f"__bl_{t}"), "left").drop(f"__bl_{t}")
        flags.append(F.coalesce(F.col(f"__hit_{t}"), F.lit(False)))
    hit = flags[0]
    for f in flags[1:]:
        hit = hit | f
    return out.withColumn(hit_column, hit).drop(*[f"__hit_{t}" for t in present])


def add_evidence(txns: DataFrame, chargebacks: DataFrame | None, blacklist: DataFrame | None,
                 high_risk_rules: tuple[str, ...] = HIGH_RISK_RULES) -> DataFrame:
    """The four evidence columns; an absent input or column gives NULL (false for the blacklist)."""
    out = txns
    if chargebacks is not None and "txn_id" in txns.columns:
        out = join_chargebacks(out, chargebacks)
    else:
        out = out.withColumn("chargeback_verdict", F.lit(None).cast("int"))
    out = out.withColumn("manual_verdict", manual_verdict(F.col("manual_result")) if "manual_result" in txns.columns
                         else F.lit(None).cast("int"))
    out = out.withColumn("rule_verdict", rule_verdict(F.col("rule_hit"), high_risk_rules) if "rule_hit" in txns.columns
                         else F.lit(None).cast("int"))
    if blacklist is not None:
        out = blacklist_hit(out, blacklist)
    else:
        out = out.withColumn("blacklist_hit", F.lit(False))
    return out


def resolve_labels(df: DataFrame, blacklist_as_fraud: bool = False, default_genuine: bool = True) -> DataFrame:
    """fraud_label and label_source from the evidence columns, in priority order.

    Chargeback, then manual, then rule verdict, then the blacklist (2, or 1
    with ``blacklist_as_fraud``), else 0 (or -1 without ``default_genuine``)
    with source ``unknown``.
    """
    cb, manual, rule, hit = (F.col(c) for c in EVIDENCE_COLUMNS)
    listed = F.when(hit, F.lit(FRAUD if blacklist_as_fraud else SUSPICIOUS))
    default = F.lit(GENUINE if default_genuine else UNKNOWN)
    label = F.coalesce(cb, manual, rule, listed, default).cast("int")
    source = (F.when(cb.isNotNull(), "chargeback").when(manual.isNotNull(), "manual")
              .when(rule.isNotNull(), "rule").when(hit, "blacklist").otherwise("unknown"))
    return df.withColumns({"fraud_label": label, "label_source": source})


def label_transactions(cleaned: DataFrame, chargebacks: DataFrame | None, blacklist: DataFrame | None,
                       high_risk_rules: tuple[str, ...] = HIGH_RISK_RULES, blacklist_as_fraud: bool = False,
                       default_genuine: bool = True, keep_evidence: bool = False) -> DataFrame:
    """The labelled set: every cleaned row and column plus fraud_label and label_source."""
    ev = add_evidence(cleaned, chargebacks, blacklist, high_risk_rules)
    out = resolve_labels(ev, blacklist_as_fraud, default_genuine)
    return out if keep_evidence else out.drop(*EVIDENCE_COLUMNS)


def _share(n: Column, total: Column) -> Column:
    return F.coalesce(F.try_divide(n.cast("double"), total.cast("double")), F.lit(0.0))


def label_summary(evidence: DataFrame) -> DataFrame:
    """Counters of the labelling job over a labelled set that kept its evidence columns.

    Evidence counts are taken before priority applies, so they overlap; rule
    and blacklist evidence share one counter.
    """
    lab = F.col("fraud_label")
    a = evidence.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(lab == GENUINE).alias("genuine"), F.count_if(lab == FRAUD).alias("fraud"),
        F.count_if(lab == SUSPICIOUS).alias("suspicious"), F.count_if(lab == UNKNOWN).alias("unknown"),
        F.count_if(F.col("chargeback_verdict").isNotNull()).alias("chargeback_evidence"),
        F.count_if(F.col("manual_verdict").isNotNull()).alias("manual_evidence"),
        F.count_if((F.col("rule_verdict") == SUSPICIOUS) | F.col("blacklist_hit")).alias("rule_evidence"),
    )
    t = F.col("total")
    return a.select(
        "total", "genuine", "fraud", "suspicious", "unknown",
        _share(F.col("genuine"), t).alias("genuine_share"), _share(F.col("fraud"), t).alias("fraud_share"),
        _share(F.col("suspicious"), t).alias("suspicious_share"), _share(F.col("unknown"), t).alias("unknown_share"),
        F.try_divide(F.col("genuine").cast("double"), F.col("fraud").cast("double")).alias("genuine_fraud_ratio"),
        "chargeback_evidence", "manual_evidence", "rule_evidence",
    )


def label_source_counts(labelled: DataFrame) -> DataFrame:
    """Rows per winning label source, largest first, ties by source name."""
    return (labelled.groupBy("label_source").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy(F.col("rows").desc(), F.col("label_source")))
