"""Investigations over whole uploads: where card data was stolen, and what re-sent lines changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.amount import parse_amount
from riskframe.functions.text import clean_text
from riskframe.functions.timeparse import parse_time
from riskframe.functions.verdicts import FRAUD


def compromise_points(labelled: DataFrame, days: int = 30) -> DataFrame:
    """Merchants that cards used in the ``days`` before their first fraud, and how much more often than chance.

    One row per merchant with an exposed victim: ``exposed_victims``,
    ``all_cards`` (that ever used it), ``victim_share`` of these, and ``lift``:
    that share over the share of victims among all cards. However often a card uses
    a merchant, it counts once. The totals are read first, in a job of their own.
    """
    used = labelled.where("card_no is not null").select("card_no", "merchant_id", "txn_time", "fraud_label")
    first = used.groupBy("card_no").agg(F.min(F.when(F.col("fraud_label") == FRAUD, F.col("txn_time"))).alias("first_fraud"))
    totals = first.agg(F.count("first_fraud").alias("victims"), F.count("*").alias("cards")).first()
    base = totals["victims"] / totals["cards"] if totals["victims"] else None
    start = F.col("first_fraud") - F.make_dt_interval(hours=F.lit(24 * days))
    exposed = (F.col("txn_time") >= start) & (F.col("txn_time") < F.col("first_fraud"))
    per_merchant = used.where("merchant_id is not null").join(first.where("first_fraud is not null"), "card_no", "left") \
        .groupBy("merchant_id", "card_no").agg(F.bool_or(F.coalesce(exposed, F.lit(False))).alias("exposed")) \
        .groupBy("merchant_id").agg(F.count_if("exposed").alias("exposed_victims"), F.count("*").alias("all_cards"))
    share = F.col("exposed_victims") / F.col("all_cards")
    return per_merchant.where("exposed_victims > 0").select(
        "merchant_id", "exposed_victims", "all_cards", share.alias("victim_share"), (share / F.lit(base)).alias("lift"))


def resent_line_conflicts(union: DataFrame, order_by: str = "_ord") -> DataFrame:
    """Later lines of a transaction id that differ in card, time or amount from its first, which deduplication keeps.

    ``union`` has the conformed uploads with ``source_table``. Values are compared
    as the cleaning job reads them, so another spelling is no difference; ids are
    compared as they came, and all lines without one form a group.
    """
    lines = union.select(order_by, "source_table", "row_id", "txn_id", clean_text(F.col("card_no")).alias("card"),
                         parse_time(F.col("txn_time")).alias("time"), parse_amount(F.col("txn_amount")).alias("amount"))
    kept = lines.groupBy("txn_id").agg(
        F.count("*").alias("copies"),
        F.min(F.struct(order_by, "source_table", "row_id", "card", "time", "amount")).alias("kept")) \
        .where("copies > 1").select(F.col("txn_id").alias("kept_id"), "kept")
    card, time, amount = (~F.col(c).eqNullSafe(F.col(f"kept.{c}")) for c in ("card", "time", "amount"))
    return lines.join(kept, F.col("txn_id").eqNullSafe(F.col("kept_id"))) \
        .where((F.col(order_by) > F.col(f"kept.{order_by}")) & (card | time | amount)) \
        .select("source_table", "row_id", "txn_id", F.col("kept.source_table").alias("kept_table"),
                F.col("kept.row_id").alias("kept_row_id"), card.alias("card_differs"), time.alias("time_differs"),
                F.col("kept.amount").alias("kept_amount"), F.col("amount").alias("dropped_amount"))
