"""Queries about what became known later: rule quality, label maturity, late chargebacks, literal rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.amount import parse_amount_literally
from riskframe.operators import outcomes as ops
from riskframe.operators.clean import clean_transactions
from riskframe.operators.label import label_transactions, resolve_labels
from riskframe.plans.base import cleaned_set, labelled_set
from riskframe.session import scratch_dir, work_dir
from riskframe.sources.tables import BLACKLIST_RAW, CARD_TXNS, CHARGEBACK_RAW, read_table

#: Chargeback files from this name on arrive after the labels were delivered.
LATE_FROM = "chargeback_2024-10"


def rule_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, frauds, precision and recall of every risk rule."""
    return ops.rule_performance(cleaned_set(spark, data_dir), read_table(spark, data_dir, CHARGEBACK_RAW))


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of each month's frauds that was known 15, 30, 45 and 60 days after the transactions."""
    return ops.label_maturity(cleaned_set(spark, data_dir), read_table(spark, data_dir, CHARGEBACK_RAW))


def update_labels(spark: SparkSession, stored_path: str, chargebacks: DataFrame, partition: str = "batch_id",
                  row_key: str = "row_id") -> DataFrame:
    """Bring a stored labelled set up to date with all chargebacks known now; returns the rows that changed.

    The set lies in ``stored_path`` with its evidence, partitioned by
    ``partition``. Only partitions with changed labels are written anew, so a
    delivery that brings nothing new changes no file. The changed rows, with their
    old labels, are written first: if the job is lost between the two writes, it can be
    repeated.
    """
    stored = spark.read.parquet(stored_path)
    changes_path = work_dir(spark, "changed_labels")
    ops.relabel(stored, chargebacks).write.parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    touched = [row[0] for row in changes.select(partition).distinct().collect()]
    if touched:
        kept = F.col(partition).isin([value for value in touched if value is not None])
        if None in touched:
            kept = kept | F.col(partition).isNull()
        with scratch_dir(spark, "relabelled") as scratch:  # a folder can't be read and replaced at once
            same = stored.where(kept).join(changes.select(row_key), row_key, "left_anti")
            same.select(*stored.columns).unionByName(changes.select(*stored.columns)).write.parquet(f"{scratch}/rows")
            spark.read.schema(stored.schema).parquet(f"{scratch}/rows").write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(stored_path)
    return changes


def relabel_late_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose label or source changes once late chargebacks arrive.

    The labels delivered without them are stored first, and then updated in place.
    """
    stored = work_dir(spark, "delivered_labels")
    chargebacks = read_table(spark, data_dir, CHARGEBACK_RAW)
    label_transactions(cleaned_set(spark, data_dir), chargebacks.where(F.col("src_file") < LATE_FROM),
                       read_table(spark, data_dir, BLACKLIST_RAW), keep_evidence=True) \
        .write.partitionBy("batch_id").parquet(stored)
    return update_labels(spark, stored, chargebacks).select(
        "row_id", "txn_id", "old_label", "old_source", F.col("fraud_label").alias("new_label"),
        F.col("label_source").alias("new_source"))


def literal_rule_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose amount or label would differ if signs were read literally and no blacklist matched."""
    raw = read_table(spark, data_dir, CARD_TXNS)
    cleaned = clean_transactions(raw.withColumn("literal_amount", parse_amount_literally(F.col("txn_amount"))))
    ours = label_transactions(cleaned, read_table(spark, data_dir, CHARGEBACK_RAW), read_table(spark, data_dir, BLACKLIST_RAW),
                              keep_evidence=True)
    kept = ours.withColumnsRenamed({"fraud_label": "our_label", "label_source": "our_source"})
    both = resolve_labels(kept.withColumn("blacklist_hit", F.lit(False)))
    differs = (~F.col("txn_amount").eqNullSafe(F.col("literal_amount"))
               | (F.col("our_label") != F.col("fraud_label")) | (F.col("our_source") != F.col("label_source")))
    return both.where(differs).select(
        "row_id", F.col("txn_amount").alias("amount"), "literal_amount", F.col("our_label").alias("fraud_label"),
        F.col("fraud_label").alias("literal_label"), F.col("our_source").alias("label_source"),
        F.col("label_source").alias("literal_source"))
