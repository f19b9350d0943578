"""Investigations over a folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import investigate as ops
from riskframe.plans.base import labelled_set, materialise
from riskframe.plans.labelling import import_all_transactions
from riskframe.session import scratch_dir


def compromise_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants where card data was probably stolen."""
    rows = labelled_set(spark, data_dir).select("card_no", "merchant_id", "txn_time", "fraud_label")
    with scratch_dir(spark, "card_uses") as scratch:  # read three times, and gone with its card numbers afterwards
        rows.write.parquet(scratch)
        return materialise(ops.compromise_points(spark.read.parquet(scratch)), "compromise_points")


def resent_line_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent lines that deduplication drops although they say something else."""
    return ops.resent_line_conflicts(import_all_transactions(spark, data_dir).data)
