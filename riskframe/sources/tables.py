"""Reading the raw upload tables of a batch from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CARD_TXNS = "card_txns"
LEGACY_TXNS = "legacy_txns"
CHARGEBACK_RAW = "chargeback_raw"
BLACKLIST_RAW = "blacklist_raw"
BATCH_RUNS = "batch_runs"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A typed Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(data_dir, name))
