"""The shared front of every job: cleaned and labelled transactions from raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.clean import clean_transactions
from riskframe.operators.label import label_transactions
from riskframe.session import work_dir
from riskframe.sources.tables import BLACKLIST_RAW, CARD_TXNS, CHARGEBACK_RAW, read_table


def cleaned_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """card_txns cleaned with the default settings."""
    return clean_transactions(read_table(spark, data_dir, CARD_TXNS))


def labelled_set(spark: SparkSession, data_dir: str, keep_evidence: bool = False) -> DataFrame:
    """The labelled set: cleaned card_txns labelled from chargeback_raw and blacklist_raw."""
    return label_transactions(cleaned_set(spark, data_dir), read_table(spark, data_dir, CHARGEBACK_RAW),
                              read_table(spark, data_dir, BLACKLIST_RAW), keep_evidence=keep_evidence)


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    Jobs that derive several outputs from one intermediate table use it, so
    the table is computed once, its lineage is cut, and a lost executor
    costs a re-read instead of a recomputation from the raw uploads.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
