"""Bursts of transactions on one card, found while the uploads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.text import clean_text
from riskframe.functions.timeparse import parse_time

BURST_SCHEMA = "card_no string, first_time timestamp_ntz, last_time timestamp_ntz, txn_count bigint"


def distinct_transactions(uploads: DataFrame) -> DataFrame:
    """A stream of raw uploads as transactions with a card and a time, re-sent lines left out."""
    return (uploads.select(clean_text(F.col("card_no")).alias("card_no"), parse_time(F.col("txn_time")).alias("txn_time"), "txn_id")
            .where(F.col("card_no").isNotNull() & F.col("txn_time").isNotNull())
            .dropDuplicates(["card_no", "txn_time", "txn_id"]))


def bursts(transactions: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Runs of at least two transactions of a card, each at most ``gap_seconds`` after the one before.

    A session ends before its gap has fully passed, so half a second more keeps
    a transaction that comes exactly then; times are whole seconds.
    """
    session = F.session_window("txn_time", f"{gap_seconds} seconds 500 milliseconds")
    return (transactions.groupBy(session, "card_no")
            .agg(F.min("txn_time").alias("first_time"), F.max("txn_time").alias("last_time"), F.count("*").alias("txn_count"))
            .where(F.col("txn_count") > 1).select("card_no", "first_time", "last_time", "txn_count"))


def follow_bursts(uploads: DataFrame, out_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Take in all uploads that have arrived since the last call and return the bursts known now.

    ``uploads`` is a stream. Two streams run one after the other: the first
    adds new transactions to a table, the second keeps the bursts of that table
    up to date. No transaction is too late, so both keep their state; their
    checkpoints lie in ``out_dir``, which a later call with the same folder
    continues.
    """
    spark: SparkSession = uploads.sparkSession
    seen, found = f"{out_dir}/transactions", f"{out_dir}/bursts"
    new = distinct_transactions(uploads)
    new.writeStream.format("parquet").option("path", seen).option("checkpointLocation", f"{out_dir}/_seen") \
        .trigger(availableNow=True).start().awaitTermination()
    spark.createDataFrame([], BURST_SCHEMA).write.mode("ignore").parquet(found)

    def keep(batch: DataFrame, _: int) -> None:
        batch.write.mode("overwrite").parquet(found)

    bursts(spark.readStream.schema(new.schema).parquet(seen), gap_seconds).writeStream.outputMode("complete") \
        .option("checkpointLocation", f"{out_dir}/_bursts").foreachBatch(keep) \
        .trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(BURST_SCHEMA).parquet(found)
