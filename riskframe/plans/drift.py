"""Feature drift between monthly uploads, with summaries that are stored per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import drift as ops
from riskframe.plans.base import cleaned_set, materialise
from riskframe.session import work_dir


def store_summaries(cleaned: DataFrame, store: str) -> None:
    """Summarise the batches of ``cleaned`` into the folder ``store``; summaries of other batches stay as they are."""
    features = materialise(cleaned.select("batch_id", *ops.NUMERIC_FEATURES, *ops.CATEGORICAL_FEATURES), "features")
    for name, table in (("numeric", ops.numeric_summaries(features)), ("categorical", ops.value_counts(features))):
        table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{store}/{name}")


def stored_drift(spark: SparkSession, store: str) -> DataFrame:
    """Drift between all consecutive batches whose summaries ``store`` holds."""
    numeric = spark.read.schema("feature string, n bigint, sketch binary, batch_id string").parquet(f"{store}/numeric")
    counts = spark.read.schema("feature string, value string, n bigint, batch_id string").parquet(f"{store}/categorical")
    return ops.drift_between_batches(numeric, counts)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each modelling feature's values shifted from one monthly upload to the next."""
    store = work_dir(spark, "feature_summaries")
    store_summaries(cleaned_set(spark, data_dir), store)
    return stored_drift(spark, store)
