"""Batch comparison queries: two upload batches of the labelled set, and the comparison job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import compare as ops
from riskframe.plans.base import labelled_set, materialise
from riskframe.session import work_dir

BASE_BATCH, NEW_BATCH = "B2024-07", "B2024-08"


def batches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lab = labelled_set(spark, data_dir)
    return lab.where(F.col("batch_id") == BASE_BATCH), lab.where(F.col("batch_id") == NEW_BATCH)


def compare_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and fraud rate of batch B2024-07 against B2024-08."""
    return ops.compare_overall(*batches(spark, data_dir))


def compare_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and dimension value: both batches' rows, frauds and rates, and their differences."""
    return ops.compare_dimensions(*batches(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dimension, the values whose frauds rose and fell most between the batches."""
    return ops.top_movers(ops.compare_dimensions(*batches(spark, data_dir)))


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level and direction of the rate change, plus each dimension's top riser."""
    base, new = batches(spark, data_dir)
    return ops.drift_alerts(ops.compare_overall(base, new), ops.top_movers(ops.compare_dimensions(base, new)))


def run_compare_job(base: DataFrame, new: DataFrame, out_dir: str) -> DataFrame:
    """Write the overall comparison, dimension differences, movers and alerts; return the alerts."""
    spark = base.sparkSession
    ops.compare_overall(base, new).write.mode("overwrite").parquet(f"{out_dir}/overall")
    ops.compare_dimensions(base, new).write.mode("overwrite").parquet(f"{out_dir}/dimensions")
    overall = spark.read.parquet(f"{out_dir}/overall")
    movers = ops.top_movers(spark.read.parquet(f"{out_dir}/dimensions"))
    movers.write.mode("overwrite").parquet(f"{out_dir}/top_movers")
    ops.drift_alerts(overall, spark.read.parquet(f"{out_dir}/top_movers")).write.mode("overwrite").parquet(
        f"{out_dir}/drift_alerts")
    return spark.read.parquet(f"{out_dir}/drift_alerts")


def compare_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison job between batches B2024-07 and B2024-08; returns the drift alerts.

    The two batches are labelled once and written, and every output reads them.
    """
    lab = materialise(labelled_set(spark, data_dir).where(F.col("batch_id").isin(BASE_BATCH, NEW_BATCH)), "compare_input")
    base, new = lab.where(F.col("batch_id") == BASE_BATCH), lab.where(F.col("batch_id") == NEW_BATCH)
    return run_compare_job(base, new, work_dir(spark, "compare"))
