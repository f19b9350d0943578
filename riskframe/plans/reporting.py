"""Report queries over the labelled set, and the report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators import report as ops
from riskframe.plans.base import labelled_set
from riskframe.operators.split import split_by_date
from riskframe.plans.splitting import TRAIN_END, VALID_END, date_split
from riskframe.session import work_dir
from riskframe.sources.files import dataset_manifest


def fraud_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core label counts and fraud rates."""
    return ops.fraud_metrics(labelled_set(spark, data_dir))


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of filled cells and distinct values per key column."""
    return ops.field_coverage(labelled_set(spark, data_dir))


def class_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: name, rows, share and weight relative to frauds."""
    return ops.class_imbalance(labelled_set(spark, data_dir))


def risky_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 categorical values with the most frauds among those with enough rows and rate."""
    return ops.risky_categories(labelled_set(spark, data_dir))


def numeric_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud against genuine per numeric feature, with exact medians."""
    return ops.numeric_effects(labelled_set(spark, data_dir))


def numeric_effects_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric effects with approximate medians."""
    return ops.numeric_effects(labelled_set(spark, data_dir), approx=True)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: label counts, rates and change in frauds."""
    return ops.monthly_trend(labelled_set(spark, data_dir))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: rows, frauds and fraud rate."""
    return ops.daily_trend(labelled_set(spark, data_dir))


def weekday_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekday, Monday first: rows, frauds and fraud rate."""
    return ops.weekday_trend(labelled_set(spark, data_dir))


def dimension_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business dimension and value: label counts, amount, rate, shares and band."""
    return ops.dimension_summary(labelled_set(spark, data_dir))


def risk_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline, elevated and top values per dimension."""
    return ops.risk_hotspots(ops.dimension_summary(labelled_set(spark, data_dir)))


def trend_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall fraud level and the latest month's surge or drop."""
    return ops.trend_alert(labelled_set(spark, data_dir))


def split_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core metrics for the whole set and each split of the date split."""
    return ops.split_comparison(labelled_set(spark, data_dir), date_split(spark, data_dir))


def run_report_job(labelled: DataFrame, splits: DataFrame | None, out_dir: str) -> DataFrame:
    """Write every report table of the labelled set (and the split comparison); return their manifest."""
    tables = {
        "fraud_metrics": ops.fraud_metrics(labelled), "field_coverage": ops.field_coverage(labelled),
        "class_imbalance": ops.class_imbalance(labelled), "risky_categories": ops.risky_categories(labelled),
        "numeric_effects": ops.numeric_effects(labelled), "monthly_trend": ops.monthly_trend(labelled),
        "daily_trend": ops.daily_trend(labelled), "weekday_trend": ops.weekday_trend(labelled),
        "trend_alert": ops.trend_alert(labelled),
    }
    summary = ops.dimension_summary(labelled)
    summary.write.mode("overwrite").parquet(f"{out_dir}/dimension_summary")
    written = labelled.sparkSession.read.parquet(f"{out_dir}/dimension_summary")
    tables["risk_hotspots"] = ops.risk_hotspots(written)
    if splits is not None:
        tables["split_comparison"] = ops.split_comparison(labelled, splits)
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    names = ["dimension_summary", *tables]
    return dataset_manifest(labelled.sparkSession, {n: f"{out_dir}/{n}" for n in names})


def report_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report job over the labelled set and its date split; returns the manifest of written tables."""
    labelled = labelled_set(spark, data_dir)
    out = work_dir(spark, "report")
    labelled.write.mode("overwrite").parquet(f"{out}/_labelled")
    hub = spark.read.parquet(f"{out}/_labelled")
    return run_report_job(hub, split_by_date(hub, TRAIN_END, VALID_END), out)
