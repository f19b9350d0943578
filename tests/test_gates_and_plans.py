"""Gate decisions on built inputs, and plan shapes of the main jobs."""
from riskframe.plans.base import labelled_set


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_is_an_aggregation_not_a_window(spark, small_dir):
    from riskframe.operators.clean import dedup_first
    plan = _plan(dedup_first(spark.read.parquet(f"{small_dir}/card_txns.parquet")))
    assert "Window" not in plan
    assert "partial_min" in plan


def test_split_rank_windows_include_the_hash_bucket(spark, small_dir):
    from riskframe.operators.split import split_stratified
    plan = _plan(split_stratified(labelled_set(spark, small_dir)))
    row_number_windows = [line for line in plan.splitlines() if "row_number()" in line]
    assert row_number_windows and all("__bucket" in line for line in row_number_windows)


def test_scans_read_only_the_columns_a_report_needs(spark, small_dir):
    from riskframe.operators.report import monthly_trend
    plan = _plan(monthly_trend(labelled_set(spark, small_dir)))
    scans = [line for line in plan.splitlines() if "card_txns.parquet" in line and "FileScan" in line]
    assert scans and not any("address" in line or "email" in line for line in scans)
