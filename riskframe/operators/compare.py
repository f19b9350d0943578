"""Batch comparison: overall and per-dimension differences, top movers and drift alerts.

Both batches are unioned with side flags and aggregated once, so values
present on only one side need no outer join, and a batch compared with itself
gives zero differences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.verdicts import FRAUD, GENUINE, SUSPICIOUS
from riskframe.operators.report import DEFAULT_DIMENSIONS

COMPARE_DIMENSIONS = ("month",) + DEFAULT_DIMENSIONS


def _sides(base: DataFrame, new: DataFrame, cols: list[str]) -> DataFrame:
    def side(df: DataFrame, b: bool, n: bool) -> DataFrame:
        return df.select(F.lit(b).alias("__base"), F.lit(n).alias("__new"), *[
            (F.col(f"`{c}`") if c in df.columns else F.lit(None)).cast("string" if c != "fraud_label" else "int").alias(c)
            for c in cols])
    return side(base, True, False).unionByName(side(new, False, True))


def rate_pct(fraud: Column, total: Column) -> Column:
    """100 x fraud / total, 4 places half even; 0 when total is 0."""
    return F.coalesce(F.bround(F.try_divide(fraud.cast("double") * 1e6, total.cast("double")), 0) / 1e4, F.lit(0.0))


def pct_change(base: Column, new: Column) -> tuple[Column, Column]:
    """(new - base) / |base| x 100 to 2 places; 0 when both are 0; NULL with from_zero when base is 0."""
    b, n = base.cast("double"), new.cast("double")
    change = F.when(b != 0, F.bround((n - b) * 100.0 / F.abs(b), 2)).when(n == 0, F.lit(0.0))
    return change, (b == 0) & (n != 0)


def compare_overall(base: DataFrame, new: DataFrame) -> DataFrame:
    """Five metrics of two labelled batches: base, new, difference and percent change."""
    u = _sides(base, new, ["fraud_label"])
    lab = F.col("fraud_label")
    a = u.agg(*[F.count_if(F.col(f"__{s}") & cond).alias(f"{s}_{m}")
                for s in ("base", "new")
                for m, cond in (("total", F.lit(True)), ("fraud", lab == FRAUD), ("suspicious", lab == SUSPICIOUS),
                                ("genuine", lab == GENUINE))])
    items = [F.struct(F.lit(m).alias("metric"), F.col(f"base_{m}").cast("double").alias("base"),
                      F.col(f"new_{m}").cast("double").alias("new")) for m in ("total", "fraud", "suspicious", "genuine")]
    items.append(F.struct(F.lit("fraud_rate_pct").alias("metric"),
                          rate_pct(F.col("base_fraud"), F.col("base_total")).alias("base"),
                          rate_pct(F.col("new_fraud"), F.col("new_total")).alias("new")))
    rows = a.select(F.explode(F.array(*items)).alias("r")).select("r.*")
    diff = F.when(F.col("metric") == "fraud_rate_pct", F.bround(F.col("new") - F.col("base"), 4)).otherwise(
        F.col("new") - F.col("base"))
    change, from_zero = pct_change(F.col("base"), F.col("new"))
    return rows.select("metric", "base", "new", diff.alias("diff"), change.alias("pct_change"),
                       from_zero.alias("from_zero"))


def with_month(df: DataFrame, time_col: str = "txn_time") -> DataFrame:
    return df.withColumn("month", F.date_format(F.col(time_col), "yyyy-MM"))


def compare_dimensions(base: DataFrame, new: DataFrame, dimensions: tuple[str, ...] = COMPARE_DIMENSIONS) -> DataFrame:
    """Per dimension and value present in either batch (NULL a value of its own): both sides and differences."""
    base, new = with_month(base), with_month(new)
    dims = [d for d in dimensions if d in base.columns or d in new.columns]
    u = _sides(base, new, dims + ["fraud_label"])
    items = F.explode(F.array(*[F.struct(F.lit(i).alias("__i"), F.lit(d).alias("dimension"), F.col(d).alias("value"))
                                for i, d in enumerate(dims)]))
    long = u.select("__base", "__new", "fraud_label", items.alias("d")).select("__base", "__new", "fraud_label", "d.*")
    fraud = F.col("fraud_label") == FRAUD
    a = long.groupBy("__i", "dimension", "value").agg(
        F.count_if("__base").alias("base_total"), F.count_if(F.col("__base") & fraud).alias("base_fraud"),
        F.count_if("__new").alias("new_total"), F.count_if(F.col("__new") & fraud).alias("new_fraud"))
    br, nr = rate_pct(F.col("base_fraud"), F.col("base_total")), rate_pct(F.col("new_fraud"), F.col("new_total"))
    change, from_zero = pct_change(F.col("base_fraud"), F.col("new_fraud"))
    return a.select(
        "dimension", "value", "base_total", "base_fraud", br.alias("base_rate_pct"), "new_total", "new_fraud",
        nr.alias("new_rate_pct"), (F.col("new_total") - F.col("base_total")).alias("total_diff"),
        (F.col("new_fraud") - F.col("base_fraud")).alias("fraud_diff"), F.bround(nr - br, 4).alias("rate_diff"),
        change.alias("fraud_pct_change"), from_zero.alias("from_zero"), "__i",
    ).orderBy("__i", F.col("value").asc_nulls_last()).drop("__i")


def top_movers(diffs: DataFrame, rising_n: int = 5, falling_n: int = 3) -> DataFrame:
    """Per dimension: the values whose frauds rose most and those that fell most (ties by value, NULL last)."""
    cols = ["dimension", "value", "base_fraud", "new_fraud", "fraud_diff", "rate_diff"]
    up = diffs.where(F.col("fraud_diff") > 0).withColumn("direction", F.lit("rising"))
    down = diffs.where(F.col("fraud_diff") < 0).withColumn("direction", F.lit("falling"))
    w_up = Window.partitionBy("dimension").orderBy(F.col("fraud_diff").desc(), F.col("value").asc_nulls_last())
    w_down = Window.partitionBy("dimension").orderBy(F.col("fraud_diff").asc(), F.col("value").asc_nulls_last())
    up = up.withColumn("rank", F.row_number().over(w_up)).where(F.col("rank") <= rising_n)
    down = down.withColumn("rank", F.row_number().over(w_down)).where(F.col("rank") <= falling_n)
    return up.unionByName(down).select("dimension", "direction", F.col("rank").cast("int").alias("rank"),
                                       *cols[1:]).orderBy("dimension", "direction", "rank")


def drift_alerts(overall: DataFrame, movers: DataFrame, green_pp: float = 0.1, amber_pp: float = 0.5,
                 trend_pp: float = 0.3, min_riser_frauds: int = 3) -> DataFrame:
    """Level and direction of the overall rate change, plus each dimension's top riser with enough frauds."""
    pp = F.col("diff")
    level = F.when(F.abs(pp) < green_pp, "green").when(F.abs(pp) < amber_pp, "amber").otherwise("red")
    trend = F.when(pp > trend_pp, "rising").when(pp < -trend_pp, "falling").otherwise("stable")
    head = overall.where(F.col("metric") == "fraud_rate_pct").select(
        F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("value"), level.alias("level"),
        trend.alias("trend"), pp.alias("rate_change_pp"), F.lit(None).cast("bigint").alias("fraud_diff"))
    risers = movers.where((F.col("direction") == "rising") & (F.col("rank") == 1) &
                          (F.col("fraud_diff") >= min_riser_frauds)).select(
        F.col("dimension").alias("scope"), "value", F.lit(None).cast("string").alias("level"),
        F.lit(None).cast("string").alias("trend"), F.col("rate_diff").alias("rate_change_pp"),
        F.col("fraud_diff").cast("bigint").alias("fraud_diff"))
    return head.unionByName(risers)
