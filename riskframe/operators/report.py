"""Reporting: fraud metrics, coverage, class balance, risky values, numeric effects,
trends, dimension summaries, hotspots and alerts.

Every report is one aggregation pass over the labelled set. Long tables over
several columns use an unpivot (explode of a literal array) followed by one
``groupBy``, so partial aggregation absorbs hot values. Per-dimension totals
are joined back from a table whose size is bounded by the number of
dimensions, never by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.text import ratio, strip_text, to_number
from riskframe.functions.verdicts import FRAUD, GENUINE, SUSPICIOUS, UNKNOWN

LABEL = "fraud_label"
DEFAULT_COVERAGE_COLUMNS = ("card_no", "txn_time", "txn_amount", "merchant_id", "txn_type", "channel")
DEFAULT_CATEGORICAL_FEATURES = ("txn_type", "channel", "merchant_id", "province", "city", "mcc", "currency",
                                "txn_result", "pos_entry_mode", "card_type", "issuer_bank", "acquirer_bank")
DEFAULT_NUMERIC_FEATURES = ("txn_amount", "risk_score", "installment", "cashback")
DEFAULT_DIMENSIONS = ("channel", "mcc", "province", "city", "txn_type", "acquirer_bank")
LABEL_NAMES = {GENUINE: "genuine", FRAUD: "fraud", SUSPICIOUS: "suspicious", UNKNOWN: "unknown"}


def _label(df: DataFrame) -> Column:
    return F.col(LABEL) if LABEL in df.columns else F.lit(UNKNOWN)


def label_counts(lab: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("total"), F.count_if(lab == GENUINE).alias("genuine"),
            F.count_if(lab == FRAUD).alias("fraud"), F.count_if(lab == SUSPICIOUS).alias("suspicious"),
            F.count_if(lab == UNKNOWN).alias("unknown")]


def _div_floor1(num: str, den: Column) -> Column:
    return F.col(num).cast("double") / F.greatest(den, F.lit(1)).cast("double")


def fraud_metrics(df: DataFrame) -> DataFrame:
    """Total and label counts, fraud rate over all and over labelled rows, genuine per fraud, labelled share."""
    a = df.agg(*label_counts(_label(df)))
    labelled = F.col("genuine") + F.col("fraud") + F.col("suspicious")
    return a.select(
        "total", "genuine", "fraud", "suspicious", "unknown",
        _div_floor1("fraud", F.col("total")).alias("fraud_rate"),
        _div_floor1("fraud", labelled).alias("labelled_fraud_rate"),
        _div_floor1("genuine", F.col("fraud")).alias("genuine_fraud_ratio"),
        (labelled.cast("double") / F.greatest(F.col("total"), F.lit(1)).cast("double")).alias("labelled_share"),
    )


def unpivot_text(df: DataFrame, columns: list[str], name_col: str, value_col: str,
                 keep: list[str] | None = None, order_col: str | None = None) -> DataFrame:
    """One row per input row and column: (column name, value as text), plus kept columns."""
    items = [F.struct(*([F.lit(i).alias(order_col)] if order_col else []), F.lit(c).alias(name_col),
                      F.col(f"`{c}`").cast("string").alias(value_col)) for i, c in enumerate(columns)]
    keep = keep or []
    out = df.select(*[F.col(k) for k in keep], F.explode(F.array(*items)).alias("__u"))
    return out.select(*keep, *([f"__u.{order_col}"] if order_col else []), f"__u.{name_col}", f"__u.{value_col}")


def field_coverage(df: DataFrame, columns: tuple[str, ...] = DEFAULT_COVERAGE_COLUMNS) -> DataFrame:
    """Per key column present: share of filled cells and exact count of distinct filled values."""
    cols = [c for c in columns if c in df.columns]
    u = unpivot_text(df, cols, "field", "value", order_col="__i")
    filled = F.col("value").isNotNull() & (strip_text(F.col("value")) != "")
    a = u.groupBy("__i", "field").agg(F.count(F.lit(1)).alias("n"), F.count_if(filled).alias("filled"),
                                       F.count_distinct(F.when(filled, F.col("value"))).alias("distinct_values"))
    return a.orderBy("__i").select("field", ratio(F.col("filled"), F.col("n")).alias("coverage"), "distinct_values")


def class_imbalance(df: DataFrame) -> DataFrame:
    """Per label present: name, rows, share of all rows and weight = rows / max(frauds, 1)."""
    lab = _label(df)
    a = df.groupBy(lab.alias(LABEL)).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    name = F.coalesce(F.element_at(F.create_map(*[x for k, v in LABEL_NAMES.items() for x in (F.lit(k), F.lit(v))]),
                                   F.col(LABEL)), F.col(LABEL).cast("string"))
    frauds = F.sum(F.when(F.col(LABEL) == FRAUD, F.col("rows")).otherwise(0)).over(everything)
    return a.select(F.col(LABEL).cast("int").alias(LABEL), name.alias("label_name"), "rows",
                    (F.col("rows") / F.sum("rows").over(everything)).alias("share"),
                    (F.col("rows") / F.greatest(frauds, F.lit(1))).cast("double").alias("weight")).orderBy(LABEL)


def risky_categories(df: DataFrame, features: tuple[str, ...] = DEFAULT_CATEGORICAL_FEATURES, top_k: int = 15,
                     min_rows: int = 5, min_rate: float = 0.005) -> DataFrame:
    """The categorical values with most frauds among those with enough rows and a high enough rate.

    The share of the feature's frauds is taken before filtering; the top
    ``top_k`` are taken across all features (ties by feature order, then value).
    """
    cols = [c for c in features if c in df.columns]
    u = unpivot_text(df.withColumn("__fraud", _label(df) == FRAUD), cols, "feature", "value",
                     keep=["__fraud"], order_col="__i")
    a = (u.where(F.col("value").isNotNull()).groupBy("__i", "feature", "value")
         .agg(F.count(F.lit(1)).alias("rows"), F.count_if("__fraud").alias("frauds")))
    totals = a.groupBy("__i").agg(F.sum("frauds").alias("__feature_frauds"))
    a = a.join(F.broadcast(totals), "__i").where(F.col("__feature_frauds") > 0)
    a = a.select("__i", "feature", "value", "rows", "frauds",
                 ratio(F.col("frauds"), F.col("rows")).alias("fraud_rate"),
                 ratio(F.col("frauds"), F.col("__feature_frauds")).alias("fraud_share"))
    order = [F.col("frauds").desc(), F.col("__i"), F.col("value")]
    top = a.where((F.col("rows") >= min_rows) & (F.col("fraud_rate") > min_rate)).orderBy(*order).limit(top_k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "feature", "value", "rows", "frauds", "fraud_rate", "fraud_share").orderBy("rank")


def _class_values(df: DataFrame, features: list[str]) -> DataFrame:
    items = [F.struct(F.lit(i).alias("__i"), F.lit(c).alias("feature"), to_number(F.col(f"`{c}`")).alias("v"))
             for i, c in enumerate(features)]
    return (df.select(_label(df).alias("__label"), F.explode(F.array(*items)).alias("__u"))
            .select("__label", "__u.__i", "__u.feature", "__u.v").where(F.col("v").isNotNull()))


def exact_medians(values: DataFrame, group_cols: list[str], value_col: str = "v", band: float = 0.01,
                  accuracy: int = 10000) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count).

    No task needs all values of a group. A quantile sketch gives each group a
    narrow value band around its median (ranks 0.5 +- ``band``); exact counts
    check that the middle ranks fall inside the band, and only the distinct
    values inside it are ranked, after the count of values below it. A group
    whose band misses a middle rank is ranked over all its values, so the
    result is exact either way.
    """
    v = F.col(value_col)
    counts = values.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("__c"))
    # One row per group with two cut points: a handful of groups, so the table is small.
    bands = values.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, [max(0.0, 0.5 - band), min(1.0, 0.5 + band)], accuracy).alias("__q"))
    j = counts.join(F.broadcast(bands), group_cols).select(
        *group_cols, value_col, "__c", F.col("__q")[0].alias("__lo"), F.col("__q")[1].alias("__hi"))
    inside = (v >= F.col("__lo")) & (v <= F.col("__hi"))
    stats = j.groupBy(*group_cols).agg(F.sum("__c").alias("__n"), F.sum(F.when(v < F.col("__lo"), F.col("__c"))
                                                                      .otherwise(0)).alias("__below"),
                                       F.sum(F.when(inside, F.col("__c")).otherwise(0)).alias("__inside"))
    k1, k2 = F.floor((F.col("__n") - 1) / 2), F.ceil((F.col("__n") - 1) / 2)
    ok = (F.col("__below") <= k1) & (k2 < F.col("__below") + F.col("__inside"))
    stats = stats.select(*group_cols, "__n", F.when(ok, F.col("__below")).otherwise(0).alias("__offset"), ok.alias("__ok"))
    near = j.join(F.broadcast(stats), group_cols).where(~F.col("__ok") | inside)
    run = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = near.select(*group_cols, value_col, "__n", "__c",
                         (F.col("__offset") + F.sum("__c").over(run)).alias("__upto"))
    before = F.col("__upto") - F.col("__c")
    lo = F.when((before <= k1) & (k1 < F.col("__upto")), v)
    hi = F.when((before <= k2) & (k2 < F.col("__upto")), v)
    return ranked.groupBy(*group_cols).agg(((F.max(lo) + F.max(hi)) / 2).alias("median"))


def numeric_effects(df: DataFrame, features: tuple[str, ...] = DEFAULT_NUMERIC_FEATURES, top_k: int = 15,
                    min_count: int = 5, approx: bool = False, approx_accuracy: int = 10000) -> DataFrame:
    """Fraud (label 1) against genuine (label 0) per numeric feature.

    effect_size = (mean_fraud - mean_genuine) / sample stddev of all rows
    (1 when that is 0); strength on its unrounded size: strong >= 0.5,
    medium >= 0.2, else weak. Medians are exact, or approximate with ``approx``.
    """
    cols = [c for c in features if c in df.columns]
    vals = _class_values(df, cols)
    lab, v = F.col("__label"), F.col("v")
    stats = vals.groupBy("__i", "feature").agg(
        F.count_if(lab == FRAUD).alias("n1"), F.count_if(lab == GENUINE).alias("n0"),
        F.avg(F.when(lab == FRAUD, v)).alias("mean_fraud"), F.avg(F.when(lab == GENUINE, v)).alias("mean_genuine"),
        F.stddev_samp(v).alias("sd"),
        *([F.percentile_approx(F.when(lab == FRAUD, v), 0.5, approx_accuracy).alias("median_fraud"),
           F.percentile_approx(F.when(lab == GENUINE, v), 0.5, approx_accuracy).alias("median_genuine")]
          if approx else []))
    if not approx:
        med = exact_medians(vals.where(lab.isin(FRAUD, GENUINE)), ["__i", "__label"])
        pivot = med.groupBy("__i").agg(F.max(F.when(lab == FRAUD, F.col("median"))).alias("median_fraud"),
                                        F.max(F.when(lab == GENUINE, F.col("median"))).alias("median_genuine"))
        stats = stats.join(pivot, "__i", "left")
    s = stats.where((F.col("n1") >= min_count) & (F.col("n0") >= min_count))
    diff = F.col("mean_fraud") - F.col("mean_genuine")
    sd = F.when(F.coalesce(F.col("sd"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col("sd"))
    effect = diff / sd
    s = s.select("__i", "feature", "mean_fraud", "mean_genuine", F.col("median_fraud").cast("double").alias("median_fraud"),
                 F.col("median_genuine").cast("double").alias("median_genuine"), diff.alias("mean_diff"),
                 effect.alias("effect_size"))
    strength = (F.when(F.abs("effect_size") >= 0.5, "strong").when(F.abs("effect_size") >= 0.2, "medium")
                .otherwise("weak"))
    order = [F.abs(F.col("effect_size")).desc(), F.col("__i")]
    top = s.withColumn("strength", strength).orderBy(*order).limit(top_k)
    r4 = {c: F.bround(F.col(c), 4) for c in ("mean_fraud", "mean_genuine", "median_fraud", "median_genuine",
                                             "mean_diff", "effect_size")}
    return top.withColumns(r4).select("feature", *r4.keys(), "strength")


def _time(df: DataFrame, time_col: str) -> Column:
    return F.col(time_col)


def monthly_trend(df: DataFrame, time_col: str = "txn_time") -> DataFrame:
    """Per month with rows: label counts, rates and the change in fraud count from the previous month."""
    lab = _label(df)
    m = (df.where(F.col(time_col).isNotNull())
         .groupBy(F.date_format(time_col, "yyyy-MM").alias("month"))
         .agg(F.count(F.lit(1)).alias("total"), F.count_if(lab == FRAUD).alias("fraud"),
              F.count_if(lab == SUSPICIOUS).alias("suspicious"), F.count_if(lab == GENUINE).alias("genuine")))
    prev = F.lag("fraud").over(Window.orderBy("month"))
    m = m.withColumn("__prev", prev)
    change = F.when(F.col("__prev") > 0, ratio(F.col("fraud") - F.col("__prev"), F.col("__prev"), 4))
    return m.select("month", "total", "fraud", "suspicious", "genuine",
                    ratio(F.col("fraud"), F.col("total"), 4).alias("fraud_rate"),
                    ratio(F.col("suspicious"), F.col("total"), 4).alias("suspicious_rate"),
                    change.alias("fraud_change"),
                    F.coalesce((F.col("__prev") == 0) & (F.col("fraud") > 0), F.lit(False)).alias("from_zero")
                    ).orderBy("month")


def daily_trend(df: DataFrame, time_col: str = "txn_time") -> DataFrame:
    """Per calendar date with rows: total, frauds and fraud rate (no gap filling)."""
    lab = _label(df)
    d = (df.where(F.col(time_col).isNotNull()).groupBy(F.to_date(time_col).alias("day"))
         .agg(F.count(F.lit(1)).alias("total"), F.count_if(lab == FRAUD).alias("fraud")))
    return d.select("day", "total", "fraud", ratio(F.col("fraud"), F.col("total"), 4).alias("fraud_rate")).orderBy("day")


def weekday_trend(df: DataFrame, time_col: str = "txn_time") -> DataFrame:
    """Per weekday present (0 = Monday): total, frauds and fraud rate."""
    lab = _label(df)
    d = (df.where(F.col(time_col).isNotNull()).groupBy(F.weekday(time_col).alias("weekday"))
         .agg(F.count(F.lit(1)).alias("total"), F.count_if(lab == FRAUD).alias("fraud")))
    return d.select(F.col("weekday").cast("int").alias("weekday"), "total", "fraud",
                    ratio(F.col("fraud"), F.col("total"), 4).alias("fraud_rate")).orderBy("weekday")


def dimension_band(rate: Column) -> Column:
    """Risk band of a rounded dimension fraud rate."""
    return (F.when(rate <= 0.005, "low").when(rate <= 0.02, "medium").when(rate <= 0.05, "high")
            .otherwise("critical"))


def dimension_summary(df: DataFrame, dimensions: tuple[str, ...] = DEFAULT_DIMENSIONS,
                      amount_col: str = "txn_amount") -> DataFrame:
    """Per dimension and non-NULL value: label counts, amount, rate, shares and risk band."""
    dims = [c for c in dimensions if c in df.columns]
    lab = _label(df)
    amount = F.col(amount_col) if amount_col in df.columns else F.lit(None).cast("decimal(20,4)")
    base = df.select(lab.alias("__label"), amount.alias("__amount"), *[F.col(f"`{c}`") for c in dims])
    u = unpivot_text(base, dims, "dimension", "value", keep=["__label", "__amount"], order_col="__i")
    lab = F.col("__label")
    a = (u.where(F.col("value").isNotNull()).groupBy("__i", "dimension", "value")
         .agg(F.count(F.lit(1)).alias("total"), F.count_if(lab == FRAUD).alias("fraud"),
              F.count_if(lab == SUSPICIOUS).alias("suspicious"), F.count_if(lab == GENUINE).alias("genuine"),
              F.sum("__amount").alias("amount_sum")))
    totals = a.groupBy("__i").agg(F.sum("total").alias("__rows"), F.sum("fraud").alias("__frauds"))
    a = a.join(F.broadcast(totals), "__i")
    rate = ratio(F.col("fraud"), F.col("total"), 4)
    return a.select(
        "__i", "dimension", "value", "total", "fraud", "suspicious", "genuine",
        F.col("amount_sum").cast("decimal(30,4)").alias("amount_sum"), rate.alias("fraud_rate"),
        ratio(F.col("total"), F.col("__rows"), 4).alias("row_share"),
        ratio(F.col("fraud"), F.greatest(F.col("__frauds"), F.lit(1)), 4).alias("fraud_share"),
        dimension_band(rate).alias("risk_band"),
    ).orderBy("__i", F.col("fraud").desc(), "value").drop("__i")


def risk_hotspots(summary: DataFrame, dimensions: tuple[str, ...] = DEFAULT_DIMENSIONS, top_n: int = 10,
                  elevated_n: int = 5, headline_per_dimension: int = 3, headline_total: int = 6,
                  headline_rate: float = 0.05) -> DataFrame:
    """Headline, elevated and top values per dimension, ranked by frauds (ties by value)."""
    order_map = F.create_map(*[x for i, d in enumerate(dimensions) for x in (F.lit(d), F.lit(i))])
    s = summary.withColumn("__i", F.coalesce(F.element_at(order_map, F.col("dimension")), F.lit(len(dimensions))))
    w = Window.partitionBy("dimension").orderBy(F.col("fraud").desc(), F.col("value"))
    cols = ["dimension", "value", "fraud", "fraud_rate", "risk_band"]

    def ranked(kind: str, part: DataFrame, n: int) -> DataFrame:
        return part.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
            F.lit(kind).alias("kind"), "__i", "rank", *cols)

    top = ranked("top", s, top_n)
    elevated = ranked("elevated", s.where(F.col("risk_band").isin("high", "critical")), elevated_n)
    head = ranked("headline", s.where(F.col("fraud_rate") >= headline_rate), headline_per_dimension)
    head = head.orderBy("__i", "rank").limit(headline_total)
    out = top.unionByName(elevated).unionByName(head)
    return out.select("kind", "dimension", F.col("rank").cast("int").alias("rank"), "value", "fraud", "fraud_rate",
                      "risk_band").orderBy("kind", "dimension", "rank")


def trend_alert(df: DataFrame, time_col: str = "txn_time", red: float = 0.05, amber: float = 0.01,
                surge: float = 0.3) -> DataFrame:
    """Overall fraud level and a surge or drop flag for the latest month."""
    lab = _label(df)
    m = (df.groupBy(F.date_format(time_col, "yyyy-MM").alias("month"))
         .agg(F.count(F.lit(1)).alias("total"), F.count_if(lab == FRAUD).alias("fraud")))
    m = m.withColumn("__prev", F.when(F.col("month").isNotNull(),
                                      F.lag("fraud").over(Window.partitionBy(F.col("month").isNull()).orderBy("month"))))
    a = m.agg(F.sum("total").alias("rows"), F.sum("fraud").alias("frauds"), F.count("month").alias("months"),
              F.max("month").alias("last"),
              F.max_by(F.struct("fraud", "__prev"), F.col("month")).alias("__last"))
    rate = F.coalesce(F.col("frauds"), F.lit(0)).cast("double") / F.greatest(F.coalesce(F.col("rows"), F.lit(0)), F.lit(1))
    change = F.when(F.col("months") >= 2, (F.col("__last.fraud") - F.col("__last.__prev")).cast("double")
                    / F.greatest(F.col("__last.__prev"), F.lit(1)))
    return a.select(
        rate.alias("fraud_rate"),
        F.when(rate >= red, "red").when(rate >= amber, "amber").otherwise("green").alias("level"),
        F.when(F.col("months") >= 2, F.col("last")).alias("last_month"),
        change.alias("last_change"),
        F.when(change > surge, "surge").when(change < -surge, "drop").when(change.isNotNull(), "stable").alias("trend"),
    )


SPLITS = ("train", "valid", "backtest")


def split_comparison(labelled: DataFrame, splits: DataFrame, split_col: str = "split") -> DataFrame:
    """Core metrics for the whole labelled set and each split, one row per role; empty splits give zeros."""
    roles = ("all",) + SPLITS
    both = (labelled.select(F.lit("all").alias("__role"), _label(labelled).alias("__l"))
            .unionByName(splits.select(F.col(split_col).alias("__role"), _label(splits).alias("__l"))))
    r, lab = F.col("__role"), F.col("__l")
    aggs = []
    for role in roles:
        aggs += [F.count_if(r == role).alias(f"{role}__total")]
        aggs += [F.count_if((r == role) & (lab == code)).alias(f"{role}__{name}")
                 for code, name in ((GENUINE, "genuine"), (FRAUD, "fraud"), (SUSPICIOUS, "suspicious"), (UNKNOWN, "unknown"))]
    a = both.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(role).alias("role"), *[F.col(f"{role}__{k}").alias(k) for k in
                                                                     ("total", "genuine", "fraud", "suspicious", "unknown")])
                               for role in roles]))
    out = a.select(rows.alias("r")).select("r.*")
    pct = F.bround(F.col("fraud").cast("double") * 10000.0 / F.greatest(F.col("total"), F.lit(1)), 0) / 100.0
    return out.withColumn("fraud_rate_pct", pct)
