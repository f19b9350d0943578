"""Splitting: exact-size seeded splits, date splits, card-leak report and repair, split summary.

Exact sizes need a rank within each stratum, but one label holds nearly all
rows, so a window per label would be one task. Rows are instead placed by a
seeded hash: its leading hex digits name a bucket, a small table of rows per
(stratum, bucket) gives each bucket's offset, and a window per
(stratum, bucket) ranks rows inside it. The offset table has at most
strata x 16^digits rows, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.text import WHITESPACE_CLASS
from riskframe.functions.verdicts import FRAUD, GENUINE, SUSPICIOUS, UNKNOWN

SPLITS = ("train", "valid", "backtest")
DEFAULT_BUCKET_DIGITS = 4


def seeded_hash(key: Column, seed: int) -> Column:
    """Hex MD5 of '<seed>:<key>' (NULL key as empty text): a stable, partitioning-free order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))))


def seeded_rank(df: DataFrame, key: str, seed: int, strata: list[str] | None = None,
                tie_col: str | None = "row_id", bucket_digits: int = DEFAULT_BUCKET_DIGITS) -> DataFrame:
    """Add ``__rank`` (0-based position in seeded-hash order within the stratum) and ``__n`` (stratum size)."""
    strata = strata or []
    h = seeded_hash(F.col(key), seed)
    d = df.withColumns({"__h": h, "__bucket": F.conv(F.substring(h, 1, bucket_digits), 16, 10).cast("int")})
    counts = d.groupBy(*strata, "__bucket").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*strata).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(*strata, "__bucket", (F.sum("__c").over(w) - F.col("__c")).alias("__offset"),
                            F.sum("__c").over(Window.partitionBy(*strata)).alias("__n"))
    # The offset table has one row per (stratum, bucket): a label has a handful of values, so it is
    # at most a few times 16^digits rows however large the data is.
    side = F.broadcast(offsets)
    joined = d.join(side, [*strata, "__bucket"], "inner")
    order = [F.col("__h"), F.col(key)] + ([F.col(tie_col)] if tie_col and tie_col in df.columns else [])
    within = F.row_number().over(Window.partitionBy(*strata, "__bucket").orderBy(*order)) - 1
    return joined.withColumn("__rank", F.col("__offset") + within).drop("__h", "__bucket", "__offset")


def _assign(df: DataFrame, train_ratio: float, valid_ratio: float, split_col: str) -> DataFrame:
    n = F.col("__n").cast("double")
    n_train = F.floor(n * F.lit(float(train_ratio)))
    n_valid = F.floor(n * F.lit(float(valid_ratio)))
    r = F.col("__rank")
    split = F.when(r < n_train, "train").when(r < n_train + n_valid, "valid").otherwise("backtest")
    return df.withColumn(split_col, split).drop("__rank", "__n")


def label_column(df: DataFrame) -> str:
    return "fraud_label" if "fraud_label" in df.columns else "label"


def split_stratified(df: DataFrame, train_ratio: float = 0.7, valid_ratio: float = 0.15, seed: int = 42,
                     key: str = "txn_id", label_col: str | None = None, split_col: str = "split",
                     bucket_digits: int = DEFAULT_BUCKET_DIGITS) -> DataFrame:
    """Within each label of n rows: exactly floor(n*train) train, floor(n*valid) valid, the rest backtest.

    Membership depends only on the seed and the key (ties by row_id), not on
    partitioning or input order.
    """
    _check_ratios(train_ratio, valid_ratio)
    label = label_col or label_column(df)
    ranked = seeded_rank(df, key, seed, [label], bucket_digits=bucket_digits)
    return _assign(ranked, train_ratio, valid_ratio, split_col)


def split_random(df: DataFrame, train_ratio: float = 0.7, valid_ratio: float = 0.15, seed: int = 42,
                 key: str = "txn_id", split_col: str = "split", bucket_digits: int = DEFAULT_BUCKET_DIGITS) -> DataFrame:
    """The same exact sizes over the whole table as one stratum."""
    _check_ratios(train_ratio, valid_ratio)
    ranked = seeded_rank(df, key, seed, None, bucket_digits=bucket_digits)
    return _assign(ranked, train_ratio, valid_ratio, split_col)


def _check_ratios(train_ratio: float, valid_ratio: float) -> None:
    if train_ratio < 0 or valid_ratio < 0 or train_ratio + valid_ratio > 1:
        raise ValueError(f"split ratios must be non-negative and add up to at most 1: {train_ratio}, {valid_ratio}")


def split_by_date(df: DataFrame, train_end: str, valid_end: str, time_col: str = "txn_time",
                  split_col: str = "split") -> DataFrame:
    """train: t <= train_end; valid: up to valid_end; backtest: later. Rows without a time are dropped.

    A date-only bound means midnight at the start of that day.
    """
    te = F.lit(train_end).cast("timestamp_ntz")
    ve = F.lit(valid_end).cast("timestamp_ntz")
    if str(valid_end) < str(train_end):
        raise ValueError(f"valid_end {valid_end} is before train_end {train_end}")
    t = F.col(time_col)
    split = F.when(t <= te, "train").when(t <= ve, "valid").otherwise("backtest")
    return df.where(t.isNotNull()).withColumn(split_col, split)


#: Cards with this share of a label's rows or more are dealt out one by one; there are at most so many for each label.
_HEAVY_CARD = 1 / 5000


def _places(units: DataFrame, labels: list[int], seed: int) -> DataFrame:
    """Each card's stratum, the first of ``labels`` that it has, and its place there.

    Cards stand in seeded order; the place is half their own rows of that label
    after those of all cards before them. Rows are added up in buckets of the order first.
    """
    stratum, own = F.lit(len(labels)), F.lit(0)
    for i in reversed(range(len(labels))):
        stratum = F.when(F.col(f"n{i}") > 0, i).otherwise(stratum)
        own = F.when(F.col(f"n{i}") > 0, F.col(f"n{i}")).otherwise(own)
    order = seeded_hash(F.col("__unit"), seed)
    units = units.select("*", stratum.alias("stratum"), own.alias("own"), order.alias("order"), F.substring(order, 1, 4).alias("bucket"))
    sums = units.groupBy("stratum", "bucket").agg(F.sum("own").alias("rows"))
    before = Window.partitionBy("stratum").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("stratum", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("stratum", "bucket").orderBy("order", "__unit").rowsBetween(Window.unboundedPreceding, -1)
    place = F.col("offset") + F.coalesce(F.sum("own").over(within), F.lit(0)) + F.col("own") / 2
    # at most 65,536 buckets for each of a handful of labels
    return units.join(F.broadcast(sums), ["stratum", "bucket"]).withColumn("place", place)


def deal_heavy_cards(cards: list[tuple[str, list[int]]], totals: list[int], ratios: list[float]) -> tuple[list[int], list[list[int]]]:
    """A split for each card, given with its rows of each label, and the rows that each split then has.

    Each card goes where it leaves the splits filled most evenly, the heaviest cards first.
    """
    def weight(card: tuple[str, list[int]]) -> float:
        return max(n / total for n, total in zip(card[1], totals, strict=True))

    filled, chosen = [[0] * len(totals) for _ in ratios], [0] * len(cards)
    for i in sorted(range(len(cards)), key=lambda i: (-weight(cards[i]), cards[i][0])):
        own = cards[i][1]
        costs = [(sum((2 * have * n + n * n) / total**2 for have, n, total in zip(filled[s], own, totals, strict=True)) / ratio, s)
                 for s, ratio in enumerate(ratios) if ratio > 0]
        chosen[i] = min(costs)[1]
        filled[chosen[i]] = [have + n for have, n in zip(filled[chosen[i]], own, strict=True)]
    return chosen, filled


def _unit(card_col: str, row_key: str) -> Column:
    """A card without its white space, or the row itself where it has no card."""
    card = F.regexp_replace(F.col(card_col), WHITESPACE_CLASS, "")
    return F.coalesce(F.concat(F.lit("card "), card), F.concat(F.lit("row "), F.col(row_key).cast("string")))


def split_by_card(df: DataFrame, keep: Callable[[DataFrame], DataFrame], train_ratio: float = 0.7, valid_ratio: float = 0.15,
                  seed: int = 42, card_col: str = "card_no", label_col: str | None = None, row_key: str = "row_id",
                  split_col: str = "split") -> DataFrame:
    """Whole cards per split, with each label's rows shared out by the ratios.

    Cards that hold a notable share of a label's rows are dealt out one by one.
    The others follow label by label, the rarest first: those with frauds so that
    frauds keep their shares, then cards with suspicious but no fraudulent rows so that
    suspicious rows do, counting what earlier cards brought along, and so on. A row
    without a card is a card of its own. ``keep`` stores the table of cards, which is
    read several times.
    """
    _check_ratios(train_ratio, valid_ratio)
    label_col, spark = label_col or label_column(df), df.sparkSession
    totals = {row[0]: row[1] for row in df.groupBy(label_col).count().collect()}
    labels = sorted(totals, key=lambda label: (totals[label], str(label)))
    sizes, ratios = [totals[label] for label in labels], [train_ratio, valid_ratio, 1 - train_ratio - valid_ratio]
    units = keep(df.groupBy(_unit(card_col, row_key).alias("__unit")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(label_col).eqNullSafe(F.lit(label))).alias(f"n{i}") for i, label in enumerate(labels)]))
    is_heavy = F.lit(False)
    for i, size in enumerate(sizes):
        is_heavy |= F.col(f"n{i}") >= size * _HEAVY_CARD
    heavy = units.where(is_heavy).withColumn("order", seeded_hash(F.col("__unit"), seed)).collect()
    chosen, filled = deal_heavy_cards([(r["order"], [r[f"n{i}"] for i in range(len(labels))]) for r in heavy], sizes, ratios)
    dealt = spark.createDataFrame([(r["__unit"], SPLITS[s]) for r, s in zip(heavy, chosen, strict=True)], f"__unit string, {split_col} string")

    light, split = keep(_places(units.where(~is_heavy), labels, seed)), F.lit(SPLITS[-1])
    for i, size in enumerate(sizes):
        train, valid = (max(0.0, ratios[s] * size - filled[s][i]) for s in (0, 1))
        own = F.when(F.col("place") < train, SPLITS[0]).when(F.col("place") < train + valid, SPLITS[1]).otherwise(SPLITS[2])
        split = F.when(F.col("stratum") == i, own).otherwise(split)
        for r in light.where(F.col("stratum") == i).groupBy(own.alias("split")) \
                .agg(*[F.sum(f"n{j}").alias(f"n{j}") for j in range(len(labels))]).collect():
            have = filled[SPLITS.index(r["split"])]
            have[:] = [n + r[f"n{j}"] for j, n in enumerate(have)]
    dealt = dealt.unionByName(light.select("__unit", split.alias(split_col)))
    return df.withColumn("__card", _unit(card_col, row_key)).join(dealt, F.col("__card") == F.col("__unit")).drop("__card", "__unit")


def _train_cards(df: DataFrame, card_col: str, split_col: str) -> DataFrame:
    return (df.where((F.col(split_col) == "train") & F.col(card_col).isNotNull())
            .select(F.col(card_col).alias("__train_card")).distinct().withColumn("__in_train", F.lit(True)))


def _with_leak_flag(df: DataFrame, card_col: str, split_col: str) -> DataFrame:
    cards = _train_cards(df, card_col, split_col)
    j = df.join(cards, F.col(card_col) == F.col("__train_card"), "left").drop("__train_card")
    return j.withColumn("__in_train", F.coalesce(F.col("__in_train"), F.lit(False)))


def leak_report(df: DataFrame, card_col: str = "card_no", split_col: str = "split") -> DataFrame:
    """For valid and backtest: rows whose non-NULL card also occurs in train (0 when none)."""
    flagged = _with_leak_flag(df, card_col, split_col)
    s = F.col(split_col)
    a = flagged.agg(*[F.count_if((s == name) & F.col("__in_train")).alias(name) for name in ("valid", "backtest")])
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("split"), F.col(n).alias("leaked_rows"))
                               for n in ("valid", "backtest")]))
    return a.select(rows.alias("r")).select("r.*")


def fix_leak(df: DataFrame, card_col: str = "card_no", split_col: str = "split") -> DataFrame:
    """Move valid and backtest rows whose card occurs in train into train; other rows keep their split."""
    flagged = _with_leak_flag(df, card_col, split_col)
    moved = F.when(F.col("__in_train") & F.col(split_col).isin("valid", "backtest"), F.lit("train")).otherwise(F.col(split_col))
    return flagged.withColumn(split_col, moved).drop("__in_train")


def split_summary(df: DataFrame, split_col: str = "split") -> DataFrame:
    """Exactly one row per split: rows, share, fraud rate and each label's count; empty splits included."""
    label = F.col(label_column(df)) if label_column(df) in df.columns else F.lit(UNKNOWN)
    s = F.col(split_col)
    codes = (("genuine", GENUINE), ("fraud", FRAUD), ("suspicious", SUSPICIOUS), ("unknown", UNKNOWN))
    aggs = [F.count(F.lit(1)).alias("__all")]
    for name in SPLITS:
        aggs.append(F.count_if(s == name).alias(f"{name}__rows"))
        aggs += [F.count_if((s == name) & (label == code)).alias(f"{name}__{k}") for k, code in codes]
    a = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("split"), F.col(f"{n}__rows").alias("rows"),
                                        *[F.col(f"{n}__{k}").alias(k) for k, _ in codes]) for n in SPLITS]))
    out = a.select(F.col("__all"), rows.alias("r")).select("__all", "r.*")
    share = F.coalesce(F.try_divide(F.col("rows").cast("double"), F.col("__all").cast("double")), F.lit(0.0))
    rate = F.coalesce(F.try_divide(F.col("fraud").cast("double"), F.col("rows").cast("double")), F.lit(0.0))
    return out.select("split", "rows", share.alias("share"), rate.alias("fraud_rate"),
                      "genuine", "fraud", "suspicious", "unknown")
