"""Cleaning: first-row deduplication, typing of time and amount, trimming and code normalisation.

Deduplication is an aggregation, not a window: ``min(struct(order, ...))`` per
key is combined map-side, so a key holding a large share of the rows (for
example all rows without an id) never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskframe.functions.amount import parse_amount_parts
from riskframe.functions.codes import normalize_currency, normalize_txn_type
from riskframe.functions.text import clean_text
from riskframe.functions.timeparse import parse_time

DEFAULT_DEDUP_FALLBACK = ("card_no", "txn_time", "txn_amount", "merchant_id")


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def dedup_keys(df: DataFrame, keys: list[str] | None = None) -> list[str]:
    if keys:
        return list(keys)
    if "txn_id" in df.columns:
        return ["txn_id"]
    return [c for c in DEFAULT_DEDUP_FALLBACK if c in df.columns]


def first_per_key(df: DataFrame, keys: list[str], order_by: str = "row_id", copies_column: str | None = None) -> DataFrame:
    """The row with the lowest ``order_by`` per key (NULL keys form one group), columns in input order.

    The lowest ``order_by`` per key comes from a hash aggregation that is
    combined map-side, so a key holding a large share of the rows never
    lands whole in one task; the rows are then picked by a join on
    ``order_by``, which must be unique. With ``copies_column`` the number of
    input rows of the key is added.

    The table of firsts has about one row per input row, so it is never a
    broadcast candidate: the join is a shuffle join on the unique order
    column, which cannot skew and spreads the wide projections that follow
    over all shuffle partitions.
    """
    firsts = df.groupBy(*[_q(k) for k in keys]).agg(F.min(_q(order_by)).alias("__first"),
                                                    F.count(F.lit(1)).alias("__copies"))
    if copies_column:
        side = firsts.select("__first", F.col("__copies").alias(copies_column)).hint("merge")
        picked = df.join(side, _q(order_by) == F.col("__first"), "inner").drop("__first")
    else:
        picked = df.join(firsts.select("__first").hint("merge"), _q(order_by) == F.col("__first"), "left_semi")
    return picked


def dedup_first(df: DataFrame, keys: list[str] | None = None, order_by: str = "row_id") -> DataFrame:
    """Keep the first row per key in file order, all columns unchanged.

    The key is ``keys``, else ``txn_id``, else whichever of card_no,
    txn_time, txn_amount and merchant_id exist. Keys are compared as exact
    raw text.
    """
    return first_per_key(df, dedup_keys(df, keys), order_by)


def type_time_and_amount(df: DataFrame, time_col: str = "txn_time", amount_col: str = "txn_amount") -> DataFrame:
    """Replace raw time and amount text, where present, with typed values and add a ``__reformatted`` flag."""
    typed = {"__reformatted": F.lit(False)}
    if time_col in df.columns:
        typed[time_col] = parse_time(_q(time_col))
    if amount_col in df.columns:
        typed[amount_col], typed["__reformatted"] = parse_amount_parts(_q(amount_col))
    return df.withColumns(typed)


def _valid(df: DataFrame, column: str) -> Column:
    """Whether a typed cell holds a value; a column that the table lacks makes no row invalid."""
    return _q(column).isNotNull() if column in df.columns else F.lit(True)


def drop_invalid(df: DataFrame, keep_invalid_time: bool = False, keep_invalid_amount: bool = False,
                 time_col: str = "txn_time", amount_col: str = "txn_amount") -> DataFrame:
    """Type time and amount, then drop rows without a valid time, then without a valid amount.

    A column that the table lacks drops nothing.
    """
    typed = type_time_and_amount(df, time_col, amount_col).drop("__reformatted")
    if not keep_invalid_time:
        typed = typed.where(_valid(typed, time_col))
    if not keep_invalid_amount:
        typed = typed.where(_valid(typed, amount_col))
    return typed


def drop_invalid_counts(df: DataFrame, time_col: str = "txn_time", amount_col: str = "txn_amount") -> DataFrame:
    """Side counts of :func:`drop_invalid`: rows dropped by the time filter, then by the amount filter."""
    amount, _ = parse_amount_parts(_q(amount_col))
    t = parse_time(_q(time_col))
    return df.agg(F.count_if(t.isNull()).alias("dropped_time"),
                  F.count_if(t.isNotNull() & amount.isNull()).alias("dropped_amount"))


def trim_strings(df: DataFrame, exclude: tuple[str, ...] = ("row_id",)) -> DataFrame:
    """Strip Unicode whitespace from every text column; '' and exactly 'nan' become NULL."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]
    return df.withColumns({c: clean_text(_q(c)) for c in text_cols})


def normalize_codes(df: DataFrame) -> DataFrame:
    """Currency and transaction type normalisation, where those columns exist."""
    changes = {}
    if "currency" in df.columns:
        changes["currency"] = normalize_currency(_q("currency"))
    if "txn_type" in df.columns:
        changes["txn_type"] = normalize_txn_type(_q("txn_type"))
    return df.withColumns(changes) if changes else df


def _flagged(df: DataFrame, keys: list[str] | None, order_by: str,
             time_col: str, amount_col: str) -> DataFrame:
    """Deduplicated rows with typed values, the copy count and the reformatted flag."""
    firsts = first_per_key(df, dedup_keys(df, keys), order_by, copies_column="__copies")
    return type_time_and_amount(firsts, time_col, amount_col)


def _counters(time_col: str, amount_col: str, columns: list[str]) -> list[Column]:
    """Counters over deduplicated, typed rows: each dropped row is charged to the first step that drops it."""
    timed = _q(time_col).isNotNull() if time_col in columns else F.lit(True)
    priced = _q(amount_col).isNotNull() if amount_col in columns else F.lit(True)
    copies = F.coalesce(F.sum("__copies"), F.lit(0)).cast("bigint")
    return [copies.alias("initial_rows"), (copies - F.count(F.lit(1))).alias("duplicates_removed"),
            F.count_if(~timed).alias("bad_time_removed"), F.count_if(timed & ~priced).alias("bad_amount_removed"),
            F.count_if(timed & priced).alias("final_rows"),
            F.count_if(timed if time_col in columns else F.lit(False)).alias("times_parsed"),
            F.count_if(timed & priced & F.col("__reformatted")).alias("amounts_reformatted")]


def clean_transactions(df: DataFrame, dedup_cols: list[str] | None = None, order_by: str = "row_id",
                       keep_invalid_time: bool = False, keep_invalid_amount: bool = False,
                       strip_strings: bool = True, normalize: bool = True,
                       time_col: str = "txn_time", amount_col: str = "txn_amount",
                       counters: Observation | None = None) -> DataFrame:
    """The cleaning job: dedup, time, amount, trim, currency and type, in that order.

    ``counters`` collects what :func:`clean_summary` returns while the result is
    written, without a pass of its own. It is exact for a result that is written
    as it is, in the job's last stage.
    """
    if counters is None:
        out = first_per_key(df, dedup_keys(df, dedup_cols), order_by)
        out = drop_invalid(out, keep_invalid_time, keep_invalid_amount, time_col, amount_col)
    else:
        out = _flagged(df, dedup_cols, order_by, time_col, amount_col)
        out = out.observe(counters, *_counters(time_col, amount_col, out.columns)).drop("__copies", "__reformatted")
        for column, kept in ((time_col, keep_invalid_time), (amount_col, keep_invalid_amount)):
            out = out if kept else out.where(_valid(out, column))
    if strip_strings:
        out = trim_strings(out, exclude=(order_by,))
    if normalize:
        out = normalize_codes(out)
    return out


def clean_summary(df: DataFrame, dedup_cols: list[str] | None = None, order_by: str = "row_id",
                  time_col: str = "txn_time", amount_col: str = "txn_amount") -> DataFrame:
    """Counters of the cleaning job in one aggregation over the deduplicated rows.

    Each dropped row is charged to the first step that drops it, so
    ``initial_rows = final_rows + duplicates + bad times + bad amounts``.
    """
    f = _flagged(df, dedup_cols, order_by, time_col, amount_col)
    return f.agg(*_counters(time_col, amount_col, f.columns))
