"""Scalar functions on small made-up values, including the edge cases each one documents."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskframe.functions.amount import parse_amount_parts
from riskframe.functions.codes import normalize_currency, normalize_txn_type
from riskframe.functions.text import WHITESPACE_CHARS, clean_text, is_missing, strip_text, to_number
from riskframe.functions.timeparse import parse_time
from riskframe.functions.verdicts import chargeback_verdict, manual_verdict, rule_verdict


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_time_layouts(spark):
    vals = ["2024/03/05 07:08", "20240305070800", "2024-3-5T7:08:00", "20240305", "2024-02-30", "05/03/2024",
            "2024-03-05 07:08:00.5", " 2024-03-05 07:08:00", "2024-03-05 07:08:00\t", "", None, "2024-7-5 3:4:5"]
    got = one_col(spark, vals, parse_time)
    same = dt.datetime(2024, 3, 5, 7, 8)
    assert got[:3] == [same, same, same]
    assert got[3] == dt.datetime(2024, 3, 5)
    assert got[4:11] == [None] * 7
    assert got[11] == dt.datetime(2024, 7, 5, 3, 4, 5)


def test_clean_text_strips_every_kind_of_whitespace(spark):
    """The texts are made up: each kind of whitespace before, after, around and inside a word."""
    vals = [f for w in WHITESPACE_CHARS for f in (w, w + "a", "é" + w, w + "nan" + w, f"a{w}é", w + w + "中" + w)]
    vals += ["", "nan", "NaN", "a", "\u200b", None]
    want = [None if v is None or v.strip() in ("", "nan") else v.strip() for v in vals]
    assert one_col(spark, vals, clean_text) == want


def test_parse_amount(spark):
    vals = ["¥1,234.50", "(12.5)", "-12.5", "€5", "abc", "1e3", " 3060.24 ", "12d", "nan", "N/A", "--", "", None, "15.00"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    amount, ref = parse_amount_parts(F.col("s"))
    rows = df.select(amount, ref).collect()
    amounts = [r[0] for r in rows]
    assert amounts[:3] == [Decimal("1234.5000"), Decimal("-12.5000"), Decimal("-12.5000")]
    assert amounts[3] is None and amounts[4] is None
    assert amounts[5] == Decimal("1000.0000") and amounts[6] == Decimal("3060.2400")
    assert amounts[7:13] == [None] * 6
    assert [r[1] for r in rows] == [True, True, True, False, False, False, True, False, False, False, False, False,
                                    False, False]


def test_trim_and_missing(spark):
    vals = ["　ab\t", " nan ", "NaN", "None", "", "  ", None, "a b"]
    assert one_col(spark, vals, strip_text) == ["ab", "nan", "NaN", "None", "", "", None, "a b"]
    assert one_col(spark, vals, clean_text) == ["ab", None, "NaN", "None", None, None, None, "a b"]
    assert one_col(spark, vals, is_missing) == [False, True, True, True, True, True, True, False]


def test_to_number_never_nan(spark):
    assert one_col(spark, ["85.0", "nan", "12d", " 7 ", "x", None], to_number) == [85.0, None, None, 7.0, None, None]


def test_codes(spark):
    assert one_col(spark, ["rmb", "eur", "¥", "$", "cny", None], normalize_currency) == ["CNY", "EUR", "CNY", "USD", "CNY", None]
    assert one_col(spark, ["sale", " sale ", "01", "1", "other", "消费", "REFUND", None], normalize_txn_type) == [
        "消费", "消费", "消费", "1", "other", "消费", "退款", None]


def test_verdicts(spark):
    cb = ["持卡人败诉", "拒付不成立", "won", "lost", "not fraud", "pending", "", None, "LOST", "处理中"]
    assert one_col(spark, cb, chargeback_verdict) == [0, 0, 0, 1, 1, None, None, None, 1, None]
    manual = ["可疑欺诈", "可疑待确认", "Legitimate", "待定", None, "Fraud confirmed"]
    assert one_col(spark, manual, manual_verdict) == [1, 2, 0, None, None, 1]
    rules = ["R004, R001", "R004|R001", "R001 | R005", "r001", "R0011", "R005,r001|R001", None]
    assert one_col(spark, rules, rule_verdict) == [2, 2, 2, None, None, None, None]
