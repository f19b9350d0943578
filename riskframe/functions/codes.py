"""Normalisation of currency codes and transaction types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.text import col_of, strip_text

# Currency spellings folded into ISO codes (after upper-casing).
CURRENCY_ALIASES = {"RMB": "CNY", "¥": "CNY", "￥": "CNY", "$": "USD"}

# Transaction type codes and English words (trimmed, upper-cased) and the standard type name.
TXN_TYPE_CODES = {
    "PURCHASE": "消费", "SALE": "消费", "01": "消费",
    "WITHDRAW": "取现", "CASH": "取现", "02": "取现",
    "TRANSFER": "转账", "03": "转账",
    "REFUND": "退款", "04": "退款",
    "PREAUTH": "预授权", "05": "预授权",
}


def _lookup(key: Column, table: dict[str, str], default: Column) -> Column:
    out = None
    for code, name in table.items():
        out = (F.when(key == code, name) if out is None else out.when(key == code, name))
    return out.otherwise(default)


def normalize_currency(c: Column | str) -> Column:
    """Upper-cased currency with RMB and yen signs as CNY and the dollar sign as USD."""
    u = F.upper(col_of(c))
    return _lookup(u, CURRENCY_ALIASES, u)


def normalize_txn_type(c: Column | str) -> Column:
    """Standard type name for known codes; any other value passes through unchanged."""
    raw = col_of(c)
    return _lookup(F.upper(strip_text(raw)), TXN_TYPE_CODES, raw)
