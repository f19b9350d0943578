"""Turning free verdict text and rule hits into label evidence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.functions.text import col_of, strip_text

# Chargeback result markers (matched as substrings of the lower-cased text): fraud, then genuine.
CHARGEBACK_FRAUD_MARKERS = ("欺诈", "商户败诉", "持卡人胜诉", "拒付成立", "是", "chargeback", "fraud", "guilty", "lost", "true", "1")
CHARGEBACK_GENUINE_MARKERS = ("真实交易", "商户胜诉", "持卡人败诉", "拒付不成立", "正常", "否", "genuine", "won", "false", "0")

# Manual review markers: fraud, then suspicious, then genuine.
MANUAL_FRAUD_MARKERS = ("欺诈", "虚假交易", "盗刷", "盗用", "fraud")
MANUAL_SUSPICIOUS_MARKERS = ("可疑", "待确认", "高风险", "无法核实", "suspicious")
MANUAL_GENUINE_MARKERS = ("真实", "正常交易", "本人交易", "持卡人确认", "放行", "genuine", "legitimate")

# Rule codes that make a transaction suspicious.
HIGH_RISK_RULES = ("R001", "R002", "R003", "HIGH_RISK")

FRAUD, GENUINE, SUSPICIOUS, UNKNOWN = 1, 0, 2, -1


def contains_any(text: Column, markers: tuple[str, ...]) -> Column:
    cond = None
    for m in markers:
        hit = text.contains(F.lit(m))
        cond = hit if cond is None else (cond | hit)
    return cond


def marker_verdict(c: Column | str, tiers: list[tuple[int, tuple[str, ...]]]) -> Column:
    """The code of the first tier whose markers occur in the lower-cased text, else NULL."""
    text = F.lower(col_of(c))
    out = None
    for code, markers in tiers:
        cond = contains_any(text, markers)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return out.cast("int")


def chargeback_verdict(c: Column | str,
                       fraud_markers: tuple[str, ...] = CHARGEBACK_FRAUD_MARKERS,
                       genuine_markers: tuple[str, ...] = CHARGEBACK_GENUINE_MARKERS) -> Column:
    """1 (fraud), 0 (genuine) or NULL from chargeback result text; negation is not understood."""
    return marker_verdict(c, [(FRAUD, fraud_markers), (GENUINE, genuine_markers)])


def manual_verdict(c: Column | str,
                   fraud_markers: tuple[str, ...] = MANUAL_FRAUD_MARKERS,
                   suspicious_markers: tuple[str, ...] = MANUAL_SUSPICIOUS_MARKERS,
                   genuine_markers: tuple[str, ...] = MANUAL_GENUINE_MARKERS) -> Column:
    """1 (fraud), 2 (suspicious), 0 (genuine) or NULL from manual review text."""
    return marker_verdict(c, [(FRAUD, fraud_markers), (SUSPICIOUS, suspicious_markers), (GENUINE, genuine_markers)])


def rule_tokens(c: Column | str) -> Column:
    """Rule codes of a hit list: split on commas if there is one, else on pipes; trimmed."""
    s = col_of(c)
    parts = F.when(s.contains(","), F.split(s, ",")).otherwise(F.split(s, r"\|"))
    return F.transform(parts, strip_text)


def rule_verdict(c: Column | str, high_risk_rules: tuple[str, ...] = HIGH_RISK_RULES) -> Column:
    """2 when any rule code equals a high-risk rule exactly (case matters), else NULL."""
    hit = F.exists(rule_tokens(c), lambda t: t.isin(*high_risk_rules))
    return F.when(hit, F.lit(SUSPICIOUS)).cast("int")
