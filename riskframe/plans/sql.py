"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

The SQL runs over the raw tables registered as views under their own names
(card_txns, legacy_txns, chargeback_raw, blacklist_raw, batch_runs). It is a
second, independent statement of each query, used to test the Spark jobs;
it shares only the constant vocabularies (markers, layouts, codes) with them.
Each statement is a module constant named for its query (``CLEAN_SUMMARY_SQL``
states what ``clean_summary`` returns); ``reference_sql()`` maps names to them.
"""

from __future__ import annotations

from riskframe.functions.codes import CURRENCY_ALIASES, TXN_TYPE_CODES
from riskframe.functions.text import NUMBER_PATTERN, WHITESPACE_CHARS, WHITESPACE_CLASS
from riskframe.functions.timeparse import TIME_LAYOUTS, layout_shape
from riskframe.functions.verdicts import (
    CHARGEBACK_FRAUD_MARKERS, CHARGEBACK_GENUINE_MARKERS, HIGH_RISK_RULES, MANUAL_FRAUD_MARKERS,
    MANUAL_GENUINE_MARKERS, MANUAL_SUSPICIOUS_MARKERS,
)

TXN_COLUMNS = ["row_id", "batch_id", "src_file", "txn_id", "card_no", "cardholder_name", "id_card", "phone", "txn_time",
               "txn_amount", "currency", "merchant_id", "merchant_name", "mcc", "txn_type", "channel", "country",
               "province", "city", "device_id", "ip", "pos_entry_mode", "installment", "cashback", "risk_score",
               "rule_hit", "manual_review", "manual_result", "auth_code", "issuer_bank", "acquirer_bank", "terminal_id",
               "email", "address"]

_WS = "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE_CHARS) + ")"


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def clean(x: str) -> str:
    return f"CASE WHEN {strip(x)} IN ('', 'nan') THEN NULL ELSE {strip(x)} END"


def _fix_format(layout: str) -> str:
    out, i = "", 0
    table = {"yyyy": "%Y", "MM": "%m", "dd": "%d", "HH": "%H", "mm": "%M", "ss": "%S",
             "M": "%m", "d": "%d", "H": "%H", "m": "%M", "s": "%S"}
    while i < len(layout):
        if layout[i] == "'":
            j = layout.index("'", i + 1)
            out += layout[i + 1:j]
            i = j + 1
            continue
        for k in ("yyyy", "MM", "dd", "HH", "mm", "ss", "M", "d", "H", "m", "s"):
            if layout.startswith(k, i):
                out += table[k]
                i += len(k)
                break
        else:
            out += layout[i]
            i += 1
    return out


def parse_time(x: str) -> str:
    parts = [f"CASE WHEN regexp_full_match({x}, {_lit(layout_shape(f)[1:-1])}) THEN try_strptime({x}, {_lit(_fix_format(f))}) END"
             for f in TIME_LAYOUTS]
    return "coalesce(" + ", ".join(parts) + ")"


_NOISE = "[¥￥$," + WHITESPACE_CLASS[1:]


def amount_parts(x: str) -> tuple[str, str]:
    s = f"regexp_replace({x}, {_lit(_NOISE)}, '', 'g')"
    paren = f"regexp_full_match({s}, '\\(.*\\)')"
    minus = f"starts_with({s}, '-')"
    inner = f"CASE WHEN {paren} THEN substr({s}, 2, length({s}) - 2) WHEN {minus} THEN substr({s}, 2) ELSE {s} END"
    value = f"CASE WHEN regexp_full_match({inner}, {_lit(NUMBER_PATTERN[1:-1])}) THEN try_cast({inner} AS DECIMAL(20,4)) END"
    amount = f"CAST(CASE WHEN ({paren}) OR ({minus}) THEN -abs({value}) ELSE {value} END AS DECIMAL(20,4))"
    reformatted = (f"coalesce(({amount}) IS NOT NULL AND (regexp_matches({x}, {_lit(_NOISE)}) OR ({paren}) OR ({minus})), false)")
    return amount, reformatted


def to_number(x: str) -> str:
    t = f"trim(CAST({x} AS VARCHAR))"
    return f"CASE WHEN regexp_full_match({t}, {_lit(NUMBER_PATTERN[1:-1])}) THEN try_cast({t} AS DOUBLE) END"


def currency(x: str) -> str:
    whens = " ".join(f"WHEN {_lit(k)} THEN {_lit(v)}" for k, v in CURRENCY_ALIASES.items())
    return f"CASE upper({x}) {whens} ELSE upper({x}) END"


def txn_type(x: str) -> str:
    whens = " ".join(f"WHEN {_lit(k)} THEN {_lit(v)}" for k, v in TXN_TYPE_CODES.items())
    return f"CASE upper({strip(x)}) {whens} ELSE {x} END"


def _any(x: str, markers: tuple[str, ...]) -> str:
    return "(" + " OR ".join(f"strpos(lower({x}), {_lit(m)}) > 0" for m in markers) + ")"


def chargeback_verdict(x: str) -> str:
    return (f"CAST(CASE WHEN {_any(x, CHARGEBACK_FRAUD_MARKERS)} THEN 1 "
            f"WHEN {_any(x, CHARGEBACK_GENUINE_MARKERS)} THEN 0 END AS INTEGER)")


def manual_verdict(x: str) -> str:
    return (f"CAST(CASE WHEN {_any(x, MANUAL_FRAUD_MARKERS)} THEN 1 WHEN {_any(x, MANUAL_SUSPICIOUS_MARKERS)} THEN 2 "
            f"WHEN {_any(x, MANUAL_GENUINE_MARKERS)} THEN 0 END AS INTEGER)")


def rule_verdict(x: str) -> str:
    tokens = f"CASE WHEN strpos({x}, ',') > 0 THEN string_split({x}, ',') ELSE string_split({x}, '|') END"
    rules = "[" + ", ".join(_lit(r) for r in HIGH_RISK_RULES) + "]"
    return (f"CAST(CASE WHEN list_has_any(list_transform({tokens}, lambda t: {strip('t')}), {rules}) "
            f"THEN 2 END AS INTEGER)")


def ratio4(num: str, den: str) -> str:
    return f"(round_even(CAST({num} AS DOUBLE) * 10000.0 / CAST({den} AS DOUBLE), 0) / 10000.0)"


def cnt(cond: str) -> str:
    return f"CAST(count_if({cond}) AS BIGINT)"


def _cleaned_select() -> str:
    amount, _ = amount_parts("txn_amount")
    cols = []
    for c in TXN_COLUMNS:
        if c == "row_id":
            cols.append("row_id")
        elif c == "txn_time":
            cols.append(f"CAST({parse_time('txn_time')} AS TIMESTAMP) AS txn_time")
        elif c == "txn_amount":
            cols.append(f"{amount} AS txn_amount")
        elif c == "currency":
            cols.append(f"{currency(clean('currency'))} AS currency")
        elif c == "txn_type":
            cols.append(f"{txn_type(clean('txn_type'))} AS txn_type")
        else:
            cols.append(f"{clean(c)} AS {c}")
    return ", ".join(cols)


DEDUP_CTE = "dedup AS (SELECT * FROM card_txns QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY row_id) = 1)"
CLEANED_CTES = (DEDUP_CTE + ", typed AS (SELECT " + _cleaned_select() + " FROM dedup), "
                "cleaned AS (SELECT * FROM typed WHERE txn_time IS NOT NULL AND txn_amount IS NOT NULL)")

_BLACKLIST_TYPES = {"card": "card_no", "phone": "phone", "id_card": "id_card", "merchant": "merchant_id"}
EVIDENCE_CTES = (
    CLEANED_CTES + ", "
    "cb_verdicts AS (SELECT txn_id, row_id, " + chargeback_verdict("chargeback_result") + " AS verdict FROM chargeback_raw), "
    "cb_last AS (SELECT txn_id AS cb_key, arg_max(verdict, row_id) AS chargeback_verdict FROM cb_verdicts "
    "WHERE verdict IS NOT NULL AND txn_id IS NOT NULL GROUP BY txn_id), "
    "bl AS (SELECT DISTINCT lower(entity_type) AS t, entity_value AS v FROM blacklist_raw WHERE entity_value IS NOT NULL), "
    "evidence AS (SELECT c.*, cb.chargeback_verdict, " + manual_verdict("c.manual_result") + " AS manual_verdict, "
    + rule_verdict("c.rule_hit") + " AS rule_verdict, ("
    + " OR ".join(f"EXISTS (SELECT 1 FROM bl WHERE bl.t = {_lit(t)} AND bl.v = c.{col})" for t, col in _BLACKLIST_TYPES.items())
    + ") AS blacklist_hit FROM cleaned c LEFT JOIN cb_last cb ON c.txn_id = cb.cb_key)"
)
LABELLED_CTES = (
    EVIDENCE_CTES + ", labelled_ev AS (SELECT *, CAST(coalesce(chargeback_verdict, manual_verdict, rule_verdict, "
    "CASE WHEN blacklist_hit THEN 2 END, 0) AS INTEGER) AS fraud_label, CASE WHEN chargeback_verdict IS NOT NULL "
    "THEN 'chargeback' WHEN manual_verdict IS NOT NULL THEN 'manual' WHEN rule_verdict IS NOT NULL THEN 'rule' "
    "WHEN blacklist_hit THEN 'blacklist' ELSE 'unknown' END AS label_source FROM evidence), "
    "labelled AS (SELECT * EXCLUDE (chargeback_verdict, manual_verdict, rule_verdict, blacklist_hit) FROM labelled_ev)"
)


def with_labelled(select: str) -> str:
    return "WITH " + LABELLED_CTES + " " + select


def with_cleaned(select: str) -> str:
    return "WITH " + CLEANED_CTES + " " + select


DATE_SPLIT_CTE = ("dsplit AS (SELECT *, CASE WHEN txn_time <= TIMESTAMP '2024-08-31 00:00:00' THEN 'train' "
                  "WHEN txn_time <= TIMESTAMP '2024-09-30 00:00:00' THEN 'valid' ELSE 'backtest' END AS split "
                  "FROM labelled WHERE txn_time IS NOT NULL)")

DIMENSIONS = ("channel", "mcc", "province", "city", "txn_type", "acquirer_bank")


def _dimension_summary(dims: tuple[str, ...]) -> str:
    parts = " UNION ALL ".join(f"SELECT {i} AS i, {_lit(d)} AS dimension, CAST({d} AS VARCHAR) AS value, fraud_label, "
                               f"txn_amount FROM labelled WHERE {d} IS NOT NULL" for i, d in enumerate(dims))
    return (f"long AS ({parts}), agg AS (SELECT i, dimension, value, count(*) AS total, {cnt('fraud_label = 1')} AS fraud, "
            f"{cnt('fraud_label = 2')} AS suspicious, {cnt('fraud_label = 0')} AS genuine, "
            f"CAST(sum(txn_amount) AS DECIMAL(30,4)) AS amount_sum FROM long GROUP BY i, dimension, value), "
            f"tot AS (SELECT i, sum(total) AS rows_, sum(fraud) AS frauds_ FROM agg GROUP BY i), "
            f"dsum AS (SELECT a.dimension, a.value, a.total, a.fraud, a.suspicious, a.genuine, a.amount_sum, "
            f"{ratio4('a.fraud', 'a.total')} AS fraud_rate, {ratio4('a.total', 't.rows_')} AS row_share, "
            f"{ratio4('a.fraud', 'greatest(t.frauds_, 1)')} AS fraud_share, a.i FROM agg a JOIN tot t USING (i)), "
            f"dsummary AS (SELECT *, CASE WHEN fraud_rate <= 0.005 THEN 'low' WHEN fraud_rate <= 0.02 THEN 'medium' "
            f"WHEN fraud_rate <= 0.05 THEN 'high' ELSE 'critical' END AS risk_band FROM dsum)")


ENTITIES = ("card_no", "merchant_id", "device_id", "province", "city", "mcc")
_ENTITY_LONG = " UNION ALL ".join(
    f"SELECT {i} AS i, {_lit(e)} AS entity_type, CAST({e} AS VARCHAR) AS entity_value, row_id, txn_time, txn_amount, "
    f"fraud_label, merchant_id, province, device_id FROM labelled WHERE {e} IS NOT NULL" for i, e in enumerate(ENTITIES))
ENTITY_CTES = (
    f"elong AS ({_ENTITY_LONG}), "
    "estats AS (SELECT i, entity_type, entity_value, count(*) AS txn_count, CAST(sum(txn_amount) AS DECIMAL(30,4)) AS amount_sum, "
    f"{cnt('fraud_label = 1')} AS fraud_count, {cnt('fraud_label = 2')} AS suspicious_count, "
    "CAST(count(DISTINCT merchant_id) AS BIGINT) AS merchant_count, CAST(count(DISTINCT province) AS BIGINT) AS province_count, "
    "CAST(count(DISTINCT device_id) AS BIGINT) AS device_count, "
    "CAST(count_if(fraud_label = 1) AS DOUBLE) / count(*) AS fraud_rate FROM elong GROUP BY i, entity_type, entity_value), "
    "estats_b AS (SELECT *, CASE WHEN fraud_rate <= 0.01 THEN 'low' WHEN fraud_rate <= 0.05 THEN 'medium' "
    "WHEN fraud_rate <= 0.2 THEN 'high' ELSE 'critical' END AS risk_band FROM estats), "
    "egaps AS (SELECT entity_type, entity_value, row_id, "
    "date_diff('microsecond', lag(txn_time) OVER w, txn_time) / 3.6e9 AS gap_hours, "
    "CASE WHEN lag(txn_amount) OVER w > 0 THEN CAST(txn_amount AS DOUBLE) / CAST(lag(txn_amount) OVER w AS DOUBLE) END AS amount_ratio "
    "FROM elong WHERE txn_time IS NOT NULL WINDOW w AS (PARTITION BY entity_type, entity_value ORDER BY txn_time, row_id)), "
    "evel AS (SELECT entity_type, entity_value, avg(gap_hours) AS mean_gap_hours, min(gap_hours) * 60.0 AS min_gap_minutes, "
    "max(gap_hours) AS max_gap_hours, CASE WHEN avg(gap_hours) > 0 THEN stddev_samp(gap_hours) / avg(gap_hours) ELSE 0.0 END AS gap_cv, "
    "CASE WHEN avg(amount_ratio) > 0 THEN stddev_samp(amount_ratio) / avg(amount_ratio) ELSE 0.0 END AS amount_ratio_cv "
    "FROM egaps GROUP BY entity_type, entity_value), "
    "eprofile AS (SELECT s.entity_type, s.entity_value, s.txn_count, s.amount_sum, s.fraud_count, s.suspicious_count, "
    "s.merchant_count, s.province_count, s.device_count, s.fraud_rate, s.risk_band, v.mean_gap_hours, v.min_gap_minutes, "
    "v.max_gap_hours, v.gap_cv, v.amount_ratio_cv FROM estats_b s LEFT JOIN evel v USING (entity_type, entity_value))"
)

COMPARE_CTES = (
    "base AS (SELECT * FROM labelled WHERE batch_id = 'B2024-07'), new AS (SELECT * FROM labelled WHERE batch_id = 'B2024-08')"
)


def _rate_pct(f: str, t: str) -> str:
    return f"coalesce(round_even(CAST({f} AS DOUBLE) * 1000000.0 / nullif(CAST({t} AS DOUBLE), 0), 0) / 10000.0, 0.0)"


def _pct_change(b: str, n: str) -> str:
    return (f"CASE WHEN {b} <> 0 THEN round_even(({n} - {b}) * 100.0 / abs({b}), 2) WHEN {n} = 0 THEN 0.0 END")


_OVERALL = (
    "sides AS (SELECT 'base' AS side, fraud_label FROM base UNION ALL SELECT 'new', fraud_label FROM new), "
    "m AS (SELECT " + ", ".join(
        f"CAST(count_if(side = '{s}'{c}) AS DOUBLE) AS {s}_{name}" for s in ("base", "new")
        for name, c in (("total", ""), ("fraud", " AND fraud_label = 1"), ("suspicious", " AND fraud_label = 2"),
                        ("genuine", " AND fraud_label = 0"))) + " FROM sides), "
    "ov AS (SELECT 'total' AS metric, base_total AS base, new_total AS new FROM m UNION ALL "
    "SELECT 'fraud', base_fraud, new_fraud FROM m UNION ALL SELECT 'suspicious', base_suspicious, new_suspicious FROM m "
    "UNION ALL SELECT 'genuine', base_genuine, new_genuine FROM m UNION ALL SELECT 'fraud_rate_pct', "
    + _rate_pct("base_fraud", "base_total") + ", " + _rate_pct("new_fraud", "new_total") + " FROM m), "
    "overall AS (SELECT metric, base, new, CASE WHEN metric = 'fraud_rate_pct' THEN round_even(new - base, 4) "
    "ELSE new - base END AS diff, " + _pct_change("base", "new") + " AS pct_change, (base = 0 AND new <> 0) AS from_zero FROM ov)"
)

_COMPARE_DIMS = ("month",) + DIMENSIONS
_DIFFS = (
    "sides2 AS (SELECT true AS b, false AS n, * FROM base UNION ALL SELECT false, true, * FROM new), "
    "dl AS (" + " UNION ALL ".join(
        f"SELECT {i} AS i, {_lit(d)} AS dimension, "
        + ("strftime(txn_time, '%Y-%m')" if d == "month" else f"CAST({d} AS VARCHAR)")
        + " AS value, b, n, fraud_label FROM sides2" for i, d in enumerate(_COMPARE_DIMS)) + "), "
    "da AS (SELECT i, dimension, value, CAST(count_if(b) AS BIGINT) AS base_total, CAST(count_if(b AND fraud_label = 1) AS BIGINT) AS base_fraud, "
    "CAST(count_if(n) AS BIGINT) AS new_total, CAST(count_if(n AND fraud_label = 1) AS BIGINT) AS new_fraud FROM dl GROUP BY i, dimension, value), "
    "diffs AS (SELECT dimension, value, base_total, base_fraud, " + _rate_pct("base_fraud", "base_total") + " AS base_rate_pct, "
    "new_total, new_fraud, " + _rate_pct("new_fraud", "new_total") + " AS new_rate_pct, new_total - base_total AS total_diff, "
    "new_fraud - base_fraud AS fraud_diff, round_even(" + _rate_pct("new_fraud", "new_total") + " - "
    + _rate_pct("base_fraud", "base_total") + ", 4) AS rate_diff, "
    + _pct_change("CAST(base_fraud AS DOUBLE)", "CAST(new_fraud AS DOUBLE)") + " AS fraud_pct_change, "
    "(base_fraud = 0 AND new_fraud <> 0) AS from_zero FROM da)"
)
_MOVERS = (
    "movers AS (SELECT dimension, 'rising' AS direction, CAST(row_number() OVER (PARTITION BY dimension ORDER BY fraud_diff DESC, "
    "value ASC NULLS LAST) AS INTEGER) AS rank, value, base_fraud, new_fraud, fraud_diff, rate_diff FROM diffs WHERE fraud_diff > 0 "
    "UNION ALL SELECT dimension, 'falling', CAST(row_number() OVER (PARTITION BY dimension ORDER BY fraud_diff ASC, "
    "value ASC NULLS LAST) AS INTEGER), value, base_fraud, new_fraud, fraud_diff, rate_diff FROM diffs WHERE fraud_diff < 0), "
    "top_movers AS (SELECT * FROM movers WHERE (direction = 'rising' AND rank <= 5) OR (direction = 'falling' AND rank <= 3))"
)




def _stars(n: str) -> str:
    return f"repeat('*', CAST(greatest({n}, 0) AS BIGINT))"


def _keep(s: str, head: int, tail: int) -> str:
    return f"(left({s}, {head}) || {_stars(f'length({s}) - {head + tail}')} || right({s}, {tail}))"


def _short_long(x: str, limit: int, head: int, tail: int) -> str:
    s = strip(x)
    return f"CASE WHEN length({s}) <= {limit} THEN left({s}, 2) || {_stars(f'length({s}) - 2')} ELSE {_keep(s, head, tail)} END"


def _mask_card(x: str) -> str:
    s = f"replace({strip(x)}, ' ', '')"
    return f"CASE WHEN length({s}) <= 10 THEN {_stars(f'length({s})')} ELSE {_keep(s, 6, 4)} END"


def _mask_name(x: str) -> str:
    s = strip(x)
    return (f"CASE WHEN {x} IS NULL THEN NULL WHEN length({s}) <= 1 THEN '*' WHEN length({s}) = 2 THEN left({s}, 1) || '*' "
            f"ELSE {_keep(s, 1, 1)} END")


def _mask_email(x: str) -> str:
    at = f"strpos({x}, '@')"
    local = f"left({x}, {at} - 1)"
    domain = f"substr({x}, {at} + 1)"
    masked_local = f"CASE WHEN length({local}) <= 2 THEN {_stars(f'length({local})')} ELSE left({local}, 2) || {_stars(f'length({local}) - 2')} END"
    return f"CASE WHEN {at} > 0 THEN {masked_local} || '@' || {domain} ELSE {_short_long(x, 8, 4, 4)} END"


MASK_SQL = {
    "mask_card": _mask_card, "mask_name": _mask_name, "mask_id": lambda x: _short_long(x, 8, 4, 4),
    "mask_phone": lambda x: _short_long(x, 7, 3, 4), "mask_email": _mask_email,
    "mask_address": lambda x: _short_long(x, 6, 4, 2),
}


# Reference SQL per query, each constant named for the query whose result it states.

# Amount parsing and its reformatted flag, shared by several statements.
amount, reformatted = amount_parts("txn_amount")

DEDUP_FIRST_SQL = "WITH " + DEDUP_CTE + " SELECT row_id, txn_id, txn_amount FROM dedup"
PARSE_TIME_SQL = f"SELECT row_id, txn_time, CAST({parse_time('txn_time')} AS TIMESTAMP) AS txn_ts FROM card_txns"
PARSE_AMOUNT_SQL = f"SELECT row_id, txn_amount, {amount} AS amount, {reformatted} AS reformatted FROM card_txns"
DROP_INVALID_SQL = ("SELECT * FROM (SELECT row_id, CAST(" + parse_time("txn_time") + " AS TIMESTAMP) AS txn_time, "
                    + amount + " AS txn_amount FROM card_txns) WHERE txn_time IS NOT NULL AND txn_amount IS NOT NULL")
TRIM_STRINGS_SQL = ("SELECT row_id, " + ", ".join(f"{clean(c)} AS {c}" for c in (
    "card_no", "cardholder_name", "txn_time", "txn_amount", "currency", "risk_score", "channel", "email")) + " FROM card_txns")
NORMALIZE_CURRENCY_SQL = f"SELECT row_id, {currency(clean('currency'))} AS currency FROM card_txns"
NORMALIZE_TXN_TYPE_SQL = f"SELECT row_id, {txn_type('txn_type')} AS txn_type FROM card_txns"
CLEAN_TRANSACTIONS_SQL = with_cleaned("SELECT * FROM cleaned")
CLEAN_SUMMARY_SQL = ("WITH " + DEDUP_CTE + ", f AS (SELECT CAST(" + parse_time("txn_time") + " AS TIMESTAMP) AS t, "
                     + amount + " AS a, " + reformatted + " AS r FROM dedup) SELECT "
                     "(SELECT count(*) FROM card_txns) AS initial_rows, "
                     "(SELECT count(*) FROM card_txns) - count(*) AS duplicates_removed, "
                     + cnt("t IS NULL") + " AS bad_time_removed, " + cnt("t IS NOT NULL AND a IS NULL")
                     + " AS bad_amount_removed, " + cnt("t IS NOT NULL AND a IS NOT NULL") + " AS final_rows, "
                     + cnt("t IS NOT NULL") + " AS times_parsed, " + cnt("t IS NOT NULL AND a IS NOT NULL AND r")
                     + " AS amounts_reformatted FROM f")
CHARGEBACK_VERDICT_SQL = f"SELECT row_id, chargeback_result, {chargeback_verdict('chargeback_result')} AS verdict FROM chargeback_raw"
MANUAL_VERDICT_SQL = (f"SELECT row_id, {clean('manual_result')} AS manual_result, "
                      f"{manual_verdict(clean('manual_result'))} AS verdict FROM card_txns")
RULE_VERDICT_SQL = f"SELECT row_id, rule_hit, {rule_verdict('rule_hit')} AS verdict FROM card_txns"
JOIN_CHARGEBACKS_SQL = "WITH " + EVIDENCE_CTES + " SELECT row_id, txn_id, chargeback_verdict FROM evidence"
BLACKLIST_HIT_SQL = "WITH " + EVIDENCE_CTES + " SELECT row_id, blacklist_hit AS hit FROM evidence"
RESOLVE_LABELS_SQL = with_labelled("SELECT row_id, fraud_label, label_source FROM labelled")
LABEL_TRANSACTIONS_SQL = with_labelled("SELECT * FROM labelled")
LABEL_SUMMARY_SQL = with_labelled(
    "SELECT total, genuine, fraud, suspicious, unknown, " + ", ".join(
       f"coalesce(CAST({k} AS DOUBLE) / nullif(total, 0), 0.0) AS {k}_share" for k in ("genuine", "fraud", "suspicious", "unknown"))
    + ", CAST(genuine AS DOUBLE) / nullif(fraud, 0) AS genuine_fraud_ratio, chargeback_evidence, manual_evidence, rule_evidence "
    "FROM (SELECT count(*) AS total, " + cnt("fraud_label = 0") + " AS genuine, " + cnt("fraud_label = 1") + " AS fraud, "
    + cnt("fraud_label = 2") + " AS suspicious, " + cnt("fraud_label = -1") + " AS unknown, "
    + cnt("chargeback_verdict IS NOT NULL") + " AS chargeback_evidence, " + cnt("manual_verdict IS NOT NULL")
    + " AS manual_evidence, " + cnt("rule_verdict = 2 OR blacklist_hit") + " AS rule_evidence FROM labelled_ev)")
LABEL_SOURCE_COUNTS_SQL = with_labelled("SELECT label_source, count(*) AS rows FROM labelled GROUP BY label_source "
                                        "ORDER BY rows DESC, label_source")
CHANNEL_FRAUD_SLICE_SQL = with_labelled(
    f"SELECT channel, count(*) AS rows, {cnt('fraud_label = 1')} AS fraud, {cnt('fraud_label = 2')} AS suspicious, "
    f"{cnt('fraud_label = 0')} AS genuine, CAST(sum(txn_amount) AS DECIMAL(30,4)) AS amount_sum, "
    f"{ratio4('count_if(fraud_label = 1)', 'count(*)')} AS fraud_rate FROM labelled WHERE channel IS NOT NULL GROUP BY channel")
FRAUD_METRICS_SQL = with_labelled(
    "SELECT total, genuine, fraud, suspicious, unknown, CAST(fraud AS DOUBLE) / greatest(total, 1) AS fraud_rate, "
    "CAST(fraud AS DOUBLE) / greatest(genuine + fraud + suspicious, 1) AS labelled_fraud_rate, "
    "CAST(genuine AS DOUBLE) / greatest(fraud, 1) AS genuine_fraud_ratio, "
    "CAST(genuine + fraud + suspicious AS DOUBLE) / greatest(total, 1) AS labelled_share FROM (SELECT count(*) AS total, "
    + cnt("fraud_label = 0") + " AS genuine, " + cnt("fraud_label = 1") + " AS fraud, " + cnt("fraud_label = 2")
    + " AS suspicious, " + cnt("fraud_label = -1") + " AS unknown FROM labelled)")
CLASS_IMBALANCE_SQL = with_labelled(
    "SELECT fraud_label, CASE fraud_label WHEN 0 THEN 'genuine' WHEN 1 THEN 'fraud' WHEN 2 THEN 'suspicious' "
    "WHEN -1 THEN 'unknown' ELSE CAST(fraud_label AS VARCHAR) END AS label_name, rows, "
    "CAST(rows AS DOUBLE) / sum(rows) OVER () AS share, "
    "CAST(rows AS DOUBLE) / greatest(sum(CASE WHEN fraud_label = 1 THEN rows ELSE 0 END) OVER (), 1) AS weight "
    "FROM (SELECT fraud_label, count(*) AS rows FROM labelled GROUP BY fraud_label) ORDER BY fraud_label")
FIELD_COVERAGE_SQL = with_labelled(
    "SELECT field, CAST(count_if(v IS NOT NULL AND " + strip("v") + " <> '') AS DOUBLE) / count(*) AS coverage, "
    "CAST(count(DISTINCT CASE WHEN v IS NOT NULL AND " + strip("v") + " <> '' THEN v END) AS BIGINT) AS distinct_values FROM ("
    + " UNION ALL ".join(f"SELECT {i} AS i, {_lit(c)} AS field, "
                        + ("strftime(txn_time, '%Y-%m-%d %H:%M:%S')" if c == "txn_time" else f"CAST({c} AS VARCHAR)")
                        + " AS v FROM labelled"
                        for i, c in enumerate(("card_no", "txn_time", "txn_amount", "merchant_id", "txn_type", "channel")))
    + ") GROUP BY i, field ORDER BY i")
MONTHLY_TREND_SQL = with_labelled(
    "SELECT month, total, fraud, suspicious, genuine, " + ratio4("fraud", "total") + " AS fraud_rate, "
    + ratio4("suspicious", "total") + " AS suspicious_rate, CASE WHEN prev > 0 THEN " + ratio4("fraud - prev", "prev")
    + " END AS fraud_change, coalesce(prev = 0 AND fraud > 0, false) AS from_zero FROM (SELECT *, lag(fraud) OVER (ORDER BY month) AS prev "
    "FROM (SELECT strftime(txn_time, '%Y-%m') AS month, count(*) AS total, " + cnt("fraud_label = 1") + " AS fraud, "
    + cnt("fraud_label = 2") + " AS suspicious, " + cnt("fraud_label = 0") + " AS genuine FROM labelled "
    "WHERE txn_time IS NOT NULL GROUP BY 1)) ORDER BY month")
DAILY_TREND_SQL = with_labelled(
    "SELECT day, total, fraud, " + ratio4("fraud", "total") + " AS fraud_rate FROM (SELECT CAST(txn_time AS DATE) AS day, "
    "count(*) AS total, " + cnt("fraud_label = 1") + " AS fraud FROM labelled WHERE txn_time IS NOT NULL GROUP BY 1) ORDER BY day")
WEEKDAY_TREND_SQL = with_labelled(
    "SELECT weekday, total, fraud, " + ratio4("fraud", "total") + " AS fraud_rate FROM (SELECT CAST(isodow(txn_time) - 1 AS INTEGER) "
    "AS weekday, count(*) AS total, " + cnt("fraud_label = 1") + " AS fraud FROM labelled WHERE txn_time IS NOT NULL GROUP BY 1) "
    "ORDER BY weekday")
DIMENSION_SUMMARY_SQL = with_labelled(", " + _dimension_summary(DIMENSIONS) + " SELECT dimension, value, total, fraud, "
                                      "suspicious, genuine, amount_sum, fraud_rate, row_share, fraud_share, risk_band "
                                      "FROM dsummary ORDER BY i, fraud DESC, value")
RISK_HOTSPOTS_SQL = with_labelled(
    ", " + _dimension_summary(DIMENSIONS) + ", r AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY fraud DESC, value) AS rk "
    "FROM dsummary), e AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY fraud DESC, value) AS rk FROM dsummary "
    "WHERE risk_band IN ('high', 'critical')), h AS (SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY fraud DESC, value) "
    "AS rk FROM dsummary WHERE fraud_rate >= 0.05), h6 AS (SELECT * FROM h WHERE rk <= 3 ORDER BY i, rk LIMIT 6) "
    "SELECT 'top' AS kind, dimension, CAST(rk AS INTEGER) AS rank, value, fraud, fraud_rate, risk_band FROM r WHERE rk <= 10 UNION ALL "
    "SELECT 'elevated', dimension, CAST(rk AS INTEGER), value, fraud, fraud_rate, risk_band FROM e WHERE rk <= 5 UNION ALL "
    "SELECT 'headline', dimension, CAST(rk AS INTEGER), value, fraud, fraud_rate, risk_band FROM h6")
TREND_ALERT_SQL = with_labelled(
    ", mt AS (SELECT strftime(txn_time, '%Y-%m') AS month, count(*) AS total, count_if(fraud_label = 1) AS fraud FROM labelled "
    "WHERE txn_time IS NOT NULL GROUP BY 1), ml AS (SELECT *, lag(fraud) OVER (ORDER BY month) AS prev FROM mt), "
    "o AS (SELECT CAST(count_if(fraud_label = 1) AS DOUBLE) / greatest(count(*), 1) AS fraud_rate FROM labelled), "
    "l AS (SELECT (SELECT count(*) FROM mt) AS months, month, CAST(fraud - prev AS DOUBLE) / greatest(prev, 1) AS chg FROM ml "
    "ORDER BY month DESC LIMIT 1) SELECT o.fraud_rate, CASE WHEN o.fraud_rate >= 0.05 THEN 'red' WHEN o.fraud_rate >= 0.01 "
    "THEN 'amber' ELSE 'green' END AS level, CASE WHEN l.months >= 2 THEN l.month END AS last_month, "
    "CASE WHEN l.months >= 2 THEN l.chg END AS last_change, CASE WHEN l.months < 2 OR l.months IS NULL THEN NULL "
    "WHEN l.chg > 0.3 THEN 'surge' WHEN l.chg < -0.3 THEN 'drop' ELSE 'stable' END AS trend FROM o LEFT JOIN l ON true")
SPLIT_BY_DATE_SQL = with_labelled(", " + DATE_SPLIT_CTE + " SELECT row_id, txn_time, split FROM dsplit")
LEAK_REPORT_SQL = with_labelled(
    ", " + DATE_SPLIT_CTE + ", tc AS (SELECT DISTINCT card_no FROM dsplit WHERE split = 'train' AND card_no IS NOT NULL), "
    "s AS (SELECT * FROM (VALUES ('valid'), ('backtest')) v(split)) SELECT s.split, CAST((SELECT count(*) FROM dsplit d "
    "WHERE d.split = s.split AND d.card_no IN (SELECT card_no FROM tc)) AS BIGINT) AS leaked_rows FROM s")
FIX_LEAK_SQL = with_labelled(
    ", " + DATE_SPLIT_CTE + ", tc AS (SELECT DISTINCT card_no FROM dsplit WHERE split = 'train' AND card_no IS NOT NULL) "
    "SELECT row_id, card_no, CASE WHEN split IN ('valid', 'backtest') AND card_no IN (SELECT card_no FROM tc) THEN 'train' "
    "ELSE split END AS split FROM dsplit")
SPLIT_SUMMARY_SQL = with_labelled(
    ", " + DATE_SPLIT_CTE + ", s AS (SELECT * FROM (VALUES ('train'), ('valid'), ('backtest')) v(split)) "
    "SELECT s.split, CAST(count(d.row_id) AS BIGINT) AS rows, coalesce(CAST(count(d.row_id) AS DOUBLE) / nullif((SELECT count(*) FROM dsplit), 0), 0.0) AS share, "
    "coalesce(CAST(count_if(d.fraud_label = 1) AS DOUBLE) / nullif(count(d.row_id), 0), 0.0) AS fraud_rate, "
    + ", ".join(f"CAST(count_if(d.fraud_label = {code}) AS BIGINT) AS {name}" for name, code in
               (("genuine", 0), ("fraud", 1), ("suspicious", 2), ("unknown", -1)))
    + " FROM s LEFT JOIN dsplit d ON d.split = s.split GROUP BY s.split")
SPLIT_COMPARISON_SQL = with_labelled(
    ", " + DATE_SPLIT_CTE + ", roles AS (SELECT 'all' AS role, fraud_label FROM labelled UNION ALL SELECT split, fraud_label FROM dsplit), "
    "s AS (SELECT * FROM (VALUES ('all'), ('train'), ('valid'), ('backtest')) v(role)) SELECT s.role, "
    "CAST(count(r.fraud_label) AS BIGINT) AS total, " + ", ".join(
       f"CAST(count_if(r.fraud_label = {code}) AS BIGINT) AS {name}" for name, code in
       (("genuine", 0), ("fraud", 1), ("suspicious", 2), ("unknown", -1)))
    + ", round_even(CAST(count_if(r.fraud_label = 1) AS DOUBLE) * 10000.0 / greatest(count(r.fraud_label), 1), 0) / 100.0 "
    "AS fraud_rate_pct FROM s LEFT JOIN roles r ON r.role = s.role GROUP BY s.role")
FILTER_EXPORT_ROWS_SQL = with_labelled(
    "SELECT row_id, fraud_label, txn_time FROM labelled WHERE fraud_label IN (1, 2) AND txn_time >= TIMESTAMP '2024-07-01 00:00:00' "
    "AND txn_time < TIMESTAMP '2024-09-01 00:00:00'")
SUBMISSION_TABLE_SQL = with_labelled(f"SELECT txn_id, fraud_label, {to_number('risk_score')} / 100.0 AS probability FROM labelled")
SHAPE_COLUMNS_SQL = with_labelled(
    "SELECT txn_id AS id, card_no, txn_amount, CASE fraud_label WHEN 1 THEN 'FRAUD' WHEN 0 THEN 'GENUINE' "
    "ELSE CAST(fraud_label AS VARCHAR) END AS label, channel FROM labelled")
DROP_NULL_ROWS_SQL = ("SELECT row_id, card_no, device_id, ip FROM card_txns WHERE card_no IS NOT NULL AND device_id IS NOT NULL "
                      "AND ip IS NOT NULL")
DROP_SPARSE_COLUMNS_SQL = (
    "SELECT column_name, non_null, non_null >= floor(n / 2) AS kept FROM (" + " UNION ALL ".join(
       f"SELECT {i} AS i, {_lit(c)} AS column_name, CAST(count({c}) AS BIGINT) AS non_null, count(*) AS n FROM card_txns"
       for i, c in enumerate(TXN_COLUMNS)) + ") ORDER BY i")
DISTINCT_ROWS_SQL = ("SELECT row_id, txn_id FROM card_txns QUALIFY row_number() OVER (PARTITION BY "
                     + ", ".join(c for c in TXN_COLUMNS if c != "row_id") + " ORDER BY row_id) = 1")
UNION_SOURCES_SQL = "SELECT 'card_txns' AS source_table, row_id, txn_id, merchant_name FROM card_txns"
IMPORT_CHARGEBACKS_SQL = ("SELECT row_id, txn_id, chargeback_time, chargeback_reason, chargeback_amount, chargeback_result "
                          "FROM chargeback_raw")
IMPORT_BLACKLIST_SQL = "SELECT row_id, entity_type, entity_value, list_time, risk_level, source FROM blacklist_raw"
ENTITY_STATS_SQL = with_labelled(", " + ENTITY_CTES + " SELECT entity_type, entity_value, txn_count, amount_sum, fraud_count, "
                                 "suspicious_count, merchant_count, province_count, device_count, fraud_rate, risk_band FROM estats_b")
ENTITY_VELOCITY_SQL = with_labelled(", " + ENTITY_CTES + " SELECT * FROM evel")
ENTITY_PROFILE_SQL = with_labelled(", " + ENTITY_CTES + " SELECT * FROM eprofile")
PROFILE_ENTITIES_SQL = ENTITY_PROFILE_SQL
ENTITY_LAGS_SQL = with_labelled(", " + ENTITY_CTES + " SELECT row_id, entity_value AS card_no, gap_hours, amount_ratio "
                                "FROM egaps WHERE entity_type = 'card_no'")
TOP_ENTITIES_SQL = with_labelled(
    ", " + ENTITY_CTES + " SELECT entity_type, CAST(rk AS INTEGER) AS rank, entity_value, txn_count, fraud_count, fraud_rate FROM "
    "(SELECT *, row_number() OVER (PARTITION BY entity_type ORDER BY fraud_count DESC, entity_value) AS rk FROM estats_b) WHERE rk <= 20")
ENTITY_ANOMALIES_SQL = with_labelled(
    ", " + ENTITY_CTES + ", ea AS (SELECT *, concat_ws('; ', CASE WHEN fraud_rate >= 0.05 AND fraud_count >= 1 THEN 'high_fraud_rate' END, "
    "CASE WHEN txn_count >= 20 THEN 'high_frequency' END, CASE WHEN mean_gap_hours < 1 THEN 'short_interval' END, "
    "CASE WHEN province_count >= 5 THEN 'many_provinces' END, CASE WHEN device_count >= 5 THEN 'many_devices' END) AS reasons "
    "FROM eprofile) SELECT entity_type, entity_value, txn_count, fraud_count, fraud_rate, reasons FROM ea WHERE reasons <> ''")
DATASET_OVERVIEW_SQL = with_labelled(
    "SELECT count(*) AS rows, CAST(count(DISTINCT card_no) AS BIGINT) AS cards, CAST(count(DISTINCT merchant_id) AS BIGINT) AS merchants, "
    "CAST(count(DISTINCT device_id) AS BIGINT) AS devices, CAST(count(DISTINCT province) AS BIGINT) AS provinces, "
    + cnt("fraud_label = 1") + " AS frauds, coalesce(CAST(count_if(fraud_label = 1) AS DOUBLE) / nullif(count(*), 0), 0.0) "
    "AS fraud_rate FROM labelled")
COMPARE_OVERALL_SQL = with_labelled(", " + COMPARE_CTES + ", " + _OVERALL + " SELECT * FROM overall")
COMPARE_DIMENSIONS_SQL = with_labelled(", " + COMPARE_CTES + ", " + _DIFFS + " SELECT * FROM diffs")
TOP_MOVERS_SQL = with_labelled(", " + COMPARE_CTES + ", " + _DIFFS + ", " + _MOVERS + " SELECT * FROM top_movers")
DRIFT_ALERTS_SQL = with_labelled(
    ", " + COMPARE_CTES + ", " + _OVERALL + ", " + _DIFFS + ", " + _MOVERS + " SELECT 'overall' AS scope, CAST(NULL AS VARCHAR) AS value, "
    "CASE WHEN abs(diff) < 0.1 THEN 'green' WHEN abs(diff) < 0.5 THEN 'amber' ELSE 'red' END AS level, "
    "CASE WHEN diff > 0.3 THEN 'rising' WHEN diff < -0.3 THEN 'falling' ELSE 'stable' END AS trend, diff AS rate_change_pp, "
    "CAST(NULL AS BIGINT) AS fraud_diff FROM overall WHERE metric = 'fraud_rate_pct' UNION ALL SELECT dimension, value, NULL, NULL, "
    "rate_diff, fraud_diff FROM top_movers WHERE direction = 'rising' AND rank = 1 AND fraud_diff >= 3")
COMPARE_BATCHES_SQL = DRIFT_ALERTS_SQL
GATE_RATE_RANGE_SQL = with_labelled(
    "SELECT 'rate_range' AS gate, CASE WHEN r IS NULL THEN 'SKIP' WHEN r BETWEEN 0.0005 AND 0.15 THEN 'PASS' ELSE 'WARN' END AS status, "
    "CASE WHEN r IS NULL OR r BETWEEN 0.0005 AND 0.15 THEN 'none' ELSE 'minor' END AS severity, r AS observed FROM "
    "(SELECT CAST(count_if(fraud_label = 1) AS DOUBLE) / nullif(count(*), 0) AS r FROM labelled)")
GATE_RATE_VOLATILITY_SQL = with_labelled(
    ", cur AS (SELECT count(*) AS rows, CAST(count_if(fraud_label = 1) AS DOUBLE) * 100.0 / nullif(count(*), 0) AS c FROM labelled), "
    "h AS (SELECT *, row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS n FROM batch_runs WHERE task_name = 'daily_card_risk'), "
    "p AS (SELECT CAST(fraud_rows AS DOUBLE) * 100.0 / total_rows AS p FROM h WHERE n <= 10 AND total_rows > 0 ORDER BY n LIMIT 1), "
    "j AS (SELECT cur.rows, cur.c, p.p FROM cur LEFT JOIN p ON true), g AS (SELECT *, CASE WHEN p > 0 THEN abs(c - p) / p * 100.0 END AS o FROM j) "
    "SELECT 'rate_volatility' AS gate, CASE WHEN p IS NULL OR rows = 0 THEN 'SKIP' WHEN p = 0 AND c > 0 THEN 'WARN' "
    "WHEN o > 50 THEN 'WARN' ELSE 'PASS' END AS status, CASE WHEN p IS NULL OR rows = 0 THEN 'none' WHEN (p = 0 AND c > 0) OR o > 50 "
    "THEN 'major' ELSE 'none' END AS severity, c AS current_pct, p AS previous_pct, o AS observed FROM g")
GATE_NON_EMPTY_SQL = with_labelled(
    ", n AS (SELECT fraud_label, count(*) AS c FROM labelled GROUP BY fraud_label), t AS (SELECT CAST(coalesce(sum(floor(CAST(c AS DOUBLE) * 0.7)), 0) AS BIGINT) AS train FROM n), "
    "a AS (SELECT count(*) AS c FROM labelled) SELECT 'non_empty_labelled' AS gate, CASE WHEN c = 0 THEN 'BLOCK' ELSE 'PASS' END AS status, "
    "CASE WHEN c = 0 THEN 'critical' ELSE 'none' END AS severity, c AS observed FROM a UNION ALL SELECT 'non_empty_train', "
    "CASE WHEN train = 0 THEN 'BLOCK' ELSE 'PASS' END, CASE WHEN train = 0 THEN 'major' ELSE 'none' END, train FROM t")
MASK_CARD_SQL = f"SELECT row_id, card_no, {MASK_SQL['mask_card']('card_no')} AS masked FROM card_txns"
MASK_NAME_SQL = f"SELECT row_id, cardholder_name, {MASK_SQL['mask_name']('cardholder_name')} AS masked FROM card_txns"
MASK_ID_SQL = f"SELECT row_id, id_card, {MASK_SQL['mask_id']('id_card')} AS masked FROM card_txns"
MASK_PHONE_SQL = f"SELECT row_id, phone, {MASK_SQL['mask_phone']('phone')} AS masked FROM card_txns"
MASK_EMAIL_SQL = f"SELECT row_id, email, {MASK_SQL['mask_email']('email')} AS masked FROM card_txns"
MASK_ADDRESS_SQL = f"SELECT row_id, address, {MASK_SQL['mask_address']('address')} AS masked FROM card_txns"
HASH_COLUMN_SQL = "SELECT row_id, device_id, substr(sha256(device_id), 1, 16) AS hashed FROM card_txns"
MASK_TABLE_SQL = ("SELECT row_id, " + ", ".join(f"{MASK_SQL[f](c)} AS {c}" for c, f in (
    ("card_no", "mask_card"), ("cardholder_name", "mask_name"), ("id_card", "mask_id"), ("phone", "mask_phone"),
    ("email", "mask_email"), ("address", "mask_address"))) + ", substr(sha256(device_id), 1, 16) AS device_id, "
    "substr(sha256(ip), 1, 16) AS ip, '[REDACTED]' AS auth_code, txn_id FROM card_txns")
MASK_SUMMARY_SQL = with_labelled(
    ", " + DATE_SPLIT_CTE + " SELECT split, count(*) AS rows, 8 AS columns_treated, CAST(sum(" + " + ".join(
       f"CAST(({c}) IS DISTINCT FROM ({MASK_SQL[f](c)}) AS BIGINT)" for c, f in (
           ("card_no", "mask_card"), ("cardholder_name", "mask_name"), ("id_card", "mask_id"), ("phone", "mask_phone"),
           ("email", "mask_email"), ("address", "mask_address")))
    + " + CAST(device_id IS DISTINCT FROM substr(sha256(device_id), 1, 16) AS BIGINT)"
    " + CAST(ip IS DISTINCT FROM substr(sha256(ip), 1, 16) AS BIGINT)) AS BIGINT) AS cells_changed FROM dsplit GROUP BY split ORDER BY split")

BACKFILL_BATCHES_SQL = with_labelled(
    ", new AS (SELECT b.batch_id, count(l.row_id) AS total, count_if(l.fraud_label = 1) AS frauds, "
    "row_number() OVER (ORDER BY b.batch_id) AS place FROM (SELECT DISTINCT batch_id FROM card_txns) b "
    "LEFT JOIN labelled l ON l.batch_id = b.batch_id GROUP BY b.batch_id), "
    "old AS (SELECT run_id, started_at, sum(total_rows) AS total, sum(fraud_rows) AS frauds FROM batch_runs "
    "WHERE task_name = 'daily_card_risk' GROUP BY run_id, started_at), "
    "runs AS (SELECT NULL AS batch_id, total, frauds, -row_number() OVER (ORDER BY started_at DESC, run_id DESC) AS place FROM old "
    "UNION ALL SELECT batch_id, total, frauds, place FROM new), "
    "rated AS (SELECT *, CAST(frauds AS DOUBLE) * 100.0 / nullif(CAST(total AS DOUBLE), 0) AS rate FROM runs), "
    "gated AS (SELECT *, last_value(rate IGNORE NULLS) OVER (ORDER BY place ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS previous "
    "FROM rated) SELECT batch_id, CAST(total AS BIGINT) AS total_rows, CAST(frauds AS BIGINT) AS fraud_rows, "
    "round_even(CAST(frauds AS DOUBLE) * 1000000.0 / nullif(CAST(total AS DOUBLE), 0), 0) / 10000.0 AS fraud_rate_pct, "
    "previous AS previous_pct, CASE WHEN previous IS NULL OR rate IS NULL THEN 'SKIP' WHEN previous = 0 AND rate > 0 THEN 'WARN' "
    "WHEN previous > 0 AND abs(rate - previous) / previous * 100.0 > 50 THEN 'WARN' ELSE 'PASS' END AS volatility_status, "
    "CASE WHEN rate IS NULL THEN 'SKIP' WHEN rate / 100 BETWEEN 0.0005 AND 0.15 THEN 'PASS' ELSE 'WARN' END AS range_status "
    "FROM gated WHERE batch_id IS NOT NULL")
# No gate blocks this batch as long as it has rows and all required fields.
PREPARE_CONFIGURED_BATCH_SQL = with_labelled(
    ", " + DATE_SPLIT_CTE + ", tc AS (SELECT DISTINCT card_no FROM dsplit WHERE split = 'train' AND card_no IS NOT NULL) "
    f"SELECT txn_id AS trans_id, {_mask_card('card_no')} AS card_no, {_mask_name('cardholder_name')} AS cardholder_name, "
    "txn_time AS trans_time, txn_amount AS amount, currency, merchant_id, merchant_name, "
    "CASE txn_type WHEN '消费' THEN 'PURCHASE' WHEN '取现' THEN 'WITHDRAW' WHEN '转账' THEN 'TRANSFER' ELSE txn_type END AS txn_type, "
    "channel, province, city, mcc, substr(sha256(device_id || 'my_bank_salt_2024'), 1, 16) AS device_id, "
    "CASE fraud_label WHEN 0 THEN 'GENUINE' WHEN 1 THEN 'FRAUD' WHEN 2 THEN 'SUSPICIOUS' END AS fraud_label, label_source, risk_score, "
    "CASE WHEN card_no IN (SELECT card_no FROM tc) THEN 'train' ELSE split END AS split FROM dsplit")

COMPROMISE_POINTS_SQL = with_labelled(
    ", u AS (SELECT card_no, merchant_id, txn_time, fraud_label FROM labelled WHERE card_no IS NOT NULL), "
    "f AS (SELECT card_no, min(txn_time) AS t FROM u WHERE fraud_label = 1 GROUP BY card_no), "
    "e AS (SELECT merchant_id, count(DISTINCT u.card_no) AS n FROM u JOIN f ON u.card_no = f.card_no "
    "AND u.txn_time >= f.t - INTERVAL 30 DAY AND u.txn_time < f.t WHERE merchant_id IS NOT NULL GROUP BY merchant_id), "
    "a AS (SELECT merchant_id, count(DISTINCT card_no) AS n FROM u GROUP BY merchant_id) "
    "SELECT e.merchant_id, CAST(e.n AS BIGINT) AS exposed_victims, CAST(a.n AS BIGINT) AS all_cards, e.n / a.n AS victim_share, "
    "(e.n / a.n) / ((SELECT count(*) FROM f) / (SELECT count(DISTINCT card_no) FROM u)) AS lift FROM e JOIN a ON e.merchant_id = a.merchant_id")
_LINE = ("SELECT '{table}' AS source_table, {place} AS place, row_id, {id} AS txn_id, {card} AS card, CAST({time} AS TIMESTAMP) AS time, "
         "{amount} AS amount FROM {table}")
RESENT_LINE_CONFLICTS_SQL = (
    "WITH lines AS ("
    + _LINE.format(table="card_txns", place=0, id="txn_id", card=clean("card_no"), time=parse_time("txn_time"), amount=amount_parts("txn_amount")[0])
    + " UNION ALL "
    + _LINE.format(table="legacy_txns", place=1, id="trans_id", card=clean("card_number"), time=parse_time("order_time"), amount=amount_parts("amount")[0])
    + "), k AS (SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY place, row_id) = 1) "
    "SELECT l.source_table, l.row_id, l.txn_id, k.source_table AS kept_table, k.row_id AS kept_row_id, "
    "l.card IS DISTINCT FROM k.card AS card_differs, l.time IS DISTINCT FROM k.time AS time_differs, k.amount AS kept_amount, "
    "l.amount AS dropped_amount FROM lines l JOIN k ON l.txn_id IS NOT DISTINCT FROM k.txn_id WHERE (l.place, l.row_id) > (k.place, k.row_id) "
    "AND (l.card IS DISTINCT FROM k.card OR l.time IS DISTINCT FROM k.time OR l.amount IS DISTINCT FROM k.amount)")


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its result."""
    return {
        "dedup_first": DEDUP_FIRST_SQL,
        "parse_time": PARSE_TIME_SQL,
        "parse_amount": PARSE_AMOUNT_SQL,
        "drop_invalid": DROP_INVALID_SQL,
        "trim_strings": TRIM_STRINGS_SQL,
        "normalize_currency": NORMALIZE_CURRENCY_SQL,
        "normalize_txn_type": NORMALIZE_TXN_TYPE_SQL,
        "clean_transactions": CLEAN_TRANSACTIONS_SQL,
        "clean_summary": CLEAN_SUMMARY_SQL,
        "chargeback_verdict": CHARGEBACK_VERDICT_SQL,
        "manual_verdict": MANUAL_VERDICT_SQL,
        "rule_verdict": RULE_VERDICT_SQL,
        "join_chargebacks": JOIN_CHARGEBACKS_SQL,
        "blacklist_hit": BLACKLIST_HIT_SQL,
        "resolve_labels": RESOLVE_LABELS_SQL,
        "label_transactions": LABEL_TRANSACTIONS_SQL,
        "label_summary": LABEL_SUMMARY_SQL,
        "label_source_counts": LABEL_SOURCE_COUNTS_SQL,
        "channel_fraud_slice": CHANNEL_FRAUD_SLICE_SQL,
        "fraud_metrics": FRAUD_METRICS_SQL,
        "class_imbalance": CLASS_IMBALANCE_SQL,
        "field_coverage": FIELD_COVERAGE_SQL,
        "monthly_trend": MONTHLY_TREND_SQL,
        "daily_trend": DAILY_TREND_SQL,
        "weekday_trend": WEEKDAY_TREND_SQL,
        "dimension_summary": DIMENSION_SUMMARY_SQL,
        "risk_hotspots": RISK_HOTSPOTS_SQL,
        "trend_alert": TREND_ALERT_SQL,
        "split_by_date": SPLIT_BY_DATE_SQL,
        "leak_report": LEAK_REPORT_SQL,
        "fix_leak": FIX_LEAK_SQL,
        "split_summary": SPLIT_SUMMARY_SQL,
        "split_comparison": SPLIT_COMPARISON_SQL,
        "filter_export_rows": FILTER_EXPORT_ROWS_SQL,
        "submission_table": SUBMISSION_TABLE_SQL,
        "shape_columns": SHAPE_COLUMNS_SQL,
        "drop_null_rows": DROP_NULL_ROWS_SQL,
        "drop_sparse_columns": DROP_SPARSE_COLUMNS_SQL,
        "distinct_rows": DISTINCT_ROWS_SQL,
        "union_sources": UNION_SOURCES_SQL,
        "import_chargebacks": IMPORT_CHARGEBACKS_SQL,
        "import_blacklist": IMPORT_BLACKLIST_SQL,
        "entity_stats": ENTITY_STATS_SQL,
        "entity_velocity": ENTITY_VELOCITY_SQL,
        "entity_profile": ENTITY_PROFILE_SQL,
        "profile_entities": PROFILE_ENTITIES_SQL,
        "entity_lags": ENTITY_LAGS_SQL,
        "top_entities": TOP_ENTITIES_SQL,
        "entity_anomalies": ENTITY_ANOMALIES_SQL,
        "dataset_overview": DATASET_OVERVIEW_SQL,
        "compare_overall": COMPARE_OVERALL_SQL,
        "compare_dimensions": COMPARE_DIMENSIONS_SQL,
        "top_movers": TOP_MOVERS_SQL,
        "drift_alerts": DRIFT_ALERTS_SQL,
        "compare_batches": COMPARE_BATCHES_SQL,
        "gate_rate_range": GATE_RATE_RANGE_SQL,
        "gate_rate_volatility": GATE_RATE_VOLATILITY_SQL,
        "gate_non_empty": GATE_NON_EMPTY_SQL,
        "mask_card": MASK_CARD_SQL,
        "mask_name": MASK_NAME_SQL,
        "mask_id": MASK_ID_SQL,
        "mask_phone": MASK_PHONE_SQL,
        "mask_email": MASK_EMAIL_SQL,
        "mask_address": MASK_ADDRESS_SQL,
        "hash_column": HASH_COLUMN_SQL,
        "mask_table": MASK_TABLE_SQL,
        "mask_summary": MASK_SUMMARY_SQL,
        "compromise_points": COMPROMISE_POINTS_SQL,
        "resent_line_conflicts": RESENT_LINE_CONFLICTS_SQL,
        "backfill_batches": BACKFILL_BATCHES_SQL,
        "prepare_configured_batch": PREPARE_CONFIGURED_BATCH_SQL,
    }
