"""The field contract of the three upload kinds and their built-in header aliases."""

from __future__ import annotations

TRANSACTIONS, CHARGEBACKS, BLACKLIST = "transactions", "chargebacks", "blacklist"

# Required and optional standard fields per upload kind.
REQUIRED_FIELDS = {
    TRANSACTIONS: ("txn_id", "card_no", "txn_time", "txn_amount", "currency", "merchant_id",
                   "merchant_name", "txn_type", "channel"),
    CHARGEBACKS: ("txn_id", "chargeback_time", "chargeback_reason", "chargeback_amount", "chargeback_result"),
    BLACKLIST: ("entity_type", "entity_value", "list_time", "risk_level", "source"),
}
OPTIONAL_FIELDS = {
    TRANSACTIONS: ("cardholder_name", "id_card", "phone", "mcc", "country", "province", "city", "device_id",
                   "ip", "pos_entry_mode", "installment", "cashback", "risk_score", "rule_hit", "manual_review",
                   "manual_result", "auth_code", "issuer_bank", "acquirer_bank", "terminal_id"),
    CHARGEBACKS: (),
    BLACKLIST: (),
}

# Bookkeeping columns carried by every upload; never renamed, profiled or reported as extra.
BOOKKEEPING = ("row_id", "batch_id", "src_file")

# Built-in header aliases per standard field, in matching order.
_TXN_ID_ALIASES = ("交易ID", "流水号", "订单号", "order_id", "trans_id")
HEADER_ALIASES = {
    TRANSACTIONS: {
        "txn_id": _TXN_ID_ALIASES,
        "card_no": ("卡号", "银行卡号", "account_no", "card_number"),
        "cardholder_name": ("持卡人姓名", "姓名", "持卡人", "holder_name"),
        "id_card": ("身份证号", "证件号", "身份证", "id_number", "cert_no"),
        "phone": ("手机号", "电话", "mobile", "telephone"),
        "txn_time": ("交易时间", "下单时间", "trans_time", "order_time"),
        "txn_amount": ("交易金额", "金额", "amount", "trans_amount"),
        "currency": ("币种", "货币", "currency_code"),
        "merchant_id": ("商户ID", "商户号", "mch_id", "merchant_code"),
        "merchant_name": ("商户名称", "mch_name", "merchant"),
        "mcc": ("商户类别码", "mcc_code"),
        "txn_type": ("交易类型", "类型", "type", "trans_type"),
        "channel": ("渠道", "支付渠道", "pay_channel", "source"),
        "country": ("国家", "nation"),
        "province": ("省份", "省"),
        "city": ("城市", "市"),
        "device_id": ("设备ID", "设备号", "device", "dev_id"),
        "ip": ("IP地址", "ip_address"),
        "pos_entry_mode": ("刷卡方式", "entry_mode", "pos_mode"),
        "installment": ("分期", "分期数"),
        "cashback": ("返现", "返利"),
        "risk_score": ("风险评分", "风险分", "score"),
        "rule_hit": ("命中规则", "规则", "rule_ids", "rules"),
        "manual_review": ("人工审核", "人工处理"),
        "manual_result": ("人工结论", "审核结果", "review_result"),
        "auth_code": ("授权码",),
        "issuer_bank": ("发卡行", "issuer"),
        "acquirer_bank": ("收单行", "acquirer"),
        "terminal_id": ("终端号", "terminal"),
    },
    CHARGEBACKS: {
        "txn_id": _TXN_ID_ALIASES,
        "chargeback_time": ("拒付时间", "调单时间"),
        "chargeback_reason": ("拒付原因", "拒付代码", "reason_code"),
        "chargeback_amount": ("拒付金额", "争议金额"),
        "chargeback_result": ("拒付结果", "争议结果"),
    },
    BLACKLIST: {
        "entity_type": ("实体类型", "主体类型"),
        "entity_value": ("实体值", "主体值", "黑名单值"),
        "list_time": ("入库时间", "加入时间", "添加时间"),
        "risk_level": ("风险等级", "风险级别"),
        "source": ("来源", "数据来源"),
    },
}


def standard_fields(kind: str) -> tuple[str, ...]:
    return REQUIRED_FIELDS[kind] + OPTIONAL_FIELDS[kind]
