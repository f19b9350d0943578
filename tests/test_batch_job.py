"""The configured batch job, backfills, label updates and imports with a user's mapping, on small made-up uploads."""

import os
from pathlib import Path

import pytest
from riskframe.plans import batch, outcomes
from riskframe.plans.batch import Uploads

CARDS = [f"62220000000{i:05}" for i in range(12)]  # made up for the tests
CHARGEBACKS = "row_id long, txn_id string, chargeback_time string, chargeback_reason string, chargeback_amount string, " \
              "chargeback_result string, src_file string"
BLACKLIST = "row_id long, entity_type string, entity_value string, list_time string, risk_level string, source string, src_file string"
LEDGER = "run_id string, task_name string, started_at string, batch_id string, total_rows long, fraud_rows long, " \
         "suspicious_rows long, genuine_rows long, fraud_rate_pct double"


@pytest.fixture(scope="module")
def uploads(spark):
    rows = [(i, f"B{1 + i % 2}", "f1", f"T{i}", CARDS[i % 12], "张三丰", f"2024-0{1 + i // 20}-05 10:00:00", f"{i}.50", "CNY", "M1",
             "Shop", "消费", "POS", f"D{i}", None) for i in range(60)]
    txns = spark.createDataFrame(rows, "row_id long, batch_id string, src_file string, txn_id string, card_no string, "
                                       "cardholder_name string, txn_time string, txn_amount string, currency string, merchant_id string, "
                                       "merchant_name string, txn_type string, channel string, device_id string, manual_result string")
    charged = spark.createDataFrame([(i, f"T{i * 7}", "2024-05-01", "4837", "1", "lost", "c1") for i in range(5)], CHARGEBACKS)
    return Uploads({"txns": txns}, charged, spark.createDataFrame([(1, "card", "none", None, None, None, "b")], BLACKLIST))


def files(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("*") if p.is_file()}


def work_folder(spark):
    return Path(spark.sparkContext._jsc.sc().getCheckpointDir().get().removeprefix("file:"))


def test_late_chargebacks_change_only_their_partitions(spark, uploads, tmp_path):
    from riskframe.operators.clean import clean_transactions
    from riskframe.operators.label import label_transactions

    cleaned = clean_transactions(uploads.transactions["txns"])
    stored = f"{tmp_path}/labels"
    label_transactions(cleaned, uploads.chargebacks, uploads.blacklist, keep_evidence=True).write.partitionBy("batch_id").parquet(stored)
    late = uploads.chargebacks.unionByName(spark.createDataFrame(
        [(90, "T2", "2024-06-01", "4837", "1", "lost", "c2"), (91, "T0", "2024-06-01", "4837", "1", "won", "c2"),
         (92, "T7", "2024-06-01", "4837", "1", "pending", "c2")], CHARGEBACKS))
    before = files(stored)
    changes = {r.txn_id: (r.old_label, r.old_source, r.fraud_label, r.label_source)
               for r in outcomes.update_labels(spark, stored, late).collect()}
    assert changes == {"T2": (0, "unknown", 1, "chargeback"), "T0": (1, "chargeback", 0, "chargeback")}
    after = files(stored)
    assert {p: t for p, t in before.items() if "batch_id=B2" in str(p)} == {p: t for p, t in after.items() if "batch_id=B2" in str(p)}
    expected = label_transactions(cleaned, late, uploads.blacklist, keep_evidence=True)
    assert spark.read.parquet(stored).select(*expected.columns).exceptAll(expected).count() == 0
    assert spark.read.parquet(stored).count() == 60
    assert outcomes.update_labels(spark, stored, late).count() == 0 and files(stored) == after
