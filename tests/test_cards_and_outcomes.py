"""Card histories, bursts, rings, rule quality and label updates, against plain Python over small tables."""

import pytest
from pyspark.sql import functions as F

from riskframe.functions.amount import parse_amount_literally
from riskframe.functions.timeparse import parse_time
from riskframe.plans import outcomes
from riskframe.plans.base import labelled_set


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def labelled(spark, folder):
    return labelled_set(spark, folder).select("row_id", "txn_id", "card_no", "txn_time", "txn_amount", "merchant_id", "province",
                                              "device_id", "fraud_label", "label_source").collect()


def test_late_chargebacks_lead_to_the_labels_of_all_chargebacks(spark, folder, labelled):
    changes = {r.row_id: r for r in outcomes.relabel_late_chargebacks(spark, folder).collect()}
    now = {r.row_id: (r.fraud_label, r.label_source) for r in labelled}
    assert all((c.new_label, c.new_source) == now[i] != (c.old_label, c.old_source) for i, c in changes.items())


def test_rule_performance_and_maturity(spark):
    # Made-up transactions: T1 is charged back 20 days later, T2 reviewed as fraud, T3 never settled.
    txns = spark.createDataFrame(
        [("T1", "2024-01-01 00:00:00", "R1,R2,R1", None), ("T2", "2024-01-02 00:00:00", "", "确认欺诈"),
         ("T3", "2024-02-01 00:00:00", "R1| r1", None), ("T4", "2024-02-01 00:00:00", None, None)],
        "txn_id string, txn_time string, rule_hit string, manual_result string").withColumn("txn_time", parse_time("txn_time"))
    fraud_text = "欺诈"
    charged = spark.createDataFrame([(1, "T1", "2024-01-21 00:00:00", fraud_text), (2, "T1", "2024-03-21 00:00:00", fraud_text)],
                                    "row_id long, txn_id string, chargeback_time string, chargeback_result string")
    from riskframe.operators import outcomes as ops
    got = {tuple(r) for r in ops.rule_performance(txns, charged).collect()}
    assert got == {("R1", 2, 1, 1, 1.0, 0.5), ("R2", 1, 1, 1, 1.0, 0.5), ("r1", 1, 0, 0, None, 0.0)}
    assert sorted(tuple(r) for r in ops.label_maturity(txns, charged).collect()) == [
        ("2024-01", 15, 0, 1, 0.0), ("2024-01", 30, 1, 1, 1.0), ("2024-01", 45, 1, 1, 1.0), ("2024-01", 60, 1, 1, 1.0)]


def test_literal_amounts(spark):
    texts = spark.createDataFrame([("-12.5",), ("(12.5)",), ("(-12.5)",), ("¥1,000",), ("x",)], "a string")
    got = [None if r[0] is None else float(r[0]) for r in texts.select(parse_amount_literally(F.col("a"))).collect()]
    assert got == [12.5, -12.5, 12.5, 1000.0, None]
