"""Round trips through the readers and writers, in fresh temporary folders."""

import codecs
import os
import tempfile

from riskframe.fields import TRANSACTIONS
from riskframe.operators.schema import conform_columns, field_check, header_renames, union_sources


def fresh() -> str:
    return tempfile.mkdtemp(prefix="riskframe-io-")


def test_header_passes_and_aliases():
    r = {x.original: (x.standard, x.match_pass) for x in header_renames(
        ["trans_id", " Card_No ", "order _time", "amount", "txn_amount_extra", "acquirer", "acquirer_bank"], TRANSACTIONS)}
    assert r["trans_id"] == ("txn_id", 1)
    assert r[" Card_No "] == ("card_no", 2)
    assert r["order _time"] == ("txn_time", 3)
    assert r["amount"] == ("txn_amount", 1)
    assert "acquirer" not in r


def test_union_and_field_check(spark):
    a = spark.createDataFrame([(1, "f1", "T1")], "row_id long, src_file string, txn_id string")
    b = spark.createDataFrame([(1, "f2", "T2", "x")], "row_id long, src_file string, trans_id string, remark string")
    ups = {"a": conform_columns(a, TRANSACTIONS), "b": conform_columns(b, TRANSACTIONS)}
    res = union_sources(ups, TRANSACTIONS, force=False)
    assert res.failed and res.data.count() == 0 and set(res.missing) == {"a", "b"}
    forced = union_sources(ups, TRANSACTIONS, force=True)
    assert sorted(tuple(r) for r in forced.data.select("source_table", "txn_id", "remark").collect()) == [
        ("a", "T1", None), ("b", "T2", "x")]
    f = {(r.finding, r.field) for r in field_check(ups["b"], TRANSACTIONS).collect()}
    assert ("missing_required", "card_no") in f and ("extra", "remark") in f
