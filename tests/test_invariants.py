"""Laws the operators must keep, on the small tables and on rows built here."""

import math

import pandas as pd
from pyspark.sql import functions as F

from riskframe.operators import clean, compare, label, report, split
from riskframe.plans.base import cleaned_set, labelled_set
from riskframe.sources.tables import BLACKLIST_RAW, CARD_TXNS, CHARGEBACK_RAW, read_table


def test_clean_counters_add_up(spark, odd_dir):
    s = clean.clean_summary(read_table(spark, odd_dir, CARD_TXNS)).first()
    assert s.initial_rows == s.final_rows + s.duplicates_removed + s.bad_time_removed + s.bad_amount_removed
    assert s.final_rows == cleaned_set(spark, odd_dir).count()


def test_dedup_keeps_first_with_hot_null_key(spark):
    rows = [(i, None if i % 3 else "T1", str(i)) for i in range(1, 31)] + [(100, "T2", "x"), (50, "T2", "y")]
    df = spark.createDataFrame(rows, "row_id long, txn_id string, txn_amount string")
    got = sorted(tuple(r) for r in clean.dedup_first(df).collect())
    assert got == [(1, None, "1"), (3, "T1", "3"), (50, "T2", "y")]


def test_labelling_keeps_rows_and_paths_agree(spark, small_dir):
    cleaned = cleaned_set(spark, small_dir)
    cb, bl = read_table(spark, small_dir, CHARGEBACK_RAW), read_table(spark, small_dir, BLACKLIST_RAW)
    cols = ["row_id", "chargeback_verdict", "blacklist_hit", "fraud_label", "label_source"]
    labelled = label.label_transactions(cleaned, cb, bl, keep_evidence=True).select(cols)
    a = sorted(tuple(r) for r in labelled.collect())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # every lookup is shuffled
    try:
        assert a == sorted(tuple(r) for r in labelled.select(cols).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(a) == cleaned.count()


def test_chargeback_order_and_orphans(spark):
    txns = spark.createDataFrame([(1, "T1"), (2, "T2"), (3, None)], "row_id long, txn_id string")
    # Made-up chargeback verdicts: lost, won, pending in file order, plus an orphan and a padded id.
    cb = spark.createDataFrame([(10, "T1", "lost"), (11, "T1", "won"), (12, "T1", "pending"), (13, "T9", "lost"),
                                (14, "T2 ", "lost"), (15, None, "lost")],
                               "row_id long, txn_id string, chargeback_result string")
    got = sorted(tuple(r) for r in label.join_chargebacks(txns, cb).collect())
    assert got == [(1, "T1", 0), (2, "T2", None), (3, None, None)]


def test_resolve_priority(spark):
    ev = spark.createDataFrame([(0, 1, None, False), (None, None, None, True), (None, None, 2, True), (None, None, None, False)],
                               "chargeback_verdict int, manual_verdict int, rule_verdict int, blacklist_hit boolean")
    got = [tuple(r) for r in label.resolve_labels(ev).select("fraud_label", "label_source").collect()]
    assert got == [(0, "chargeback"), (2, "blacklist"), (2, "rule"), (0, "unknown")]


def test_stratified_split_sizes_and_stability(spark, small_dir):
    lab = labelled_set(spark, small_dir)
    s = split.split_stratified(lab)
    counts = {(r.fraud_label, r.split): r["count"] for r in s.groupBy("fraud_label", "split").count().collect()}
    for lbl, n in {r.fraud_label: r["count"] for r in lab.groupBy("fraud_label").count().collect()}.items():
        assert counts.get((lbl, "train"), 0) == math.floor(n * 0.7)
        assert counts.get((lbl, "valid"), 0) == math.floor(n * 0.15)
        assert sum(counts.get((lbl, k), 0) for k in split.SPLITS) == n
    again = split.split_stratified(lab.repartition(3, "card_no"), bucket_digits=2)
    a = sorted(tuple(r) for r in s.select("row_id", "split").collect())
    assert a == sorted(tuple(r) for r in again.select("row_id", "split").collect())


def test_random_split_exact(spark):
    df = spark.range(1000).select(F.col("id").alias("row_id"), F.concat(F.lit("T"), F.col("id")).alias("txn_id"))
    c = {r.split: r["count"] for r in split.split_random(df).groupBy("split").count().collect()}
    assert c == {"train": 700, "valid": 150, "backtest": 150}


def test_fix_leak_clears_leaks(spark, small_dir):
    d = split.split_by_date(labelled_set(spark, small_dir), "2024-08-31", "2024-09-30")
    fixed = split.fix_leak(d)
    assert fixed.count() == d.count()
    assert [r.leaked_rows for r in split.leak_report(fixed).collect()] == [0, 0]


def test_date_bounds(spark):
    df = spark.createDataFrame([("2024-11-30 00:00:00",), ("2024-11-30 00:00:01",), ("2024-12-31 00:00:01",), (None,)], "t string")
    df = df.select(F.col("t").cast("timestamp_ntz").alias("txn_time"))
    got = [r.split for r in split.split_by_date(df, "2024-11-30", "2024-12-31").collect()]
    assert got == ["train", "valid", "backtest"]


def test_split_summary_keeps_empty_splits(spark):
    df = spark.createDataFrame([(1, "train")], "fraud_label int, split string")
    rows = {r.split: (r.rows, r.fraud_rate) for r in split.split_summary(df).collect()}
    assert rows == {"train": (1, 1.0), "valid": (0, 0.0), "backtest": (0, 0.0)}


def test_compare_with_itself_is_zero(spark, small_dir):
    lab = labelled_set(spark, small_dir)
    assert {r.diff for r in compare.compare_overall(lab, lab).collect()} == {0.0}
    d = compare.compare_dimensions(lab, lab)
    assert d.where((F.col("fraud_diff") != 0) | (F.col("total_diff") != 0)).count() == 0
    assert compare.top_movers(d).count() == 0


def test_exact_median_matches_pandas(spark):
    vals = [float(x % 17) for x in range(101)] + [3.5, 3.5]
    df = spark.createDataFrame([(1 if i % 2 else 0, v) for i, v in enumerate(vals)], "__label int, v double")
    got = {r["__label"]: r["median"] for r in report.exact_medians(df, ["__label"]).collect()}
    pdf = pd.DataFrame({"l": [1 if i % 2 else 0 for i in range(len(vals))], "v": vals})
    assert got == pdf.groupby("l").v.median().to_dict()


def test_exact_median_is_exact_whatever_the_band(spark):
    import random
    rng = random.Random(7)
    rows = []
    for g, n in (("a", 1), ("b", 2), ("c", 57), ("d", 400)):
        rows += [(g, float(rng.choice([rng.randint(-5, 5), rng.random() * 1e6, 0.0]))) for _ in range(n)]
    rows += [("e", 42.0)] * 9
    df = spark.createDataFrame(rows, "g string, v double")
    want = pd.DataFrame(rows, columns=["g", "v"]).groupby("g").v.median().to_dict()
    # A zero-width band usually misses a middle rank and takes the whole-group path; wider bands do not.
    for band in (0.0, 0.01, 0.25, 0.5):
        got = {r["g"]: r["median"] for r in report.exact_medians(df, ["g"], band=band).collect()}
        assert got == want


def test_uploads_without_a_time_or_amount_column_are_cleaned(spark):
    from riskframe.operators.clean import clean_summary, clean_transactions
    # Made-up rows: T1 is sent twice, T2 has no valid amount.
    rows = spark.createDataFrame([(1, "T1", "¥5"), (2, "T1", "6"), (3, "T2", "x")], "row_id long, txn_id string, txn_amount string")
    assert [(r.row_id, float(r.txn_amount)) for r in clean_transactions(rows).collect()] == [(1, 5.0)]
    assert tuple(clean_summary(rows).first()) == (3, 1, 0, 1, 1, 0, 1)
    assert {r.row_id for r in clean_transactions(rows.drop("txn_amount")).collect()} == {1, 3}
    assert tuple(clean_summary(rows.drop("txn_amount")).first()) == (3, 1, 0, 0, 2, 0, 0)
