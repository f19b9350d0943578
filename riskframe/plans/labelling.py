"""Labelling queries: verdicts, evidence joins, label resolution and the labelling job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.fields import TRANSACTIONS
from riskframe.functions.text import clean_text
from riskframe.functions.verdicts import manual_verdict as manual_text_verdict
from riskframe.functions.verdicts import rule_verdict as rule_text_verdict
from riskframe.operators import label as ops
from riskframe.operators.clean import clean_transactions
from riskframe.operators.report import dimension_summary
from riskframe.operators.schema import conform_columns, field_check, union_sources
from riskframe.plans.base import cleaned_set, labelled_set
from riskframe.session import work_dir
from riskframe.sources.tables import BLACKLIST_RAW, CARD_TXNS, CHARGEBACK_RAW, LEGACY_TXNS, read_table


def chargeback_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each chargeback row with its verdict: 1 fraud, 0 genuine, NULL unknown."""
    cb = read_table(spark, data_dir, CHARGEBACK_RAW)
    return ops.chargeback_verdicts(cb).select("row_id", "chargeback_result", "verdict")


def join_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions with the last non-NULL chargeback verdict of their id."""
    out = ops.join_chargebacks(cleaned_set(spark, data_dir), read_table(spark, data_dir, CHARGEBACK_RAW))
    return out.select("row_id", "txn_id", "chargeback_verdict")


def manual_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed manual review text with its verdict: 1 fraud, 2 suspicious, 0 genuine, NULL unknown."""
    t = read_table(spark, data_dir, CARD_TXNS).select("row_id", clean_text(F.col("manual_result")).alias("manual_result"))
    return t.withColumn("verdict", manual_text_verdict(F.col("manual_result")))


def rule_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rule hits with verdict 2 when a high-risk rule is among them."""
    t = read_table(spark, data_dir, CARD_TXNS).select("row_id", "rule_hit")
    return t.withColumn("verdict", rule_text_verdict(F.col("rule_hit")))


def blacklist_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned transactions flagged when their card, phone, id card or merchant is listed."""
    out = ops.blacklist_hit(cleaned_set(spark, data_dir), read_table(spark, data_dir, BLACKLIST_RAW), hit_column="hit")
    return out.select("row_id", "hit")


def resolve_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """fraud_label and label_source of each cleaned transaction."""
    return labelled_set(spark, data_dir).select("row_id", "fraud_label", "label_source")


def run_label_job(cleaned: DataFrame, chargebacks: DataFrame | None, blacklist: DataFrame | None, out_dir: str,
                  **options) -> DataFrame:
    """Label cleaned transactions; write the labelled set once (with its evidence), then label_summary and
    label_source_counts from the written set; return the labelled set (evidence dropped) read back."""
    spark = cleaned.sparkSession
    ops.label_transactions(cleaned, chargebacks, blacklist, keep_evidence=True, **options).write.mode(
        "overwrite").parquet(f"{out_dir}/labelled")
    ev = spark.read.parquet(f"{out_dir}/labelled")
    ops.label_summary(ev).write.mode("overwrite").parquet(f"{out_dir}/label_summary")
    labelled = ev.drop(*ops.EVIDENCE_COLUMNS)
    ops.label_source_counts(labelled).write.mode("overwrite").parquet(f"{out_dir}/label_source_counts")
    return labelled


def label_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelling job over cleaned card_txns: every cleaned column plus fraud_label and label_source,
    written once with the label summary and the rows per label source."""
    return run_label_job(cleaned_set(spark, data_dir), read_table(spark, data_dir, CHARGEBACK_RAW),
                         read_table(spark, data_dir, BLACKLIST_RAW), work_dir(spark, "label"))


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters of the labelling job, with evidence counts taken before priority."""
    return ops.label_summary(labelled_set(spark, data_dir, keep_evidence=True))


def label_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per winning label source, largest first."""
    return ops.label_source_counts(labelled_set(spark, data_dir))


def channel_fraud_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which channels carry the most fraud: clean, label and summarise by channel in one job."""
    d = dimension_summary(labelled_set(spark, data_dir), ("channel",))
    return d.select(F.col("value").alias("channel"), F.col("total").alias("rows"), "fraud", "suspicious", "genuine",
                    "amount_sum", "fraud_rate")


def file_order(position: int | Column, row_id: Column) -> Column:
    """A key that orders rows by upload and then by row id, unique across uploads whatever their row ids are."""
    upload = position if isinstance(position, Column) else F.lit(position)
    return (upload.cast("decimal(18,0)") * F.lit(str(2**64)).cast("decimal(20,0)")).cast("decimal(38,0)") + row_id


def import_all_transactions(spark: SparkSession, data_dir: str, force: bool = True):
    """Both transaction uploads conformed and unioned, card_txns first, with a file-order key ``_ord``."""
    uploads = {CARD_TXNS: read_table(spark, data_dir, CARD_TXNS), LEGACY_TXNS: read_table(spark, data_dir, LEGACY_TXNS)}
    conformed = {}
    for pos, (name, df) in enumerate(uploads.items()):
        c = conform_columns(df, TRANSACTIONS)
        conformed[name] = c.withColumn("_ord", file_order(pos, F.col("row_id")))
    return union_sources(conformed, TRANSACTIONS, force=force)


def label_all_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both uploads imported with force, cleaned as one table and labelled; re-sent legacy lines lose.

    The import writes each upload's field findings (the legacy layout lacks
    merchant_name, which is recorded as missing_required), and the labelled
    union is written once.
    """
    out = work_dir(spark, "all_uploads")
    findings = None
    for name in (CARD_TXNS, LEGACY_TXNS):
        f = field_check(conform_columns(read_table(spark, data_dir, name), TRANSACTIONS), TRANSACTIONS)
        findings = f if findings is None else findings.unionByName(f)
    findings.write.parquet(f"{out}/field_check")
    union = import_all_transactions(spark, data_dir, force=True)
    cleaned = clean_transactions(union.data, order_by="_ord")
    ops.label_transactions(cleaned, read_table(spark, data_dir, CHARGEBACK_RAW),
                           read_table(spark, data_dir, BLACKLIST_RAW)).write.parquet(f"{out}/labelled")
    lab = spark.read.parquet(f"{out}/labelled")
    return lab.select("source_table", "row_id", "txn_id", "txn_time", "txn_amount", "channel", "fraud_label",
                      "label_source")
