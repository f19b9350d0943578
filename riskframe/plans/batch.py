"""The configured batch job: one set of options from the uploads to the published deliverables.

Everything that holds unmasked rows lies in a scratch folder that the job
deletes when it ends, whatever happens. The deliverables are written beside
their final place and renamed once they are complete, and only if no quality
gate blocks the batch. Gate rows, reports and the ledger entry are written for
blocked batches too.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.fields import BLACKLIST, CHARGEBACKS, TRANSACTIONS
from riskframe.operators import gates as gate_ops
from riskframe.operators import split as split_ops
from riskframe.operators.clean import clean_transactions
from riskframe.operators.export import export_shape
from riskframe.operators.label import EVIDENCE_COLUMNS, label_summary, label_transactions
from riskframe.operators.mask import DEFAULT_POLICY, MaskPolicy, mask_summary, mask_table
from riskframe.operators.schema import HIGH_NULL_BATCH_PCT, conform_columns, field_check, union_sources
from riskframe.plans.base import labelled_set
from riskframe.plans.exporting import run_export_job
from riskframe.plans.gating import TASK_NAME, quality_gates
from riskframe.plans.labelling import file_order
from riskframe.plans.reporting import run_report_job
from riskframe.plans.splitting import TRAIN_END, VALID_END
from riskframe.session import publish_dir, scratch_dir, work_dir
from riskframe.sources.tables import BATCH_RUNS, BLACKLIST_RAW, CARD_TXNS, CHARGEBACK_RAW, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Uploads:
    """The raw tables of one batch: transaction uploads by name in file order, chargebacks and the blacklist."""
    transactions: Mapping[str, DataFrame]
    chargebacks: DataFrame
    blacklist: DataFrame


@dataclass(frozen=True)
class BatchOptions:
    """What a batch job does; the defaults are those of the plain job.

    ``split`` is "stratified", "random" (both with the ratios and the seed) or
    "date" (with the two bounds). ``shape`` holds arguments of ``export_shape``.
    """
    task_name: str = TASK_NAME
    header_aliases: Mapping[str, str] = field(default_factory=dict)
    blacklist_as_fraud: bool = False
    split: str = "stratified"
    train_ratio: float = 0.7
    valid_ratio: float = 0.15
    seed: int = 42
    train_end: str = ""
    valid_end: str = ""
    repair_leaks: bool = False
    policy: MaskPolicy = DEFAULT_POLICY
    report: bool = False
    block_on_missing_required: bool = False
    block_on_empty: bool = True
    high_null_pct: float = HIGH_NULL_BATCH_PCT
    max_volatility_pct: float = 50.0
    rate_range: tuple[float, float] = (0.0005, 0.15)
    shape: Mapping = field(default_factory=dict)


@dataclass(frozen=True)
class BatchRun:
    """What a batch job leaves: its gate rows, the exported rows (none if blocked) and the stages it had to skip."""
    gates: DataFrame
    exported: DataFrame
    blocked: bool
    skipped: Mapping[str, tuple[str, ...]]


#: Columns that a stage can't do without; it is skipped where the upload lacks one.
NEEDS = {"date split": ("txn_time",), "leak repair": ("card_no",), "report": ("txn_time", "txn_amount")}


def _split(labelled: DataFrame, options: BatchOptions) -> DataFrame:
    if options.split == "date":
        return split_ops.split_by_date(labelled, options.train_end, options.valid_end)
    ways = {"stratified": split_ops.split_stratified, "random": split_ops.split_random}
    if options.split not in ways:
        raise ValueError(f"split must be 'stratified', 'random' or 'date', not {options.split!r}")
    return ways[options.split](labelled, options.train_ratio, options.valid_ratio, options.seed)


def _findings(uploads: Uploads, transactions: Mapping[str, DataFrame], high_null_pct: float) -> DataFrame:
    """Field findings of all uploads of the batch."""
    tables = [(df, TRANSACTIONS) for df in transactions.values()]
    tables += [(conform_columns(uploads.chargebacks, CHARGEBACKS), CHARGEBACKS),
               (conform_columns(uploads.blacklist, BLACKLIST), BLACKLIST)]
    found = None
    for df, kind in tables:
        one = field_check(df, kind, high_null_pct)
        found = one if found is None else found.unionByName(one)
    return found


def run_batch(spark: SparkSession, uploads: Uploads, out_dir: str, ledger_path: str, run_id: str, started_at: str,
              options: BatchOptions = BatchOptions()) -> BatchRun:
    """Import, clean, label, split, gate, mask and export one batch into the new folder ``out_dir``.

    ``out_dir/reports`` gets the field findings, label and split summaries,
    changed cells, gate rows and, if wanted, the fraud report; ``out_dir/exported``
    the masked and shaped splits with their manifest. The run is added to the
    ledger, or replaces its own earlier entry. A stage whose columns are missing
    is skipped; without a split, no rows can be exported.
    """
    reports, skipped = f"{out_dir}/reports", {}

    def able(stage: str, columns: list[str]) -> bool:
        lacking = tuple(c for c in NEEDS[stage] if c not in columns)
        if lacking:
            skipped[stage] = lacking
            log.warning("%s skipped: the uploads lack %s", stage, ", ".join(lacking))
        return not lacking

    with scratch_dir(spark, "batch") as scratch:
        transactions = {name: conform_columns(df, TRANSACTIONS, dict(options.header_aliases))
                        for name, df in uploads.transactions.items()}
        _findings(uploads, transactions, options.high_null_pct).write.parquet(f"{reports}/field_check")
        found = spark.read.parquet(f"{reports}/field_check")
        ordered = {name: df.withColumn("_ord", file_order(i, F.col("row_id"))) for i, (name, df) in enumerate(transactions.items())}
        raw = union_sources(ordered, TRANSACTIONS, force=True).data
        label_transactions(clean_transactions(raw, order_by="_ord").drop("_ord"),
                           conform_columns(uploads.chargebacks, CHARGEBACKS), conform_columns(uploads.blacklist, BLACKLIST),
                           blacklist_as_fraud=options.blacklist_as_fraud, keep_evidence=True).write.parquet(f"{scratch}/labelled")
        evidence = spark.read.parquet(f"{scratch}/labelled")
        label_summary(evidence).write.parquet(f"{reports}/label_summary")
        labelled, splits = evidence.drop(*EVIDENCE_COLUMNS), None

        if options.split != "date" or able("date split", labelled.columns):
            splits = _split(labelled, options)
            if options.repair_leaks and able("leak repair", labelled.columns):
                splits = split_ops.fix_leak(splits)
            splits.write.partitionBy("split").parquet(f"{scratch}/splits")
            splits = spark.read.schema(splits.schema).parquet(f"{scratch}/splits")
            split_ops.split_summary(splits).write.parquet(f"{reports}/split_summary")

        own = F.col("run_id") == run_id
        quality_gates(found, labelled, splits, gate_ops.read_ledger(spark, ledger_path).where(~own), options.task_name,
                      options.block_on_missing_required, options.block_on_empty, options.high_null_pct,
                      options.max_volatility_pct, options.rate_range).write.parquet(f"{reports}/quality_gates")
        gates = spark.read.parquet(f"{reports}/quality_gates")
        gate_ops.append_to_ledger(gate_ops.batch_metrics(labelled, run_id, options.task_name, started_at, uploaded=raw),
                                  ledger_path)
        if options.report and splits is not None and able("report", labelled.columns):
            run_report_job(labelled, splits, f"{reports}/fraud")

        blocked = gates.where("blocked").limit(1).count() > 0
        masked = mask_table(labelled.limit(0).withColumn("split", F.lit("")) if splits is None else splits, options.policy)
        shaped = export_shape(masked.limit(0), **{**options.shape, "drop_na": None}).schema
        if blocked or splits is None:
            log.warning("nothing exported: %s", "a quality gate blocks the batch" if blocked else "there is no split")
            return BatchRun(gates, spark.createDataFrame([], shaped), blocked, skipped)
        mask_summary(splits, options.policy).write.parquet(f"{reports}/mask_summary")
        staged = f"{out_dir}/_staged-{uuid.uuid4().hex[:12]}"
        run_export_job(masked, staged, shape=dict(options.shape))
        publish_dir(spark, staged, f"{out_dir}/exported")
    return BatchRun(gates, spark.read.parquet(f"{out_dir}/exported/parquet/*"), blocked, skipped)


#: A bank's delivery: later months judge the model, no card is in two splits, the gates may block, and the columns
#: and codes are those that its modelling team reads.
DELIVERY = BatchOptions(
    split="date", train_end=TRAIN_END, valid_end=VALID_END, repair_leaks=True, block_on_missing_required=True,
    policy=MaskPolicy(mask_fields=("card_no", "cardholder_name"), hash_fields=("device_id",), salt="my_bank_salt_2024"),
    shape={
        "include": ["txn_id", "card_no", "cardholder_name", "txn_time", "txn_amount", "currency", "merchant_id",
                    "merchant_name", "txn_type", "channel", "province", "city", "mcc", "device_id", "fraud_label",
                    "label_source", "risk_score", "split"],
        "rename": {"txn_id": "trans_id", "txn_time": "trans_time", "txn_amount": "amount"},
        "value_map": {"txn_type": {"消费": "PURCHASE", "取现": "WITHDRAW", "转账": "TRANSFER"},
                      "fraud_label": {0: "GENUINE", 1: "FRAUD", 2: "SUSPICIOUS"}}})


def prepare_configured_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job with the options of :data:`DELIVERY`; returns the exported rows, none if a gate blocks."""
    out = work_dir(spark, "delivery")
    gate_ops.start_ledger(read_table(spark, data_dir, BATCH_RUNS), f"{out}/ledger")
    uploads = Uploads({CARD_TXNS: read_table(spark, data_dir, CARD_TXNS)}, read_table(spark, data_dir, CHARGEBACK_RAW),
                      read_table(spark, data_dir, BLACKLIST_RAW))
    return run_batch(spark, uploads, f"{out}/batch", f"{out}/ledger", "delivery", "2024-11-01 06:00:00", DELIVERY).exported


def run_backfill(labelled: DataFrame, uploaded: DataFrame, ledger_path: str, task_name: str = TASK_NAME) -> DataFrame:
    """Add one run per uploaded batch to the ledger, each gated against the runs before it; returns the new runs.

    Other runs of the ledger stay as they are; a repeated backfill replaces its own.
    """
    spark = labelled.sparkSession
    out = work_dir(spark, "backfill")
    gate_ops.backfill_runs(labelled, uploaded, gate_ops.read_ledger(spark, ledger_path), task_name).write.parquet(out)
    runs = spark.read.parquet(out)
    gate_ops.append_to_ledger(runs, ledger_path)
    return runs


def backfill_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly uploads as runs of the daily task, with the gates that compare fraud rates."""
    ledger = work_dir(spark, "ledger")
    gate_ops.start_ledger(read_table(spark, data_dir, BATCH_RUNS), ledger)
    return run_backfill(labelled_set(spark, data_dir), read_table(spark, data_dir, CARD_TXNS), ledger).select(
        "batch_id", "total_rows", "fraud_rows", "fraud_rate_pct", "previous_pct", "volatility_status", "range_status")
