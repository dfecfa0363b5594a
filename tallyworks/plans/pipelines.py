"""Batch stages that write layered outputs: validate, curate, analyse, model, publish.

Each stage reads the raw ledger (or the newest committed output of the stage before it for
the same ledger folder), writes every table it owns through a :class:`LayerWriter` and commits
them together, then returns its headline table read back from what it wrote. A stage that is
stopped and started again writes a fresh attempt; readers only ever see a fully committed
attempt, so outputs are replaced whole and never mix two runs.

Outputs go under ``out`` when given, else under ``<spark.checkpoint.dir>/tallyworks``.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.operators import anomalies as an
from tallyworks.operators import budgets as bud
from tallyworks.operators import classifiers as clf
from tallyworks.operators import curation as cur
from tallyworks.operators import kpis
from tallyworks.operators import late_payment as lp
from tallyworks.operators import metrics as mt
from tallyworks.operators import quality
from tallyworks.operators import receivables as recv
from tallyworks.plans.collections import modelling_data, reporting_date
from tallyworks.plans.expenses import EXPENSE_REVIEW_COLUMNS, scored_expense_review
from tallyworks.session import materialize, shared_dir
from tallyworks.sources.ledger import (
    LayerWriter, MissingTableError, latest_attempt, read_layer, read_raw_tables, read_table,
)

CURATED_TABLES = ("invoice_duplicates", "invoices_quarantine", "invoices_trusted", "payments_applied",
                  "payments_unapplied", "adjustments_clean", "adjustments_orphan",
                  "invoice_reconciliation", "customers", "expenses", "budgets")


def output_root(spark: SparkSession, out: str | None = None) -> str:
    """Where stage outputs go: ``out``, else a folder in the shared checkpoint location."""
    if out:
        return out
    folder = shared_dir(spark)
    if not folder:
        raise ValueError("no output folder: pass out= or set spark.checkpoint.dir")
    return f"{folder.rstrip('/')}/tallyworks"


# Bumped whenever the layout or meaning of stage outputs changes, so old runs are never read.
LAYOUT_VERSION = "v5"
LEDGER_TABLES = ("customers", "invoices", "payments", "adjustments", "expenses", "budgets")


def layer_name(stage: str, ledger_dir: str, tables: tuple[str, ...] = LEDGER_TABLES) -> str:
    """Name of a stage's outputs for the present files of a ledger folder.

    It changes with the path, size and modification time of the tables' files and with the layout
    version, so a stage never takes up outputs of an earlier state of the ledger.
    """
    if not tables:
        return f"{stage}-{LAYOUT_VERSION}-{hashlib.sha1(ledger_dir.encode()).hexdigest()[:10]}"
    files = (SparkSession.active().read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{ledger_dir}/{{{','.join(tables)}}}.*"))
    state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{stage}-{LAYOUT_VERSION}-{hashlib.sha1(repr((ledger_dir, *state)).encode()).hexdigest()[:10]}"


# --- validate, curate, analyse ---------------------------------------------------------------

def raw_validation_stage(spark: SparkSession, ledger_dir: str, out: str | None = None) -> DataFrame:
    """Count the data-quality findings and write them as one JSON object; never stops a run."""
    root = output_root(spark, out)
    report = quality.validation_report(read_raw_tables(spark, ledger_dir))
    writer = LayerWriter(spark, root, layer_name("validation", ledger_dir))
    writer.summary("validation_report", report)
    writer.commit()
    return report


def curated_layer_build(spark: SparkSession, ledger_dir: str, out: str | None = None) -> DataFrame:
    """Deduplicate, quarantine, repair, split and reconcile; write every curated table and the
    curation summary. Returns the reconciliation table as written. Raw tables are only read."""
    root = output_root(spark, out)
    raw = read_raw_tables(spark, ledger_dir)
    layer = cur.curate(raw, keep=materialize)
    writer = LayerWriter(spark, root, layer_name("curated", ledger_dir))
    for name, df in layer.tables().items():
        writer.table(name, df)
    written = read_layer_at(spark, writer.path, CURATED_TABLES)
    writer.summary("curation_summary", cur.curation_summary(raw["invoices"], replace(
        layer, duplicate_evidence=written["invoice_duplicates"], quarantined=written["invoices_quarantine"],
        unapplied_payments=written["payments_unapplied"], orphan_adjustments=written["adjustments_orphan"],
        reconciliation=written["invoice_reconciliation"])))
    writer.commit()
    return written["invoice_reconciliation"]


def read_layer_at(spark: SparkSession, path: str, names) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{path}/{n}") for n in names}


def _curated_tables(spark: SparkSession, ledger_dir: str, root: str) -> dict[str, DataFrame]:
    try:
        return read_layer(spark, root, layer_name("curated", ledger_dir), CURATED_TABLES)
    except MissingTableError:
        curated_layer_build(spark, ledger_dir, root)
        return read_layer(spark, root, layer_name("curated", ledger_dir), CURATED_TABLES)


def analytics_layer_build(spark: SparkSession, ledger_dir: str, as_of=None, out: str | None = None) -> DataFrame:
    """Age the curated receivables and write invoice analytics, the aging summary, the customer
    summary, budget variance and the KPI row. Returns the invoice analytics as written."""
    root = output_root(spark, out)
    cu = _curated_tables(spark, ledger_dir, root)
    aged = recv.ar_aging(cu["invoice_reconciliation"], as_of)
    variance = bud.budget_variance(cu["expenses"], cu["budgets"])
    writer = LayerWriter(spark, root, layer_name("analytics", ledger_dir))
    writer.table("invoice_analytics", aged)
    written = spark.read.parquet(f"{writer.path}/invoice_analytics")
    writer.table("ar_aging_summary", recv.ar_aging_summary(written))
    writer.table("customer_ar_summary", recv.customer_ar_summary(written, cu["customers"]))
    writer.table("budget_variance", variance)
    writer.summary("financial_kpis", kpis.financial_kpis(
        written, cu["payments_unapplied"], cu["expenses"], cu["budgets"],
        spark.read.parquet(f"{writer.path}/budget_variance")))
    writer.commit()
    return written.select(*recv.ANALYTICS_COLUMNS)


def finance_batch_run(spark: SparkSession, ledger_dir: str, as_of=None, out: str | None = None) -> DataFrame:
    """Validate, curate and analyse in one run; returns the KPI row for ``as_of``.

    Each run has a folder of its own, so its steps never read another run's outputs.
    """
    root = f"{output_root(spark, out)}/finance-run-{uuid.uuid4().hex}"
    raw_validation_stage(spark, ledger_dir, root)
    curated_layer_build(spark, ledger_dir, root)
    analytics_layer_build(spark, ledger_dir, as_of, root)
    path = read_layer(spark, root, layer_name("analytics", ledger_dir), ("invoice_analytics",))
    cu = read_layer(spark, root, layer_name("curated", ledger_dir), CURATED_TABLES)
    variance = read_layer(spark, root, layer_name("analytics", ledger_dir), ("budget_variance",))
    return kpis.financial_kpis(path["invoice_analytics"], cu["payments_unapplied"], cu["expenses"],
                               cu["budgets"], variance["budget_variance"])


# --- late-payment model and collection strategy ---------------------------------------------------

def late_payment_model_training(spark: SparkSession, ledger_dir: str, out: str | None = None,
                                forest_trees: int = 300, forest_depth: int = 12) -> DataFrame:
    """Label, featurise, split, fit both classifiers, select one and score the holdout.

    Reads the invoice analytics and customers that earlier stages wrote and fails without them.
    Writes the modelling dataset, holdout predictions, the chosen fitted pipeline, per-model
    metrics and the training report. Returns the holdout predictions as written.
    """
    root = output_root(spark, out)
    aged = read_layer(spark, root, layer_name("analytics", ledger_dir), ("invoice_analytics",))["invoice_analytics"]
    customers = read_layer(spark, root, layer_name("curated", ledger_dir), ("customers",))["customers"]
    dataset = materialize(lp.modelling_dataset(aged, customers))
    split = materialize(lp.chronological_split(dataset))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    stats = lp.preprocess_stats(train).collect()
    models = clf.fit_models(train, stats, forest_trees=forest_trees, forest_depth=forest_depth)
    scored = materialize(clf.score_holdout(test, models))
    writer = LayerWriter(spark, root, layer_name("late_payment_model", ledger_dir))
    writer.table("modeling_dataset", dataset)
    writer.table("holdout_predictions", clf.selected_predictions(scored))
    predictions = spark.read.parquet(f"{writer.path}/holdout_predictions")
    chosen = predictions.select("selected_model").first()
    chosen_name = chosen[0] if chosen else "logistic_regression"
    models[chosen_name].write().save(f"{writer.path}/model")
    writer.table("model_metrics", clf.model_metrics(predictions))
    writer.summary("training_report", lp.training_report(split, aged.agg(F.max("as_of_date")).first()[0]).withColumn(
        "selected_model", F.lit(chosen_name)))
    writer.commit()
    return predictions


def _predictions(spark: SparkSession, ledger_dir: str, root: str) -> DataFrame:
    """Holdout predictions of the newest training run of this ledger; fails if there is none."""
    return read_layer(spark, root, layer_name("late_payment_model", ledger_dir), ("holdout_predictions",))["holdout_predictions"]


def open_invoice_risk_scoring(spark: SparkSession, ledger_dir: str, out: str | None = None) -> DataFrame:
    """Score the open invoices that are not yet seriously late with the saved model, riskiest first.

    The fitted pipeline, its preprocessing and the modelling dataset are those of the newest
    training run of this ledger; without one, the job fails.
    """
    root = output_root(spark, out)
    predictions = _predictions(spark, ledger_dir, root)
    run = latest_attempt(spark, root, layer_name("late_payment_model", ledger_dir))
    raw = read_raw_tables(spark, ledger_dir, ("customers", "invoices", "payments", "adjustments"))
    features = lp.open_invoice_features(recv.ar_aging(cur.curate(raw).reconciliation),
                                        spark.read.parquet(f"{run}/modeling_dataset"), raw["customers"])
    return clf.rank_by_risk(features, PipelineModel.load(f"{run}/model"), predictions.select("selected_model").first()[0])


def collection_strategy_evaluation(spark: SparkSession, ledger_dir: str, out: str | None = None,
                                   minimum_recall: float = 0.7) -> DataFrame:
    """Sweep thresholds over the newest holdout predictions of this ledger, choose the operating
    threshold and measure risk concentration. Fails if the model has not been trained."""
    root = output_root(spark, out)
    preds = _predictions(spark, ledger_dir, root)
    scored = preds.select("invoice_id", "invoice_amount", F.col("selected_risk_probability").alias("score"),
                          F.col("late_30_days").alias("label"))
    writer = LayerWriter(spark, root, layer_name("collection_strategy", ledger_dir))
    writer.table("threshold_sweep", mt.threshold_sweep(scored))
    sweep = spark.read.parquet(f"{writer.path}/threshold_sweep")
    writer.table("risk_concentration", mt.risk_concentration(scored))
    policy = mt.operating_threshold(sweep, minimum_recall).select(
        "threshold", F.col("minimum_recall").alias("recall_floor"), "precision", "recall", "f1",
        "flagged_invoices", "tp", "fp", "fn")
    writer.summary("collection_policy", policy)
    writer.commit()
    return policy


# --- expense anomalies --------------------------------------------------------------------

def expense_anomaly_review(spark: SparkSession, ledger_dir: str, out: str | None = None) -> DataFrame:
    """Score every expense against its peers and an isolation forest, flag the riskiest 1% and
    explain each flag; writes the scored table, the set-aside rows, the queue and the summary.
    Reads the curated expenses."""
    root = output_root(spark, out)
    expenses = _curated_tables(spark, ledger_dir, root)["expenses"]
    flagged = scored_expense_review(expenses)
    writer = LayerWriter(spark, root, layer_name("expense_anomalies", ledger_dir))
    writer.table("set_aside_expenses", an.set_aside_expenses(expenses))
    writer.table("scored_expenses", flagged)
    written = spark.read.parquet(f"{writer.path}/scored_expenses")
    writer.table("review_queue", an.review_queue(written).sort("queue_rank"))
    writer.summary("anomaly_summary", an.anomaly_summary(written).crossJoin(
        an.set_aside_expenses(expenses).agg(F.count(F.lit(1)).alias("set_aside_rows"))))
    writer.commit()
    return written.select(*EXPENSE_REVIEW_COLUMNS)


# --- stage outputs as queries -------------------------------------------------------------------

def late_payment_model_metrics(spark: SparkSession, ledger_dir: str, out: str | None = None) -> DataFrame:
    """Holdout metrics of both fitted classifiers (confusion counts at 0.5, precision, recall,
    F1, ROC-AUC, average precision), from the newest training run of this ledger."""
    layer = read_layer(spark, output_root(spark, out), layer_name("late_payment_model", ledger_dir), ("model_metrics",))
    return layer["model_metrics"]


def late_payment_training_report(spark: SparkSession, ledger_dir: str, out: str | None = None) -> DataFrame:
    """Split sizes, boundary dates and late rates of the chronological split, with the model
    the newest training run selected."""
    raw = read_raw_tables(spark, ledger_dir, ("customers", "invoices", "payments", "adjustments"))
    split = lp.chronological_split(modelling_data(raw))
    chosen = _predictions(spark, ledger_dir, output_root(spark, out)).agg(F.max("selected_model").alias("selected_model"))
    return lp.training_report(split, reporting_date(raw)).crossJoin(chosen)


def collection_threshold_sweep(spark: SparkSession, ledger_dir: str, out: str | None = None) -> DataFrame:
    """Confusion counts, precision, recall and F1 of the selected model at thirteen thresholds."""
    root, stage = output_root(spark, out), layer_name("collection_strategy", ledger_dir)
    try:
        return read_layer(spark, root, stage, ("threshold_sweep",))["threshold_sweep"]
    except MissingTableError:
        collection_strategy_evaluation(spark, ledger_dir, root)
        return read_layer(spark, root, stage, ("threshold_sweep",))["threshold_sweep"]


def expense_set_aside(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Expense rows the anomaly scoring cannot use (null, zero or negative amount)."""
    return an.set_aside_expenses(read_table(spark, ledger_dir, "expenses"))
