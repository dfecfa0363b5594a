"""Late-payment risk and collection-policy jobs over a ledger folder.

The ``*_standin`` jobs score the holdout with the rule-based customer scorecard in place of a
fitted model, which makes their results exact and checkable; the model jobs fit MLlib
classifiers and feed the same policy operators.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.joins import with_lookup
from tallyworks.operators import curation as cur
from tallyworks.operators import late_payment as lp
from tallyworks.operators import metrics as mt
from tallyworks.operators import receivables as recv
from tallyworks.operators import scorecards as sc
from tallyworks.session import materialize
from tallyworks.sources.ledger import read_raw_tables

CURATION_TABLES = ("customers", "invoices", "payments", "adjustments")


def modelling_data(raw: dict[str, DataFrame], as_of=None) -> DataFrame:
    """Labelled, featured matured invoices of a raw ledger (lineage cut when a shared folder is set)."""
    layer = cur.curate(raw)
    aged = recv.ar_aging(layer.reconciliation, as_of)
    return materialize(lp.modelling_dataset(aged, raw["customers"]))


def reporting_date(raw: dict[str, DataFrame]) -> dt.date | None:
    """The date that modelling data is aged to by default: the latest trusted invoice's."""
    return cur.curate(raw).reconciliation.agg(F.max("invoice_date")).first()[0]


def _dataset(spark: SparkSession, ledger_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    raw = read_raw_tables(spark, ledger_dir, CURATION_TABLES)
    return modelling_data(raw), raw


def _split(spark: SparkSession, ledger_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    ds, raw = _dataset(spark, ledger_dir)
    return lp.chronological_split(ds), raw


def standin_holdout(split: DataFrame, customers: DataFrame) -> DataFrame:
    """Holdout rows scored by the customer scorecard: ``score`` and ``label`` added."""
    card = sc.customer_risk_scorecard(customers).select("customer_id", F.col("risk_score").alias("score"))
    return (with_lookup(split.where(F.col("split") == "test"), card, "customer_id", "invoice_id")
            .withColumn("label", F.col("late_30_days")))


def _holdout(spark: SparkSession, ledger_dir: str) -> DataFrame:
    split, raw = _split(spark, ledger_dir)
    return materialize(standin_holdout(split, raw["customers"]))


def late_payment_modelling_dataset(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Matured trusted invoices labelled late or not, with customer, calendar and history features."""
    return _dataset(spark, ledger_dir)[0]


def late_payment_train_test_split(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Chronological split of the modelling rows by distinct invoice dates."""
    return _split(spark, ledger_dir)[0].select("invoice_id", "invoice_date", "split", "cutoff_date")


def late_payment_preprocess_stats(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Fill and scaling statistics learned from the training side."""
    split, _ = _split(spark, ledger_dir)
    return lp.preprocess_stats(split.where(F.col("split") == "train"))


def customer_risk_scorecard(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Rule-based payment-risk score per customer."""
    return sc.customer_risk_scorecard(read_raw_tables(spark, ledger_dir, ("customers",))["customers"])


def settlement_probabilities(spark: SparkSession, ledger_dir: str, as_of=None) -> DataFrame:
    """Chances that each trusted invoice ends fully, partly, over or un-paid."""
    raw = read_raw_tables(spark, ledger_dir, CURATION_TABLES)
    layer = cur.curate(raw)
    return sc.settlement_probabilities(layer.trusted, sc.customer_risk_scorecard(raw["customers"]), as_of)


def classification_metrics_standin(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Holdout metrics of the scorecard used as a risk score."""
    return mt.classification_metrics(_holdout(spark, ledger_dir))


def threshold_sweep_standin(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Confusion counts and precision/recall/F1 at thirteen thresholds."""
    return mt.threshold_sweep(_holdout(spark, ledger_dir))


def operating_threshold_standin(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The alert threshold with the best precision under a 0.70 recall floor."""
    return mt.operating_threshold(mt.threshold_sweep(_holdout(spark, ledger_dir)))


def risk_concentration_standin(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Late invoices and value held by the riskiest 5, 10 and 20 percent."""
    return mt.risk_concentration(_holdout(spark, ledger_dir))


def _standin_predictions(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return _holdout(spark, ledger_dir).withColumnRenamed("score", "selected_risk_probability")


def fact_collection_risk_standin(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Holdout invoices with score, priority flag and risk percentile."""
    return mt.fact_collection_risk(_standin_predictions(spark, ledger_dir))


def risk_histogram_standin(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Holdout invoices per tenth of the score range."""
    return mt.risk_histogram(_holdout(spark, ledger_dir))


def risk_by_segment_standin(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Mean score, priority count and late rate by credit rating, industry and size."""
    return mt.risk_by_segment(_holdout(spark, ledger_dir))


def priority_invoice_worklist_standin(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Priority-review invoices, riskiest first."""
    customers = read_raw_tables(spark, ledger_dir, ("customers",))["customers"]
    fact = mt.fact_collection_risk(_standin_predictions(spark, ledger_dir))
    return mt.priority_worklist(fact, customers)


def collection_risk_measures_standin(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Payment-risk measures by invoice year-month, plus a total row."""
    return mt.collection_risk_measures(mt.fact_collection_risk(_standin_predictions(spark, ledger_dir)))
