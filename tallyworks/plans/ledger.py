"""Ledger jobs: each reads the raw ledger tables from a folder and returns one result table.

Every function here takes ``(spark, ledger_dir)`` plus optional parameters, builds one lazy
plan from the whole tables and returns it; nothing is collected. The shared steps (curation,
aging) are rebuilt inside each plan so Catalyst can prune columns and push filters for that
result alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import count_where, money, money_sum, year_month
from tallyworks.functions.joins import with_lookup
from tallyworks.functions.ranking import with_global_position
from tallyworks.operators import budgets as bud
from tallyworks.operators import curation as cur
from tallyworks.operators import kpis
from tallyworks.operators import quality
from tallyworks.operators import receivables as recv
from tallyworks.operators import warehouse as wh
from tallyworks.sources.ledger import read_raw_tables

CURATION_TABLES = ("customers", "invoices", "payments", "adjustments")


def _raw(spark: SparkSession, ledger_dir: str, names=None) -> dict[str, DataFrame]:
    return read_raw_tables(spark, ledger_dir, tuple(names) if names else
                           ("customers", "invoices", "payments", "adjustments", "expenses", "budgets"))


def _curated(spark: SparkSession, ledger_dir: str) -> cur.CuratedLayer:
    return cur.curate(_raw(spark, ledger_dir, CURATION_TABLES))


def _aged(spark: SparkSession, ledger_dir: str, as_of=None) -> tuple[DataFrame, cur.CuratedLayer]:
    layer = _curated(spark, ledger_dir)
    return recv.ar_aging(layer.reconciliation, as_of), layer


# --- data quality --------------------------------------------------------------------------

def raw_ledger_validation(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Seven data-quality finding counts over the raw tables, plus their total."""
    return quality.validation_report(_raw(spark, ledger_dir))


def ledger_key_violations(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every intended key value held by two or more rows, per ledger table."""
    return quality.ledger_key_violations(_raw(spark, ledger_dir))


# --- curation ------------------------------------------------------------------------------

def curated_reconciliation(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The reconciliation table of the curated layer: one row per trusted invoice."""
    return _curated(spark, ledger_dir).reconciliation


def duplicate_invoice_evidence(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Second and later copies of each repeated invoice id, as they arrived."""
    return cur.duplicate_evidence(_raw(spark, ledger_dir, ["invoices"])["invoices"])


def invoice_quarantine(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """First copies that cannot be tied to the customer master, with the reason."""
    layer = _curated(spark, ledger_dir)
    return layer.quarantined.select("invoice_id", "customer_id", "invoice_date", "due_date",
                                    "invoice_amount", "source_seq", "quarantine_reason")


def unapplied_payments(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Payments that apply to no trusted invoice, kept as unapplied cash."""
    return _curated(spark, ledger_dir).unapplied_payments.select(
        "payment_id", "invoice_id", "customer_id", "payment_date", "payment_amount",
        "payment_method", "loaded_at")


def orphan_adjustments(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Adjustments that reference no trusted invoice."""
    return _curated(spark, ledger_dir).orphan_adjustments.select(
        "adjustment_id", "invoice_id", "adjustment_date", "adjustment_type", "adjustment_amount",
        "reason", "loaded_at")


def curation_summary(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Seventeen figures accounting for every raw invoice and payment through curation."""
    raw = _raw(spark, ledger_dir, CURATION_TABLES)
    return cur.curation_summary(raw["invoices"], cur.curate(raw))


def status_distribution(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Trusted invoices counted by reconciliation status."""
    rec = _curated(spark, ledger_dir).reconciliation
    return (rec.groupBy("reconciliation_status")
            .agg(F.count(F.lit(1)).alias("invoice_count"),
                 money(F.sum("outstanding_amount")).alias("outstanding_amount")))


def monthly_invoiced_vs_collected(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Invoiced value and cash collected on those invoices, by invoice month."""
    rec = _curated(spark, ledger_dir).reconciliation
    return (rec.groupBy(year_month(F.col("invoice_date")).alias("year_month"))
            .agg(money(F.sum("invoice_amount")).alias("total_invoice_value"),
                 money(F.sum("paid_amount")).alias("total_collections")))


# --- receivables -----------------------------------------------------------------------------

def invoice_analytics(spark: SparkSession, ledger_dir: str, as_of=None) -> DataFrame:
    """Aged trusted invoices: balances, days past due, bucket and overdue flag."""
    aged, _ = _aged(spark, ledger_dir, as_of)
    return aged.select(*recv.ANALYTICS_COLUMNS)


def ar_aging_summary(spark: SparkSession, ledger_dir: str, as_of=None) -> DataFrame:
    """Open receivables counted and summed by aging bucket."""
    aged, _ = _aged(spark, ledger_dir, as_of)
    return recv.ar_aging_summary(aged)


def customer_ar_summary(spark: SparkSession, ledger_dir: str, as_of=None) -> DataFrame:
    """Receivables position per invoiced customer."""
    aged, layer = _aged(spark, ledger_dir, as_of)
    return recv.customer_ar_summary(aged, layer.customers)


def ar_exposure_by_customer(spark: SparkSession, ledger_dir: str, as_of=None) -> DataFrame:
    """Customers ranked by overdue receivables (ties: larger gross, then id)."""
    aged, layer = _aged(spark, ledger_dir, as_of)
    per = (aged.groupBy("customer_id")
           .agg(money(F.sum("positive_outstanding_amount")).alias("gross_outstanding_ar"),
                money_sum(F.when(F.col("is_overdue"), F.col("positive_outstanding_amount"))).alias("overdue_ar"),
                count_where(recv.is_open()).alias("open_invoice_count"))
           .where(F.col("gross_outstanding_ar") > 0))
    per = with_lookup(per, layer.customers.select("customer_id", "company_name"), "customer_id", "customer_id", copies=1)
    ranked = with_global_position(
        per, [F.col("overdue_ar").desc(), F.col("gross_outstanding_ar").desc(), F.col("customer_id").asc()],
        "exposure_rank")
    return ranked.select("customer_id", "company_name", "gross_outstanding_ar", "overdue_ar",
                         "open_invoice_count", "exposure_rank")


def ar_exposure_by_segment(spark: SparkSession, ledger_dir: str, as_of=None) -> DataFrame:
    """Gross and overdue receivables by aging bucket, customer industry and region."""
    aged, layer = _aged(spark, ledger_dir, as_of)
    df = with_lookup(aged, layer.customers.select("customer_id", "industry", "region"), "customer_id", "invoice_id")
    # One pass: each invoice contributes one row per dimension.
    long = df.select(
        F.explode(F.array(
            F.struct(F.lit("aging_bucket").alias("dimension"), F.col("aging_bucket").alias("value")),
            F.struct(F.lit("industry").alias("dimension"), F.col("industry").alias("value")),
            F.struct(F.lit("region").alias("dimension"), F.col("region").alias("value")),
        )).alias("d"), "positive_outstanding_amount", "is_overdue")
    return (long.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value"))
            .agg(money_sum("positive_outstanding_amount").alias("gross_outstanding_ar"),
                 money_sum(F.when(F.col("is_overdue"), F.col("positive_outstanding_amount"))).alias("overdue_ar"),
                 F.count(F.lit(1)).alias("invoice_count")))


def due_date_outstanding_ar(spark: SparkSession, ledger_dir: str, as_of=None) -> DataFrame:
    """Gross receivables by the month invoices fall due."""
    aged, _ = _aged(spark, ledger_dir, as_of)
    return (aged.where(F.col("due_date").isNotNull())
            .groupBy(year_month(F.col("due_date")).alias("year_month"))
            .agg(money_sum("positive_outstanding_amount").alias("outstanding_ar")))


def open_invoice_worklist(spark: SparkSession, ledger_dir: str, as_of=None) -> DataFrame:
    """Open invoices with customer name, amounts, age, bucket and status, for collectors."""
    aged, layer = _aged(spark, ledger_dir, as_of)
    return (with_lookup(aged.where(recv.is_open()), layer.customers.select("customer_id", "company_name"), "customer_id", "invoice_id")
            .select("invoice_id", "customer_id", "company_name", "due_date", "invoice_amount",
                    "paid_amount", F.col("positive_outstanding_amount").alias("outstanding_amount"),
                    "days_past_due", "aging_bucket", "reconciliation_status"))


# --- budgets and KPIs ------------------------------------------------------------------------

def monthly_spend(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Actual spend per department and calendar month."""
    return bud.monthly_spend(_raw(spark, ledger_dir, ["expenses"])["expenses"])


def budget_variance(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Each department-month budget against actual spend."""
    raw = _raw(spark, ledger_dir, ["expenses", "budgets"])
    return bud.budget_variance(raw["expenses"], raw["budgets"])


def budget_baseline(spark: SparkSession, ledger_dir: str, start=None, end=None, factor: float = 1.0) -> DataFrame:
    """Dense department-by-month plan derived from actual spend."""
    return bud.budget_baseline(_raw(spark, ledger_dir, ["expenses"])["expenses"], start, end, factor)


def financial_kpis(spark: SparkSession, ledger_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The nineteen headline figures at a reporting date."""
    raw = _raw(spark, ledger_dir)
    layer = cur.curate(raw)
    aged = recv.ar_aging(layer.reconciliation, as_of)
    variance = bud.budget_variance(raw["expenses"], raw["budgets"])
    return kpis.financial_kpis(aged, layer.unapplied_payments, raw["expenses"], raw["budgets"], variance)


# --- warehouse variants ----------------------------------------------------------------------

def warehouse_reconciliation(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per-column merge of repeated invoices, compared exactly with cash and adjustments."""
    raw = _raw(spark, ledger_dir, ["invoices", "payments", "adjustments"])
    return wh.warehouse_reconciliation(raw["invoices"], raw["payments"], raw["adjustments"])


def warehouse_ar_aging(spark: SparkSession, ledger_dir: str, as_of=None) -> DataFrame:
    """Warehouse aging of every warehouse-reconciled invoice (``as_of`` default: today)."""
    return wh.warehouse_ar_aging(warehouse_reconciliation(spark, ledger_dir), as_of)


def warehouse_kpis(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Warehouse KPI row."""
    raw = _raw(spark, ledger_dir, ["invoices", "payments", "adjustments", "expenses", "budgets"])
    rec = wh.warehouse_reconciliation(raw["invoices"], raw["payments"], raw["adjustments"])
    return wh.warehouse_kpis(raw["invoices"], raw["payments"], rec, raw["expenses"], raw["budgets"])


# --- defect injection ----------------------------------------------------------------------------

def ledger_defect_injection(spark: SparkSession, ledger_dir: str, seed: int = 42) -> DataFrame:
    """Damage a copy of the ledger at the default rates and report how many rows each defect
    kind touched; the raw tables are only read."""
    from tallyworks.operators.defects import defect_summary, inject_defects
    raw = _raw(spark, ledger_dir, ["customers", "invoices", "payments", "expenses"])
    return defect_summary(inject_defects(raw, seed=seed))
