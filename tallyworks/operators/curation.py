"""Invoice curation and reconciliation.

Order of work: keep the first copy of each invoice id, quarantine first copies that cannot be
tied to the customer master, repair impossible due dates, split payments and adjustments into
applied and unapplied rows, then reconcile each trusted invoice against its cash and
adjustments. Rejected rows are never dropped; each lands in its own table.

Scale notes: the only wide operations are one shuffle of invoices by ``invoice_id`` (first
copy and duplicate rank together), the customer lookup (broadcast by adaptive execution when
the master is small, else a join that deals each account to several tasks), and per-invoice roll-ups of
payments and adjustments that are aggregated *before* they are joined, so a join never fans
out and the join input is at most one row per invoice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import TOLERANCE, count_where, money, money_sum
from tallyworks.functions.joins import with_lookup

INVOICE_RAW_COLUMNS = [
    "invoice_id", "customer_id", "invoice_date", "due_date", "subtotal_amount", "tax_amount",
    "invoice_amount", "source_seq", "loaded_at",
]

STATUSES = ("OVERPAID", "PAID", "PARTIALLY_PAID", "UNPAID", "REVIEW")


def rank_invoice_copies(invoices: DataFrame, order_by: tuple[str, ...] = ("source_seq",)) -> DataFrame:
    """Add ``duplicate_rank``: 1 for the first copy of each ``invoice_id`` in ``order_by``."""
    w = Window.partitionBy("invoice_id").orderBy(*[F.col(c).asc() for c in order_by])
    return invoices.withColumn("duplicate_rank", F.row_number().over(w))


def first_invoice_copies(invoices: DataFrame, order_by: tuple[str, ...] = ("source_seq",)) -> DataFrame:
    """The first copy of each invoice id (lowest ``order_by``), raw columns unchanged."""
    return (rank_invoice_copies(invoices, order_by)
            .where(F.col("duplicate_rank") == 1).drop("duplicate_rank"))


def duplicate_evidence(invoices: DataFrame, order_by: tuple[str, ...] = ("source_seq",)) -> DataFrame:
    """Second and later copies of each invoice id with their ``duplicate_rank`` (2, 3, ...)."""
    return (rank_invoice_copies(invoices, order_by)
            .where(F.col("duplicate_rank") > 1)
            .withColumn("duplicate_rank", F.col("duplicate_rank").cast("int")))


def _with_customer_match(first_copies: DataFrame, customers: DataFrame) -> DataFrame:
    master = customers.select(
        "customer_id", "payment_terms_days", F.lit(True).alias("_known_customer"))
    return with_lookup(first_copies, master, "customer_id", "invoice_id")


def _quarantine_reason() -> Column:
    return (F.when(F.col("customer_id").isNull(), F.lit("missing_customer_id"))
            .when(F.col("_known_customer").isNull(), F.lit("unknown_customer_id")))


def quarantine_invoices(first_copies: DataFrame, customers: DataFrame) -> DataFrame:
    """First copies whose customer id is null or matches no master id exactly, with the reason."""
    return (_with_customer_match(first_copies, customers)
            .withColumn("quarantine_reason", _quarantine_reason())
            .where(F.col("quarantine_reason").isNotNull())
            .drop("_known_customer", "payment_terms_days"))


def trusted_invoices(first_copies: DataFrame, customers: DataFrame) -> DataFrame:
    """First copies tied to a known customer, with ``payment_terms_days`` and repaired due dates.

    ``due_date_repaired`` is set when the due date precedes the invoice date; the due date then
    becomes invoice date plus the customer's terms (null when the terms are unknown). A null due
    date is left alone.
    """
    matched = _with_customer_match(first_copies, customers).where(
        F.col("customer_id").isNotNull() & F.col("_known_customer").isNotNull())
    repaired = F.coalesce(F.col("due_date") < F.col("invoice_date"), F.lit(False))
    return (matched
            .withColumn("due_date_repaired", repaired)
            .withColumn("due_date", F.when(F.col("due_date_repaired"),
                                           F.date_add("invoice_date", F.col("payment_terms_days")))
                        .otherwise(F.col("due_date")))
            .drop("_known_customer"))


def applied_rows(rows: DataFrame, trusted: DataFrame) -> DataFrame:
    """Rows whose ``invoice_id`` equals a trusted invoice id, every row kept."""
    return rows.join(trusted.select("invoice_id"), "invoice_id", "left_semi")


def unapplied_rows(rows: DataFrame, trusted: DataFrame) -> DataFrame:
    """Rows whose ``invoice_id`` is null or equals no trusted invoice id (repeats kept)."""
    return rows.join(trusted.select("invoice_id"), "invoice_id", "left_anti")


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per invoice id: paid_amount, payment_count, first and last payment date."""
    return (payments.where(F.col("invoice_id").isNotNull())
            .groupBy("invoice_id")
            .agg(money(F.sum("payment_amount")).alias("paid_amount"),
                 F.count(F.lit(1)).alias("payment_count"),
                 F.min("payment_date").alias("first_payment_date"),
                 F.max("payment_date").alias("last_payment_date")))


def adjustment_rollup(adjustments: DataFrame) -> DataFrame:
    """Per invoice id: signed adjustment_amount and adjustment_count."""
    return (adjustments.where(F.col("invoice_id").isNotNull())
            .groupBy("invoice_id")
            .agg(money(F.sum("adjustment_amount")).alias("adjustment_amount"),
                 F.count(F.lit(1)).alias("adjustment_count")))


def reconciliation_status(outstanding: Column, paid: Column, tol: float = TOLERANCE) -> Column:
    """First match: OVERPAID, PAID, PARTIALLY_PAID, UNPAID, else REVIEW (unknown balance)."""
    return (F.when(outstanding < -tol, F.lit("OVERPAID"))
            .when(F.abs(outstanding) <= tol, F.lit("PAID"))
            .when((outstanding > tol) & (paid > tol), F.lit("PARTIALLY_PAID"))
            .when(outstanding > tol, F.lit("UNPAID"))
            .otherwise(F.lit("REVIEW")))


RECONCILIATION_COLUMNS = [
    "invoice_id", "customer_id", "invoice_date", "due_date", "subtotal_amount", "tax_amount",
    "invoice_amount", "source_seq", "payment_terms_days", "due_date_repaired", "paid_amount",
    "payment_count", "first_payment_date", "last_payment_date", "adjustment_amount",
    "adjustment_count", "net_amount_due", "outstanding_amount", "reconciliation_status",
    "days_to_last_payment", "paid_late",
]


def invoice_reconciliation(trusted: DataFrame, payments: DataFrame, adjustments: DataFrame,
                           tol: float = TOLERANCE) -> DataFrame:
    """One row per trusted invoice with cash, adjustments, balance, status and timing.

    Payments and adjustments are rolled up per invoice id first and then left-joined, which
    counts exactly the rows whose id equals a trusted id. Missing sums and counts become 0.
    """
    pay = payment_rollup(payments).hint("merge")
    adj = adjustment_rollup(adjustments).hint("merge")
    return _finish_reconciliation(trusted.join(pay, "invoice_id", "left").join(adj, "invoice_id", "left"), tol)


def reconcile_first_copies(first_copies: DataFrame, customers: DataFrame, payments: DataFrame,
                           adjustments: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """Same result as ``invoice_reconciliation(trusted_invoices(first, customers), ...)``.

    The per-invoice roll-ups are joined while the first copies are still partitioned by
    ``invoice_id`` (from the first-copy window), and the customer lookup comes last, so the
    invoices are shuffled once by id and once by customer instead of twice by id. The roll-ups are
    merged into that order: Spark guesses their size from compressed files and would broadcast
    adjustments that take many times as much memory.
    """
    rolled = (first_copies.join(payment_rollup(payments).hint("merge"), "invoice_id", "left")
              .join(adjustment_rollup(adjustments).hint("merge"), "invoice_id", "left"))
    return _finish_reconciliation(trusted_invoices(rolled, customers), tol)


def _finish_reconciliation(rec: DataFrame, tol: float) -> DataFrame:
    rec = (rec
           .withColumn("paid_amount", money(F.coalesce("paid_amount", F.lit(0))))
           .withColumn("payment_count", F.coalesce("payment_count", F.lit(0)).cast("long"))
           .withColumn("adjustment_amount", money(F.coalesce("adjustment_amount", F.lit(0))))
           .withColumn("adjustment_count", F.coalesce("adjustment_count", F.lit(0)).cast("long"))
           .withColumn("net_amount_due", money(F.col("invoice_amount") + F.col("adjustment_amount")))
           .withColumn("outstanding_amount", money(F.col("net_amount_due") - F.col("paid_amount"))))
    return (rec
            .withColumn("reconciliation_status",
                        reconciliation_status(F.col("outstanding_amount"), F.col("paid_amount"), tol))
            .withColumn("days_to_last_payment",
                        F.datediff("last_payment_date", "invoice_date").cast("int"))
            .withColumn("paid_late",
                        F.coalesce(F.col("last_payment_date") > F.col("due_date"), F.lit(False)))
            .select(*RECONCILIATION_COLUMNS))


@dataclass
class CuratedLayer:
    """The tables curation produces; every raw invoice, payment and adjustment lands in one."""

    ranked_invoices: DataFrame
    first_copies: DataFrame
    duplicate_evidence: DataFrame
    quarantined: DataFrame
    trusted: DataFrame
    applied_payments: DataFrame
    unapplied_payments: DataFrame
    clean_adjustments: DataFrame
    orphan_adjustments: DataFrame
    reconciliation: DataFrame
    customers: DataFrame
    expenses: DataFrame | None = None
    budgets: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        out = {
            "invoice_duplicates": self.duplicate_evidence,
            "invoices_quarantine": self.quarantined,
            "invoices_trusted": self.trusted,
            "payments_applied": self.applied_payments,
            "payments_unapplied": self.unapplied_payments,
            "adjustments_clean": self.clean_adjustments,
            "adjustments_orphan": self.orphan_adjustments,
            "invoice_reconciliation": self.reconciliation,
            "customers": self.customers,
        }
        if self.expenses is not None:
            out["expenses"] = self.expenses
        if self.budgets is not None:
            out["budgets"] = self.budgets
        return out


def curate(raw: dict[str, DataFrame], order_by: tuple[str, ...] = ("source_seq",),
           tol: float = TOLERANCE, keep: Callable[[DataFrame], DataFrame] | None = None) -> CuratedLayer:
    """Build the curated layer from raw tables (customers, invoices, payments, adjustments;
    expenses and budgets pass through unchanged when present).

    ``keep`` (such as ``materialize``) holds the ranked and the trusted invoices, from which most
    tables are built. It pays off when the whole layer is written; a single table needs it not.
    """
    customers = raw["customers"]
    ranked = rank_invoice_copies(raw["invoices"], order_by)
    if keep:
        ranked = keep(ranked)
    first = ranked.where(F.col("duplicate_rank") == 1).drop("duplicate_rank")
    evidence = (ranked.where(F.col("duplicate_rank") > 1)
                .withColumn("duplicate_rank", F.col("duplicate_rank").cast("int")))
    trusted = trusted_invoices(first, customers)
    if keep:
        trusted = keep(trusted)
        reconciliation = invoice_reconciliation(trusted, raw["payments"], raw["adjustments"], tol)
    else:
        reconciliation = reconcile_first_copies(first, customers, raw["payments"], raw["adjustments"], tol)
    return CuratedLayer(
        ranked_invoices=ranked,
        first_copies=first,
        duplicate_evidence=evidence,
        quarantined=quarantine_invoices(first, customers),
        trusted=trusted,
        applied_payments=applied_rows(raw["payments"], trusted),
        unapplied_payments=unapplied_rows(raw["payments"], trusted),
        clean_adjustments=applied_rows(raw["adjustments"], trusted),
        orphan_adjustments=unapplied_rows(raw["adjustments"], trusted),
        reconciliation=reconciliation,
        customers=customers,
        expenses=raw.get("expenses"),
        budgets=raw.get("budgets"),
    )


def curation_summary(raw_invoices: DataFrame, layer: CuratedLayer) -> DataFrame:
    """One row of seventeen figures accounting for every raw invoice and payment."""
    inv = raw_invoices.agg(F.count(F.lit(1)).alias("raw_invoice_rows"),
                           F.count_distinct("invoice_id").alias("unique_invoice_ids"))
    dup = layer.duplicate_evidence.agg(F.count(F.lit(1)).alias("duplicate_rows_removed"))
    quar = layer.quarantined.agg(F.count(F.lit(1)).alias("invoices_quarantined"))
    unap = layer.unapplied_payments.agg(
        F.count(F.lit(1)).alias("unapplied_payments"),
        money_sum("payment_amount").alias("unapplied_cash_value"))
    orph = layer.orphan_adjustments.agg(F.count(F.lit(1)).alias("orphan_adjustments"))
    status = F.col("reconciliation_status")
    rec = layer.reconciliation.agg(
        count_where(F.col("due_date_repaired")).alias("due_dates_repaired"),
        F.count(F.lit(1)).alias("trusted_invoice_rows"),
        F.count(F.lit(1)).alias("reconciliation_rows"),
        count_where(status == "PAID").alias("reconciled_paid"),
        count_where(status == "PARTIALLY_PAID").alias("reconciled_partial"),
        count_where(status == "UNPAID").alias("reconciled_unpaid"),
        count_where(status == "OVERPAID").alias("reconciled_overpaid"),
        money_sum("invoice_amount").alias("total_invoice_value"),
        money_sum("paid_amount").alias("total_paid_value"),
        money_sum("outstanding_amount").alias("total_outstanding_value"),
    )
    row = inv
    for part in (dup, quar, unap, orph, rec):
        row = row.crossJoin(part)
    return row.select(
        F.col("raw_invoice_rows").cast("long"), F.col("unique_invoice_ids").cast("long"),
        F.col("duplicate_rows_removed").cast("long"), F.col("invoices_quarantined").cast("long"),
        "due_dates_repaired", F.col("unapplied_payments").cast("long"),
        F.col("orphan_adjustments").cast("long"), F.col("trusted_invoice_rows").cast("long"),
        F.col("reconciliation_rows").cast("long"), "reconciled_paid", "reconciled_partial",
        "reconciled_unpaid", "reconciled_overpaid", "total_invoice_value", "total_paid_value",
        "total_outstanding_value", "unapplied_cash_value",
    )
