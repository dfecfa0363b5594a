"""Curation and aging on hand-built ledgers, plus conservation laws on the shipped tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import curation as cur
from tallyworks.operators import receivables as recv
from tallyworks.plans import ledger
from tallyworks.sources.ledger import RAW_SCHEMAS

from .conftest import ledger as ledger_path

D = dt.date
M = Decimal
TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _tiny(spark):
    # Made-up ledger rows: a repeated invoice, a null customer, a customer id with a trailing
    # blank, an early due date with known and unknown terms, and payments on each kind.
    customers = spark.createDataFrame([
        ("C1", "Acme", "Retail", "West", "SMB", D(2020, 1, 1), "A", 30),
        ("C2", "Bolt", "Technology", "South", "Enterprise", D(2020, 1, 1), "B", None),
    ], RAW_SCHEMAS["customers"])
    invoices = spark.createDataFrame([
        ("I1", "C1", D(2025, 1, 1), D(2025, 1, 31), M("90.00"), M("10.00"), M("100.00"), 5, TS),
        ("I1", None, D(2025, 1, 1), D(2025, 1, 31), M("90.00"), M("10.00"), M("120.00"), 9, TS),
        ("I2", None, D(2025, 1, 2), D(2025, 2, 1), M("50.00"), M("0.00"), M("50.00"), 2, TS),
        ("I3", "C1 ", D(2025, 1, 3), D(2025, 2, 2), M("50.00"), M("0.00"), M("50.00"), 3, TS),
        ("I4", "C1", D(2025, 1, 10), D(2025, 1, 5), M("40.00"), M("0.00"), M("40.00"), 4, TS),
        ("I5", "C2", D(2025, 1, 10), D(2025, 1, 5), M("40.00"), M("0.00"), M("40.00"), 6, TS),
        ("I6", "C2", D(2025, 1, 20), None, None, None, None, 7, TS),
    ], RAW_SCHEMAS["invoices"])
    payments = spark.createDataFrame([
        ("P1", "I1", "C1", D(2025, 2, 5), M("60.00"), "ACH", TS),
        ("P1", "I1", "C1", D(2025, 2, 5), M("60.00"), "ACH", TS),
        ("P2", "I2", None, D(2025, 2, 5), M("50.00"), "Wire", TS),
        ("P3", "i4", "C1", D(2025, 2, 5), M("40.00"), "Card", TS),
        ("P4", "I4", "C1", D(2025, 1, 20), M("39.99"), "Card", TS),
        ("P5", None, "C1", D(2025, 1, 20), M("5.00"), None, TS),
    ], RAW_SCHEMAS["payments"])
    adjustments = spark.createDataFrame([
        ("A1", "I5", D(2025, 1, 15), "credit", M("-40.00"), "credit note", TS),
        ("A2", "I9", D(2025, 1, 15), "credit", M("-1.00"), None, TS),
    ], RAW_SCHEMAS["adjustments"])
    return {"customers": customers, "invoices": invoices, "payments": payments, "adjustments": adjustments}


def test_first_copy_quarantine_and_repair(spark):
    layer = cur.curate(_tiny(spark))
    q = {r.invoice_id: r.quarantine_reason for r in layer.quarantined.collect()}
    assert q == {"I2": "missing_customer_id", "I3": "unknown_customer_id"}
    t = {r.invoice_id: r for r in layer.trusted.collect()}
    assert set(t) == {"I1", "I4", "I5", "I6"}
    assert t["I1"].invoice_amount == M("100.00")  # the lowest source_seq wins
    assert t["I4"].due_date == D(2025, 2, 9) and t["I4"].due_date_repaired
    assert t["I5"].due_date is None and t["I5"].due_date_repaired  # unknown terms
    assert t["I6"].due_date is None and not t["I6"].due_date_repaired
    assert [r.duplicate_rank for r in layer.duplicate_evidence.collect()] == [2]


def test_reconciliation_statuses_and_cash_split(spark):
    layer = cur.curate(_tiny(spark))
    rec = {r.invoice_id: r for r in layer.reconciliation.collect()}
    assert rec["I1"].paid_amount == M("120.00") and rec["I1"].payment_count == 2  # repeats count
    assert rec["I1"].reconciliation_status == "OVERPAID"
    assert rec["I4"].reconciliation_status == "PAID"  # one cent short is within tolerance
    assert rec["I5"].net_amount_due == M("0.00") and rec["I5"].reconciliation_status == "PAID"
    assert rec["I6"].outstanding_amount is None and rec["I6"].reconciliation_status == "REVIEW"
    assert rec["I1"].paid_late and not rec["I4"].paid_late
    unapplied = sorted(r.payment_id for r in layer.unapplied_payments.collect())
    assert unapplied == ["P2", "P3", "P5"]
    assert [r.adjustment_id for r in layer.orphan_adjustments.collect()] == ["A2"]


def test_aging_buckets_at_boundaries(spark):
    # Made-up reconciled rows at each bucket edge, aged as of 2025-06-30.
    rows = [("B0", D(2025, 6, 30), M("5.00")), ("B1", D(2025, 6, 29), M("5.00")),
            ("B30", D(2025, 5, 31), M("5.00")), ("B31", D(2025, 5, 30), M("5.00")),
            ("B90", D(2025, 4, 1), M("5.00")), ("B91", D(2025, 3, 31), M("5.00")),
            ("CENT", D(2025, 1, 1), M("0.01")), ("CR", D(2025, 1, 1), M("-3.00")),
            ("NODUE", None, M("5.00")), ("NOBAL", D(2025, 1, 1), None)]
    df = spark.createDataFrame(rows, "invoice_id string, due_date date, outstanding_amount decimal(18,2)")
    df = df.withColumn("invoice_date", F.lit(D(2025, 1, 1)))
    aged = {r.invoice_id: r for r in recv.ar_aging(df, "2025-06-30").collect()}
    assert {k: v.aging_bucket for k, v in aged.items()} == {
        "B0": "CURRENT", "B1": "1-30", "B30": "1-30", "B31": "31-60", "B90": "61-90", "B91": "90+",
        "CENT": "CLOSED_OR_CREDIT", "CR": "CLOSED_OR_CREDIT", "NODUE": "REVIEW", "NOBAL": "REVIEW"}
    assert aged["CR"].credit_balance_amount == M("3.00") and aged["NOBAL"].positive_outstanding_amount is None
    assert not aged["B0"].is_overdue and aged["B1"].is_overdue and not aged["NODUE"].is_overdue


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_conservation_laws(spark, name):
    path = ledger_path(name)
    s = ledger.curation_summary(spark, path).first()
    assert s.raw_invoice_rows == s.trusted_invoice_rows + s.duplicate_rows_removed + s.invoices_quarantined
    assert s.reconciliation_rows == s.trusted_invoice_rows
    raw = ledger._raw(spark, path, ["customers", "invoices", "payments", "adjustments"])
    layer = cur.curate(raw)
    assert layer.applied_payments.count() + layer.unapplied_payments.count() == raw["payments"].count()
    assert layer.clean_adjustments.count() + layer.orphan_adjustments.count() == raw["adjustments"].count()
    assert layer.trusted.select("invoice_id").distinct().count() == layer.trusted.count()


def test_aging_summary_sums_to_open_receivables(spark):
    path = ledger_path("sf0.001")
    aged, _ = ledger._aged(spark, path)
    open_total = aged.where(F.col("positive_outstanding_amount") > 0.01).agg(
        F.sum("positive_outstanding_amount")).first()[0]
    summary = ledger.ar_aging_summary(spark, path).agg(F.sum("outstanding_amount")).first()[0]
    assert summary == open_total


def test_results_do_not_depend_on_partitioning(spark):
    path = ledger_path("sf0.001")
    raw = ledger._raw(spark, path, ["customers", "invoices", "payments", "adjustments"])
    shuffled = {k: v.repartition(7) for k, v in raw.items()}
    a = sorted(tuple(r) for r in cur.curate(raw).reconciliation.collect())
    b = sorted(tuple(r) for r in cur.curate(shuffled).reconciliation.collect())
    assert a == b
