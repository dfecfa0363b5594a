"""Warehouse variants over a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tallyworks.operators import warehouse as wh

DAY = dt.date(2025, 3, 1)
later = lambda days: DAY + dt.timedelta(days=days)


@pytest.fixture(scope="module")
def tables(spark):
    money = lambda rows: [tuple(Decimal(x) if isinstance(x, float) else x for x in row) for row in rows]
    invoices = [("A", "c2", later(1), later(30), 100.0), ("A", "c1", later(0), None, 120.0), ("A", None, later(2), later(31), None),
                ("B", "c1", DAY, later(-1), 50.0), ("C", "c1", DAY, later(-31), 80.0), ("D", None, DAY, None, 10.0),
                ("E", "c9", DAY, later(-200), None), ("F", "c1", DAY, later(-61), 70.0)]
    payments = [("A", later(3), 60.0), ("A", later(3), 60.0), ("B", later(4), 60.0), ("C", later(5), 30.0),
                ("E", later(6), 5.0), ("gone", DAY, 1.0), (None, DAY, 2.0)]
    return (spark.createDataFrame(money(invoices), "invoice_id string, customer_id string, invoice_date date, due_date date, invoice_amount decimal(18,2)"),
            spark.createDataFrame(money(payments), "invoice_id string, payment_date date, payment_amount decimal(18,2)"),
            spark.createDataFrame(money([("C", -20.0), ("F", 5.0), ("F", -5.0)]), "invoice_id string, adjustment_amount decimal(18,2)"))


def test_repeated_invoices_merge_column_by_column(tables):
    got = {r.invoice_id: r for r in wh.warehouse_reconciliation(*tables).collect()}
    a = got["A"]
    assert (a.customer_id, a.invoice_date, a.due_date, a.invoice_amount) == ("c1", DAY, later(31), 120)
    assert {i: (r.paid_amount, r.outstanding_amount, r.reconciliation_status) for i, r in got.items()} == {
        "A": (120, 0, "FULLY_RECONCILED"), "B": (60, -10, "OVERPAID"), "C": (30, 30, "PARTIALLY_PAID"),
        "D": (0, 10, "UNPAID"), "E": (5, None, "REVIEW"), "F": (0, 70, "UNPAID")}
    assert (got["C"].adjustment_amount, got["C"].net_amount_due, got["C"].last_payment_date) == (-20, 60, later(5))


@pytest.mark.parametrize("day, buckets", [
    (0, {"A": "CLOSED", "B": "CLOSED", "C": "31-60 DAYS", "D": "90+ DAYS", "E": "90+ DAYS", "F": "61-90 DAYS"}),
    (-31, {"A": "CLOSED", "B": "CLOSED", "C": "CURRENT", "D": "90+ DAYS", "E": "90+ DAYS", "F": "1-30 DAYS"})])
def test_ages_at_a_given_day(tables, day, buckets):
    got = {r.invoice_id: r for r in wh.warehouse_ar_aging(wh.warehouse_reconciliation(*tables), later(day)).collect()}
    assert {i: r.aging_bucket for i, r in got.items()} == buckets
    assert (got["C"].days_past_due, got["D"].days_past_due) == (31 + day, None)


def test_headline_row_counts_raw_rows(spark, tables):
    expenses = spark.createDataFrame([(Decimal(30),), (None,)], "amount decimal(18,2)")
    budgets = spark.createDataFrame([(Decimal(20),)], "budget_amount decimal(18,2)")
    rec = wh.warehouse_reconciliation(*tables)
    assert tuple(wh.warehouse_kpis(tables[0], tables[1], rec, expenses, budgets).first()) == (
        430, 218, 110, 30, 20, 10, 0.5, pytest.approx(218 / 430))
    none = wh.warehouse_kpis(tables[0].limit(0), tables[1], rec, expenses, budgets.limit(0)).first()
    assert (none.invoiced_revenue, none.collection_rate, none.budget_variance_pct) == (None, None, None)
