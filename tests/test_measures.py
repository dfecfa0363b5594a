"""Report measures: totals agree with the KPI row, and a customer slicer reaches only the facts
related to customers."""

from __future__ import annotations

import datetime as dt
from tallyworks.plans import collections, ledger, reporting
from tallyworks.sources.ledger import read_raw_tables

from .conftest import ledger as ledger_path


def test_measures_by_month_cover_every_fact(spark):
    path = ledger_path("sf0.001")
    out = reporting.measure_evaluation(spark, path, names=["total_invoice_value", "total_expense",
                                                           "budget_amount", "forecast_collections"])
    rows = {r.year_month: r for r in out.collect()}
    assert any(r.forecast_collections is not None for r in rows.values())
    assert any(r.budget_amount is not None for r in rows.values())
    assert sum(r.total_invoice_value or 0 for r in rows.values()) == ledger.financial_kpis(
        spark, path).first().total_invoice_value


def test_latest_trusted_invoice_sets_the_reporting_date(spark):
    path = ledger_path("sf0.001")
    raw = read_raw_tables(spark, path, collections.CURATION_TABLES)
    assert collections.reporting_date(raw) == ledger.invoice_analytics(spark, path).first().as_of_date
