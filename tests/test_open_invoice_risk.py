"""Open invoices scored by a saved model: which ones, their history by plain Python, and the ranks."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyworks.plans import collections, ledger, pipelines

from .conftest import ledger as ledger_dir


def test_open_invoices_take_the_history_before_them(spark, out_dir):
    path = ledger_dir("sf0.001")
    pipelines.analytics_layer_build(spark, path, out=out_dir)
    pipelines.late_payment_model_training(spark, path, out=out_dir, forest_trees=3, forest_depth=3)
    got = pipelines.open_invoice_risk_scoring(spark, path, out=out_dir).sort("risk_rank").collect()
    known: dict[str, list] = {}
    for r in collections.late_payment_modelling_dataset(spark, path).collect():
        known.setdefault(r.customer_id, []).append((r.invoice_date, r.invoice_id, r.late_30_days))
    invoices = ledger.curated_reconciliation(spark, path).collect()
    as_of = max(r.invoice_date for r in invoices)
    waiting = {r.invoice_id: r for r in invoices if r.outstanding_amount is not None and r.outstanding_amount > 0.01
               and r.due_date and r.due_date > as_of - dt.timedelta(days=30)}
    assert waiting and {r.invoice_id for r in got} == waiting.keys()
    for r in got:
        earlier = [late for day, number, late in known.get(r.customer_id, []) if (day, number) < (r.invoice_date, r.invoice_id)]
        assert r.outstanding_amount == waiting[r.invoice_id].outstanding_amount
        assert r.prior_invoice_count == len(earlier)
        assert r.prior_late_rate == pytest.approx(sum(earlier) / len(earlier) if earlier else 0)
    assert [r.risk_rank for r in got] == list(range(1, len(got) + 1))
    assert got == sorted(got, key=lambda r: (-r.risk_probability, r.invoice_id))
    assert all(0 <= r.risk_probability <= 1 for r in got) and len({r.selected_model for r in got}) == 1
