"""Plan checks: ledger queries stay in the JVM and read only the columns they need."""

from __future__ import annotations

import pytest

from tallyworks.plans import cashflow, collections, ledger

from .conftest import ledger as ledger_path

JVM_ONLY = [ledger.financial_kpis, ledger.customer_ar_summary, ledger.ar_exposure_by_segment,
            ledger.warehouse_kpis, ledger.raw_ledger_validation, collections.threshold_sweep_standin,
            cashflow.baseline_cash_forecast, collections.late_payment_modelling_dataset]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=lambda f: f.__name__)
def test_no_python_in_ledger_plans(spark, job):
    plan = _plan(job(spark, ledger_path("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_scans_are_pruned(spark):
    plan = _plan(ledger.ar_aging_summary(spark, ledger_path("sf0.001")))
    assert "loaded_at" not in plan.split("ReadSchema")[1].split("\n")[0]
