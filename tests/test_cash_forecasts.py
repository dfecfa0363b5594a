"""Forecasts by named methods, and past errors of the baseline against plain Python."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tallyworks.operators import timeseries as ts
from tallyworks.plans import cashflow

from .conftest import ledger


def test_ranges_follow_every_past_forecast(spark):
    weekly = {r.week: (float(r.collections), float(r.expenses)) for r in cashflow.weekly_cash_flow(spark, ledger("sf0.001")).collect()}
    weeks = sorted(weekly)
    got = {(r.target, r.horizon): r for r in cashflow.cash_forecast_uncertainty(spark, ledger("sf0.001")).collect()}
    assert len(got) == 16
    for side, target in enumerate(("collections", "expenses")):
        values = [weekly[week][side] for week in weeks]

        def ahead(known: list[float]) -> list[float]:
            for _ in range(8):
                known = [*known, max(0.0, sum(known[-4:]) / 4)]
            return known[-8:]

        errors = np.array([[a - f for a, f in zip(values[n:n + 8], ahead(values[:n]))] for n in range(35, len(values) - 7)])
        for horizon, forecast in enumerate(ahead(values), 1):
            row, past = got[target, horizon], errors[:, horizon - 1]
            assert (row.week, row.origin_count) == (weeks[-1] + dt.timedelta(days=7 * horizon), len(past))
            assert row.baseline_mae == pytest.approx(np.abs(past).mean())
            assert row.forecast == pytest.approx(forecast, abs=0.006) and row.boosted_mae > 0
            assert row.lower_80 == pytest.approx(max(0, row.forecast + np.quantile(past, 0.1)))
            assert row.upper_80 == pytest.approx(max(0, row.forecast + np.quantile(past, 0.9)))


def test_a_short_history_has_no_past_forecast(spark):
    # A made-up series of 42 weeks: one too few for 35 known weeks and 8 later ones.
    rows = [("collections", dt.date(2024, 1, 1) + dt.timedelta(days=7 * i), float(i)) for i in range(43)]
    series = spark.createDataFrame(rows, "target string, week date, value double")
    assert ts.known_at_origins(series.where("value < 42")).isEmpty()
    assert ts.known_at_origins(series).count() == 35


def test_named_methods_decide_the_forecast(spark):
    named = cashflow.named_method_cash_forecast(spark, ledger("sf0.001"), expenses_method="rolling_4_baseline").sort("week").collect()
    base = cashflow.baseline_cash_forecast(spark, ledger("sf0.001")).sort("week").collect()
    values = ("week", "forecast_collections", "forecast_expenses", "forecast_net_cash_flow")
    assert [[r[c] for c in values] for r in named] == [[r[c] for c in values] for r in base]
    boosted = cashflow.named_method_cash_forecast(spark, ledger("sf0.001")).sort("week").collect()
    assert [r.forecast_collections for r in boosted] == [r.forecast_collections for r in base]
    assert {(r.collections_method, r.expenses_method) for r in boosted} == {("rolling_4_baseline", "gradient_boosting")}
    with pytest.raises(ValueError, match="Gradient_Boosting"):
        cashflow.named_method_cash_forecast(spark, ledger("sf0.001"), "Gradient_Boosting")


def test_backtest_runs_the_forecast_once(spark, out_dir):
    first = cashflow.cash_forecast_backtest(spark, ledger("sf0.001"), out_dir)
    assert {(r.target, r.method) for r in first.collect()} == {
        (target, method) for target in ("collections", "expenses") for method in ("rolling_4_baseline", "gradient_boosting")}
    assert cashflow.cash_forecast_backtest(spark, ledger("sf0.001"), out_dir).inputFiles() == first.inputFiles()
