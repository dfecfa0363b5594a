"""Model-driven and approximate queries: laws, planted signal, repeatability and brute force."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tallyworks.operators import metrics as mt
from tallyworks.plans import cashflow, pipelines
from tallyworks.sources.ledger import RAW_SCHEMAS

from .conftest import ledger as ledger_path

TS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _planted_expenses(spark, n=600, outliers=5):
    # Made-up spend lines: log-normal amounts around a thousand, five lines inflated twelve times.
    rng = np.random.default_rng(7)
    rows = []
    for i in range(n):
        amount = float(np.round(np.exp(rng.normal(7.0, 0.35)), 2))
        if i < outliers:
            amount = round(amount * 12, 2)
        rows.append((f"E{i:05d}", ["Sales", "Finance"][i % 2], f"Vendor {i % 6}", ["Cloud", "Travel"][i % 2],
                     dt.date(2025, 1, 1) + dt.timedelta(days=i % 300), Decimal(f"{amount:.2f}"), TS))
    return spark.createDataFrame(rows, RAW_SCHEMAS["expenses"])


def _brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def _brute_ap(scores, labels):
    total_pos = sum(labels)
    ap, prev_recall = 0.0, 0.0
    for s in sorted(set(scores), reverse=True):
        tp = sum(1 for x, y in zip(scores, labels) if x >= s and y == 1)
        k = sum(1 for x in scores if x >= s)
        recall = tp / total_pos
        ap += (recall - prev_recall) * tp / k
        prev_recall = recall
    return ap


def test_auc_and_average_precision_match_brute_force(spark):
    rng = np.random.default_rng(11)
    # Made-up scores on a coarse grid so that many tie.
    scores = [float(x) for x in np.round(rng.uniform(0, 1, 400), 1)]
    labels = [int(rng.uniform() < 0.2 + 0.6 * s) for s in scores]
    df = spark.createDataFrame(list(zip(scores, labels)), "score double, label int")
    assert math.isclose(mt.roc_auc(df).first()[0], _brute_auc(scores, labels), rel_tol=1e-12)
    assert math.isclose(mt.average_precision(df).first()[0], _brute_ap(scores, labels), rel_tol=1e-12)


def test_threshold_sweep_laws(spark):
    rng = np.random.default_rng(5)
    # Made-up scores in hundredths with labels drawn from them.
    scores = [float(x) for x in np.round(rng.uniform(0, 1, 300), 2)]
    labels = [int(rng.uniform() < s) for s in scores]
    df = spark.createDataFrame(list(zip(scores, labels)), "score double, label int")
    sweep = mt.threshold_sweep(df).orderBy("threshold").collect()
    assert len(sweep) == 13
    flagged = [r.flagged_invoices for r in sweep]
    assert flagged == sorted(flagged, reverse=True)
    assert len({r.tp + r.fn for r in sweep}) == 1
    for r in sweep:
        assert r.flagged_invoices == sum(1 for s in scores if Decimal(str(s)) >= Decimal(str(r.threshold)))


def test_boosted_forecast_laws(spark):
    df = cashflow.boosted_cash_forecast(spark, ledger_path("sf0.01")).orderBy("week").collect()
    assert len(df) == 8
    assert all(r.forecast_collections >= 0 and r.forecast_expenses >= 0 for r in df)
    weeks = [r.week for r in df]
    assert all((b - a).days == 7 for a, b in zip(weeks, weeks[1:]))


def test_cash_flow_run_uses_baseline_values_where_chosen(spark, out_dir):
    path = ledger_path("sf0.01")
    run = {r.week: r for r in cashflow.cash_flow_forecast_run(spark, path, out=out_dir).collect()}
    base = {r.week: r for r in cashflow.baseline_cash_forecast(spark, path).collect()}
    assert set(run) == set(base)
    errors = pipelines.read_layer(spark, out_dir, pipelines.layer_name("cash_forecast", path),
                                  ("selected_methods",))["selected_methods"].collect()
    for choice in errors:
        if choice.selected_method == "rolling_4_baseline":
            col = f"forecast_{choice.target}"
            assert all(getattr(run[w], col) == getattr(base[w], col) for w in run)


@pytest.mark.parametrize("name", ["sf0.001"])
def test_late_payment_training_and_strategy_laws(spark, out_dir, name):
    path = ledger_path(name)
    pipelines.analytics_layer_build(spark, path, out=out_dir)
    preds = pipelines.late_payment_model_training(spark, path, out=out_dir)
    pdf = preds.toPandas()
    assert pdf["invoice_id"].is_unique
    for c in ("logistic_regression_risk_probability", "random_forest_risk_probability", "selected_risk_probability"):
        assert pdf[c].between(0, 1).all()
    assert set(pdf["selected_model"]) <= {"logistic_regression", "random_forest"}
    policy = pipelines.collection_strategy_evaluation(spark, path, out=out_dir).first()
    assert policy.tp + policy.fn == int(pdf["late_30_days"].sum())
    assert policy.tp + policy.fp == policy.flagged_invoices
    assert round(policy.threshold * 100) in range(20, 81, 5)
    metrics = pipelines.read_layer(spark, out_dir, pipelines.layer_name("late_payment_model", path),
                                   ("model_metrics",))["model_metrics"]
    assert metrics.count() == 2
    # The saved pipeline reloads and scores the holdout exactly as it did when it was chosen.
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array
    from tallyworks.sources.ledger import latest_attempt
    attempt = latest_attempt(spark, out_dir, pipelines.layer_name("late_payment_model", path))
    model = PipelineModel.load(f"{attempt}/model")
    dataset = spark.read.parquet(f"{attempt}/modeling_dataset")
    rescored = model.transform(dataset.join(preds.select("invoice_id"), "invoice_id")).select(
        "invoice_id", vector_to_array("probability")[1].alias("p")).toPandas().set_index("invoice_id")["p"]
    chosen = pdf["selected_model"].iloc[0]
    original = pdf.set_index("invoice_id")[f"{chosen}_risk_probability"]
    assert np.allclose(rescored.loc[original.index].to_numpy(), original.to_numpy())


def test_expense_review_flags_about_one_percent(spark, out_dir):
    path = ledger_path("sf0.001")
    df = pipelines.expense_anomaly_review(spark, path, out=out_dir)
    rows = df.count()
    flagged = df.where(F.col("review_flag")).count()
    assert 0.01 * rows - 1 <= flagged <= 0.01 * rows + 5
    assert pd.notna(df.first().review_reason)
