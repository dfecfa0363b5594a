"""Stages stop when the tables they build on are missing or have changed their shape."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tallyworks.plans import pipelines, reporting
from tallyworks.sources.ledger import BUDGETS_SCHEMA, EXPENSES_SCHEMA, LayerWriter, MissingTableError, SchemaError, read_layer

from .conftest import ledger


@pytest.mark.parametrize("stage", [
    pipelines.late_payment_model_training, pipelines.collection_strategy_evaluation, pipelines.open_invoice_risk_scoring,
    pipelines.late_payment_model_metrics, pipelines.collection_threshold_sweep])
def test_stage_fails_without_earlier_outputs(spark, out_dir, stage):
    with pytest.raises(MissingTableError):
        stage(spark, ledger("sf0.001"), out=out_dir)


def test_reloaded_table_must_have_its_declared_types(spark, out_dir):
    writer = LayerWriter(spark, out_dir, "curated")
    writer.table("budgets", spark.createDataFrame([("Sales", dt.date(2024, 1, 1), 5.0)], "department string, month date, budget_amount double"))
    writer.commit()
    with pytest.raises(SchemaError, match="budget_amount"):
        read_layer(spark, out_dir, "curated", ("budgets",))


def test_variance_matrix_has_a_column_for_each_department(spark, out_dir):
    month = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    budgets = [("Sales", month[0], Decimal(100)), ("Sales", month[1], Decimal(200)), ("Legal", month[0], Decimal(50))]
    spent = [("Sales", month[0], 150), ("Sales", month[1], 150), ("Legal", month[0], 50)]
    spark.createDataFrame(budgets, BUDGETS_SCHEMA).write.parquet(f"{out_dir}/budgets.parquet")
    spark.createDataFrame([(str(n), department, "V", "K", day, Decimal(amount), None) for n, (department, day, amount) in enumerate(spent)],
                          EXPENSES_SCHEMA).write.parquet(f"{out_dir}/expenses.parquet")
    found = [r.asDict() for r in reporting.variance_matrix(spark, out_dir).collect()]
    assert [(r["Sales"], r["Legal"]) for r in found] == [(0.5, 0.0), (-0.25, None)]
