"""Rules of single operators and stages, with expected values written out by hand."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from tallyworks.operators.metrics import average_precision
from tallyworks.operators.timeseries import require_history
from tallyworks.plans import pipelines
from tests.conftest import ledger


def test_average_precision_needs_both_classes(spark):
    def score(labels):
        rows = [(label, 1.0 - i / 10) for i, label in enumerate(labels)]
        return average_precision(spark.createDataFrame(rows, "label int, score double")).first()[0]
    assert score([0, 0, 0]) is None
    assert score([1, 1]) is None
    assert score([1, 0, 1]) == pytest.approx(1 / 2 + (2 / 3) / 2)


def test_short_series_have_no_backtest(spark):
    weeks = lambda n: spark.range(n).select(F.lit("collections").alias("target"), F.col("id").alias("week"))
    for n in (0, 5, 34):
        with pytest.raises(ValueError, match="too few weeks"):
            require_history(weeks(n))
    require_history(weeks(35))


def test_stages_see_an_invoice_added_after_their_first_run(spark, tmp_path, out_dir):
    folder = str(tmp_path)
    for name in pipelines.LEDGER_TABLES:
        shutil.copy(f"{ledger('sf0.001')}/{name}.parquet", folder)
    before = pipelines.analytics_layer_build(spark, folder, out=out_dir).count()
    assert pipelines.layer_name("x", folder) == pipelines.layer_name("x", folder)
    invoices = spark.read.parquet(f"{folder}/invoices.parquet")
    first = pipelines.analytics_layer_build(spark, folder, out=out_dir).select("invoice_id").first()[0]
    # One made-up invoice like an existing one.
    added = invoices.where(F.col("invoice_id") == first).limit(1).withColumn("invoice_id", F.lit("INV_ADDED"))
    invoices.unionByName(added).coalesce(1).write.parquet(f"{folder}/next")
    part = next(name for name in os.listdir(f"{folder}/next") if name.endswith(".parquet"))
    os.replace(f"{folder}/next/{part}", f"{folder}/invoices.parquet")
    assert pipelines.analytics_layer_build(spark, folder, out=out_dir).count() == before + 1
