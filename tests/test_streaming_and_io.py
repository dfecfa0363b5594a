"""Streaming jobs over several out-of-order file batches, restarts, readers, writers and defects."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyworks.operators import curation as cur
from tallyworks.plans import cashflow, ledger
from tallyworks.sources.ledger import LayerWriter, MissingTableError, read_layer, read_raw_tables, read_table
from tallyworks.streaming import jobs

from .conftest import ledger as ledger_path


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def split_ledger(spark):
    src = ledger_path("sf0.001")
    dst = tempfile.mkdtemp(prefix="tallyworks-ledger-")
    raw = read_raw_tables(spark, src)
    for name, df in raw.items():
        if name in ("payments", "expenses", "invoices"):
            pdf = df.toPandas().sort_values("loaded_at", ascending=False)
            chunks = [pdf.iloc[i::4] for i in range(4)]
            os.makedirs(f"{dst}/{name}.parquet")
            for i, chunk in enumerate(chunks):
                spark.createDataFrame(chunk, df.schema).coalesce(1).write.parquet(f"{dst}/_tmp_{name}_{i}")
                part = [f for f in os.listdir(f"{dst}/_tmp_{name}_{i}") if f.endswith(".parquet")][0]
                os.link(f"{dst}/_tmp_{name}_{i}/{part}", f"{dst}/{name}.parquet/part-{i}.parquet")
        else:
            df.coalesce(1).write.parquet(f"{dst}/{name}.parquet")
    return dst


def test_payment_stream_equals_batch_over_many_batches(spark, split_ledger, out_dir):
    got = jobs.payment_stream_reconciliation(spark, split_ledger, out=out_dir, max_files_per_trigger=1)
    want = ledger.curated_reconciliation(spark, split_ledger).select(*got.columns)
    assert _rows(got) == _rows(want)
    again = jobs.payment_stream_reconciliation(spark, split_ledger, out=out_dir)
    assert _rows(again) == _rows(want)
    unapplied = spark.read.parquet(f"{jobs._paths(spark, split_ledger, 'stream_payments', out_dir)}/unapplied_payments")
    assert unapplied.count() == ledger.unapplied_payments(spark, split_ledger).count()


def test_invoice_stream_equals_batch(spark, split_ledger, out_dir):
    got = jobs.invoice_stream_curation(spark, split_ledger, out=out_dir, max_files_per_trigger=1)
    raw = read_raw_tables(spark, split_ledger, ("customers", "invoices"))
    want = jobs.curation_status(cur.first_invoice_copies(raw["invoices"]), raw["customers"])
    assert _rows(got) == _rows(want)
    evidence = jobs.stream_duplicate_evidence(spark, split_ledger, out=out_dir)
    batch_evidence = cur.duplicate_evidence(raw["invoices"]).drop("duplicate_rank")
    assert _rows(evidence) == _rows(batch_evidence)


def test_weekly_and_monthly_streams_equal_batch(spark, split_ledger, out_dir):
    assert _rows(jobs.weekly_cash_stream(spark, split_ledger, out=out_dir, max_files_per_trigger=1)) == _rows(
        cashflow.weekly_cash_flow(spark, split_ledger))
    assert _rows(jobs.monthly_spend_stream(spark, split_ledger, out=out_dir, max_files_per_trigger=1)) == _rows(
        ledger.budget_variance(spark, split_ledger))


def test_stream_resumes_when_more_files_land(spark, split_ledger, out_dir):
    partial = tempfile.mkdtemp(prefix="tallyworks-ledger-")
    for name in os.listdir(split_ledger):
        if name.startswith("_tmp_"):
            continue
        src = f"{split_ledger}/{name}"
        os.makedirs(f"{partial}/{name}")
        files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
        keep = files[:2] if name == "payments.parquet" else files
        for f in keep:
            os.link(f"{src}/{f}", f"{partial}/{name}/{f}")
    first = jobs.payment_stream_reconciliation(spark, partial, out=out_dir, max_files_per_trigger=1)
    assert first.agg(F.sum("payment_count")).first()[0] < ledger.curated_reconciliation(
        spark, split_ledger).agg(F.sum("payment_count")).first()[0]
    files = sorted(f for f in os.listdir(f"{split_ledger}/payments.parquet") if f.endswith(".parquet"))
    for f in files[2:]:
        os.link(f"{split_ledger}/payments.parquet/{f}", f"{partial}/payments.parquet/{f}")
    resumed = jobs.payment_stream_reconciliation(spark, partial, out=out_dir, max_files_per_trigger=1)
    want = ledger.curated_reconciliation(spark, split_ledger).select(*resumed.columns)
    assert _rows(resumed) == _rows(want)


def test_csv_round_trip_and_missing_table(spark):
    src = ledger_path("sf0.001")
    dst = tempfile.mkdtemp(prefix="tallyworks-csv-")
    budgets = read_table(spark, src, "budgets")
    budgets.coalesce(1).write.option("header", True).csv(f"{dst}/budgets.csv")
    back = read_table(spark, dst, "budgets", fmt="csv")
    assert _rows(back) == _rows(budgets)
    with pytest.raises(MissingTableError, match="invoices"):
        read_table(spark, dst, "invoices", fmt="csv")


def test_layer_writer_commits_whole_attempts(spark, out_dir):
    # Made-up five-row table.
    df = spark.range(5).withColumnRenamed("id", "x")
    first = LayerWriter(spark, out_dir, "demo")
    first.table("t", df)
    first.commit()
    unfinished = LayerWriter(spark, out_dir, "demo")
    unfinished.table("t", df.where("x > 2"))  # never committed
    assert read_layer(spark, out_dir, "demo", ("t",))["t"].count() == 5
    second = LayerWriter(spark, out_dir, "demo")
    second.table("t", df.where("x > 0"))
    second.commit()
    assert read_layer(spark, out_dir, "demo", ("t",))["t"].count() == 4
    with pytest.raises(MissingTableError):
        read_layer(spark, out_dir, "nothing", ("t",))


def test_summary_json_keeps_null_fields(spark, out_dir):
    writer = LayerWriter(spark, out_dir, "summary_demo")
    # A made-up one-row report with a missing ratio.
    row = spark.createDataFrame([(1, None)], "rows bigint, ratio double")
    path = writer.summary("report", row)
    writer.commit()
    text = "".join(r.value for r in spark.read.text(path).collect())
    assert '"ratio":null' in text.replace(" ", "") and '"rows":1' in text.replace(" ", "")
