"""Lookup joins: what is sent to every task stays small."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tallyworks.functions.joins import with_lookup
from tallyworks.operators import curation
from tallyworks.operators.exceptions import exception_worklist
from tallyworks.plans import accounts
from tallyworks.sources.ledger import RAW_SCHEMAS, read_raw_tables
from tallyworks.streaming import jobs


def test_copies_of_a_lookup_count_before_it_is_broadcast(spark, out_dir):
    """A table that just fits under the broadcast limit does not fit once it is copied."""
    spark.range(20_000).select(F.concat(F.lit("key"), "id").alias("key"), F.lit(1).alias("value")).coalesce(1).write.parquet(f"{out_dir}/names")
    names = spark.read.parquet(f"{out_dir}/names")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, str(2 * int(str(names._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))))
    try:
        rows = spark.range(1_000_000).select("id", F.concat(F.lit("key"), F.col("id") % 30_000).alias("key"))
        plan = with_lookup(rows, names, "key", "id")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_adjustments_and_known_ids_are_merged(spark, out_dir):
    """Compressed files look small to the planner, so these joins do not depend on its guess."""
    for name, schema in RAW_SCHEMAS.items():
        spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]).write.parquet(f"{out_dir}/{name}.parquet")
    raw = read_raw_tables(spark, out_dir)
    for table, key in ((curation.curate(raw).reconciliation, "invoice_id"), (exception_worklist(raw), "folded")):
        joins = re.findall(r"(\w+Join) \[(\w+)#", table._jdf.queryExecution().sparkPlan().toString())
        assert {kind for kind, on in joins if on == key} == {"SortMergeJoin"}


def test_payment_stream_merges_adjustments_into_its_invoices(spark, out_dir, monkeypatch):
    """The table of invoices that payments are held against is the first one that the job writes."""
    for name in ("customers", "invoices", "payments", "adjustments"):
        fields = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name].fields]
        spark.range(1).select(*fields).write.parquet(f"{out_dir}/{name}.parquet")
    written = []

    def keep(table):
        written.append(table._jdf.queryExecution().sparkPlan().toString())
        return table

    monkeypatch.setattr(jobs, "materialize", keep)
    jobs.payment_stream_reconciliation(spark, out_dir, out=f"{out_dir}/state")
    assert {kind for kind, on in re.findall(r"(\w+Join) \[(\w+)#", written[0]) if on == "invoice_id"} == {"SortMergeJoin"}


def test_account_statement_merges_entries_with_their_invoices(spark, out_dir, monkeypatch):
    for name in ("customers", "invoices", "payments", "adjustments"):
        fields = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[name].fields]
        spark.range(1).select(*fields).write.parquet(f"{out_dir}/{name}.parquet")
    plans = []

    def keep(entries, *_):
        plans.append(entries._jdf.queryExecution().sparkPlan().toString())
        return entries.withColumns({"rows_before": F.lit(0), "owed_before": F.lit(0)})

    monkeypatch.setattr(accounts, "with_running_totals", keep)
    accounts.customer_account_statement(spark, out_dir)
    assert {kind for kind, on in re.findall(r"(\w+Join) \[(\w+)#", plans[0]) if on == "invoice_id"} == {"SortMergeJoin"}
