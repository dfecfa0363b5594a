"""Account jobs against their SQL, the laws that tie them to other jobs, and suggestions by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyworks.functions.joins import with_lookup
from tallyworks.operators.exceptions import exception_worklist
from tallyworks.plans import accounts, ledger
from tallyworks.plans.accounts_sql import ACCOUNTS_SQL
from tallyworks.sources.ledger import RAW_SCHEMAS

from .compare import assert_same_rows, duckdb_rows
from .conftest import ledger as ledger_dir


@pytest.mark.parametrize("ledger_name", [d for d in ("sf0.001", "odd") if os.path.isdir(ledger_dir(d))])
@pytest.mark.parametrize("name", sorted(ACCOUNTS_SQL))
def test_job_matches_reference_sql(spark, name, ledger_name):
    found = getattr(accounts, name)(spark, ledger_dir(ledger_name))
    columns, expected = duckdb_rows(ledger_dir(ledger_name), ACCOUNTS_SQL[name])
    assert found.columns == columns and expected
    assert_same_rows([tuple(row) for row in found.collect()], expected, columns)


def test_each_rule_has_as_many_rows_as_the_report_counts(spark):
    path = ledger_dir("sf0.001")
    report = ledger.raw_ledger_validation(spark, path).first().asDict()
    counts = {r.rule: r["count"] for r in accounts.ledger_exception_worklist(spark, path).groupBy("rule").count().collect()}
    assert counts == {rule: n for rule, n in report.items() if n and rule != "total_detected_issues"}


def test_suggestions(spark):
    """The records are made up; ids differ in case and spaces, or are claimed by two others."""
    made = {"customers": [{"customer_id": c, "payment_terms_days": 30} for c in ("C1", "c2", "C2")],
            "invoices": [{"invoice_id": i, "customer_id": c, "source_seq": n} for n, (i, c) in enumerate([
                ("I1", None), ("I1", "C1"), ("I1", "gone"), ("I2", None), ("I2", "C1"), ("I2", "C2"), ("I3", " c1 "), ("I4", " C2"), ("I5", None)])],
            "payments": [{"payment_id": p, "invoice_id": i} for p, i in (("P1", "i1 "), ("P2", None), ("P3", "I9"))],
            "expenses": []}
    raw = {name: spark.createDataFrame([tuple(row.get(f.name) for f in RAW_SCHEMAS[name]) for row in rows], RAW_SCHEMAS[name])
           for name, rows in made.items()}
    found = {(r.rule, r.record_id, r.suggested_value) for r in exception_worklist(raw).collect() if r.rule != "duplicate_invoice_rows"}
    assert found == {
        ("missing_invoice_customer_id", "I1", "C1"), ("missing_invoice_customer_id", "I2", None), ("missing_invoice_customer_id", "I5", None),
        ("orphan_invoice_customer_refs", "I1", None), ("orphan_invoice_customer_refs", "I3", "C1"), ("orphan_invoice_customer_refs", "I4", None),
        ("orphan_payment_invoice_refs", "P1", "I1"), ("orphan_payment_invoice_refs", "P2", None), ("orphan_payment_invoice_refs", "P3", None)}


def test_last_balance_is_what_the_customer_owes(spark):
    path = ledger_dir("sf0.001")
    invoices = ledger.curated_reconciliation(spark, path).groupBy("customer_id").agg(
        F.sum("outstanding_amount").alias("owed"), F.count_if(F.col("invoice_amount").isNull()).alias("unknown")).collect()
    last = {r.customer_id: r.last.balance for r in accounts.customer_account_statement(spark, path)
            .groupBy("customer_id").agg(F.max(F.struct("entry_no", "balance")).alias("last")).collect()}
    assert last.keys() == {r.customer_id for r in invoices}
    assert all(last[r.customer_id] == r.owed for r in invoices if not r.unknown)


def test_rows_of_one_key_spread_over_tasks(spark):
    """With broadcasts off, one account and the rows without a key still reach several tasks."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = spark.range(1000).withColumn("key", F.when(F.col("id") % 10 > 0, F.lit("big")))
        names = spark.createDataFrame([("big", 1), ("small", 2)], "key string, value int")
        found = with_lookup(rows, names, "key", "id").withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted((r.id, r.value) for r in found) == [(n, 1 if n % 10 else None) for n in range(1000)]
    assert all(len({r.task for r in found if r.key == key}) > 2 for key in ("big", None))
