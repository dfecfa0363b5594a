"""Jobs for those who answer for the books: account statements, records to correct, late postings
and the cash that open invoices will bring. Each reads a ledger folder and returns one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import money, money_sum, ratio
from tallyworks.functions.ranking import with_running_totals
from tallyworks.operators import curation as cur
from tallyworks.operators import receivables as recv
from tallyworks.operators.exceptions import exception_worklist
from tallyworks.operators.settlement import settlement_ages, settlement_outlook
from tallyworks.session import materialize
from tallyworks.sources.ledger import read_raw_tables

CURATION_TABLES = ("customers", "invoices", "payments", "adjustments")


def ledger_exception_worklist(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every ledger record that fails a data-quality rule, the amount at stake and a suggested value."""
    return exception_worklist(read_raw_tables(spark, ledger_dir, ("customers", "invoices", "payments", "expenses")))


def customer_account_statement(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every invoice, adjustment and payment of each customer in date order, with a running balance.

    Entries belong to the customer of the trusted invoice, whatever a payment quotes. A null
    amount stays null and leaves the balance as it is.
    """
    raw = read_raw_tables(spark, ledger_dir, CURATION_TABLES)
    trusted = cur.trusted_invoices(cur.first_invoice_copies(raw["invoices"]), raw["customers"])
    # Merged, as Spark guesses the size of adjustments from compressed files and would broadcast them.
    owners = trusted.select("invoice_id", F.col("customer_id").alias("owner")).hint("merge")

    def entries(rows: DataFrame, kind: str, owner: str, document_id: str, day: str, amount: Column) -> DataFrame:
        return rows.select(F.col(owner).alias("customer_id"), F.col(day).alias("entry_date"), F.lit(kind).alias("entry_type"),
                           F.col(document_id).alias("document_id"), "invoice_id", money(amount).alias("amount"))

    listed = reduce(DataFrame.unionByName, [
        entries(trusted, "invoice", "customer_id", "invoice_id", "invoice_date", F.col("invoice_amount")),
        entries(raw["adjustments"].join(owners, "invoice_id"), "adjustment", "owner", "adjustment_id", "adjustment_date",
                F.col("adjustment_amount")),
        entries(raw["payments"].join(owners, "invoice_id"), "payment", "owner", "payment_id", "payment_date", -F.col("payment_amount")),
    ])
    place = F.when(F.col("entry_type") == "invoice", 0).when(F.col("entry_type") == "adjustment", 1).otherwise(2)
    change = F.coalesce("amount", F.lit(0))
    summed = with_running_totals(listed.withColumn("place", place), "customer_id",
                                 ["entry_date", "place", "document_id", "invoice_id", "amount"], {"owed": change})
    return summed.select("customer_id", (F.col("rows_before") + 1).alias("entry_no"), "entry_date", "entry_type", "document_id",
                         "invoice_id", "amount", money(F.col("owed_before") + change).alias("balance"))


def late_posting_history(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """How each month's invoiced value, cash and spend grew as records arrived late.

    A record is posted in the UTC month in which it was loaded.
    """
    raw = read_raw_tables(spark, ledger_dir, ("customers", "invoices", "payments", "expenses"))
    trusted = cur.trusted_invoices(cur.first_invoice_copies(raw["invoices"]), raw["customers"])
    loaded_on = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    measures = [("invoiced_value", trusted, "invoice_date", "invoice_amount"),
                ("cash_received", raw["payments"], "payment_date", "payment_amount"),
                ("expense", raw["expenses"], "expense_date", "amount")]
    posted = reduce(DataFrame.unionByName, [
        rows.groupBy(F.lit(measure).alias("measure"), F.trunc(day, "month").alias("business_month"),
                     F.trunc(loaded_on, "month").alias("posted_month"))
        .agg(F.count("*").alias("record_count"), money_sum(amount).alias("posted_amount"))
        for measure, rows, day, amount in measures])
    month = Window.partitionBy("measure", "business_month")
    so_far = month.orderBy("posted_month").rowsBetween(Window.unboundedPreceding, 0)
    return (posted.withColumn("known_amount", money(F.sum("posted_amount").over(so_far)))
            .withColumn("known_share", ratio(F.col("known_amount"), F.sum("posted_amount").over(month))))


def open_invoice_cash_outlook(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Eight weeks of collections from the invoices already open, by how fast similar ones were settled."""
    raw = read_raw_tables(spark, ledger_dir, CURATION_TABLES)
    return settlement_outlook(materialize(settlement_ages(recv.ar_aging(cur.curate(raw).reconciliation))))
