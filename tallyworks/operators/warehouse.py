"""Warehouse variants of reconciliation, aging and KPIs.

These follow the warehouse SQL definitions, which differ from the curated path on purpose:
repeated invoice rows are merged column by column instead of keeping the first copy, there is
no quarantine or due-date repair, and comparisons are exact (no one-cent tolerance).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import money, money_sum, ratio

WAREHOUSE_RECONCILIATION_COLUMNS = [
    "invoice_id", "customer_id", "invoice_date", "due_date", "invoice_amount", "adjustment_amount",
    "net_amount_due", "paid_amount", "outstanding_amount", "last_payment_date", "reconciliation_status",
]


def warehouse_reconciliation(invoices: DataFrame, payments: DataFrame, adjustments: DataFrame) -> DataFrame:
    """One row per distinct raw invoice id; each side is aggregated per id before the joins."""
    inv = invoices.groupBy("invoice_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("invoice_date").alias("invoice_date"),
        F.max("due_date").alias("due_date"),
        F.max("invoice_amount").alias("invoice_amount"))
    pay = (payments.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id")
           .agg(F.sum("payment_amount").alias("paid_amount"),
                F.max("payment_date").alias("last_payment_date")))
    adj = (adjustments.where(F.col("invoice_id").isNotNull()).groupBy("invoice_id")
           .agg(F.sum("adjustment_amount").alias("adjustment_amount")))
    df = (inv.join(pay, "invoice_id", "left").join(adj, "invoice_id", "left")
          .withColumn("paid_amount", money(F.coalesce("paid_amount", F.lit(0))))
          .withColumn("adjustment_amount", money(F.coalesce("adjustment_amount", F.lit(0))))
          .withColumn("net_amount_due", money(F.col("invoice_amount") + F.col("adjustment_amount")))
          .withColumn("outstanding_amount", money(F.col("net_amount_due") - F.col("paid_amount"))))
    paid, net = F.col("paid_amount"), F.col("net_amount_due")
    status = (F.when(paid == 0, F.lit("UNPAID"))
              .when(paid < net, F.lit("PARTIALLY_PAID"))
              .when(paid == net, F.lit("FULLY_RECONCILED"))
              .when(paid > net, F.lit("OVERPAID"))
              .otherwise(F.lit("REVIEW")))
    return df.withColumn("reconciliation_status", status).select(*WAREHOUSE_RECONCILIATION_COLUMNS)


def warehouse_ar_aging(rec: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Days past due for every invoice and a bucket; ``as_of`` defaults to today's date."""
    as_of_col = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    days = F.datediff(as_of_col, F.col("due_date")).cast("int")
    bucket = (F.when(F.col("outstanding_amount") <= 0, F.lit("CLOSED"))
              .when(as_of_col <= F.col("due_date"), F.lit("CURRENT"))
              .when(days.between(1, 30), F.lit("1-30 DAYS"))
              .when(days.between(31, 60), F.lit("31-60 DAYS"))
              .when(days.between(61, 90), F.lit("61-90 DAYS"))
              .otherwise(F.lit("90+ DAYS")))
    return rec.select("invoice_id", "customer_id", "due_date", "outstanding_amount",
                      days.alias("days_past_due"), bucket.alias("aging_bucket"))


def warehouse_kpis(invoices: DataFrame, payments: DataFrame, rec: DataFrame,
                   expenses: DataFrame, budgets: DataFrame) -> DataFrame:
    """One row from raw invoices and payments, warehouse balances, spend and plan."""
    inv = invoices.agg(money(F.sum("invoice_amount")).alias("invoiced_revenue"))
    cash = payments.agg(money(F.sum("payment_amount")).alias("cash_collected"))
    ar = rec.agg(money_sum(F.when(F.col("outstanding_amount") > 0, F.col("outstanding_amount")))
                 .alias("outstanding_ar"))
    spend = expenses.agg(money(F.sum("amount")).alias("total_expenses"))
    plan = budgets.agg(money(F.sum("budget_amount")).alias("total_budget"))
    row = inv.crossJoin(cash).crossJoin(ar).crossJoin(spend).crossJoin(plan)
    variance = money(F.col("total_expenses") - F.col("total_budget"))
    return row.select(
        "invoiced_revenue", "cash_collected", "outstanding_ar", "total_expenses", "total_budget",
        variance.alias("budget_variance_amount"),
        ratio(variance, F.col("total_budget")).alias("budget_variance_pct"),
        ratio(F.col("cash_collected"), F.col("invoiced_revenue")).alias("collection_rate"))
