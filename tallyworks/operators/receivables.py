"""Receivables aging and per-customer positions.

The reporting date only moves the aging clock: payments and invoices dated after it still
count, so the result is the current position aged as of that date, not a historical snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import (
    TOLERANCE, count_where, money, money_sum, null_safe_greatest, ratio_or_zero,
)
from tallyworks.functions.joins import with_lookup

# Aging buckets of open invoices, youngest first; REVIEW holds open invoices that cannot be aged.
AGING_BUCKET_ORDER = ["CURRENT", "1-30", "31-60", "61-90", "90+", "REVIEW"]
# Report sort order of the bucket dimension; closed and credit balances sort last.
BUCKET_DIMENSION = [
    ("CURRENT", 1), ("1-30", 2), ("31-60", 3), ("61-90", 4), ("90+", 5), ("CLOSED_OR_CREDIT", 6),
]


def with_reporting_date(rec: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Add ``as_of_date``: the given date, else the latest ``invoice_date`` of ``rec``.

    The default is a one-row aggregate broadcast onto every row, so it stays lazy.
    """
    if as_of is not None:
        return rec.withColumn("as_of_date", F.lit(as_of).cast("date"))
    latest = rec.agg(F.max("invoice_date").alias("as_of_date"))
    return rec.crossJoin(F.broadcast(latest))


def ar_aging(rec: DataFrame, as_of: dt.date | str | None = None, tol: float = TOLERANCE) -> DataFrame:
    """Age reconciled invoices: balances split into positive and credit parts, days past due,
    aging bucket and overdue flag. All reconciliation columns are kept."""
    df = with_reporting_date(rec, as_of)
    out = F.col("outstanding_amount")
    df = (df.withColumn("positive_outstanding_amount", money(null_safe_greatest(out, 0)))
          .withColumn("credit_balance_amount", money(null_safe_greatest(-out, 0))))
    is_open = F.coalesce(F.col("positive_outstanding_amount") > tol, F.lit(False))
    days = F.datediff("as_of_date", "due_date")
    df = df.withColumn("days_past_due", F.when(is_open, days).cast("int"))
    dpd = F.col("days_past_due")
    bucket = (F.when(F.coalesce(F.col("positive_outstanding_amount") <= tol, F.lit(False)),
                     F.lit("CLOSED_OR_CREDIT"))
              .when(dpd <= 0, F.lit("CURRENT"))
              .when(dpd.between(1, 30), F.lit("1-30"))
              .when(dpd.between(31, 60), F.lit("31-60"))
              .when(dpd.between(61, 90), F.lit("61-90"))
              .when(dpd > 90, F.lit("90+"))
              .otherwise(F.lit("REVIEW")))
    return (df.withColumn("aging_bucket", bucket)
            .withColumn("is_overdue",
                        is_open & F.coalesce(F.col("due_date") < F.col("as_of_date"), F.lit(False))))


def is_open(tol: float = TOLERANCE) -> Column:
    return F.coalesce(F.col("positive_outstanding_amount") > tol, F.lit(False))


def ar_aging_summary(aged: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """Open invoices counted and summed per bucket, youngest first, REVIEW last."""
    order = F.array(*[F.lit(b) for b in AGING_BUCKET_ORDER])
    return (aged.where(is_open(tol))
            .groupBy("aging_bucket")
            .agg(F.count(F.lit(1)).alias("invoice_count"),
                 money(F.sum("positive_outstanding_amount")).alias("outstanding_amount"))
            .withColumn("bucket_order", F.array_position(order, F.col("aging_bucket")).cast("int"))
            .select("aging_bucket", "bucket_order", "invoice_count", "outstanding_amount")
            .orderBy("bucket_order"))


CUSTOMER_ATTRIBUTES = ["company_name", "industry", "region", "customer_size", "credit_rating",
                       "payment_terms_days"]


def customer_ar_summary(aged: DataFrame, customers: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """Receivables position per invoiced customer, with master attributes and overdue share.

    Aggregation is partial (map-side) before the shuffle, so a customer holding a large share
    of the invoices costs one pre-aggregated row per task.
    """
    per_customer = aged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        money_sum("invoice_amount").alias("invoice_value"),
        money_sum("net_amount_due").alias("net_amount_due"),
        money_sum("paid_amount").alias("paid_amount"),
        money_sum("positive_outstanding_amount").alias("outstanding_ar"),
        money_sum("credit_balance_amount").alias("credit_balance"),
        money_sum(F.when(F.col("is_overdue"), F.col("positive_outstanding_amount"))).alias("overdue_ar"),
        count_where(F.col("paid_late")).alias("late_paid_invoices"),
        F.avg("days_to_last_payment").cast("double").alias("avg_days_to_last_payment"),
    )
    master = customers.select("customer_id", *CUSTOMER_ATTRIBUTES)
    return (with_lookup(per_customer, master, "customer_id", "customer_id", copies=1)
            .withColumn("overdue_share",
                        F.when(F.col("outstanding_ar") > tol,
                               ratio_or_zero(F.col("overdue_ar"), F.col("outstanding_ar")))
                        .otherwise(F.lit(0.0)))
            .select("customer_id", "invoice_count", "invoice_value", "net_amount_due", "paid_amount",
                    "outstanding_ar", "credit_balance", "overdue_ar", "late_paid_invoices",
                    "avg_days_to_last_payment", *CUSTOMER_ATTRIBUTES, "overdue_share"))


ANALYTICS_COLUMNS = ["invoice_id", "customer_id", "due_date", "outstanding_amount",
                     "positive_outstanding_amount", "credit_balance_amount", "days_past_due",
                     "aging_bucket", "is_overdue", "as_of_date"]
