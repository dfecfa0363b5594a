"""Spend against plan: monthly actuals, budget variance and a plan derived from actuals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import TOLERANCE, money, ratio, round_half_even

BUDGET_VARIANCE_COLUMNS = ["department", "month", "budget_amount", "actual_expense",
                           "variance_amount", "variance_pct", "budget_status"]


def monthly_spend(expenses: DataFrame) -> DataFrame:
    """Actual spend per department text (as delivered) and month start; null departments left out."""
    return (expenses.where(F.col("department").isNotNull())
            .groupBy("department", F.trunc("expense_date", "month").alias("month"))
            .agg(money(F.coalesce(F.sum("amount"), F.lit(0))).alias("actual_expense")))


def budget_variance(expenses: DataFrame, budgets: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """One row per budget row with actual spend (0 if none), variance and status.

    Spend with no budget row is not returned (it still counts in total expense elsewhere).
    """
    return budget_variance_from_actuals(monthly_spend(expenses), budgets, tol)


def budget_variance_from_actuals(actual: DataFrame, budgets: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """Budget variance given monthly actuals ``(department, month, actual_expense)``."""
    df = (budgets.join(actual, ["department", "month"], "left")
          .withColumn("actual_expense", money(F.coalesce("actual_expense", F.lit(0))))
          .withColumn("variance_amount", money(F.col("actual_expense") - F.col("budget_amount"))))
    pct = F.when(F.abs(F.col("budget_amount")) > tol,
                 ratio(F.col("variance_amount"), F.col("budget_amount")))
    status = F.when(F.col("variance_amount") > tol, F.lit("OVER_BUDGET")).otherwise(F.lit("AT_OR_UNDER_BUDGET"))
    return (df.withColumn("variance_pct", pct.cast("double"))
            .withColumn("budget_status", status)
            .select(*BUDGET_VARIANCE_COLUMNS))


def budget_key(department, month):
    """``department|yyyy-MM``, the unique key of a budget row."""
    return F.concat_ws("|", department, F.date_format(month, "yyyy-MM"))


def budget_baseline(expenses: DataFrame, start: dt.date | str | None = None,
                    end: dt.date | str | None = None, factor: float = 1.0,
                    default_amount: float = 50_000.0, minimum_amount: float = 1_000.0) -> DataFrame:
    """Dense department x month plan from actual spend.

    Each month takes that month's actual when the department has one, else the median of the
    department's monthly actuals, else ``default_amount``; times ``factor``, at least
    ``minimum_amount``, rounded to cents. Months run from ``start`` to ``end`` (default: the
    first and last month of the expenses).
    """
    actual = monthly_spend(expenses)
    if start is None or end is None:
        span = expenses.agg(F.trunc(F.min("expense_date"), "month").alias("_lo"),
                            F.trunc(F.max("expense_date"), "month").alias("_hi"))
    else:
        span = expenses.sparkSession.range(1).select(
            F.trunc(F.lit(start).cast("date"), "month").alias("_lo"),
            F.trunc(F.lit(end).cast("date"), "month").alias("_hi"))
    months = span.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    departments = (expenses.where(F.col("department").isNotNull())
                   .select("department").distinct())
    medians = actual.groupBy("department").agg(
        F.median(F.col("actual_expense").cast("double")).alias("_median"))
    grid = departments.crossJoin(F.broadcast(months))
    df = (grid.join(actual, ["department", "month"], "left")
          .join(medians, "department", "left"))
    source = (F.when(F.col("actual_expense").isNotNull(), F.lit("actual"))
              .when(F.col("_median").isNotNull(), F.lit("median"))
              .otherwise(F.lit("default")))
    base = F.coalesce(F.col("actual_expense").cast("double"), F.col("_median"), F.lit(default_amount))
    amount = F.greatest(F.lit(float(minimum_amount)), base * F.lit(float(factor)))
    return df.select(
        "department", "month", source.alias("baseline_source"),
        money(round_half_even(amount, 2)).alias("budget_amount"))
