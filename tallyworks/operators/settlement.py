"""When open invoices will be paid, judged by how fast invoices with equal terms were settled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import TOLERANCE

WEEKS = 8


def settlement_ages(aged: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """Invoices by payment terms and age in days: how many ended at that age, and what is still owed.

    An open invoice has its age at the reporting date, a settled one that of its last payment.
    Rows without an age are neither; they only carry the reporting date.
    """
    balance = F.col("positive_outstanding_amount")
    settled = (balance <= tol) & F.col("last_payment_date").isNotNull()
    age = (F.when(balance > tol, F.datediff("as_of_date", "invoice_date"))
           .when(settled, F.greatest(F.datediff("last_payment_date", "invoice_date"), F.lit(0))))
    return (aged.groupBy(F.col("payment_terms_days").alias("terms"), age.alias("age"))
            .agg(F.count("*").alias("invoices"), F.count_if(settled).alias("settled"),
                 F.sum(F.when(balance > tol, balance)).alias("owed"), F.max("as_of_date").alias("as_of_date")))


def settlement_outlook(ages: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Expected collections of each of the next ``weeks`` weeks, and what then remains to be paid.

    ``ages`` has a row for each pair of terms and age (see :func:`settlement_ages`), so everything
    here is small. An invoice that is open at an age is settled on that day with the share of those
    at least as old that were; its chance of payment on a later day is that of staying open until then.
    """
    known = ages.where("age is not null")
    older = Window.partitionBy("terms").orderBy(F.col("age").desc()).rowsBetween(Window.unboundedPreceding, 0)
    rates = (known.withColumn("rate", F.col("settled") / F.sum("invoices").over(older)).where("settled > 0")
             .select(F.col("terms").alias("rate_terms"), F.col("age").alias("rate_age"), "rate"))
    days = known.where("owed is not null").withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(7 * weeks))))
    rated = (days.join(rates, F.col("terms").eqNullSafe(F.col("rate_terms")) & (F.col("age") + F.col("day") == F.col("rate_age")), "left")
             .withColumn("rate", F.coalesce("rate", F.lit(0.0))))
    before = Window.partitionBy("terms", "age").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    still_open = F.coalesce(F.product(1 - F.col("rate")).over(before), F.lit(1.0))
    weekly = (rated.withColumn("expected", F.col("owed").cast("double") * F.col("rate") * still_open)
              .groupBy(F.ceil(F.col("day") / 7).cast("int").alias("week_number")).agg(F.sum("expected").alias("expected")))
    calendar = (ages.agg(F.max("as_of_date").alias("as_of_date"), F.coalesce(F.sum("owed"), F.lit(0)).cast("double").alias("owed"))
                .withColumn("week_number", F.explode(F.sequence(F.lit(1), F.lit(weeks)))))
    expected = F.coalesce("expected", F.lit(0.0))
    so_far = Window.orderBy("week_number").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(weekly, "week_number", "left").select(
        "week_number", F.date_add("as_of_date", 7 * F.col("week_number") - 6).alias("week_start"),
        expected.alias("expected_collections"), (F.col("owed") - F.sum(expected).over(so_far)).alias("remaining_balance"))
