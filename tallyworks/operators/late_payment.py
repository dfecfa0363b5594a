"""Late-payment modelling data: labels, features, chronological split and preprocessing stats.

An invoice is labelled seriously late when its last payment came more than 30 days after the
due date, or a balance above one cent is still open. Only matured invoices (due at least 30
days before the reporting date) with something to pay are labelled.

Prior-history features are running counts per customer in (invoice_date, invoice_id) order.
One account can hold a tenth (or more) of all invoices, so the running sums come from a range
partitioning of (customer, date, id) with a prefix over partitions; no task ever holds a whole
customer's invoices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import TOLERANCE
from tallyworks.functions.joins import with_lookup
from tallyworks.functions.ranking import exact_quantile, with_running_totals

LATE_DAYS = 30
NUMERIC_FEATURES = ["invoice_amount", "payment_terms_days", "customer_tenure_days",
                    "prior_invoice_count", "prior_late_rate", "invoice_month"]
TEXT_FEATURES = ["credit_rating", "customer_size", "industry", "region"]

MODELLING_COLUMNS = ["invoice_id", "customer_id", "invoice_date", "late_30_days", "invoice_amount",
                     "payment_terms_days", "customer_tenure_days", "prior_invoice_count",
                     "prior_late_rate", "invoice_month", "credit_rating", "customer_size",
                     "industry", "region"]


def late_payment_labels(aged: DataFrame, late_days: int = LATE_DAYS, tol: float = TOLERANCE) -> DataFrame:
    """Matured invoices with net due above a cent, labelled ``late_30_days`` (0/1).

    ``aged`` carries ``as_of_date`` (see the aging operator).
    """
    matured = aged.where((F.col("due_date") <= F.date_sub("as_of_date", late_days))
                         & (F.col("net_amount_due") > tol))
    late = (F.coalesce(F.col("last_payment_date") > F.date_add("due_date", late_days), F.lit(False))
            | F.coalesce(F.col("positive_outstanding_amount") > tol, F.lit(False)))
    return matured.withColumn("late_30_days", late.cast("int"))


def invoice_features(labelled: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer attributes, tenure (never negative, null if the signup date is) and calendar month."""
    master = customers.select("customer_id", "credit_rating", "customer_size", "industry", "region",
                              "signup_date")
    return (with_lookup(labelled, master, "customer_id", "invoice_id")
            .withColumn("customer_tenure_days",
                        F.when(F.col("signup_date").isNotNull(),
                               F.greatest(F.datediff("invoice_date", "signup_date"), F.lit(0))).cast("int"))
            .withColumn("invoice_month", F.month("invoice_date").cast("int")))


def prior_history_features(df: DataFrame) -> DataFrame:
    """``prior_invoice_count`` and ``prior_late_rate`` (0 for a first invoice) per customer,
    in (invoice_date, invoice_id) order."""
    df = with_running_totals(df, "customer_id", ["invoice_date", "invoice_id"],
                             {"late": F.col("late_30_days").cast("long")})
    count = F.col("rows_before")
    return (df.withColumn("prior_invoice_count", count)
            .withColumn("prior_late_rate",
                        F.when(count > 0, F.col("late_before").cast("double") / count.cast("double"))
                        .otherwise(F.lit(0.0)))
            .drop("rows_before", "late_before"))


def open_invoice_features(aged: DataFrame, dataset: DataFrame, customers: DataFrame, late_days: int = LATE_DAYS,
                          tol: float = TOLERANCE) -> DataFrame:
    """The features of invoices that are open and not yet ``late_days`` past due, so not labelled.

    History comes from the customer's labelled invoices in ``dataset`` that are earlier in
    (invoice_date, invoice_id) order. Both kinds of rows take one pass of running totals, in which
    only the labelled ones count.
    """
    waiting = aged.where((F.col("positive_outstanding_amount") > tol) & (F.col("due_date") > F.date_sub("as_of_date", late_days)))
    key = ["customer_id", "invoice_date", "invoice_id"]
    rows = (dataset.select(*key, F.lit(1).alias("known"), F.col("late_30_days").alias("late"))
            .unionByName(waiting.select(*key, F.lit(0).alias("known"), F.lit(0).alias("late"))))
    history = with_running_totals(rows, "customer_id", ["invoice_date", "invoice_id"],
                                  {"known": F.col("known").cast("long"), "late": F.col("late").cast("long")})
    count = F.col("known_before")
    history = history.where("known = 0").select(
        "invoice_id", count.alias("prior_invoice_count"),
        F.when(count > 0, F.col("late_before").cast("double") / count).otherwise(0.0).alias("prior_late_rate"))
    return invoice_features(waiting, customers).join(history, "invoice_id")


def modelling_dataset(aged: DataFrame, customers: DataFrame) -> DataFrame:
    """Labelled matured invoices with ten features."""
    labelled = late_payment_labels(aged)
    return prior_history_features(invoice_features(labelled, customers)).select(*MODELLING_COLUMNS)


class SplitError(ValueError):
    """The modelling data cannot be split chronologically."""


def chronological_split(df: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Add ``split`` ('train'/'test') and ``cutoff_date`` by distinct invoice dates.

    With D distinct dates, the last training date has 0-based index floor(D x fraction) - 1,
    clamped to [0, D - 2]. The distinct dates are a calendar, bounded by the date span, so
    numbering them in one small window is safe at any data size.
    """
    dates = df.select("invoice_date").distinct()
    if len(dates.limit(2).collect()) < 2:
        raise SplitError("need at least two distinct invoice dates to split")
    numbered = (dates.withColumn("_i", F.row_number().over(Window.orderBy("invoice_date")) - 1)
                .withColumn("_d", F.count(F.lit(1)).over(Window.partitionBy())))
    idx = F.least(F.greatest(F.floor(F.col("_d") * F.lit(train_fraction)) - 1, F.lit(0)), F.col("_d") - 2)
    cutoff = numbered.where(F.col("_i") == idx).select(F.col("invoice_date").alias("cutoff_date"))
    return (df.crossJoin(F.broadcast(cutoff))
            .withColumn("split", F.when(F.col("invoice_date") <= F.col("cutoff_date"), F.lit("train"))
                        .otherwise(F.lit("test"))))


PREPROCESS_COLUMNS = ["feature", "kind", "fill_numeric", "mean", "stddev", "fill_text", "levels"]


def preprocess_stats(train: DataFrame) -> DataFrame:
    """Fill and scaling statistics learned from training rows only, one row per feature.

    Numeric: exact median of non-null values, then mean and population deviation after
    filling. Text: most frequent value (ties to the smallest), then sorted distinct levels.
    """
    values = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in NUMERIC_FEATURES
    ])).alias("n")).select("n.*")
    # Exact medians from distinct values with counts, one small group per feature.
    medians = exact_quantile(values, "value", 0.5, alias="median", keys=("feature",))
    num = medians.groupBy().pivot("feature", NUMERIC_FEATURES).agg(F.first("median"))
    filled = train.crossJoin(F.broadcast(num.select(*[F.col(c).alias(f"_m_{c}") for c in NUMERIC_FEATURES])))
    moments = []
    for c in NUMERIC_FEATURES:
        v = F.coalesce(F.col(c).cast("double"), F.col(f"_m_{c}"))
        moments += [F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__std"),
                    F.max(F.col(f"_m_{c}")).alias(f"{c}__fill")]
    row = filled.agg(*moments)
    numeric = row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit("numeric").alias("kind"),
                 F.col(f"{c}__fill").alias("fill_numeric"), F.col(f"{c}__mean").alias("mean"),
                 F.col(f"{c}__std").alias("stddev"))
        for c in NUMERIC_FEATURES])).alias("s")).select("s.*")
    numeric = (numeric.withColumn("fill_text", F.lit(None).cast("string"))
               .withColumn("levels", F.lit(None).cast("array<string>")))
    long = train.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in TEXT_FEATURES])).alias("t")
    ).select("t.*")
    counts = long.where(F.col("value").isNotNull()).groupBy("feature", "value").count()
    modes = counts.groupBy("feature").agg(
        F.min_by("value", F.struct(-F.col("count"), F.col("value"))).alias("fill_text"))
    levels = (long.join(modes, "feature", "left")
              .select("feature", F.coalesce("value", "fill_text").alias("level"))
              .where(F.col("level").isNotNull())
              .groupBy("feature").agg(F.array_sort(F.collect_set("level")).alias("levels")))
    text = (F.broadcast(train.sparkSession.createDataFrame([(c,) for c in TEXT_FEATURES], "feature string"))
            .join(modes, "feature", "left").join(levels, "feature", "left")
            .select("feature", F.lit("text").alias("kind"),
                    F.lit(None).cast("double").alias("fill_numeric"), F.lit(None).cast("double").alias("mean"),
                    F.lit(None).cast("double").alias("stddev"), "fill_text", "levels"))
    return numeric.select(*PREPROCESS_COLUMNS).unionByName(text.select(*PREPROCESS_COLUMNS))


def training_report(split: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Row counts, boundary dates and late rates of each side of the split."""
    train, test = F.col("split") == "train", F.col("split") == "test"
    return split.agg(
        F.count(F.lit(1)).alias("modeling_rows"),
        F.count_if(train).cast("long").alias("train_rows"),
        F.count_if(test).cast("long").alias("test_rows"),
        F.min(F.when(train, F.col("invoice_date"))).alias("train_start_date"),
        F.max(F.when(train, F.col("invoice_date"))).alias("train_end_date"),
        F.min(F.when(test, F.col("invoice_date"))).alias("test_start_date"),
        F.max(F.when(test, F.col("invoice_date"))).alias("test_end_date"),
        F.round(F.avg(F.when(train, F.col("late_30_days"))), 4).alias("train_late_rate"),
        F.round(F.avg(F.when(test, F.col("late_30_days"))), 4).alias("test_late_rate"),
    ).withColumn("as_of_date", F.lit(as_of).cast("date"))
