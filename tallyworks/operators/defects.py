"""Controlled damage to a copy of real ledger tables, to exercise the data-quality checks.

Rows are chosen by a keyed hash, not by a random generator, so the same seed damages the same
rows on any cluster and any partitioning, and a SQL engine with the same hash can reproduce
the choice. Each defect kind uses its own hash stream, so the choices are independent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import money

# Share of rows damaged by each defect kind.
DEFAULT_RATES = {
    "null_customer": 0.005,
    "early_due_date": 0.003,
    "duplicate_invoice": 0.004,
    "orphan_payment": 0.002,
    "inflated_expense": 0.006,
}
EARLY_DUE_DAYS = 5
INFLATION_RANGE = (6.0, 15.0)
ORPHAN_PREFIX = "ORPHAN_"


def _uniform(key: Column, kind: str, seed: int) -> Column:
    """A value in [0, 1) from a hash of (key, kind, seed)."""
    h = F.xxhash64(key, F.lit(kind), F.lit(seed))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / F.lit(float(1 << 30))


def inject_defects(tables: dict[str, DataFrame], rates: dict[str, float] | None = None,
                   seed: int = 42) -> dict[str, DataFrame]:
    """Damaged copies of invoices, payments and expenses; each gains a ``defect`` column naming
    what was done to the row (null when untouched). Other tables pass through."""
    rates = {**DEFAULT_RATES, **(rates or {})}
    out = dict(tables)

    inv = tables["invoices"]
    null_cust = _uniform(F.col("invoice_id"), "null_customer", seed) < rates["null_customer"]
    early = _uniform(F.col("invoice_id"), "early_due_date", seed) < rates["early_due_date"]
    damaged = (inv.withColumn("defect", F.when(null_cust, F.lit("null_customer"))
                              .when(early, F.lit("early_due_date")))
               .withColumn("customer_id", F.when(null_cust, F.lit(None).cast("string")).otherwise(F.col("customer_id")))
               .withColumn("due_date", F.when(~null_cust & early, F.date_sub("invoice_date", EARLY_DUE_DAYS))
                           .otherwise(F.col("due_date"))))
    dup = _uniform(F.col("invoice_id"), "duplicate_invoice", seed) < rates["duplicate_invoice"]
    top = inv.agg(F.max("source_seq").alias("_top"))
    copies = (damaged.where(dup).crossJoin(F.broadcast(top))
              .withColumn("source_seq", F.col("source_seq") + F.col("_top"))
              .withColumn("defect", F.lit("duplicate_invoice")).drop("_top"))
    out["invoices"] = damaged.unionByName(copies)

    pay = tables["payments"]
    orphan = F.col("invoice_id").isNotNull() & (_uniform(F.col("payment_id"), "orphan_payment", seed)
                                                < rates["orphan_payment"])
    out["payments"] = (pay.withColumn("defect", F.when(orphan, F.lit("orphan_payment")))
                       .withColumn("invoice_id", F.when(orphan, F.concat(F.lit(ORPHAN_PREFIX), F.col("invoice_id")))
                                   .otherwise(F.col("invoice_id"))))

    exp = tables["expenses"]
    inflate = _uniform(F.col("expense_id"), "inflated_expense", seed) < rates["inflated_expense"]
    lo, hi = INFLATION_RANGE
    factor = F.lit(lo) + (F.lit(hi - lo) * _uniform(F.col("expense_id"), "inflation_factor", seed))
    out["expenses"] = (exp.withColumn("defect", F.when(inflate, F.lit("inflated_expense")))
                       .withColumn("amount", F.when(inflate, money(F.col("amount") * factor.cast("decimal(10,4)")))
                                   .otherwise(F.col("amount"))))
    return out


def defect_summary(damaged: dict[str, DataFrame]) -> DataFrame:
    """Rows damaged per table and defect kind."""
    parts = []
    for name in ("invoices", "payments", "expenses"):
        parts.append(damaged[name].where(F.col("defect").isNotNull())
                     .groupBy("defect").agg(F.count(F.lit(1)).alias("damaged_rows"))
                     .withColumn("table_name", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "defect", "damaged_rows")
