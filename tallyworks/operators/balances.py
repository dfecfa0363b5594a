"""Invoice balances over time, kept as dated changes.

Nothing is computed once for each invoice and month. Every invoice gives one row for each month in
which its balance changes, and from these one row for each spell during which its balance and its
aging bucket stay the same. A spell adds to its first month end and takes away again at the first
one after it, so that a running sum over the calendar gives every month end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import TOLERANCE, money
from tallyworks.session import materialize

CLOSED = "CLOSED"
#: Buckets by the days past due at which they begin; the first one holds all invoices not yet due.
BUCKET_STARTS = [("CURRENT", None), ("1-30", 1), ("31-60", 31), ("61-90", 61), ("90+", 91)]


def month_end_balances(trusted: DataFrame, payments: DataFrame, adjustments: DataFrame) -> DataFrame:
    """``invoice_id, due_date, month_end, balance``: a row for each month end at which a balance is new.

    Cash and adjustments count from their own date, but not before the invoice exists; invoices
    without an amount have no balance.
    """
    amounts = [(payments, "payment_date", -F.col("payment_amount")), (adjustments, "adjustment_date", F.col("adjustment_amount"))]
    later = [rows.where(F.col("invoice_id").isNotNull())
             .groupBy("invoice_id", F.last_day(day).alias("month_end")).agg(F.sum(amount).alias("change"))
             for rows, day, amount in amounts]
    known = trusted.where(F.col("invoice_amount").isNotNull()).select(
        "invoice_id", "due_date", F.last_day("invoice_date").alias("issued"), "invoice_amount")
    changes = (known.select("invoice_id", "due_date", F.col("issued").alias("month_end"), F.col("invoice_amount").alias("change"))
               .unionByName(later[0].unionByName(later[1]).join(known, "invoice_id").select(
                   "invoice_id", "due_date", F.greatest("month_end", "issued").alias("month_end"), "change")))
    monthly = changes.groupBy("invoice_id", "due_date", "month_end").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("invoice_id").orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("invoice_id", "due_date", "month_end", money(F.sum("change").over(so_far)).alias("balance"))


def balance_spells(balances: DataFrame, tol: float = TOLERANCE) -> DataFrame:
    """``invoice_id, bucket, balance, starts, ends``: month ends from ``starts`` to before ``ends``.

    ``ends`` is null for a spell that lasts. An invoice with no more than ``tol`` to pay is
    ``CLOSED``, and an open one without a due date is in ``REVIEW``.
    """
    upcoming = F.lead("month_end").over(Window.partitionBy("invoice_id").orderBy("month_end"))
    begins = [F.last_day(F.date_add("due_date", days)) if days else F.lit(None).cast("date") for _, days in BUCKET_STARTS]

    def spell(bucket: str, first: Column | None = None, end: Column | None = None) -> Column:
        starts = F.greatest("month_end", first) if first is not None else F.col("month_end")
        return F.struct(F.lit(bucket).alias("bucket"), starts.alias("starts"),
                        (F.least("upcoming", end) if end is not None else F.col("upcoming")).alias("ends"))

    aged = [spell(bucket, first, end) for (bucket, _), first, end in zip(BUCKET_STARTS, begins, [*begins[1:], None])]
    spells = (F.when(F.col("balance") <= tol, F.array(spell(CLOSED)))
              .when(F.col("due_date").isNull(), F.array(spell("REVIEW"))).otherwise(F.array(*aged)))
    return (balances.withColumn("upcoming", upcoming).withColumn("spell", F.explode(spells))
            .select("invoice_id", "balance", "spell.*").where("ends is null or starts < ends"))


def running_month_ends(changes: DataFrame, keys: list[str], sums: list[str], invoices: DataFrame) -> DataFrame:
    """Running sums of dated changes per ``keys`` at every month end from the first invoice to the last.

    ``keys`` are aging buckets, so the grid holds a few rows for each month.
    """
    span = invoices.agg(F.trunc(F.min("invoice_date"), "month").alias("a"), F.trunc(F.max("invoice_date"), "month").alias("b"))
    months = span.where("a is not null").select(
        F.explode(F.expr("transform(sequence(a, b, interval 1 month), m -> last_day(m))")).alias("month_end"))
    # The grid and the sums both read these few rows, which take the whole ledger to compute.
    monthly = materialize(changes.groupBy("month_end", *keys).agg(*[F.sum(name).alias(name) for name in sums]))
    grid = months.crossJoin(F.broadcast(monthly.select(*keys).distinct()))
    so_far = Window.partitionBy(*keys).orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    return grid.join(monthly, ["month_end", *keys], "left").select(
        "month_end", *keys, *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in sums])


def _dated(first: Column, end: Column, keys: dict[str, Column], sums: dict[str, Column]) -> Column:
    """Changes that add ``sums`` from one month end on, and take them away from another one on."""
    change = lambda day, sign: F.struct(day.alias("month_end"), *[value.alias(name) for name, value in keys.items()],
                                        *[(value * sign).alias(name) for name, value in sums.items()])
    return F.array(change(first, 1), change(end, -1))


def receivables_history(spells: DataFrame, invoices: DataFrame) -> DataFrame:
    """Open invoices and their balances per month end and aging bucket."""
    changes = (spells.where(F.col("bucket") != CLOSED)
               .select(F.explode(_dated(F.col("starts"), F.col("ends"), {"aging_bucket": F.col("bucket")},
                                        {"n": F.lit(1), "owed": F.col("balance")})).alias("c")).select("c.*"))
    held = running_month_ends(changes.where("month_end is not null"), ["aging_bucket"], ["n", "owed"], invoices)
    return held.where("n > 0").select("month_end", "aging_bucket", F.col("n").cast("long").alias("invoice_count"),
                                      money(F.col("owed")).alias("outstanding_ar"))


def roll_rates(spells: DataFrame, invoices: DataFrame) -> DataFrame:
    """Where the invoices open at each month end stand at the next one.

    Within a spell nothing moves; its last month end leads to the invoice's next spell.
    """
    order = Window.partitionBy("invoice_id").orderBy("starts")
    last = F.last_day(F.add_months("ends", -1))
    moves = (spells.withColumn("next_bucket", F.lead("bucket").over(order)).withColumn("next_balance", F.lead("balance").over(order))
             .where(F.col("bucket") != CLOSED))
    step = lambda first, end, bucket, balance: _dated(first, end, {"from_bucket": F.col("bucket"), "to_bucket": bucket}, {
        "n": F.lit(1), "from_balance": F.col("balance"), "to_balance": balance})
    stays = step(F.col("starts"), last, F.col("bucket"), F.col("balance"))
    leaves = step(last, F.col("ends"), F.col("next_bucket"), F.col("next_balance"))
    changes = moves.select(F.explode(F.when(F.col("ends").isNull(), stays).otherwise(F.concat(stays, leaves))).alias("c")).select("c.*")
    held = running_month_ends(changes.where("month_end is not null"), ["from_bucket", "to_bucket"],
                              ["n", "from_balance", "to_balance"], invoices)
    share = F.sum("from_balance").over(Window.partitionBy("month_end", "from_bucket"))
    return (held.crossJoin(F.broadcast(invoices.agg(F.last_day(F.max("invoice_date")).alias("final"))))
            .where("n > 0 and month_end < final")
            .select("month_end", "from_bucket", "to_bucket", F.col("n").cast("long").alias("invoice_count"),
                    money(F.col("from_balance")).alias("from_balance"), money(F.col("to_balance")).alias("to_balance"),
                    (F.col("from_balance").cast("double") / share.cast("double")).alias("roll_rate")))
