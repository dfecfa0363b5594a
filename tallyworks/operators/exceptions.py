"""The ledger records behind the data-quality counts, each with what it should probably say."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.joins import with_lookup

WORKLIST_COLUMNS = ["rule", "record_id", "amount", "suggested_value"]


def _failures(rows: DataFrame, record_id: str, amount: str, quoted: Column,
              rules: dict[str, tuple[Column, Column | None]]) -> DataFrame:
    """One row for each rule that a record fails: its condition and, if there is one, the suggestion."""
    nothing = F.lit(None).cast("string")
    found = [F.when(fails, F.struct(F.lit(rule).alias("rule"), (nothing if value is None else value).alias("suggested_value")))
             for rule, (fails, value) in rules.items()]
    return (rows.select(F.col(record_id).alias("record_id"), F.col(amount).alias("amount"), quoted.alias("quoted"),
                        F.explode(F.array_compact(F.array(*found))).alias("failure"))
            .select("record_id", "amount", "quoted", "failure.*"))


def _with_closest_id(failures: DataFrame, rule: str, ids: DataFrame, id_col: str) -> DataFrame:
    """Suggest, for one rule, the only id that equals the quoted one but for letter case and outer spaces."""
    folded = lambda col: F.lower(F.trim(col))
    spelt = (ids.where(F.col(id_col).isNotNull()).groupBy(folded(F.col(id_col)).alias("folded"))
             .agg(F.min(id_col).alias("closest"), F.max(id_col).alias("last"))
             .where("closest = last").drop("last"))
    wanted = (F.col("rule") == rule) & F.col("quoted").isNotNull()
    # Rows that need no id take their own one as key, so that they do not all meet in one task. The
    # ids are merged, as a list of all customers or invoices can be too large to send to every task.
    return (failures.withColumn("folded", F.when(wanted, folded(F.col("quoted"))).otherwise(F.col("record_id")))
            .join(spelt.hint("merge"), "folded", "left")
            .withColumn("suggested_value", F.when(wanted, F.col("closest")).otherwise(F.col("suggested_value")))
            .select(*WORKLIST_COLUMNS))


def exception_worklist(raw: dict[str, DataFrame]) -> DataFrame:
    """Every record that fails a data-quality rule, once for each rule.

    A rule has as many rows as the validation report counts. Suggestions come from the ledger
    itself and are left for a person to decide: the customer on other copies of the invoice, an id
    that differs only in letter case or outer spaces, or the due date by the customer's terms.
    """
    invoices, customers = raw["invoices"], raw["customers"]
    master = customers.select("customer_id", "payment_terms_days", F.lit(True).alias("known"))
    matched = with_lookup(invoices, master, "customer_id", "source_seq")
    known_customer = F.when(F.col("known"), F.col("customer_id"))
    repeated = (matched.groupBy("invoice_id")
                .agg(F.count("*").alias("copies"), F.min(known_customer).alias("one"), F.max(known_customer).alias("other"))
                .where("copies > 1").select("invoice_id", "copies", F.when(F.col("one") == F.col("other"), F.col("one")).alias("owner")))
    by_terms = F.date_add("invoice_date", F.col("payment_terms_days")).cast("string")
    of_invoices = _failures(matched.join(repeated, "invoice_id", "left"), "invoice_id", "invoice_amount", F.col("customer_id"), {
        "duplicate_invoice_rows": (F.col("copies").isNotNull(), None),
        "missing_invoice_customer_id": (F.col("customer_id").isNull(), F.col("owner")),
        "orphan_invoice_customer_refs": (F.col("customer_id").isNotNull() & F.col("known").isNull(), None),
        "invalid_invoice_due_dates": (F.col("due_date") < F.col("invoice_date"), by_terms),
    })
    invoice_ids = invoices.select("invoice_id").distinct().withColumn("known", F.lit(True))
    of_payments = _failures(raw["payments"].join(invoice_ids, "invoice_id", "left"), "payment_id", "payment_amount", F.col("invoice_id"), {
        "orphan_payment_invoice_refs": (F.col("known").isNull(), None),
        "nonpositive_payments": (F.col("payment_amount") <= 0, None),
    })
    of_expenses = _failures(raw["expenses"], "expense_id", "amount", F.lit(None).cast("string"), {
        "nonpositive_expenses": (F.col("amount") <= 0, None)})
    return (_with_closest_id(of_invoices, "orphan_invoice_customer_refs", customers, "customer_id")
            .unionByName(_with_closest_id(of_payments, "orphan_payment_invoice_refs", invoices, "invoice_id"))
            .unionByName(of_expenses.select(*WORKLIST_COLUMNS)))
