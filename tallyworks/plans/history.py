"""What was owed in the past: receivables at every month end and how they aged from one to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import balances
from tallyworks.operators import curation as cur
from tallyworks.session import materialize
from tallyworks.sources.ledger import read_raw_tables


def _spells(spark: SparkSession, ledger_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = read_raw_tables(spark, ledger_dir, ("customers", "invoices", "payments", "adjustments"))
    trusted = cur.trusted_invoices(cur.first_invoice_copies(raw["invoices"]), raw["customers"])
    trusted = materialize(trusted.select("invoice_id", "invoice_date", "due_date", "invoice_amount"))
    return balances.balance_spells(balances.month_end_balances(trusted, raw["payments"], raw["adjustments"])), trusted


def month_end_ar_history(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """What was owed and how old it was at every past month end, as the books stood on that day."""
    return balances.receivables_history(*_spells(spark, ledger_dir))


def receivables_roll_rates(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """How open receivables move between aging buckets from one month end to the next."""
    return balances.roll_rates(*_spells(spark, ledger_dir))
