"""Structured Streaming jobs that keep curated and reporting tables current as rows arrive.

Each job reads its ledger table(s) as a file stream, keeps its running aggregates in Spark's
state store (no watermark: a row arriving months late still updates its invoice, week or
month, and the state is bounded by the number of keys, not by rows), and upserts the changed
keys into an output table from ``foreachBatch``. Checkpoints live in the shared
output folder, so a restarted job resumes after the last committed batch without losing or
double-counting one. Because every aggregate is a sum, count, min or max, arrival order
never changes the final state: after all rows are read each table equals its batch twin.

The jobs run with an available-now trigger: they process everything that has landed, commit,
and stop, which suits scheduled incremental runs; a ``processingTime`` trigger runs them
continuously instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import money, week_monday
from tallyworks.operators import budgets as bud
from tallyworks.operators import curation as cur
from tallyworks.operators import timeseries as ts
from tallyworks.session import materialize
from tallyworks.sources.ledger import RAW_SCHEMAS, _hadoop_fs, _write_text, read_raw_tables
from tallyworks.streaming.tables import KeyedTable, is_single_file, ledger_stream


#: Tables that a job streams, and those that it looks rows up in.
STREAMED = {"stream_payments": ("payments",), "stream_invoices": ("invoices",),
            "stream_weekly_cash": ("payments", "expenses"), "stream_monthly_spend": ("expenses",)}
LOOKUPS = {"stream_payments": (), "stream_invoices": ("customers",),
           "stream_weekly_cash": ("customers", "invoices"), "stream_monthly_spend": ("budgets",)}


def _paths(spark: SparkSession, ledger_dir: str, job: str, out: str | None) -> str:
    """Folder of a job's state.

    It is a new one whenever a table changes that the job looks rows up in, so that rows streamed
    earlier are judged anew, or when a streamed table that is a single file is replaced. Files that
    land in a streamed table's folder are taken up by the state there is.
    """
    from tallyworks.plans.pipelines import layer_name, output_root
    tables = LOOKUPS[job] + tuple(t for t in STREAMED[job] if is_single_file(spark, ledger_dir, t))
    return f"{output_root(spark, out)}/{layer_name(job, ledger_dir, tables)}"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- payments -> reconciliation ----------------------------------------------------------------

STREAM_RECONCILIATION_COLUMNS = ["invoice_id", "paid_amount", "payment_count", "first_payment_date",
                                 "last_payment_date", "outstanding_amount", "reconciliation_status",
                                 "paid_late"]


def _reconcile_columns(df: DataFrame) -> DataFrame:
    return (df.withColumn("outstanding_amount", money(F.col("net_amount_due") - F.col("paid_amount")))
            .withColumn("reconciliation_status",
                        cur.reconciliation_status(F.col("outstanding_amount"), F.col("paid_amount")))
            .withColumn("paid_late", F.coalesce(F.col("last_payment_date") > F.col("due_date"), F.lit(False))))


def payment_stream_reconciliation(spark: SparkSession, ledger_dir: str, out: str | None = None,
                                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Reconciliation kept current from the payment stream; unapplied payments appended apart.

    Payments are summed by the invoice id they name, whether or not that invoice is known yet.
    An invoice or adjustment that arrives later so finds its cash waiting, and only invoices that
    are new or changed are written again, without reading any payment a second time.
    """
    base = _paths(spark, ledger_dir, "stream_payments", out)
    raw = read_raw_tables(spark, ledger_dir, ("customers", "invoices", "adjustments"))
    trusted = cur.trusted_invoices(cur.first_invoice_copies(raw["invoices"]), raw["customers"])
    invoices = materialize(
        trusted.join(cur.adjustment_rollup(raw["adjustments"]).hint("merge"), "invoice_id", "left")
        .select("invoice_id", "due_date",
                money(F.col("invoice_amount") + F.coalesce("adjustment_amount", F.lit(0))).alias("net_amount_due")))
    totals = KeyedTable(spark, f"{base}/payment_totals", ["invoice_id"])
    table = KeyedTable(spark, f"{base}/reconciliation", ["invoice_id"])

    def reconciled(some: DataFrame, paid: DataFrame, how: str) -> DataFrame:
        joined = some.join(paid, "invoice_id", how)
        return _reconcile_columns(joined.withColumn("paid_amount", money(F.coalesce("paid_amount", F.lit(0))))
                                  .withColumn("payment_count", F.coalesce("payment_count", F.lit(0)).cast("long")))

    stream = ledger_stream(spark, ledger_dir, "payments", max_files_per_trigger)

    def upsert(changes: DataFrame, batch_id: int) -> None:
        changes = materialize(changes)
        totals.replace(f"batch-{batch_id}", changes)
        table.replace(f"batch-{batch_id}", reconciled(invoices, changes, "inner"))

    q1 = (cur.payment_rollup(stream).writeStream.outputMode("update").foreachBatch(upsert)
          .option("checkpointLocation", f"{base}/_checkpoint_applied").trigger(availableNow=True).start())
    ids = invoices.select("invoice_id", F.lit(True).alias("_trusted"))
    q2 = (stream.join(ids, "invoice_id", "left").where(F.col("_trusted").isNull()).drop("_trusted").writeStream.format("parquet")
          .option("path", f"{base}/unapplied_payments")
          .option("checkpointLocation", f"{base}/_checkpoint_unapplied").trigger(availableNow=True).start())
    _run(q1)
    _run(q2)

    written, paid = table.read(), totals.read()
    facts = ["invoice_id", "due_date", "net_amount_due"]
    waiting, gone = invoices, None
    if written is not None:
        waiting = invoices.exceptAll(written.select(*facts))
        gone = written.select("invoice_id").join(invoices, "invoice_id", "left_anti").unionByName(waiting.select("invoice_id"))
    if paid is None:
        paid = spark.createDataFrame([], cur.payment_rollup(spark.createDataFrame([], stream.schema)).schema)
    if not (waiting if gone is None else gone).isEmpty():
        table.replace(f"refresh-{uuid.uuid4().hex}", reconciled(waiting, paid, "left"), gone)
    current = table.read()
    if current is None:
        current = reconciled(invoices, paid, "left")
    return current.select(*STREAM_RECONCILIATION_COLUMNS)


def stream_unapplied_payments(spark: SparkSession, ledger_dir: str, out: str | None = None) -> DataFrame:
    """Payments of :func:`payment_stream_reconciliation` that had no trusted invoice, and have none now."""
    base = _paths(spark, ledger_dir, "stream_payments", out)
    invoices = KeyedTable(spark, f"{base}/reconciliation", ["invoice_id"]).read()
    apart = spark.read.schema(RAW_SCHEMAS["payments"]).parquet(f"{base}/unapplied_payments")
    return apart if invoices is None else apart.join(invoices, "invoice_id", "left_anti").select(apart.columns)


# --- invoices -> first copies, evidence, quarantine --------------------------------------------

STREAM_CURATION_COLUMNS = ["invoice_id", "customer_id", "invoice_date", "due_date", "invoice_amount",
                           "source_seq", "due_date_repaired", "status", "quarantine_reason"]


def _committed_batches(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, jvm = _hadoop_fs(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        p = status.getPath().toString()
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{p}/_COMMITTED")):
            out.append(p)
    return sorted(out)


def invoice_stream_curation(spark: SparkSession, ledger_dir: str, out: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Invoices curated as they arrive: first copies go to the trusted or the quarantine table.

    A copy that comes before the one held takes its place in both; later copies are appended as
    evidence. Each batch writes the invoices it touches to the tables they now belong to.
    """
    base = _paths(spark, ledger_dir, "stream_invoices", out)
    customers = materialize(read_raw_tables(spark, ledger_dir, ("customers",))["customers"])
    firsts, trusted, quarantined = (KeyedTable(spark, f"{base}/{name}", ["invoice_id"]) for name in (
        "first_copies", "invoices_trusted", "invoices_quarantine"))
    evidence_dir = f"{base}/duplicate_evidence"

    def merge(batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        batch = batch.select(*cur.INVOICE_RAW_COLUMNS)
        affected = materialize(batch.select("invoice_id").distinct())
        if not firsts.committed(label):
            current = firsts.read()
            candidates = batch if current is None else current.join(affected, "invoice_id", "left_semi").unionByName(batch)
            ranked = materialize(cur.rank_invoice_copies(candidates))
            prefix = f"batch={batch_id:012d}"
            if not any(p.rsplit("/", 1)[-1].startswith(prefix) for p in _committed_batches(spark, evidence_dir)):
                # A half-written folder from a failed attempt has no marker and is never read; the
                # retry writes beside it.
                target = f"{evidence_dir}/{prefix}-{uuid.uuid4().hex[:8]}"
                ranked.where(F.col("duplicate_rank") > 1).drop("duplicate_rank").write.parquet(target)
                _write_text(spark, f"{target}/_COMMITTED", str(batch_id))
            firsts.replace(label, ranked.where(F.col("duplicate_rank") == 1).drop("duplicate_rank"))
        status = materialize(curation_status(firsts.read().join(affected, "invoice_id", "left_semi"), customers))
        trusted.replace(label, status.where("status = 'trusted'"), affected)
        quarantined.replace(label, status.where("status = 'quarantined'"), affected)

    q = (ledger_stream(spark, ledger_dir, "invoices", max_files_per_trigger).writeStream.foreachBatch(merge)
         .option("checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True).start())
    _run(q)
    empty = spark.createDataFrame([], read_raw_tables(spark, ledger_dir, ("invoices",))["invoices"].schema)
    found = [part for table in (trusted, quarantined) if (part := table.read()) is not None] or [curation_status(empty, customers)]
    return found[0] if len(found) == 1 else found[0].unionByName(found[1])


def curation_status(first_copies: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per first copy: trusted (due date repaired) or quarantined with its reason."""
    trusted = (cur.trusted_invoices(first_copies, customers)
               .withColumn("status", F.lit("trusted"))
               .withColumn("quarantine_reason", F.lit(None).cast("string")))
    quarantined = (cur.quarantine_invoices(first_copies, customers)
                   .withColumn("status", F.lit("quarantined"))
                   .withColumn("due_date_repaired", F.lit(False)))
    return (trusted.select(*STREAM_CURATION_COLUMNS)
            .unionByName(quarantined.select(*STREAM_CURATION_COLUMNS)))


def stream_duplicate_evidence(spark: SparkSession, ledger_dir: str, out: str | None = None) -> DataFrame | None:
    """All committed evidence batches of :func:`invoice_stream_curation`."""
    base = _paths(spark, ledger_dir, "stream_invoices", out)
    paths = _committed_batches(spark, f"{base}/duplicate_evidence")
    return spark.read.parquet(*paths) if paths else None


# --- payments and expenses -> weekly cash ------------------------------------------------------

def weekly_cash_stream(spark: SparkSession, ledger_dir: str, out: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Weekly collections and expenses kept current from both streams; late rows still count."""
    base = _paths(spark, ledger_dir, "stream_weekly_cash", out)
    raw = read_raw_tables(spark, ledger_dir, ("customers", "invoices"))
    trusted_ids = materialize(
        cur.trusted_invoices(cur.first_invoice_copies(raw["invoices"]), raw["customers"]).select("invoice_id"))
    pay = (ledger_stream(spark, ledger_dir, "payments", max_files_per_trigger).join(trusted_ids, "invoice_id")
           .select(week_monday(F.col("payment_date")).alias("week"),
                   F.col("payment_amount").alias("collections"), F.lit(None).cast("decimal(18,2)").alias("expenses")))
    exp = (ledger_stream(spark, ledger_dir, "expenses", max_files_per_trigger)
           .select(week_monday(F.col("expense_date")).alias("week"),
                   F.lit(None).cast("decimal(18,2)").alias("collections"), F.col("amount").alias("expenses")))
    weekly = (pay.unionByName(exp).groupBy("week")
              .agg(money(F.sum("collections")).alias("collections"), money(F.sum("expenses")).alias("expenses")))
    # One row for each week of the calendar.
    table = KeyedTable(spark, f"{base}/weekly", ["week"], parts=1)

    def upsert(changes: DataFrame, batch_id: int) -> None:
        table.replace(f"batch-{batch_id}", materialize(changes))

    q = (weekly.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True).start())
    _run(q)
    current = table.read()
    if current is None:
        current = spark.createDataFrame([], "week date, collections decimal(18,2), expenses decimal(18,2)")
    span = current.agg(F.min("week").alias("_lo"), F.max("week").alias("_hi"))
    weeks = span.where(F.col("_lo").isNotNull()).select(ts.dense_weeks(F.col("_lo"), F.col("_hi")).alias("week"))
    return (weeks.join(current, "week", "left")
            .select("week", money(F.coalesce("collections", F.lit(0))).alias("collections"),
                    money(F.coalesce("expenses", F.lit(0))).alias("expenses"))
            .withColumn("net_cash_flow", money(F.col("collections") - F.col("expenses"))))


# --- expenses -> department-month spend against budget -----------------------------------------

def monthly_spend_stream(spark: SparkSession, ledger_dir: str, out: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Department-month spend kept current from the expense stream, compared with the plan."""
    base = _paths(spark, ledger_dir, "stream_monthly_spend", out)
    budgets = read_raw_tables(spark, ledger_dir, ("budgets",))["budgets"]
    spend = (ledger_stream(spark, ledger_dir, "expenses", max_files_per_trigger).where(F.col("department").isNotNull())
             .groupBy("department", F.trunc("expense_date", "month").alias("month"))
             .agg(money(F.coalesce(F.sum("amount"), F.lit(0))).alias("actual_expense")))
    table = KeyedTable(spark, f"{base}/monthly_spend", ["department", "month"], parts=1)

    def upsert(changes: DataFrame, batch_id: int) -> None:
        table.replace(f"batch-{batch_id}", materialize(changes))

    q = (spend.writeStream.outputMode("update").foreachBatch(upsert)
         .option("checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True).start())
    _run(q)
    actual = table.read()
    if actual is None:
        actual = spark.createDataFrame([], "department string, month date, actual_expense decimal(18,2)")
    return bud.budget_variance_from_actuals(actual, budgets)
