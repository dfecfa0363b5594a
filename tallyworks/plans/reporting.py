"""Star-schema and report-table jobs over a ledger folder.

The ``*_standin`` pieces use the deterministic stand-ins for model outputs (the scorecard for
late-payment risk, the amount percentile for the forest, the baseline for the forecast), so
their figures are exact; :func:`star_schema_publish` uses the real stage outputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.functions.columns import count_where, money, ratio
from tallyworks.functions.joins import with_lookup
from tallyworks.operators import budgets as bud
from tallyworks.operators import curation as cur
from tallyworks.operators import metrics as mt
from tallyworks.operators import quality
from tallyworks.operators import receivables as recv
from tallyworks.operators import star
from tallyworks.plans import cashflow, collections
from tallyworks.plans.expenses import standin_flagged
from tallyworks.session import materialize
from tallyworks.sources.ledger import LayerWriter, MissingTableError, read_layer, read_raw_tables


def _raw(spark: SparkSession, ledger_dir: str, names=("customers", "invoices", "payments", "adjustments",
                                                      "expenses", "budgets")) -> dict[str, DataFrame]:
    return read_raw_tables(spark, ledger_dir, names)


def _aged(raw: dict[str, DataFrame], as_of=None) -> DataFrame:
    return recv.ar_aging(cur.curate(raw).reconciliation, as_of)


def dim_customer(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Customer dimension; fails rather than choose when a customer id repeats."""
    customers = _raw(spark, ledger_dir, ("customers",))["customers"]
    quality.require_empty(quality.key_violations(customers, ["customer_id"], "customers"),
                          "customer ids repeat in the customer master")
    return star.dim_customer(customers)


def _standin_risk_fact(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return collections.fact_collection_risk_standin(spark, ledger_dir)


def dim_date(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Calendar covering the invoice, expense, budget, risk and forecast facts.

    The collection-risk fact holds holdout invoices, whose dates are a subset of the trusted
    invoice dates already spanned, so it cannot widen the calendar and is not recomputed here.
    """
    raw = _raw(spark, ledger_dir)
    aged = _aged(raw)
    expenses = raw["expenses"].where(F.col("amount") > 0)
    forecast = cashflow.ts.baseline_forecast(cashflow.ts.long_series(cashflow.weekly_series(raw)))
    return star.dim_date([aged.select("invoice_date"), aged.select("due_date"),
                          aged.select("first_payment_date"), aged.select("last_payment_date"),
                          expenses.select("expense_date"), raw["budgets"].select("month"),
                          forecast.select("week")])


def _fact_budget(raw: dict[str, DataFrame]) -> DataFrame:
    return star.fact_budget(bud.budget_variance(raw["expenses"], raw["budgets"]))


def fact_budget(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Budget variance rows with a unique department-month key; fails if a key repeats."""
    fact = materialize(_fact_budget(_raw(spark, ledger_dir, ("expenses", "budgets"))))
    quality.require_empty(quality.key_violations(fact, ["budget_key"], "fact_budget"), "budget keys repeat")
    return fact


def fact_foreign_key_violations(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Invoice and collection-risk facts checked against the customer dimension."""
    raw = _raw(spark, ledger_dir, ("customers", "invoices", "payments", "adjustments"))
    dim = star.dim_customer(raw["customers"])
    return quality.foreign_key_violations(_aged(raw), dim, "customer_id", "fact_invoice").unionByName(
        quality.foreign_key_violations(_standin_risk_fact(spark, ledger_dir), dim, "customer_id",
                                       "fact_collection_risk"))


def over_budget_worklist(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Department-months that spent more than budget."""
    fact = _fact_budget(_raw(spark, ledger_dir, ("expenses", "budgets")))
    return fact.where(F.col("budget_status") == "OVER_BUDGET").drop("budget_status")


def budget_vs_actual(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Budget, actual, variance and variance percent by department and by month."""
    fact = _fact_budget(_raw(spark, ledger_dir, ("expenses", "budgets")))
    long = fact.select(F.explode(F.array(
        F.struct(F.lit("department").alias("dimension"), F.col("department").alias("value")),
        F.struct(F.lit("month").alias("dimension"), F.date_format("month", "yyyy-MM").alias("value")),
    )).alias("d"), "budget_amount", "actual_expense")
    agg = long.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value")).agg(
        money(F.sum("budget_amount")).alias("budget_amount"),
        money(F.sum("actual_expense")).alias("budget_actual"))
    variance = money(F.col("budget_actual") - F.col("budget_amount"))
    return agg.select("dimension", "value", "budget_amount", "budget_actual", variance.alias("budget_variance"),
                      F.when(F.col("budget_amount") != 0, ratio(variance, F.col("budget_amount")))
                      .alias("budget_variance_pct"))


def variance_matrix(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """One row per month, one column per department, holding the variance fraction."""
    fact = _fact_budget(_raw(spark, ledger_dir, ("expenses", "budgets")))
    return fact.groupBy("month").pivot("department").agg(F.first("variance_pct")).orderBy("month")


def customer_slicer_measures(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Invoice measures per customer industry; spend and budget ignore the slicer."""
    raw = _raw(spark, ledger_dir)
    aged = _aged(raw)
    industries = raw["customers"].where(F.col("industry").isNotNull()).select("industry").distinct()
    per = (with_lookup(aged, raw["customers"].select("customer_id", "industry"), "customer_id", "invoice_id")
           .where(F.col("industry").isNotNull())
           .groupBy("industry")
           .agg(money(F.sum("invoice_amount")).alias("total_invoice_value"),
                money(F.sum("positive_outstanding_amount")).alias("gross_outstanding_ar"),
                count_where(recv.is_open()).alias("open_invoice_count")))
    spend = raw["expenses"].where(F.col("amount") > 0).agg(money(F.sum("amount")).alias("total_expense"))
    plan = raw["budgets"].agg(money(F.sum("budget_amount")).alias("budget_amount"))
    return (industries.join(per, "industry", "left")
            .withColumn("open_invoice_count", F.coalesce("open_invoice_count", F.lit(0)).cast("long"))
            .crossJoin(spend).crossJoin(plan))


def executive_overview_standin(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The eight headline figures across invoice, expense, budget and forecast facts."""
    raw = _raw(spark, ledger_dir)
    aged = _aged(raw)
    inv = aged.agg(money(F.sum("invoice_amount")).alias("total_invoice_value"),
                   money(F.sum("paid_amount")).alias("total_collections"),
                   money(F.sum("positive_outstanding_amount")).alias("gross_outstanding_ar"),
                   money(F.sum(F.when(F.col("is_overdue"), F.col("positive_outstanding_amount")))).alias("overdue_ar"))
    spend = raw["expenses"].where(F.col("amount") > 0).agg(money(F.sum("amount")).alias("total_expense"))
    var = bud.budget_variance(raw["expenses"], raw["budgets"]).agg(
        money(F.sum("actual_expense") - F.sum("budget_amount")).alias("budget_variance"))
    fc = cashflow.weekly_series(raw)
    net = cashflow.ts.wide_forecast(cashflow.ts.baseline_forecast(cashflow.ts.long_series(fc))).agg(
        money(F.sum("forecast_net_cash_flow")).alias("forecast_net_cash_flow"))
    row = inv.crossJoin(spend).crossJoin(var).crossJoin(net)
    return row.select("total_invoice_value", "total_collections", "gross_outstanding_ar", "overdue_ar",
                      F.when(F.col("gross_outstanding_ar") != 0,
                             ratio(F.col("overdue_ar"), F.col("gross_outstanding_ar"))).alias("overdue_ar_pct"),
                      "total_expense", "budget_variance", "forecast_net_cash_flow")


def standin_star(spark: SparkSession, ledger_dir: str) -> star.Star:
    """The star schema with deterministic stand-ins for the model-driven facts."""
    raw = _raw(spark, ledger_dir)
    aged = materialize(star.fact_invoice(_aged(raw)))
    expense = standin_flagged(raw["expenses"])
    budget = _fact_budget(raw)
    risk = materialize(mt.fact_collection_risk(
        collections.standin_holdout(collections.lp.chronological_split(collections.modelling_data(raw)),
                                    raw["customers"]).withColumnRenamed("score", "selected_risk_probability")))
    forecast = cashflow.ts.wide_forecast(cashflow.ts.baseline_forecast(
        cashflow.ts.long_series(cashflow.weekly_series(raw))))
    dates = materialize(star.dim_date([
        aged.select("invoice_date"), aged.select("due_date"), aged.select("last_payment_date"),
        expense.select("expense_date"), budget.select("month"), risk.select("invoice_date"),
        forecast.select("week")]))
    return star.Star(dim_customer=star.dim_customer(raw["customers"]), dim_date=dates,
                     facts={"invoice": aged, "expense": expense, "budget": budget, "risk": risk,
                            "forecast": forecast})


def measure_evaluation(spark: SparkSession, ledger_dir: str, names: list[str] | None = None,
                       by: list[str] | None = None, filters: dict[str, list] | None = None) -> DataFrame:
    """Named report measures grouped and filtered by date and customer attributes.

    Defaults: every measure, by invoice/expense/budget/risk/forecast year-month.
    """
    names = names or list(star.MEASURES)
    out = star.evaluate_measures(standin_star(spark, ledger_dir), names, by or ["year_month"], filters)
    return star.money_measures(out, names)


# --- publish -------------------------------------------------------------------------------------

def _stage_output(spark, ledger_dir, root, stage, table, runner):
    from tallyworks.plans.pipelines import layer_name
    try:
        return read_layer(spark, root, layer_name(stage, ledger_dir), (table,))[table]
    except MissingTableError:
        runner(spark, ledger_dir, out=root)
        return read_layer(spark, root, layer_name(stage, ledger_dir), (table,))[table]


def star_schema_publish(spark: SparkSession, ledger_dir: str, out: str | None = None,
                        priority_threshold: float = mt.PRIORITY_THRESHOLD) -> DataFrame:
    """Build the customer and date dimensions, the aging-bucket table and five facts from the
    newest stage outputs of this ledger (running a stage first when it has none), check keys and
    customer references, write everything together and return the publication summary."""
    from tallyworks.plans import pipelines as pl

    root = pl.output_root(spark, out)
    # Running the analytics stage when needed also leaves a committed curated layer.
    analytics = _stage_output(spark, ledger_dir, root, "analytics", "invoice_analytics", pl.analytics_layer_build)
    curated = read_layer(spark, root, pl.layer_name("curated", ledger_dir), pl.CURATED_TABLES)
    aged = analytics.select(*star.FACT_INVOICE_COLUMNS)
    expenses = _stage_output(spark, ledger_dir, root, "expense_anomalies", "scored_expenses",
                             pl.expense_anomaly_review)
    preds = _stage_output(spark, ledger_dir, root, "late_payment_model", "holdout_predictions",
                          pl.late_payment_model_training)
    forecast = _stage_output(spark, ledger_dir, root, "cash_forecast", "cash_forecast",
                             cashflow.cash_flow_forecast_run)
    dim_c = star.dim_customer(curated["customers"])
    budget = star.fact_budget(bud.budget_variance(curated["expenses"], curated["budgets"]))
    risk = mt.fact_collection_risk(preds, priority_threshold)
    fact_expense = expenses.select("expense_id", "department", "vendor", "expense_category", "expense_date",
                                   "amount", "expense_risk_score", "vendor_ratio", "category_ratio",
                                   "department_ratio", "review_flag", "review_reason")
    dates = star.dim_date([aged.select("invoice_date"), aged.select("due_date"),
                           analytics.select("first_payment_date"), aged.select("last_payment_date"),
                           fact_expense.select("expense_date"), budget.select("month"),
                           risk.select("invoice_date"), forecast.select("week")])
    checks = reduce(DataFrame.unionByName, [
        quality.key_violations(dim_c, ["customer_id"], "dim_customer"),
        quality.key_violations(aged, ["invoice_id"], "fact_invoice"),
        quality.key_violations(fact_expense, ["expense_id"], "fact_expense"),
        quality.key_violations(budget, ["budget_key"], "fact_budget"),
        quality.key_violations(risk, ["invoice_id"], "fact_collection_risk")])
    quality.require_empty(checks, "published keys repeat")
    fk = quality.foreign_key_violations(aged, dim_c, "customer_id", "fact_invoice").unionByName(
        quality.foreign_key_violations(risk, dim_c, "customer_id", "fact_collection_risk"))
    quality.require_no_missing(fk)
    tables = {"dim_customer": dim_c, "dim_date": dates, "dim_aging_bucket": star.dim_aging_bucket(spark),
              "fact_invoice": aged, "fact_expense": fact_expense, "fact_budget": budget,
              "fact_collection_risk": risk, "fact_cash_forecast": forecast.orderBy("week")}
    writer = LayerWriter(spark, root, pl.layer_name("star_schema", ledger_dir))
    for name, df in tables.items():
        writer.table(name, df)
    written = {n: spark.read.parquet(f"{writer.path}/{n}") for n in tables}
    counts = [written[n].agg(F.count(F.lit(1)).alias(f"{n}_rows")) for n in tables if n != "dim_aging_bucket"]
    summary = reduce(DataFrame.crossJoin, counts).crossJoin(written["dim_date"].agg(
        F.min("date").alias("date_start"), F.max("date").alias("date_end"))).crossJoin(
        written["fact_collection_risk"].agg(
            count_where(F.col("collection_priority") == "PRIORITY_REVIEW").alias("priority_review_rows"))).crossJoin(
        written["fact_expense"].agg(count_where(F.col("review_flag")).alias("expense_review_rows"))).crossJoin(
        written["fact_cash_forecast"].agg(money(F.sum("forecast_net_cash_flow")).alias("forecast_net_cash_flow")))
    writer.summary("star_schema_summary", summary)
    writer.commit()
    return summary
