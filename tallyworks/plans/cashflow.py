"""Weekly cash-flow jobs: series, features, backtests and eight-week forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.functions.columns import money, money_sum, round_half_even
from tallyworks.operators import curation as cur
from tallyworks.operators import timeseries as ts
from tallyworks.session import materialize
from tallyworks.sources.ledger import LayerWriter, MissingTableError, read_layer, read_raw_tables


def weekly_series(raw: dict[str, DataFrame]) -> DataFrame:
    """Dense weekly collections (applied payments only), expenses and net cash flow."""
    layer = cur.curate(raw)
    return ts.weekly_cash_flow(layer.applied_payments, raw["expenses"])


def _weekly(spark: SparkSession, ledger_dir: str) -> DataFrame:
    raw = read_raw_tables(spark, ledger_dir, ("customers", "invoices", "payments", "adjustments", "expenses"))
    return materialize(weekly_series(raw))


def weekly_cash_flow(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Dense weekly series of applied collections, expenses and net cash flow."""
    return _weekly(spark, ledger_dir)


def forecast_lag_features(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Lag, moving-average, seasonal and trend features of both weekly series."""
    return ts.lag_features(ts.long_series(_weekly(spark, ledger_dir)))


def _baseline(weekly: DataFrame) -> DataFrame:
    return ts.wide_forecast(ts.baseline_forecast(ts.long_series(weekly)))


def baseline_cash_forecast(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Eight-week recursive four-week-mean forecast of collections and expenses."""
    return _baseline(_weekly(spark, ledger_dir))


def _standin_errors(weekly: DataFrame) -> DataFrame:
    ts.require_history(ts.long_series(weekly))
    featured = ts.holdout_rows(ts.lag_features(ts.long_series(weekly)))
    test = featured.where("is_test")
    return ts.backtest_errors(test, {"rolling_4_baseline": F.col("rolling_4"), "lag_1_standin": F.col("lag_1")})


def forecast_backtest_standin(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Backtest errors of the four-week baseline and a last-week challenger."""
    return _standin_errors(_weekly(spark, ledger_dir))


def forecast_champion_standin(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Per target: the challenger only if its rounded MAE is strictly lower."""
    return ts.champion(_standin_errors(_weekly(spark, ledger_dir)), "lag_1_standin")


def boosted_cash_forecast(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Boosted-tree eight-week forecast of both weekly series."""
    boosted = ts.boosted_series(ts.long_series(_weekly(spark, ledger_dir)), backtest=False)
    fc = boosted.where(F.col("kind") == "forecast").withColumn(
        "forecast", money(round_half_even(F.col("prediction"), 2)))
    return ts.wide_forecast(fc).select("week", "forecast_collections", "forecast_expenses")


def department_expense_forecast_baseline(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Eight-week four-week-mean forecast of every department's weekly spend."""
    expenses = read_raw_tables(spark, ledger_dir, ("expenses",))["expenses"]
    weekly = ts.weekly_totals(expenses.where(F.col("department").isNotNull()), "expense_date", "amount",
                              "expenses", keys=["department"])
    dense = ts.dense_keyed_weeks(weekly, ["department"], "expenses")
    fc = ts.baseline_forecast(ts.long_series(dense, ("expenses",), keys=["department"]), keys=["department"])
    return fc.select("department", "horizon", "week", F.col("forecast").alias("forecast_expenses"))


def forecast_summary(forecast: DataFrame) -> DataFrame:
    """Horizon, first and last week, and totals of the rounded weekly forecasts."""
    return forecast.agg(
        F.count(F.lit(1)).cast("int").alias("forecast_horizon_weeks"),
        F.min("week").alias("forecast_start"), F.max("week").alias("forecast_end"),
        money_sum("forecast_collections").alias("forecast_total_collections"),
        money_sum("forecast_expenses").alias("forecast_total_expenses"),
        money_sum("forecast_net_cash_flow").alias("forecast_net_cash_flow"))


def cash_forecast_summary_baseline(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Summary of the eight-week baseline outlook."""
    return forecast_summary(_baseline(_weekly(spark, ledger_dir)))


def cash_outlook(forecast: DataFrame) -> DataFrame:
    """Forecast weeks with a running net total (the forecast has a handful of rows)."""
    running = Window.orderBy("week").rowsBetween(Window.unboundedPreceding, 0)
    return forecast.withColumn("cumulative_net_cash_flow", money(F.sum("forecast_net_cash_flow").over(running)))


def cash_outlook_baseline(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Weekly baseline outlook with a running net total."""
    return cash_outlook(_baseline(_weekly(spark, ledger_dir)))


def named_method_cash_forecast(spark: SparkSession, ledger_dir: str, collections_method: str = "rolling_4_baseline",
                               expenses_method: str = "gradient_boosting") -> DataFrame:
    """Eight weeks of cash by the method a planner names for each target; unknown names fail."""
    methods = {"collections": collections_method, "expenses": expenses_method}
    ts.require_methods(methods)
    forecast = ts.wide_forecast(ts.forecast_by_method(ts.long_series(_weekly(spark, ledger_dir)), methods))
    return forecast.select("week", F.lit(collections_method).alias("collections_method"),
                           F.lit(expenses_method).alias("expenses_method"),
                           "forecast_collections", "forecast_expenses", "forecast_net_cash_flow")


def cash_forecast_uncertainty(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """How far off both methods were from every past week, and an 80 percent range for the baseline outlook.

    Every series as known at a past week is a group of its own, so the models are fitted side by
    side. Fails if the ledger is too short for a single past forecast.
    """
    series = ts.long_series(_weekly(spark, ledger_dir))
    known = materialize(ts.known_at_origins(series))
    if known.isEmpty():
        raise ValueError("too few weeks for a forecast from a past week")
    actual = series.select("target", "week", "value")
    errors = {name: materialize(path(known, keys=("origin",)).join(actual, ["target", "week"]).select(
        "target", "horizon", (F.col("value") - F.col("forecast")).alias("error"))) for name, path in ts.METHODS.items()}
    return ts.forecast_ranges(series, errors)


def cash_flow_forecast_run(spark: SparkSession, ledger_dir: str, out: str | None = None) -> DataFrame:
    """Backtest a boosted model against the four-week baseline per target, choose each target's
    method, forecast eight weeks; writes errors, choices, forecast and summary."""
    from tallyworks.plans.pipelines import layer_name, output_root

    root = output_root(spark, out)
    weekly = _weekly(spark, ledger_dir)
    long = ts.long_series(weekly)
    ts.require_history(long)
    featured = ts.holdout_rows(ts.lag_features(long))
    boosted = materialize(ts.boosted_series(long))
    base_err = ts.backtest_errors(featured.where("is_test"), {"rolling_4_baseline": F.col("rolling_4")})
    gb_err = ts.backtest_errors(boosted.where(F.col("kind") == "backtest"),
                                {"gradient_boosting": F.col("prediction")})
    errors = base_err.unionByName(gb_err)
    chosen = ts.champion(errors, "gradient_boosting")
    base_fc = ts.baseline_forecast(long).withColumn("method", F.lit("rolling_4_baseline"))
    gb_fc = (boosted.where(F.col("kind") == "forecast")
             .select("target", "horizon", "week", money(round_half_even(F.col("prediction"), 2)).alias("forecast"))
             .withColumn("method", F.lit("gradient_boosting")))
    picked = (base_fc.unionByName(gb_fc)
              .join(chosen.select("target", F.col("selected_method").alias("method")), ["target", "method"]))
    forecast = ts.wide_forecast(picked)
    writer = LayerWriter(spark, root, layer_name("cash_forecast", ledger_dir))
    writer.table("backtest_errors", errors)
    writer.table("selected_methods", chosen)
    writer.table("cash_forecast", forecast)
    written = spark.read.parquet(f"{writer.path}/cash_forecast")
    writer.summary("forecast_summary", forecast_summary(written))
    writer.commit()
    return written


def cash_forecast_backtest(spark: SparkSession, ledger_dir: str, out: str | None = None) -> DataFrame:
    """Backtest errors of the boosted model and the four-week baseline per target, from the
    newest forecast run of this ledger (running it first when there is none)."""
    from tallyworks.plans.pipelines import layer_name, output_root

    root, stage = output_root(spark, out), layer_name("cash_forecast", ledger_dir)
    try:
        return read_layer(spark, root, stage, ("backtest_errors",))["backtest_errors"]
    except MissingTableError:
        cash_flow_forecast_run(spark, ledger_dir, root)
        return read_layer(spark, root, stage, ("backtest_errors",))["backtest_errors"]
