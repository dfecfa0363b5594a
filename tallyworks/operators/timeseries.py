"""Weekly cash series, forecasting features, baselines, backtests and forecasts.

Every operator takes optional ``keys`` so one call handles many series (per department,
segment and so on); no keys gives one series per target. Transactions are aggregated to one
row per series and week before anything else, so the windows below run over series whose
length is bounded by the calendar (about 52 rows a year), never over transactions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyworks.functions.columns import money, round_half_even, week_monday
from tallyworks.operators.boosting import HuberBoostedTrees

LAGS = (1, 2, 4, 8)
FEATURES = ["lag_1", "lag_2", "lag_4", "lag_8", "rolling_4", "rolling_8", "sin_week", "cos_week", "trend"]
HORIZON = 8
TEST_WEEKS = 16
MIN_FEATURE_ROWS = 27
# Weeks at the start of a series that only feed the lags of later ones.
HISTORY_WEEKS = 8
TARGETS = ("collections", "expenses")


def weekly_totals(df: DataFrame, date_col: str, amount_col: str, out_col: str, keys=()) -> DataFrame:
    """Sum of ``amount_col`` per series and Monday-to-Sunday week (labelled by its Monday)."""
    return (df.groupBy(*keys, week_monday(F.col(date_col)).alias("week"))
            .agg(money(F.coalesce(F.sum(amount_col), F.lit(0))).alias(out_col)))


def dense_weeks(lo: Column, hi: Column) -> Column:
    return F.explode(F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS")))


def weekly_cash_flow(applied_payments: DataFrame, expenses: DataFrame) -> DataFrame:
    """Every week from the first to the last across both inputs, gaps 0, with net cash flow."""
    col = weekly_totals(applied_payments, "payment_date", "payment_amount", "collections")
    exp = weekly_totals(expenses, "expense_date", "amount", "expenses")
    span = (col.select("week").unionByName(exp.select("week"))
            .agg(F.min("week").alias("_lo"), F.max("week").alias("_hi")))
    weeks = span.where(F.col("_lo").isNotNull()).select(dense_weeks(F.col("_lo"), F.col("_hi")).alias("week"))
    return (weeks.join(col, "week", "left").join(exp, "week", "left")
            .select("week", money(F.coalesce("collections", F.lit(0))).alias("collections"),
                    money(F.coalesce("expenses", F.lit(0))).alias("expenses"))
            .withColumn("net_cash_flow", money(F.col("collections") - F.col("expenses"))))


def dense_keyed_weeks(weekly: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    """Fill each series' gaps with 0 from its own first to its own last week."""
    span = weekly.groupBy(*keys).agg(F.min("week").alias("_lo"), F.max("week").alias("_hi"))
    grid = span.select(*keys, dense_weeks(F.col("_lo"), F.col("_hi")).alias("week"))
    return (grid.join(weekly, [*keys, "week"], "left")
            .withColumn(value_col, money(F.coalesce(value_col, F.lit(0)))))


def long_series(weekly: DataFrame, targets=TARGETS, keys=()) -> DataFrame:
    """``(keys..., target, week, value)`` with ``value`` as double."""
    stacked = weekly.select(*keys, "week", F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("value")) for t in targets
    ])).alias("s"))
    return stacked.select(*keys, "s.target", "week", "s.value")


def require_history(series: DataFrame, keys=(), min_rows: int = MIN_FEATURE_ROWS) -> None:
    """Fail if a series has fewer than ``min_rows`` feature rows, or if there is no series."""
    weeks = series.groupBy(*keys, "target").count().agg(F.min("count")).first()[0]
    if weeks is None or weeks - HISTORY_WEEKS < min_rows:
        raise ValueError(f"too few weeks for a backtest: {weeks or 0}, needed {min_rows + HISTORY_WEEKS}")


def lag_features(series: DataFrame, keys=()) -> DataFrame:
    """Lags 1, 2, 4, 8, means of the previous 4 and 8 values, ISO-week sine and cosine and a
    0-based trend index; the first eight weeks of each series are dropped."""
    part = [*keys, "target"]
    w = Window.partitionBy(*part).orderBy("week")
    df = series.withColumn("trend", (F.row_number().over(w) - 1).cast("int"))
    for k in LAGS:
        df = df.withColumn(f"lag_{k}", F.lag("value", k).over(w))
    df = (df.withColumn("rolling_4", F.avg("value").over(w.rowsBetween(-4, -1)))
          .withColumn("rolling_8", F.avg("value").over(w.rowsBetween(-8, -1))))
    angle = F.lit(2 * math.pi) * F.weekofyear("week") / F.lit(52.0)
    return (df.withColumn("sin_week", F.sin(angle)).withColumn("cos_week", F.cos(angle))
            .where(F.col("trend") >= HISTORY_WEEKS)
            .select(*part, "week", "value", *FEATURES[:-1], "trend"))


def baseline_forecast(series: DataFrame, keys=(), horizon: int = HORIZON, window: int = 4) -> DataFrame:
    """:func:`baseline_path` with the forecast rounded half-even to cents."""
    return baseline_path(series, keys, horizon, window).withColumn("forecast", money(round_half_even(F.col("forecast"), 2)))


def baseline_path(series: DataFrame, keys=(), horizon: int = HORIZON, window: int = 4) -> DataFrame:
    """Recursive mean of the last ``window`` values (earlier forecasts included), floored at 0:
    ``(keys..., target, horizon, week, forecast)``, unrounded."""
    part = [*keys, "target"]
    hist = series.groupBy(*part).agg(
        F.max("week").alias("_last"),
        F.transform(F.array_sort(F.collect_list(F.struct("week", "value"))), lambda s: s["value"]).alias("_hist"))

    def last_n(arr):
        # slice() with a negative start longer than the array returns nothing, so start at 1.
        return F.slice(arr, F.greatest(F.size(arr) - F.lit(window - 1), F.lit(1)), window)

    def mean_last(arr):
        tail = last_n(arr)
        return F.aggregate(tail, F.lit(0.0), lambda a, x: a + x) / F.size(tail)

    init = F.struct(F.col("_hist").alias("h"), F.array().cast("array<double>").alias("o"))

    def step(acc, _):
        nxt = F.greatest(mean_last(acc["h"]), F.lit(0.0))
        return F.struct(F.concat(acc["h"], F.array(nxt)).alias("h"), F.concat(acc["o"], F.array(nxt)).alias("o"))

    run = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["o"]
    return (hist.select(*part, "_last", F.posexplode(run).alias("_i", "_f"))
            .select(*part, (F.col("_i") + 1).cast("int").alias("horizon"),
                    F.date_add("_last", (F.col("_i") + 1) * 7).alias("week"),
                    F.col("_f").alias("forecast")))


def wide_forecast(long_fc: DataFrame, value_col: str = "forecast") -> DataFrame:
    """One row per week with ``forecast_collections``, ``forecast_expenses`` and their net."""
    wide = (long_fc.groupBy("week").pivot("target", list(TARGETS))
            .agg(F.first(value_col)))
    return wide.select("week", money(F.col("collections")).alias("forecast_collections"),
                       money(F.col("expenses")).alias("forecast_expenses"),
                       money(F.col("collections") - F.col("expenses")).alias("forecast_net_cash_flow"))


def _errors(actual: Column, pred: Column):
    err = actual - pred
    return (F.avg(F.abs(err)), F.sqrt(F.avg(err * err)),
            F.avg(F.abs(err) / F.greatest(F.abs(actual), F.lit(1.0))))


def holdout_rows(featured: DataFrame, keys=(), test_weeks: int = TEST_WEEKS,
                 min_rows: int = MIN_FEATURE_ROWS) -> DataFrame:
    """Feature rows flagged ``is_test`` for the last ``test_weeks`` weeks of each series.

    A series with fewer than ``min_rows`` feature rows makes the job fail.
    """
    part = [*keys, "target"]
    w = Window.partitionBy(*part)
    df = (featured.withColumn("_rows", F.count(F.lit(1)).over(w))
          .withColumn("_back", F.row_number().over(w.orderBy(F.col("week").desc()))))
    guard = F.when(F.col("_rows") < min_rows,
                   F.raise_error(F.concat(F.lit("too few feature weeks for a backtest: "), F.col("target"))))
    return (df.withColumn("is_test", F.coalesce(guard.cast("boolean"), F.col("_back") <= test_weeks))
            .drop("_rows", "_back"))


def backtest_errors(test: DataFrame, methods: dict[str, Column], keys=()) -> DataFrame:
    """MAE, RMSE (2 places) and MAPE (4 places) per series and method on test rows."""
    part = [*keys, "target"]
    rows = []
    for name, pred in methods.items():
        mae, rmse, mape = _errors(F.col("value"), pred)
        rows.append(test.groupBy(*part).agg(
            round_half_even(mae, 2).alias("mae"), round_half_even(rmse, 2).alias("rmse"),
            round_half_even(mape, 4).alias("mape"),
            F.min("week").alias("test_start"), F.max("week").alias("test_end"))
            .withColumn("method", F.lit(name)))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select(*part, "method", "mae", "rmse", "mape", "test_start", "test_end")


def champion(errors: DataFrame, challenger: str, baseline: str = "rolling_4_baseline", keys=()) -> DataFrame:
    """The challenger only when its rounded MAE is strictly lower; relative MAE change (4 places)."""
    part = [*keys, "target"]
    b = errors.where(F.col("method") == baseline).select(*part, F.col("mae").alias("_b"), "test_start", "test_end")
    c = errors.where(F.col("method") == challenger).select(*part, F.col("mae").alias("_c"))
    change = F.when(F.col("_b") == 0, F.lit(0.0)).otherwise(
        round_half_even((F.col("_c") - F.col("_b")) / F.col("_b"), 4))
    return (b.join(c, part).select(
        *part, F.when(F.col("_c") < F.col("_b"), F.lit(challenger)).otherwise(F.lit(baseline)).alias("selected_method"),
        change.alias("challenger_mae_change_vs_baseline"), "test_start", "test_end"))


# --- boosted model, one series per group -----------------------------------------------------

def _features_from_history(values: list[float], week: pd.Timestamp, index: int) -> list[float]:
    iso = int(week.isocalendar()[1])
    angle = 2 * math.pi * iso / 52.0
    return [values[-1], values[-2], values[-4], values[-8], float(np.mean(values[-4:])),
            float(np.mean(values[-8:])), math.sin(angle), math.cos(angle), float(index)]


BOOSTED_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("week", T.DateType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("horizon", T.IntegerType()),
])


def boosted_series(series: DataFrame, keys=(), horizon: int = HORIZON, test_weeks: int = TEST_WEEKS,
                   n_estimators: int = 250, learning_rate: float = 0.03, max_depth: int = 3,
                   backtest: bool = True) -> DataFrame:
    """Per series (grouped function): one-step-ahead predictions of the last ``test_weeks``
    feature rows from a model fitted on the earlier ones (``kind='backtest'``), and a recursive
    ``horizon``-week forecast from a model fitted on all feature rows (``kind='forecast'``),
    floored at 0 and fed back unrounded."""
    part = [*keys, "target"]
    schema = T.StructType([*[series.schema[k] for k in keys], *BOOSTED_SCHEMA.fields])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week").reset_index(drop=True)
        values = pdf["value"].astype(float).tolist()
        weeks = pd.to_datetime(pdf["week"]).tolist()
        x = np.array([_features_from_history(values[:i], weeks[i], i) for i in range(8, len(values))])
        y = np.array(values[8:])
        out = []
        model_args = dict(n_estimators=n_estimators, learning_rate=learning_rate, max_depth=max_depth)
        if backtest and len(y) > test_weeks:
            model = HuberBoostedTrees(**model_args).fit(x[:-test_weeks], y[:-test_weeks])
            pred = model.predict(x[-test_weeks:])
            for j in range(test_weeks):
                i = len(values) - test_weeks + j
                out.append(("backtest", weeks[i].date(), values[i], float(pred[j]), None))
        if len(y) > 0:
            model = HuberBoostedTrees(**model_args).fit(x, y)
            hist = list(values)
            last = weeks[-1]
            for h in range(1, horizon + 1):
                week = last + pd.Timedelta(days=7 * h)
                feats = np.array([_features_from_history(hist, week, len(hist))])
                nxt = max(float(model.predict(feats)[0]), 0.0)
                hist.append(nxt)
                out.append(("forecast", week.date(), None, nxt, h))
        frame = pd.DataFrame(out, columns=["kind", "week", "value", "prediction", "horizon"])
        for k in part:
            frame.insert(0, k, pdf[k].iloc[0])
        return frame[[f.name for f in schema.fields]]

    return series.groupBy(*part).applyInPandas(run, schema)


def boosted_path(series: DataFrame, keys=(), horizon: int = HORIZON) -> DataFrame:
    """As :func:`baseline_path`, by a boosted model fitted on all of each series."""
    return boosted_series(series, keys, horizon, backtest=False).where(F.col("kind") == "forecast").select(
        *keys, "target", "horizon", "week", F.col("prediction").alias("forecast"))


# --- methods by name, and how far off they were --------------------------------------------------

METHODS = {"rolling_4_baseline": baseline_path, "gradient_boosting": boosted_path}


def require_methods(methods: dict[str, str]) -> None:
    """Fail for a method name that is not exactly one of :data:`METHODS`, and tell it."""
    for target, method in methods.items():
        if method not in METHODS:
            raise ValueError(f"unknown forecast method for {target}: {method!r}; known are {', '.join(METHODS)}")


def forecast_by_method(series: DataFrame, methods: dict[str, str], horizon: int = HORIZON) -> DataFrame:
    """Forecast each target by the method that ``methods`` names for it, rounded half-even to cents."""
    require_methods(methods)
    paths = [METHODS[method](series.where(F.col("target") == target), horizon=horizon) for target, method in methods.items()]
    found = paths[0]
    for path in paths[1:]:
        found = found.unionByName(path)
    return found.withColumn("forecast", money(round_half_even(F.col("forecast"), 2)))


def known_at_origins(series: DataFrame, horizon: int = HORIZON, min_weeks: int = MIN_FEATURE_ROWS + HISTORY_WEEKS) -> DataFrame:
    """Each series as it was known at every past week, with that week as ``origin``.

    An origin has at least ``min_weeks`` weeks up to and including it, and ``horizon`` weeks after
    it. The rows grow with the square of the weeks, which the calendar bounds.
    """
    weeks = Window.partitionBy("target")
    numbered = (series.withColumn("_number", F.row_number().over(weeks.orderBy("week")))
                .withColumn("_weeks", F.count("*").over(weeks)))
    origins = numbered.where((F.col("_number") >= min_weeks) & (F.col("_number") + horizon <= F.col("_weeks"))).select(
        "target", F.col("week").alias("origin"))
    return series.join(F.broadcast(origins), "target").where("week <= origin")


def forecast_ranges(series: DataFrame, past_errors: dict[str, DataFrame], lower: float = 0.1, upper: float = 0.9) -> DataFrame:
    """The baseline forecast with the range that its own past errors give it, one row per target and horizon.

    ``past_errors`` has, by method, ``target, horizon, error`` from every origin; the errors
    (actual less forecast) of one horizon are as many as there were origins.
    """
    error = F.col("error")
    base = past_errors["rolling_4_baseline"].groupBy("target", "horizon").agg(
        F.count("*").alias("origin_count"), F.avg(F.abs(error)).alias("baseline_mae"),
        F.percentile(error, lower).alias("_low"), F.percentile(error, upper).alias("_high"))
    boosted = past_errors["gradient_boosting"].groupBy("target", "horizon").agg(F.avg(F.abs(error)).alias("boosted_mae"))
    forecast = F.col("forecast").cast("double")
    return baseline_forecast(series).join(base, ["target", "horizon"]).join(boosted, ["target", "horizon"]).select(
        "target", "horizon", "week", "origin_count", "baseline_mae", "boosted_mae", forecast.alias("forecast"),
        F.greatest(forecast + F.col("_low"), F.lit(0.0)).alias("lower_80"),
        F.greatest(forecast + F.col("_high"), F.lit(0.0)).alias("upper_80"))
