"""Global ranks, quantiles and positions against brute-force answers on small made-up inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

import pytest

from tallyworks.functions.columns import round_half_even
from tallyworks.functions.ranking import (
    cumulative_by_value, exact_quantile, with_average_percent_rank, with_global_position,
    with_running_totals,
)


def _values(spark, values):
    # Made-up values with heavy ties, a null, a negative and a zero.
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")


VALUES = [0.0] * 40 + [1.5, 2.5, 2.5, 3.0, -1.0, None, 7.25, 7.25, 7.25, 100.0] + [float(x) for x in np.linspace(0, 5, 37)]


def test_average_percent_rank_matches_pandas(spark):
    df = with_average_percent_rank(_values(spark, VALUES), "v", "pct", n_buckets=5)
    got = {r.id: r.pct for r in df.collect()}
    s = pd.Series(VALUES, dtype="float64")
    expected = s.rank(method="average") / s.notna().sum()
    for i, e in expected.items():
        if np.isnan(e):
            assert got[i] is None
        else:
            assert abs(got[i] - e) < 1e-12


def test_exact_quantile_matches_numpy(spark):
    clean = [v for v in VALUES if v is not None]
    for q in (0.0, 0.5, 0.99, 1.0, 0.37):
        got = exact_quantile(_values(spark, VALUES), "v", q, n_buckets=7).first()[0]
        assert got == np.quantile(np.array(clean), q)


def test_exact_quantile_of_nothing_is_null(spark):
    assert exact_quantile(_values(spark, [None, None]), "v", 0.5).first()[0] is None


def test_global_position_is_a_permutation_in_order(spark):
    df = _values(spark, VALUES)
    pos = with_global_position(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], "pos", n_parts=4)
    got = sorted((r.pos, r.id) for r in pos.collect())
    pdf = pd.DataFrame({"id": range(len(VALUES)), "v": VALUES})
    expected = pdf.sort_values(["v", "id"], ascending=[False, True], na_position="last")["id"].tolist()
    assert [p for p, _ in got] == list(range(1, len(VALUES) + 1))
    assert [i for _, i in got] == expected


def test_cumulative_by_value_descending(spark):
    df = _values(spark, VALUES).where(F.col("v").isNotNull()).withColumn("one", F.lit(1))
    per = cumulative_by_value(df, "v", {"w": F.col("one")}, descending=True, n_buckets=3)
    for r in per.collect():
        larger = sum(1 for v in VALUES if v is not None and v > r.value)
        assert r.w_before == larger
        assert r.w == sum(1 for v in VALUES if v == r.value)


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (0.125,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 2)).collect()]
    assert got == [round(1.015, 2), round(2.5, 2), round(0.125, 2), round(-0.125, 2)]


def test_running_totals_split_a_hot_group(spark):
    # Made-up invoices: one customer holds most rows, so the range cut splits it across parts.
    rows = [("HOT", i // 3, f"I{i:04d}", i % 2) for i in range(300)]
    rows += [(f"C{i % 7}", i % 5, f"J{i:04d}", (i // 2) % 2) for i in range(70)]
    df = spark.createDataFrame(rows, "customer_id string, day int, invoice_id string, late int")
    got = with_running_totals(df, "customer_id", ["day", "invoice_id"], {"late": F.col("late")}, n_parts=6)
    got = {r.invoice_id: (r.rows_before, r.late_before) for r in got.collect()}
    pdf = pd.DataFrame(rows, columns=["customer_id", "day", "invoice_id", "late"]).sort_values(
        ["customer_id", "day", "invoice_id"])
    pdf["rows_before"] = pdf.groupby("customer_id").cumcount()
    pdf["late_before"] = pdf.groupby("customer_id")["late"].cumsum() - pdf["late"]
    for r in pdf.itertuples():
        assert got[r.invoice_id] == (r.rows_before, r.late_before)


def test_running_totals_keep_a_hot_group_in_several_tasks(spark):
    # Made-up entries whose sums also fall; rows without a customer have no history.
    rows = [("HOT", i, 5 if i % 3 else -9) for i in range(600)] + [(f"C{i % 7}", i, i % 4 - 2) for i in range(70)] + [(None, 1, 1)]
    df = spark.createDataFrame(rows, "customer_id string, day int, amount int")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = (with_running_totals(df, "customer_id", ["day"], {"amount": F.col("amount")}, n_parts=6)
               .withColumn("task", F.spark_partition_id()).collect())
    finally:
        spark.conf.set(limit, before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r.task for r in got if r.customer_id == "HOT"}) > 1
    held: dict[str, list[int]] = {}
    want = []
    for customer, day, amount in sorted(row for row in rows if row[0]):
        earlier = held.setdefault(customer, [])
        want.append((customer, day, len(earlier), sum(earlier)))
        earlier.append(amount)
    assert sorted((r.customer_id, r.day, r.rows_before, r.amount_before) for r in got) == want


def test_rows_of_a_frequent_value_stay_spread(spark):
    # Made-up values: half of the rows hold the same one.
    df = spark.range(4000).select("id", F.when(F.col("id") % 2 == 0, 0.0).otherwise(F.col("id").cast("double")).alias("v"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for key, value in zip(before, ("-1", "false")):
            spark.conf.set(key, value)
        ranked = with_average_percent_rank(df, "v", "pct")
        sizes = [r[0] for r in ranked.where("v = 0").groupBy(F.spark_partition_id()).count().select("count").collect()]
        assert sum(sizes) == 2000 and max(sizes) < 1000
        assert ranked.where("v = 0").select("pct").distinct().collect() == [(2001 / 2 / 4000,)]
        assert ranked.where("v = 3999").first().pct == 1.0
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
