"""Classification quality and collection-policy analysis of a risk score.

Every function takes scored rows with a ``score`` column and a 0/1 ``label`` column. Rows are
first reduced to one row per distinct score with its positive and negative counts; curves,
ranks and threshold sweeps run over that small table with bucketed running sums, never a
single-partition window over the scored rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.functions.columns import money, money_sum, ratio_or_zero, round_half_even
from tallyworks.functions.joins import with_lookup
from tallyworks.functions.ranking import cumulative_by_value, with_average_percent_rank, with_global_position

THRESHOLDS_PCT = list(range(20, 81, 5))
PORTFOLIO_FRACTIONS = ("0.05", "0.10", "0.20")
PRIORITY_THRESHOLD = 0.35


def _exact(score: Column) -> Column:
    """Scores compared as exact decimals (they are rounded to at most six places)."""
    return score.cast("decimal(20,10)")


def confusion_at(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp with positive when score >= threshold."""
    flag = _exact(F.col("score")) >= F.lit(threshold).cast("decimal(20,10)")
    pos = F.col("label") == 1
    return scored.agg(
        F.count_if(~flag & ~pos).cast("long").alias("tn"),
        F.count_if(flag & ~pos).cast("long").alias("fp"),
        F.count_if(~flag & pos).cast("long").alias("fn"),
        F.count_if(flag & pos).cast("long").alias("tp"))


def _prf(tp: Column, fp: Column, fn: Column):
    precision = ratio_or_zero(tp, tp + fp)
    recall = ratio_or_zero(tp, tp + fn)
    f1 = ratio_or_zero(F.lit(2.0) * precision * recall, precision + recall)
    return precision, recall, f1


def _per_score(scored: DataFrame, descending: bool) -> DataFrame:
    return cumulative_by_value(
        scored, F.col("score").cast("double"),
        {"pos": F.col("label").cast("long"), "neg": (F.lit(1) - F.col("label")).cast("long")},
        descending=descending)


def roc_auc(scored: DataFrame) -> DataFrame:
    """One row ``roc_auc``: rank-sum form, ties counting half; null when a class is absent."""
    per = _per_score(scored, descending=False)
    # Negatives strictly below this score, plus half the tied negatives, for each positive.
    wins = F.col("pos") * (F.col("neg_before") + F.col("neg") / F.lit(2.0))
    return per.agg(F.sum(wins).alias("_w"), F.max("pos_total").alias("_p"), F.max("neg_total").alias("_n")).select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0),
               F.col("_w") / (F.col("_p").cast("double") * F.col("_n").cast("double"))).alias("roc_auc"))


def average_precision(scored: DataFrame) -> DataFrame:
    """One row ``pr_auc``: sum over distinct scores, descending, of recall step x precision."""
    per = _per_score(scored, descending=True)
    tp = F.col("pos_before") + F.col("pos")
    fp = F.col("neg_before") + F.col("neg")
    step = F.try_divide(F.col("pos"), F.col("pos_total"))
    precision = tp / (tp + fp)
    return per.agg(F.sum(step * precision).alias("_ap"), F.max("pos_total").alias("_p"),
                   F.max("neg_total").alias("_n")).select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_ap")).alias("pr_auc"))


def classification_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Confusion counts, precision, recall, F1 at ``threshold``, ROC-AUC and average precision,
    ratios rounded half-even to 4 places."""
    conf = confusion_at(scored, threshold)
    p, r, f = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return (conf.crossJoin(roc_auc(scored)).crossJoin(average_precision(scored))
            .select("tn", "fp", "fn", "tp",
                    round_half_even(p, 4).alias("precision"), round_half_even(r, 4).alias("recall"),
                    round_half_even(f, 4).alias("f1"), round_half_even(F.col("roc_auc"), 4).alias("roc_auc"),
                    round_half_even(F.col("pr_auc"), 4).alias("pr_auc")))


SWEEP_COLUMNS = ["threshold", "flagged_invoices", "precision", "recall", "f1", "tp", "fp", "fn", "tn"]


def threshold_sweep(scored: DataFrame, thresholds_pct=THRESHOLDS_PCT) -> DataFrame:
    """Confusion counts and unrounded precision, recall, F1 at each threshold (in hundredths).

    Scores are first reduced per distinct value; the grid is a broadcast literal table.
    """
    per = (scored.groupBy(_exact(F.col("score")).alias("_s"))
           .agg(F.sum("label").cast("long").alias("_pos"),
                F.sum(F.lit(1) - F.col("label")).cast("long").alias("_neg")))
    grid = scored.sparkSession.createDataFrame([(t,) for t in thresholds_pct], "pct int")
    flag = F.col("_s") >= (F.col("pct").cast("decimal(20,10)") / F.lit(100))
    swept = (per.crossJoin(F.broadcast(grid)).groupBy("pct")
             .agg(F.sum(F.when(flag, F.col("_pos")).otherwise(0)).cast("long").alias("tp"),
                  F.sum(F.when(flag, F.col("_neg")).otherwise(0)).cast("long").alias("fp"),
                  F.sum(F.when(~flag, F.col("_pos")).otherwise(0)).cast("long").alias("fn"),
                  F.sum(F.when(~flag, F.col("_neg")).otherwise(0)).cast("long").alias("tn")))
    swept = F.broadcast(grid).join(swept, "pct", "left").fillna(0, ["tp", "fp", "fn", "tn"])
    p, r, f = _prf(F.col("tp"), F.col("fp"), F.col("fn"))
    return swept.select((F.col("pct") / F.lit(100.0)).alias("threshold"),
                        (F.col("tp") + F.col("fp")).alias("flagged_invoices"),
                        p.alias("precision"), r.alias("recall"), f.alias("f1"), "tp", "fp", "fn", "tn")


def operating_threshold(sweep: DataFrame, minimum_recall: float = 0.7) -> DataFrame:
    """The sweep row with the best precision among those meeting the recall floor (then F1,
    then the highest threshold); if none does, the highest recall (ties: lowest threshold).
    The sweep has one row per grid point, so ordering it is cheap."""
    meets = F.col("recall") >= F.lit(minimum_recall)
    ranked = sweep.withColumn("meets_floor", meets).orderBy(
        F.col("meets_floor").desc(),
        F.when(meets, F.col("precision")).desc_nulls_last(),
        F.when(meets, F.col("f1")).desc_nulls_last(),
        F.when(meets, F.col("threshold")).desc_nulls_last(),
        F.col("recall").desc(), F.col("threshold").asc()).limit(1)
    return ranked.select(
        "threshold", F.lit(minimum_recall).alias("minimum_recall"), "meets_floor",
        round_half_even(F.col("precision"), 4).alias("precision"),
        round_half_even(F.col("recall"), 4).alias("recall"),
        round_half_even(F.col("f1"), 4).alias("f1"),
        "flagged_invoices", "tp", "fp", "fn")


def risk_concentration(scored: DataFrame, fractions=PORTFOLIO_FRACTIONS) -> DataFrame:
    """Late invoices and value in the riskiest max(1, ceil(N x f)) rows, ordered by score
    descending then invoice id. Each row's global position comes from a range-partitioned
    numbering; each fraction is then one conditional aggregate."""
    pos = with_global_position(scored, [F.col("score").desc(), F.col("invoice_id").asc()], "_pos")
    n = scored.agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_late"),
                   money_sum("invoice_amount").alias("_value"))
    df = pos.crossJoin(F.broadcast(n))
    aggs = []
    for frac in fractions:
        key = frac.replace(".", "_")
        top = F.greatest(F.lit(1), F.ceil(F.col("_n").cast("decimal(20,0)") * F.lit(frac).cast("decimal(6,4)")))
        inside = F.col("_pos") <= top
        aggs += [F.max(top).alias(f"n_{key}"),
                 F.sum(F.when(inside, F.col("label")).otherwise(0)).alias(f"late_{key}"),
                 money_sum(F.when(inside, F.col("invoice_amount"))).alias(f"value_{key}")]
    row = df.agg(F.max("_n").alias("_n"), F.max("_late").alias("_late"), F.max("_value").alias("_value"), *aggs)
    parts = []
    for frac in fractions:
        key = frac.replace(".", "_")
        count, late, value = F.col(f"n_{key}"), F.col(f"late_{key}"), F.col(f"value_{key}")
        base_rate = ratio_or_zero(F.col("_late"), F.col("_n"))
        seg_rate = ratio_or_zero(late, count)
        parts.append(row.select(
            F.lit(float(frac)).alias("portfolio_fraction"),
            count.cast("long").alias("invoice_count"),
            late.cast("long").alias("late_invoices_captured"),
            ratio_or_zero(late, F.col("_late")).alias("late_capture_rate"),
            seg_rate.alias("segment_late_rate"),
            F.when(base_rate == 0, F.lit(0.0)).otherwise(seg_rate / base_rate).alias("lift_vs_average"),
            money(value).alias("invoice_value_reviewed"),
            ratio_or_zero(value, F.col("_value")).alias("portfolio_value_share")))
    return reduce(DataFrame.unionByName, parts)


REQUIRED_RISK_COLUMNS = ("invoice_id", "customer_id", "invoice_date", "selected_risk_probability")


def fact_collection_risk(predictions: DataFrame, threshold: float = PRIORITY_THRESHOLD) -> DataFrame:
    """Scored holdout invoices with priority flag at ``threshold`` and risk percentile."""
    missing = [c for c in REQUIRED_RISK_COLUMNS if c not in predictions.columns]
    if missing:
        raise ValueError(f"risk predictions lack required columns: {missing}")
    flag = _exact(F.col("selected_risk_probability")) >= F.lit(threshold).cast("decimal(20,10)")
    df = (predictions
          .withColumn("priority_threshold", F.lit(float(threshold)))
          .withColumn("collection_priority",
                      F.when(flag, F.lit("PRIORITY_REVIEW")).otherwise(F.lit("STANDARD"))))
    df = with_average_percent_rank(df, "selected_risk_probability", "_pct")
    return (df.withColumn("risk_percentile", round_half_even(F.col("_pct"), 6))
            .select("invoice_id", "customer_id", "invoice_date", "late_30_days", "invoice_amount",
                    "selected_risk_probability", "priority_threshold", "collection_priority",
                    "risk_percentile"))


def risk_histogram(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Rows per score bin [b/bins, (b+1)/bins); a score of exactly 1.0 joins the last bin."""
    b = F.least(F.floor(_exact(F.col("score")) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    counts = scored.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("invoice_count"), F.sum("label").cast("long").alias("late_count"))
    grid = scored.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (F.broadcast(grid).join(counts, "bin", "left").fillna(0, ["invoice_count", "late_count"])
            .select("bin", (F.col("bin") / F.lit(float(bins))).alias("bin_lower"),
                    ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_upper"),
                    F.col("invoice_count").cast("long"), F.col("late_count").cast("long")))


def risk_by_segment(scored: DataFrame, dimensions=("credit_rating", "industry", "customer_size"),
                    threshold: float = PRIORITY_THRESHOLD) -> DataFrame:
    """Mean score, priority count and actual late rate per value of each dimension."""
    flag = _exact(F.col("score")) >= F.lit(threshold).cast("decimal(20,10)")
    long = scored.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in dimensions])).alias("d"),
        "score", "label", flag.alias("_flag"))
    return (long.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("invoice_count"), F.avg("score").alias("average_risk"),
                 F.count_if("_flag").cast("long").alias("priority_count"),
                 F.avg(F.col("label").cast("double")).alias("actual_late_rate")))


def priority_worklist(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """PRIORITY_REVIEW invoices with the customer name, ranked riskiest first."""
    df = with_lookup(fact.where(F.col("collection_priority") == "PRIORITY_REVIEW"), customers.select("customer_id", "company_name"),
                     "customer_id", "invoice_id")
    ranked = with_global_position(df, [F.col("selected_risk_probability").desc(),
                                       F.col("invoice_amount").desc(), F.col("invoice_id").asc()],
                                  "worklist_rank")
    return ranked.select("invoice_id", "customer_id", "company_name", "invoice_amount",
                         "selected_risk_probability", "risk_percentile", "worklist_rank")


def collection_risk_measures(fact: DataFrame) -> DataFrame:
    """Priority count, mean risk and priority value per invoice year-month plus an all-rows total."""
    prio = F.col("collection_priority") == "PRIORITY_REVIEW"
    return (fact.withColumn("year_month", F.date_format("invoice_date", "yyyy-MM"))
            .rollup("year_month")
            .agg(F.count(F.lit(1)).alias("invoice_count"),
                 F.count_if(prio).cast("long").alias("priority_invoice_count"),
                 F.avg("selected_risk_probability").alias("average_risk_probability"),
                 money(F.sum(F.when(prio, F.col("invoice_amount")))).alias("priority_invoice_value")))

