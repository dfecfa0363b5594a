"""Reject low-quality documents by rules whose cutoffs carry a statistical guarantee.

Every rule rejects documents with too large a share of something: symbols, repeated lines or
repeated phrases. The cutoffs are chosen on labelled documents. They are lowered step by step in an
order fixed beforehand, as long as an exact binomial test shows that all rules together hardly ever
reject a good document. A fixed order needs no correction for the number of steps; only the strata
and the orders tried in each share one error probability (Bonferroni).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.session import materialize

GAP = r"[\x20\x09-\x0D]+"
#: Rule: its share of a document, as (part, whole).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
CUTOFFS = tuple(round(0.02 * step, 2) for step in range(1, 31))
#: Good documents of a stratum that all rules together may reject, and the risk of being wrong.
FALSE_REJECTIONS = 0.02
RISK = 0.05


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts of words, lines, symbols and repetitions over whole texts; a null text has none.

    ``n_repeat_words`` counts the words in three-word windows that occur twice or more,
    ``n_dup_lines`` the lines with a word that equal an earlier one, ``n_lines`` those with a word.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.withColumn("_words", F.filter(F.split(text, GAP), lambda w: w != "")).withColumn(
        "_lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    counted = words.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(F.size("_words") >= 3, F.transform(
            F.sequence(F.lit(0), F.size("_words") - 3),
            lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))),
    }).drop("_words", "_lines")
    # Sorted by hash, equal windows are neighbours; most texts have none and skip the sort.
    ranked = counted.withColumn("_ranked", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))).drop("_windows")
    twice = F.filter("_ranked", lambda x, i: (x.w == F.get("_ranked", i - 1).w) | (x.w == F.get("_ranked", i + 1).w))
    places = F.sort_array(F.transform(twice, lambda x: x.i))
    covered = F.aggregate(places, F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")), lambda a, i: F.struct(
        (i + 3).alias("upto"), (a.n + i + 3 - F.greatest(a.upto, i)).alias("n")), lambda a: a.n)
    return ranked.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_ranked")


def _share(rule: str) -> Column:
    part, whole = (F.col(name) for name in RULES[rule])
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def at_most(successes: Column, trials: Column, probability: float) -> Column:
    """Exact chance that a binomial count is no larger than ``successes``, summed in logarithms."""
    first = F.struct((trials * F.log1p(F.lit(-probability))).alias("term"), F.lit(0.0).alias("total"))
    odds = F.log(F.lit(probability / (1 - probability)))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), successes), first, lambda a, i: F.struct(
        (a.term + F.log((trials - i) / (i + 1)) + odds).alias("term"), (a.total + F.exp(a.term)).alias("total")),
        lambda a: a.total)


def strata_alone(labelled: DataFrame, stratum: str, good: str, false_rejections: float = FALSE_REJECTIONS,
                 risk: float = RISK) -> list[str]:
    """Strata with enough good documents for cutoffs of their own, while one more test is left for all others."""
    def fewest(strata: int) -> float:
        return math.log(risk / (strata * len(RULES))) / math.log1p(-false_rejections)

    sizes = labelled.where(good).groupBy(stratum).count().where(F.col("count") >= fewest(1)).collect()
    sizes.sort(key=lambda row: (-row["count"], row[stratum]))
    return [row[stratum] for place, row in enumerate(sizes) if row["count"] >= fewest(place + 2)]


def safe_cutoffs(measured: DataFrame, stratum: str, good: str, false_rejections: float = FALSE_REJECTIONS,
                 risk: float = RISK) -> DataFrame:
    """Lowest safe cutoffs in each stratum: ``stratum`` and one column for each rule.

    ``measured`` holds labelled documents with their measures; ``good`` is a boolean column. With
    probability ``1 - risk``, the rules together reject no more than ``false_rejections`` of the
    good documents of any stratum. Each rule leads one order: its cutoff is lowered to the end
    first, then those of the others in step. The order that catches most of the documents that are
    not good decides. A cutoff is null where the labelled documents do not show it to be safe.
    """
    steps, cutoffs = len(CUTOFFS), F.array(*map(F.lit, CUTOFFS))
    shares = measured.select(stratum, F.col(good).alias("good"), *(
        F.size(F.filter(cutoffs, lambda c: _share(rule) > c)).alias(rule) for rule in RULES))

    def first_rejected(leader: str) -> Column:
        others = F.greatest(*(F.col(rule) for rule in RULES if rule != leader))
        return F.when(F.col(leader) > 0, steps - F.col(leader)).otherwise(2 * steps - others)

    orders = F.explode(F.array(*(F.struct(F.lit(rule).alias("leader"), first_rejected(rule).alias("step")) for rule in RULES)))
    counts = shares.select(stratum, "good", orders.alias("at")).groupBy(stratum, "at.leader", "at.step").agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    order = Window.partitionBy(stratum, "leader")
    tested = counts.select(stratum, "leader", "step", F.sum("good").over(order).alias("n"),
                           F.sum("good").over(order.orderBy("step")).alias("k"), F.sum("bad").over(order.orderBy("step")).alias("caught"))
    strata = measured.where(good).select(stratum).distinct().select((F.greatest(F.count("*"), F.lit(1)) * len(RULES)).alias("tests"))
    allowed = F.lit(risk) / F.col("tests")
    safe = F.when(F.col("k") < F.col("n") * false_rejections, at_most(F.col("k"), F.col("n"), false_rejections) <= allowed).otherwise(False)
    enough = F.col("n") * math.log1p(-false_rejections) <= F.log(allowed)
    ends = tested.crossJoin(F.broadcast(strata)).withColumns({"safe": safe, "enough": enough}).groupBy(stratum, "leader").agg(
        F.when(F.first("enough"), F.coalesce(F.min(F.when(~F.col("safe"), F.col("step"))), F.lit(2 * steps))).otherwise(0).alias("end"),
        F.coalesce(F.max(F.when(F.col("safe"), F.col("caught"))), F.lit(0)).alias("caught"))
    best = ends.groupBy(stratum).agg(F.max(F.struct("caught", "end", "leader")).alias("best"))
    return best.select(stratum, *(
        F.get(cutoffs, F.when(F.col("best.leader") == rule, steps - F.least("best.end", F.lit(steps))).otherwise(2 * steps - F.col("best.end"))).alias(rule)
        for rule in RULES))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        stratum_col: str = "lang") -> DataFrame:
    """Measures of every document, and whether it is kept.

    ``labels`` has the id and ``quality`` (1 for good); of several labels of one document, the
    best counts, and null labels are ignored. A document fails the base rules (``base_failed``)
    with fewer than 50 words, or if repeated phrases cover over half of them. The others are
    judged by the cutoffs of their stratum; a null stratum is one of its own. Strata with too few
    labels share cutoffs that are safe for all of them taken together; if even these labels are too
    few, no further document of theirs is rejected. A null text fails as an empty one.
    """
    measured = text_measures(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"),
                                         F.coalesce(F.col(stratum_col).cast("string"), F.lit("")).alias("stratum"))).drop("text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = materialize(measured.withColumn("base_failed", failed))
    known = labels.where("quality is not null").groupBy(F.col(id_col).alias("doc_id")).agg((F.max("quality") == 1).alias("good"))
    labelled = measured.where("not base_failed").join(known, "doc_id")
    group = F.when(F.col("stratum").isin(strata_alone(labelled, "stratum", "good")), F.col("stratum"))
    cutoffs = safe_cutoffs(labelled.withColumn("group", group), "group", "good").alias("cutoffs")
    over = [F.coalesce(_share(rule) > F.col(f"cutoffs.{rule}"), F.lit(False)) for rule in RULES]
    within = ~(over[0] | over[1] | over[2])
    return measured.join(cutoffs, group.eqNullSafe(F.col("cutoffs.group")), "left").select(
        *measured.columns, (~F.col("base_failed") & within).alias("kept"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    judged = apply_quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                 spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")
