"""Global ranks, positions and exact quantiles without a single-partition window.

A window with no ``partitionBy`` moves every row into one task. These helpers instead:

1. collapse the input to its distinct values with their tie counts (a partial aggregate),
2. cut the value range into buckets at approximate quantiles of those values (a sketch of
   bounded size; the bucket edges only steer the work, they never change a result),
3. total each bucket, prefix-sum that small table and broadcast the offsets,
4. run the ordered window inside each bucket only.

Every value keeps all its tied rows in one bucket and the counts are exact, so ranks and
quantiles are exact. Ranks join back to rows by value; the few values that hold a large share of
the rows are looked up in a small broadcast table, and their rows stay spread over all tasks.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.session import materialize

DEFAULT_BUCKETS = None
#: A value that holds more than this part of all rows is looked up by broadcast; there are at most 1,000.
FREQUENT = 0.001


def bucket_count(spark) -> int:
    """Value buckets per ranking: four per shuffle partition, so bucket size follows the data."""
    return max(64, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))


def _bucketed_counts(df: DataFrame, value: Column, n_buckets: int | None,
                     sums: dict[str, Column] | None = None, keys: tuple[str, ...] = ()) -> DataFrame:
    """Distinct non-null values ``_v`` (per group of ``keys``) with tie counts ``_c``, bucket
    ``_b`` and positions.

    ``_start`` is the 0-based position of the value's first row in ascending order within its
    group and ``_n`` the number of non-null rows of the group. For each entry of ``sums`` the
    value's own total is kept under that name, the total over all smaller values under
    ``<name>_before`` and the group total under ``<name>_total``. Group keys must not be null.
    """
    sums = sums or {}
    keys = tuple(keys)
    n_buckets = n_buckets or bucket_count(df.sparkSession)
    vals = (df.select(*keys, value.alias("_v"), *[c.alias(k) for k, c in sums.items()])
            .where(F.col("_v").isNotNull())
            .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"), *[F.sum(k).alias(k) for k in sums]))
    vals = materialize(vals)
    probs = [i / n_buckets for i in range(1, n_buckets)]
    edges = vals.agg(F.percentile_approx("_v", probs, max(1000, 20 * n_buckets))).first()[0] or []
    # Merging sketch buffers can depend on the order tasks finish, so the edges are fetched once (at
    # most one for each bucket) and the totals and ranks below agree on every value's bucket. It is
    # found by binary search.
    splits = [-math.inf, *sorted({float(edge) for edge in edges}), math.inf]
    if len(splits) > 2:
        vals = Bucketizer(splits=splits, inputCol="_place", outputCol="_b", handleInvalid="keep").transform(
            vals.withColumn("_place", F.col("_v").cast("double"))).drop("_place")
    else:
        vals = vals.withColumn("_b", F.lit(0.0))
    vals = vals.withColumn("_b", F.col("_b").cast("int"))
    names = ["_c", *sums]
    totals = vals.groupBy(*keys, "_b").agg(*[F.sum(k).alias(f"{k}_bt") for k in names])
    # One row per group and bucket: windows over at most n_buckets rows per group.
    group = Window.partitionBy(*keys)
    before = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals
    for k in names:
        offsets = (offsets
                   .withColumn(f"{k}_off", F.coalesce(F.sum(f"{k}_bt").over(before), F.lit(0)))
                   .withColumn(f"{k}_total", F.sum(f"{k}_bt").over(group)))
    offsets = offsets.drop(*[f"{k}_bt" for k in names]).withColumnRenamed("_c_total", "_n")
    if not keys:
        offsets = F.broadcast(offsets)
    within = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    out = vals.join(offsets, [*keys, "_b"]).withColumn(
        "_start", F.col("_c_off") + F.coalesce(F.sum("_c").over(within), F.lit(0)))
    for k in sums:
        out = out.withColumn(f"{k}_before", F.col(f"{k}_off") + F.coalesce(F.sum(k).over(within), F.lit(0)))
    return out.drop(*[f"{k}_off" for k in names])


def cumulative_by_value(df: DataFrame, value: Column | str, sums: dict[str, Column],
                        descending: bool = False, n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Per distinct value ``value``: its row count ``_c``, each sum, and exclusive running sums
    ``<name>_before`` over the values that come earlier (larger ones when ``descending``),
    plus ``<name>_total`` and ``_n``."""
    value = F.col(value) if isinstance(value, str) else value
    key = -value if descending else value
    out = _bucketed_counts(df, key, n_buckets, sums)
    return out.withColumn("value", -F.col("_v") if descending else F.col("_v"))


def value_ranks(df: DataFrame, value: Column | str, n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Distinct values ``_v`` with their rows ``_c``, average-tie rank ``_rank`` (1-based) and the count ``_n`` of all."""
    value = F.col(value) if isinstance(value, str) else value
    counts = _bucketed_counts(df, value, n_buckets)
    return counts.select(
        "_v",
        (F.col("_start") + (F.col("_c") + F.lit(1)) / F.lit(2.0)).alias("_rank"),
        "_n", "_c",
    )


def with_average_percent_rank(df: DataFrame, value_col: str, out_col: str,
                              n_buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``out_col`` = ascending rank of ``value_col`` (ties averaged) / non-null count.

    Null values get a null percentile.
    """
    ranks = materialize(value_ranks(df, value_col, n_buckets).select(
        "_v", (F.col("_rank") / F.col("_n")).alias("_share"), (F.col("_c") > F.col("_n") * FREQUENT).alias("_frequent"), F.lit(0).alias("_part")))
    frequent = ranks.where("_frequent").select(F.col("_v").alias("_fv"), F.col("_share").alias("_fshare"))
    # The part is read from what was written: Spark drops a constant from the keys that rows are dealt by.
    others = ranks.where("not _frequent").select("_v", "_share", "_part")
    # Rows that need no second look-up, nulls too, are dealt by all their columns instead of by value.
    settled = F.col("_fv").isNotNull() | F.col(value_col).isNull()
    part = F.when(settled, F.lit(1) + F.pmod(F.xxhash64(*df.columns), F.lit(1 << 20)).cast("int")).otherwise(F.lit(0))
    return (df.join(F.broadcast(frequent), F.col(value_col) == F.col("_fv"), "left").withColumn("_dealt", part)
            .join(others, (F.col(value_col) == F.col("_v")) & (F.col("_dealt") == F.col("_part")), "left")
            .withColumn(out_col, F.coalesce("_fshare", "_share"))
            .drop("_v", "_fv", "_share", "_fshare", "_part", "_dealt"))


def exact_quantile(df: DataFrame, value: Column | str, q: float,
                   n_buckets: int | None = DEFAULT_BUCKETS, alias: str = "quantile",
                   keys: tuple[str, ...] = ()) -> DataFrame:
    """The ``q`` quantile of the non-null values (one row, or one row per group of ``keys``),
    interpolated linearly between the order statistics around position ``q * (N - 1)`` (the
    mean of the two middle values for the median of an even count). Null when there are no
    values. Only distinct values per group are shuffled and no task holds more than a bucket.
    """
    value = F.col(value) if isinstance(value, str) else value
    keys = tuple(keys)
    counts = _bucketed_counts(df, value.cast("double"), n_buckets, keys=keys)
    pos = F.lit(float(q)) * (F.col("_n") - F.lit(1))
    lo, hi = F.floor(pos), F.ceil(pos)
    end = F.col("_start") + F.col("_c")
    hits = counts.where(((F.col("_start") <= lo) & (lo < end)) | ((F.col("_start") <= hi) & (hi < end)))
    aggs = [F.max(F.when((F.col("_start") <= lo) & (lo < end), F.col("_v"))).alias("_lo"),
            F.max(F.when((F.col("_start") <= hi) & (hi < end), F.col("_v"))).alias("_hi"),
            F.max(pos - lo).alias("_t")]
    parts = hits.groupBy(*keys).agg(*aggs) if keys else counts.agg(*aggs)
    a, b, t = F.col("_lo"), F.col("_hi"), F.col("_t")
    # Same interpolation as NumPy's linear method, so results agree to the last bit.
    lerp = F.when(t >= 0.5, b - (b - a) * (F.lit(1.0) - t)).otherwise(a + (b - a) * t)
    return parts.select(*keys, F.when(a.isNull(), F.lit(None).cast("double")).otherwise(lerp).alias(alias))


def with_global_position(df: DataFrame, order_cols: list[Column], out_col: str,
                         n_parts: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row in the total order ``order_cols``.

    The order must be total (end it with a unique key). Rows are range-partitioned on the
    order, sorted inside each partition, and numbered with a per-partition offset taken from
    a small prefix sum, so no task holds more than its range.
    """
    spark = df.sparkSession
    if n_parts is None:
        n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # Range bounds come from a sample seeded per execution, so the numbering is written once and
    # both uses below read the same partition assignment.
    ranged = materialize(ranged.withColumn("_row", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_size").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_size")
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(out_col, (F.col("_off") + F.col("_row") + F.lit(1)).cast("long"))
            .drop("_pid", "_mid", "_row", "_off"))


def with_running_totals(df: DataFrame, group_col: str, order_cols: list[str], sums: dict[str, Column],
                        n_parts: int | None = None) -> DataFrame:
    """Add ``rows_before`` and ``<name>_before``: the count and sums over the earlier rows of the
    same ``group_col`` value, in ``order_cols`` order (which must make the order total).

    Rows are range-partitioned on (group, order), so a group holding a third of all rows is cut
    into many partitions like any other range. Running sums run inside each partition and group.
    Groups that reach over a border, at most one for each border, add what they hold in earlier
    partitions; this is a small table, so rows are never gathered by group. Rows whose group is null
    are left out.
    """
    spark = df.sparkSession
    order = [group_col, *order_cols]
    if n_parts is None:
        n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = df.where(F.col(group_col).isNotNull())
    for name, col in sums.items():
        base = base.withColumn(f"_s_{name}", col)
    base = materialize(base)
    # Range bounds come from a sample seeded per execution, so the partition assignment is
    # written once and every use below reads the same one.
    ranged = materialize(base.repartitionByRange(n_parts, *order).withColumn("_pid", F.spark_partition_id()))
    # A group that continues from an earlier partition is the lowest one of its own.
    cut = ranged.groupBy("_pid").agg(F.min(group_col).alias(group_col)).select(group_col).distinct()
    held = (ranged.join(F.broadcast(cut), group_col, "left_semi").groupBy("_pid", group_col)
            .agg(F.count(F.lit(1)).alias("_n"), *[F.sum(f"_s_{n}").alias(f"_t_{n}") for n in sums]))
    earlier = Window.partitionBy(group_col).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = held.select("_pid", group_col, F.sum("_n").over(earlier).alias("_carried"),
                          *[F.sum(f"_t_{n}").over(earlier).alias(f"_carried_{n}") for n in sums])
    within = Window.partitionBy("_pid", group_col).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)

    def before(value: Column, carried_sum: str) -> Column:
        return F.coalesce(value, F.lit(0)) + F.coalesce(carried_sum, F.lit(0))

    out = (ranged.withColumn("_n_in", F.count(F.lit(1)).over(within))
           .withColumns({f"_in_{n}": F.sum(f"_s_{n}").over(within) for n in sums})
           .join(F.broadcast(carried), ["_pid", group_col], "left")
           .withColumn("rows_before", before(F.col("_n_in"), "_carried").cast("long"))
           .withColumns({f"{n}_before": before(F.col(f"_in_{n}"), f"_carried_{n}") for n in sums}))
    return out.drop("_pid", "_n_in", "_carried", *[f"{part}_{n}" for n in sums for part in ("_s", "_in", "_carried")])
