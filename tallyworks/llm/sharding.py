"""Deal documents into shards of nearly equal bytes, with equal texts in the same shard.

Texts are ordered by hash and their sizes summed in a fixed number of cells, so a cell holds whole
groups of equal texts. A binary search finds the smallest capacity with which the cells, taken in
order, fit the shards; the shards are then cut at even loads within that capacity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyworks.session import materialize

SHARDS = 40
#: Upper bits of the text hash that name a cell; 2**15 cells fit one row.
CELL_BITS = 15
#: Parts in which the rows of a shard are numbered side by side.
SLOT_PARTS = 1024


def _shards_needed(sizes: Column, capacity: Column) -> Column:
    start = F.struct(F.lit(1).alias("shards"), F.lit(0).cast("long").alias("load"))
    return F.aggregate(sizes, start, lambda a, x: F.when(
        a.load + x <= capacity, F.struct(a.shards.alias("shards"), (a.load + x).alias("load"))).otherwise(
        F.struct((a.shards + 1).alias("shards"), x.alias("load"))), lambda a: a.shards)


def smallest_capacity(sizes: Column, shards: int) -> Column:
    """Least capacity with which ``shards`` runs of the ordered sizes hold them all."""
    total = F.aggregate(sizes, F.lit(0).cast("long"), lambda a, x: a + x)
    bounds = F.struct(F.array_max(sizes).alias("low"), total.alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), bounds, lambda a, _: F.when(a.low >= a.high, a).otherwise(
        F.transform(F.array(F.floor((a.low + a.high) / 2).cast("long")), lambda middle: F.when(
            _shards_needed(sizes, middle) <= shards, F.struct(a.low.alias("low"), middle.alias("high"))).otherwise(
            F.struct((middle + 1).alias("low"), a.high.alias("high"))))[0]), lambda a: a.high)


def cut_evenly(sizes: Column, shards: int, capacity: Column) -> Column:
    """Shard of each size, in order: loads near the mean of what is left, none over the capacity."""
    zero = F.lit(0).cast("long")
    # ends[k]: how many of the last sizes the last k + 1 shards can hold.
    ends = F.aggregate(F.reverse(sizes), F.struct(zero.alias("load"), F.lit(0).alias("taken"), F.array().cast("array<int>").alias("ends")),
                       lambda a, x: F.when(a.load + x <= capacity, F.struct(
                           (a.load + x).alias("load"), (a.taken + 1).alias("taken"), a.ends.alias("ends"))).otherwise(
                           F.struct(x.alias("load"), (a.taken + 1).alias("taken"), F.array_append(a.ends, a.taken).alias("ends"))),
                       lambda a: F.array_append(a.ends, a.taken))
    total = F.aggregate(sizes, zero, lambda a, x: a + x)
    start = F.struct(F.lit(0).alias("shard"), zero.alias("load"), total.alias("left"), F.lit(0).alias("place"),
                     F.array().cast("array<int>").alias("cuts"))

    def step(a: Column, x: Column, ends: Column) -> Column:
        rest = F.size(sizes) - a.place
        after = F.lit(shards - 1) - a.shard
        fits = (after > 0) & (rest <= F.coalesce(F.get(ends, after - 1), F.size(sizes)))
        full = (a.load > 0) & ((a.load + x > capacity) | (fits & ((a.load + x / 2) * (after + 1) > a.left)))
        return F.when(full, F.struct((a.shard + 1).alias("shard"), x.alias("load"), (a.left - a.load).alias("left"),
                                     (a.place + 1).alias("place"), F.array_append(a.cuts, a.place).alias("cuts"))).otherwise(
            F.struct(a.shard.alias("shard"), (a.load + x).alias("load"), a.left.alias("left"),
                     (a.place + 1).alias("place"), a.cuts.alias("cuts")))

    return F.transform(F.array(ends), lambda e: F.aggregate(sizes, start, lambda a, x: step(a, x, e), lambda a: a.cuts))[0]


def deal_into_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 bytes plus 16; a null text counts as an empty one. Equal texts
    share a shard, so one text that fills more than a shard's share makes that shard larger.
    Slots of a shard run from 0 without a gap. Repeated rows each get a slot of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    code = F.xxhash64(text)
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.shiftrightunsigned(code, 64 - CELL_BITS).cast("int").alias("cell"),
        F.pmod(F.xxhash64(F.col(id_col), code), F.lit(SLOT_PARTS)).cast("int").alias("part")))
    cells = rows.groupBy("cell").agg(F.sum("size").alias("size"))
    line = (cells.groupBy().agg(F.sort_array(F.collect_list(F.struct("cell", "size"))).alias("cells"))
            .select(F.col("cells.cell").alias("cell"), F.col("cells.size").alias("sizes")))
    line = materialize(line.where(F.size("sizes") > 0).withColumn("capacity", smallest_capacity(F.col("sizes"), shards)))
    cuts = materialize(line.select("cell", cut_evenly(F.col("sizes"), shards, F.col("capacity")).alias("cuts")))
    placed = cuts.select("cuts", F.posexplode("cell").alias("place", "cell")).select(
        "cell", F.size(F.filter("cuts", lambda cut: cut <= F.col("place"))).alias("shard"))
    dealt = rows.join(F.broadcast(placed), "cell")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (dealt.withColumn("number", F.row_number().over(inside)).join(F.broadcast(offsets), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    dealt = deal_into_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
