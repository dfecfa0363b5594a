"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that the rows of one key are dealt to; the lookup table is sent that many times.
LOOKUP_COPIES = 8


def with_lookup(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, copies: int = LOOKUP_COPIES) -> DataFrame:
    """Left-join ``lookup``, which has one row for each ``key``, onto a much larger table.

    Rows are dealt by their key and a part of the hash of ``spread_by``, so that neither one large
    account nor the rows without a key end up in a single task. One copy is enough for rows that are
    already summed by key. A small lookup is still broadcast.
    Spark plans with the size of a product for a cross join, so it counts the copies before it decides
    to broadcast; it takes exploded rows for as large as the table they come from.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(copies)).cast("int")
    parts = rows.sparkSession.range(copies).select(F.col("id").cast("int").alias("_part"))
    return rows.withColumn("_part", part).join(lookup.crossJoin(F.broadcast(parts)), [key, "_part"], "left").drop("_part")
