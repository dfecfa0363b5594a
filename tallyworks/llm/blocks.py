"""Find out which hashed items recur across a corpus without shuffling one row per item.

Documents are dealt into blocks of consecutive ids, a few megabytes of text each. A block sends
its distinct items, sorted and packed, to shards that own ranges of the hash space; a shard
compares what all blocks sent and answers each block in the order it asked. An item that a third
of all documents holds costs a shard one entry for each block, never one for each document.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.words import tidied

BLOCK = "_block"
ORDER = "_order"
LAST_ID = 2**63 - 1
#: Ranges of ids that the driver looks at, whatever the size of the table.
RANGES = 1000


def pack(values: np.ndarray) -> bytes:
    """Sorted 64-bit values as byte planes of their differences, which compress well."""
    steps = np.diff(values, prepend=np.uint64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(packed, dtype=np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _runs_of_blocks(sizes: list[int], block_bytes: int) -> tuple[list[tuple[int, int]], int]:
    """First block of each range of ids and how many blocks it fills, and the number of all blocks.

    Small neighbouring ranges share a block, and a large one is cut into several.
    """
    runs, blocks, held = [], 0, 0
    for size in sizes:
        if blocks == 0 or held + size > block_bytes:
            parts = max(1, -(-size // block_bytes))
            runs.append((blocks, parts))
            blocks += parts
            held = size if parts == 1 else block_bytes
        else:
            runs.append((blocks - 1, 1))
            held += size
    return runs, blocks


def text_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> tuple[DataFrame, int]:
    """Add the block of each document, so that a smaller id never lies in a later block.

    Returns the documents, partitioned by block, and the number of blocks. Blocks hold about
    ``block_bytes`` of text: the driver sees the bytes of at most :data:`RANGES` ranges of ids,
    and larger ranges are cut at equal steps between their lowest and highest id. A null id
    counts as the largest one, and rows with one id share a block.
    """
    held = docs.withColumn(ORDER, F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)))
    size, cuts = held.agg(F.sum(F.octet_length(text_col)), F.percentile_approx(
        ORDER, [i / RANGES for i in range(1, RANGES)], 10 * RANGES)).first()
    if (size or 0) <= block_bytes:
        return held.withColumn(BLOCK, F.lit(0)).repartition(1, BLOCK), 1
    splits = [-math.inf, *sorted({float(c) for c in cuts}), math.inf]
    ranged = (Bucketizer(splits=splits, inputCol="_place", outputCol="_range")
              .transform(held.withColumn("_place", F.col(ORDER).cast("double"))).drop("_place"))
    ranges = sorted(ranged.groupBy("_range").agg(
        F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)), F.min(ORDER), F.max(ORDER)).collect())
    runs, blocks = _runs_of_blocks([row[1] for row in ranges], block_bytes)
    table = docs.sparkSession.createDataFrame(
        [(row[0], first, parts, row[2], (row[3] - row[2] + 1) / parts) for row, (first, parts) in zip(ranges, runs)],
        "_range double, _first int, _parts int, _lowest long, _step double")
    within = F.least(F.floor((F.col(ORDER).cast("double") - F.col("_lowest")) / F.col("_step")), F.col("_parts") - 1)
    dealt = ranged.join(F.broadcast(table), "_range").withColumn(BLOCK, (F.col("_first") + within).cast("int"))
    return dealt.select(*held.columns, BLOCK).repartition(blocks, BLOCK), blocks


def ask(dealt: DataFrame, blocks: int, items: Callable[[pa.Table], np.ndarray],
        answer: Callable[[np.ndarray, np.ndarray], np.ndarray], shards: int) -> DataFrame:
    """For each block, one answer for each of its distinct items.

    ``items`` maps a block's documents to sorted distinct 64-bit values. ``answer`` gets all
    values that one shard was sent, by ascending block, and the position at which each block's
    values begin; it returns a ``uint8`` for each value. The result has one row for each block
    and shard: :func:`answers_of` puts a block's answers back in the order of its items.
    """
    bits = max(0, math.ceil(math.log2(max(1, shards))))
    edges = np.arange(1, 2**bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, dtype=np.uint64)

    def send(table: pa.Table) -> pa.Table:
        values = items(table)
        parts = np.split(values, np.searchsorted(values, edges))
        kept = [(shard, pack(part)) for shard, part in enumerate(parts) if len(part)]
        return pa.table({BLOCK: pa.array([table[BLOCK][0].as_py()] * len(kept), pa.int32()),
                         "shard": pa.array([shard for shard, _ in kept], pa.int32()),
                         "packed": pa.array([packed for _, packed in kept], pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by(BLOCK)
        parts = [unpack(packed.as_buffer()) for packed in table["packed"].combine_chunks()]
        begins = np.cumsum([0, *map(len, parts)])
        found = answer(np.concatenate(parts), begins[:-1])
        packed = [found[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])]
        return table.set_column(table.schema.get_field_index("packed"), "packed", pa.array(packed, pa.binary()))

    schema = f"{BLOCK} int, shard int, packed binary"
    asked = dealt.groupBy(BLOCK).applyInArrow(lambda table: tidied(send(table)), schema)
    return asked.repartition(2**bits, "shard").groupBy("shard").applyInArrow(
        lambda table: tidied(compare(table)), schema)


def answers_of(table: pa.Table) -> np.ndarray:
    if not table.num_rows:
        return np.zeros(0, dtype=np.uint8)
    rows = table.sort_by("shard")["packed"].combine_chunks()
    return np.concatenate([np.frombuffer(packed.as_buffer(), dtype=np.uint8) for packed in rows])
