"""Sum counts of 64-bit items over a whole corpus and look the sums up, without a row for each item.

Documents are dealt into blocks of a few megabytes. A block packs its distinct items, with their
counts, into one row for each shard, and a shard owns a range of the items. Blocks are summed in
groups, and the groups again, so no task ever reads more than a bounded number of them; the looking
up is dealt into rooms of a bounded number of blocks in the same way.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.blocks import BLOCK, pack, unpack

#: Blocks whose counts, or questions, one task takes together.
FAN_IN = 64
SHARD_BYTES = 16 << 20
MOST_SHARD_BITS = 12


def hashed_blocks(docs: DataFrame, id_col: str, text_col: str, block_bytes: int) -> tuple[DataFrame, int]:
    """Deal documents into blocks of about ``block_bytes`` of text by a hash of id and text."""
    blocks = max(1, math.ceil((docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0) / block_bytes))
    block = F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).cast("int")
    return docs.withColumn(BLOCK, block).repartition(blocks, BLOCK), blocks


def shard_bits(blocks: int, block_bytes: int) -> int:
    """How many upper bits of an item tell its shard."""
    return min(MOST_SHARD_BITS, max(0, math.ceil(math.log2(max(1, blocks * block_bytes / SHARD_BYTES)))))


def planes(values: np.ndarray) -> bytes:
    """Numbers of one type as byte planes, which compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def from_planes(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, dtype=np.uint8).reshape(size, -1).T).view(kind).ravel()


def summed(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, with the sum of their counts."""
    if not len(values):
        return values, counts
    order = np.argsort(values, kind="stable")
    values = values[order]
    start = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[start], np.add.reduceat(counts[order], start)


def counted_items(dealt: DataFrame, bits: int, items: Callable[[pa.Table], list[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Rows ``_block, shard, items, counts`` of the sorted distinct items of each block.

    ``items`` maps a block's rows to items and counts, once for each kind of item; the shards of
    the second kind follow those of the first.
    """
    edges = np.arange(1, 2**bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, dtype=np.uint64)

    def send(table: pa.Table) -> pa.Table:
        rows = []
        for kind, (values, counts) in enumerate(items(table)):
            ends = [0, *np.searchsorted(values, edges), len(values)]
            rows += [((kind << bits) + shard, pack(values[a:b]), planes(counts[a:b].astype(np.int64)))
                     for shard, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
        shards, packed, counts = zip(*rows) if rows else ((), (), ())
        return pa.table({BLOCK: pa.array([table[BLOCK][0].as_py()] * len(rows), pa.int32()), "shard": pa.array(shards, pa.int32()),
                         "items": pa.array(packed, pa.binary()), "counts": pa.array(counts, pa.binary())})

    return dealt.groupBy(BLOCK).applyInArrow(send, f"{BLOCK} int, shard int, items binary, counts binary")


def total_counts(counted: DataFrame, blocks: int) -> DataFrame:
    """``shard, items, counts`` over all blocks, one row for each shard; items never counted are left out."""

    def add(table: pa.Table) -> pa.Table:
        values = np.concatenate([unpack(packed.as_buffer()) for packed in table["items"]])
        counts = np.concatenate([from_planes(packed.as_buffer(), np.int64) for packed in table["counts"]])
        values, counts = summed(values[counts > 0], counts[counts > 0])
        return pa.table({BLOCK: table[BLOCK][:1], "shard": table["shard"][:1],
                         "items": pa.array([pack(values)], pa.binary()), "counts": pa.array([planes(counts)], pa.binary())})

    sums = counted
    while True:
        sums = sums.withColumn(BLOCK, F.floor(F.col(BLOCK) / FAN_IN).cast("int")).groupBy("shard", BLOCK).applyInArrow(
            add, f"{BLOCK} int, shard int, items binary, counts binary")
        blocks = -(-blocks // FAN_IN)
        if blocks <= 1:
            return sums.drop(BLOCK)


def look_up(counted: DataFrame, totals: DataFrame, blocks: int,
            answer: Callable[[int, np.ndarray, np.ndarray, list[np.ndarray]], list[np.ndarray]]) -> DataFrame:
    """``_block, shard, answers``: what ``answer`` says about each item of each block, in its order.

    ``answer`` gets a shard, its items and total counts, and the items that some blocks ask about.
    """
    rooms = F.explode(F.sequence(F.lit(0), F.lit((blocks - 1) // FAN_IN)))
    asked = counted.select(BLOCK, "shard", "items", F.floor(F.col(BLOCK) / FAN_IN).cast("int").alias("room"))
    known = totals.withColumn("room", rooms)

    def reply(questions: pa.Table, held: pa.Table) -> pa.Table:
        values, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        if held.num_rows:
            values, counts = unpack(held["items"][0].as_buffer()), from_planes(held["counts"][0].as_buffer(), np.int64)
        found = []
        if questions.num_rows:
            found = answer(questions["shard"][0].as_py(), values, counts, [unpack(packed.as_buffer()) for packed in questions["items"]])
        return pa.table({BLOCK: questions[BLOCK], "shard": questions["shard"], "answers": pa.array(map(planes, found), pa.binary())})

    room = ["shard", "room"]
    return asked.groupBy(*room).cogroup(known.groupBy(*room)).applyInArrow(reply, f"{BLOCK} int, shard int, answers binary")


def answers_by_kind(table: pa.Table, bits: int, kinds: list[type]) -> list[np.ndarray]:
    """A block's answers for each kind of item, in the order of its sorted distinct items."""
    found: list[list[np.ndarray]] = [[np.zeros(0, dtype=kind)] for kind in kinds]
    if table.num_rows:
        for row in table.sort_by("shard").to_pylist():
            number = row["shard"] >> bits
            found[number].append(from_planes(row["answers"], kinds[number]))
    return [np.concatenate(parts) for parts in found]
