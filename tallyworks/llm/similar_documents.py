"""Group documents whose sets of word shingles are nearly equal, by a prefix-filtered join.

Two sets with a Jaccard similarity of at least ``t`` share at least ``t`` times the size of the
larger one. If both are put in one global order, rarest shingles first, then their first
``size - t * size + k`` shingles have at least ``k`` in common. Each document picks the ``k``
that makes its expected candidates cheapest; a pair is compared in full only if it shares as many
prefix shingles as the smaller of its two ``k`` asks for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.blocks import BLOCK, ORDER, answers_of, ask, text_blocks
from tallyworks.llm.components import connected_components
from tallyworks.llm.words import Words, all_words, mix, tidied
from tallyworks.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BLOCK_BYTES = 4 << 20
#: Most prefix shingles that a pair can be asked to share.
MOST_MATCHES = 8
#: Cost of comparing two documents in full, in postings read.
COMPARE_COST = 50
#: Partners that a row of a posting list is paired with at once; longer lists take a second step.
NEIGHBOURS = 16
#: Sets on either side of what one task compares in that step.
ROOM_OUTSIDERS = 256
ROOM_MEMBERS = 4096
#: Shingle counts only order the shingles, so they are kept for the upper bits of a hash.
_COUNTED = np.uint64(2**64 - 2**24)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted by text and hash: (text, hash).

    A text with fewer words than a shingle has all its words as its only one.
    """
    starts, hashes = words.windows(size)
    owner = words.text_of_word()[starts]
    short = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64))]
    for fewer in range(1, size):
        texts = np.flatnonzero(words.counts() == fewer)
        if len(texts):
            begin, found = words.windows(fewer)
            short.append((texts, found[np.searchsorted(begin, words.first[texts])]))
    owner = np.concatenate([owner, *(texts for texts, _ in short)])
    hashes = np.concatenate([hashes, *(found for _, found in short)])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def _blocks_holding(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    _, place, count = np.unique(values, return_inverse=True, return_counts=True)
    return np.minimum(count, 255).astype(np.uint8)[place]


def _lists(rows: np.ndarray, values: np.ndarray, size: int) -> pa.Array:
    offsets = np.searchsorted(rows, np.arange(size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _prefixes(owner: np.ndarray, hashes: np.ndarray, held_by: np.ndarray, sizes: np.ndarray,
              percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Which shingles lie in their document's prefix, and how many of them a partner must share."""
    in_block = np.unique(hashes, return_inverse=True, return_counts=True)
    alone = (held_by == 1) & (in_block[2][in_block[1]] == 1)
    others = np.where(alone, 0, np.maximum(held_by.astype(np.int64) - 1, 1))
    order = np.lexsort((hashes, np.where(alone, 0, held_by), owner))
    first = np.concatenate([[0], np.cumsum(sizes)])
    cost = np.concatenate([[0], np.cumsum(others[order])])
    needed = -(-percent * sizes // 100)
    matches = np.arange(1, MOST_MATCHES + 1)[:, None]
    lengths = np.minimum(sizes, sizes - needed + matches)
    read = cost[first[:-1] + lengths] - cost[first[:-1]]
    price = np.where(matches <= np.maximum(needed, 1), read * (1 + COMPARE_COST / matches), np.inf)
    best = np.argmin(price, axis=0)
    length = lengths[best, np.arange(len(sizes))]
    inside = np.zeros(len(hashes), dtype=bool)
    inside[order] = np.arange(len(hashes)) - np.repeat(first[:-1], sizes) < np.repeat(length, sizes)
    return inside & ~alone, best + 1


def document_sets(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int,
                  block_bytes: int) -> DataFrame:
    """One row for each document: the size and signature of its set, and what the join needs.

    ``prefix`` holds the prefix shingles that some other document may share, ``shingles`` the
    whole set; both are null if no other document can be similar.
    """
    dealt, blocks = text_blocks(docs.select(id_col, text_col), id_col, text_col, block_bytes)

    def items(table: pa.Table) -> np.ndarray:
        return np.unique(shingle_sets(all_words(table[text_col], lower=True), size)[1] & _COUNTED)

    def describe(table: pa.Table, answers: pa.Table) -> pa.Table:
        rows = table.num_rows
        owner, hashes = shingle_sets(all_words(table[text_col], lower=True), size)
        sizes = np.bincount(owner, minlength=rows)
        counted, place = np.unique(hashes & _COUNTED, return_inverse=True)
        held_by = answers_of(answers)[place] if len(counted) else np.zeros(0, dtype=np.uint8)
        inside, matches = _prefixes(owner, hashes, held_by, sizes, percent)
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)])
        ends = np.cumsum(sizes)
        signature = mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)
        joins = np.bincount(owner[inside], minlength=rows) > 0
        sets = joins[owner]
        none = pa.array(~joins)
        lists = {name: pa.compute.if_else(none, None, _lists(owner[held], hashes[held], rows))
                 for name, held in (("prefix", inside), ("shingles", sets))}
        return pa.table({"doc_id": table[id_col].cast(pa.int64()), "n_shingles": sizes.astype(np.int64),
                         "signature": pa.array(signature, mask=sizes == 0), "matches": matches.astype(np.int32)} | lists)

    answers = ask(dealt, blocks, items, _blocks_holding, -(-blocks * block_bytes // (16 << 20)))
    return dealt.groupBy(BLOCK).cogroup(answers.groupBy(BLOCK)).applyInArrow(
        lambda table, answers: tidied(describe(table, answers)), "doc_id long, n_shingles long, signature long, matches int, prefix array<long>, shingles array<long>")


def _near_pairs(percent: int):
    """Pair each row of a posting list with the next ones; lists come sorted, over any batches."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("shingle", "signature", "n_shingles", "matches")
        kept = [np.zeros(0, dtype=np.int64)] * 4
        for batch in batches:
            old = len(kept[0])
            token, node, size, matches = (np.concatenate([tail, batch.column(name).to_numpy()])
                                          for tail, name in zip(kept, names))
            found = []
            for step in range(1, NEIGHBOURS + 1):
                a = np.arange(max(0, old - step), len(token) - step)
                a = a[token[a] == token[a + step]]
                b = a + step
                a, b = (x[100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])] for x in (a, b))
                found.append((np.minimum(node[a], node[b]), np.maximum(node[a], node[b]), np.minimum(matches[a], matches[b])))
            a, b, asked = (np.concatenate(column) for column in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(asked.astype(np.int32))], ["a", "b", "asked"])
            kept = [column[-NEIGHBOURS:] for column in (token, node, size, matches)]

    return pairs


def _similar(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = batch.column("left"), batch.column("right")
            linked = np.zeros(len(batch), dtype=bool)
            for row in range(len(batch)):
                x, y = left[row].values.to_numpy(), right[row].values.to_numpy()
                both = np.sort(np.concatenate([x, y]), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                linked[row] = 100 * shared >= percent * (len(both) - shared)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked))

    return compare


def similar_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between signatures of different sets, enough to connect all that are similar.

    A pair whose sets are already connected through others need not be listed.
    """
    able = sets.where("prefix is not null")
    whole = able.select("signature", "shingles").dropDuplicates(["signature"])
    postings = (able.dropDuplicates(["signature"])
                .select("signature", "n_shingles", "matches", F.explode("prefix").alias("shingle")))

    def verified(pairs: DataFrame) -> DataFrame:
        both = (pairs.select("a", "b")
                .join(whole.select(F.col("signature").alias("a"), F.col("shingles").alias("left")), "a")
                .join(whole.select(F.col("signature").alias("b"), F.col("shingles").alias("right")), "b"))
        return materialize(both.mapInArrow(_similar(percent), "a long, b long"))

    long_lists = postings.groupBy("shingle").count().where(F.col("count") > NEIGHBOURS + 1).select("shingle")
    crowded = materialize(postings.join(long_lists, "shingle"))
    in_crowd = crowded.select("signature").distinct()
    near = (postings.repartition("shingle").sortWithinPartitions("shingle", "signature")
            .select("shingle", "signature", "n_shingles", "matches")
            .mapInArrow(_near_pairs(percent), "a long, b long, asked int"))
    # Rows of long lists meet only some partners there, so their shared shingles are not all counted.
    near = (near.groupBy("a", "b").agg(F.count("*").alias("shared"), F.first("asked").alias("asked"))
            .join(in_crowd.select(F.col("signature").alias("a"), F.lit(True).alias("partly")), "a", "left")
            .where("shared >= asked or partly"))
    links = verified(near)

    # Long lists whose rows are not all connected by now: compare those still apart.
    groups = connected_components(links)
    placed = (crowded.join(groups.withColumnRenamed("node", "signature"), "signature", "left")
              .withColumn("component", F.coalesce("component", "signature")))
    parts = placed.groupBy("shingle", "component").count()
    main = (parts.groupBy("shingle").agg(F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
            .where("parts > 1").select("shingle", F.col("main.component").alias("main")))
    roster = placed.join(main, "shingle").select("main", "signature", "component").distinct()
    return links.union(_links_between_parts(materialize(roster), whole, percent))


def _links_between_parts(roster: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """Compare those outside a main component with all others that share its lists.

    Both sides are dealt into rooms of bounded size, and a room compares its sets in one task, so
    no row is made for a pair that is not similar.
    """
    outside = F.col("component") != F.col("main")
    rooms = roster.groupBy("main").agg(F.ceil(F.sum(outside.cast("long")) / ROOM_OUTSIDERS).alias("rows"),
                                       F.ceil(F.count("*") / ROOM_MEMBERS).alias("columns"))
    placed = roster.join(rooms, "main").withColumn("code", F.xxhash64("signature"))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    left = (placed.where(outside).withColumn("row", F.pmod("code", F.col("rows"))).withColumn("column", every("columns"))
            .select("main", "row", "column", "signature", "component"))
    right = (placed.withColumn("column", F.pmod("code", F.col("columns"))).withColumn("row", every("rows"))
             .select("main", "row", "column", "signature", "component"))

    def compare(some: pa.Table, others: pa.Table) -> pa.Table:
        found = []
        if some.num_rows and others.num_rows:
            lists = others["shingles"].combine_chunks()
            sizes = lists.value_lengths().to_numpy()
            flat, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
            names, parts = others["signature"].to_numpy(), others["component"].to_numpy()
            for own, part, held in zip(some["signature"].to_pylist(), some["component"].to_pylist(), some["shingles"].combine_chunks()):
                held = np.sort(held.values.to_numpy())
                place = np.minimum(np.searchsorted(held, flat), len(held) - 1)
                shared = np.bincount(owner[held[place] == flat], minlength=len(sizes))
                near = np.flatnonzero((100 * shared >= percent * (len(held) + sizes - shared)) & (parts != part))
                near = near[np.unique(parts[near], return_index=True)[1]]  # one link joins a whole component
                found += [(own, int(names[other])) for other in near]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    room = ["main", "row", "column"]
    left = materialize(left.join(whole, "signature"))
    return materialize(left.groupBy(*room).cogroup(
        right.join(whole, "signature").groupBy(*room)).applyInArrow(
            lambda some, others: tidied(compare(some, others)), "a long, b long"))


def group_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = SHINGLE_WORDS,
                  percent: int = SIMILARITY_PERCENT, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group documents that are linked by similar texts, directly or through others.

    A document's set holds its distinct shingles of ``size`` words, A-Z lower-cased. Two documents
    are linked if their sets share at least ``percent`` % of their union. Returns for each row
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach. A null or
    empty text has no shingles and is linked with nothing; a null id is never a group's smallest
    unless all its members lack one. Other columns are not read.
    """
    sets = materialize(document_sets(docs, id_col, text_col, size, percent, block_bytes))
    groups = connected_components(similar_links(sets, percent)).withColumnRenamed("node", "signature")
    copies = sets.where("signature is not null").groupBy("signature").agg(F.min("doc_id").alias("smallest"))
    joined = copies.join(groups, "signature", "left").withColumn("component", F.coalesce("component", "signature"))
    smallest = joined.groupBy("component").agg(F.min("smallest").alias("component_id"))
    found = joined.join(smallest, "component").select("signature", "component_id")
    return (sets.select("doc_id", "n_shingles", "signature").join(found, "signature", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return group_similar(spark.read.parquet(f"{data_dir}/documents.parquet"))
