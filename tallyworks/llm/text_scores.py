"""Score texts by the probability that a byte-level model gives them: prediction by partial matching.

The model is a trie of the bytes before each byte of the texts it learns from. A byte is predicted
by the longest context that was seen. If it never followed there, the model escapes to the next
shorter context, where all bytes that the longer one would have predicted are excluded. In a static
trie the excluded bytes follow from the two contexts alone, so a byte and the few before it decide
its probability, and each distinct combination is looked up once for a block of texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.blocks import BLOCK, unpack
from tallyworks.llm.tallies import (answers_by_kind, counted_items, from_planes, hashed_blocks, look_up, shard_bits,
                                    summed, total_counts)
from tallyworks.llm.words import text_buffers, word_slices
from tallyworks.session import materialize

#: Bytes of context; at least 2 and at most 7, as context and byte share one 64-bit number.
ORDER = 4
BLOCK_BYTES = 4 << 20
SLICE_BYTES = 1 << 19
#: No UTF-8 text has this byte: it ends each text, and stands before its first byte.
EDGE = 255
#: The word that ends each text, among the hashes of words.
LAST_WORD = np.uint64(0x5851F42D4C957F2D)
LEARN = "_learn"
#: Spreads pairs of bytes over all 16-bit numbers, and back.
_SPREAD = 40503
_GATHER = pow(_SPREAD, -1, 2**16)


def context_codes(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for each byte of the texts and the ``order`` bytes before it, and the first of each text.

    From the top: the two bytes just before it, spread out, the earlier ones, and the byte itself.
    """
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    texts = np.arange(len(offsets) - 1)
    padded = np.full(len(data) + len(texts) * (order + 1), EDGE, dtype=np.uint8)
    padded[np.arange(len(data)) + order + np.repeat(texts * (order + 1), np.diff(offsets))] = data
    wide = padded.astype(np.uint64)
    back = lambda step: wide[order - step:len(wide) - step]
    codes = ((back(1) << np.uint64(8) | back(2)) * np.uint64(_SPREAD) & np.uint64(0xFFFF)) << np.uint64(48)
    for step in range(3, order + 1):
        codes |= back(step) << np.uint64(64 - 8 * step)
    codes |= back(0) << np.uint64(56 - 8 * order)
    first = offsets + np.arange(len(offsets))
    return codes[np.arange(first[-1]) + np.repeat(texts * order, np.diff(first))], first


def _text_slices(table: pa.Table, text_col: str):
    """Runs of whole texts: from row, to row, their bytes and offsets."""
    data, offsets = text_buffers(table[text_col])
    start = 0
    while start < table.num_rows:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1)
        yield start, stop, data, offsets[start:stop + 1]
        start = stop


class ContextTrie:
    """Counts of the contexts in one shard, by length, and the probabilities that follow from them.

    ``pairs[c, x]`` counts byte ``x`` after byte ``c`` in all shards; longer contexts lie in one.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, pairs: np.ndarray, order: int):
        self.order, self.pairs, self.levels = order, pairs, {}
        for size in range(2, order + 1):
            grams, seen = summed(self._grams(codes, size), counts)
            nodes, start = np.unique(grams >> np.uint64(8), return_index=True)
            shorter = pairs[self._last(grams, size), (grams & np.uint64(255)).astype(np.int64)] if size == 2 else (
                self._seen(self.levels[size - 1], (grams >> np.uint64(16)) << np.uint64(8) | grams & np.uint64(255)))
            add = lambda values: np.add.reduceat(values, start) if len(start) else values
            self.levels[size] = grams, seen, nodes, add(seen), np.diff(np.append(start, len(grams))), add(shorter)

    def _grams(self, codes: np.ndarray, size: int) -> np.ndarray:
        last = codes >> np.uint64(56 - 8 * self.order) & np.uint64(255)
        return (codes >> np.uint64(64 - 8 * size)) << np.uint64(8) | last

    @staticmethod
    def _last(grams: np.ndarray, size: int) -> np.ndarray:
        """The byte just before, out of a context's spread upper half."""
        upper = grams >> np.uint64(8 * size - 8)
        return (upper * np.uint64(_GATHER) >> np.uint64(8) & np.uint64(255)).astype(np.int64)

    @staticmethod
    def _seen(level: tuple, grams: np.ndarray) -> np.ndarray:
        if not len(level[0]):
            return np.zeros(len(grams), dtype=np.int64)
        at = np.minimum(np.searchsorted(level[0], grams), len(level[0]) - 1)
        return np.where(level[0][at] == grams, level[1][at], 0)

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each byte after its context."""
        score, open_ = np.zeros(len(codes)), np.ones(len(codes), dtype=bool)
        without, fewer = np.zeros(len(codes), dtype=np.int64), np.zeros(len(codes), dtype=np.int64)

        def step(seen: np.ndarray, total: np.ndarray, distinct: np.ndarray) -> np.ndarray:
            """Predict or escape, with half a count of each byte that can follow kept for the escape."""
            total, distinct = total - without, distinct - fewer
            share = np.where(seen > 0, 2 * seen - 1, distinct)
            told = open_ & (share > 0) & (total > 0)
            score[told] += np.log10(share[told] / (2 * total[told]))
            open_[seen > 0] = False
            return open_ & (total + without > 0)

        for size in range(self.order, 1, -1):
            _, _, nodes, total, distinct, shorter = level = self.levels[size]
            if len(nodes):
                grams = self._grams(codes, size)
                at = np.minimum(np.searchsorted(nodes, grams >> np.uint64(8)), len(nodes) - 1)
                there = nodes[at] == grams >> np.uint64(8)
                escaped = step(self._seen(level, grams), np.where(there, total[at], without), np.where(there, distinct[at], fewer)) & there
                without[escaped], fewer[escaped] = shorter[at[escaped]], distinct[at[escaped]]
        grams = self._grams(codes, 2)
        before, byte = self._last(grams, 2), (grams & np.uint64(255)).astype(np.int64)
        single = self.pairs.sum(axis=0)
        total, distinct, shorter = self.pairs.sum(axis=1), (self.pairs > 0).sum(axis=1), (self.pairs > 0) @ single
        escaped = step(self.pairs[before, byte], total[before], distinct[before])
        without[escaped], fewer[escaped] = shorter[before[escaped]], distinct[before[escaped]]
        every, kinds = np.full(len(codes), single.sum()), np.full(len(codes), np.count_nonzero(single))
        escaped = step(single[byte], every, kinds)
        score[open_] -= np.log10(256 - np.where(escaped, kinds, 0)[open_])
        return score


def _byte_pairs(totals: DataFrame, bits: int, order: int) -> np.ndarray:
    """How often each byte follows each other one: at most 65,536 sums reach the driver."""

    def pairs(batches):
        for batch in batches:
            for items, counts in zip(batch["items"], batch["counts"]):
                codes = unpack(items.as_buffer())
                last = (codes >> np.uint64(56 - 8 * order) & np.uint64(255)).astype(np.int64)
                before = ContextTrie._last(codes >> np.uint64(40), 2)
                pair, seen = summed(before * 256 + last, from_planes(counts.as_buffer(), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(pair, pa.int64()), pa.array(seen, pa.int64())], ["pair", "seen"])

    found = np.zeros(65536, dtype=np.int64)
    sums = totals.where(F.col("shard") < 2**bits).select("items", "counts").mapInArrow(pairs, "pair long, seen long")
    for pair, seen in sums.groupBy("pair").agg(F.sum("seen")).collect():
        found[pair] = seen
    return found.reshape(256, 256)


def score_texts(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                order: int = ORDER, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of each whole text under a model of all texts where ``learn`` holds.

    ``score`` is that of the byte model, up to and including the end of the text. ``base_score`` is
    that of single words, A-Z lower-cased, and an end, each with half a count added:
    ``n_tokens`` of them, of which the learnt texts hold ``n_known``, and ``train_tokens`` in all of
    these. A null text counts as empty, a null ``learn`` as false; a null id is kept, and so are
    repeated rows. Other columns are not read. Without any text to learn from, all bytes are
    equally likely.
    """
    held = docs.select(F.col(id_col), F.col(text_col), F.coalesce(learn, F.lit(False)).alias(LEARN))
    dealt, blocks = hashed_blocks(held, id_col, text_col, block_bytes)
    bits = shard_bits(blocks, block_bytes)

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        return summed(*(np.concatenate(side) for side in zip(*parts)))

    def counted(values: np.ndarray, learnt: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        others = np.unique(values[~learnt])
        return [np.unique(values[learnt], return_counts=True), (others, np.zeros(len(others), dtype=np.int64))]

    def with_ends(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.insert(hashes, np.cumsum(counts), LAST_WORD)

    def items(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        learnt = table[LEARN].to_numpy()
        contexts, words = [], []
        for start, stop, data, offsets in _text_slices(table, text_col):
            codes, first = context_codes(data, offsets, order)
            contexts += counted(codes, np.repeat(learnt[start:stop], np.diff(first)))
        for start, stop, found in word_slices(table[text_col], lower=True, limit=SLICE_BYTES):
            words += counted(with_ends(found.hashes, found.counts()), np.repeat(learnt[start:stop], found.counts() + 1))
        return [merged(contexts), merged(words)]

    def distinct(table: pa.Table) -> list[np.ndarray]:
        codes = [np.unique(context_codes(data, offsets, order)[0]) for _, _, data, offsets in _text_slices(table, text_col)]
        words = [np.unique(found.hashes) for _, _, found in word_slices(table[text_col], lower=True, limit=SLICE_BYTES)]
        return [np.unique(np.concatenate(codes)), np.unique(np.concatenate([*words, [LAST_WORD]]))]

    asked = materialize(counted_items(dealt, bits, items))
    totals = materialize(total_counts(asked, blocks))
    pairs = _byte_pairs(totals, bits, order)

    def sizes(batches):
        for batch in batches:
            seen = [from_planes(counts.as_buffer(), np.int64) for counts in batch["counts"]]
            yield pa.RecordBatch.from_arrays([pa.array([sum(map(len, seen))], pa.int64()), pa.array([sum(int(x.sum()) for x in seen)], pa.int64())],
                                             ["kinds", "tokens"])

    kinds, tokens = (totals.where(F.col("shard") >= 2**bits).select("counts").mapInArrow(sizes, "kinds long, tokens long")
                     .agg(F.coalesce(F.sum("kinds"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first())

    def answer(shard: int, values: np.ndarray, counts: np.ndarray, questions: list[np.ndarray]) -> list[np.ndarray]:
        if shard < 2**bits:
            trie = ContextTrie(values, counts, pairs, order)
            return [trie.log10(codes).astype(np.float32) for codes in questions]
        return [ContextTrie._seen((values, counts), words) for words in questions]

    answers = look_up(asked, totals, blocks, answer)

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return pa.table({name: pa.array([], kind) for name, kind in zip(names, kinds_of)})
        upto = lambda values: np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
        per_text = lambda values, first: np.diff(upto(values)[first])
        known, (log10, seen) = distinct(table), answers_by_kind(replies, bits, [np.float32, np.int64])
        base, model, sizes_, familiar = ([] for _ in range(4))
        for _, _, data, offsets in _text_slices(table, text_col):
            codes, first = context_codes(data, offsets, order)
            model.append(per_text(log10[np.searchsorted(known[0], codes)], first))
        for _, _, found in word_slices(table[text_col], lower=True, limit=SLICE_BYTES):
            count = seen[np.searchsorted(known[1], with_ends(found.hashes, found.counts()))]
            first = np.concatenate([[0], np.cumsum(found.counts() + 1)])
            base.append(per_text(np.log10((count + 0.5) / (tokens + 0.5 * (kinds + 1))), first))
            familiar.append(per_text(count > 0, first))
            sizes_.append(np.diff(first))
        longs = lambda parts: np.concatenate(parts).astype(np.int64)
        return pa.table({id_col: table[id_col], "n_tokens": longs(sizes_), "n_known": longs(familiar),
                         "train_tokens": np.full(table.num_rows, tokens), "base_score": np.concatenate(base), "score": np.concatenate(model)})

    names = [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kinds_of = [pa.int64()] * 4 + [pa.float64()] * 2
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return dealt.groupBy(BLOCK).cogroup(answers.groupBy(BLOCK)).applyInArrow(score, schema)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model of four fifths of them; the others are held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = lambda: F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    return score_texts(docs, ~held_out()).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
