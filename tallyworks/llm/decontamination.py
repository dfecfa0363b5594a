"""Find documents that hold benchmark texts, even with some words replaced.

Spaced seeds hash a run of words but leave out some positions, so a replaced word there does not
hide the match. Where a document and a benchmark item share a seed, the two are laid side by side
and their words compared over the whole stretch they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.words import Words, all_words, mix, word_slices

#: Positions that count are 1. Whichever words are replaced, every stretch that is a match holds at least one seed.
MASKS = ("1111011", "110010111", "1110100011", "10101111", "110000100111", "11011101", "1110001101", "110011000011")
#: A match needs a stretch of so many words (or the whole item, if shorter) with so many equal.
STRETCH_WORDS = 13
EQUAL_PERCENT = 75
#: Benchmark items that are held in memory at once; larger benchmarks take several passes.
ITEMS_AT_ONCE = 50_000
#: Items of fewer words match nothing, or only as a whole.
SHORTEST_ITEM = 5
SHORTEST_SEEDED = 10
#: Places that are compared at once.
PLACES_AT_ONCE = 1 << 20
_FILTER_BITS = np.uint64(20)
_CODES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def _seeds(words: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Word at which each seed inside one text begins, and its hash."""
    size = max(0, len(words.hashes) - len(mask) + 1)
    hashes = np.full(size, int(mask, 2) + (len(mask) << 40), dtype=np.uint64)
    for place in (i for i, counts in enumerate(mask) if counts == "1"):
        hashes += words.hashes[place:place + size] * _CODES[place]
    last = np.repeat(words.first[1:], words.counts())[:size]
    inside = np.flatnonzero(np.arange(size) + len(mask) <= last)
    return inside, mix(hashes[inside])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _portions(sizes: np.ndarray) -> Iterator[slice]:
    """Cut ranges into runs of about ``PLACES_AT_ONCE`` numbers."""
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, before + PLACES_AT_ONCE, side="right")))
        yield slice(start, stop)
        start = stop


def _longest(equal: np.ndarray, least: int) -> tuple[int, int, int]:
    """Start, length and equal words of the longest stretch that is equal enough, or zeros.

    A stretch begins and ends with an equal word.
    """
    value = np.concatenate([[0], np.cumsum(np.where(equal, 100 - EQUAL_PERCENT, -EQUAL_PERCENT))])
    lowest = np.minimum.accumulate(value)
    best = (0, 0, 0)
    for end in np.flatnonzero(equal) + 1:
        start = int(np.searchsorted(-lowest, -value[end]))
        while start < end and not equal[start]:
            start += 1
        if end - start > best[1]:
            best = (start, int(end - start), int(equal[start:end].sum()))
    return best if best[1] >= least else (0, 0, 0)


class Benchmark:
    """Words and seeds of some benchmark items."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = ids
        self.words = all_words(pa.array(texts, pa.string()), lower=True)
        counts = self.words.counts()
        # Items too short for the masks are looked up as a whole.
        whole = sorted({int(n) for n in counts if SHORTEST_ITEM <= n < SHORTEST_SEEDED})
        self.masks = [*MASKS, *("1" * n for n in whole)]
        self.seeds = []
        owner = self.words.text_of_word()
        for mask in self.masks:
            place, hashes = _seeds(self.words, mask)
            if mask not in MASKS:
                fits = counts[owner[place]] == len(mask)
                place, hashes = place[fits], hashes[fits]
            order = np.argsort(hashes, kind="stable")
            known = np.zeros(1 << int(_FILTER_BITS), dtype=bool)
            known[hashes >> (np.uint64(64) - _FILTER_BITS)] = True
            self.seeds.append((hashes[order], place[order], known))
        self.owner = owner

    def _alike(self, words: Words, laid: np.ndarray) -> np.ndarray:
        """Distinct (text, item, begin) with enough equal words for a match, wherever these lie."""
        order = np.lexsort(laid.T)
        laid = laid[order]
        laid = laid[np.concatenate([[True], (laid[1:] != laid[:-1]).any(axis=1)])]
        text, item, begin = laid.T
        first, last = self.words.first[item], self.words.first[item + 1]
        start, stop = np.maximum(begin, words.first[text]), np.minimum(begin + last - first, words.first[text + 1])
        same = np.zeros(len(laid), dtype=np.int64)
        for part in _portions(stop - start):
            sizes = (stop - start)[part]
            equal = words.hashes[_ranges(start[part], sizes)] == self.words.hashes[_ranges((first + start - begin)[part], sizes)]
            same[part] = np.add.reduceat(equal, np.cumsum(sizes) - sizes, dtype=np.int64)
        return laid[100 * same >= EQUAL_PERCENT * np.minimum(STRETCH_WORDS, last - first)]

    def matches(self, words: Words) -> list[tuple[int, int, int, int, int]]:
        """(text, item id, first word, words, equal words) of the longest match of each pair."""
        laid = [np.zeros((0, 3), dtype=np.int64)]
        texts = words.text_of_word()
        for mask, (known, places, some) in zip(self.masks, self.seeds):
            at, hashes = _seeds(words, mask)
            likely = some[hashes >> (np.uint64(64) - _FILTER_BITS)]
            at, hashes = at[likely], hashes[likely]
            low, high = np.searchsorted(known, hashes), np.searchsorted(known, hashes, side="right")
            at, low, sizes = at[low < high], low[low < high], (high - low)[low < high]
            for part in _portions(sizes):
                word, place = np.repeat(at[part], sizes[part]), places[_ranges(low[part], sizes[part])]
                item = self.owner[place]
                laid.append(self._alike(words, np.stack([texts[word], item, word - place + self.words.first[item]], axis=1)))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for text, item, begin in set(map(tuple, np.concatenate(laid).tolist())):
            first, last = int(self.words.first[item]), int(self.words.first[item + 1])
            start, stop = max(begin, int(words.first[text])), min(begin + last - first, int(words.first[text + 1]))
            equal = words.hashes[start:stop] == self.words.hashes[first + start - begin:first + stop - begin]
            at, length, same = _longest(equal, min(STRETCH_WORDS, last - first))
            if length > best.get((text, item), (0, 0, 0))[1]:
                best[text, item] = (start + at - int(words.first[text]), length, same)
        return [(text, self.ids[item], *found) for (text, item), found in best.items()]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that share a long, nearly equal stretch of words.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``doc_id, item_id, first_word, n_words,
    n_equal`` for the longest stretch of each pair; A-Z match a-z. Null texts and items of fewer
    than five words match nothing, and items of five to nine words must occur unchanged. Repeated
    items with one id and text count once.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        held = docs.sparkSession.sparkContext.broadcast(Benchmark([row.item_id for row in rows], [row.text for row in rows]))

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, _, words in word_slices(batch.column("text"), lower=True):
                    hits = held.value.matches(words)
                    if hits:
                        text, *columns = zip(*hits)
                        ids = batch.column("doc_id").take(pa.array([start + t for t in text]))
                        yield pa.RecordBatch.from_arrays([ids, *(pa.array(c, pa.int64()) for c in columns)],
                                                         ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

        some = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
            search, "doc_id long, item_id long, first_word long, n_words long, n_equal long")
        found = some if found is None else found.union(some)
    return found


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_matches(spark.read.parquet(f"{data_dir}/documents.parquet"),
                             spark.read.parquet(f"{data_dir}/benchmark.parquet"))
