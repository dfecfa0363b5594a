"""Cut passages that an earlier document already holds.

Windows of consecutive words are hashed, and the blocks of the corpus tell each other which of
them recur. The recurring passages of a block are then compiled into automata, and all its
documents are streamed through these to locate every occurrence.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyworks.llm.blocks import BLOCK, ORDER, answers_of, ask, text_blocks
from tallyworks.llm.words import Words, all_words, tidied

WINDOW_WORDS = 13
BLOCK_BYTES = 4 << 20
#: Passages in one automaton; with 13 words each, it takes about 30 MB.
AUTOMATON_PASSAGES = 20_000


def _in_earlier_block(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    found = np.zeros(len(values), dtype=np.uint8)
    found[order[1:]] = ranked[1:] == ranked[:-1]
    return found


def _covered(words: Words, passages: np.ndarray, size: int,
             repeated: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Words inside an occurrence of a passage, where ``repeated(texts, passages)`` holds.

    ``passages`` are the words at which one occurrence of each passage begins. The automata read
    two characters for each word, an upper and a lower digit of its number from separate ranges,
    as they search the steps out of a state one by one and a state must not have many.
    """
    edge = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    texts = words.text_of_word()
    for begin in range(0, len(passages), AUTOMATON_PASSAGES):
        spelt = passages[begin:begin + AUTOMATON_PASSAGES, None] + np.arange(size)
        known = np.unique(words.hashes[spelt])
        number = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
        number[known[number] != words.hashes] = len(known)
        base = int(len(known) ** 0.5) + 1
        digits = np.stack([1 + number // base, 2 + base + number % base], axis=1).astype("<u4")
        digits[digits >= 0xD800] += 0x800  # no character has these codes
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        line = digits[spelt].tobytes().decode("utf-32-le")
        for passage in range(len(spelt)):
            automaton.add_word(line[2 * size * passage:2 * size * (passage + 1)], begin + passage)
        automaton.make_automaton()
        # All texts in one line, with a character of no word between them.
        place = 2 * np.arange(len(number)) + texts
        stream = np.zeros(2 * len(number) + len(words.first), dtype="<u4")
        stream[place], stream[place + 1] = digits[:, 0], digits[:, 1]
        word_at = np.zeros(len(stream), dtype=np.int64)
        word_at[place + 1] = np.arange(len(number))
        hits = np.fromiter((x for hit in automaton.iter(stream.tobytes().decode("utf-32-le")) for x in hit), dtype=np.int64).reshape(-1, 2)
        last = word_at[hits[:, 0]]
        last = last[repeated(texts[last], hits[:, 1])]
        edge += np.bincount(last + 1 - size, minlength=len(edge)) - np.bincount(last + 1, minlength=len(edge))
    return np.cumsum(edge[:-1]) > 0


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents without the words that a repeated window covers.

    A window is ``window`` consecutive words of one document; it is repeated if a document with
    a smaller id holds the same words in a row. All windows are judged on the input. What is left
    of a text keeps its own white space. Returns all columns with the text replaced, and
    ``n_words`` and ``n_removed`` (existing columns of these names are replaced). Rows with the
    same id never count as repeats of each other; a null id counts as the largest. A null text
    stays null and has no words, and a text shorter than a window stays as it is.
    """
    docs = docs.drop("n_words", "n_removed")
    schema = StructType([*docs.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    names = docs.columns
    dealt, blocks = text_blocks(docs, id_col, text_col, block_bytes)

    def windows(table: pa.Table) -> np.ndarray:
        return np.unique(all_words(table[text_col]).windows(window)[1])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.sort_by(ORDER)
        words = all_words(table[text_col])
        starts, hashes = words.windows(window)
        _, example, place = np.unique(hashes, return_index=True, return_inverse=True)
        earlier = answers_of(answers).astype(bool)
        ids = table[ORDER].to_numpy()
        owner = ids[words.text_of_word()[starts]]
        smallest = owner[example]
        confirmed = earlier.copy()
        confirmed[place[owner > smallest[place]]] = True
        confirmed = np.flatnonzero(confirmed)
        gone = _covered(words, starts[example[confirmed]], window,
                        lambda texts, found: earlier[confirmed[found]] | (ids[texts] > smallest[confirmed[found]]))
        removed = np.add.reduceat(np.append(gone, False), words.first[:-1]) * (words.counts() > 0)
        column = table[text_col].combine_chunks()
        if gone.any():
            column = _without(column, words, gone)
        out = {name: column if name == text_col else table[name] for name in names}
        return pa.table(out | {"n_words": words.counts(), "n_removed": removed.astype(np.int64)})

    shards = -(-blocks * block_bytes // (16 << 20))
    answers = ask(dealt, blocks, windows, _in_earlier_block, shards)
    return dealt.groupBy(BLOCK).cogroup(answers.groupBy(BLOCK)).applyInArrow(
        lambda table, answers: tidied(cut(table, answers)), schema)


def _without(column: pa.Array, words, gone: np.ndarray) -> pa.Array:
    """The texts without some words and the white space after each of these."""
    if isinstance(column, pa.ChunkedArray):
        column = column.chunk(0)
    lengths = np.diff(np.append(words.starts, len(words.data)))
    sizes = np.array([0 if size is None else size for size in pa.compute.binary_length(column).to_pylist()])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    last = words.first[1:][words.counts() > 0] - 1
    lengths[last] = offsets[1:][words.counts() > 0] - words.starts[last]
    edge = np.zeros(len(words.data) + 1, dtype=np.int32)
    np.add.at(edge, words.starts[gone], 1)
    np.add.at(edge, words.starts[gone] + lengths[gone], -1)
    kept = np.cumsum(edge[:-1]) == 0
    places = np.concatenate([[0], np.cumsum(kept)])[offsets]
    text = pa.LargeStringArray.from_buffers(
        len(column), pa.py_buffer(places.astype(np.int64)), pa.py_buffer(words.data[kept]))
    text = pa.compute.if_else(column.is_null(), pa.scalar(None, pa.large_string()), text)
    return text.cast(column.type)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of earlier documents are cut.

    ``kept_sha256`` is the digest of the kept words joined by single spaces.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cut_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(kept), 256).alias("kept_sha256"))
