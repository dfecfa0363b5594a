"""Encode texts as the best-scoring sequence of vocabulary pieces, and decode them again.

The pieces lie in a double-array trie over bytes. A space only ever begins a piece, so a text falls
into units, each some spaces and the word after them, and every distinct unit is solved once: the
trie is walked from all its positions side by side, and a Viterbi pass picks the path with the
highest sum of log scores. A character that no piece covers is spelt out in byte pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tallyworks.llm.words import span_hashes, text_buffers, tidied

MARKER = "▁"
#: Text and ids that a task works on at once; its memory is a few hundred bytes for each.
SLICE_BYTES = 1 << 18
SLICE_IDS = 1 << 17
#: Solved units that a task keeps for later texts, about 10 MB; any others are solved again.
REMEMBERED_UNITS = 300_000


@dataclass
class Vocabulary:
    """Pieces by id, as bytes with plain spaces, and the double-array trie that finds them.

    From state ``s``, byte ``c`` leads to ``base[s] + c + 1`` if ``check`` has ``s`` there.
    """

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray
    scores: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    bytes_: np.ndarray

    @classmethod
    def build(cls, pieces: list[bytes], scores: list[float], byte_ids: list[int], usable: list[bool]) -> Vocabulary:
        """``byte_ids`` are the ids of the 256 byte pieces; only usable pieces enter the trie."""
        children: list[dict[int, int]] = [{}]
        ids = [-1]
        for number, (text, use) in enumerate(zip(pieces, usable)):
            node = 0
            for byte in text if use else b"":
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    ids.append(-1)
                node = children[node][byte]
            if node and ids[node] < 0:
                ids[node] = number
        size = 4 * len(children) + 1024
        base, check, piece = (np.full(size, value, dtype=np.int32) for value in (0, -1, -1))
        taken, free, roomy, waiting = bytearray(size), 257, 257, [(0, 0)]
        taken[0] = 1
        while waiting:
            node, state = waiting.pop()
            piece[state] = ids[node]
            if not children[node]:
                continue
            while taken[free]:
                free += 1
            steps = sorted(children[node])
            start = tried = (free if len(steps) == 1 else roomy) - steps[0] - 1
            while any(taken[start + step + 1] for step in steps):
                start += 1
            if start - tried > 16:  # crowded up to here: only single steps still fill its gaps
                roomy = max(roomy, start)
            base[state] = start
            for step in steps:
                taken[start + step + 1] = 1
                check[start + step + 1] = state
                waiting.append((children[node][step], start + step + 1))
        return cls(base, check, piece, np.array(scores), np.frombuffer(b"".join(pieces), dtype=np.uint8),
                   np.concatenate([[0], np.cumsum([len(text) for text in pieces])]), np.array(byte_ids, dtype=np.int32))

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        """Pieces and scores of a SentencePiece model with byte pieces; control pieces decode to nothing."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces, usable, byte_ids = [], [], [0] * 256
        for number in range(model.get_piece_size()):
            text = model.id_to_piece(number)
            special = model.is_control(number) or model.is_unknown(number) or model.is_unused(number)
            if model.is_byte(number):
                byte_ids[int(text[1:-1], 16)] = number
                pieces.append(bytes([int(text[1:-1], 16)]))
            else:
                pieces.append(b"" if special else text.replace(MARKER, " ").encode())
            usable.append(not special and not model.is_byte(number))
        return cls.build(pieces, [model.get_score(n) for n in range(len(pieces))], byte_ids, usable)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset at which each text's ids begin."""
        sizes = np.diff(offsets)
        texts = len(sizes)
        spaced = np.full(len(data) + texts, 32, dtype=np.uint8)
        spaced[np.arange(len(data)) + np.repeat(np.arange(texts), sizes) + 1] = data
        begin = offsets[:-1] - offsets[0] + np.arange(texts)
        cut = spaced == 32
        cut[1:] &= spaced[:-1] != 32
        cut[begin] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(spaced))
        hashes, example, unit = np.unique(span_hashes(spaced, starts, ends), return_index=True, return_inverse=True)
        ids, first = self._remembered(hashes, spaced, starts[example], ends[example])
        counts = np.diff(first)[unit]
        empty = np.flatnonzero(sizes == 0)
        counts[np.searchsorted(starts, begin[empty])] = 0
        upto = np.concatenate([[0], np.cumsum(counts)])
        found = ids[np.arange(upto[-1]) + np.repeat(first[unit] - upto[:-1], counts)]
        return found, upto[np.searchsorted(starts, np.append(begin, len(spaced)))]

    def _remembered(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of distinct units with sorted hashes; short units solved before are looked up."""
        known, ids, first = self.__dict__.get("_solved") or (np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32), np.zeros(1, dtype=np.int64))
        place = np.searchsorted(known, hashes)
        new = np.ones(len(hashes), dtype=bool)
        near = place < len(known)
        new[near] = known[place[near]] != hashes[near]
        more, begin = self._solve(data, starts[new], ends[new])
        pool = np.concatenate([ids, more])
        at = np.zeros(len(hashes), dtype=np.int64)
        sizes = np.zeros(len(hashes), dtype=np.int64)
        at[new], sizes[new] = begin[:-1] + len(ids), np.diff(begin)
        at[~new], sizes[~new] = first[place[~new]], np.diff(first)[place[~new]]

        def gather(at: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            upto = np.concatenate([[0], np.cumsum(sizes)])
            return pool[np.arange(upto[-1]) + np.repeat(at - upto[:-1], sizes)], upto

        short = new & (ends - starts <= 64)
        if len(known) < REMEMBERED_UNITS:
            merged = np.insert(known, place[short], hashes[short])
            self.__dict__["_solved"] = (merged, *gather(np.insert(first[:-1], place[short], at[short]),
                                                        np.insert(np.diff(first), place[short], sizes[short])))
        return gather(at, sizes)

    def _solve(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of each unit; node ``i`` of a unit lies before its ``i``-th byte."""
        sizes = ends - starts
        node0 = np.concatenate([[0], np.cumsum(sizes + 1)])
        place = np.arange(node0[-1]) - np.repeat(node0[:-1], sizes + 1)
        text = np.zeros(node0[-1], dtype=np.uint8)
        inner = place < np.repeat(sizes, sizes + 1)
        text[inner] = data[(place + np.repeat(starts, sizes + 1))[inner]]
        heads = np.flatnonzero(inner & ((text & 0xC0) != 0x80))
        lead = text[heads]
        widths = 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)
        spelt = np.ones(len(heads), dtype=bool)
        edges, at, state, number, depth = [], heads, np.zeros(len(heads), dtype=np.int64), np.arange(len(heads)), 0
        while len(at):
            after = self.base[state] + text[at + depth].astype(np.int64) + 1
            alive = inner[at + depth] & (self.check[after] == state)
            at, state, number, depth = at[alive], after[alive], number[alive], depth + 1
            piece = self.piece[state]
            whole = piece >= 0
            edges.append((at[whole], at[whole] + depth, piece[whole], self.scores[piece[whole]]))
            spelt[number[whole & (widths[number] == depth)]] = False
        poor = min(0.0, float(self.scores.min())) - 10
        edges.append((heads[spelt], heads[spelt] + widths[spelt], np.full(spelt.sum(), -1, dtype=np.int32), np.full(spelt.sum(), poor)))
        begin, end, piece, score = (np.concatenate(column) for column in zip(*edges))
        order = np.argsort(place[begin], kind="stable")
        begin, end, piece, score = begin[order], end[order], piece[order], score[order]
        steps = np.searchsorted(place[begin], np.arange(int(sizes.max(initial=0)) + 1))
        best, came, by = np.full(len(text), -np.inf), np.zeros(len(text), dtype=np.int64), np.zeros(len(text), dtype=np.int32)
        best[node0[:-1]] = 0
        for a, b in zip(steps[:-1], steps[1:]):
            value = best[begin[a:b]] + score[a:b]
            better = np.flatnonzero(value > best[end[a:b]]) + a
            best[end[better]] = value[better - a]
            came[end[better]], by[end[better]] = begin[better], piece[better]
        used, now = np.zeros(len(text), dtype=bool), node0[1:] - 1
        while len(now := now[place[now] > 0]):
            used[now] = True
            now = came[now]
        nodes = np.flatnonzero(used)
        length = np.where(by[nodes] >= 0, 1, nodes - came[nodes])
        upto = np.concatenate([[0], np.cumsum(length)])
        ids = np.repeat(by[nodes], length)
        source = np.arange(upto[-1]) + np.repeat(came[nodes] - upto[:-1], length)
        ids = np.where(ids >= 0, ids, self.bytes_[text[source]])
        return ids, upto[np.searchsorted(nodes, node0)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts in a row, without the space put before each, and their offsets."""
        ids = np.where((ids >= 0) & (ids < len(self.scores)), ids, 0).astype(np.int64)
        size = self.offsets[ids + 1] - self.offsets[ids]
        upto = np.concatenate([[0], np.cumsum(size)])
        data = self.data[np.arange(upto[-1]) + np.repeat(self.offsets[ids] - upto[:-1], size)]
        begin = upto[offsets]
        first = begin[:-1][begin[:-1] < begin[1:]]
        kept = np.ones(len(data), dtype=bool)
        kept[first[data[first] == 32]] = False
        return data[kept], np.concatenate([[0], np.cumsum(kept)])[begin]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the piece ids of each whole text. A null text has null ids, an empty one none."""
    docs = docs.drop(ids_col)
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                data, offsets = text_buffers(batch.column(text_col).slice(start))
                rows = max(1, int(np.searchsorted(offsets, offsets[0] + SLICE_BYTES, side="right")) - 1)
                part, offsets = batch.slice(start, rows), offsets[:rows + 1]
                ids, first = held.value.encode(data[offsets[0]:offsets[-1]], offsets)
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))
                none = part.column(text_col).is_null()
                yield pa.RecordBatch.from_arrays([*part.columns, pa.compute.if_else(none, None, lists) if part.column(text_col).null_count else lists],
                                                 [*part.schema.names, ids_col])
                start += rows
        tidied(None)

    return docs.mapInArrow(encode, StructType([*docs.schema.fields, StructField(ids_col, ArrayType(IntegerType()))]))


def decode_tokens(rows: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids", text_col: str = "decoded") -> DataFrame:
    """Add the text that each list of piece ids stands for.

    Null ids give a null text; control pieces and ids outside the vocabulary stand for nothing;
    bytes that are no UTF-8 become replacement characters.
    """
    rows = rows.drop(text_col)
    held = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def texts_of(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
        ids = pa.compute.fill_null(lists.flatten(), -1).to_numpy(zero_copy_only=False)
        data, offsets = held.value.decode(ids, offsets)
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        try:
            texts = texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.large_string())
        return pa.compute.if_else(lists.is_null(), None, texts).cast(pa.string())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                sizes = pa.compute.fill_null(pa.compute.list_value_length(batch.column(ids_col).slice(start)), 0).to_numpy()
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                count = max(1, int(np.searchsorted(offsets, SLICE_IDS, side="right")) - 1)
                part = batch.slice(start, count)
                yield pa.RecordBatch.from_arrays([*part.columns, texts_of(part.column(ids_col), offsets[:count + 1])],
                                                 [*part.schema.names, text_col])
                start += count
        tidied(None)

    return rows.mapInArrow(decode, StructType([*rows.schema.fields, StructField(text_col, StringType())]))


def encoded_documents(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back.

    ``model_file`` defaults to the byte-fallback model in the folder TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, model_file)


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, token_ids, restored`` for documents with ``doc_id`` and ``text``."""
    vocabulary = Vocabulary.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    tokens = decode_tokens(encode_texts(docs.select("doc_id", "text"), vocabulary), vocabulary)
    return tokens.select("doc_id", F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"), "token_ids",
                         F.col("decoded").eqNullSafe(F.col("text")).alias("restored"))
