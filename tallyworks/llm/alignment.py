"""Line up the tokens of two tokenizers, and count how often each pair of tokens is linked.

Two tokens are linked where they end at the same byte, so one of them spells an end of the other.
The two vocabularies alone therefore give every pair that can ever occur, at most one for each byte
of their tokens. A minimal perfect hash numbers these pairs, and a task counts its links in one
dense vector over the numbers. The vectors are summed in a tree of tasks, and a second pass over
the stored tokens looks the sums up.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyworks.llm.words import mix, text_buffers
from tallyworks.session import materialize

#: How byte-level BPE vocabularies cut a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that are encoded at once, and tokens that are aligned at once.
SLICE_CHARS = 1 << 18
SLICE_TOKENS = 1 << 19
#: Bytes of token ids that a task passes on at once.
PASSED_BYTES = 1 << 22
#: Count vectors that one task sums, and how often the sums are summed again: enough for a million tasks.
FAN_IN = 32
TREE_LEVELS = 4


def _byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: itself if it is visible."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(others)}


def _id_type(size: int) -> type:
    """The number type that stores ids of a vocabulary of this size."""
    return np.uint16 if size <= 2**16 else np.uint32


@dataclass
class TokenizerPair:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B), with the bytes of their tokens."""

    ranks: dict[bytes, int]
    model: bytes

    @classmethod
    def load(cls, bpe_file: str, piece_file: str) -> TokenizerPair:
        """``bpe_file`` is a ``tokenizers`` JSON file whose merges are in the order of the ids."""
        with open(bpe_file, encoding="utf-8") as file:
            held = json.load(file)["model"]
        of = _byte_characters()
        merged = [held["vocab"]["".join(pair if isinstance(pair, list) else pair.split(" "))] for pair in held["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{bpe_file}: ids do not follow the order of the merges")
        with open(piece_file, "rb") as file:
            return cls({bytes(map(of.__getitem__, token)): i for token, i in held["vocab"].items()}, file.read())

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "model": self.model}

    def open(self) -> None:
        """Build both encoders; done once in each process that encodes."""
        if not hasattr(self, "pieces"):
            self.words = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
            self.pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def token_bytes(self) -> tuple[list[bytes], list[bytes]]:
        """Bytes of each token by id; control tokens have none."""
        self.open()
        a = [b""] * (max(self.ranks.values()) + 1)
        for token, number in self.ranks.items():
            a[number] = token
        b = []
        for number in range(self.pieces.get_piece_size()):
            piece = self.pieces.id_to_piece(number)
            if self.pieces.is_byte(number):
                b.append(bytes([int(piece[3:-1], 16)]))
            elif self.pieces.is_control(number) or self.pieces.is_unknown(number):
                b.append(b"")
            else:
                b.append(piece.replace("▁", " ").encode())
        return a, b

    def encode(self, text: str, slice_chars: int = SLICE_CHARS) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of a text with a space before it, by both tokenizers.

        Long texts are cut where a single space stands between two letters: both tokenizers start a
        token there, and take the space as the one they would put before the text themselves.
        """
        self.open()
        a, b, start = [], [], 0
        while start < len(text):
            end = start + slice_chars
            while end < len(text) and not (text[end] == " " and text[end - 1].isalpha() and text[end + 1:end + 2].isalpha()):
                end += 1
            part = text[start:end]
            a.append(np.array(self.words.encode_ordinary(" " + part), dtype=np.uint32))
            b.append(np.array(self.pieces.encode(part), dtype=np.uint32))
            start = end + 1
        return a, b


def encode_both(docs: DataFrame, tokenizers: TokenizerPair, id_col: str = "doc_id", text_col: str = "text",
                slice_chars: int = SLICE_CHARS) -> DataFrame:
    """Token ids of each text by both tokenizers: ``id_col``, ``a`` and ``b``, as numbers of 16 or 32 bits in a row.

    A null or empty text has no tokens, and neither has one whose tokens spell other bytes than
    its own with a space before it. Repeated rows each stay; other columns are not read.
    """
    held = docs.sparkSession.sparkContext.broadcast(tokenizers)
    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, a binary, b binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = held.value
        spelt = pair.token_bytes()
        of_a, of_b = (tokens.__getitem__ for tokens in spelt)
        for batch in batches:
            found: tuple[list, list] = ([], [])
            start, size = 0, 0
            for row, text in enumerate(batch.column(1), 1):
                text = text.as_py() or ""
                a, b = (np.concatenate(ids) if ids else np.zeros(0, np.uint32) for ids in pair.encode(text, slice_chars))
                data = (" " + text).encode()
                exact = b"".join(map(of_a, a.tolist())) == data == b"".join(map(of_b, b.tolist()))
                for column, ids, tokens in zip(found, (a, b), spelt):
                    column.append(ids.astype(_id_type(len(tokens))).tobytes() if exact else b"")
                    size += len(column[-1])
                if size > PASSED_BYTES or row == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, row - start), *(pa.array(column, pa.binary()) for column in found)],
                        [id_col, "a", "b"])
                    found, start, size = ([], []), row, 0

    return docs.select(id_col, text_col).mapInArrow(encode, schema)


class PairNumbers:
    """A minimal perfect hash: numbers distinct keys from 0, and knows which keys it was built from.

    Every level throws the keys that are left into twice as many places; those alone at theirs are
    numbered in the order of places, and the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        left, self.levels, numbered = np.unique(keys.astype(np.uint64)), [], 0
        self.keys = np.zeros(len(left), dtype=np.uint64)
        while len(left):
            bits = max(1, int(2 * len(left) - 1).bit_length())
            place = self._place(left, len(self.levels), bits)
            alone = np.bincount(place, minlength=2**bits) == 1
            number = np.where(alone, numbered + np.cumsum(alone) - 1, -1).astype(np.int32)
            self.levels.append((bits, number))
            settled = alone[place]
            self.keys[number[place[settled]]] = left[settled]
            numbered, left = numbered + int(settled.sum()), left[~settled]

    @staticmethod
    def _place(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(64 - bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 for a key that is none of those numbered."""
        keys = keys.astype(np.uint64)
        found, left = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
        for level, (bits, number) in enumerate(self.levels):
            here = number[self._place(keys[left], level, bits)]
            found[left] = here
            left = left[here < 0]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)


class LinkTable:
    """All pairs of tokens that can end together, and the byte lengths of the tokens."""

    def __init__(self, a: list[bytes], b: list[bytes]):
        at_b: dict[bytes, list[int]] = {}
        for number, token in enumerate(b):
            at_b.setdefault(token, []).append(number)
        at_a = {token: number for number, token in enumerate(a) if token}
        pairs = [(i, j) for token, i in at_a.items() for cut in range(len(token)) for j in at_b.get(token[cut:], ())]
        pairs += [(at_a[token[cut:]], j) for token, numbers in at_b.items() for cut in range(1, len(token))
                  if token[cut:] in at_a for j in numbers]
        self.width = len(b)
        self.sizes = np.array([len(token) for token in a]), np.array([len(token) for token in b])
        self.numbers = PairNumbers(np.array([i * self.width + j for i, j in pairs], dtype=np.uint64))

    def b_ids(self) -> np.ndarray:
        return (self.numbers.keys % np.uint64(max(1, self.width))).astype(np.int64)


@dataclass
class Aligned:
    """Tokens of some texts in a row: ids, first token of each text, and those that end together."""

    ids: tuple[np.ndarray, np.ndarray]
    first: tuple[np.ndarray, np.ndarray]
    ends: tuple[np.ndarray, np.ndarray]
    numbers: np.ndarray

    def links_before(self) -> np.ndarray:
        """Links before each text, and all links."""
        return np.searchsorted(self.ends[0], self.first[0])


def _aligned(batch: pa.RecordBatch, table: LinkTable) -> Iterator[tuple[int, int, Aligned]]:
    """Runs of whole texts of about :data:`SLICE_TOKENS` tokens: from row, to row, their links."""
    kinds = [np.dtype(_id_type(len(size))) for size in table.sizes]
    flat, first = zip(*((data, offsets // kind.itemsize) for kind, (data, offsets) in
                        zip(kinds, (text_buffers(batch.column(name)) for name in ("a", "b")))))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(first[0], first[0][start] + SLICE_TOKENS, side="right")) - 1
        stop = max(start + 1, stop)
        ids = tuple(data[kind.itemsize * at[start]:kind.itemsize * at[stop]].view(kind).astype(np.int64)
                    for data, at, kind in zip(flat, first, kinds))
        upto = [np.cumsum(size[of]) for size, of in zip(table.sizes, ids)]
        marks = np.zeros((2, int(upto[0][-1]) + 1 if len(upto[0]) else 1), dtype=bool)
        marks[0, upto[0]] = marks[1, upto[1]] = True
        together = marks[0] & marks[1]
        ends = tuple(np.flatnonzero(together[at]) for at in upto)
        numbers = table.numbers.find(ids[0][ends[0]] * table.width + ids[1][ends[1]])
        if (numbers < 0).any():
            raise ValueError("two tokens end together though neither spells an end of the other")
        yield start, stop, Aligned(ids, tuple(at[start:stop + 1] - at[start] for at in first), ends, numbers)
        start = stop


def count_links(encoded: DataFrame, table: LinkTable) -> np.ndarray:
    """How many links hold each pair of ``table`` in all texts, by the pair's number."""
    size = len(table.numbers.keys)
    held = encoded.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for _, _, found in _aligned(batch, held.value):
                total += np.bincount(found.numbers, minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()),
                                          pa.array([total.tobytes()], pa.binary())], ["node", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_buffer(), dtype=np.int64) for counts in rows["counts"])
        return pa.table({"node": rows["node"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    sums = encoded.select("a", "b").mapInArrow(count, "node int, counts binary")
    for _ in range(TREE_LEVELS):
        sums = sums.withColumn("node", F.floor(F.col("node") / FAN_IN).cast("int")).groupBy("node").applyInArrow(
            add, "node int, counts binary")
    return sum((np.frombuffer(row.counts, dtype=np.int64) for row in sums.collect()), np.zeros(size, dtype=np.int64))


def _groups(found: Aligned, spelt: tuple[list[bytes], int]) -> Iterator[bytes]:
    """The groups of each text in a row, A ids before B ids: ``1,2|3;4|5,6``."""
    words, width = spelt
    codes = np.zeros(len(found.ids[0]) + len(found.ids[1]), dtype=np.int64)
    for side in (0, 1):
        last = np.zeros(len(found.ids[side]), dtype=bool)
        last[found.ends[side]] = True
        group = np.cumsum(last) - last
        other = np.concatenate([[0], found.ends[1 - side] + 1])
        place = np.arange(len(last)) + other[group + side]
        codes[place] = 2 * (found.ids[side] + side * width) + last
    edges = (found.first[0] + found.first[1]).tolist()
    for start, stop in zip(edges, edges[1:]):
        yield b"".join(map(words.__getitem__, codes[start:stop].tolist()))[:-1]


def align_tokens(encoded: DataFrame, table: LinkTable, id_col: str = "doc_id") -> DataFrame:
    """Token groups and links of each text, with the counts of its links in all texts of ``encoded``.

    A group ends where tokens of both tokenizers end. ``n_best`` counts the links whose pair is the
    most frequent one of its B token, ties included, and ``count_sum`` adds up the counts of all
    links. ``groups_sha256`` is the digest of all ids by group, or empty without tokens.
    ``encoded`` is read twice, so it should be a written table.
    """
    counts = count_links(encoded, table)
    highest = np.zeros(table.width, dtype=np.int64)
    np.maximum.at(highest, table.b_ids(), counts)
    held = encoded.sparkSession.sparkContext.broadcast((table, counts, counts == highest[table.b_ids()]))
    sizes = tuple(map(len, table.sizes))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts, best = held.value
        ends = ((b",", b"|"), (b",", b";"))
        words = [b"%d%s" % (number, end) for size, pair in zip(sizes, ends) for number in range(size) for end in pair]
        upto = lambda values: np.concatenate([[0], np.cumsum(values)])
        for batch in batches:
            for start, stop, found in _aligned(batch, table):
                links = found.links_before()
                digests = [hashlib.sha256(line).hexdigest() if line else "" for line in _groups(found, (words, sizes[0]))]
                columns = [*map(np.diff, found.first), np.diff(links), np.diff(links),
                           np.diff(upto(best[found.numbers])[links]), np.diff(upto(counts[found.numbers])[links])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), *(pa.array(x.astype(np.int64)) for x in columns), pa.array(digests, pa.string())],
                    [id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, "a", "b").mapInArrow(
        look_up, f"`{id_col}` {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def aligned_documents(spark: SparkSession, data_dir: str, bpe_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document.

    The files default to the byte-level BPE and the SentencePiece model in the folder TOKENIZER_DIR.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    tokenizers = TokenizerPair.load(bpe_file or os.path.join(folder, "byte_bpe_50k.json"),
                                    piece_file or os.path.join(folder, "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return align_tokens(materialize(encode_both(docs, tokenizers)), LinkTable(*tokenizers.token_bytes()))
