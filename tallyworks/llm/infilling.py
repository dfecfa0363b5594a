"""Rearrange texts so that a model learns to fill in their middle.

Texts are stored once as lists of independent Zstandard frames, with the lines and characters
that lie before each frame. A cut after some number of lines is found from these counts, and only
the frame that holds it is decompressed; all others move to their new place as they are. So the
same stored texts can be cut anew in every epoch, at little cost even for very long ones.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
#: Most text bytes in one frame.
FRAME_BYTES = 1 << 16
SEED = 7
MOVED_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
STORED = ("n long, n_chars long, has_marker boolean, frames array<binary>, lines_before array<long>, "
          "chars_before array<long>")


def _characters(data: bytes) -> int:
    return len(data) - int(np.count_nonzero((np.frombuffer(data, dtype=np.uint8) & 0xC0) == 0x80))


def _cut_at_characters(data: bytes, most: int) -> list[bytes]:
    parts, start = [], 0
    while len(data) - start > most:
        end = start + most
        while end > start + 1 and data[end] & 0xC0 == 0x80:
            end -= 1
        parts.append(data[start:end])
        start = end
    return [*parts, data[start:]] if data else []


def store_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Texts as frames: ``id_col``, ``n`` lines, ``n_chars``, ``has_marker`` and the frames.

    A line ends with its line feed, or with the text. ``lines_before`` and ``chars_before`` count
    the ended lines and the characters before each frame. A null or empty text has no frame.
    ``has_marker`` tells whether a section marker occurs in the text itself. Repeated rows each
    stay; other columns are not read.
    """

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]
            for text in batch.column(1).cast(pa.large_binary()):
                data = text.as_py() or b""
                parts = _cut_at_characters(data, frame_bytes)
                lines, chars = [0], [0]
                for part in parts:
                    lines.append(lines[-1] + part.count(b"\n"))
                    chars.append(chars[-1] + _characters(part))
                marked = any(marker.encode() in data for marker in MARKERS)
                row = (lines[-1] + (data[-1:] not in (b"", b"\n")), chars[-1], marked,
                       [compressor.compress(part) for part in parts], lines[:-1], chars[:-1])
                for column, value in zip(columns, row):
                    column.append(value)
            types = (pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.binary()), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, kind) for column, kind in zip(columns, types))],
                [id_col, "n", "n_chars", "has_marker", "frames", "lines_before", "chars_before"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(store, f"`{id_col}` {kind}, {STORED}")


class _Sections:
    """Takes stretches of whole lines out of one stored text."""

    def __init__(self, frames: list[bytes], lines_before: list[int], chars_before: list[int], lines: int, chars: int):
        self.frames, self.lines_before, self.chars_before = frames, lines_before, chars_before
        self.lines, self.chars = lines, chars
        self.opened: dict[int, bytes] = {}

    def open(self, frame: int) -> bytes:
        if frame not in self.opened:
            self.opened[frame] = zstandard.decompress(self.frames[frame])
        return self.opened[frame]

    def place(self, lines: int) -> tuple[int, int, int]:
        """Where the text is cut after some lines: frame, bytes into it, characters before it."""
        if lines == 0:
            return 0, 0, 0
        if lines == self.lines:
            return len(self.frames), 0, self.chars
        frame = bisect_left(self.lines_before, lines) - 1
        data = self.open(frame)
        feeds = np.flatnonzero(np.frombuffer(data, dtype=np.uint8) == 10)
        end = int(feeds[lines - self.lines_before[frame] - 1]) + 1
        return frame, end, self.chars_before[frame] + _characters(data[:end])

    def between(self, start: tuple[int, int, int], end: tuple[int, int, int],
                compressor: zstandard.ZstdCompressor) -> list[bytes]:
        """Frames of the text between two places; only cut frames are made anew."""
        (first, skipped, _), (last, taken, _) = start, end
        if first == last:
            return [compressor.compress(self.open(first)[skipped:taken])] if taken > skipped else []
        found = [] if skipped else [self.frames[first]]
        if skipped and skipped < len(self.open(first)):
            found = [compressor.compress(self.open(first)[skipped:])]
        found += self.frames[first + 1:last]
        return found + ([compressor.compress(self.open(last)[:taken])] if taken else [])


def fill_in_middle(stored: DataFrame, id_col: str = "doc_id", seed: int = SEED, moved_percent: int = MOVED_PERCENT,
                   suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> DataFrame:
    """Cut each stored text into prefix, middle and suffix, and put the middle last.

    Both cuts, whether a text is moved and its ``form`` follow from the SHA-256 of seed and id, so
    a rerun gives the same result. ``output`` is the new text as frames (see :func:`read_texts`):
    in form ``psm`` prefix, suffix and middle, in form ``spm`` suffix, prefix and middle, each
    after its marker. A text that is empty, holds a marker or is not picked stays ``plain``, with
    null ``prefix_chars`` and ``middle_chars``. A null id counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    code = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    places = [F.pmod(part, F.col("n") + 1) for part in code[:2]]
    plain = (F.col("n") == 0) | F.col("has_marker") | (F.pmod(code[2], F.lit(100)) >= moved_percent)
    form = F.when(plain, "plain").when(F.pmod(code[3], F.lit(100)) < suffix_first_percent, "spm").otherwise("psm")
    chosen = stored.select(id_col, "n", "n_chars", "frames", "lines_before", "chars_before", form.alias("form"),
                           F.least(*places).alias("first_cut"), F.greatest(*places).alias("second_cut"))

    read = chosen.columns[1:]

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor()
        marker = {name: compressor.compress(name.encode()) for name in MARKERS}
        for batch in batches:
            prefix_chars, middle_chars, outputs = [], [], []
            columns = [batch.column(name) for name in read]
            for lines, chars, frames, lines_before, chars_before, form, first, second in zip(*(c.to_pylist() for c in columns)):
                if form == "plain":
                    prefix_chars.append(None)
                    middle_chars.append(None)
                    outputs.append(frames)
                    continue
                text = _Sections(frames, lines_before, chars_before, lines, chars)
                begin, a, b, end = (text.place(cut) for cut in (0, first, second, lines))
                prefix, middle, suffix = (text.between(*ends, compressor) for ends in ((begin, a), (a, b), (b, end)))
                head = [marker[PREFIX], *prefix], [marker[SUFFIX], *suffix]
                outputs.append([*head[form == "spm"], *head[form == "psm"], marker[MIDDLE], *middle])
                prefix_chars.append(a[2])
                middle_chars.append(b[2] - a[2])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column("n"), batch.column("form"), pa.array(prefix_chars, pa.int64()),
                 pa.array(middle_chars, pa.int64()), pa.array(outputs, pa.list_(pa.binary()))],
                [id_col, "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = stored.schema[id_col].dataType.simpleString()
    return chosen.mapInArrow(move, f"`{id_col}` {kind}, n long, form string, prefix_chars long, middle_chars long, "
                                   "output array<binary>")


def text_of(frames: list[bytes]) -> str:
    """The text that frames hold."""
    return b"".join(map(zstandard.decompress, frames)).decode()


def original_order(frames: list[bytes], form: str) -> list[bytes]:
    """Frames of the text that a rearranged one was made from."""
    if form == "plain":
        return frames
    size = len(PREFIX)
    at = {zstandard.decompress(frame).decode(): place for place, frame in enumerate(frames)
          if zstandard.frame_content_size(frame) == size and zstandard.decompress(frame).decode(errors="replace") in MARKERS}
    ends = sorted([*at.values(), len(frames)])
    section = {name: frames[place + 1:ends[ends.index(place) + 1]] for name, place in at.items()}
    return section[PREFIX] + section[MIDDLE] + section[SUFFIX]


def read_texts(moved: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rearranged texts themselves, as ``text``, and ``restored``, the text each was made from."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):  # one text at a time, as texts are much larger than their frames
                frames, form = batch.column(2)[row].as_py(), batch.column(1)[row].as_py()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row:row + 1], pa.array([text_of(frames)]), pa.array([text_of(original_order(frames, form))])],
                    [id_col, "text", "restored"])

    kind = moved.schema[id_col].dataType.simpleString()
    return moved.select(id_col, "form", "output").mapInArrow(read, f"`{id_col}` {kind}, text string, restored string")


def _digest(frames: list[bytes]) -> str:
    found = hashlib.sha256()
    for frame in frames:
        found.update(zstandard.decompress(frame))
    return found.hexdigest()


def infilling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut and rearranged, with digests of the new text and of the restored one."""
    moved = fill_in_middle(store_texts(spark.read.parquet(f"{data_dir}/documents.parquet")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, forms = batch.column("output"), batch.column("form").to_pylist()
            new, old = [], []
            for frames, form in zip(outputs, forms):
                frames = frames.as_py()
                new.append(_digest(frames))
                old.append(_digest(original_order(frames, form)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(new, pa.string()), pa.array(old, pa.string())],
                                             [*batch.schema.names[:-1], "output_sha256", "restored_sha256"])

    return moved.mapInArrow(digests, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                                     "output_sha256 string, restored_sha256 string")
