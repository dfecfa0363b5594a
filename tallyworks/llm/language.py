"""Tell the language of texts by the n-grams they share with a few landmark texts.

Two texts are as similar as the number of distinct letter n-grams (1 to 3 letters) that both hold,
over the root of the product of their own numbers. Similarities to the landmarks stand in for the
whole kernel (Nyström), and one ridge regression for each language scores them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tallyworks.llm.words import text_buffers, tidied

UNKNOWN = "und"
#: Labelled texts for training, about so many of each language, and how many serve as landmarks.
TRAINING_TEXTS = 300
LANDMARKS = 96
RIDGE = 0.01
ROWS_AT_ONCE = 256

# Letters fold to 1-26, bytes of other letters to 27-63, anything else to 0.
_LETTERS = np.zeros(256, dtype=np.int32)
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(1, 27)
_LETTERS[128:] = 27 + np.arange(128) % 37
_GRAMS = 64 + 64**2 + 64**3


def _held_grams(data: np.ndarray, held: np.ndarray) -> None:
    """Mark the n-grams of one text."""
    one = _LETTERS[data]
    two = one[:-1] * 64 + one[1:]
    held[one] = True
    held[two + 64] = True
    held[two[:-1] * 64 + one[2:] + 64 + 64**2] = True


@dataclass
class LanguageModel:
    """``grams`` are the landmarks' n-grams, ``landmarks`` has a column for each landmark."""

    languages: list[str]
    grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Score of each language for each text: near 1 for its own, near 0 for others."""
        rows = len(offsets) - 1
        out = np.zeros((rows, len(self.languages)))
        for start in range(0, rows, ROWS_AT_ONCE):
            stop = min(rows, start + ROWS_AT_ONCE)
            held = np.zeros((stop - start, len(self.grams)), dtype=np.float32)
            sizes = np.ones(stop - start)
            for row in range(start, stop):
                marks = np.zeros(_GRAMS, dtype=bool)
                _held_grams(data[offsets[row]:offsets[row + 1]], marks)
                held[row - start] = marks[self.grams]
                sizes[row - start] = max(1, np.count_nonzero(marks))
            out[start:stop] = (held @ self.landmarks / np.sqrt(sizes)[:, None]) @ self.weights
        return np.clip((out + 1) / 2, 0, 1)


def fit_languages(labelled: DataFrame, text_col: str, language_col: str, order: Column,
                  texts: int = TRAINING_TEXTS) -> LanguageModel:
    """Learn from about ``texts`` whole texts of each language, drawn by a hash of ``order``.

    Only the n-grams that each drawn text holds reach the driver, so their size has a fixed bound.
    """
    labelled = labelled.where(F.col(text_col).isNotNull() & F.col(language_col).isNotNull())
    counts = {row[0]: row[1] for row in labelled.groupBy(language_col).count().collect()}
    if not counts:
        return LanguageModel([], np.zeros(0, dtype=int), np.zeros((0, 0)), np.zeros((0, 0)))
    share = F.create_map(*(F.lit(x) for name, n in counts.items() for x in (name, min(1.0, texts / n))))
    draw = F.pmod(F.xxhash64(order), F.lit(1_000_000)) / 1_000_000
    drawn = labelled.where(draw < share[F.col(language_col)]).select(F.col(text_col).alias("text"), F.col(language_col).alias("language"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column("text"))
            found = []
            for a, b in zip(offsets[:-1], offsets[1:]):
                marks = np.zeros(_GRAMS, dtype=bool)
                _held_grams(data[a:b], marks)
                found.append(np.flatnonzero(marks).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("language"), pa.array(found, pa.list_(pa.int32()))], ["language", "grams"])

    rows = sorted((row.language, row.grams) for row in drawn.mapInArrow(grams, "language string, grams array<int>").collect())
    languages = sorted({language for language, _ in rows})
    chosen = [rows[i][1] for i in np.unique(np.linspace(0, len(rows) - 1, min(LANDMARKS, len(rows))).astype(int))]
    known = np.unique(np.concatenate(chosen))
    held = np.zeros((len(rows), len(known)), dtype=np.float32)
    for row, (_, found) in enumerate(rows):
        held[row] = np.isin(known, found)
    landmarks = np.array([np.isin(known, found) / np.sqrt(max(1, len(found))) for found in chosen], dtype=np.float32).T
    similar = (held @ landmarks) / np.sqrt([max(1, len(found)) for _, found in rows])[:, None]
    among = (landmarks.T > 0).astype(np.float32) @ landmarks / np.sqrt([max(1, len(found)) for found in chosen])[:, None]
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    sound = values > 1e-6 * values.max()
    features = similar @ (whiten := vectors[:, sound] / np.sqrt(values[sound]))
    # Each language weighs the same, however many texts of it were drawn.
    names = np.array([language for language, _ in rows])
    weight = np.array([1 / (names == name).sum() for name in names])[:, None]
    target = np.where(names[:, None] == np.array(languages), 1.0, -1.0)
    square = features.T @ (features * weight) + RIDGE * np.eye(features.shape[1])
    return LanguageModel(languages, known, landmarks, whiten @ np.linalg.solve(square, features.T @ (target * weight)))


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    Null texts and texts without a letter are ``und`` with score 0, as are all texts if the model
    has seen no language. Existing columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    held = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(text_col)
            lettered = pa.compute.fill_null(pa.compute.match_substring_regex(column, r"\p{L}"), False)
            if held.value.languages:
                scores = held.value.scores(*text_buffers(column))
                names = pa.array(np.array(held.value.languages, dtype=object)[np.argmax(scores, axis=1)], pa.string())
                best = pa.array(scores.max(axis=1))
            else:
                names, best = pa.nulls(len(column), pa.string()), pa.nulls(len(column), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.compute.fill_null(pa.compute.if_else(lettered, names, UNKNOWN), UNKNOWN),
                 pa.compute.fill_null(pa.compute.if_else(lettered, best, 0.0), 0.0)], [*batch.schema.names, "lang_pred", "score"])
        tidied(None)

    return docs.mapInArrow(predict, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, by id, that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(5)) == 0, F.lit(False))


def model_of(docs: DataFrame) -> LanguageModel:
    """A model learnt from the labelled documents that are not held out."""
    return fit_languages(docs.where(~held_out()), "text", "lang", F.col("doc_id"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = docs.select("doc_id", "text", held_out().alias("held_out"))
    return predict_languages(rows, model_of(docs)).select("doc_id", "held_out", "lang_pred", "score")
