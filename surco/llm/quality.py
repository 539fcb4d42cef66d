"""Text quality by ordinal regression on graded ratings.

A text is the relative frequency of its short byte sequences, hashed to a fixed number of
places, and the share of words that repeat the word before.  One set of weights gives a
text's position on a line; ordered thresholds cut the line into grades:

    P(grade <= k) = 1 / (1 + exp(position - threshold_k))
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from surco.llm.labelled import Adam
from surco.llm.words import hashed_words, text_bytes, text_slices

PLACE_BITS = 12
PLACES = 1 << PLACE_BITS
SLICE_BYTES = 2 << 20
#: Short texts are taken so many at a time: each needs a number for every place.
SLICE_ROWS = 256
#: Digits are alike.
LETTERS = np.array([48 if 48 <= c <= 57 else c for c in range(256)], np.uint32)


class QualityModel(NamedTuple):
    """Weights of the features and thresholds between the grades 0, 1, ..."""

    weights: np.ndarray
    thresholds: np.ndarray


def features(texts: pa.Array) -> np.ndarray:
    """A row for each text: roots of the relative frequencies of hashed sequences of 1, 2 and 3 bytes, and of repeated words."""
    data, offsets = text_bytes(texts)
    letters, sizes = LETTERS[data], np.diff(offsets)
    row = np.repeat(np.arange(len(texts)) * PLACES, sizes)
    counts = np.zeros(len(texts) * PLACES)
    code = np.zeros(len(data), np.uint32)
    for n in (1, 2, 3):
        code = code[: len(data) - n + 1] * np.uint32(256) + letters[n - 1 :]
        places = (code + np.uint32(n << 24)) * np.uint32(0x9E3779B1) >> np.uint32(32 - PLACE_BITS)
        same = row[: len(code)] == row[n - 1 :]
        counts += np.bincount((row[: len(code)] + places)[same], minlength=len(counts))
    counts = counts.reshape(len(texts), PLACES)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    words, starts = hashed_words(texts)
    again = np.concatenate(([0], np.cumsum(np.concatenate(([False], words[1:] == words[:-1]))[: len(words)])))
    counts[:, PLACES - 1] = (again[starts[1:]] - again[starts[:-1]]) / np.maximum(np.diff(starts), 1)
    return np.sqrt(counts).astype(np.float32)


def below(position: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each position the probability of a grade below 0, 1, ... and the number of grades."""
    inner = 1 / (1 + np.exp(np.clip(position[:, None] - thresholds[None, :], -500, 500)))
    return np.hstack([np.zeros((len(position), 1)), inner, np.ones((len(position), 1))])


def fit_quality(texts: pa.Array, grades: np.ndarray, turns: int = 300, rate: float = 0.05, decay: float = 1e-5) -> QualityModel:
    """Fit weights and thresholds to texts with grades 0, 1, ...; without grades every text gets grade 0."""
    n_grades = int(grades.max(initial=0)) + 1
    shares = (np.cumsum(np.bincount(grades, minlength=n_grades))[:-1] + 0.5) / (len(grades) + 1)
    thresholds = np.log(shares / (1 - shares))
    if not len(grades) or n_grades == 1:
        return QualityModel(np.zeros(PLACES, np.float32), thresholds)
    x = np.empty((len(texts), PLACES), np.float32)
    for at, part in text_slices(texts, SLICE_BYTES, SLICE_ROWS):
        x[at : at + len(part)] = features(part)
    mean = x.mean(axis=0)
    x -= mean
    # The first threshold and the logarithms of the steps between them: so they stay in order.
    first, steps = thresholds[:1].copy(), np.log(np.maximum(np.diff(thresholds), 1e-3))
    weights = np.zeros(PLACES, np.float32)
    adam = Adam(weights, first, steps, rate=rate)
    rows = np.arange(len(grades))
    for _ in range(turns):
        thresholds = first + np.concatenate(([0], np.cumsum(np.exp(steps))))
        under = below(x @ weights, thresholds)
        low, high = under[rows, grades], under[rows, grades + 1]
        to_position = (1 - low - high) / len(grades)
        slope = under[:, 1:-1] * (1 - under[:, 1:-1]) / np.maximum(high - low, 1e-9)[:, None] / len(grades)
        at = np.arange(n_grades - 1)
        to_threshold = (slope * ((at == grades[:, None] - 1) * 1.0 - (at == grades[:, None]))).sum(axis=0)
        to_steps = np.cumsum(to_threshold[::-1])[::-1][1:] * np.exp(steps)
        adam.step((x.T @ to_position.astype(np.float32)) + decay * weights, to_threshold.sum(keepdims=True), to_steps)
    thresholds = first + np.concatenate(([0], np.cumsum(np.exp(steps))))
    return QualityModel(weights, thresholds + float(mean @ weights))


def grade(texts: pa.Array, model: QualityModel, least_grade: int) -> tuple[np.ndarray, np.ndarray]:
    """The expected grade of each text, and the probability that its grade is at least ``least_grade``."""
    under = below(features(texts) @ model.weights, model.thresholds)
    return (1 - under[:, 1:-1]).sum(axis=1), 1 - under[:, min(least_grade, under.shape[1] - 1)]


def grade_documents(docs: DataFrame, model: QualityModel, least_grade: int = 1, text_column: str = "text") -> DataFrame:
    """All columns of ``docs``, with ``expected_grade`` and ``tail_probability``: that of ``least_grade`` or better.

    Null and empty texts have nothing to rate; both figures are 0.  Repeated rows each give
    a row, and an empty table none; columns of these two names are replaced.
    """
    docs = docs.drop("expected_grade", "tail_probability")
    at = docs.columns.index(text_column)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*docs.schema.fields, *(StructField(c, DoubleType()) for c in ("expected_grade", "tail_probability"))])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in text_slices(batch.column(at), SLICE_BYTES, SLICE_ROWS):
                expected, tail = grade(part, shared.value, least_grade)
                some = np.diff(text_bytes(part)[1]) > 0
                columns = batch.slice(first, len(part)).columns
                yield pa.RecordBatch.from_arrays([*columns, pa.array(expected * some), pa.array(tail * some)], schema.names)

    return docs.mapInArrow(rate, schema)
