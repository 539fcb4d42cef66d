"""Toxicity of documents from word vectors made of character n-grams.

A word is the average of the vectors of its character n-grams and of the word itself; a
text is the average of its words, and a linear softmax gives the probability of the
label.  Vectors and softmax are trained together.  A misspelt word that training never
saw shares most n-grams, and so most of its vector, with the right spelling.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from surco.llm.labelled import Adam
from surco.llm.words import LOWER, MARKS, MIX, hashed_words, mixed, text_bytes, text_slices, word_spans

NGRAMS = (3, 4, 5, 6)
BUCKET_BITS = 19
BUCKETS = 1 << BUCKET_BITS
SLICE_BYTES = 2 << 20


class ToxicityModel(NamedTuple):
    """What each n-gram bucket and the average text add to the label's log-odds."""

    weights: np.ndarray
    bias: float


class Words(NamedTuple):
    """Words of some texts: bytes with a blank around each text, the spans of the words, their hashes, and where texts start."""

    data: np.ndarray
    first: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    nothing, blank = (pa.scalar(c, pa.large_string()) for c in ("", " "))
    texts = pc.binary_join_element_wise(nothing, pc.fill_null(texts, "").cast(pa.large_string()), nothing, blank)
    data, offsets = text_bytes(texts)
    data = np.where(MARKS[data], np.uint8(32), LOWER[data])
    first, end = word_spans(data, offsets, MARKS)
    return Words(data, first, end, *hashed_words(texts, MARKS))


def ngram_buckets(data: np.ndarray, n: int) -> np.ndarray:
    """The bucket of the n-gram that starts at each byte."""
    size = max(0, len(data) - n + 1)
    out = np.full(size, n, np.uint64)
    for i in range(n):
        out = out * np.uint64(257) + data[i : i + size]
    return (out * MIX >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def word_buckets(hashes: np.ndarray) -> np.ndarray:
    """The buckets of whole words."""
    return (hashes * MIX >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def distinct_subwords(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For distinct words their buckets one after the other, where each one's start, and each word's number."""
    _, example, number = np.unique(words.hashes, return_index=True, return_inverse=True)
    first, end = words.first[example], words.end[example]
    buckets, owners = [word_buckets(words.hashes[example])], [np.arange(len(example))]
    for n in NGRAMS:
        counts = np.maximum(0, end - first + 3 - n)
        at = np.repeat(first - 1 - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
        buckets.append(ngram_buckets(words.data, n)[at])
        owners.append(np.repeat(np.arange(len(example)), counts))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(buckets)[order], np.searchsorted(owner[order], np.arange(len(example))), number


def fit_toxicity(texts: pa.Array, labels: np.ndarray, size: int = 4, turns: int = 60, rate: float = 0.1, least_texts: int = 8,
                 least_unusual: float = 9, seed: int = 3) -> ToxicityModel:
    """Train vectors of ``size`` numbers on texts with labels 0 and 1.

    N-grams of fewer than ``least_texts`` words in all texts, or about as frequent with either
    label (within ``least_unusual`` standard deviations), keep an empty vector: they could only
    be learnt by heart.  Without both labels the model gives every text the share of label 1.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    bias = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), bias)
    words = split_words(pa.concat_arrays([pa.array([" "], texts.type), texts]))
    starts = words.starts[1:]
    buckets, parts, number = distinct_subwords(words)
    sizes = np.diff(starts)
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    pairs = np.unique(text_of * np.int64(len(parts)) + number)
    text_of, number = pairs // len(parts), pairs % len(parts)
    lengths = np.diff(np.append(parts, len(buckets)))
    in_all, in_label = (np.bincount(buckets, np.repeat(np.bincount(number, w, len(parts)), lengths), BUCKETS)
                        for w in (None, labels[text_of]))
    rate_1 = labels[text_of].mean()
    unusual = np.abs(in_label - rate_1 * in_all) / np.sqrt(np.maximum(in_all, 1) * rate_1 * (1 - rate_1))
    used = np.flatnonzero((in_all >= least_texts) & (unusual >= least_unusual))
    slot = np.full(BUCKETS, len(used), np.int32)
    slot[used] = np.arange(len(used))
    kept = slot[buckets] < len(used)
    ids, owner = slot[buckets][kept], np.repeat(np.arange(len(parts)), lengths)[kept]
    share_of = (1 / lengths[owner]).astype(np.float32)
    weight = 1 / np.maximum(np.bincount(text_of, minlength=len(sizes)), 1)

    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (size, len(used))).astype(np.float32)
    softmax, offset = random.normal(0, 1, (size, 2)).astype(np.float32), np.array([0, bias], np.float32)
    adam = Adam(vectors, softmax, offset, rate=rate)
    for _ in range(turns):
        by_word = np.stack([np.bincount(owner, v[ids] * share_of, len(parts)) for v in vectors])
        by_text = np.stack([np.bincount(text_of, w[number], len(sizes)) * weight for w in by_word], axis=1) * 20
        logits = by_text @ softmax + offset
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        wrong = p / p.sum(axis=1, keepdims=True)
        wrong[np.arange(len(labels)), labels] -= 1
        wrong /= len(labels)
        to_text = wrong @ softmax.T * weight[:, None] * 20
        to_word = [np.bincount(number, t[text_of], len(parts)) for t in to_text.T]
        to_vectors = np.stack([np.bincount(ids, w[owner] * share_of, len(used)) for w in to_word])
        adam.step(to_vectors.astype(np.float32) + 1e-6 * vectors, (by_text.T @ wrong).astype(np.float32), wrong.sum(axis=0).astype(np.float32))
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = 20 * (softmax[:, 1] - softmax[:, 0]) @ vectors
    return ToxicityModel(weights, float(offset[1] - offset[0]))


def toxicity(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """The probability of label 1 for each text; a text without words has that of the average text."""
    first_blank = pa.concat_arrays([pa.array([" "], texts.type), texts])
    words = split_words(first_blank)
    total = model.weights[word_buckets(words.hashes)].astype(np.float64)
    n_parts = np.ones(len(total))
    for n in NGRAMS:
        sums = np.concatenate(([0], np.cumsum(model.weights[ngram_buckets(words.data, n)], dtype=np.float64)))
        counts = np.maximum(0, words.end - words.first + 3 - n)
        begin = np.minimum(words.first - 1, len(sums) - 1)
        total += sums[np.minimum(begin + counts, len(sums) - 1)] - sums[begin]
        n_parts += counts
    starts = words.starts[1:]
    text_of = np.repeat(np.arange(len(texts)), np.diff(starts))
    # As in training, a word counts once in a text.
    _, once = np.unique(mixed(text_of.astype(np.uint64)) + words.hashes, return_index=True)
    sums = np.bincount(text_of[once], (total / n_parts)[once], len(texts))
    logits = model.bias + sums / np.maximum(np.bincount(text_of[once], minlength=len(texts)), 1)
    return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score)`` of every row, from 0 to 1.

    Null and empty texts get the score of a text without any known word; repeated rows
    each give a row, and an empty table none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, part in text_slices(batch.column(1), SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), pa.array(toxicity(part, shared.value))],
                                                 [id_column, "score"])

    rows = docs.select(docs[id_column].cast("long").alias(id_column), docs[text_column].cast("string").alias("text"))
    return rows.mapInArrow(score, f"{id_column} long, score double")
