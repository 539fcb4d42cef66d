"""The languages of a text and their shares in it.

Each language is known by how frequent short byte sequences are in its texts.  A text is
taken for a mixture: every word comes from one of its languages.  Expectation maximisation
estimates the shares, and a further language counts only if it makes the text so much
likelier that it outweighs a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surco.llm.words import LOWER, text_bytes, text_slices, word_spans

#: Sequences of so many bytes, hashed to 2 ** PLACE_BITS places.
WIDTH, PLACE_BITS = 4, 16
PLACES = 1 << PLACE_BITS
SLICE_BYTES = 1 << 20

FOUND = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


class LanguageModel(NamedTuple):
    """Languages in order, and for each one the logarithm of every place's share in its texts."""

    names: list[str]
    logs: np.ndarray


def sequence_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The place of the sequence that starts at each byte, A-Z in lower case, and the first byte and end of each word."""
    data, offsets = text_bytes(texts)
    letters = np.concatenate([LOWER[data], np.full(WIDTH, 32, np.uint8)]).astype(np.uint32)
    code = sum(letters[i : i + len(data)] << np.uint32(8 * i) for i in range(WIDTH))
    return (code * np.uint32(0x9E3779B1) >> np.uint32(32 - PLACE_BITS)).astype(np.int32), *word_spans(data, offsets)


def fit_languages(docs: DataFrame, lang_column: str = "lang", text_column: str = "text", smoothing: float = 0.5) -> LanguageModel:
    """Count the sequences in all texts of each language; texts without a language, and nulls, are left out.

    The driver gets at most 2 ** ``PLACE_BITS`` counts for each language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for at, part in text_slices(batch.column(1), 8 * SLICE_BYTES):
                places, first, _ = sequence_places(part)
                sizes = np.diff(text_bytes(part)[1])
                number = np.repeat(langs.indices.to_numpy()[at : at + len(part)], sizes)
                keys, n = np.unique(number * np.int64(PLACES) + places, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(keys >> PLACE_BITS)), pa.array((keys & PLACES - 1).astype(np.int32)), pa.array(n)],
                    ["lang", "place", "n"])

    rows = docs.select(docs[lang_column].cast("string").alias("lang"), docs[text_column].cast("string").alias("text")).dropna()
    found = rows.mapInArrow(count, "lang string, place int, n long").groupBy("lang", "place").agg(F.sum("n").alias("n")).toArrow()
    langs = found["lang"].combine_chunks().dictionary_encode()
    names = sorted(langs.dictionary.to_pylist())
    counts = np.full((len(names), PLACES), smoothing)
    order = np.array([names.index(x) for x in langs.dictionary.to_pylist()], np.int64)
    counts[order[langs.indices.to_numpy()] if len(names) else [], found["place"].to_numpy()] += found["n"].to_numpy()
    return LanguageModel(names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def mixture(chances: np.ndarray, starts: np.ndarray, allowed: np.ndarray, turns: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the logarithm of the text's chance with them.

    ``chances`` has a row for each word: its chance in each language.  Texts have words, and start at ``starts``.
    """
    sizes = np.diff(np.append(starts, len(chances)))
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(turns):
        parts = chances * np.repeat(shares, sizes, axis=0)
        parts /= parts.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(parts, starts, axis=0) / sizes[:, None]
    total = (chances * np.repeat(shares, sizes, axis=0)).sum(axis=1)
    return shares, np.add.reduceat(np.log(total), starts)


def language_shares(texts: pa.Array, model: LanguageModel, penalty: float = 12, turns: int = 12) -> np.ndarray:
    """A row for each text with the share of each language; zeros for a text without words."""
    places, first, end = sequence_places(texts)
    starts = np.searchsorted(first, text_bytes(texts)[1])
    some = np.flatnonzero(np.diff(starts))
    shares = np.zeros((len(texts), len(model.names)))
    if not len(some) or not model.names:
        return shares
    # Each byte is in WIDTH sequences, so a sequence counts for one part in WIDTH.
    sums = np.stack([np.concatenate(([0], np.cumsum(logs[places], dtype=np.float64))) for logs in model.logs], axis=1)
    logs = (sums[end] - sums[first]) / WIDTH
    starts = starts[some]
    alone = np.add.reduceat(logs, starts, axis=0)
    highest = logs.max(axis=1, keepdims=True)
    chances, base = np.exp(np.maximum(logs - highest, -50)), np.add.reduceat(highest[:, 0], starts)
    chosen = np.eye(len(model.names))[alone.argmax(axis=1)]
    best, found = alone.max(axis=1), chosen.copy()
    sizes = np.diff(np.append(starts, len(chances)))
    # More languages can't make a text likelier than all of them together do.
    left = np.flatnonzero(base + mixture(chances, starts, np.ones_like(chosen), turns)[1] > best + penalty)
    while len(left):
        words = np.repeat(np.isin(np.arange(len(starts)), left), sizes)
        own, own_starts = chances[words], np.concatenate(([0], np.cumsum(sizes[left])))[:-1]
        tried = []
        for lang in range(len(model.names)):
            more = chosen[left].copy()
            more[:, lang] = 1
            tried.append((*mixture(own, own_starts, more, turns), more))
        likely = base[left] + np.stack([t[1] for t in tried])
        lang = likely.argmax(axis=0)
        gained = likely.max(axis=0) > best[left] + penalty
        for i in np.flatnonzero(gained):
            found[left[i]], chosen[left[i]], best[left[i]] = tried[lang[i]][0][i], tried[lang[i]][2][i], likely[lang[i], i]
        left = left[gained]
    shares[some] = found
    return shares


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text", penalty: float = 12) -> DataFrame:
    """``(id, lang_pred, score, languages)`` for every row: the main language, its share, and all languages by share.

    A further language must raise the logarithm of the text's chance by ``penalty``.  A null text, one
    without a letter, and any text if the model knows no language get ``und`` and 0.  Repeated rows each
    give a row; an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs[text_column].cast("string")
    rows = docs.select(docs[id_column].alias("id"), F.when(text.rlike(r"\p{L}"), text).alias("text"))
    names = ["id", "lang_pred", "score", "languages"]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
        for batch in batches:
            for at, part in text_slices(batch.column(1), SLICE_BYTES):
                found = []
                for shares in language_shares(part, known, penalty):
                    order = [i for i in np.argsort(-shares, kind="stable") if shares[i] > 0]
                    found.append([{"lang": known.names[i], "share": min(1.0, float(shares[i]))} for i in order])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), pa.array([f[0]["lang"] if f else "und" for f in found], pa.string()),
                     pa.array([f[0]["share"] if f else 0.0 for f in found], pa.float64()), pa.array(found, kind)], names)

    return rows.mapInArrow(identify, f"id {rows.schema['id'].dataType.simpleString()}, {FOUND}").withColumnRenamed("id", id_column)
