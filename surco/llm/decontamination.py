"""Benchmark passages in documents, found even where words were replaced.

A spaced seed hashes the words at fixed places of a window and ignores those between.
Where a text repeats a benchmark passage with some words replaced, one of several seeds
falls on unchanged words only.  The seeds of the benchmark meet those of all documents;
around each hit the two texts are laid side by side and compared word by word.

The benchmark goes to the workers in blocks of a bounded number of words, each in one
pass over the documents, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surco.llm.words import MARKS, hashed_words, mixed, text_slices

#: Places of a window that count (1) and places that are ignored (0); six count in each.
#: However the replaced words lie in a passage that ``longest_match`` finds with eight or more equal words, one of these fits between them.
SEEDS = ("11010111", "100011111", "10110111", "1110111")
#: Words of benchmark passages that one pass holds in memory, about 60 bytes each.
BLOCK_WORDS = 1 << 21
SLICE_BYTES = 4 << 20

OVERLAPS = "doc_id long, item_id long, first_word long, n_words long, n_equal long"


class Passages(NamedTuple):
    """Benchmark passages as word hashes, and their seeds in order."""

    items: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    seeds: np.ndarray
    at: np.ndarray
    maybe: np.ndarray


def seed_hashes(words: np.ndarray, seed: int) -> np.ndarray:
    """The hash of seed number ``seed`` at every place where its window fits."""
    mask = SEEDS[seed]
    n = max(0, len(words) - len(mask) + 1)
    out = np.full(n, seed, np.uint64)
    for i, used in enumerate(mask):
        if used == "1":
            out += words[i : i + n] * mixed(np.array([i + 1], np.uint64))
    return out


def passages(items: pa.Table) -> Passages:
    """Seeds of all items; windows don't reach from one item into the next."""
    words, starts = hashed_words(pc.utf8_lower(items["text"].combine_chunks()), MARKS)
    ends = np.repeat(starts[1:], np.diff(starts))
    seeds, places = [], []
    for s, mask in enumerate(SEEDS):
        hashes = seed_hashes(words, s)
        inside = np.flatnonzero(np.arange(len(hashes)) + len(mask) <= ends[: len(hashes)])
        seeds.append(hashes[inside])
        places.append(inside)
    seeds, places = np.concatenate(seeds), np.concatenate(places)
    order = np.argsort(seeds)
    maybe = np.zeros(1 << 24, np.bool_)
    maybe[seeds >> np.uint64(40)] = True
    return Passages(items["item_id"].to_numpy(), words, starts, seeds[order], places[order], maybe)


def longest_match(equal: np.ndarray) -> tuple[int, int]:
    """First place and end of the stretch with the most equal words, where each unequal one costs two."""
    totals = np.concatenate(([0], np.cumsum(np.where(equal, 1, -2))))
    gains = totals - np.minimum.accumulate(totals)
    end = int(gains.argmax())
    return int(totals[: end + 1].argmin()), end


def overlaps(texts: pa.Array, known: Passages, min_words: int) -> list[tuple[int, int, int, int, int]]:
    """``(text, item, first word, words, equal words)`` for each text and item that overlap, at the best place."""
    words, starts = hashed_words(pc.utf8_lower(texts), MARKS)
    pairs = set()
    for s in range(len(SEEDS)):
        hashes = seed_hashes(words, s)
        where = np.flatnonzero(known.maybe[hashes >> np.uint64(40)])
        first = np.searchsorted(known.seeds, hashes[where])
        n = np.searchsorted(known.seeds, hashes[where], side="right") - first
        at = np.repeat(where, n)
        hits = np.repeat(first - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum()) if len(n) else first
        text = np.searchsorted(starts, at, side="right") - 1
        pairs.update(zip(text.tolist(), (at - known.at[hits]).tolist(),
                         (np.searchsorted(known.starts, known.at[hits], side="right") - 1).tolist()))
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for text, shift, item in pairs:
        a = max(known.starts[item] + shift, starts[text])
        b = min(known.starts[item + 1] + shift, starts[text + 1])
        equal = words[a:b] == known.words[a - shift : b - shift]
        first, end = longest_match(equal)
        n = int(equal[first:end].sum())
        if n >= min_words:
            found = (n, int(a - starts[text]) + first, end - first)
            best[text, item] = max(best.get((text, item), found), found)
    return sorted((text, int(known.items[item]), first, size, n) for (text, item), (n, first, size) in best.items())


def passage_blocks(benchmark: DataFrame, item_column: str, text_column: str) -> Iterator[Passages]:
    """The benchmark in blocks of about ``BLOCK_WORDS`` words."""
    items = benchmark.select(benchmark[item_column].cast("long").alias("item_id"), benchmark[text_column].cast("string").alias("text"))
    items = items.where("item_id is not null and text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // (4 * BLOCK_WORDS)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if part.num_rows:
            yield passages(part)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = 8, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row for each document and benchmark item that share a passage, with the columns of ``OVERLAPS``.

    Words are runs of letters, digits and non-ASCII characters, in lower case.
    A passage counts when at least ``min_words`` words are equal at the same distance
    from each other; words replaced between them are allowed, as long as they are fewer than one in three.
    With ``min_words`` of eight or more, every such passage is found.
    Items with fewer than eight words, and null or empty texts, overlap with nothing.
    Repeated rows of documents each give their rows.
    """
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].cast("string").alias("text"))
    context = docs.sparkSession.sparkContext
    found = docs.sparkSession.createDataFrame([], OVERLAPS)
    for block in passage_blocks(benchmark, item_column, item_text_column):
        known = context.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, part in text_slices(batch.column(1), SLICE_BYTES):
                    if hits := overlaps(part, known.value, min_words):
                        text, *rest = map(pa.array, zip(*hits))
                        ids = batch.column(0).slice(at, len(part)).take(text)
                        yield pa.RecordBatch.from_arrays([ids, *rest], [c.split()[0] for c in OVERLAPS.split(", ")])

        found = found.unionByName(rows.mapInArrow(search, OVERLAPS))
    return found.withColumnRenamed("doc_id", id_column)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_words: int = 8, text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no passage with the benchmark, with all their columns."""
    at = docs.columns.index(text_column)
    for block in passage_blocks(benchmark, item_column, item_text_column):
        known = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                kept = np.ones(batch.num_rows, np.bool_)
                for first, part in text_slices(batch.column(at), SLICE_BYTES):
                    kept[[first + hit[0] for hit in overlaps(part, known.value, min_words)]] = False
                yield batch.filter(pa.array(kept))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
