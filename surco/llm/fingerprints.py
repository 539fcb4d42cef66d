"""Fingerprints of documents from their least probable passages, to find texts that share parts.

Every window of 64 bytes gets a rank: how rare its entropy is among all windows of the
corpus.  A window that is the rarest of its surroundings often enough is a feature.
Features go into Bloom filters of 256 bytes, a new one after every 160 features.  The
likeness of two fingerprints is the overlap of their bits beyond what chance gives, so
texts that share half of their passages come near 0.5, and unrelated texts near 0.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surco.llm.neighbours import in_order_with_next
from surco.llm.words import mixed, text_bytes, text_slices

WINDOW = 64
#: Entropies are counted in so many steps from 0 to 6 bits.
STEPS = 1000
#: Windows with less entropy, such as runs of one character, are in too many texts to tell any apart.
LEAST_STEP = 100
#: Of 64 neighbouring groups of windows, so many must have the same rarest one.
POPULAR = 16
FILTER_BITS, FILTER_FEATURES, BITS_PER_FEATURE = 2048, 160, 5
STREAM_BYTES = 1 << 20

#: n * log2(n) in units of 2 ** -12, for n up to the window's length.
N_LOG_N = np.array([0] + [round(n * np.log2(n) * 4096) for n in range(1, WINDOW + 1)], np.int32)

PAIRS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
         "near_edited double, near_next double")


def window_entropies(data: np.ndarray) -> np.ndarray:
    """The entropy step of the window that starts at each byte, as far as windows fit."""
    n = len(data) - WINDOW + 1
    later, earlier = np.ones(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for d in range(1, WINDOW):
        same = (data[:-d] == data[d:]).view(np.uint8)
        later[:-d] += same
        earlier[d:] += same
    left, joined = later[: n - 1], earlier[WINDOW:]
    change = N_LOG_N[left - 1] - N_LOG_N[left] + N_LOG_N[joined + 1] - N_LOG_N[joined]
    # A byte that joins counts itself among the 63 before it, of which the one that leaves is none.
    first = N_LOG_N[np.bincount(data[:WINDOW])].sum()
    sums = np.concatenate(([first], first + np.cumsum(change, dtype=np.int64)))
    return ((6 * WINDOW * 4096 - sums) * STEPS // (6 * WINDOW * 4096)).astype(np.int32)


def pieces(size: int) -> Iterator[tuple[int, int]]:
    """Where to cut a long run of bytes so that each group of windows is whole in one piece."""
    for start in range(0, max(1, size - 2 * WINDOW + 2), STREAM_BYTES):
        yield start, min(size, start + STREAM_BYTES + 2 * WINDOW - 2)


def entropy_counts(texts: DataFrame) -> np.ndarray:
    """How many windows of all texts have each entropy step."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STEPS + 1, np.int64)
        for batch in batches:
            for _, part in text_slices(batch.column(0), 4 * STREAM_BYTES):
                data, _ = text_bytes(part)
                for start in range(0, len(data) - WINDOW + 1, STREAM_BYTES):
                    total += np.bincount(window_entropies(data[start : start + STREAM_BYTES + WINDOW - 1]), minlength=STEPS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(STEPS + 1)), pa.array(total)], ["step", "n"])

    rows = texts.mapInArrow(count, "step long, n long").groupBy("step").agg(F.sum("n")).collect()
    counts = np.zeros(STEPS + 1, np.int64)
    for step, n in rows:
        counts[step] = n
    return counts


def entropy_ranks(counts: np.ndarray) -> np.ndarray:
    """Rank of each entropy step, rarest first; steps that are no features come last."""
    order = np.argsort(counts, kind="stable")
    ranks = np.empty(STEPS + 1, np.int32)
    ranks[order] = np.arange(STEPS + 1)
    ranks[:LEAST_STEP] = STEPS + 1
    return ranks


def feature_places(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """First bytes of the windows that are features, for texts that follow each other in ``data``."""
    if len(data) < WINDOW:
        return np.zeros(0, np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    found, none = {}, np.int32((STEPS + 2) << 21)
    for start, end in pieces(len(data)):
        part = data[start:end]
        n = len(part) - WINDOW + 1
        whole = np.arange(start, start + n) + WINDOW <= ends[start : start + n]
        key = np.where(whole, ranks[window_entropies(part)] << 21 | np.arange(n, dtype=np.int32), none).astype(np.int32)
        least = np.concatenate((key, np.full(WINDOW - 1, none, np.int32)))
        for width in (1, 2, 4, 8, 16, 32):
            least = np.minimum(least[:-width], least[width:])
        least = least[: min(n, STREAM_BYTES)]
        least = least[whole[: len(least)] & (least < (STEPS + 1) << 21)]
        places, times = np.unique(least & ((1 << 21) - 1), return_counts=True)
        for place, n_times in zip((places + start).tolist(), times.tolist()):
            found[place] = found.get(place, 0) + n_times
    return np.array([p for p, n in found.items() if n >= POPULAR], np.int64)


def fingerprints(texts: pa.Array, ranks: np.ndarray) -> list[np.ndarray]:
    """The Bloom filters of each text, a row of bytes each.  A text without features is one itself, an empty one has none."""
    data, offsets = text_bytes(texts)
    places = np.sort(feature_places(data, offsets, ranks))
    views = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[places].view(np.uint64) if len(places) else np.zeros((0, 8), np.uint64)
    hashes = np.zeros(len(places), np.uint64)
    for i in range(views.shape[1]):
        hashes = mixed(hashes ^ views[:, i]) + np.uint64(i)
    bounds, out = np.searchsorted(places, offsets), []
    for i in range(len(texts)):
        own = hashes[bounds[i] : bounds[i + 1]]
        if not len(own) and offsets[i + 1] > offsets[i]:
            digest = hashlib.blake2b(data[offsets[i] : offsets[i + 1]].tobytes(), digest_size=8).digest()
            own = np.frombuffer(digest, "<u8")
        bits = np.zeros(-(-len(own) // FILTER_FEATURES) * FILTER_BITS, np.bool_)
        filters = np.arange(len(own)) // FILTER_FEATURES * FILTER_BITS
        for k in range(BITS_PER_FEATURE):
            bits[filters + (own >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = True
        out.append(np.packbits(bits).reshape(-1, FILTER_BITS // 8))
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Bit overlap from 0 (as much as chance gives) to 1, a mean over the filters of the shorter fingerprint."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b):
        a, b = b, a
    x, y = (np.unpackbits(f, axis=1).astype(np.float32) for f in (a, b))
    n_x, n_y = x.sum(axis=1)[:, None], y.sum(axis=1)[None, :]
    chance, most = n_x * n_y / FILTER_BITS, np.minimum(n_x, n_y)
    return float(np.clip((x @ y.T - chance) / np.maximum(most - chance, 1e-9), 0, 1).max(axis=1).mean())


def with_half_replaced(text: str, following: str) -> str:
    """The text with its last half replaced by as much of the start of the following text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def fingerprint_pairs(docs: DataFrame, ranks: np.ndarray | None = None, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Fingerprint every document and compare it with an edited copy and with the next document.

    The next document is that with the next higher id (after the last, the first); the
    edited copy has the last half of the text replaced by the start of the next one.
    Columns are those of ``PAIRS``; filters are in base64.  ``ranks`` may come from
    ``entropy_ranks`` over another corpus, so that fingerprints can be compared with
    its own.  A null text is empty and has an empty fingerprint, which is like another
    empty one only.  Repeated rows each give a row; an empty table gives none.
    """
    if ranks is None:
        ranks = entropy_ranks(entropy_counts(docs.select(docs[text_column].cast("string"))))

    def compare(ids: list, texts: list[str]) -> pa.RecordBatch:
        """One row for every text but the last."""
        edited = [with_half_replaced(a, b) for a, b in zip(texts, texts[1:])]
        own, changed = fingerprints(pa.array(texts, pa.large_string()), ranks), fingerprints(pa.array(edited, pa.large_string()), ranks)
        coded = lambda filters: [base64.b64encode(f.tobytes()).decode() for f in filters]
        columns = [ids, [len(t) for t in texts[:-1]], [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                   coded(own[:-1]), coded(changed), list(map(likeness, own, changed)), list(map(likeness, own, own[1:]))]
        kinds = [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in PAIRS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for number, text, ahead in zip(*(c.to_pylist() for c in batch.columns)):
                texts.append(text)
                size += len(text)
                if ahead:
                    if ids:
                        yield compare(ids, texts)
                    return
                if size > STREAM_BYTES and ids:
                    yield compare(ids, texts)
                    ids, texts, size = [], [text], len(text)
                ids.append(number)

    return in_order_with_next(docs, id_column, text_column).mapInArrow(run, PAIRS).withColumnRenamed("doc_id", id_column)
