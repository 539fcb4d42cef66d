"""A word model with interpolated modified Kneser-Ney smoothing, as large as its corpus.

Spark counts all runs of ``order`` words, a share of them at a time, so that little of them is
on disk at once.  Each task writes its share of the counts as
arrays sorted by hash; workers map these files into memory and look up what they need, so
no process holds the model.

    P(w | u v) = (c(u v w) - D) / c(u v) + g(u v) * P(w | v)
    P(w | v)   = (k(v w) - D') / k(v) + g'(v) * P(w)
    P(w)       = (k(w) - D") / K + g" / (V + 1)

k of a run is the number of different words seen before it, k(v) the sum over the runs that v
begins, K that over all words and V the number of words.  Each length of runs has its own
discounts.  They depend on whether a count is 1, 2 or more and follow from how many counts
are 1, 2, 3 and 4.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surco.llm.links import shuffles_released
from surco.llm.shared_files import file_system, written_whole
from surco.llm.words import hashed_words, mixed, text_slices

#: What stands before the first word and after the last one; hashes of words have 56 bits.
START, END = np.uint64(1 << 57), np.uint64((1 << 57) + 1)
#: The runs around frequent words are dealt to so many files.
SPREAD = 16
#: Runs are counted in so many shares, each of which reads the texts again.
SHARES = 4
SLICE_BYTES = 4 << 20
COMBINED_RUNS = 3 << 20
FILE_ROWS = 2 << 20

#: Per run of words: how often it occurs, the sum of the counts of the runs that are one word longer and begin with it,
#: how many of these counts are 1, 2 and more, and how many words stand before it.
RUN_COUNTS = ("seen", "total", "once", "twice", "more", "before")
#: What the files hold per run beside its hash: the count, and for all but the longest runs also what follows them.
LONGEST, SHORTER = ["<u2"], ["<u2", "<f4", "<u2", "<u2", "<u2"]

SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def small_counts(counts: np.ndarray) -> np.ndarray:
    """Counts in 16 bits: exact up to 1,000, and to about 0.02 % beyond."""
    return np.rint(np.log2(np.maximum(counts, 1)) * 2000 + (counts > 0)).astype("<u2")


def full_counts(small: np.ndarray) -> np.ndarray:
    """The counts that ``small_counts`` packed."""
    return np.where(small > 0, np.rint(np.exp2((small - 1.0) / 2000)), 0)


def tokens(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The run of ``order`` words that ends with each word and each end of a text, as one array of hashes per place, and where each text starts."""
    hashes, starts = hashed_words(texts)
    own = np.insert(hashes >> np.uint64(8), starts[1:], END)
    starts = starts + np.arange(len(starts))
    place = np.arange(len(own)) - np.repeat(starts[:-1], np.diff(starts))
    return [np.where(place >= back, np.roll(own, back), START) for back in range(order - 1, 0, -1)] + [own], starts


def run_key(run: list[np.ndarray]) -> np.ndarray:
    """A hash of all words of a run."""
    key = mixed(run[0])
    for word in run[1:]:
        key = mixed(key + word)
    return key


def near_order(run: list[np.ndarray]) -> np.ndarray:
    """An order in which runs that share their inner words, then their first one, stand together, which makes them small on disk."""
    few = np.uint64((1 << 21) - 1)
    inner = run_key(run[1:-1]) if len(run) > 2 else np.zeros(len(run[0]), np.uint64)
    return np.argsort(inner >> np.uint64(42) << np.uint64(42) | (run[0] & few) << np.uint64(21) | run[-1] & few)


def prefix_bits(n: int) -> int:
    """How many leading bits of ``n`` sorted hashes an index of their places replaces, with 8 to 16 hashes for each value."""
    return max(0, n.bit_length() - 4)


def split_hashes(keys: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading bits of hashes by which ``n`` of them are indexed, and the next 32 bits."""
    bits = np.uint64(prefix_bits(n))
    return (keys >> np.uint64(1)) >> (np.uint64(63) - bits), ((keys << bits) >> np.uint64(32)).astype("<u4")


def run_part(run: list[np.ndarray], parts: int) -> np.ndarray:
    """The number of the file that holds a run; those that share all but their outer words are in few files."""
    if len(run) == 1:
        near = run[0]
    elif len(run) == 2:
        near = run[0] * np.uint64(SPREAD) + run[1] % np.uint64(SPREAD)
    else:
        near = run_key(run[1:-1]) * np.uint64(SPREAD) + run[0] % np.uint64(4) * np.uint64(4) + run[-1] % np.uint64(4)
    return ((mixed(near) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def summed(columns: list[np.ndarray], keys: int) -> list[np.ndarray]:
    """Sum the further columns of rows that agree in the first ``keys`` ones, by which they are sorted."""
    if not len(columns[0]):
        return columns
    changed = np.zeros(len(columns[0]), np.bool_)
    changed[0] = True
    for c in columns[:keys]:
        changed[1:] |= c[1:] != c[:-1]
    first = np.flatnonzero(changed)
    return [c[first] for c in columns[:keys]] + [np.add.reduceat(c, first) for c in columns[keys:]]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int, rows: int) -> Iterator[list[np.ndarray]]:
    """Columns of about ``rows`` sorted rows at a time, with equal keys summed and never parted."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        held.append([c.to_numpy() for c in batch.columns])
        if sum(len(h[0]) for h in held) >= rows:
            all_rows = summed([np.concatenate(c) for c in zip(*held)], keys)
            yield [c[:-1] for c in all_rows]
            held = [[c[-1:] for c in all_rows]]
    if held:
        yield summed([np.concatenate(c) for c in zip(*held)], keys)


def write_arrays(folder: str, size: int, share: int, number: int, counts: np.ndarray, keys: np.ndarray, arrays: list[np.ndarray]) -> None:
    """Sorted hashes and what belongs to them, in a file named by the runs' part and how many counts are 1, 2, 3 and 4."""
    few = "-".join(str((counts == k).sum()) for k in (1, 2, 3, 4))
    part = TaskContext.get().partitionId() * SHARES + share
    prefix, rest = split_hashes(keys, len(keys))
    index = np.searchsorted(prefix, np.arange((1 << prefix_bits(len(keys))) + 1, dtype=np.uint64)).astype("<u4")
    with written_whole(f"{folder}/{size}-{part:06d}-{number:04d}-{few}-{len(keys)}.counts") as out:
        for a in (index, rest, *arrays):
            out.write(np.ascontiguousarray(a).tobytes())


def word_columns(size: int) -> list[str]:
    return [f"word_{i}" for i in range(size)]


def run_batch(run: list[np.ndarray], counts: list[np.ndarray], names: tuple[str, ...], parts: int) -> pa.RecordBatch:
    """Rows with the number of their file, the counts of equal runs added up."""
    order = near_order(run)
    columns = summed([c[order] for c in (*run, *counts)], len(run))
    part = run_part(columns[: len(run)], parts)
    return pa.RecordBatch.from_arrays([pa.array(part), *(pa.array(c.view(np.int64)) for c in columns)],
                                      ["part", *word_columns(len(run)), *names])


def run_rows(size: int, names: tuple[str, ...]) -> str:
    return "part int, " + ", ".join(f"{c} long" for c in (*word_columns(size), *names))


def dealt(rows: DataFrame, size: int, parts: int) -> DataFrame:
    """Rows of equal runs one after the other in one partition, near those that share their inner words."""
    first, *others = word_columns(size)
    return rows.withColumn("part", F.expr(f"part div {SHARES}").cast("int")).repartitionById(parts, "part").sortWithinPartitions(*others[:-1], first, *others[-1:]).drop("part")


def count_runs(texts: DataFrame, order: int, parts: int, share: int) -> DataFrame:
    """How often each run of ``order`` words of one share occurs, added up for each stretch of texts."""

    def combined(runs: list[list[np.ndarray]]) -> pa.RecordBatch:
        run = [np.concatenate(c) for c in zip(*runs)]
        return run_batch(run, [np.ones(len(run[0]), np.int64)], ("seen",), parts)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, size = [], 0
        for batch in batches:
            for _, part in text_slices(batch.column(0), SLICE_BYTES):
                run = tokens(part, order)[0]
                own = run_part(run, parts) % SHARES == share
                runs.append([c[own] for c in run])
                size += len(runs[-1][0])
                if size >= COMBINED_RUNS:
                    yield combined(runs)
                    runs, size = [], 0
        if size:
            yield combined(runs)

    return texts.mapInArrow(count, run_rows(order, ("seen",)))


def fit_model(texts: DataFrame, folder: str, order: int = 3) -> str:
    """Count the runs of up to ``order`` words, at least two, of one column of texts and write the model under ``folder``; returns the folder.

    Null texts are empty and count as an end; without any rows the model knows no word.
    """
    if order < 2:
        raise ValueError(f"order must be at least 2, not {order}")
    spark = texts.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = tasks * SHARES
    between = f"{folder}/runs-{uuid.uuid4().hex}"

    def write_runs(size: int, share: int):
        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Write the runs, and return what they say of those that are a word shorter."""
            for number, columns in enumerate(whole_groups(batches, size, FILE_ROWS)):
                run, (seen, *follows) = [c.view(np.uint64) for c in columns[:size]], columns[size:]
                n = follows.pop() if follows else seen
                keys = run_key(run)
                by_key = np.argsort(keys)
                write_arrays(folder, size, share, number, n, keys[by_key], [c[by_key].astype(t) for c, t in zip(
                    (small_counts(n), *follows[:1], *map(small_counts, follows[1:])), SHORTER)])
                # Starts of texts alone begin runs but are none.
                ends = n > 0
                run, seen, n = [c[ends] for c in run], seen[ends], n[ends]
                zero = np.zeros(len(n), np.int64)
                as_first = [*run[:-1], zero, n, *(c.astype(np.int64) for c in (n == 1, n == 2, n > 2)), zero]
                as_last = [*run[1:], seen, *[zero] * 4, zero + 1]
                rows = [np.concatenate(c) for c in zip(as_first, as_last)]
                yield run_batch(rows[: size - 1], rows[size - 1 :], RUN_COUNTS, parts)
        return write

    def write_words(share: int):
        def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Write the words, and return how many there are in all, how many different ones and the sum of the words before them."""
            sums = np.zeros(3, np.int64)
            for number, (words, seen, total, *follows, before) in enumerate(whole_groups(batches, 1, FILE_ROWS)):
                keys = run_key([words.view(np.uint64)])
                by_key = np.argsort(keys)
                write_arrays(folder, 1, share, number, before, keys[by_key], [c[by_key].astype(t) for c, t in zip(
                    (small_counts(before), total, *map(small_counts, follows), seen), [*SHORTER, "<i8"])])
                sums += [seen.sum(), (seen > 0).sum(), before.sum()]
            yield pa.RecordBatch.from_pylist([{"sums": sums.tolist()}])
        return write

    sums = np.zeros(3, np.int64)
    for size in range(order, 0, -1):
        for share in range(SHARES):
            if size == order:
                rows = count_runs(texts, order, parts, share)
            else:
                stored = spark.read.schema(f"{run_rows(size, RUN_COUNTS)}, share int").parquet(f"{between}/{size}")
                rows = stored.where(F.col("share") == share).drop("share")
            rows = dealt(rows, size, tasks)
            with shuffles_released(spark):
                if size > 1:
                    shorter = rows.mapInArrow(write_runs(size, share), run_rows(size - 1, RUN_COUNTS))
                    (shorter.withColumn("share", F.col("part") % SHARES).write.mode("append").partitionBy("share")
                     .option("compression", "zstd").parquet(f"{between}/{size - 1}"))
                else:
                    sums += np.sum([r.sums for r in rows.mapInArrow(write_words(share), "sums array<long>").collect()], axis=0, dtype=np.int64)
            if size < order:
                store, name = file_system(f"{between}/{size}/share={share}")
                if store.get_file_info(name).type == fs.FileType.Directory:
                    store.delete_dir(name)
    with written_whole(f"{folder}/model.json") as out:
        out.write(json.dumps({"order": order, "parts": parts, "sums": sums.tolist()}).encode())
    return folder


def discounts(n: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from the numbers of counts that are 1, 2, 3 and 4."""
    if not all(n):
        return np.array([0, 0.5, 0.75, 0.75])
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0] + [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k) for k in (1, 2, 3)])


class Arrays:
    """The sorted arrays of one kind, mapped into memory file by file."""

    def __init__(self, files: dict[int, list[str]], types: list[str]):
        self.files = {part: [self._mapped(f, types) for f in names] for part, names in files.items()}
        self.types = types

    @staticmethod
    def _mapped(path: str, types: list[str]) -> list[np.ndarray]:
        store, name = file_system(path)
        n, at, out = int(path.rpartition("-")[2].partition(".")[0]), 0, []
        sizes = [(1 << prefix_bits(n)) + 1] + [n] * (len(types) + 1)
        if isinstance(store, fs.LocalFileSystem):
            data = np.memmap(name, np.uint8, "r")
        else:  # a store that can't be mapped: by way of a local file without a name
            with tempfile.TemporaryFile() as local, store.open_input_stream(name) as source:
                while part := source.read(16 << 20):
                    local.write(part)
                local.flush()
                data = np.memmap(local, np.uint8, "r")
        for rows, t in zip(sizes, ["<u4", "<u4", *types]):
            size = rows * np.dtype(t).itemsize
            out.append(data[at : at + size].view(t))
            at += size
        return out

    def find(self, keys: np.ndarray, parts: np.ndarray) -> list[np.ndarray]:
        """The columns beside each key; 0 where it is unknown."""
        out = [np.zeros(len(keys), t) for t in self.types]
        order = np.argsort(parts, kind="stable")
        bounds = np.flatnonzero(np.diff(parts[order], prepend=-1, append=-1))
        for a, b in zip(bounds, bounds[1:]):
            rows = order[a:b]
            for index, known, *columns in self.files.get(int(parts[rows[0]]), ()):
                if len(known):
                    prefix, rest = split_hashes(keys[rows], len(known))
                    at, end = index[prefix].astype(np.int64), index[prefix + np.uint64(1)].astype(np.int64)
                    for _ in range(int((end - at).max()).bit_length()):
                        middle = (at + end) // 2
                        below = (at < end) & (known[np.minimum(middle, len(known) - 1)] < rest)
                        at, end = np.where(below, middle + 1, at), np.where(below, end, middle)
                    at = np.minimum(at, len(known) - 1)
                    hit = (known[at] == rest) & (at >= index[prefix]) & (at < index[prefix + np.uint64(1)])
                    for o, c in zip(out, columns):
                        o[rows[hit]] = c[at[hit]]
        return out


class Model:
    """Scores texts with the files under a folder."""

    def __init__(self, folder: str):
        store, name = file_system(folder)
        with store.open_input_stream(f"{name}/model.json") as file:
            about = json.loads(file.read())
        self.order, self.parts = about["order"], about["parts"]
        self.n_tokens, self.n_words, self.n_pairs = about["sums"]
        files = sorted(f.base_name for f in store.get_file_info(fs.FileSelector(name)) if f.base_name.endswith(".counts"))
        self.runs, self.discounts, self.starts = {}, {}, {}
        for size in range(1, self.order + 1):
            own = [f for f in files if f.startswith(f"{size}-")]
            by_part = {int(k): [f"{folder}/{f}" for f in g] for k, g in groupby(own, lambda f: f.split("-")[1])}
            self.runs[size] = Arrays(by_part, LONGEST if size == self.order else SHORTER + ["<i8"] * (size == 1))
            few = np.sum([[0] * 4, *([int(n) for n in f.split("-")[3:7]] for f in own)], axis=0).tolist()
            self.discounts[size] = discounts(few)
            if size < self.order:
                self.starts[size] = self._find([np.array([START])] * size)[1:5]
            if size == 1:
                # What the discounts of single words leave for all words alike.
                m = np.array([*few[:2], max(0, self.n_words - few[0] - few[1])])
                self.even = (m @ self.discounts[1][1:] / self.n_pairs if self.n_pairs else 1.0) / (self.n_words + 1)

    def _find(self, run: list[np.ndarray]) -> list[np.ndarray]:
        """What the files hold of each run, looked up once for equal ones."""
        keys, example, back = np.unique(run_key(run), return_index=True, return_inverse=True)
        return [c[back] for c in self.runs[len(run)].find(keys, run_part([c[example] for c in run], self.parts))]

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """For each text: tokens, known tokens, and the logarithms of its probability by word counts and by the model."""
        run, starts = tokens(texts, self.order)
        less = lambda n, size: n - self.discounts[size][np.minimum(n, 3).astype(np.int8)]
        before, *follows, seen = self._find(run[-1:])
        n = full_counts(before)
        p = less(n, 1) / max(1, self.n_pairs) + self.even
        for size in range(2, self.order + 1):
            # The words before a token are the run that ends with the token before it.
            total, *kinds = (np.roll(c, 1) for c in follows)
            for c, at_start in zip((total, *kinds), self.starts[size - 1]):
                c[starts[:-1]] = at_start
            left = sum(d * full_counts(c) for d, c in zip(self.discounts[size][1:], kinds))
            small, *follows = self._find(run[-size:])
            p = np.where(total > 0, (less(full_counts(small), size) + left * p) / np.maximum(total, 1), p)
        base = (seen + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1))
        add = lambda x: np.add.reduceat(x, starts[:-1]) if len(x) else x
        return [np.diff(starts), add((seen > 0).astype(np.int64)), add(np.log10(base)), add(np.log10(p))]


@lru_cache(maxsize=2)
def opened(folder: str) -> Model:
    """This worker's view of a model."""
    return Model(folder)


def score_documents(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The columns of ``SCORES`` for every row, by the model under ``folder``.

    Words are runs of characters other than white space, A-Z in lower case; the end of a
    text counts as one more token, so null and empty texts have one.  Both scores are
    logarithms to base 10: ``base_score`` from smoothed word counts alone, ``score`` from the
    model.  ``perplexity`` turns them into a figure per token.  Repeated rows each give a row.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = opened(folder)
        for batch in batches:
            for at, part in text_slices(batch.column(1), SLICE_BYTES):
                n, known, base, own = map(pa.array, model.score(part))
                all_tokens = pa.array(np.full(len(part), model.n_tokens, np.int64))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(part)), n, known, all_tokens, base, own],
                                                 [c.split()[0] for c in SCORES.split(", ")])

    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].cast("string").alias("text"))
    return rows.mapInArrow(score, SCORES).withColumnRenamed("doc_id", id_column)


def perplexity(score: Column, n_tokens: Column) -> Column:
    """Perplexity per token of a text with this score."""
    return F.pow(F.lit(10.0), -score / n_tokens)
