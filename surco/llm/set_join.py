"""Documents whose sets of word runs are nearly equal, found without comparing all pairs.

A document is the set of its runs of a few words.  Put the runs of every set in one
order, rarest first.  Two sets with a high Jaccard similarity then share a run within
the first few of each, so only those are joined (prefix filter).  A pair goes on only if
the sizes (length filter), the places of the shared run (positional filter) and the parities
of the numbers of runs in 256 hash ranges (suffix filter) still allow the similarity.  What is
left is verified once a pair on the whole sets.

A run is at most as frequent as its rarest word, so word counts give the order.  A run
with a word that occurs once in all texts has no partner, and a set whose first runs are
all of that kind has none either: most documents leave the search there.

Equal sets are one node of the search.  Large groups of near copies are not expanded into
pairs: each run's sets are first compared with one of them, and only sets that are then
still not connected with all.  Runs that occur in the same sets count once, and two sets
are compared at the first run that they share, not at each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surco.llm.links import components, saved, shuffles_released
from surco.llm.shared_files import file_system, written_whole
from surco.llm.words import hashed_words, mixed, text_slices, word_windows

#: Numbers of 64 bits that hold a set's parities: one bit for each hash range, 1 for an odd number of runs.
#: Each bit in which two sets differ stands for at least one run that only one of them has.
PARITIES = 4
#: Tables that go to all workers have 2 ** this many bytes at any size of the corpus.
TABLE_BITS = 25
#: They are written in 2 ** this many files.
FILE_BITS = 6
#: So many runs of each set tell whether two sets already met at an earlier one.
BEGIN = 8
#: Texts are cut into runs this many bytes at a time: each worker needs about 16 times that for it.
SLICE_BYTES = 1 << 20

SETS = "doc_id long, n_shingles long, set_id long, parities array<long>, place int, first array<long>"


def write_table(rows: DataFrame, key: str, level: Column, folder: str) -> str:
    """Write a table of 2 ** ``TABLE_BITS`` bytes with the highest ``level`` of the keys at each place; returns the folder.

    The upper bits of a key, which is a hash, are its place; where there is no key stands 0.
    Tasks write parts of the table, and workers read them: the driver has none of it.
    """
    size = TABLE_BITS - FILE_BITS

    def write(part: pa.Table) -> pa.Table:
        levels, at = np.zeros(1 << size, np.uint8), part["place"].to_numpy()
        levels[at & (1 << size) - 1] = part["level"].to_numpy()
        number = int(at[0] >> size)
        with written_whole(f"{folder}/{number}.levels") as out:
            out.write(levels.tobytes())
        return pa.table({"number": pa.array([number], pa.int32())})

    found = rows.groupBy(F.shiftrightunsigned(key, 64 - TABLE_BITS).cast("int").alias("place")).agg(F.max(level.cast("int")).alias("level"))
    with shuffles_released(rows.sparkSession):
        found.groupBy(F.shiftright("place", size)).applyInArrow(write, "number int").agg(F.count("*")).first()
    return folder


@lru_cache(maxsize=1)
def table_of(folder: str) -> np.ndarray:
    """This worker's copy of a table."""
    store, name = file_system(folder)
    table = np.zeros(1 << TABLE_BITS, np.uint8)
    for file in store.get_file_info(fs.FileSelector(name, allow_not_found=True)):
        if file.base_name.endswith(".levels"):
            first = int(file.base_name.partition(".")[0]) << TABLE_BITS - FILE_BITS
            with store.open_input_stream(file.path) as source:
                table[first : first + (1 << TABLE_BITS - FILE_BITS)] = np.frombuffer(source.read(), np.uint8)
    return table


def places(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(64 - TABLE_BITS)


def word_levels(texts: DataFrame, folder: str) -> str:
    """Write a table of how frequent words are in all texts: 0 for a word that occurs once, else about 6 times the binary logarithm."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch.column(0), SLICE_BYTES):
                words, counts = np.unique(hashed_words(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])

    counted = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    return write_table(counted, "word", F.least(F.lit(255), F.floor(6 * F.log2("n"))), folder)


def run_sets(texts: pa.Array, width: int, levels: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
    """The distinct runs of each text in order, and the level of each run's rarest word; nothing for a text without words."""
    words, starts = hashed_words(texts)
    keys, bounds = word_windows(words, starts, width)
    low = np.ones(len(words), np.uint8) if levels is None else levels[places(words)]
    level = low.copy()
    for i in range(1, width):
        low[:-i] = np.minimum(low[:-i], level[i:])
    low = low[np.repeat(starts[:-1] - bounds[:-1], np.diff(bounds)) + np.arange(len(keys))]
    for size, a, b in zip(np.diff(starts).tolist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        if a == b:
            yield None
        else:
            runs, at = np.unique(keys[a:b], return_index=True)
            yield runs, low[a:b][at] if size >= width else np.ones(1, np.uint8)


def id_of(runs: np.ndarray) -> int:
    """A set's id, from its runs alone."""
    return int(mixed(mixed(runs ^ np.uint64(len(runs))).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def document_sets(docs: DataFrame, levels: str, width: int, percent: int) -> DataFrame:
    """The columns of ``SETS`` for every row; the last three only where the set may have a partner.

    ``first`` are the runs that a partner must share one of, the first of them at ``place`` in
    the order.  Of equal sets that one task meets, one carries them.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for at, part in text_slices(batch.column(1), SLICE_BYTES):
                rows = []
                for found in run_sets(part, width, table_of(levels)):
                    if found is None:
                        rows.append((0, None, None, None, None))
                        continue
                    runs, rarity = found
                    n, set_id, alone = len(runs), id_of(runs), int((rarity == 0).sum())
                    prefix = n - -(-percent * n // 100) + 1
                    if alone >= prefix or set_id in seen:
                        rows.append((n, set_id, None, None, None))
                        continue
                    seen.add(set_id)
                    odd = np.bincount((runs % np.uint64(64 * PARITIES)).astype(np.int64), minlength=64 * PARITIES) & 1
                    rows.append((n, set_id, np.packbits(odd.astype(np.uint8)).view(np.int64), alone, runs[np.argsort(rarity, kind="stable")[alone:prefix]].view(np.int64)))
                kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))],
                    [c.split()[0] for c in SETS.split(", ")])

    return docs.mapInArrow(build, SETS)


def whole_sets(texts: DataFrame, wanted: DataFrame, width: int, folder: str) -> DataFrame:
    """``(set_id, runs)`` of the sets whose ids are in the one column of ``wanted``, and perhaps a few more."""
    write_table(wanted, wanted.columns[0], F.lit(1), folder)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, table = set(), table_of(folder)
        for batch in batches:
            for _, part in text_slices(batch.column(0), SLICE_BYTES):
                rows = []
                for found in run_sets(part, width):
                    if found and (set_id := id_of(found[0])) not in seen and table[places(np.array([set_id]).view(np.uint64))[0]]:
                        seen.add(set_id)
                        rows.append((set_id, found[0].view(np.int64)))
                if rows:
                    ids, runs = zip(*rows)
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(runs, pa.list_(pa.int64()))], ["set_id", "runs"])

    return texts.mapInArrow(build, "set_id long, runs array<long>").dropDuplicates(["set_id"])


def may_match(percent: int):
    """Whether sizes, places of the shared run and parities of rows ``x`` and ``y`` allow the similarity.

    Before the shared run, two sets can only have runs in common that are first runs of both: of
    those that any other set has among its first ones, ``shared`` come before it.
    """
    least = F.ceil(percent * (F.col("x.n") + F.col("y.n")) / (100 + percent))
    after = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    apart = reduce(add, (F.bit_count(F.col(f"x.odd{i}").bitwiseXOR(F.col(f"y.odd{i}"))) for i in range(PARITIES)))
    return ((100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n"))
            & (after + F.least("x.shared", "y.shared") >= least)
            & (apart <= F.col("x.n") + F.col("y.n") - 2 * least))


def telling_entries(entries: DataFrame) -> DataFrame:
    """Leave one run of all those that occur in the same sets, the first in the order: the others would only give the same pairs again.

    ``begin`` are the first ``BEGIN`` of the runs that are left of a set.
    """
    sets = entries.groupBy("run").agg(
        F.count("*").alias("n"), F.bit_xor("set_id").alias("x"), F.bit_xor(F.xxhash64("set_id")).alias("y"), F.min("place").alias("place"))
    first = sets.groupBy("n", "x", "y").agg(F.min(F.struct("place", "run"))["run"].alias("run")).select("run")
    in_order = Window.partitionBy("set_id").orderBy("place")
    left = entries.join(first, "run", "left_semi").withColumn("nth", F.row_number().over(in_order))
    begin = F.collect_list(F.when(F.col("nth") <= BEGIN, F.col("run")))
    return left.withColumn("begin", begin.over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).drop("nth")


def first_in_common(percent: int) -> Column:
    """Whether the shared run of rows ``x`` and ``y`` can be the first that they share, so that most pairs come up only once.

    All that two sets have in common stands at or after that run in both.
    """
    least = F.ceil(percent * (F.col("x.n") + F.col("y.n")) / (100 + percent))
    return ((F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) >= least)
            & (F.coalesce(F.get(F.array_intersect("x.begin", "y.begin"), F.lit(0)), F.col("x.run")) == F.col("x.run")))


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int, folder: str) -> DataFrame:
    """The pairs ``(a, b)`` of set ids whose whole sets are similar enough."""
    sets = whole_sets(texts, pairs.select(F.explode(F.array("a", "b")).alias("set_id")), width, folder)
    both = (pairs.join(sets.select(F.col("set_id").alias("a"), F.col("runs").alias("runs_a")), "a")
            .join(sets.select(F.col("set_id").alias("b"), F.col("runs").alias("runs_b")), "b"))
    common = F.size(F.array_intersect("runs_a", "runs_b"))
    return both.where(100 * common >= percent * (F.size("runs_a") + F.size("runs_b") - common)).select("a", "b")


def similar_documents(docs: DataFrame, folder: str, width: int = 5, percent: int = 80,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` of every row: its group of near copies.

    Words are runs of characters other than white space, A-Z in lower case.  Two
    documents link when their sets of ``width``-word runs have a Jaccard similarity
    of ``percent`` / 100 or more; fewer words count as one run.  ``component_id`` is
    the smallest id that links reach, the document's own included.  Null and empty
    texts have no runs and link with nothing; a row without an id can join a group but
    doesn't name it (null if the group has no id).  Repeated rows each give a row, and
    an empty table none.
    Intermediate tables are written under ``folder``.
    """
    rows = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].cast("string").alias("text"))
    texts = rows.select("text")
    documents = saved(document_sets(rows, word_levels(texts, f"{folder}/words"), width, percent), f"{folder}/sets")
    carried = documents.where("first is not null")
    entries = carried.select("set_id", F.col("n_shingles").cast("int").alias("n"), "place", F.posexplode("first").alias("i", "run"))
    # The set with the fewest rarer runs before a shared one has the fewest runs of its own: the others derive from it.
    entries = entries.withColumn("place", F.col("place") + F.col("i")).withColumn(
        "rank", F.shiftleft(F.col("place").cast("long"), 32) + F.shiftrightunsigned("set_id", 32)).drop("i")
    heads = saved(entries.groupBy("run").agg(F.min("rank").alias("head"), F.min("set_id").alias("a"), F.max("set_id").alias("b"))
                  .where("a <> b").select("run", "head"), f"{folder}/heads")
    parities = carried.groupBy("set_id").agg(F.first("parities").alias("odd"))
    entries = saved(
        entries.join(heads, "run").select("run", (F.col("rank") == F.col("head")).alias("is_head"), "set_id", "n", "place").distinct()
        .join(parities, "set_id").withColumn("shared", F.row_number().over(Window.partitionBy("set_id").orderBy("place")) - 1)
        .select("*", *(F.col("odd")[i].alias(f"odd{i}") for i in range(PARITIES))).drop("odd"),
        f"{folder}/shared")
    entries = saved(telling_entries(entries), f"{folder}/entries")

    # Compare with one set of each run, then with all: each time only sets that are not connected yet.
    links, groups = None, None
    for turn, others in enumerate(("is_head", "true")):
        known = entries.withColumn("label", F.col("set_id")) if groups is None else saved(
            entries.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id")),
            f"{folder}/entries-{turn}")
        mains = (known.groupBy("run", "label").count().groupBy("run")
                 .agg(F.max(F.struct("count", "label")).alias("top"), F.count("*").alias("labels")).where("labels > 1"))
        outside = known.join(mains.select("run", F.col("top.label").alias("main")), "run").where("label <> main") if others == "true" else known
        # With one set alone, two sets may miss each other at the first run that they share.
        allowed = may_match(percent) & first_in_common(percent) if others == "true" else may_match(percent)
        pairs = saved(outside.alias("x").join(known.where(others).alias("y"), (F.col("x.run") == F.col("y.run"))
                                              & (F.col("x.label") != F.col("y.label")) & allowed)
                      .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")).distinct(),
                      f"{folder}/pairs-{turn}")
        near = saved(verified(pairs, texts, width, percent, f"{folder}/wanted-{turn}"), f"{folder}/links-{turn}")
        links = near if links is None else links.unionByName(near)
        # The first turn only spares comparisons: one pass finds the groups around its heads.
        groups = saved(components(links, f"{folder}/folded-{turn}", passes=None if turn else 1), f"{folder}/groups-{turn}")

    named = documents.select("doc_id", "n_shingles", "set_id").join(
        groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    least = named.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("least"))
    return named.join(least, "label", "left").select(
        F.col("doc_id").alias(id_column), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))
