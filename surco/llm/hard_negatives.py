"""Hard negatives for training embeddings: rows of other labels that come close to an anchor's positives.

Scores are exact inner products of whole numbers.  Several candidates share one wide number:
each component gets a field of its own that is wide enough for the whole sum, so that one
multiplication by the anchor's component serves them all and the fields never mix.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Anchors and candidates are compared in blocks of about so many rows at most, candidates in at least so many.
ANCHOR_ROWS, CANDIDATE_ROWS, LEAST_ROWS = 1 << 12, 1 << 16, 1 << 10
#: So many anchors of a block are multiplied at a time.
SLICE_ROWS = 64
#: A double holds whole numbers of so many bits exactly, and multiplies much faster than longer integers.
DOUBLE_BITS = 53

SCORES = "anchor_id long, positive_id long, positive_score long, id long, score long"


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of each anchor with each row; both hold whole numbers, a vector per row."""
    low_a, low_r = (int(x.min(initial=0)) for x in (anchors, rows))
    a, r = anchors - low_a, rows - low_r
    bits = max(1, (anchors.shape[1] * int(a.max(initial=0)) * int(r.max(initial=0))).bit_length())
    # Python's integers take over where not even one field fits into a double.
    kind, fields = (np.float64, DOUBLE_BITS // bits) if bits <= DOUBLE_BITS else (object, 4)
    r = np.concatenate([r, np.zeros((-len(r) % fields, r.shape[1]), r.dtype)]).astype(object if kind is object else np.int64)
    wide = sum(r[i::fields] << bits * i for i in range(fields))
    products = a.astype(kind) @ wide.astype(kind).T
    products = products if kind is object else products.astype(np.int64)
    biased = np.empty((len(a), len(r)), products.dtype)
    for i in range(fields):
        biased[:, i::fields] = products >> bits * i & (1 << bits) - 1
    sums = [x.astype(products.dtype).sum(axis=1) for x in (a, r)]
    out = biased + low_r * sums[0][:, None] + low_a * sums[1][None, :] + low_a * low_r * anchors.shape[1]
    return out[:, : len(rows)].astype(np.int64)


def dense(rows: pa.Table, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    lists = rows["vector"].combine_chunks()
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = lists.flatten().to_numpy()
    return out


def one_each(rows: pa.Table) -> pa.Table:
    """The first row of each id, by label and vector where they differ."""
    if len(rows["id"].unique()) == len(rows):
        return rows
    keys = list(zip(*(rows[c].to_pylist() for c in ("id", "label", "vector"))))
    order = sorted(range(len(keys)), key=keys.__getitem__)
    return rows.take([i for n, i in enumerate(order) if not n or keys[i][0] != keys[order[n - 1]][0]])


def highest(among: np.ndarray, scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Of the marked places the ``n`` with the highest scores, equal ones by id."""
    at = np.flatnonzero(among)
    if len(at) > n:
        at = at[scores[at] >= np.partition(scores[at], -n)[-n]]
    return at[np.lexsort((ids[at], -scores[at]))[:n]]


def compared(anchors: DataFrame, rows: DataFrame, anchor_blocks: int, row_blocks: int, choose: Callable) -> DataFrame:
    """The columns of ``SCORES``: what ``choose`` takes for an anchor from each block of rows.

    ``choose(anchor, ids, labels, scores)`` yields positives, as id and score, with places in the block.
    All rows of one id are in the same block.
    """
    names = [c.split()[0] for c in SCORES.split(", ")]

    def compare(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple] = []
        anchors, rows = one_each(anchors), one_each(rows)
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        width = max((pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in (anchors, rows)), default=0)
        candidates = dense(rows, width)
        for first in range(0, len(anchors) if len(rows) else 0, SLICE_ROWS):
            part = anchors.slice(first, SLICE_ROWS)
            for anchor, scores in zip(part.drop(["vector"]).to_pylist(), inner_products(dense(part, width), candidates)):
                for (positive, score), at in choose(anchor, ids, labels, scores):
                    found.append((*(np.full(len(at), x) for x in (anchor["id"], positive, score)), ids[at], scores[at]))
        columns = [np.concatenate(c) for c in zip(*found)] or [[]] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names)

    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    # Both sides come from one table: new names let Spark tell them apart.
    dealt = [t.select(*(F.col(c).alias(c) for c in t.columns), a.alias("anchor_block"), r.alias("row_block")).groupBy("anchor_block", "row_block") for t, a, r in (
        (anchors, block(anchor_blocks), every(row_blocks)), (rows, every(anchor_blocks), block(row_blocks)))]
    return dealt[0].cogroup(dealt[1]).applyInArrow(compare, SCORES)


def first_rows(scored: DataFrame, keys: list[str], n: int) -> DataFrame:
    """For each key the ``n`` rows with the highest scores, equal ones by id, with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
                        scale: int = 256, id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for each anchor and positive.

    A score is the inner product with the anchor, each component being the whole part of ``scale``
    times the number.  An anchor's positives are the ``positives`` other rows of its label with the
    highest scores.  Hard negatives of a positive are the ``negatives`` rows of other labels with the
    highest scores among those from ``least`` to ``most`` percent of the positive's: nearer ones may well
    be positives without their label.  Equal scores go by id.

    Rows without an id, a label or a vector, and those with a null or non-finite component, take no
    part; of rows that share an id one does.  Shorter vectors count as ending in zeros.  An empty
    table, and one without anchors, gives no rows.  Labels are whole numbers, and scores must fit into a long.
    """
    vector = F.col(vector_column)
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    kept = (rows.where(usable & F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                    F.transform(vector, lambda x: F.floor(scale * x.cast("double"))).alias("vector"), is_anchor.alias("is_anchor")))
    anchors, candidates = kept.where("is_anchor").drop("is_anchor"), kept.drop("is_anchor")
    n_rows, n_anchors = kept.agg(F.count("*"), F.count_if("is_anchor")).first()
    # Blocks for every task while they are not too small, more where they would get too large.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = (n_anchors // ANCHOR_ROWS + 1, max(n_rows // CANDIDATE_ROWS, min(tasks, n_rows // LEAST_ROWS)) + 1)

    def same_label(anchor, ids, labels, scores):
        yield (0, 0), highest((labels == anchor["label"]) & (ids != anchor["id"]), scores, ids, positives)

    def other_label(anchor, ids, labels, scores):
        others = labels != anchor["label"]
        for positive in anchor["positives"]:
            near = (least * positive["score"] <= 100 * scores) & (100 * scores <= most * positive["score"])
            yield (positive["id"], positive["score"]), highest(others & near, scores, ids, negatives)

    near = first_rows(compared(anchors, candidates, *blocks, same_label), ["anchor_id"], positives)
    chosen = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    hard = first_rows(compared(anchors.join(chosen, "id"), candidates, *blocks, other_label), ["anchor_id", "positive_id"], negatives)
    return hard.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                       F.col("score").alias("negative_score"))
