"""Mix the sources of a corpus to target weights.

The texts of each source are laid end to end and cut into blocks of equal length.
Each output shard has a number of slots; how many of them go to each source is drawn
from the target shares.  A source's n-th slot takes the block that a pseudorandom
permutation of its blocks puts at place n, so no block comes a second time before all
have come once.  Blocks and slots meet in one join on the block's number.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surco.llm.links import saved

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of a source that are laid out side by side, so that no source is sorted in one task.
SPREAD = 1024
#: So many slots of a source are made at a time.
SLOTS = 1 << 13


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``(source, source_no, source_size, target)`` from ``(source, size)``: how many words the mix takes of each.

    Sources by code point, null last, get the weights in turn.  They share ``share``
    times all words; none gets more than ``most`` times its own, and what is over goes
    to the others by weight.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    numbered = each.withColumn("source_no", F.row_number().over(ordered) - 1)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("source_no") % len(weights) + 1).cast("int"))
    # Sources reach their limit in the order of size by weight.  Of each, what would it get if all before it were full?
    full_first = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    before, after = full_first.rowsBetween(Window.unboundedPreceding, -1), full_first.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rate = (share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
            ) / F.sum("weight").over(after)
    rated = numbered.withColumn("weight", weight).withColumn("rate", rate)
    is_open = F.col("rate") * F.col("weight") < most * F.col("source_size")
    level = F.min(F.when(is_open, F.struct(F.col("source_size") / F.col("weight"), "source_no", "rate"))).over(everything)["rate"]
    target = F.least(most * F.col("source_size"), F.coalesce(level * F.col("weight"), most * F.col("source_size")))
    return rated.select("source", "source_no", "source_size", target.cast("double").alias("target"))


def uniform(*parts) -> Column:
    """A number from 0 up to 1 that depends on the given columns only."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / float(1 << 53)


def permuted(index: Column, n: Column, key: Column, seed: int, turns: int = 24) -> Column:
    """The place of ``index`` in a pseudorandom permutation of 0 to ``n - 1``.

    Each turn pairs every number x with (k - x) modulo n, and swaps the two or not
    as a hash of the pair says; such turns permute a range of any length.
    """

    def turn(x: Column, t: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(F.lit(seed), key, t), n) - x, n)
        return F.when(F.xxhash64(F.lit(seed), key, t, F.greatest(x, other)) % 2 == 0, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(turns)), index.cast("long"), turn)


def drawn_slots(sources: DataFrame, block_words: int, shard_slots: int, most: float, seed: int) -> DataFrame:
    """``(source_no, shard, turn, block)`` for every slot of every shard.

    A shard gives each source the whole part of its expected number of slots; the few
    slots left are multinomial draws from the remainders.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("slots").over(everything)
    shares = (sources.where("target > 0")
              .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
              .withColumn("slots", F.col("target") / F.col("source_size") * F.col("blocks"))
              .withColumn("shards", F.ceil(total / shard_slots))
              .withColumn("expected", F.col("slots") / F.col("shards"))
              .withColumn("part", F.col("expected") - F.floor("expected")))
    upto = F.sum("part").over(Window.orderBy("source_no"))
    parts = F.sum("part").over(everything)
    shares = shares.withColumn("upto", upto).withColumn("draws", F.round(parts).cast("int")).withColumn("parts", parts)
    shards = shares.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    wins = F.when(F.col("draws") > 0, F.size(F.filter(F.sequence(F.lit(1), F.col("draws")), lambda i: (
        (uniform(F.lit(seed), "shard", i) * F.col("parts") < F.col("upto"))
        & (uniform(F.lit(seed), "shard", i) * F.col("parts") >= F.col("upto") - F.col("part")))))).otherwise(0)
    counts = shards.withColumn("n", F.floor("expected") + wins)
    last = F.least(F.sum("n").over(Window.partitionBy("source_no").orderBy("shard")), F.floor(most * F.col("blocks")))
    slots = counts.withColumn("last", last).withColumn("first", F.greatest(F.lit(0), F.lag("last", 1, 0).over(
        Window.partitionBy("source_no").orderBy("shard")))).where("last > first")
    # A few rows stand for all slots: deal stretches of them to all tasks before there are many.
    tasks = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stretches = slots.withColumn("begin", F.explode(F.sequence("first", F.col("last") - 1, F.lit(SLOTS).cast("long")))).repartition(
        tasks, "source_no", "begin")
    each = stretches.withColumn("slot", F.explode(F.sequence("begin", F.least(F.col("begin") + SLOTS, "last") - 1)))
    return each.select("source_no", "shard", F.floor(F.col("slot") / F.col("blocks")).alias("turn"),
                       permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("source_no"), seed).alias("block"))


def mix_sources(docs: DataFrame, folder: str, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2,
                block_words: int = 64, shard_slots: int = 1 << 18, seed: int = 7, distinct: bool = False,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> tuple[DataFrame, DataFrame]:
    """Choose what a mix takes of every document.

    Returns the documents ``(id, text_key, size, source, source_size, target,
    source_no, position)`` and the pieces taken ``(source_no, position, shard, turn,
    first_word, n_words)``; ``source_no`` and ``position`` name a document's row, and
    ``turn`` says whether words come for the first time (0) or again.  A word is a run
    of characters other than white space.  Null and empty texts have none and nothing
    is taken of them; a null source is a source of its own; rows that repeat an id and text
    count each, or once if ``distinct``; an empty table gives empty tables.  Small tables are written under ``folder``.
    """
    text = F.coalesce(docs[text_column].cast("string"), F.lit(""))
    rows = docs.select(docs[id_column].alias("id"), F.xxhash64(text).alias("text_key"),
                       F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"), docs[source_column].cast("string").alias("source"))
    rows = saved(rows.dropDuplicates(["id", "text_key"]) if distinct else rows, f"{folder}/sizes")
    sources = saved(source_targets(rows, weights, share, most), f"{folder}/sources")
    named = rows.join(F.broadcast(sources), rows.source.eqNullSafe(sources.source)).drop(sources.source)

    spread = named.withColumn("part", F.pmod(F.xxhash64("id", "text_key"), F.lit(SPREAD)))
    parts = (spread.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
             .withColumn("before", F.sum("words").over(Window.partitionBy("source_no").orderBy("part")) - F.col("words")))
    within = F.sum("size").over(Window.partitionBy("source_no", "part").orderBy("id", "text_key")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = saved(spread.withColumn("within", within).join(parts.drop("words"), ["source_no", "part"])
                   .withColumn("position", F.col("before") + F.col("within")).drop("part", "before", "within"), f"{folder}/placed")

    end = F.col("position") + F.col("size")
    blocks = placed.where("size > 0").select("source_no", "position", "size", F.explode(F.sequence(
        F.floor(F.col("position") / block_words), F.floor((end - 1) / block_words))).alias("block"))
    first = F.greatest("position", F.col("block") * block_words)
    pieces = blocks.select("source_no", "block", "position", (first - F.col("position")).alias("first_word"),
                           (F.least(end, (F.col("block") + 1) * block_words) - first).alias("n_words"))
    # The slots come from a table of a few rows, so Spark would take them for few and broadcast them.
    slots = drawn_slots(sources, block_words, shard_slots, most, seed).hint("merge")
    return placed, slots.join(pieces, ["source_no", "block"]).drop("block")


def words_taken(placed: DataFrame, pieces: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``(id, size, source_size, target, taken, source)``: how many words the mix takes of every document."""
    taken = pieces.groupBy("source_no", "position").agg(F.sum("n_words").alias("taken")).withColumn("size_0", F.lit(False))
    return (placed.withColumn("size_0", F.col("size") == 0).join(taken, ["source_no", "position", "size_0"], "left")
            .select(F.col("id").alias(id_column), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "source"))


def mixed_documents(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text", **mix) -> DataFrame:
    """The mix as documents: a row with the words taken of a document, and another for those taken again.

    Takes the settings of ``mix_sources`` and returns the columns of ``docs``.  A row taken
    whole keeps its text; else its pieces follow each other as they stood, with the white
    space after each word.  Rows that repeat an id and text count once.  Documents without
    words are not in the mix.
    """
    # The documents travel in one column, so that theirs can have any name.
    keyed = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), docs[text_column].cast("string").alias("mix_text"),
                        F.coalesce(docs[id_column].cast("string"), F.lit("")).alias("mix_id"))
    keyed = keyed.withColumn("mix_key", F.xxhash64(F.coalesce("mix_text", F.lit("")))).dropDuplicates(["mix_id", "mix_key"])
    placed, pieces = mix_sources(docs, folder, distinct=True, id_column=id_column, text_column=text_column, **mix)
    taken = pieces.groupBy("source_no", "position", "turn").agg(
        F.sort_array(F.collect_list(F.struct("first_word", "n_words"))).alias("mix_pieces"), F.sum("n_words").alias("mix_words"))
    by_row = saved(taken.join(placed.where("size > 0"), ["source_no", "position"]).select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("mix_id"), F.col("text_key").alias("mix_key"), "mix_pieces",
        (F.col("mix_words") == F.col("size")).alias("mix_whole")), f"{folder}/taken")
    text = F.col("mix_text")
    words = F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("mix_pieces", lambda p: F.slice(
        F.col("mix_split"), (p["first_word"] + 1).cast("int"), p["n_words"].cast("int")))), "")
    rows = keyed.join(by_row, ["mix_id", "mix_key"]).withColumn("mix_split", F.when(~F.col("mix_whole"), words))
    taken_text = F.when(F.col("mix_whole"), text).otherwise(cut)
    return rows.select(*(taken_text.alias(c) if c == text_column else F.col("doc")[c].alias(c) for c in docs.columns))
