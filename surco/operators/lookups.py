"""Lookups of codes and names against code lists, and key-based joins.

Code lists are bounded by the questionnaire, not by the number of interviews;
Spark broadcasts them on its own when their estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
otherwise.  Key joins between interview tables shuffle on the interview id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_register(df: DataFrame, register: DataFrame, on: str = "interview__id", register_key: str = "interviewid") -> DataFrame:
    """Keep interviews known to the platform register (semi join: no columns added, no duplication)."""
    keys = register.select(F.col(register_key).alias(on))
    return df.join(keys, on, "left_semi")


def lookup_by_name(df: DataFrame, name: Column, dim: DataFrame, dim_name: str, dim_cols: dict[str, str]) -> DataFrame:
    """Swap a name for ids from ``dim``: left join on exact text.

    ``dim_cols`` maps dimension columns to output names.  No match gives
    nulls; a name present several times in ``dim`` gives several rows (the
    caller decides which one survives).
    """
    right = dim.select(F.col(dim_name).alias("__lookup_name"), *[F.col(k).alias(v) for k, v in dim_cols.items()])
    return df.withColumn("__lookup_key", name).join(
        right, F.col("__lookup_key") == F.col("__lookup_name"), "left"
    ).drop("__lookup_key", "__lookup_name")


def lookup_composite(df: DataFrame, keys: dict[str, Column], dim: DataFrame, dim_keys: dict[str, str], id_col: str, out: str) -> DataFrame:
    """Find a surrogate id by several exact keys (left join; unmatched gives null)."""
    left = df
    cond = F.lit(True)
    for i, (name, expr) in enumerate(keys.items()):
        left = left.withColumn(f"__k{i}", expr)
    right = dim.select(*[F.col(c).alias(f"__d{i}") for i, c in enumerate(dim_keys.values())], F.col(id_col).alias(out))
    for i in range(len(keys)):
        cond = cond & (F.col(f"__k{i}") == F.col(f"__d{i}"))
    joined = left.join(right, cond, "left")
    return joined.drop(*[f"__k{i}" for i in range(len(keys))], *[f"__d{i}" for i in range(len(keys))])


def decode_options(df: DataFrame, code: str, options: DataFrame, out: str) -> DataFrame:
    """Code to option text within one code list; codes not in the list drop the row (inner join)."""
    right = options.select(F.col("value").alias("__value"), F.col("text").alias(out))
    return df.join(right, F.col(code) == F.col("__value"), "inner").drop("__value")


def lookup_option_code(df: DataFrame, code: Column, options: DataFrame, out: str) -> DataFrame:
    """Validate a code against one list: a known code is kept, an unknown one becomes null; rows stay."""
    right = options.select(F.col("value").alias(out)).distinct()
    return df.withColumn("__code", code).join(right, F.col("__code") == F.col(out), "left").drop("__code")


def lookup_hierarchy(
    df: DataFrame,
    parent_name: Column,
    child_name: Column,
    parents: DataFrame,
    children: DataFrame,
    parent_out: str,
    child_out: str,
) -> DataFrame:
    """Resolve a parent by name, then the child by name within that parent.

    Both are left joins; the child join is on ``(name, parent id)``, so a
    child name shared by two parents resolves to the one under the matched
    parent.
    """
    p = parents.select(F.col("text").alias("__pname"), F.col("value").alias(parent_out))
    c = children.select(
        F.col("text").alias("__cname"), F.col("parentvalue").alias("__cparent"), F.col("value").alias(child_out)
    )
    step = df.withColumn("__pkey", parent_name).withColumn("__ckey", child_name)
    step = step.join(p, F.col("__pkey") == F.col("__pname"), "left")
    step = step.join(
        c, (F.col("__ckey") == F.col("__cname")) & (F.col(parent_out) == F.col("__cparent")), "left"
    )
    return step.drop("__pkey", "__ckey", "__pname", "__cname", "__cparent")


def join_rosters(
    child: DataFrame, parent: DataFrame, selected: DataFrame, on: Sequence[str], path: str = "plot", path_depth: int = 0
) -> DataFrame:
    """Pair a child roster with its parent roster and keep pairs whose item the interview selected.

    ``on`` holds the interview and item keys shared by all three frames.  With
    ``path_depth=0`` child and parent rows pair on ``on`` alone, so two parent
    rows and three child rows of one item give six pairs; with ``path_depth=1``
    they also match on the first roster-path element ``path``.  Both joins are
    keyed equi-joins, shuffled (sort-merge) at scale and never cross joins.
    """
    keys = list(on)
    if path_depth >= 1:
        paired = child.join(parent, [*keys, path], "inner")
    else:
        paired = child.join(parent.drop(path) if path in parent.columns else parent, keys, "inner")
    return paired.join(selected, keys, "inner")


def require_parent(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Keep child rows whose parent key is stored (semi join)."""
    return df.join(parent.select(key), key, "left_semi")


def missing_parent(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose parent key is not stored (held back until it is)."""
    return df.join(parent.select(key), key, "left_anti")


def new_rows(df: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not in ``target``; only the key is compared, and null keys are kept for the checks.

    The keys are made distinct first, since a child table holds many rows of each interview.
    """
    return df.join(target.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")


def distinct_values(cols: Sequence[Column]) -> Column:
    return F.array_distinct(F.array(*cols))
