"""Reshaping: multi-select answers to rows, repeated column groups to rows.

All of these are single-scan generators (``explode`` / ``inline``) over one
input; no self-join or union of several scans is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surco.functions import parse_int_array


def explode_multiselect(df: DataFrame, col: str, out: str, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per chosen option of an array-text answer, other columns repeated.

    Repeated and null elements are kept; a null or empty list gives no row
    (``explode``, not ``explode_outer``).
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != col]
    return df.select(*keep, F.explode(parse_int_array(col)).alias(out))


def stack_multiselects(df: DataFrame, tagged: Mapping[str, str], keep: Sequence[str], tag: str = "tag", out: str = "code") -> DataFrame:
    """Several multi-select answers to ``(keep..., tag, code)`` rows in one pass.

    ``tagged`` maps a tag to the answer column.  The answers are paired with
    their tags in an array of structs, exploded once, then each list is
    exploded, so the source is scanned a single time.
    """
    pairs = F.array(
        *[F.struct(F.lit(t).alias("t"), parse_int_array(c).alias("codes")) for t, c in tagged.items()]
    )
    stacked = df.select(*keep, F.inline(pairs))
    return stacked.select(*keep, F.col("t").alias(tag), F.explode("codes").alias(out))


def unpivot_selected(
    df: DataFrame,
    selector: str,
    groups: Mapping[int, Mapping[str, str]],
    keep: Sequence[str],
    out: str = "code",
) -> DataFrame:
    """For each code in the selector answer that has a column group, emit that group's values.

    ``groups`` maps a code to ``{output name: source column}``; every group
    has the same output names.  Codes without a group (and null elements)
    emit nothing, repeated codes repeat the row, and null measures are kept.
    """
    codes = list(groups)
    names = list(next(iter(groups.values())).keys())
    picked = df.select(*keep, *{c for g in groups.values() for c in g.values()}, F.explode(parse_int_array(selector)).alias(out))
    picked = picked.where(F.col(out).isin(codes))
    cols = []
    for name in names:
        expr = None
        for code, group in groups.items():
            cond = F.col(out) == code
            expr = F.when(cond, F.col(group[name])) if expr is None else expr.when(cond, F.col(group[name]))
        cols.append(expr.alias(name))
    return picked.select(*keep, F.col(out), *cols)


def emit_rows(df: DataFrame, rows: Sequence[tuple[Column, Mapping[str, Column]]], keep: Sequence[str]) -> DataFrame:
    """Emit one fixed-shape row per ``(condition, values)`` that holds, in one pass.

    Each candidate row is a struct; ``filter`` drops those whose condition is
    false or null, then ``inline`` turns the survivors into rows.
    """
    structs = [F.struct(cond.alias("emit"), *[v.alias(k) for k, v in values.items()]) for cond, values in rows]
    names = list(rows[0][1].keys())
    candidates = F.filter(F.array(*structs), lambda s: F.coalesce(s["emit"], F.lit(False)))
    return df.select(*keep, F.inline(candidates)).select(*keep, *names)
