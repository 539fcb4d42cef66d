"""Row-preserving frame operators and keyed de-duplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surco.functions import completed


def rename_cast(df: DataFrame, mapping: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Rename and cast mapped columns in one projection; other columns pass through in place.

    ``mapping`` is ``{source: (target, spark type)}``.  A mapped column that is
    missing raises ``KeyError`` (a rename must not be skipped silently), and a
    value that cannot be cast raises under ANSI mode.
    """
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    cols = []
    for c in df.columns:
        if c in mapping:
            target, dtype = mapping[c]
            cols.append(F.col(f"`{c}`").cast(dtype).alias(target))
        else:
            cols.append(F.col(f"`{c}`"))
    return df.select(*cols)


def project(df: DataFrame, columns: Mapping[str, Column | str], constants: Mapping[str, object] | None = None) -> DataFrame:
    """Pick, order and rename columns (``{output: source}``) and add literal columns."""
    cols = [(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in columns.items()]
    for name, value in (constants or {}).items():
        cols.append(F.lit(value).alias(name))
    return df.select(*cols)


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the listed columns by a constant; NaN is a value and stays; column order is kept."""
    missing = [c for c in values if c not in df.columns]
    if missing:
        raise KeyError(f"columns not found: {missing}")
    return df.select(
        *[F.coalesce(F.col(f"`{c}`"), F.lit(values[c])).alias(c) if c in values else F.col(f"`{c}`") for c in df.columns]
    )


def filter_completed(df: DataFrame, status_cols: Sequence[str] = ("resultado", "resultadost"), code: int = 1) -> DataFrame:
    """Keep interviews completed in either outcome version."""
    return df.where(completed(status_cols[0], status_cols[1], code))


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def newest_first(time: Column) -> Column:
    """A sort key that puts later times first, whatever the session's time zone."""
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") - time.cast("timestamp_ntz")


def _ascending(c: Column, direction: str) -> Column:
    if direction == "asc":
        return c
    if direction == "desc":
        return -c
    if direction == "desc_time":
        return newest_first(c)
    raise ValueError(f"unknown direction {direction}")


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[tuple[Column, str]], prefer_complete: bool = True
) -> DataFrame:
    """Keep one whole row per key: the first by ``order_by`` (nulls last).

    Rows still tied are split by their number of null columns (the most
    complete copy wins when ``prefer_complete``), then by the row itself, so
    the choice never depends on partitioning or arrival order.

    Implemented as ``min(struct(sort keys..., row))`` per key rather than a
    ranking window: the aggregate combines rows on the map side before the
    shuffle, so a hot key (one producer can hold a third of all interviews)
    sends one row per map task instead of all its rows to a single task, and
    the choice is deterministic whatever the partitioning.

    ``order_by`` holds ``(column, direction)`` with direction ``asc``,
    ``desc`` (numbers) or ``desc_time`` (timestamps).
    """
    keys = list(keys)
    payload_names = [c for c in df.columns if c not in keys]
    if prefer_complete and payload_names:
        missing = sum(F.col(f"`{c}`").isNull().cast("int") for c in payload_names)
        order_by = [*order_by, (missing, "asc")]
    sort_fields = []
    for i, (c, direction) in enumerate(order_by):
        sort_fields.append(c.isNull().alias(f"n{i}"))
        sort_fields.append(_ascending(c, direction).alias(f"v{i}"))
    payload = [F.col(f"`{c}`") for c in payload_names]
    best = F.min(F.struct(*sort_fields, F.struct(*payload).alias("row"))).alias("best")
    return df.groupBy(*keys).agg(best).select(*keys, "best.row.*").select(*df.columns)


def sort_rows(df: DataFrame, keys: Sequence[str], nulls_last: bool = True) -> DataFrame:
    """Global ascending sort (reports only; stored tables carry no order)."""
    order = [F.col(k).asc_nulls_last() if nulls_last else F.col(k).asc_nulls_first() for k in keys]
    return df.orderBy(*order)
