"""Table contracts and the data-integrity checks they drive.

Parquet tables enforce neither primary keys nor ``NOT NULL`` nor declared
text lengths, so every rule of the target schema is a distributed check over
the batch about to be written:

* :func:`conform` rounds decimals to their stored scale and tags each row with
  the sorted reasons it cannot be stored (``null_required``, ``overflow``,
  ``too_long``, ``missing_parent_catalog``) in one projection plus one left
  join per catalog reference;
* :func:`type_violations`, :func:`null_violations`, :func:`duplicate_keys`
  and :func:`foreign_key_violations` report offenders as DataFrames.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from surco.sources.types import schema_of

from surco.functions import WIDE_DECIMAL, decimal_fits, decimal_text

_DECIMAL = re.compile(r"decimal\((\d+),\s*(\d+)\)")

NULL_REQUIRED = "null_required"
OVERFLOW = "overflow"
TOO_LONG = "too_long"
MISSING_PARENT = "missing_parent_catalog"


@dataclass(frozen=True)
class Col:
    """One stored column: Spark type, NOT NULL, maximum text length and foreign key."""

    name: str
    dtype: str
    required: bool = False
    max_length: int | None = None
    references: tuple[str, str] | None = None

    @property
    def decimal(self) -> tuple[int, int] | None:
        m = _DECIMAL.fullmatch(self.dtype.replace(" ", ""))
        return (int(m.group(1)), int(m.group(2))) if m else None


@dataclass(frozen=True)
class TableContract:
    """A warehouse table: its columns, insert-only key, parent table and report key."""

    table: str
    columns: tuple[Col, ...]
    load_key: str | None = None
    primary_key: str | None = None
    parent: tuple[str, str] | None = None
    row_key: str | None = None
    catalog: bool = False
    extra: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> StructType:
        return schema_of(", ".join(f"`{c.name}` {c.dtype}" for c in self.columns))

    @property
    def checked_schema(self) -> StructType:
        """The schema of :func:`conform`'s result: stored columns, row key and reasons."""
        return StructType([*self.schema.fields, StructField("row_key", StringType()), StructField("reasons", ArrayType(StringType()))])

    def column(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def conform(batch: DataFrame, contract: TableContract, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Cast a batch to its stored types and list why each row cannot be stored.

    ``batch`` holds the contract's columns, decimals still wide and unrounded.
    ``parents`` maps a referenced catalog table to its stored rows; references
    to tables not in ``parents`` (such as the interview header, enforced by the
    parent check) are not checked here.  Returns the typed
    columns, the row key and ``reasons`` (sorted, distinct, empty when the row
    can be stored).
    """
    df = batch
    flags: list[Column] = []
    for i, c in enumerate(contract.columns):
        if c.references and c.references[0] in parents:
            ref_table, ref_col = c.references
            keys = parents[ref_table].select(F.col(ref_col).alias(f"__fk{i}")).distinct().withColumn(f"__fk{i}_ok", F.lit(True))
            df = df.join(keys, F.col(c.name) == F.col(f"__fk{i}"), "left").drop(f"__fk{i}")
            flags.append(F.when(F.col(c.name).isNotNull() & F.col(f"__fk{i}_ok").isNull(), F.lit(MISSING_PARENT)))
    typed = []
    for c in contract.columns:
        src = F.col(f"`{c.name}`")
        if c.required:
            flags.append(F.when(src.isNull(), F.lit(NULL_REQUIRED)))
        dec = c.decimal
        if dec:
            rounded = F.round(src.try_cast(WIDE_DECIMAL), dec[1])
            fits = decimal_fits(rounded, *dec)
            flags.append(F.when(rounded.isNotNull() & ~fits, F.lit(OVERFLOW)))
            typed.append(F.when(fits, rounded.try_cast(c.dtype)).alias(c.name))
        else:
            if c.max_length is not None:
                flags.append(F.when(F.char_length(src) > c.max_length, F.lit(TOO_LONG)))
            typed.append(src.cast(c.dtype).alias(c.name))
    reasons = F.array_sort(F.array_distinct(F.filter(F.array(*flags), lambda x: x.isNotNull())))
    row_key = F.col(f"`{contract.row_key}`").cast("string") if contract.row_key else F.lit(None).cast("string")
    return df.select(*typed, row_key.alias("row_key"), reasons.alias("reasons"))


def type_violations(batch: DataFrame, contract: TableContract, job: str) -> DataFrame:
    """Every value that does not fit its stored type: ``tbl, row_key, col, value, rule``.

    One generator pass: each checked column contributes a candidate struct,
    ``filter`` keeps the offenders, ``inline`` emits them.  Null is never a
    violation; repeated rows give repeated violations.
    """
    candidates = []
    for c in contract.columns:
        src = F.col(f"`{c.name}`")
        dec = c.decimal
        if dec:
            rounded = F.round(src.try_cast(WIDE_DECIMAL), dec[1])
            bad = rounded.isNotNull() & ~decimal_fits(rounded, *dec)
            candidates.append(F.struct(bad.alias("bad"), F.lit(c.name).alias("col"), decimal_text(src).alias("value"), F.lit(OVERFLOW).alias("rule")))
        elif c.max_length is not None:
            bad = F.coalesce(F.char_length(src) > c.max_length, F.lit(False))
            candidates.append(F.struct(bad.alias("bad"), F.lit(c.name).alias("col"), src.cast("string").alias("value"), F.lit(TOO_LONG).alias("rule")))
    if not candidates:
        return batch.sparkSession.createDataFrame([], "tbl string, row_key string, col string, value string, rule string")
    row_key = F.col(f"`{contract.row_key}`").cast("string") if contract.row_key else F.lit(None).cast("string")
    hits = F.filter(F.array(*candidates), lambda s: F.coalesce(s["bad"], F.lit(False)))
    return batch.select(row_key.alias("row_key"), F.inline(hits)).select(
        F.lit(job).alias("tbl"), "row_key", "col", "value", "rule"
    )


def null_violations(batch: DataFrame, contract: TableContract, job: str) -> DataFrame:
    """Nulls per required column in one aggregation pass: ``tbl, col, nulls`` (columns with nulls only)."""
    required = [c.name for c in contract.columns if c.required]
    if not required:
        return batch.sparkSession.createDataFrame([], "tbl string, col string, nulls bigint")
    counts = batch.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in required])
    stacked = counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("col"), F.col(f"`{c}`").alias("nulls")) for c in required]))
    )
    return stacked.where(F.col("nulls") > 0).select(F.lit(job).alias("tbl"), "col", "nulls")


def duplicate_keys(batch: DataFrame, key: str, job: str) -> DataFrame:
    """Key values occurring more than once (null keys not counted): ``tbl, key_value, copies``."""
    return (
        batch.where(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(F.lit(job).alias("tbl"), "key_value", "copies")
    )


def foreign_key_violations(
    batch: DataFrame, contract: TableContract, job: str, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Non-null references absent from their parent: ``tbl, col, value, rows``.

    One pass over the batch: each reference is looked up with a left join on
    the parent's distinct keys (code lists, so Spark broadcasts them), the
    misses are emitted with ``inline`` and counted per value.  References whose
    parent is not in ``parents`` are skipped.
    """
    df = batch
    candidates = []
    for i, c in enumerate(contract.columns):
        if not c.references or c.references[0] not in parents:
            continue
        ref_table, ref_col = c.references
        keys = parents[ref_table].select(F.col(ref_col).alias(f"__fk{i}")).distinct().withColumn(f"__ok{i}", F.lit(True))
        df = df.join(keys, F.col(c.name) == F.col(f"__fk{i}"), "left")
        bad = F.col(c.name).isNotNull() & F.col(f"__ok{i}").isNull()
        candidates.append(F.struct(bad.alias("bad"), F.lit(c.name).alias("col"), F.col(c.name).cast("string").alias("value")))
    if not candidates:
        return batch.sparkSession.createDataFrame([], "tbl string, col string, value string, rows bigint")
    hits = F.filter(F.array(*candidates), lambda s: s["bad"])
    return (
        df.select(F.inline(hits))
        .groupBy("col", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(job).alias("tbl"), "col", "value", "rows")
    )


def stamp_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Fill columns that are absent with their default expression (e.g. the load time)."""
    out = df
    for name, value in defaults.items():
        if name not in out.columns:
            out = out.withColumn(name, value)
    return out


def required_names(contract: TableContract) -> Sequence[str]:
    return [c.name for c in contract.columns if c.required]
