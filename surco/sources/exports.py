"""Reading the raw exports with their declared schemas.

:class:`Exports` bundles the twelve raw tables of one run as lazy
DataFrames.  Reading only touches Parquet footers; the data is scanned when a
job runs, with Catalyst pruning columns and pushing filters into the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surco.sources.schemas import CROP_ROSTERS, EXPORT_SCHEMAS


class SchemaMismatch(ValueError):
    """A raw export lacks a declared column or holds a value of the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_declared(spark: SparkSession, path: str, schema: StructType, table: str) -> DataFrame:
    """Read a Parquet table and project it onto ``schema``.

    A missing column raises :class:`SchemaMismatch` naming the table and
    column.  Columns stored with another type are cast strictly (ANSI), so an
    unreadable value fails the job rather than turning into null; use
    :func:`validate_export` to find such values before anything is written.
    """
    df = spark.read.parquet(path)
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            raise SchemaMismatch(f"{table}: missing column {field.name}")
        c = F.col(f"`{field.name}`")
        if present[field.name] != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def validate_export(spark: SparkSession, path: str, schema: StructType, table: str) -> None:
    """Fail, naming table and column, if a declared column is missing or a value cannot be read as its type.

    Only columns whose stored type differs from the declared one are checked,
    in one aggregation pass.
    """
    df = spark.read.parquet(path)
    present = {f.name: f.dataType for f in df.schema.fields}
    checks = []
    for field in schema.fields:
        if field.name not in present:
            raise SchemaMismatch(f"{table}: missing column {field.name}")
        if present[field.name] != field.dataType:
            raw = F.col(f"`{field.name}`")
            bad = raw.isNotNull() & raw.try_cast(field.dataType).isNull()
            checks.append(F.count_if(bad).alias(field.name))
    if not checks:
        return
    counts = df.agg(*checks).first().asDict()
    for name, n in counts.items():
        if n:
            raise SchemaMismatch(f"{table}: {n} value(s) of column {name} cannot be read as {schema[name].dataType.simpleString()}")


@dataclass(frozen=True)
class Exports:
    """The raw exports of one run."""

    responses: DataFrame
    interview_register: DataFrame
    category_options: DataFrame
    code_lists: DataFrame
    plot_rosters: dict[int, DataFrame]
    seed_rosters: dict[int, DataFrame]

    def table(self, name: str) -> DataFrame:
        for crop, (_, plots, seeds) in CROP_ROSTERS.items():
            if name == plots:
                return self.plot_rosters[crop]
            if name == seeds:
                return self.seed_rosters[crop]
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> Exports:
        """A copy with some tables swapped (for batch splits and tests)."""
        values = {
            "responses": self.responses,
            "interview_register": self.interview_register,
            "category_options": self.category_options,
            "code_lists": self.code_lists,
            "plot_rosters": dict(self.plot_rosters),
            "seed_rosters": dict(self.seed_rosters),
        }
        for name, df in frames.items():
            handled = False
            for crop, (_, plots, seeds) in CROP_ROSTERS.items():
                if name == plots:
                    values["plot_rosters"][crop] = df
                    handled = True
                elif name == seeds:
                    values["seed_rosters"][crop] = df
                    handled = True
            if not handled:
                values[name] = df
        return Exports(**values)


def read_exports(spark: SparkSession, data_dir: str) -> Exports:
    """Read the twelve raw exports under ``data_dir`` (``<name>.parquet`` each).

    Each read lists its files and reads a Parquet footer to check the declared
    columns, a small Spark job of its own; the twelve are independent, so
    they are submitted from a few driver threads at once instead of one after
    another.  A missing column still raises :class:`SchemaMismatch`.
    """

    def read(name: str) -> DataFrame:
        return read_declared(spark, table_path(data_dir, name), EXPORT_SCHEMAS[name], name)

    with ThreadPoolExecutor(max_workers=min(8, len(EXPORT_SCHEMAS))) as pool:
        frames = dict(zip(EXPORT_SCHEMAS, pool.map(read, EXPORT_SCHEMAS)))
    return exports_from_frames(frames)


def stage_exports(spark: SparkSession, data_dir: str, root: str, code_lists: DataFrame | None = None) -> dict[str, int]:
    """Copy the raw exports to ``root`` for one run, so that all its jobs see the same rows; rows per table.

    Nothing is written unless every table has its columns and readable values.  The copy is read
    with :func:`read_exports`.  ``code_lists`` takes the place of the table of that name.
    """
    tables = {name: schema for name, schema in EXPORT_SCHEMAS.items() if code_lists is None or name != "code_lists"}

    def copy(name: str) -> int:
        rows = read_declared(spark, table_path(data_dir, name), EXPORT_SCHEMAS[name], name) if name in tables else code_lists
        counted = Observation(f"stage_{name}")
        rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(table_path(root, name))
        return int(counted.get["rows"])

    with ThreadPoolExecutor(max_workers=min(8, len(EXPORT_SCHEMAS))) as pool:
        list(pool.map(lambda name: validate_export(spark, table_path(data_dir, name), EXPORT_SCHEMAS[name], name), tables))
        return dict(zip(EXPORT_SCHEMAS, pool.map(copy, EXPORT_SCHEMAS)))


def exports_from_frames(frames: dict[str, DataFrame]) -> Exports:
    """Build :class:`Exports` from DataFrames already in memory (tests, streams)."""
    return Exports(
        responses=frames["responses"],
        interview_register=frames["interview_register"],
        category_options=frames["category_options"],
        code_lists=frames["code_lists"],
        plot_rosters={crop: frames[plots] for crop, (_, plots, _) in CROP_ROSTERS.items()},
        seed_rosters={crop: frames[seeds] for crop, (_, _, seeds) in CROP_ROSTERS.items()},
    )
