"""Code lists: the questionnaire's option store and static catalogs.

The option store holds every code list of every questionnaire version in one
table.  It does not grow with the interviews, so its cuts are small, and Spark
broadcasts them in joins on its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from surco.sources.types import schema_of


def option_catalog(options: DataFrame, category: str, questionnaire: str | None = None) -> DataFrame:
    """One code list (value, text, parentvalue) of one category.

    ``questionnaire=None`` keeps the list of every questionnaire version.
    """
    cond = F.col("categoriesid") == category
    if questionnaire is not None:
        cond = cond & (F.col("questionnaireid") == questionnaire)
    return options.where(cond).select("value", "text", "parentvalue")


def option_catalogs(options: DataFrame, scopes: Sequence[tuple[str, str | None, str]]) -> DataFrame:
    """Cut several named code lists in one scan of the option store.

    ``scopes`` is a list of ``(name, questionnaire or None, category)``; a null
    questionnaire matches every questionnaire.  Each option is tagged with the
    names it belongs to, so the option store is read once whatever their number,
    and Spark still knows that the result is small: it joins with interview rows
    by broadcast.  Returns ``name, questionnaireid, value, text, parentvalue``.
    """
    names = []
    for name, questionnaire, category in scopes:
        cond = F.col("categoriesid") == category
        if questionnaire is not None:
            cond = cond & (F.col("questionnaireid") == questionnaire)
        names.append(F.when(cond, F.lit(name)))
    return options.select(
        F.explode(F.array_compact(F.array(*names).cast("array<string>"))).alias("name"), "questionnaireid", "value", "text", "parentvalue"
    )


def tagged_catalog(options: DataFrame, tags: Sequence[tuple[str, str | None, str]]) -> DataFrame:
    """Stack several code lists with a type tag, keeping their source codes: ``tipo, value, text``."""
    return option_catalogs(options, tags).select(F.col("name").alias("tipo"), "value", "text")


def static_catalog(code_lists: DataFrame, catalog: str) -> DataFrame:
    """Entries of one static catalog shipped with the jobs, as text fields (``code, label, kind``)."""
    return code_lists.where(F.col("catalog") == catalog).select("code", "label", "kind")


def read_json_catalog(spark: SparkSession, path: str, fields: Sequence[str]) -> DataFrame:
    """Read a JSON array of objects with every field declared as text.

    Some catalogs quote their numeric ids; reading them with a numeric schema
    would silently give null, so fields are read as strings and cast by the
    caller.
    """
    schema = schema_of(", ".join(f"`{f}` string" for f in fields))
    return spark.read.option("multiLine", True).schema(schema).json(path)


def read_catalog_files(spark: SparkSession, folder: str, catalogs: Sequence[str]) -> DataFrame:
    """The static catalogs as one table of code lists, from a JSON file for each: ``<catalog>.json``."""
    frames = [read_json_catalog(spark, f"{folder}/{name}.json", ["code", "label", "kind"]).select(F.lit(name).alias("catalog"), "*")
              for name in catalogs]
    return reduce(DataFrame.unionByName, frames)
