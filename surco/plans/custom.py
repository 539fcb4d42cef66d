"""User-defined table jobs: extract, rename and cast, a custom transform, then an insert-only load.

A warehouse table beyond the seventeen built-in ones is declared with
:func:`define_table_job`: a function extracting rows from the run's exports
(any Spark plan over them), an optional ``{source: (target, type)}`` rename
and cast, an optional DataFrame transform, and the table's contract.
:func:`run_table_job` runs it like a built-in job: rows whose key is already
stored are skipped, child rows wait for their header, every row is checked
against the contract and refused rows go to the quarantine, in one write.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surco.functions import completed
from surco.operators.frames import newest_first, rename_cast
from surco.operators.integrity import Col, TableContract
from surco.operators.lookups import join_register
from surco.plans.jobs import JobContext, TableJob
from surco.plans.survey import SurveyConfig
from surco.plans.warehouse import JobOutcome, WarehouseRun
from surco.sources.exports import Exports


def define_table_job(
    name: str,
    contract: TableContract,
    extract: Callable[[JobContext], DataFrame],
    rename: Mapping[str, tuple[str, str]] | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
) -> TableJob:
    """A job writing ``contract``'s table from ``extract``, then ``rename`` and ``transform``."""

    def build(ctx: JobContext) -> DataFrame:
        df = extract(ctx)
        if rename:
            df = rename_cast(df, rename)
        if transform:
            df = df.transform(transform)
        return df.select(*contract.names)

    return TableJob(name, contract, build)


def run_table_job(
    spark: SparkSession, exports: Exports, store, job: TableJob, config: SurveyConfig | None = None
) -> JobOutcome:
    """Run one job against a store: insert-only by the contract's key, checked, refused rows quarantined."""
    return WarehouseRun(spark, exports, store, config or SurveyConfig()).run_job(job)


# -- an example: the latest visit outcome of every registered interview -----------------------------

VISIT_OUTCOMES = TableContract(
    table="ResultadoVisita",
    columns=(
        Col("IdPortada", "string", required=True, max_length=50),
        Col("IdFolio", "int", required=True),
        Col("FechaEntrevista", "timestamp_ntz"),
        Col("Resultado", "int"),
        Col("ResultadoSt", "int"),
        Col("Completa", "boolean", required=True),
        Col("Copias", "int", required=True),
    ),
    load_key="IdPortada",
    primary_key="IdPortada",
    row_key="IdPortada",
)


def _registered_exports(ctx: JobContext) -> DataFrame:
    r = join_register(ctx.exports.responses, ctx.exports.interview_register)
    return r.select("interview__id", "folio", "fecha_entr", "resultado", "resultadost")


def latest_visit(df: DataFrame) -> DataFrame:
    """One row per interview: its latest export (ties to the lowest folio, then codes) and the number of copies.

    One aggregation: the choice and the count combine on the map side, so an
    interview exported many times never gathers its copies in one task.
    """
    order = F.struct(
        F.col("FechaEntrevista").isNull().alias("n0"),
        newest_first(F.col("FechaEntrevista")).alias("t"),
        F.col("IdFolio").isNull().alias("n1"),
        F.col("IdFolio").alias("f"),
        F.col("Resultado").isNull().alias("n2"),
        F.col("Resultado").alias("r"),
        F.col("ResultadoSt").isNull().alias("n3"),
        F.col("ResultadoSt").alias("s"),
        F.struct("IdFolio", "FechaEntrevista", "Resultado", "ResultadoSt").alias("row"),
    )
    best = df.groupBy("IdPortada").agg(F.min(order).alias("best"), F.count(F.lit(1)).cast("int").alias("Copias"))
    return best.select("IdPortada", "best.row.*", "Copias").withColumn("Completa", completed("Resultado", "ResultadoSt"))


VISIT_OUTCOME_JOB = define_table_job(
    "visit_outcomes",
    VISIT_OUTCOMES,
    _registered_exports,
    rename={
        "interview__id": ("IdPortada", "string"),
        "folio": ("IdFolio", "int"),
        "fecha_entr": ("FechaEntrevista", "timestamp_ntz"),
        "resultado": ("Resultado", "int"),
        "resultadost": ("ResultadoSt", "int"),
    },
    transform=latest_visit,
)


# Reference SQL (DuckDB) for the example job's stored table on a first run: the
# latest registered export per interview, rows breaking the contract left out.
VISIT_OUTCOME_ROWS = """
WITH registered AS (
    SELECT interview__id, folio, fecha_entr, resultado, resultadost
    FROM responses
    WHERE interview__id IN (SELECT interviewid FROM interview_register WHERE interviewid IS NOT NULL)
), ranked AS (
    SELECT *,
        CAST(COUNT(*) OVER (PARTITION BY interview__id) AS INTEGER) AS copies,
        ROW_NUMBER() OVER (PARTITION BY interview__id
            ORDER BY fecha_entr DESC NULLS LAST, folio ASC NULLS LAST,
                     resultado ASC NULLS LAST, resultadost ASC NULLS LAST) AS rn
    FROM registered
)
SELECT interview__id AS IdPortada, folio AS IdFolio, fecha_entr AS FechaEntrevista,
       resultado AS Resultado, resultadost AS ResultadoSt,
       (coalesce(resultado = 1, false) OR coalesce(resultadost = 1, false)) AS Completa,
       copies AS Copias
FROM ranked
WHERE rn = 1 AND folio IS NOT NULL AND length(interview__id) <= 50
"""
