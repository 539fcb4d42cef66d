"""Take a revised questionnaire into use in a filled warehouse.

Loads only insert, so a catalog entry that a new questionnaire version relabels stays as it
was, and interviews that use a new code are refused.  An adoption brings the four catalogs cut
from the questionnaire up to date, one commit per table, and then loads what the old version
kept out.  An interrupted adoption is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surco.operators.integrity import conform
from surco.plans.corrections import CORRECTED_JOBS, changed_keys
from surco.plans.jobs import JOBS_BY_NAME, TableJob
from surco.plans.survey import SurveyConfig
from surco.plans.warehouse import WarehouseRun
from surco.sources.exports import Exports
from surco.sources.store import ParquetStore

#: Catalogs cut from the questionnaire's code lists; municipalities refer to departments.
QUESTIONNAIRE_JOBS = [JOBS_BY_NAME[n] for n in ("dim_department", "dim_municipality", "dim_country", "dim_cause")]
REPORT_SCHEMA = "table string, added bigint, changed bigint, total_rows bigint"


def update_catalog(run: WarehouseRun, job: TableJob) -> tuple[int, int]:
    """Add new entries to a stored catalog and replace those that differ; how many of each.

    Entries that the questionnaire lacks stay, since interviews may use them.  One that cannot be
    stored goes to the quarantine, and the entry it was to replace stays.
    """
    contract, store = job.contract, run.store
    offered = conform(job.build(run.context), contract, run.catalog_parents(contract))
    accepted = F.size("reasons") == 0
    changes = changed_keys(store.read(contract.table, contract.checked_schema), offered.where(accepted)).where("is_stored")
    replaced = offered.where(accepted).join(changes.select("row_key"), "row_key", "left_semi").select(*offered.columns)
    refused = offered.where(~accepted).exceptAll(store.read_refused(contract.table, offered.schema))
    added, changed = changes.agg(F.count_if(~F.col("was_stored")), F.count_if("was_stored")).first()
    if added or changed or not refused.isEmpty():
        store.correct(contract.table, replaced.unionByName(refused), accepted, changes, f"{run.run_id}-{job.name}")
        run._parents.pop(contract.table, None)
    return added, changed


def adopt_questionnaire(spark: SparkSession, exports: Exports, store: ParquetStore, config: SurveyConfig | None = None) -> DataFrame:
    """Bring a loaded store to the questionnaire version that ``config`` names; one row per table job.

    Afterwards producers, headers and child tables are loaded again from ``exports``, insert-only:
    rows refused for want of a code come in now.  ``added`` and ``changed`` count rows, ``total_rows``
    those of the table afterwards.  Adopting the same version again adds and changes nothing.
    """
    run = WarehouseRun(spark, exports, store, config or SurveyConfig())
    counts = [(job, *update_catalog(run, job)) for job in QUESTIONNAIRE_JOBS]
    loaded = dict(run.run_jobs(CORRECTED_JOBS))
    counts += [(job, loaded[job.name], 0) for job in CORRECTED_JOBS]
    totals = [store.read(job.contract.table, job.contract.schema).count() for job, *_ in counts]
    return spark.createDataFrame([(job.name, int(a), int(c), n) for (job, a, c), n in zip(counts, totals)], REPORT_SCHEMA)
