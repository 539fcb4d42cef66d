"""Jobs and reports against independent DuckDB SQL over the same exports, on real and odd tables."""

import os

import pytest

from oracle import diff, duckdb_rows, multiset
from surco import queries as q
from surco.plans.reference_sql import REFERENCE_SQL


# On the odd tables an interview can have exported copies that tie on every
# ordering the jobs declare and differ elsewhere; the jobs then keep the most
# complete copy, which the window ranking of the SQL does not pin down.  Only
# queries whose SQL fixes every row are compared there.
FIXED_ON_TIED_COPIES = {
    "run_table_job",
    "producer_interview_history",
    "producers_with_many_places",
    "duplicate_interview_exports",
    "register_coverage",
    "completion_rate_by_department_week",
    "answer_version_conflicts",
    "roster_plot_count_mismatch",
    "orphan_roster_rows",
    "unknown_option_codes",
    "answer_frequencies",
    "producers",
    "producer_typology_counts",
    "dim_cause",
    "dim_department",
    "dim_municipality",
    "dim_country",
    "dim_resource",
    "dim_remittance_band",
    "dim_credit_source",
    "dim_season",
    "dim_seed",
    "dim_crop",
    "ambiguous_municipality_names",
    "unmatched_place_names",
    "option_catalogs",
    "tagged_resource_options",
    "option_store_drift",
}
CASES = [(name, "sf0.01") for name in sorted(REFERENCE_SQL)] + [(name, "odd") for name in sorted(REFERENCE_SQL) if name in FIXED_ON_TIED_COPIES]


@pytest.mark.parametrize("name,scale", CASES)
def test_job_matches_reference_sql(spark, data_root, scale, name):
    data = os.path.join(data_root, scale)
    df = getattr(q, name)(spark, data)
    rows = [tuple(r) for r in df.collect()]
    cols, ref = duckdb_rows(data, REFERENCE_SQL[name])
    assert df.columns == cols
    assert multiset(rows) == multiset(ref), diff(rows, ref)
