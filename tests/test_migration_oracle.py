"""Each migration job against its reference SQL, on clean and on deliberately dirty tables."""

from __future__ import annotations

import pytest

from tables import compare_with_sql, data_dir
from tessera.plans.migration import jobs
from tessera.plans.migration import sql as ref

CASES = [
    ("region_age_profile", ["gender", "sido"]),
    ("region_typology", ["sido"]),
    ("typology_summary", ["type"]),
    ("youth_cohorts", ["gender", "sido", "year"]),
    ("region_briefs", ["sido"]),
    ("region_priority", ["position"]),
    ("inflow_concentration", None),
    ("definition_sensitivity", ["sido"]),
    ("conform_region_dimension", ["code2"]),
    ("validated_region_join", ["sido"]),
    ("inter_region_edges", ["origin", "destination"]),
    ("flow_blocks", ["block"]),
    ("top_routes", ["rank"]),
    ("mobility_series", ["year"]),
    ("additivity_checks", ["check", "year"]),
    ("cross_table_checks", ["year", "gender"]),
    ("od_checks", ["year", "gender", "side", "region"]),
    ("clean_numeric_cells", ["source_file", "sheet_index", "row", "col"]),
    ("conform_labels", ["field", "raw"]),
    ("fill_down_labels", ["source_file", "sheet_index", "row"]),
    ("tidy_record_rows", ["source_file", "year", "col"]),
    ("tidy_paired_columns", ["source_file", "year", "gender", "age_group"]),
    ("tidy_matrix", ["source_file", "gender", "destination", "origin"]),
    ("tidy_period_rows", ["source_file", "year", "period_type", "month", "movers_total"]),
    ("source_contract", ["source_file"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_migration_job_matches_sql(spark, folder, name, key):
    d = data_dir(folder)
    df = getattr(jobs, name)(spark, d)
    compare_with_sql(df, getattr(ref, f"{name.upper()}_SQL"), d, key=key, rel=1e-9)
