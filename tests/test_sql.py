"""Jobs against the DuckDB SQL that states what they return."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from bundlelake import jobs
from bundlelake.operators.entries import BUNDLE_ENTRIES_SQL, RESOURCE_TYPE_CENSUS_SQL
from bundlelake.operators.masking import (
    CONDITIONS_BY_BIRTH_SEX_FOR_PUBLIC_SQL,
    MASK_AUDIT_FOR_PUBLIC_SQL,
    MASK_MRN_FOR_PUBLIC_SQL,
    READ_PATIENTS_AS_PUBLIC_SQL,
)
from bundlelake.plans.conditions import (
    BUILD_CONDITIONS_SQL,
    CONDITIONS_BY_SUBJECT_SQL,
    SUBJECT_LINK_MISMATCH_SQL,
    UNPARSEABLE_DATES_SQL,
)
from bundlelake.plans.patients import (
    BUILD_PATIENTS_SQL,
    KEEP_INCOMPLETE_PATIENTS_SQL,
    PATIENT_COORDINATES_SQL,
    PATIENT_EXTENSIONS_SQL,
    PATIENT_IDENTIFIERS_SQL,
    PREVIEW_PATIENTS_SQL,
)
from bundlelake.plans.reports import (
    CONDITIONS_BY_SEX_SQL,
    CONDITIONS_OF_TOP_CITY_SQL,
    CONDITIONS_PER_PATIENT_SQL,
    CONDITION_CODE_CATALOG_SQL,
    CONDITION_STATUS_COUNTS_SQL,
    DISTINCT_PATIENTS_BY_CONDITION_SQL,
    ORPHAN_CONDITIONS_SQL,
    PATIENTS_WITH_TOP_CONDITION_SQL,
    PATIENT_CONDITIONS_SQL,
    PATIENT_COUNTS_BY_CITY_SQL,
    PATIENT_FACTS_SQL,
    TOP_CONDITION_BY_CITY_SQL,
)
from bundlelake.sources.endpoints import DEPLOYMENT_HOSTS_SQL

OVER_CONDITIONS = f"WITH stg_condition AS ({BUILD_CONDITIONS_SQL})\n"
OVER_BOTH = f"WITH stg_patients AS ({BUILD_PATIENTS_SQL}), stg_condition AS ({BUILD_CONDITIONS_SQL})\n"
OVER_MODELS = f"WITH stg_condition AS ({BUILD_CONDITIONS_SQL}), patient_facts AS ({PATIENT_FACTS_SQL})\n"

CASES = [
    ("mask_column_with_policy", OVER_BOTH + MASK_MRN_FOR_PUBLIC_SQL),
    ("read_patients_as_role", OVER_BOTH + READ_PATIENTS_AS_PUBLIC_SQL),
    ("mask_audit", OVER_BOTH + MASK_AUDIT_FOR_PUBLIC_SQL),
    ("conditions_by_birth_sex_as_role", OVER_BOTH + CONDITIONS_BY_BIRTH_SEX_FOR_PUBLIC_SQL),
    ("build_patients", BUILD_PATIENTS_SQL),
    ("patients_keep_incomplete", KEEP_INCOMPLETE_PATIENTS_SQL),
    ("preview_patients", PREVIEW_PATIENTS_SQL),
    ("patient_coordinates", PATIENT_COORDINATES_SQL),
    ("patient_identifiers", PATIENT_IDENTIFIERS_SQL),
    ("patient_extensions", PATIENT_EXTENSIONS_SQL),
    ("bundle_entries", BUNDLE_ENTRIES_SQL),
    ("resource_type_census", RESOURCE_TYPE_CENSUS_SQL),
    ("deployment_hosts", DEPLOYMENT_HOSTS_SQL),
    ("build_conditions", BUILD_CONDITIONS_SQL),
    ("conditions_by_subject", CONDITIONS_BY_SUBJECT_SQL),
    ("subject_link_mismatch", SUBJECT_LINK_MISMATCH_SQL),
    ("unparseable_dates", UNPARSEABLE_DATES_SQL),
    ("condition_status_counts", OVER_CONDITIONS + CONDITION_STATUS_COUNTS_SQL),
    ("condition_code_catalog", OVER_CONDITIONS + CONDITION_CODE_CATALOG_SQL),
    ("conditions_by_sex", OVER_MODELS + CONDITIONS_BY_SEX_SQL),
    ("distinct_patients_by_condition", OVER_MODELS + DISTINCT_PATIENTS_BY_CONDITION_SQL),
    ("top_conditions_by_city", OVER_MODELS + TOP_CONDITION_BY_CITY_SQL),
    ("orphan_conditions", OVER_MODELS + ORPHAN_CONDITIONS_SQL),
    ("conditions_per_patient", OVER_MODELS + CONDITIONS_PER_PATIENT_SQL),
    ("patient_counts_by_city", OVER_MODELS + PATIENT_COUNTS_BY_CITY_SQL),
    ("patient_conditions", OVER_MODELS + PATIENT_CONDITIONS_SQL),
    ("patients_with_condition", OVER_MODELS + PATIENTS_WITH_TOP_CONDITION_SQL),
    ("conditions_of_city_patients", OVER_MODELS + CONDITIONS_OF_TOP_CITY_SQL),
]


def _norm(row):
    return tuple(round(x, 9) if isinstance(x, float) else x for x in row)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_job_matches_sql(spark, data_root, folder_name, name, sql):
    folder = f"{data_root}/{folder_name}"
    con = duckdb.connect()
    for table in ("bronze_bundles", "endpoint_snapshots", "mask_policies", "mask_bindings"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    want = Counter(_norm(r) for r in con.execute(sql).fetchall())
    got = Counter(_norm(r) for r in getattr(jobs, name)(spark, folder).collect())
    assert got == want
