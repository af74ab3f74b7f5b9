"""Masking by role: the role matrix, audits, metadata tags and errors."""

from __future__ import annotations

import pytest

from bundlelake.operators import masking

TOKEN = "***PII MASKED***"


@pytest.fixture(scope="module")
def config(spark):
    policies = spark.createDataFrame(
        [
            ("SIMPLE_MASK_PII_CHAR", ["SYSADMIN"], TOKEN, "string"),
            ("SIMPLE_MASK_HIPAA_CHAR", ["SYSADMIN"], TOKEN, "string"),
            ("MP_ENCRYPT_PII", ["SYSADMIN"], "***MASKED***", "string"),
        ],
        "policy_name string, clear_roles array<string>, token string, value_type string",
    )
    bindings = spark.createDataFrame(
        [
            ("stg_patients", "PATIENT_SSN", "SIMPLE_MASK_PII_CHAR"),
            ("stg_patients", "PATIENT_BIRTH_SEX", "SIMPLE_MASK_HIPAA_CHAR"),
            ("stg_patients", "PATIENT_BIRTH_CITY", "SIMPLE_MASK_HIPAA_CHAR"),
            ("stg_patients", "PATIENT_BIRTH_CITY", "SIMPLE_MASK_HIPAA_CHAR"),
        ],
        "model_name string, column_name string, policy_name string",
    )
    return policies, bindings


@pytest.fixture(scope="module")
def patients(spark):
    # Invented patient rows, made up for the test.
    return spark.createDataFrame(
        [
            ("p1", "999-00-0001", "MALE", "TOWN A", "MRN1", 1.5),
            ("p2", None, "FEMALE", None, "MRN2", None),
        ],
        "patient_id string, patient_ssn string, patient_birth_sex string, patient_birth_city string, "
        "patient_mrn string, patient_latitude double",
    )


@pytest.mark.parametrize("role", ["SYSADMIN", "sysadmin"])
def test_cleared_role_sees_values(patients, config, role):
    rows = masking.read_as_role(patients, *config, role).orderBy("patient_id").collect()
    assert rows[0].patient_ssn == "999-00-0001" and rows[1].patient_ssn is None


@pytest.mark.parametrize("role", ["ACCOUNTADMIN", "PUBLIC", "nobody", " SYSADMIN", None])
def test_other_roles_see_tokens_even_for_nulls(patients, config, role):
    rows = masking.read_as_role(patients, *config, role).orderBy("patient_id").collect()
    for r in rows:
        assert (r.patient_ssn, r.patient_birth_sex, r.patient_birth_city) == (TOKEN, TOKEN, TOKEN)
        assert r.patient_mrn.startswith("MRN")
    masked = masking.read_as_role(patients, *config, role)
    assert masked.where(masked.patient_ssn == "999-00-0001").count() == 0
    assert masked.select("patient_birth_sex").distinct().count() == 1


def test_audit_counts_masked_and_exposed_rows(patients, config):
    got = {r.column_name: (r.policy_name, r.masked_rows, r.exposed_rows) for r in masking.mask_audit(patients, *config, "PUBLIC").collect()}
    assert got == {
        "patient_birth_city": ("SIMPLE_MASK_HIPAA_CHAR", 2, 0),
        "patient_birth_sex": ("SIMPLE_MASK_HIPAA_CHAR", 2, 0),
        "patient_ssn": ("SIMPLE_MASK_PII_CHAR", 2, 0),
    }
    got = {r.column_name: (r.masked_rows, r.exposed_rows) for r in masking.mask_audit(patients, *config, "SYSADMIN").collect()}
    assert got["patient_ssn"] == (0, 2)


def test_unbound_policy_and_errors(patients, config):
    policies, bindings = config
    rows = masking.mask_column(patients, policies, "MP_ENCRYPT_PII", "PATIENT_MRN", "PUBLIC").collect()
    assert {r.masked_value for r in rows} == {"***MASKED***"}
    with pytest.raises(ValueError):
        masking.mask_column(patients, policies, "NO_SUCH_POLICY", "patient_mrn", "PUBLIC")
    with pytest.raises(ValueError):
        masking.mask_column(patients, policies, "MP_ENCRYPT_PII", "patient_latitude", "PUBLIC")
    bad = bindings.sparkSession.createDataFrame([("stg_patients", "NO_COLUMN", "MP_ENCRYPT_PII")], bindings.schema)
    with pytest.raises(ValueError):
        masking.read_as_role(patients, policies, bad, "PUBLIC")


def test_tags_travel_with_the_table(patients, config, tmp_path):
    policies, bindings = config
    tagged = masking.tag_columns(patients, masking.read_bindings(bindings, "stg_patients"))
    tagged.write.parquet(str(tmp_path / "t"))
    back = patients.sparkSession.read.parquet(str(tmp_path / "t"))
    assert masking.tagged_bindings(back) == {
        "patient_ssn": "SIMPLE_MASK_PII_CHAR",
        "patient_birth_sex": "SIMPLE_MASK_HIPAA_CHAR",
        "patient_birth_city": "SIMPLE_MASK_HIPAA_CHAR",
    }
    rows = masking.apply_tagged(back, masking.read_policies(policies), "PUBLIC").collect()
    assert {r.patient_ssn for r in rows} == {TOKEN}


def test_role_summary_counts_cells_once_per_role(patients, config):
    rows = masking.role_masked_cells(patients, *config, ["SYSADMIN", "PUBLIC", "PUBLIC", None]).collect()
    assert [(r.role, r.patient_rows, r.masked_cells) for r in rows] == [
        ("SYSADMIN", 2, 0), ("PUBLIC", 2, 6), (None, 2, 6),
    ]


def test_policies_as_sql_functions(spark, patients, config):
    names = masking.register_sql_functions(spark, masking.read_policies(config[0]))
    assert "mp_encrypt_pii" in names
    patients.createOrReplaceTempView("masking_test_patients")
    rows = spark.sql(
        "SELECT patient_id, mp_encrypt_pii(patient_mrn, 'sysadmin') AS clear, "
        "mp_encrypt_pii(patient_mrn, 'PUBLIC') AS hidden, mp_encrypt_pii(patient_mrn, NULL) AS none "
        "FROM masking_test_patients ORDER BY patient_id"
    ).collect()
    assert [(r.clear, r.hidden, r.none) for r in rows] == [
        ("MRN1", "***MASKED***", "***MASKED***"), ("MRN2", "***MASKED***", "***MASKED***"),
    ]
