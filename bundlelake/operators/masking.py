"""Role-based column masking for the published models.

A *policy* shows a column's value to the roles it clears and a fixed token
to every other role, NULLs included.  A *binding* attaches a policy to a
model column.  Policies and bindings are configuration tables
(``mask_policies``: policy_name, clear_roles, token, value_type;
``mask_bindings``: model_name, column_name, policy_name).

The reader's role is an explicit argument: Spark has no session role, and an
ambient setting would silently go stale in DataFrames built earlier.  The
role test folds to a literal, so a masked column is replaced by a constant
in the plan and its source value is not even read.  The role must match a
cleared role exactly after upper-casing (no trimming, no hierarchy); a NULL
role is never cleared.

Masking here shapes what a reader of a masked table or view sees; anyone who
can read the unmasked table or the raw files sees everything.  Publish the
masked outputs behind storage permissions for real protection.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlelake.functions.json import lit_sql

# Metadata key that records a column's bound policy.
POLICY_METADATA_KEY = "masking_policy"


@dataclass(frozen=True)
class Policy:
    name: str
    clear_roles: tuple[str, ...]
    token: str
    value_type: str = "string"

    def is_clear(self, role: str | None) -> Column:
        """Literal condition: is ``role`` cleared by this policy?"""
        if role is None:
            return F.lit(False)
        return F.array_contains(F.lit(list(self.clear_roles)).cast("array<string>"), F.upper(F.lit(role)))

    def apply(self, column: Column, role: str | None) -> Column:
        """The column as ``role`` sees it."""
        return F.when(self.is_clear(role), column).otherwise(F.lit(self.token))


def read_policies(mask_policies: DataFrame, names: Iterable[str] | None = None) -> dict[str, Policy]:
    """Policies by exact name; only those in ``names``, if given."""
    rows = mask_policies.select("policy_name", "clear_roles", "token", "value_type")
    if names is not None:
        rows = rows.where(F.col("policy_name").isin(*set(names)))
    return {
        r.policy_name: Policy(r.policy_name, tuple(r.clear_roles or ()), r.token, r.value_type or "string")
        for r in rows.collect()
    }


def read_bindings(mask_bindings: DataFrame, model_name: str) -> dict[str, str]:
    """Bindings of one model: lower-cased column name -> policy name.

    Repeated binding rows are copies and collapse; two different policies
    on one column are an error."""
    of_model = mask_bindings.where(F.col("model_name") == F.lit(model_name))
    rows = of_model.select("column_name", "policy_name").distinct().collect()
    out: dict[str, str] = {}
    for r in rows:
        col = r.column_name.lower()
        if col in out and out[col] != r.policy_name:
            raise ValueError(f"column {col} of {model_name} is bound to two policies")
        out[col] = r.policy_name
    return dict(sorted(out.items()))


def _resolve(df: DataFrame, bindings: dict[str, str], policies: dict[str, Policy]) -> dict[str, tuple[str, Policy]]:
    """Binding -> (actual column name, policy); fails on unknown names."""
    by_lower = {c.lower(): c for c in df.columns}
    resolved = {}
    for col, pname in bindings.items():
        if col not in by_lower:
            raise ValueError(f"masking binding names unknown column {col!r}")
        if pname not in policies:
            raise ValueError(f"masking binding names unknown policy {pname!r}")
        actual = by_lower[col]
        if df.schema[actual].dataType.typeName() != "string":
            raise ValueError(f"column {actual!r} is not a string column; policy {pname!r} masks strings")
        resolved[col] = (actual, policies[pname])
    return resolved


def apply_masks(df: DataFrame, bindings: dict[str, str], policies: dict[str, Policy], role: str | None) -> DataFrame:
    """``df`` as ``role`` sees it: bound columns masked, column order and
    every other column unchanged.  Apply it last, before readers filter,
    join or group, so that they all see masked values."""
    resolved = _resolve(df, bindings, policies)
    masked = {actual: pol.apply(F.col(actual), role) for actual, pol in resolved.values()}
    return df.withColumns(masked) if masked else df


def read_as_role(
    patients: DataFrame, mask_policies: DataFrame, mask_bindings: DataFrame, role: str | None,
    model_name: str = "stg_patients",
) -> DataFrame:
    """The patients model as ``role`` reads it."""
    bindings = read_bindings(mask_bindings, model_name)
    return apply_masks(patients, bindings, read_policies(mask_policies, bindings.values()), role)


def mask_column(
    patients: DataFrame, mask_policies: DataFrame, policy: str, column: str, role: str | None
) -> DataFrame:
    """(patient_id, masked_value): one chosen column under one named policy,
    whether or not that policy is bound anywhere."""
    policies = read_policies(mask_policies, [policy])
    resolved = _resolve(patients, {column.lower(): policy}, policies)
    actual, pol = resolved[column.lower()]
    return patients.select("patient_id", pol.apply(F.col(actual), role).alias("masked_value"))


def mask_audit(
    patients: DataFrame, mask_policies: DataFrame, mask_bindings: DataFrame, role: str | None,
    model_name: str = "stg_patients",
) -> DataFrame:
    """Per bound column: rows showing the policy's token and rows exposed
    (all others, NULLs included), over the whole masked table in one pass."""
    bindings = read_bindings(mask_bindings, model_name)
    policies = read_policies(mask_policies, bindings.values())
    resolved = _resolve(patients, bindings, policies)
    masked = apply_masks(patients, bindings, policies, role)
    aggs = []
    for col, (actual, pol) in resolved.items():
        hit = F.coalesce(F.col(actual) == F.lit(pol.token), F.lit(False))
        aggs += [F.count_if(hit).alias(f"m_{col}"), F.count_if(~hit).alias(f"e_{col}")]
    if not aggs:
        return patients.sparkSession.createDataFrame(
            [], "column_name string, policy_name string, masked_rows bigint, exposed_rows bigint"
        )
    counts = masked.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(col).alias("column_name"),
                F.lit(bindings[col]).alias("policy_name"),
                F.col(f"m_{col}").cast("bigint").alias("masked_rows"),
                F.col(f"e_{col}").cast("bigint").alias("exposed_rows"),
            )
            for col in resolved
        ]
    )
    return counts.select(F.inline(rows))


def role_masked_cells(
    patients: DataFrame, mask_policies: DataFrame, mask_bindings: DataFrame, roles: list[str | None],
    model_name: str = "stg_patients",
) -> DataFrame:
    """(role, patient_rows, masked_cells) for each distinct role, in the
    given order, computed for all roles in a single pass over the table."""
    bindings = read_bindings(mask_bindings, model_name)
    policies = read_policies(mask_policies, bindings.values())
    resolved = _resolve(patients, bindings, policies)
    unique: list[str | None] = []
    for r in roles:
        if r not in unique:
            unique.append(r)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, role in enumerate(unique):
        cells = [
            F.when(F.coalesce(pol.apply(F.col(actual), role) == F.lit(pol.token), F.lit(False)), 1).otherwise(0)
            for actual, pol in resolved.values()
        ]
        total = sum(cells[1:], cells[0]) if cells else F.lit(0)
        aggs.append(F.sum(total).alias(f"r{i}"))
    counts = patients.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(role).cast("string").alias("role"),
                F.col("rows").cast("bigint").alias("patient_rows"),
                F.coalesce(F.col(f"r{i}"), F.lit(0)).cast("bigint").alias("masked_cells"),
            )
            for i, role in enumerate(unique)
        ]
    )
    return counts.select(F.inline(rows))


def tag_columns(df: DataFrame, bindings: dict[str, str]) -> DataFrame:
    """Record each binding as column metadata (``masking_policy``), which
    Parquet and catalog tables keep, so a later reader can apply it."""
    by_lower = {c.lower(): c for c in df.columns}
    tagged = {}
    for col, pname in bindings.items():
        if col not in by_lower:
            raise ValueError(f"masking binding names unknown column {col!r}")
        actual = by_lower[col]
        meta = dict(df.schema[actual].metadata)
        meta[POLICY_METADATA_KEY] = pname
        tagged[actual] = meta
    return _with_metadata(df, tagged)


def _with_metadata(df: DataFrame, metadata: dict[str, dict]) -> DataFrame:
    for name, meta in metadata.items():
        df = df.withMetadata(name, meta)
    return df


def tagged_bindings(df: DataFrame) -> dict[str, str]:
    """Bindings recorded in column metadata by :func:`tag_columns`."""
    return {
        f.name.lower(): f.metadata[POLICY_METADATA_KEY]
        for f in df.schema.fields
        if POLICY_METADATA_KEY in f.metadata
    }


def apply_tagged(df: DataFrame, policies: dict[str, Policy], role: str | None) -> DataFrame:
    """Mask a table by the bindings found in its own column metadata."""
    return apply_masks(df, tagged_bindings(df), policies, role)


def register_sql_functions(spark, policies: dict[str, Policy]) -> list[str]:
    """Register each policy as a temporary SQL function ``name(value, role)``
    (lower-cased policy name), so SQL readers can apply a policy themselves,
    including policies bound to no column.  Returns the function names."""
    names = []
    for pol in policies.values():
        fname = "".join(ch if ch.isalnum() else "_" for ch in pol.name).lower()
        roles = f"CAST(array({', '.join(lit_sql(r) for r in pol.clear_roles)}) AS array<string>)"
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {fname}(val STRING, role STRING) RETURNS STRING "
            f"RETURN CASE WHEN role IS NOT NULL AND array_contains({roles}, upper(role)) THEN val "
            f"ELSE {lit_sql(pol.token)} END"
        )
        names.append(fname)
    return names


def role_view_name(prefix: str, role: str | None) -> str:
    """A catalog-safe view name for a role, no two roles sharing one.

    Names ignore case and hold letters, digits and ``_``.  A role that is written
    otherwise, or like the name for no role, gets a hash of its own; roles that differ in case
    alone see the same data and share a view."""
    if role is None:
        return f"{prefix}_null_role"
    own = role.upper()
    tail = re.sub(r"[^a-z0-9_]", "_", own.lower())
    if tail.upper() != own or tail == "null_role" or re.search(r"_[0-9a-f]{12}$", tail):
        tail += "_" + hashlib.sha256(own.encode()).hexdigest()[:12]
    return f"{prefix}_{tail}"


# DuckDB SQL for the masking jobs with their default parameters (role
# PUBLIC; policy MP_ENCRYPT_PII on patient_mrn), over views ``stg_patients``
# (the patients model), ``stg_condition`` (the conditions model),
# ``mask_policies`` and ``mask_bindings``; used to test the jobs.
MASK_MRN_FOR_PUBLIC_SQL = """
SELECT patient_id,
  CASE WHEN list_contains((SELECT clear_roles FROM mask_policies WHERE policy_name = 'MP_ENCRYPT_PII'), upper('PUBLIC'))
       THEN patient_mrn
       ELSE (SELECT token FROM mask_policies WHERE policy_name = 'MP_ENCRYPT_PII') END AS masked_value
FROM stg_patients
"""

CONDITIONS_BY_BIRTH_SEX_FOR_PUBLIC_SQL = """
SELECT
  CASE WHEN NOT EXISTS (SELECT 1 FROM mask_bindings
                        WHERE model_name = 'stg_patients' AND upper(column_name) = 'PATIENT_BIRTH_SEX')
            OR list_contains((SELECT any_value(clear_roles) FROM mask_policies WHERE policy_name IN (
                  SELECT policy_name FROM mask_bindings
                  WHERE model_name = 'stg_patients' AND upper(column_name) = 'PATIENT_BIRTH_SEX')), upper('PUBLIC'))
       THEN p.patient_birth_sex
       ELSE (SELECT any_value(token) FROM mask_policies WHERE policy_name IN (
                  SELECT policy_name FROM mask_bindings
                  WHERE model_name = 'stg_patients' AND upper(column_name) = 'PATIENT_BIRTH_SEX')) END
    AS patient_birth_sex,
  c.condition_desc,
  CAST(count(*) AS BIGINT) AS patient_count
FROM stg_condition AS c JOIN stg_patients AS p ON c.patient_id = p.patient_id
GROUP BY 1, 2
ORDER BY patient_count DESC
"""



def _public_read_sql() -> str:
    from bundlelake.plans.patients import PATIENT_COLUMNS

    def column(name: str, kind: str) -> str:
        if kind != "string":
            return name
        bound = (
            "SELECT policy_name FROM mask_bindings "
            f"WHERE model_name = 'stg_patients' AND upper(column_name) = '{name.upper()}'"
        )
        return (
            f"CASE WHEN EXISTS ({bound}) AND NOT coalesce(list_contains("
            f"(SELECT any_value(clear_roles) FROM mask_policies WHERE policy_name IN ({bound})), upper('PUBLIC')), false) "
            f"THEN (SELECT any_value(token) FROM mask_policies WHERE policy_name IN ({bound})) ELSE {name} END AS {name}"
        )

    return "SELECT " + ",\n  ".join(column(n, k) for n, k in PATIENT_COLUMNS) + "\nFROM stg_patients"


# DuckDB SQL for read_patients_as_role with the default role PUBLIC, over
# views ``stg_patients``, ``mask_policies`` and ``mask_bindings``: every
# string column bound to a policy that does not clear the role shows the
# policy's token.
READ_PATIENTS_AS_PUBLIC_SQL = _public_read_sql()



def _public_audit_sql() -> str:
    from bundlelake.plans.patients import PATIENT_COLUMNS

    strings = ", ".join(n for n, k in PATIENT_COLUMNS if k == "string")
    return f"""
SELECT b.column_name, b.policy_name,
  CAST(count(u.v) FILTER (WHERE u.v = p.token) AS BIGINT) AS masked_rows,
  CAST(count(*) FILTER (WHERE u.v IS DISTINCT FROM p.token) AS BIGINT) AS exposed_rows
FROM (SELECT DISTINCT lower(column_name) AS column_name, policy_name FROM mask_bindings
      WHERE model_name = 'stg_patients') AS b
JOIN mask_policies AS p ON p.policy_name = b.policy_name
JOIN (SELECT col, v FROM ({READ_PATIENTS_AS_PUBLIC_SQL}) AS masked
      UNPIVOT INCLUDE NULLS (v FOR col IN ({strings}))) AS u ON u.col = b.column_name
GROUP BY b.column_name, b.policy_name
"""


# DuckDB SQL for mask_audit with the default role PUBLIC over the same views.
MASK_AUDIT_FOR_PUBLIC_SQL = _public_audit_sql()
