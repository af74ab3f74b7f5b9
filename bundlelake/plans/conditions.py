"""The conditions model: one row per coding of every condition entry.

Condition entries are found by ``request.url`` (``CONDITION``, case
ignored), not by resource type, and each is tied to its bundle's patient id
(``entry[0].fullUrl``) by default.  Nothing is de-duplicated: a bundle held
under two file paths doubles its conditions.  The plan is two narrow
explodes (entries, then codings) with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.functions.json import as_array, json_date, json_string, json_text, node, node_sql, present
from bundlelake.operators.entries import CONDITION, PATIENT, entries, of_request_url

CONDITION_COLUMNS = [
    ("condition_id", "string"),
    ("patient_id", "string"),
    ("condition_cd", "string"),
    ("condition_desc", "string"),
    ("condition_txt", "string"),
    ("asserted_dttm", "date"),
    ("onset_dttm", "date"),
    ("abatement_dttm", "date"),
    ("verification_status", "string"),
    ("clinical_status", "string"),
    ("condition_cnt", "int"),
]
CONDITION_SCHEMA = ", ".join(f"{n} {t}" for n, t in CONDITION_COLUMNS)

# How a condition is attributed to a patient.
LINK_FIRST_ENTRY = "first_entry"  # the bundle's entry[0].fullUrl
LINK_SUBJECT = "subject"  # the condition's own subject.reference


def condition_entries(raw: DataFrame) -> DataFrame:
    """Entries routed to the conditions model by their request URL."""
    return of_request_url(entries(raw), CONDITION)


def build_conditions(raw: DataFrame, link: str = LINK_FIRST_ENTRY) -> DataFrame:
    """The 11-column conditions model over a raw table of bundles.

    ``link`` chooses the patient key: the bundle's first entry URL (the
    model's definition) or the condition's ``subject.reference``."""
    if link not in (LINK_FIRST_ENTRY, LINK_SUBJECT):
        raise ValueError(f"unknown link {link!r}; use {LINK_FIRST_ENTRY!r} or {LINK_SUBJECT!r}")
    cents = condition_entries(raw)
    if link == LINK_SUBJECT:
        cents = cents.withColumn("patient_id", json_string("entry", "$.resource.subject.reference"))
    coded = cents.select(
        "patient_id",
        "entry",
        F.explode(as_array("entry", "$.resource.code.coding")).alias("coding"),
    )
    r = node_sql("entry", "$.resource")
    return coded.select(
        json_string("entry", "$.fullUrl").alias("condition_id"),
        "patient_id",
        json_text("coding", "$.code").alias("condition_cd"),
        F.upper(json_text("coding", "$.display")).alias("condition_desc"),
        F.upper(json_text(r, "$.code.text")).alias("condition_txt"),
        json_date(r, "$.assertedDate").alias("asserted_dttm"),
        json_date(r, "$.onsetDateTime").alias("onset_dttm"),
        json_date(r, "$.abatementDateTime").alias("abatement_dttm"),
        F.upper(json_text(r, "$.verificationStatus")).alias("verification_status"),
        F.upper(json_text(r, "$.clinicalStatus")).alias("clinical_status"),
        F.lit(1).cast("int").alias("condition_cnt"),
    )


def subject_link_mismatch(raw: DataFrame) -> DataFrame:
    """Condition entries whose ``subject.reference`` differs (NULL-safe) from
    the bundle's first entry URL: where the two linking rules disagree.

    Each (source_file, entry_pos) is reported once even when raw rows repeat;
    the de-duplication is an aggregation, so it combines map-side."""
    cents = condition_entries(raw).select(
        "source_file",
        F.col("entry_pos").cast("int").alias("entry_pos"),
        json_string("entry", "$.fullUrl").alias("condition_id"),
        "patient_id",
        json_string("entry", "$.resource.subject.reference").alias("subject_reference"),
    )
    diff = cents.where(~F.col("subject_reference").eqNullSafe(F.col("patient_id")))
    picked = diff.groupBy("source_file", "entry_pos").agg(
        F.min(F.struct("condition_id", "patient_id", "subject_reference")).alias("m")
    )
    return picked.select("source_file", "entry_pos", "m.condition_id", "m.patient_id", "m.subject_reference")


# Date fields checked by :func:`unparseable_dates`: (field, resource kind).
DATE_FIELDS = [
    ("birthDate", PATIENT),
    ("deceasedDateTime", PATIENT),
    ("assertedDate", CONDITION),
    ("onsetDateTime", CONDITION),
    ("abatementDateTime", CONDITION),
]


def unparseable_dates(raw: DataFrame) -> DataFrame:
    """Per date field the models read: how many entries hold a value, and how
    many of those the date rule cannot read (they become NULL in the models).

    One pass over the entries with conditional counts, then an unpivot, so
    every field has a row even when no entry holds it."""
    ents = entries(raw).select(
        (F.upper(json_string("entry", "$.resource.resourceType")) == F.lit(PATIENT)).alias("is_patient"),
        (F.upper(json_string("entry", "$.request.url")) == F.lit(CONDITION)).alias("is_condition"),
        node("entry", "$.resource").alias("r"),
    )
    aggs = []
    for field, kind in DATE_FIELDS:
        selected = F.coalesce(F.col("is_patient" if kind == PATIENT else "is_condition"), F.lit(False))
        has = selected & present("r", f"$.{field}")
        aggs.append(F.count_if(has).alias(f"p_{field}"))
        aggs.append(F.count_if(has & json_date("r", f"$.{field}").isNull()).alias(f"u_{field}"))
    counts = ents.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(field).alias("field"),
                F.col(f"p_{field}").cast("bigint").alias("present"),
                F.col(f"u_{field}").cast("bigint").alias("unparseable"),
            )
            for field, _ in DATE_FIELDS
        ]
    )
    return counts.select(F.inline(rows))


# DuckDB SQL stating what :func:`build_conditions` returns over a table
# ``bronze_bundles``; used to test the job.  Text values follow the model's
# rule for strings, integers and booleans.
BUILD_CONDITIONS_SQL = """
WITH docs AS (
  SELECT CAST(json_string AS JSON) AS doc FROM bronze_bundles
), entries AS (
  SELECT doc, unnest(range(CAST(json_array_length(doc, '$.entry') AS BIGINT))) AS i
  FROM docs
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.entry') = 'ARRAY'
), cond AS (
  SELECT
    CASE WHEN json_type(doc, '$.entry[0].fullUrl') = 'VARCHAR'
         THEN json_extract_string(doc, '$.entry[0].fullUrl') END AS patient_id,
    json_extract(doc, '$.entry[' || i || ']') AS e
  FROM entries
), coded AS (
  SELECT patient_id, e, json_extract(e, '$.resource') AS r,
         unnest(range(CAST(json_array_length(e, '$.resource.code.coding') AS BIGINT))) AS k
  FROM cond
  WHERE json_type(e, '$.request.url') = 'VARCHAR'
    AND upper(json_extract_string(e, '$.request.url')) = 'CONDITION'
    AND json_type(e, '$.resource.code.coding') = 'ARRAY'
), vals AS (
  SELECT
    patient_id, e, r,
    json_extract(e, '$.resource.code.coding[' || k || ']') AS c
  FROM coded
), texts AS (
  SELECT
    CASE WHEN json_type(e, '$.fullUrl') = 'VARCHAR' THEN json_extract_string(e, '$.fullUrl') END AS condition_id,
    patient_id,
    CASE WHEN json_type(c, '$.code') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
         THEN json_extract_string(c, '$.code') END AS cd,
    CASE WHEN json_type(c, '$.display') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
         THEN json_extract_string(c, '$.display') END AS display,
    CASE WHEN json_type(r, '$.code.text') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
         THEN json_extract_string(r, '$.code.text') END AS txt,
    CASE WHEN json_type(r, '$.assertedDate') = 'VARCHAR' THEN json_extract_string(r, '$.assertedDate') END AS asserted,
    CASE WHEN json_type(r, '$.onsetDateTime') = 'VARCHAR' THEN json_extract_string(r, '$.onsetDateTime') END AS onset,
    CASE WHEN json_type(r, '$.abatementDateTime') = 'VARCHAR' THEN json_extract_string(r, '$.abatementDateTime') END AS abatement,
    CASE WHEN json_type(r, '$.verificationStatus') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
         THEN json_extract_string(r, '$.verificationStatus') END AS verification,
    CASE WHEN json_type(r, '$.clinicalStatus') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
         THEN json_extract_string(r, '$.clinicalStatus') END AS clinical
  FROM vals
)
SELECT
  condition_id,
  patient_id,
  cd AS condition_cd,
  upper(display) AS condition_desc,
  upper(txt) AS condition_txt,
  CASE WHEN regexp_matches(asserted, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(asserted, 1, 10) AS DATE)
       WHEN regexp_matches(asserted, '^[0-9]{4}-[0-9]{2}$') THEN TRY_CAST(asserted || '-01' AS DATE)
       WHEN regexp_matches(asserted, '^[0-9]{4}$') THEN TRY_CAST(asserted || '-01-01' AS DATE) END AS asserted_dttm,
  CASE WHEN regexp_matches(onset, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(onset, 1, 10) AS DATE)
       WHEN regexp_matches(onset, '^[0-9]{4}-[0-9]{2}$') THEN TRY_CAST(onset || '-01' AS DATE)
       WHEN regexp_matches(onset, '^[0-9]{4}$') THEN TRY_CAST(onset || '-01-01' AS DATE) END AS onset_dttm,
  CASE WHEN regexp_matches(abatement, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(abatement, 1, 10) AS DATE)
       WHEN regexp_matches(abatement, '^[0-9]{4}-[0-9]{2}$') THEN TRY_CAST(abatement || '-01' AS DATE)
       WHEN regexp_matches(abatement, '^[0-9]{4}$') THEN TRY_CAST(abatement || '-01-01' AS DATE) END AS abatement_dttm,
  upper(verification) AS verification_status,
  upper(clinical) AS clinical_status,
  CAST(1 AS INTEGER) AS condition_cnt
FROM texts
"""


# DuckDB SQL stating what ``build_conditions(link="subject")`` returns: the
# same rows with each condition's own subject reference as patient_id.
CONDITIONS_BY_SUBJECT_SQL = BUILD_CONDITIONS_SQL.replace(
    """  SELECT
    CASE WHEN json_type(doc, '$.entry[0].fullUrl') = 'VARCHAR'
         THEN json_extract_string(doc, '$.entry[0].fullUrl') END AS patient_id,""",
    """  SELECT
    CASE WHEN json_type(doc, '$.entry[' || i || '].resource.subject.reference') = 'VARCHAR'
         THEN json_extract_string(doc, '$.entry[' || i || '].resource.subject.reference') END AS patient_id,""",
)

# DuckDB SQL stating what :func:`subject_link_mismatch` returns over a
# table ``bronze_bundles``.
SUBJECT_LINK_MISMATCH_SQL = """
SELECT DISTINCT source_file, CAST(i AS INTEGER) AS entry_pos, condition_id, patient_id, subject_reference
FROM (
  SELECT source_file, i,
    CASE WHEN json_type(doc, '$.entry[0].fullUrl') = 'VARCHAR'
         THEN json_extract_string(doc, '$.entry[0].fullUrl') END AS patient_id,
    CASE WHEN json_type(e, '$.fullUrl') = 'VARCHAR' THEN json_extract_string(e, '$.fullUrl') END AS condition_id,
    CASE WHEN json_type(e, '$.resource.subject.reference') = 'VARCHAR'
         THEN json_extract_string(e, '$.resource.subject.reference') END AS subject_reference,
    e
  FROM (
    SELECT source_file, doc, i, json_extract(doc, '$.entry[' || i || ']') AS e
    FROM (
      SELECT source_file, doc, unnest(range(CAST(json_array_length(doc, '$.entry') AS BIGINT))) AS i
      FROM (SELECT source_file, CAST(json_string AS JSON) AS doc FROM bronze_bundles)
      WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.entry') = 'ARRAY'
    )
  )
)
WHERE json_type(e, '$.request.url') = 'VARCHAR'
  AND upper(json_extract_string(e, '$.request.url')) = 'CONDITION'
  AND subject_reference IS DISTINCT FROM patient_id
"""


# DuckDB SQL stating what :func:`unparseable_dates` returns over a table
# ``bronze_bundles``.
UNPARSEABLE_DATES_SQL = """
WITH ents AS (
  SELECT
    json_extract(doc, '$.entry[' || i || ']') AS e
  FROM (
    SELECT doc, unnest(range(CAST(json_array_length(doc, '$.entry') AS BIGINT))) AS i
    FROM (SELECT CAST(json_string AS JSON) AS doc FROM bronze_bundles)
    WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.entry') = 'ARRAY'
  )
), kinds AS (
  SELECT e,
    coalesce(json_type(e, '$.resource.resourceType') = 'VARCHAR'
             AND upper(json_extract_string(e, '$.resource.resourceType')) = 'PATIENT', false) AS is_patient,
    coalesce(json_type(e, '$.request.url') = 'VARCHAR'
             AND upper(json_extract_string(e, '$.request.url')) = 'CONDITION', false) AS is_condition
  FROM ents
), fields AS (
  SELECT f.field, f.ord, json_extract(k.e, '$.resource.' || f.field) AS v
  FROM kinds AS k, (VALUES ('birthDate', 1, true), ('deceasedDateTime', 2, true), ('assertedDate', 3, false),
                           ('onsetDateTime', 4, false), ('abatementDateTime', 5, false)) AS f(field, ord, patient_field)
  WHERE (f.patient_field AND k.is_patient) OR (NOT f.patient_field AND k.is_condition)
), present AS (
  SELECT field, ord,
    CASE WHEN json_type(v) = 'VARCHAR' THEN json_extract_string(v, '$') END AS s
  FROM fields
  WHERE v IS NOT NULL AND json_type(v) <> 'NULL'
)
SELECT f.field,
  CAST(count(p.field) AS BIGINT) AS present,
  CAST(count(p.field) FILTER (WHERE (
    CASE WHEN regexp_matches(p.s, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(p.s, 1, 10) AS DATE)
         WHEN regexp_matches(p.s, '^[0-9]{4}-[0-9]{2}$') THEN TRY_CAST(p.s || '-01' AS DATE)
         WHEN regexp_matches(p.s, '^[0-9]{4}$') THEN TRY_CAST(p.s || '-01-01' AS DATE) END) IS NULL) AS BIGINT) AS unparseable
FROM (VALUES ('birthDate', 1), ('deceasedDateTime', 2), ('assertedDate', 3), ('onsetDateTime', 4),
             ('abatementDateTime', 5)) AS f(field, ord)
LEFT JOIN present AS p ON p.field = f.field
GROUP BY f.field, f.ord
ORDER BY f.ord
"""
