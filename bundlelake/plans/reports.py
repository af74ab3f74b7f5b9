"""Reports over the patients and conditions models.

The models relate on ``patient_id``: patients are the "one" side (one row
per id), conditions the "many" side.  A joined row is a condition row paired
with the patient row of equal, non-NULL id.

Scale notes.  One patient id can own a large share of all condition rows
(an interface test patient re-sent by a monitoring feed).  Reports that
only *count* joined rows therefore aggregate the conditions side first, by
``(patient_id, group keys)``; that aggregation combines map-side, so the
hot id shrinks to one row per group before any shuffle, and the join then
moves only those partial counts.  Reports that return every joined row
(``patient_conditions``) cannot pre-aggregate; they rely on adaptive query
execution, which splits a skewed join partition of the conditions side and
replicates the matching patient rows.  No join is hinted to broadcast: the
patients side grows with the data, so the broadcast choice is left to AQE,
which makes it from measured sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bundlelake.functions.json import json_date, json_double, json_string
from bundlelake.sources.tables import checkpointed


def _keyed(conditions: DataFrame) -> DataFrame:
    return conditions.where(F.col("patient_id").isNotNull())


def patient_conditions(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Every joined row: the condition with its patient's demographics.

    The narrow patients side is saved first: Spark splits a patient with very many
    conditions over tasks only if both sides come straight from a shuffle."""
    p = checkpointed(patients.select("patient_id", "patient_sex", "patient_city", "patient_birth_dt"))
    c = _keyed(conditions).select(
        "patient_id", "condition_id", "condition_cd", "condition_desc", "onset_dttm", "clinical_status"
    )
    j = c.join(p, "patient_id", "inner")
    return j.select(
        "patient_id", "patient_sex", "patient_city", "patient_birth_dt",
        "condition_id", "condition_cd", "condition_desc", "onset_dttm", "clinical_status",
    )


def count_joined(
    patients: DataFrame, conditions: DataFrame, patient_keys: list[str], condition_keys: list[str],
    measure: str = "n",
) -> DataFrame:
    """Joined-row counts per (patient_keys, condition_keys), NULL keys as
    their own groups.  Conditions are pre-aggregated per patient first."""
    pre = _keyed(conditions).groupBy("patient_id", *condition_keys).agg(F.count(F.lit(1)).alias("_n"))
    p = patients.select("patient_id", *patient_keys)
    j = pre.join(p, "patient_id", "inner")
    return j.groupBy(*patient_keys, *condition_keys).agg(F.sum("_n").cast("bigint").alias(measure))


def conditions_by_sex(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Flagship report: joined coding rows per patient sex and condition
    description, largest first.  Counts rows, not distinct patients."""
    r = count_joined(patients, conditions, ["patient_sex"], ["condition_desc"], "patient_count")
    return r.orderBy(F.desc("patient_count"), "patient_sex", "condition_desc")


def top_conditions_by_city(patients: DataFrame, conditions: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` most common condition descriptions per city of residence,
    ranked with ties sharing a rank (all tied rows kept).

    The window is partitioned by city over already aggregated
    (city, description) counts, so each window partition holds one row per
    description of that city, not the city's condition rows."""
    pre = (
        _keyed(conditions)
        .groupBy("patient_id", "condition_desc")
        .agg(F.sum("condition_cnt").alias("_n"))
    )
    j = pre.join(patients.select("patient_id", "patient_city"), "patient_id", "inner")
    counts = j.groupBy("patient_city", "condition_desc").agg(F.sum("_n").cast("bigint").alias("condition_count"))
    w = Window.partitionBy("patient_city").orderBy(F.desc("condition_count"))
    ranked = counts.withColumn("rank", F.rank().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= F.lit(n))


def cross_filter(
    patients: DataFrame, conditions: DataFrame, patient_pred=None, condition_pred=None
) -> tuple[DataFrame, DataFrame]:
    """The two models related both ways: a filter on either narrows the
    other.  Returns (patients having a matching condition row, condition
    rows of matching patients); predicates are Columns, ``None`` for none.
    Each direction is a semi join on the non-NULL patient id."""
    p = patients if patient_pred is None else patients.where(patient_pred)
    c = _keyed(conditions) if condition_pred is None else _keyed(conditions).where(condition_pred)
    p_ids = checkpointed(p.where(F.col("patient_id").isNotNull()).select("patient_id"))
    c_ids = c.select("patient_id")
    return (
        p.join(c_ids, "patient_id", "left_semi").select(*patients.columns),
        c.join(p_ids, "patient_id", "left_semi").select(*conditions.columns),
    )


def patients_with_condition(patients: DataFrame, conditions: DataFrame, description: str) -> DataFrame:
    """Patients having at least one condition row with ``description``
    (compared exactly; the model stores descriptions upper-cased)."""
    matches = (
        _keyed(conditions)
        .where(F.col("condition_desc") == F.lit(description))
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).cast("bigint").alias("matching_rows"))
    )
    p = patients.where(F.col("patient_id").isNotNull()).select("patient_id", "patient_sex", "patient_city")
    return p.join(matches, "patient_id", "inner").select(
        "patient_id", "patient_sex", "patient_city", "matching_rows"
    )


def conditions_of_city_patients(patients: DataFrame, conditions: DataFrame, city: str) -> DataFrame:
    """Condition rows of patients whose city of residence equals ``city``
    (exactly), all columns unchanged, duplicates kept.

    A semi join: the filtered patient ids are one row per id, the only
    columns the join moves from that side."""
    return cross_filter(patients, conditions, patient_pred=F.col("patient_city") == F.lit(city))[1]


def preview_patients(patients: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` patient rows with the least ids (NULL last): a top-k, which
    Spark runs as a per-partition top-k and one small merge."""
    return patients.orderBy(F.asc_nulls_last("patient_id")).limit(n)


def conditions_per_patient(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per patient: condition rows, distinct condition codes, latest onset.

    Two-level aggregation: (patient, code) then patient, both combining
    map-side; then a left join keeps patients without conditions (zeros)."""
    per_code = _keyed(conditions).groupBy("patient_id", "condition_cd").agg(
        F.count(F.lit(1)).alias("_n"), F.max("onset_dttm").alias("_last")
    )
    per_patient = per_code.groupBy("patient_id").agg(
        F.sum("_n").alias("_rows"),
        F.count("condition_cd").alias("_codes"),
        F.max("_last").alias("last_onset"),
    )
    p = patients.where(F.col("patient_id").isNotNull()).select("patient_id")
    j = p.join(per_patient, "patient_id", "left")
    return j.select(
        "patient_id",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("condition_rows"),
        F.coalesce(F.col("_codes"), F.lit(0)).cast("bigint").alias("distinct_codes"),
        "last_onset",
    )


def condition_status_counts(conditions: DataFrame) -> DataFrame:
    """Condition rows and distinct condition ids per (clinical, verification)
    status pair."""
    per_id = conditions.groupBy("clinical_status", "verification_status", "condition_id").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_id.groupBy("clinical_status", "verification_status").agg(
        F.sum("_n").cast("bigint").alias("condition_rows"),
        F.count("condition_id").cast("bigint").alias("distinct_conditions"),
    )


def condition_code_catalog(conditions: DataFrame) -> DataFrame:
    """Per condition code: rows, distinct descriptions, and the most used
    description (ties to the least text)."""
    per_desc = conditions.groupBy("condition_cd", "condition_desc").agg(F.count(F.lit(1)).alias("_n"))
    rank_key = F.when(F.col("condition_desc").isNotNull(), F.struct((-F.col("_n")).alias("neg"), F.col("condition_desc")))
    return per_desc.groupBy("condition_cd").agg(
        F.sum("_n").cast("bigint").alias("condition_rows"),
        F.count("condition_desc").cast("bigint").alias("description_count"),
        F.min_by("condition_desc", rank_key).alias("top_desc"),
    )


def distinct_patients_by_condition(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Distinct patients and joined rows per condition description."""
    pre = _keyed(conditions).groupBy("patient_id", "condition_desc").agg(F.count(F.lit(1)).alias("_n"))
    j = pre.join(patients.select("patient_id"), "patient_id", "left_semi")
    return j.groupBy("condition_desc").agg(
        F.count(F.lit(1)).cast("bigint").alias("patients"),
        F.sum("_n").cast("bigint").alias("joined_rows"),
    )


# HyperLogLog++ relative standard deviation for ``method="hll"``.  The
# estimate must be within 5% with 99% confidence per group, including small
# groups where one register collision is already a 5% error: 0.5% gives 2^16
# registers (48 KiB per group), making a collision among 20 ids a 0.3% event.
APPROX_RSD = 0.005


def approx_distinct_patients_by_condition(
    patients: DataFrame, conditions: DataFrame, method: str = "hash", rsd: float = APPROX_RSD
) -> DataFrame:
    """Estimated distinct patients per condition description.

    ``method="hash"`` (default) counts distinct 64-bit hashes of the patient
    id in two levels: (description, hash) pairs are combined map-side and
    shuffled as fixed-width keys, then counted per description.  Hash
    collisions can only undercount, with an expected relative error near
    n / 2^64 -- far inside 5% -- and no task holds a group's id set.

    ``method="hll"`` feeds HyperLogLog++ sketches instead.  Every map task
    then emits one sketch per description, so the shuffle grows with tasks x
    descriptions x sketch size; it pays off only when descriptions are few
    and (patient, description) pairs are very many."""
    keyed = _keyed(conditions)
    ids = patients.where(F.col("patient_id").isNotNull())
    if method == "hll":
        j = keyed.select("patient_id", "condition_desc").join(ids.select("patient_id"), "patient_id", "left_semi")
        return j.groupBy("condition_desc").agg(
            F.approx_count_distinct("patient_id", rsd).cast("double").alias("patients_est")
        )
    if method != "hash":
        raise ValueError(f"unknown method {method!r}; use 'hash' or 'hll'")
    pairs = keyed.select("condition_desc", F.xxhash64("patient_id").alias("h")).groupBy("condition_desc", "h").agg(
        F.count(F.lit(1)).alias("_n")
    )
    known = ids.select(F.xxhash64("patient_id").alias("h")).distinct()
    j = pairs.join(known, "h", "left_semi")
    return j.groupBy("condition_desc").agg(F.count(F.lit(1)).cast("double").alias("patients_est"))


def patient_counts_by_city(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Patients, deceased patients and patients with conditions per city."""
    with_cond = _keyed(conditions).groupBy("patient_id").agg(F.max(F.lit(True)).alias("_has"))
    p = patients.select("patient_id", "patient_city", "patient_deceased_ind")
    j = p.join(with_cond, "patient_id", "left")
    return j.groupBy("patient_city").agg(
        F.count(F.lit(1)).cast("bigint").alias("patients"),
        F.count_if(F.col("patient_deceased_ind") == F.lit("TRUE")).cast("bigint").alias("deceased"),
        F.count_if(F.coalesce(F.col("_has"), F.lit(False))).cast("bigint").alias("with_conditions"),
    )


def patient_timeline(entries: DataFrame) -> DataFrame:
    """Dated conditions, encounters and observations per patient, from bundle entries.

    A condition is recognised by its request, the others by their resource type.
    Each has the date, description and, for observations, value and unit that its kind
    records; rows that agree in everything appear once, so re-sent bundles add nothing."""
    kind_of = F.upper(json_string("entry", "$.resource.resourceType"))
    kind = F.when(F.upper(json_string("entry", "$.request.url")) == "CONDITION", "CONDITION").when(kind_of.isin("ENCOUNTER", "OBSERVATION"), kind_of)
    by_kind = lambda condition, encounter, observation: (
        F.when(F.col("kind") == "CONDITION", condition).when(F.col("kind") == "ENCOUNTER", encounter).otherwise(observation)
    )
    rows = entries.where(F.col("patient_id").isNotNull()).withColumn("kind", kind).where(F.col("kind").isNotNull())
    observed = lambda value: by_kind(F.lit(None), F.lit(None), value)
    amount = F.expr("try_variant_get(entry, '$.resource.valueQuantity.value', 'variant')")
    is_number = F.schema_of_variant(amount).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")
    text = json_string("entry", "$.resource.code.text")
    return rows.select(
        "patient_id",
        by_kind(*[json_date("entry", f"$.resource.{p}") for p in ("onsetDateTime", "period.start", "effectiveDateTime")]).alias("event_date"),
        "kind",
        json_string("entry", "$.fullUrl").alias("event_id"),
        F.upper(by_kind(text, json_string("entry", "$.resource.type[0].text"), text)).alias("description"),
        observed(F.when(is_number, json_double("entry", "$.resource.valueQuantity.value"))).cast("double").alias("value"),
        observed(json_string("entry", "$.resource.valueQuantity.unit")).cast("string").alias("unit"),
    ).distinct()


def orphan_conditions(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Condition rows that reach no patient row: no patient id in the bundle,
    or an id the patients model has no row for (its Patient entry was
    dropped or absent).  Rows without an id stay out of the join, and the ids are
    saved first, so that Spark can split a patient with very many conditions."""
    ids = checkpointed(patients.where(F.col("patient_id").isNotNull()).select("patient_id"))
    lost = _keyed(conditions).join(ids, "patient_id", "left_anti")
    lost = lost.union(conditions.where(F.col("patient_id").isNull()).select(*lost.columns))
    return lost.select(
        "condition_id",
        "patient_id",
        "condition_cd",
        "condition_desc",
        F.when(F.col("patient_id").isNull(), F.lit("no_patient_id"))
        .otherwise(F.lit("no_patient_row"))
        .alias("reason"),
    )


# DuckDB SQL stating what :func:`condition_status_counts` and
# :func:`condition_code_catalog` return over a view ``stg_condition`` of the
# conditions model; used to test them.
CONDITION_STATUS_COUNTS_SQL = """
SELECT clinical_status, verification_status,
       CAST(count(*) AS BIGINT) AS condition_rows,
       CAST(count(DISTINCT condition_id) AS BIGINT) AS distinct_conditions
FROM stg_condition
GROUP BY clinical_status, verification_status
"""

CONDITION_CODE_CATALOG_SQL = """
SELECT condition_cd,
       CAST(sum(n) AS BIGINT) AS condition_rows,
       CAST(count(condition_desc) AS BIGINT) AS description_count,
       arg_min(condition_desc, (-n, condition_desc)) FILTER (WHERE condition_desc IS NOT NULL) AS top_desc
FROM (
  SELECT condition_cd, condition_desc, count(*) AS n
  FROM stg_condition GROUP BY condition_cd, condition_desc
) AS per_desc
GROUP BY condition_cd
"""


# DuckDB SQL for the patient facts the reports use, over a table
# ``bronze_bundles``: per patient id, the sex, city of residence, birth date
# and deceased flag of the chosen contributing entry (least source file,
# then entry position).
PATIENT_FACTS_SQL = """
SELECT patient_id, patient_sex, patient_city,
       CASE WHEN regexp_matches(birth, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(birth, 1, 10) AS DATE)
            WHEN regexp_matches(birth, '^[0-9]{4}-[0-9]{2}$') THEN TRY_CAST(birth || '-01' AS DATE)
            WHEN regexp_matches(birth, '^[0-9]{4}$') THEN TRY_CAST(birth || '-01-01' AS DATE) END AS patient_birth_dt,
       CASE WHEN (CASE WHEN regexp_matches(death, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(death, 1, 10) AS DATE)
                       WHEN regexp_matches(death, '^[0-9]{4}-[0-9]{2}$') THEN TRY_CAST(death || '-01' AS DATE)
                       WHEN regexp_matches(death, '^[0-9]{4}$') THEN TRY_CAST(death || '-01-01' AS DATE) END) IS NULL
            THEN 'UNKNOWN' ELSE 'TRUE' END AS patient_deceased_ind
FROM (
SELECT patient_id,
       upper(arg_min_null(gender, (source_file, i))) AS patient_sex,
       upper(arg_min_null(city, (source_file, i))) AS patient_city,
       arg_min_null(birth, (source_file, i)) AS birth,
       arg_min_null(death, (source_file, i)) AS death
FROM (
  SELECT source_file, i, patient_id,
         CASE WHEN json_type(r, '$.birthDate') = 'VARCHAR' THEN json_extract_string(r, '$.birthDate') END AS birth,
         CASE WHEN json_type(r, '$.deceasedDateTime') = 'VARCHAR'
              THEN json_extract_string(r, '$.deceasedDateTime') END AS death,
         CASE WHEN json_type(r, '$.gender') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
              THEN json_extract_string(r, '$.gender') END AS gender,
         CASE WHEN json_type(r, '$.address') = 'ARRAY'
               AND json_type(r, '$.address[0].city') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
              THEN json_extract_string(r, '$.address[0].city') END AS city,
         r
  FROM (
    SELECT source_file, i,
           CASE WHEN json_type(doc, '$.entry[0].fullUrl') = 'VARCHAR'
                THEN json_extract_string(doc, '$.entry[0].fullUrl') END AS patient_id,
           json_extract(doc, '$.entry[' || i || '].resource') AS r
    FROM (
      SELECT source_file, doc, unnest(range(CAST(json_array_length(doc, '$.entry') AS BIGINT))) AS i
      FROM (SELECT source_file, CAST(json_string AS JSON) AS doc FROM bronze_bundles)
      WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.entry') = 'ARRAY'
    )
  )
  WHERE json_type(r, '$.resourceType') = 'VARCHAR' AND upper(json_extract_string(r, '$.resourceType')) = 'PATIENT'
    AND ((json_type(r, '$.identifier') = 'ARRAY' AND json_array_length(r, '$.identifier') > 0)
         OR (json_type(r, '$.identifier') = 'OBJECT' AND len(json_keys(r, '$.identifier')) > 0))
    AND ((json_type(r, '$.extension') = 'ARRAY' AND json_array_length(r, '$.extension') > 0)
         OR (json_type(r, '$.extension') = 'OBJECT' AND len(json_keys(r, '$.extension')) > 0))
    AND ((json_type(r, '$.address') = 'ARRAY' AND json_array_length(r, '$.address') > 0)
         OR (json_type(r, '$.address') = 'OBJECT' AND len(json_keys(r, '$.address')) > 0))
)
GROUP BY patient_id
)
"""

# DuckDB SQL for the flagship report over views ``stg_condition`` (the
# conditions model) and ``patient_facts`` (:data:`PATIENT_FACTS_SQL`).
CONDITIONS_BY_SEX_SQL = """
SELECT p.patient_sex, c.condition_desc, CAST(count(*) AS BIGINT) AS patient_count
FROM stg_condition AS c JOIN patient_facts AS p ON c.patient_id = p.patient_id
GROUP BY p.patient_sex, c.condition_desc
ORDER BY patient_count DESC
"""

# DuckDB SQL for :func:`distinct_patients_by_condition` over the same views.
DISTINCT_PATIENTS_BY_CONDITION_SQL = """
SELECT c.condition_desc, CAST(count(DISTINCT c.patient_id) AS BIGINT) AS patients,
       CAST(count(*) AS BIGINT) AS joined_rows
FROM stg_condition AS c JOIN patient_facts AS p ON c.patient_id = p.patient_id
GROUP BY c.condition_desc
"""

# DuckDB SQL for :func:`top_conditions_by_city` with n = 1 over the same views.
TOP_CONDITION_BY_CITY_SQL = """
SELECT patient_city, condition_desc, condition_count, rank
FROM (
  SELECT p.patient_city, c.condition_desc, CAST(sum(c.condition_cnt) AS BIGINT) AS condition_count,
         CAST(rank() OVER (PARTITION BY p.patient_city ORDER BY sum(c.condition_cnt) DESC) AS BIGINT) AS rank
  FROM stg_condition AS c JOIN patient_facts AS p ON c.patient_id = p.patient_id
  GROUP BY p.patient_city, c.condition_desc
)
WHERE rank <= 1
"""


# DuckDB SQL for :func:`orphan_conditions` over the same views.
ORPHAN_CONDITIONS_SQL = """
SELECT c.condition_id, c.patient_id, c.condition_cd, c.condition_desc,
       CASE WHEN c.patient_id IS NULL THEN 'no_patient_id' ELSE 'no_patient_row' END AS reason
FROM stg_condition AS c
WHERE c.patient_id IS NULL
   OR c.patient_id NOT IN (SELECT patient_id FROM patient_facts WHERE patient_id IS NOT NULL)
"""

# DuckDB SQL for :func:`conditions_per_patient` over the same views.
CONDITIONS_PER_PATIENT_SQL = """
SELECT p.patient_id,
       CAST(count(c.patient_id) AS BIGINT) AS condition_rows,
       CAST(count(DISTINCT c.condition_cd) AS BIGINT) AS distinct_codes,
       max(c.onset_dttm) AS last_onset
FROM patient_facts AS p LEFT JOIN stg_condition AS c ON c.patient_id = p.patient_id
WHERE p.patient_id IS NOT NULL
GROUP BY p.patient_id
"""

# DuckDB SQL for :func:`patient_counts_by_city` over the same views.
PATIENT_COUNTS_BY_CITY_SQL = """
SELECT patient_city,
       CAST(count(*) AS BIGINT) AS patients,
       CAST(count(*) FILTER (WHERE patient_deceased_ind = 'TRUE') AS BIGINT) AS deceased,
       CAST(count(*) FILTER (WHERE patient_id IN (SELECT patient_id FROM stg_condition WHERE patient_id IS NOT NULL))
            AS BIGINT) AS with_conditions
FROM patient_facts
GROUP BY patient_city
"""

# DuckDB SQL for :func:`patient_conditions` over the same views.
PATIENT_CONDITIONS_SQL = """
SELECT p.patient_id, p.patient_sex, p.patient_city, p.patient_birth_dt,
       c.condition_id, c.condition_cd, c.condition_desc, c.onset_dttm, c.clinical_status
FROM stg_condition AS c JOIN patient_facts AS p ON c.patient_id = p.patient_id
"""


# DuckDB SQL for :func:`patients_with_condition` over the same views, with
# the description the registered job uses by default: the most frequent
# one in the conditions model (ties to the least).
PATIENTS_WITH_TOP_CONDITION_SQL = """
SELECT p.patient_id, p.patient_sex, p.patient_city, CAST(count(*) AS BIGINT) AS matching_rows
FROM stg_condition AS c JOIN patient_facts AS p ON c.patient_id = p.patient_id
WHERE c.condition_desc = (
  SELECT condition_desc FROM stg_condition WHERE condition_desc IS NOT NULL
  GROUP BY condition_desc ORDER BY count(*) DESC, condition_desc LIMIT 1
)
GROUP BY p.patient_id, p.patient_sex, p.patient_city
"""

# DuckDB SQL for :func:`conditions_of_city_patients` over the same views,
# with the city the registered job uses by default: the one with most
# patients (ties to the least).
CONDITIONS_OF_TOP_CITY_SQL = """
SELECT c.*
FROM stg_condition AS c
WHERE c.patient_id IN (
  SELECT patient_id FROM patient_facts
  WHERE patient_id IS NOT NULL AND patient_city = (
    SELECT patient_city FROM patient_facts WHERE patient_city IS NOT NULL
    GROUP BY patient_city ORDER BY count(*) DESC, patient_city LIMIT 1
  )
)
"""
