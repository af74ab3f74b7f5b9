"""The patients model: one demographic row per patient id.

A Patient entry carries arrays of identifiers, extensions and addresses.
Taken literally, the model crosses the three arrays and groups the product
back to one row per id.  Every aggregate it uses is a minimum or an
arbitrary pick, which repetition does not change, so the cross product is
never built here: each Patient entry is reduced in-row with array
functions, and one ``groupBy(patient_id)`` merges entries and bundles.

* identifier and extension columns are keyed minimums: the least text over
  all contributing entries of the id, taken before any relabelling or
  upper-casing;
* every other column comes from one *chosen* entry, the contributing entry
  with the least ``(source_file, entry_pos)``, and its ``address[0]``.

All aggregates are ``min`` / ``min_by``, which Spark combines partially on
the map side, so a patient id carried by a large share of all bundles (an
interface test patient, say) is reduced before the shuffle and never lands
whole in one task.
"""

from __future__ import annotations

import pkgutil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundlelake.functions.json import (
    as_list,
    double_sql,
    json_date,
    json_string,
    json_text,
    keyed_min,
    lit_sql,
    node,
    node_sql,
    string_sql,
)
from bundlelake.functions.scalar import KEEP, presence_flag, recode
from bundlelake.operators.entries import PATIENT, entries, of_resource_type

# Prefixes of the extension URLs the model reads (FHIR US Core, FHIR core and
# the synthetic-health life-year extensions).
US_CORE = "http://hl7.org/fhir/us/core/StructureDefinition/"
FHIR_CORE = "http://hl7.org/fhir/StructureDefinition/"
LIFE_YEARS_BASE = "http://synthetichealth.github.io/synthea/"

# identifier[].type.text values pivoted into columns.
IDENTIFIER_TYPES = {
    "mrn": "Medical Record Number",
    "ssn": "Social Security Number",
    "drivers_license": "Driver's License",
    "passport": "Passport Number",
}

# Extension pivots: column -> (extension url, value path inside the extension).
EXTENSION_VALUES = {
    "race": (US_CORE + "us-core-race", "$.extension[0].valueCoding.display"),
    "ethnicity": (US_CORE + "us-core-ethnicity", "$.extension[0].valueCoding.display"),
    "birth_sex_code": (US_CORE + "us-core-birthsex", "$.valueCode"),
    "birth_city": (FHIR_CORE + "birthPlace", "$.valueAddress.city"),
    "birth_state": (FHIR_CORE + "birthPlace", "$.valueAddress.state"),
    "birth_country": (FHIR_CORE + "birthPlace", "$.valueAddress.country"),
    "mothers_maiden_name": (FHIR_CORE + "patient-mothersMaidenName", "$.valueString"),
    "disability_adjusted_life_years": (LIFE_YEARS_BASE + "disability-adjusted-life-years", "$.valueDecimal"),
    "quality_adjusted_life_years": (LIFE_YEARS_BASE + "quality-adjusted-life-years", "$.valueDecimal"),
}

# Birth-sex codes (US Core birthsex valueCode) and their labels; any other
# code, or none, is UNKNOWN.
BIRTH_SEX_LABELS = {"M": "MALE", "F": "FEMALE"}
# Marital-status texts spelled as one-letter codes and their labels; other
# texts are kept (upper-cased).
MARITAL_LABELS = {"M": "MARRIED", "S": "SINGLE"}

# DuckDB SQL stating what build_patients returns (its own file beside this
# one); used to test the job.
BUILD_PATIENTS_SQL = pkgutil.get_data(__package__, "build_patients.sql").decode()
# The same with every Patient entry contributing (keep_incomplete=True).
KEEP_INCOMPLETE_PATIENTS_SQL = BUILD_PATIENTS_SQL.replace(
    "SELECT * FROM pents WHERE len(ids) > 0 AND len(exts) > 0 AND len(addrs) > 0", "SELECT * FROM pents"
)
# The identifier and extension pivots, from the same per-entry values.
_PER_ENTRY_SQL = BUILD_PATIENTS_SQL[: BUILD_PATIENTS_SQL.index("), merged AS (")] + ")\n"
PATIENT_IDENTIFIERS_SQL = _PER_ENTRY_SQL + """
SELECT patient_id, min(id_mrn) AS patient_mrn, min(id_ssn) AS patient_ssn,
       min(id_dl) AS patient_drivers_license_num, min(id_passport) AS patient_passport_num,
       CAST(sum(n_ids) AS BIGINT) AS identifier_count
FROM per_entry GROUP BY patient_id
"""
PATIENT_EXTENSIONS_SQL = _PER_ENTRY_SQL + """
SELECT patient_id, min(race) AS race, min(ethnicity) AS ethnicity, min(birth_sex_code) AS birth_sex_code,
       min(birth_city) AS birth_city, min(birth_state) AS birth_state, min(birth_country) AS birth_country,
       min(maiden) AS mothers_maiden_name, min(daly) AS disability_adjusted_life_years,
       min(qaly) AS quality_adjusted_life_years
FROM per_entry GROUP BY patient_id
"""
# The preview (first five ids, NULL last) and the coordinates over it.
PREVIEW_PATIENTS_SQL = f"SELECT * FROM ({BUILD_PATIENTS_SQL}) ORDER BY patient_id NULLS LAST LIMIT 5"
PATIENT_COORDINATES_SQL = (
    f"SELECT patient_id, patient_latitude, patient_longitude FROM ({BUILD_PATIENTS_SQL})"
)

# Output schema of the model, in order.
PATIENT_COLUMNS = [
    ("patient_id", "string"),
    ("patient_mrn", "string"),
    ("patient_ssn", "string"),
    ("patient_drivers_license_num", "string"),
    ("patient_passport_num", "string"),
    ("patient_last_nm", "string"),
    ("patient_first_nm", "string"),
    ("patient_nm_prefix", "string"),
    ("patient_sex", "string"),
    ("patient_birth_sex", "string"),
    ("patient_core_race", "string"),
    ("patient_core_ethnicity", "string"),
    ("patient_marital_status", "string"),
    ("patient_birth_dt", "date"),
    ("patient_multiple_birth_ind", "string"),
    ("patient_birth_city", "string"),
    ("patient_birth_country", "string"),
    ("patient_birth_state", "string"),
    ("patient_death_dt", "date"),
    ("patient_deceased_ind", "string"),
    ("patient_mothers_maiden_name", "string"),
    ("patient_addr_line1", "string"),
    ("patient_addr_line2", "string"),
    ("patient_addr_line3", "string"),
    ("patient_city", "string"),
    ("patient_state", "string"),
    ("patient_country", "string"),
    ("patient_postal_cd", "string"),
    ("patient_latitude", "double"),
    ("patient_longitude", "double"),
    ("patient_disability_adjusted_life_years", "string"),
    ("patient_quality_adjusted_life_years", "string"),
    ("patient_cnt", "int"),
]
PATIENT_SCHEMA = ", ".join(f"{n} {t}" for n, t in PATIENT_COLUMNS)

# Keyed-minimum columns (combined with min) and chosen-entry columns
# (combined with min_by on the entry key), as the partial state of the model.
MIN_COLUMNS = [f"id_{k}" for k in IDENTIFIER_TYPES] + [f"ext_{k}" for k in EXTENSION_VALUES]
PICK_COLUMNS = [
    "family", "given", "prefix", "gender", "marital_text", "birth_date", "multiple_birth",
    "death_date", "addr_line1", "addr_line2", "addr_line3", "addr_city", "addr_state",
    "addr_country", "addr_postal", "latitude", "longitude",
]
STATE_SCHEMA = (
    "patient_id string, "
    + ", ".join(f"{c} string" for c in MIN_COLUMNS)
    + ", pick_key struct<source_file:string,entry_pos:int>, "
    + ", ".join(
        f"{c} {'date' if c in ('birth_date', 'death_date') else 'double' if c in ('latitude', 'longitude') else 'string'}"
        for c in PICK_COLUMNS
    )
)


def patient_entries(
    raw: DataFrame, keep_incomplete: bool = False, document: dict[str, str] | None = None
) -> DataFrame:
    """Patient entries that contribute to the model, with their arrays.

    By default an entry contributes only when ``identifier``, ``extension``
    and ``address`` are all non-empty (an object counts as its member
    values): crossing with an empty array yields no rows in the literal
    model.  ``keep_incomplete`` lets every Patient entry contribute.
    ``document`` adds columns of the document, as in :func:`~bundlelake.operators.entries.entries`."""
    ents = of_resource_type(entries(raw, document), PATIENT).select(
        "patient_id",
        "source_file",
        F.col("entry_pos").cast("int").alias("entry_pos"),
        node("entry", "$.resource").alias("resource"),
        *(document or {}),
    )
    ents = ents.select(
        "*",
        as_list("resource", "$.identifier").alias("identifiers"),
        as_list("resource", "$.extension").alias("extensions"),
        as_list("resource", "$.address").alias("addresses"),
    )
    if not keep_incomplete:
        ents = ents.where(
            (F.size("identifiers") > 0) & (F.size("extensions") > 0) & (F.size("addresses") > 0)
        )
    return ents


def _coordinate(address: str, name: str) -> Column:
    """``valueDecimal`` of geolocation slot 0, else slot 1, whose url is ``name``."""
    slots = [node_sql(address, f"$.extension[0].extension[{i}]") for i in (0, 1)]
    picks = [
        f"CASE WHEN {string_sql(s, '$.url')} = {lit_sql(name)} THEN {double_sql(s, '$.valueDecimal')} END"
        for s in slots
    ]
    return F.expr(f"coalesce({', '.join(picks)})")


def entry_state(pents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per contributing entry: its keyed minimums and its pickable values.

    The result has the state schema (:data:`STATE_SCHEMA`), so it can be
    unioned with already aggregated state and merged again, and the columns ``keep``."""
    address = "get(addresses, 0)"
    r = "resource"
    mins = [
        keyed_min("identifiers", "$.type.text", t, "$.value").alias(f"id_{k}")
        for k, t in IDENTIFIER_TYPES.items()
    ] + [
        keyed_min("extensions", "$.url", url, vpath).alias(f"ext_{k}")
        for k, (url, vpath) in EXTENSION_VALUES.items()
    ]
    picks = [
        json_text(r, "$.name[0].family").alias("family"),
        json_text(r, "$.name[0].given[0]").alias("given"),
        json_text(r, "$.name[0].prefix[0]").alias("prefix"),
        json_text(r, "$.gender").alias("gender"),
        json_text(r, "$.maritalStatus.text").alias("marital_text"),
        json_date(r, "$.birthDate").alias("birth_date"),
        json_text(r, "$.multipleBirthBoolean").alias("multiple_birth"),
        json_date(r, "$.deceasedDateTime").alias("death_date"),
        json_text(address, "$.line[0]").alias("addr_line1"),
        json_text(address, "$.line[1]").alias("addr_line2"),
        json_text(address, "$.line[2]").alias("addr_line3"),
        json_text(address, "$.city").alias("addr_city"),
        json_text(address, "$.state").alias("addr_state"),
        json_text(address, "$.country").alias("addr_country"),
        json_text(address, "$.postalCode").alias("addr_postal"),
        _coordinate(address, "latitude").alias("latitude"),
        _coordinate(address, "longitude").alias("longitude"),
    ]
    key = F.struct(F.col("source_file"), F.col("entry_pos")).alias("pick_key")
    return pents.select("patient_id", *mins, key, *picks, *keep)


def merge_state(state: DataFrame) -> DataFrame:
    """Merge state rows to one row per patient id (NULL ids form one group).

    ``min`` for keyed minimums and ``min_by(value, pick_key)`` for the chosen
    entry's values: both are associative, so old state and new entries can
    be merged in any order and batching with the same result."""
    aggs = [F.min(c).alias(c) for c in MIN_COLUMNS]
    aggs.append(F.min("pick_key").alias("pick_key"))
    aggs += [F.min_by(c, "pick_key").alias(c) for c in PICK_COLUMNS]
    return state.groupBy("patient_id").agg(*aggs)


def finish(state: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Merged state to the 33 model columns, and the columns ``keep``: labels and upper-casing are
    applied after the minimums, as the model defines them."""
    up = F.upper
    birth_code = F.col("ext_birth_sex_code")
    marital = F.col("marital_text")
    death = F.col("death_date")
    return state.select(
        "patient_id",
        F.col("id_mrn").alias("patient_mrn"),
        F.col("id_ssn").alias("patient_ssn"),
        F.col("id_drivers_license").alias("patient_drivers_license_num"),
        F.col("id_passport").alias("patient_passport_num"),
        up("family").alias("patient_last_nm"),
        up("given").alias("patient_first_nm"),
        up("prefix").alias("patient_nm_prefix"),
        up("gender").alias("patient_sex"),
        recode(birth_code, BIRTH_SEX_LABELS, "UNKNOWN").alias("patient_birth_sex"),
        up("ext_race").alias("patient_core_race"),
        up("ext_ethnicity").alias("patient_core_ethnicity"),
        up(recode(marital, MARITAL_LABELS, KEEP)).alias("patient_marital_status"),
        F.col("birth_date").alias("patient_birth_dt"),
        up(F.coalesce(F.col("multiple_birth"), F.lit("Unknown"))).alias("patient_multiple_birth_ind"),
        up("ext_birth_city").alias("patient_birth_city"),
        up("ext_birth_country").alias("patient_birth_country"),
        up("ext_birth_state").alias("patient_birth_state"),
        death.alias("patient_death_dt"),
        presence_flag(death, "TRUE", "UNKNOWN").alias("patient_deceased_ind"),
        up("ext_mothers_maiden_name").alias("patient_mothers_maiden_name"),
        up("addr_line1").alias("patient_addr_line1"),
        up("addr_line2").alias("patient_addr_line2"),
        up("addr_line3").alias("patient_addr_line3"),
        up("addr_city").alias("patient_city"),
        up("addr_state").alias("patient_state"),
        up("addr_country").alias("patient_country"),
        F.col("addr_postal").alias("patient_postal_cd"),
        F.col("latitude").alias("patient_latitude"),
        F.col("longitude").alias("patient_longitude"),
        F.col("ext_disability_adjusted_life_years").alias("patient_disability_adjusted_life_years"),
        F.col("ext_quality_adjusted_life_years").alias("patient_quality_adjusted_life_years"),
        F.lit(1).cast("int").alias("patient_cnt"),
        *keep,
    )


def patient_state(raw: DataFrame, keep_incomplete: bool = False) -> DataFrame:
    """Merged per-patient state of a raw table (see :func:`merge_state`)."""
    return merge_state(entry_state(patient_entries(raw, keep_incomplete)))


def build_patients(raw: DataFrame, keep_incomplete: bool = False) -> DataFrame:
    """The 33-column patients model over a raw table of bundles.

    ``patient_id`` is the bundle's ``entry[0].fullUrl``, whichever entry
    holds the Patient, so every bundle carrying the same id merges into one
    row.  Plan: scan, explode entries, filter Patients, per-entry array
    functions, partial aggregate, one exchange on ``patient_id``, final
    aggregate."""
    return finish(patient_state(raw, keep_incomplete))


def patient_identifiers(raw: DataFrame) -> DataFrame:
    """Identifier pivot per patient id, plus the number of identifier
    elements over its contributing entries (repeats included)."""
    pents = patient_entries(raw)
    per_entry = pents.select(
        "patient_id",
        *[
            keyed_min("identifiers", "$.type.text", t, "$.value").alias(k)
            for k, t in IDENTIFIER_TYPES.items()
        ],
        F.size("identifiers").alias("n"),
    )
    return per_entry.groupBy("patient_id").agg(
        F.min("mrn").alias("patient_mrn"),
        F.min("ssn").alias("patient_ssn"),
        F.min("drivers_license").alias("patient_drivers_license_num"),
        F.min("passport").alias("patient_passport_num"),
        F.sum("n").cast("bigint").alias("identifier_count"),
    )


def patient_extensions(raw: DataFrame) -> DataFrame:
    """Extension pivot per patient id: the raw least value of each extension,
    before relabelling or upper-casing."""
    pents = patient_entries(raw)
    per_entry = pents.select(
        "patient_id",
        *[
            keyed_min("extensions", "$.url", url, vpath).alias(k)
            for k, (url, vpath) in EXTENSION_VALUES.items()
        ],
    )
    return per_entry.groupBy("patient_id").agg(
        F.min("race").alias("race"),
        F.min("ethnicity").alias("ethnicity"),
        F.min("birth_sex_code").alias("birth_sex_code"),
        F.min("birth_city").alias("birth_city"),
        F.min("birth_state").alias("birth_state"),
        F.min("birth_country").alias("birth_country"),
        F.min("mothers_maiden_name").alias("mothers_maiden_name"),
        F.min("disability_adjusted_life_years").alias("disability_adjusted_life_years"),
        F.min("quality_adjusted_life_years").alias("quality_adjusted_life_years"),
    )


def patient_coordinates(raw: DataFrame) -> DataFrame:
    """Home latitude and longitude of each patient from the chosen entry's
    first address."""
    pents = patient_entries(raw)
    address = "get(addresses, 0)"
    per_entry = pents.select(
        "patient_id",
        F.struct("source_file", "entry_pos").alias("k"),
        _coordinate(address, "latitude").alias("lat"),
        _coordinate(address, "longitude").alias("lon"),
    )
    return per_entry.groupBy("patient_id").agg(
        F.min_by("lat", "k").alias("patient_latitude"),
        F.min_by("lon", "k").alias("patient_longitude"),
    )


def _positions(name: str) -> Column:
    return F.sequence(F.lit(0), F.size(name) - 1)


def patient_sibling_flatten(raw: DataFrame) -> DataFrame:
    """Every identifier x extension x address combination of each Patient
    entry, by position: the literal row set the model's definition groups.

    This is the expansion the model itself avoids; it exists to audit that
    the in-row reduction is equivalent.  Each entry multiplies only by its
    own array sizes (no join), all in one narrow stage."""
    pents = patient_entries(raw)
    flat = pents.select(
        "patient_id",
        "source_file",
        "entry_pos",
        F.explode(_positions("identifiers")).alias("identifier_pos"),
        "extensions",
        "addresses",
    )
    flat = flat.select(
        "patient_id", "source_file", "entry_pos", "identifier_pos",
        F.explode(_positions("extensions")).alias("extension_pos"), "addresses",
    )
    flat = flat.select(
        "patient_id", "source_file", "entry_pos", "identifier_pos", "extension_pos",
        F.explode(_positions("addresses")).alias("address_pos"),
    )
    return flat.select(
        "patient_id",
        "source_file",
        "entry_pos",
        *[F.col(c).cast("int").alias(c) for c in ("identifier_pos", "extension_pos", "address_pos")],
    )


def patient_bundle_conflicts(raw: DataFrame) -> DataFrame:
    """Patient ids whose contributing entries disagree on sex or birth date.

    Distinct counts are computed in two levels (value, then id) so that the
    first level combines map-side even for an id with very many bundles."""
    pents = patient_entries(raw).where(F.col("patient_id").isNotNull())
    vals = pents.select(
        "patient_id",
        "source_file",
        F.upper(json_string("resource", "$.gender")).alias("gender"),
        json_string("resource", "$.birthDate").alias("birth_date"),
    )
    kinds = vals.select(
        "patient_id",
        F.explode(
            F.array(
                F.struct(F.lit("f").alias("k"), F.col("source_file").alias("v")),
                F.struct(F.lit("g").alias("k"), F.col("gender").alias("v")),
                F.struct(F.lit("b").alias("k"), F.col("birth_date").alias("v")),
            )
        ).alias("kv"),
    ).select("patient_id", "kv.k", "kv.v").where(F.col("v").isNotNull())
    distinct_vals = kinds.groupBy("patient_id", "k", "v").agg(F.count(F.lit(1)).alias("n"))
    per_id = distinct_vals.groupBy("patient_id").agg(
        F.count_if(F.col("k") == "f").cast("bigint").alias("files"),
        F.count_if(F.col("k") == "g").cast("bigint").alias("genders"),
        F.count_if(F.col("k") == "b").cast("bigint").alias("birth_dates"),
    )
    return per_id.where((F.col("genders") > 1) | (F.col("birth_dates") > 1))


def patient_id_collisions(raw: DataFrame) -> DataFrame:
    """Patient ids whose contributing entries carry Patient resources with
    different resource ids: the first-entry key then merges what the
    sending systems call different patients.  (patient_id, resource_ids,
    files) for ids with more than one distinct ``resource.id`` string.

    Two-level distinct counts, as in :func:`patient_bundle_conflicts`."""
    pents = patient_entries(raw).where(F.col("patient_id").isNotNull())
    vals = pents.select("patient_id", "source_file", json_string("resource", "$.id").alias("rid"))
    kinds = vals.select(
        "patient_id",
        F.explode(
            F.array(
                F.struct(F.lit("f").alias("k"), F.col("source_file").alias("v")),
                F.struct(F.lit("r").alias("k"), F.col("rid").alias("v")),
            )
        ).alias("kv"),
    ).select("patient_id", "kv.k", "kv.v").where(F.col("v").isNotNull())
    distinct_vals = kinds.groupBy("patient_id", "k", "v").agg(F.count(F.lit(1)).alias("n"))
    per_id = distinct_vals.groupBy("patient_id").agg(
        F.count_if(F.col("k") == "r").cast("bigint").alias("resource_ids"),
        F.count_if(F.col("k") == "f").cast("bigint").alias("files"),
    )
    return per_id.where(F.col("resource_ids") > 1)
