"""Erasing one patient from the raw table, as a deletion request demands.

A bundle about that patient alone goes as a whole.  Other bundles lose only the entries that are the patient's own
record or name the patient as their subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.functions.json import array_sql, lit_sql, string_sql
from bundlelake.sources import versions
from bundlelake.sources.tables import checkpointed, key_set, within


def erased_bundle_sql(bundle: str, patient_id: str) -> str:
    """A VARIANT without the patient's entries; NULL if the whole bundle goes.  Other values stay as they are."""
    own = f"{string_sql('e', '$.fullUrl')} <=> {lit_sql(patient_id)}"
    about = f"{string_sql('e', '$.resource.subject.reference')} <=> {lit_sql(patient_id)}"
    other = f"upper({string_sql('e', '$.resource.resourceType')}) = 'PATIENT' AND {string_sql('e', '$.fullUrl')} <> {lit_sql(patient_id)}"
    items = array_sql(bundle, "$.entry")
    left = f"to_variant_object(filter({items}, e -> NOT ({own} OR {about})))"
    members = f"try_variant_get({bundle}, '$', 'map<string,variant>')"
    return (
        f"(CASE WHEN NOT coalesce(exists({items}, e -> {own} OR {about}), false) THEN {bundle}"
        f" WHEN exists({items}, e -> {own}) AND NOT exists({items}, e -> coalesce({other}, false)) THEN NULL"
        f" ELSE to_variant_object(transform_values({members}, (k, v) -> CASE WHEN k = 'entry' THEN {left} ELSE v END)) END)"
    )


def erased_document_sql(doc: str, patient_id: str) -> str:
    """A document, which may be an array of bundles, without the patient; NULL if nothing is left of it."""
    bundles = array_sql(doc)
    left = f"filter(transform({bundles}, b -> {erased_bundle_sql('b', patient_id)}), b -> b IS NOT NULL)"
    return (
        f"(CASE WHEN {bundles} IS NULL THEN {erased_bundle_sql(doc, patient_id)}"
        f" WHEN size({bundles}) = 0 THEN {doc} WHEN size({left}) > 0 THEN to_variant_object({left}) END)"
    )


def edited(raw: DataFrame, patient_id: str) -> DataFrame:
    """The raw rows with ``doc``, their parsed document (NULL if it is no JSON), and ``left``, what the erasure leaves of it."""
    parsed = raw.schema["json_string"].dataType.typeName() == "variant"
    docs = raw.withColumn("doc", F.col("json_string") if parsed else F.try_parse_json("json_string"))
    return docs.withColumn("left", F.expr(erased_document_sql("doc", patient_id)))


def holding(raw: DataFrame, patient_id: str) -> DataFrame:
    """The raw rows that hold the patient."""
    if raw.schema["json_string"].dataType.typeName() == "string":
        # An id that is not in the text as it stands can only be there in escaped letters.
        raw = raw.where(F.col("json_string").contains(patient_id) | F.col("json_string").contains("\\"))
    return edited(raw, patient_id).where("doc is not null").where(~F.to_json("doc").eqNullSafe(F.to_json("left")))


def erase_patient(raw: DataFrame, patient_id: str, versions_root: str, paths_target: str) -> None:
    """Make a version of the raw table without the patient (see :mod:`~bundlelake.sources.versions`).

    Only data files that hold the patient are written anew.  The paths of changed rows are first added to
    ``paths_target``, so that later loads skip the files whose rows went.  An unknown patient changes nothing."""
    files = key_set(holding(raw, patient_id), "source_file")
    if files.isEmpty():
        return
    rows = edited(within(raw, files, "source_file"), patient_id).where("doc is null or left is not null")
    if raw.schema["json_string"].dataType.typeName() == "string":
        rows = rows.withColumn("left", F.to_json("left"))
    rows = rows.withColumn("json_string", F.coalesce("left", "json_string"))
    files.write.mode("append").parquet(paths_target)
    versions.replace_rows(raw, versions_root, "source_file", files, checkpointed(rows.select(raw.columns)))
