"""Raw table to bundle entries: the one explode both models start from.

A raw row holds one JSON document (``source_file``, ``json_string``).  A
bundle's ``entry`` array mixes resource types, so the models first expand
it to one row per entry and then keep the entries they need.  The explode is
a narrow ``Generate`` (no shuffle); filters on the entry are written right
after it so they run in the same code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.functions.json import as_array, json_string, json_text
from bundlelake.sources.tables import run_dir, spread

# Case-insensitive selectors used by the models.
PATIENT = "PATIENT"
CONDITION = "CONDITION"


def parse_raw(raw: DataFrame) -> DataFrame:
    """(source_file, doc) with ``doc`` the parsed VARIANT of ``json_string``.

    Accepts a raw table whose ``json_string`` is text (as loads write it) or
    already a VARIANT (as the compacted table stores it)."""
    js = raw.schema["json_string"].dataType.typeName()
    if js == "variant":
        doc = F.col("json_string")
    else:
        # The guard is always true but not deterministic, which stops the
        # optimizer from pushing filters on values derived from ``doc``
        # (such as the inferred ``patient_id IS NOT NULL`` of a join) below
        # this projection, where it would inline the parse and so parse
        # every document twice.
        doc = F.when(F.spark_partition_id() >= 0, F.try_parse_json("json_string"))
    if not raw.isStreaming:
        raw = spread(raw.select("source_file", "json_string"))
    return raw.select("source_file", doc.alias("doc"))


def entries(raw: DataFrame, document: dict[str, str] | None = None) -> DataFrame:
    """One row per element of each document's ``entry`` array.

    Columns: ``source_file``, ``entry_pos`` (from 0), ``patient_id`` (the
    bundle's ``entry[0].fullUrl``, the key both models link on) and
    ``entry`` (VARIANT).  Documents that are not objects, or whose ``entry``
    is absent, null or not an array, give no rows.  Repeated raw rows give
    repeated entries.  ``document`` names more columns, each the string at a path of the document.

    A table that holds entries already, as :func:`model_entries` saves them, is returned as it is."""
    if "entry" in raw.columns:
        return raw
    kept = document or {}
    docs = parse_raw(raw).select(
        "source_file", json_string("doc", "$.entry[0].fullUrl").alias("patient_id"), "doc",
        *[json_string("doc", path).alias(name) for name, path in kept.items()],
    )
    # The key is read once per document, before the explode, so entry rows
    # carry it instead of the whole document.
    return docs.select(
        "source_file",
        "patient_id",
        F.posexplode(as_array("doc", "$.entry")).alias("entry_pos", "entry"),
        *kept,
    )


def model_entries(raw: DataFrame) -> DataFrame:
    """The entries that the models read, saved without the rest of their documents.

    Both models can then be built from one pass over the raw table."""
    resource, request = json_string("entry", "$.resource.resourceType"), json_string("entry", "$.request.url")
    wanted = (F.upper(resource) == PATIENT) | (F.upper(request) == CONDITION)
    path = run_dir(raw.sparkSession, "model-entries")
    entries(raw).where(wanted).write.parquet(path)
    return raw.sparkSession.read.parquet(path)


def bundle_entries(raw: DataFrame) -> DataFrame:
    """The entry listing with the fields that route an entry to a model."""
    return entries(raw).select(
        "source_file",
        F.col("entry_pos").cast("int").alias("entry_pos"),
        "patient_id",
        json_string("entry", "$.fullUrl").alias("full_url"),
        json_string("entry", "$.resource.resourceType").alias("resource_type"),
        json_string("entry", "$.request.url").alias("request_url"),
        F.lit(1).alias("entry_cnt"),
    )


def of_resource_type(ents: DataFrame, name: str) -> DataFrame:
    """Entries whose ``resource.resourceType`` equals ``name``, ignoring case."""
    return ents.where(F.upper(json_string("entry", "$.resource.resourceType")) == F.lit(name.upper()))


def of_request_url(ents: DataFrame, name: str) -> DataFrame:
    """Entries whose ``request.url`` equals ``name``, ignoring case.  The
    resource type is not looked at; entries without ``request`` never match."""
    return ents.where(F.upper(json_string("entry", "$.request.url")) == F.lit(name.upper()))


def resource_type_census(raw: DataFrame) -> DataFrame:
    """Entries per upper-cased resource type: entry count, files holding such
    an entry, and how many of them are condition requests.

    Aggregated in two levels, (type, file) then type, so the distinct file
    count is combined map-side and no task sees all entries of a type."""
    ents = entries(raw).select(
        "source_file",
        F.upper(json_string("entry", "$.resource.resourceType")).alias("resource_type"),
        (F.upper(json_string("entry", "$.request.url")) == F.lit(CONDITION)).alias("is_condition"),
    )
    per_file = ents.groupBy("resource_type", "source_file").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.coalesce("is_condition", F.lit(False))).alias("condition_requests"),
    )
    return per_file.groupBy("resource_type").agg(
        F.sum("entries").cast("bigint").alias("entries"),
        F.count(F.lit(1)).cast("bigint").alias("files"),
        F.sum("condition_requests").cast("bigint").alias("condition_requests"),
    )


def json_path_text(raw: DataFrame, resource_type: str, path: str) -> DataFrame:
    """Ad hoc extraction: one row per entry of ``resource_type`` (case
    ignored) with the text of ``path`` below the entry, e.g.
    ``resource.name[0].family``."""
    vpath = path if path.startswith("$") else ("$." + path if not path.startswith("[") else "$" + path)
    ents = of_resource_type(entries(raw), resource_type)
    return ents.select(
        "source_file",
        F.col("entry_pos").cast("int").alias("entry_pos"),
        json_text("entry", vpath).alias("value"),
    )


# DuckDB SQL stating what :func:`bundle_entries` returns over a table
# ``bronze_bundles``; used to test the job.
BUNDLE_ENTRIES_SQL = """
WITH docs AS (
  SELECT source_file, CAST(json_string AS JSON) AS doc FROM bronze_bundles
), ent AS (
  SELECT source_file, doc, unnest(range(CAST(json_array_length(doc, '$.entry') AS BIGINT))) AS i
  FROM docs
  WHERE json_type(doc) = 'OBJECT' AND json_type(doc, '$.entry') = 'ARRAY'
), fields AS (
  SELECT source_file, i, doc, json_extract(doc, '$.entry[' || i || ']') AS e FROM ent
)
SELECT
  source_file,
  CAST(i AS INTEGER) AS entry_pos,
  CASE WHEN json_type(doc, '$.entry[0].fullUrl') = 'VARCHAR'
       THEN json_extract_string(doc, '$.entry[0].fullUrl') END AS patient_id,
  CASE WHEN json_type(e, '$.fullUrl') = 'VARCHAR' THEN json_extract_string(e, '$.fullUrl') END AS full_url,
  CASE WHEN json_type(e, '$.resource.resourceType') = 'VARCHAR'
       THEN json_extract_string(e, '$.resource.resourceType') END AS resource_type,
  CASE WHEN json_type(e, '$.request.url') = 'VARCHAR' THEN json_extract_string(e, '$.request.url') END AS request_url,
  CAST(1 AS INTEGER) AS entry_cnt
FROM fields
"""

# DuckDB SQL stating what :func:`resource_type_census` returns over a table
# ``bronze_bundles``; used to test the job.
RESOURCE_TYPE_CENSUS_SQL = (
    "WITH e AS (" + BUNDLE_ENTRIES_SQL + ")\n"
    "SELECT upper(resource_type) AS resource_type,\n"
    "  CAST(count(*) AS BIGINT) AS entries,\n"
    "  CAST(count(DISTINCT source_file) AS BIGINT) AS files,\n"
    "  CAST(count(*) FILTER (WHERE upper(request_url) = 'CONDITION') AS BIGINT) AS condition_requests\n"
    "FROM e GROUP BY upper(resource_type)"
)
