"""Runnable jobs: each takes a session and the folder holding the input
tables (``<tables_dir>/<name>.parquet``) and returns its result DataFrame.

Inputs: ``landed_files`` (the landing area, one row per file with its
bytes), ``bronze_bundles`` (the raw table as earlier loads left it),
``endpoint_snapshots``, ``mask_policies`` and ``mask_bindings``.

Jobs that write (loads, rebuilds, streams, incremental updates) write under
``work`` and return what they wrote, read back.  Pass the same lasting folder to
every run, and a run takes up where the last one ended or stopped.  Without it
they use a new folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelake.functions.json import json_string
from bundlelake.operators import entries as ent
from bundlelake.operators import masking
from bundlelake.plans import conditions as cond
from bundlelake.plans import history
from bundlelake.plans import incremental as inc
from bundlelake.plans import patients as pat
from bundlelake.plans import fields, hotspots, linkage, outages, publish, refresh, resources, studies
from bundlelake.plans import reports as rep
from bundlelake.sources import endpoints, erasure, landing, load, versions
from bundlelake.sources.tables import is_small, publish_view, read_table, read_written, run_dir
from bundlelake.streaming import streams

# Roles the published masked views are made for by default.
DEFAULT_ROLES = ["SYSADMIN", "PUBLIC", "ACCOUNTADMIN"]
# Role used by the role-dependent jobs when none is given.
DEFAULT_ROLE = "PUBLIC"
# Files a stream takes per micro-batch.
STREAM_FILES_PER_BATCH = 1000
# Last day of the reporting period.
PERIOD_END = dt.date(2026, 12, 31)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_bundles")


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_files")


def _models(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both models.  A large raw table is parsed once for the two; a small one sooner twice than written."""
    raw = _raw(spark, tables_dir)
    if not is_small(raw):
        raw = ent.model_entries(raw)
    return pat.build_patients(raw), cond.build_conditions(raw)


# --- landing and loads ------------------------------------------------------


def stage_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory of the landing area."""
    return landing.stage_listing(_landed(spark, tables_dir))


def validate_bundle_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict-JSON verdict and content kind of every landed file."""
    return landing.validate_bundle_files(_landed(spark, tables_dir))


def load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a load over the landing area does with each file."""
    return load.load_report(_landed(spark, tables_dir), _raw(spark, tables_dir))


def load_summary_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load outcomes per landing day."""
    return load.load_summary_by_day(load.load_report(_landed(spark, tables_dir), _raw(spark, tables_dir)))


def feed_load_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load outcomes per feed, status and reject reason."""
    return load.feed_load_health(_landed(spark, tables_dir), _raw(spark, tables_dir))


def late_landed_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: bundles, bundles landed over a week after their timestamp,
    and the largest delay."""
    return load.late_landed_bundles(_landed(spark, tables_dir))


def split_outer_array_bundles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid landed files with top-level arrays split into documents."""
    return load.split_outer_array(_landed(spark, tables_dir))


def edited_in_place_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded paths whose landed content changed since the load."""
    return load.edited_in_place_files(_landed(spark, tables_dir), _raw(spark, tables_dir))


def duplicate_bundle_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents held under several paths of the raw table."""
    return load.duplicate_bundle_files(_raw(spark, tables_dir))


# --- entries and models -----------------------------------------------------


def bundle_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per bundle entry of the raw table."""
    return ent.bundle_entries(_raw(spark, tables_dir))


def resource_type_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries per resource type."""
    return ent.resource_type_census(_raw(spark, tables_dir))


def json_path_text(
    spark: SparkSession, tables_dir: str, resource_type: str = "Patient", path: str = "resource.name[0].family"
) -> DataFrame:
    """One JSON path of every entry of a resource type, as text."""
    return ent.json_path_text(_raw(spark, tables_dir), resource_type, path)


def build_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The patients model, published as view ``stg_patients``."""
    return publish_view(pat.build_patients(_raw(spark, tables_dir)), "stg_patients")


def build_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conditions model, published as view ``stg_condition``."""
    return publish_view(cond.build_conditions(_raw(spark, tables_dir)), "stg_condition")


def patients_keep_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients model keeping entries without identifiers, extensions or address."""
    return pat.build_patients(_raw(spark, tables_dir), keep_incomplete=True)


def conditions_by_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conditions model linked by each condition's subject reference."""
    return cond.build_conditions(_raw(spark, tables_dir), link=cond.LINK_SUBJECT)


def patient_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier pivot per patient id (record number, SSN, licence, passport) with the identifier count."""
    return pat.patient_identifiers(_raw(spark, tables_dir))


def patient_extensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extension pivot per patient id: the raw least value of each extension."""
    return pat.patient_extensions(_raw(spark, tables_dir))


def patient_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home latitude and longitude per patient id."""
    return pat.patient_coordinates(_raw(spark, tables_dir))


def patient_sibling_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every identifier x extension x address combination of each Patient entry, by position."""
    return pat.patient_sibling_flatten(_raw(spark, tables_dir))


def patient_bundle_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient ids whose bundles disagree on sex or birth date."""
    return pat.patient_bundle_conflicts(_raw(spark, tables_dir))


def patient_id_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient ids whose bundles name different Patient resource ids."""
    return pat.patient_id_collisions(_raw(spark, tables_dir))


def subject_link_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition entries whose subject reference differs from the bundle's patient id."""
    return cond.subject_link_mismatch(_raw(spark, tables_dir))


def unparseable_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date field: values present and values the date rule cannot read."""
    return cond.unparseable_dates(_raw(spark, tables_dir))


# --- reports ----------------------------------------------------------------


def conditions_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship report: joined condition rows per sex and description."""
    return rep.conditions_by_sex(*_models(spark, tables_dir))


def top_conditions_by_city(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """The n most common condition descriptions per city of residence, ties kept."""
    return rep.top_conditions_by_city(*_models(spark, tables_dir), n=n)


def patient_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every condition row with its patient's demographics."""
    return rep.patient_conditions(*_models(spark, tables_dir))


def patients_with_condition(spark: SparkSession, tables_dir: str, description: str | None = None) -> DataFrame:
    """Patients with a condition; by default the most frequent description."""
    p, c = _models(spark, tables_dir)
    return rep.patients_with_condition(p, c, _most_common(c, "condition_desc") if description is None else description)


def conditions_of_city_patients(spark: SparkSession, tables_dir: str, city: str | None = None) -> DataFrame:
    """Conditions of one city's patients; by default the most populous city."""
    p, c = _models(spark, tables_dir)
    return rep.conditions_of_city_patients(p, c, _most_common(p, "patient_city") if city is None else city)


def _most_common(df: DataFrame, column: str) -> str:
    """The most frequent non-NULL value (ties to the least); one small row."""
    row = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .orderBy(F.desc("count"), F.asc(column))
        .select(column)
        .first()
    )
    return row[0] if row else ""


def preview_patients(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n patient rows by id, NULL id last."""
    return rep.preview_patients(pat.build_patients(_raw(spark, tables_dir)), n)


def conditions_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient: condition rows, distinct codes and latest onset."""
    return rep.conditions_per_patient(*_models(spark, tables_dir))


def condition_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition rows and distinct condition ids per status pair."""
    return rep.condition_status_counts(cond.build_conditions(_raw(spark, tables_dir)))


def condition_code_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code: rows, distinct descriptions and the most used description."""
    return rep.condition_code_catalog(cond.build_conditions(_raw(spark, tables_dir)))


def distinct_patients_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patients and joined rows per condition description."""
    return rep.distinct_patients_by_condition(*_models(spark, tables_dir))


def approx_distinct_patients_by_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct patients per condition description."""
    return rep.approx_distinct_patients_by_condition(*_models(spark, tables_dir))


def patient_counts_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patients, deceased patients and patients with conditions per city."""
    return rep.patient_counts_by_city(*_models(spark, tables_dir))


def orphan_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition rows that reach no patient row, with the reason."""
    return rep.orphan_conditions(*_models(spark, tables_dir))


def active_conditions_by_month(spark: SparkSession, tables_dir: str, until: dt.date = PERIOD_END) -> DataFrame:
    """Per month and condition code: patients who have it, and those new to it."""
    return studies.active_conditions_by_month(*_models(spark, tables_dir), until)


def co_occurring_conditions(spark: SparkSession, tables_dir: str, least_percent: float = 1.0) -> DataFrame:
    """Pairs of condition codes that the same patients have, against what chance would give."""
    return studies.co_occurring_conditions(cond.build_conditions(_raw(spark, tables_dir)), least_percent)


def linked_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind each patient id, despite misspellings, moves and new surnames."""
    return linkage.linked_patients(pat.build_patients(_raw(spark, tables_dir)))


def condition_hotspots(spark: SparkSession, tables_dir: str, km: float = 25.0) -> DataFrame:
    """Around each patient with a condition: how common it is within ``km`` compared with everywhere."""
    return hotspots.condition_hotspots(*_models(spark, tables_dir), km)


def feed_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON fields and their types that each feed sends, per resource type."""
    return fields.feed_field_profile(_raw(spark, tables_dir))


# --- masking ----------------------------------------------------------------


def _mask_config(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "mask_policies"), read_table(spark, tables_dir, "mask_bindings")


def read_patients_as_role(spark: SparkSession, tables_dir: str, role: str | None = DEFAULT_ROLE) -> DataFrame:
    """The patients model as a role reads it (bound columns masked)."""
    policies, bindings = _mask_config(spark, tables_dir)
    return masking.read_as_role(pat.build_patients(_raw(spark, tables_dir)), policies, bindings, role)


def mask_audit(spark: SparkSession, tables_dir: str, role: str | None = DEFAULT_ROLE) -> DataFrame:
    """Per bound column: masked and exposed rows as a role reads the patients model."""
    policies, bindings = _mask_config(spark, tables_dir)
    return masking.mask_audit(pat.build_patients(_raw(spark, tables_dir)), policies, bindings, role)


def mask_column_with_policy(
    spark: SparkSession, tables_dir: str, policy: str = "MP_ENCRYPT_PII", column: str = "patient_mrn",
    role: str | None = DEFAULT_ROLE,
) -> DataFrame:
    """One patients column under one named policy, for a role."""
    policies = read_table(spark, tables_dir, "mask_policies")
    return masking.mask_column(pat.build_patients(_raw(spark, tables_dir)), policies, policy, column, role)


def conditions_by_birth_sex_as_role(spark: SparkSession, tables_dir: str, role: str | None = DEFAULT_ROLE) -> DataFrame:
    """Joined condition rows per birth sex and description as a role sees them."""
    policies, bindings = _mask_config(spark, tables_dir)
    raw = _raw(spark, tables_dir)
    seen = masking.read_as_role(pat.build_patients(raw), policies, bindings, role)
    r = rep.count_joined(seen, cond.build_conditions(raw), ["patient_birth_sex"], ["condition_desc"], "patient_count")
    return r.orderBy(F.desc("patient_count"), "patient_birth_sex", "condition_desc")


def deployment_hosts(
    spark: SparkSession, tables_dir: str, kind: str = "DEPLOYMENT_REGIONLESS", suffix: str = ".warehouse.example.test"
) -> DataFrame:
    """Account part of the hosts of one endpoint type in captured endpoint lists."""
    return endpoints.deployment_hosts(read_table(spark, tables_dir, "endpoint_snapshots"), kind, suffix)


# --- jobs that write --------------------------------------------------------


def _variant_rows(df: DataFrame) -> DataFrame:
    return df.select("source_file", F.try_parse_json("json_string").alias("json_string"))


def _raw_parts(spark: SparkSession, tables_dir: str, work: str) -> list[DataFrame]:
    """What the raw table held at first, and what the runs with this ``work`` loaded."""
    raw = _raw(spark, tables_dir).select(*load.RAW_SCHEMA_COLUMNS)
    loaded = read_written(spark, f"{work}/raw", load.RAW_SCHEMA)
    return [raw] if loaded is None else [raw, loaded]


def raw_table(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    """The raw table as the runs with this ``work`` left it: what it held at first, what they loaded
    and what they replaced."""
    return versions.current(_raw_parts(spark, tables_dir, work), f"{work}/versions")


def _load_new(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    """Load the landed files that the raw table of ``work`` does not hold and never held."""
    held = raw_table(spark, tables_dir, work)
    dropped = read_written(spark, f"{work}/loaded-paths", "source_file string")
    if dropped is not None:
        held = held.unionByName(dropped, allowMissingColumns=True)
    return load.load_landed_bundles(_landed(spark, tables_dir), held, f"{work}/raw", f"{work}/rejects")


def load_landed_bundles(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Append newly landed valid files to the raw table; returns the rows
    appended (source_file, json_string as VARIANT)."""
    return _variant_rows(_load_new(spark, tables_dir, work or run_dir(spark, "load")))


def full_reload_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the raw table from every landed file and publish it as
    ``raw_bundles``; returns its rows."""
    work = run_dir(spark, "reload")
    rebuilt = load.full_reload(_landed(spark, tables_dir), f"{work}/raw", f"{work}/rejects")
    refresh.swap_table(spark, "raw_bundles", f"{work}/raw", load.PARSED_SCHEMA)
    return rebuilt.select("source_file", "json_string")


def reload_edited_files(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Replace the raw rows of files edited after their load; returns the new documents
    with the number of rows that each replaced."""
    work = work or run_dir(spark, "edited")
    return load.reload_edited_files(
        _landed(spark, tables_dir), raw_table(spark, tables_dir, work), f"{work}/versions", f"{work}/rejects"
    )


def recover_compressed_files(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Load rejected files whose only fault is a compression that their name does not tell."""
    work = work or run_dir(spark, "recovered")
    return load.recover_compressed_files(_landed(spark, tables_dir), raw_table(spark, tables_dir, work), f"{work}/raw")


def rejected_files(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Files that loads rejected, with reason and time, to ask the feeds for them again."""
    work = work or run_dir(spark, "load")
    _load_new(spark, tables_dir, work)
    rejects = spark.read.schema(load.REJECTS_SCHEMA).parquet(f"{work}/rejects")
    return load.rejected_files(_landed(spark, tables_dir), rejects)


def drop_resent_documents(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Write the raw table with one row per distinct document and switch the catalog table
    ``raw_bundles`` to it; returns its rows.  Loads with the same ``work`` still skip the dropped paths."""
    work = work or run_dir(spark, "distinct-documents")
    path = f"{work}/distinct/{uuid.uuid4().hex}"
    cleaned = load.drop_resent_documents(raw_table(spark, tables_dir, work), path, f"{work}/loaded-paths")
    refresh.swap_table(spark, "raw_bundles", path, load.PARSED_SCHEMA)
    return cleaned


def erase_patient(
    spark: SparkSession, tables_dir: str, patient_id: str | None = None, role: str | None = DEFAULT_ROLE, work: str | None = None
) -> DataFrame:
    """Erase a patient, by default the one with most bundles, from the raw table of ``work`` and publish both
    models without them; returns the raw table.

    Readers of the raw table no longer see the patient, but this library deletes no files that it did not make
    in the same run.  ``work/files-to-delete`` lists the old data files that still hold the patient: the deletion
    is complete when these and the older versions under ``work/models`` are deleted."""
    work = work or run_dir(spark, "erased")
    raw = raw_table(spark, tables_dir, work)
    if patient_id is None:
        firsts = ent.parse_raw(_raw(spark, tables_dir)).select(json_string("doc", "$.entry[0].fullUrl").alias("patient_id"))
        patient_id = _most_common(firsts, "patient_id")
    erasure.erase_patient(raw, patient_id, f"{work}/versions", f"{work}/loaded-paths")
    old = versions.left_out(_raw_parts(spark, tables_dir, work), f"{work}/versions").withColumn("file", F.input_file_name())
    erasure.holding(old, patient_id).select("file").distinct().write.mode("overwrite").parquet(f"{work}/files-to-delete")
    left = raw_table(spark, tables_dir, work)
    publish.publish_models(pat.build_patients(left), cond.build_conditions(left), *_mask_config(spark, tables_dir), role, f"{work}/models")
    return left.withColumn("json_string", F.try_parse_json("json_string"))


def patient_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conditions, encounters and observations of each patient in one dated record."""
    return rep.patient_timeline(ent.entries(_raw(spark, tables_dir)))


def compact_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the raw table with parsed documents and switch the catalog
    table ``raw_bundles`` to it; returns its rows."""
    work = run_dir(spark, "compact")
    path = f"{work}/v-1"
    load.compact_raw(_raw(spark, tables_dir), path)
    return refresh.swap_table(spark, "raw_bundles", path, load.PARSED_SCHEMA)


def refresh_from_landing(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Scheduled run: load, rebuild both models, publish masked views per
    role, and return the flagship report."""
    policies, bindings = _mask_config(spark, tables_dir)
    return refresh.refresh(
        spark, _landed(spark, tables_dir), _raw(spark, tables_dir), work or run_dir(spark, "refresh"),
        policies, bindings, DEFAULT_ROLES,
    )


def _table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    # A file stream reads a folder or a pattern, not one file.
    path = f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"
    return streams.table_stream(spark, path, max_files=STREAM_FILES_PER_BATCH)


def _follow_loads(
    spark: SparkSession, tables_dir: str, work: str, build: Callable[[DataFrame], DataFrame], log: str
) -> None:
    """Load new files, then write ``build`` of all raw rows not applied yet to ``log``.

    The raw table and the loads after it are streams with their own progress, so
    what a stopped run loaded but did not apply is applied by the next one."""
    _load_new(spark, tables_dir, work)
    loads = streams.table_stream(spark, f"{work}/raw")
    for source, rows in (("raw", _table_stream(spark, tables_dir, "bronze_bundles")), ("loads", loads)):
        streams.stream_log(rows, build, f"{log}/source={source}", f"{work}/progress/{source}")


def incremental_patients_merge(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Upsert the patients touched by a load into the patients table built
    from the raw table before it; returns the table after the merge."""
    work = work or run_dir(spark, "patients-merge")
    _follow_loads(spark, tables_dir, work, inc.patient_changes, f"{work}/patients")
    return inc.read_patients(spark, f"{work}/patients")


def incremental_conditions_append(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Append the conditions of a load to the conditions table built from
    the raw table before it; returns the rows appended since it was built."""
    work = work or run_dir(spark, "conditions-append")
    _follow_loads(spark, tables_dir, work, cond.build_conditions, f"{work}/conditions")
    return inc.read_log(spark, f"{work}/conditions/source=loads", cond.CONDITION_SCHEMA).drop("batch")


def _raw_stream(spark: SparkSession, tables_dir: str, work: str) -> DataFrame:
    """Load new files; the raw table and all loads of ``work`` as one stream."""
    _load_new(spark, tables_dir, work)
    known, loaded = _table_stream(spark, tables_dir, "bronze_bundles"), streams.table_stream(spark, f"{work}/raw")
    return known.select(*load.RAW_SCHEMA_COLUMNS).union(loaded.select(*load.RAW_SCHEMA_COLUMNS))


def patient_history(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Load new files, and keep each patient's name, sex, marital status and residence over
    successive exports; returns every version with the time it held."""
    work = work or run_dir(spark, "patient-history")
    log = f"{work}/patient-history"
    update = lambda rows, batch: history.update_history(spark, rows, log, batch)
    streams.stream_batches(_raw_stream(spark, tables_dir, work), update, f"{work}/progress/history")
    return history.read_history(spark, log)


def latest_resources(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Load new files, and keep the latest version of every resource, in one table per
    resource type (``resource_patient`` and so on); returns all of them."""
    work = work or run_dir(spark, "latest-resources")
    log = f"{work}/resources"
    update = lambda rows, batch: resources.update_resources(rows, log, batch)
    streams.stream_batches(_raw_stream(spark, tables_dir, work), update, f"{work}/progress/resources")
    return resources.publish_resources(spark, log)


def publish_report_model(
    spark: SparkSession, tables_dir: str, role: str | None = DEFAULT_ROLE, work: str | None = None
) -> DataFrame:
    """Publish both models as lasting tables ``stg_patients`` (masked for ``role``) and ``stg_condition``;
    returns how they relate on patient_id."""
    root = f"{work or run_dir(spark, 'report-model')}/models"
    return publish.publish_models(*_models(spark, tables_dir), *_mask_config(spark, tables_dir), role, root)


def deidentified_conditions(
    spark: SparkSession, tables_dir: str, as_of: dt.date = PERIOD_END, secret: str | None = None, work: str | None = None
) -> DataFrame:
    """Write an extract of all conditions without identities, for researchers.

    With the same ``secret``, extracts can be linked to each other.  Without one, a new secret is drawn and forgotten."""
    path = f"{work or run_dir(spark, 'deidentified')}/conditions-{uuid.uuid4().hex}"
    studies.deidentified_conditions(*_models(spark, tables_dir), secret or secrets.token_hex(32), as_of).write.parquet(path)
    return spark.read.parquet(path)


def stream_load_landed_bundles(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Load the landing area as a file stream into the raw table; returns
    every row the stream appended."""
    work = work or run_dir(spark, "stream-load")
    landed = _table_stream(spark, tables_dir, "landed_files")
    streams.stream_load(landed, _raw(spark, tables_dir), f"{work}/raw", f"{work}/rejects", f"{work}/checkpoint")
    appended = read_written(spark, f"{work}/raw", load.RAW_SCHEMA)
    return _variant_rows(spark.createDataFrame([], load.RAW_SCHEMA) if appended is None else appended)


def stream_build_conditions(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Maintain the conditions table from the raw table as a stream."""
    work = work or run_dir(spark, "stream-conditions")
    raw = _table_stream(spark, tables_dir, "bronze_bundles")
    streams.stream_conditions(raw, f"{work}/conditions", f"{work}/checkpoint")
    return spark.read.schema(cond.CONDITION_SCHEMA).parquet(f"{work}/conditions")


def stream_patients_upsert(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Maintain the patients table from the raw table as a stream."""
    work = work or run_dir(spark, "stream-patients")
    streams.stream_patients(_table_stream(spark, tables_dir, "bronze_bundles"), f"{work}/patients", f"{work}/checkpoint")
    return inc.read_patients(spark, f"{work}/patients")


def stream_conditions_by_sex(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Keep the flagship report current from the raw table as a stream."""
    work = work or run_dir(spark, "stream-report")
    streams.stream_sex_report(_table_stream(spark, tables_dir, "bronze_bundles"), f"{work}/state", f"{work}/checkpoint")
    return inc.read_sex_report(spark, f"{work}/state").orderBy(F.desc("patient_count"), "patient_sex", "condition_desc")


def feed_outages(spark: SparkSession, tables_dir: str, hours: float = 24, work: str | None = None) -> DataFrame:
    """Follow the landing area as a stream; returns when each feed fell silent for more than ``hours``, and which still are."""
    work = f"{work or run_dir(spark, 'feed-outages')}/outages-of-{hours:g}-hours"
    landed = _table_stream(spark, tables_dir, "landed_files").select("feed", "modified_at")
    streams.stream_log(landed, lambda rows: outages.slots(rows, hours), f"{work}/slots", f"{work}/checkpoint")
    return outages.read_outages(spark, f"{work}/slots", hours)


def publish_role_views(spark: SparkSession, tables_dir: str, roles: list[str | None] | None = None) -> DataFrame:
    """Publish one masked patients view per role over a written patients
    table; returns rows published and cells masked per role."""
    roles = DEFAULT_ROLES if roles is None else roles
    policies, bindings = _mask_config(spark, tables_dir)
    work = run_dir(spark, "role-views")
    table = refresh.swap_table(
        spark, "stg_patients", refresh.write_version(pat.build_patients(_raw(spark, tables_dir)), f"{work}/patients")
    )
    refresh.publish_role_views(table, policies, bindings, roles)
    return refresh.role_summary(table, policies, bindings, roles)


def tag_columns_with_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the patients table with masking bindings as column metadata;
    returns it read back (the tags travel with its schema)."""
    work = run_dir(spark, "tagged")
    patients = pat.build_patients(_raw(spark, tables_dir))
    return refresh.tag_patient_table(patients, read_table(spark, tables_dir, "mask_bindings"), f"{work}/patients")
