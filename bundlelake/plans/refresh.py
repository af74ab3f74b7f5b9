"""Scheduled end-to-end refresh and publishing of the models.

``refresh`` is the job a scheduler runs: load newly landed files into the
raw table, rebuild both models as tables, publish one masked patients view
per reader role, and return the flagship report.  Each step writes new
files and then switches a catalog table to them, so readers see the old or
the new version of a table, never a mix, and a failed run leaves the
previous versions in place and can simply be run again.  A run that loads
nothing new rebuilds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelake.operators import masking
from bundlelake.plans import conditions as cond
from bundlelake.plans import patients as pat
from bundlelake.plans import reports as rep
from bundlelake.sources import load
from bundlelake.sources.tables import read_written


def swap_table(spark: SparkSession, name: str, location: str, schema: str | None = None) -> DataFrame:
    """Point catalog table ``name`` at the Parquet files at ``location``.

    ``schema`` names the table's columns, if the files hold others besides.
    The switch is one catalog operation, so concurrent readers of ``name``
    get the old files or the new ones.  Only a table whose columns change is defined anew,
    and is missing for a moment.  A temporary view of the same name
    (an unmaterialised publication) is replaced by the table."""
    if any(t.name == name and t.isTemporary for t in spark.catalog.listTables()):
        spark.catalog.dropTempView(name)
    files = spark.read.schema(schema).parquet(location) if schema else spark.read.parquet(location)
    columns = [(f.name, f.dataType) for f in files.schema]
    if spark.catalog.tableExists(name):
        if [(f.name, f.dataType) for f in spark.table(name).schema] == columns:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.sql(f"REFRESH TABLE {name}")
            return spark.table(name)
        # The files of a table with a location of its own stay.
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=location, source="parquet", schema=files.schema)
    return spark.table(name)


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` to a new version folder under ``root``; returns it."""
    path = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def use_version(spark: SparkSession, root: str, folder: str) -> None:
    """Name ``folder`` as the version of what is published under ``root``.

    Each turn is a small file of its own, so readers find the old version or the new one."""
    turns = read_written(spark, f"{root}/published", "folder string, turn bigint")
    last = None if turns is None else turns.agg(F.max("turn")).first()[0]
    named = spark.createDataFrame([(folder,)], "folder string").coalesce(1)
    named.write.mode("errorifexists").parquet(f"{root}/published/turn={0 if last is None else last + 1}")


def version_in_use(spark: SparkSession, root: str) -> str:
    """The folder that was last given to :func:`use_version`."""
    turns = spark.read.schema("folder string, turn bigint").parquet(f"{root}/published")
    return turns.orderBy(F.desc("turn")).first().folder


def publish_role_views(
    patients: DataFrame, mask_policies: DataFrame, mask_bindings: DataFrame, roles: list[str | None],
    prefix: str = "stg_patients_as",
) -> dict[str | None, str]:
    """One masked view of the patients table per role; returns role -> view
    name.  Unbound columns stay readable by every role."""
    bindings = masking.read_bindings(mask_bindings, "stg_patients")
    policies = masking.read_policies(mask_policies, bindings.values())
    names = {}
    for role in roles:
        if role in names:
            continue
        view = masking.role_view_name(prefix, role)
        masking.apply_masks(patients, bindings, policies, role).createOrReplaceTempView(view)
        names[role] = view
    return names


def refresh(
    spark: SparkSession,
    landed: DataFrame,
    raw: DataFrame,
    work: str,
    mask_policies: DataFrame,
    mask_bindings: DataFrame,
    roles: list[str | None],
) -> DataFrame:
    """Load, rebuild, publish, report (see the module docstring).

    ``raw`` is the raw table as earlier loads left it; this job appends new
    rows under ``work/raw`` (so the raw table is ``raw`` plus those rows),
    rejects under ``work/rejects``, and model versions under
    ``work/patients`` and ``work/conditions``; ``work/current`` records the
    versions in use, published as tables ``stg_patients`` and
    ``stg_condition``.  Run again with the same ``work``, it loads only
    files that are still new, and rebuilds only if the models in use were built
    from fewer rows than the raw table now holds."""
    appended_before = read_written(spark, f"{work}/raw")
    raw_now = raw.select(*load.RAW_SCHEMA_COLUMNS)
    if appended_before is not None:
        raw_now = raw_now.unionByName(appended_before.select(*load.RAW_SCHEMA_COLUMNS))
    appended = load.load_landed_bundles(landed, raw_now, f"{work}/raw", f"{work}/rejects")
    # What the raw table holds besides ``raw``: also the rows of a run that loaded and then failed.
    held = read_written(spark, f"{work}/raw", load.RAW_SCHEMA)
    rows = 0 if held is None else held.count()
    current = read_written(spark, f"{work}/current")
    row = None if current is None else current.first()
    if row is None or row.rows != rows:
        everything = raw_now.unionByName(appended.select(*load.RAW_SCHEMA_COLUMNS))
        versions = (
            write_version(pat.build_patients(everything), f"{work}/patients"),
            write_version(cond.build_conditions(everything), f"{work}/conditions"),
        )
        built = spark.createDataFrame([(*versions, rows)], "patients string, conditions string, rows long")
        built.coalesce(1).write.mode("overwrite").parquet(f"{work}/current")
    else:
        versions = (row.patients, row.conditions)
    patients = swap_table(spark, "stg_patients", versions[0])
    conditions = swap_table(spark, "stg_condition", versions[1])
    publish_role_views(patients, mask_policies, mask_bindings, roles)
    return rep.conditions_by_sex(patients, conditions)


def tag_patient_table(patients: DataFrame, mask_bindings: DataFrame, location: str) -> DataFrame:
    """Write the patients table with each binding recorded as column
    metadata and return it read back from ``location``, carrying the tags."""
    bindings = masking.read_bindings(mask_bindings, "stg_patients")
    tagged = masking.tag_columns(patients, bindings)
    tagged.write.mode("errorifexists").parquet(location)
    return patients.sparkSession.read.parquet(location)


def role_summary(
    patients: DataFrame, mask_policies: DataFrame, mask_bindings: DataFrame, roles: list[str | None]
) -> DataFrame:
    """(role, patient_rows, masked_cells) per distinct role."""
    return masking.role_masked_cells(patients, mask_policies, mask_bindings, roles)
