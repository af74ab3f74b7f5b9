"""The patients and conditions models as lasting tables, published together.

Both tables of a version lie in one folder, and one small file names the version in use.  So readers get two
tables that belong together, and a version that fails its check is never named.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelake.operators import masking
from bundlelake.plans.refresh import swap_table, use_version, version_in_use
from bundlelake.sources.tables import checkpointed

TABLES = ["stg_patients", "stg_condition"]


def publish_models(
    patients: DataFrame, conditions: DataFrame, mask_policies: DataFrame, mask_bindings: DataFrame, role: str | None, root: str
) -> DataFrame:
    """Publish both models under ``root``, the patients as ``role`` may see them.

    Fails, and leaves the last version in use, if a patient id has two patients.
    Returns how the tables relate on patient_id, from unmasked ids: table_name, row_count, null_ids,
    distinct_ids and unmatched_ids (those that the other table lacks)."""
    spark = patients.sparkSession
    patients = checkpointed(patients)
    twice = patients.where("patient_id is not null").groupBy("patient_id").count().where("count > 1")
    if found := twice.first():
        raise ValueError(f"patient id {found.patient_id!r} has {found['count']} patients")
    version = f"{root}/{uuid.uuid4().hex}"
    masking.read_as_role(patients, mask_policies, mask_bindings, role).write.parquet(f"{version}/{TABLES[0]}")
    conditions.write.parquet(f"{version}/{TABLES[1]}")
    summary = checkpointed(relationship(patients, spark.read.parquet(f"{version}/{TABLES[1]}")))
    use_version(spark, root, version)
    open_models(spark, root)
    return summary


def open_models(spark: SparkSession, root: str) -> None:
    """Give this session's catalog the tables ``stg_patients`` and ``stg_condition`` in their last version.

    A catalog that outlives the session (a Hive metastore) keeps them; with Spark's own one, call
    this at the start of each session."""
    version = version_in_use(spark, root)
    for name in TABLES:
        swap_table(spark, name, f"{version}/{name}")


def relationship(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Rows, ids and unmatched ids of both tables.  Each is counted by id first, so the join has a row per id."""
    counted = [t.groupBy("patient_id").agg(F.count("*").alias(f"rows_{i}")) for i, t in enumerate((patients, conditions))]
    ids = counted[0].join(counted[1], "patient_id", "full")
    here = lambda i: F.col(f"rows_{i}").isNotNull()
    known = F.col("patient_id").isNotNull()
    sums = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum(f"rows_{i}"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(~known, F.col(f"rows_{i}"))), F.lit(0)).alias("null_ids"),
            F.count_if(known & here(i)).alias("distinct_ids"),
            F.count_if(known & here(i) & ~here(1 - i)).alias("unmatched_ids"),
        )
        for i, name in enumerate(TABLES)
    ]
    return ids.agg(F.array(*sums).alias("both")).select(F.inline("both"))
