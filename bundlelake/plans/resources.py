"""The latest version of every resource of any type, one table per type.

A log with one partition per batch of raw rows (see :mod:`bundlelake.plans.incremental`) keeps each different content that a
resource had, with the last export that held it.  The tables are merged from it.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundlelake.functions.json import canonical_json, json_string, node
from bundlelake.operators.entries import entries
from bundlelake.plans import incremental as inc
from bundlelake.plans.history import export_time
from bundlelake.plans.refresh import swap_table, use_version, version_in_use

KEY = ["resource_type", "resource_id"]
RESULT = "resource_type string, resource_id string, patient_id string, exported_at timestamp, versions bigint, resource variant"
CONTENT_SCHEMA = (
    "resource_type string, resource_id string, content string, place struct<age:bigint,source_file:string,entry_pos:int>, "
    "patient_id string, exported_at timestamp, resource variant"
)
UNNAMED_SCHEMA = "source_file string, entry_pos int"


def named_entries(raw: DataFrame) -> DataFrame:
    """All entries with their resource's type and id, NULL where these are no text."""
    ents = entries(raw, {"timestamp": "$.timestamp"})
    return ents.select(
        F.upper(json_string("entry", "$.resource.resourceType")).alias("resource_type"), json_string("entry", "$.fullUrl").alias("resource_id"),
        "source_file", F.col("entry_pos").cast("int").alias("entry_pos"), "patient_id",
        export_time(F.col("timestamp")).alias("exported_at"), node("entry", "$.resource").alias("resource"),
    )


def contents(named: DataFrame) -> DataFrame:
    """Each different content of each resource once, from its latest export; on ties from the least file and entry."""
    age = F.coalesce(-F.unix_micros("exported_at"), F.lit((1 << 63) - 1))
    rows = named.where("resource_type is not null and resource_id is not null").select(
        *KEY, F.sha2(canonical_json("resource"), 256).alias("content"), F.struct(age.alias("age"), "source_file", "entry_pos").alias("place"),
        "patient_id", "exported_at", "resource",
    )
    return first_of(rows, [*KEY, "content"]).drop("versions")


def first_of(rows: DataFrame, key: list[str]) -> DataFrame:
    """Of the rows with each key, the one whose ``place`` comes first, and the number of rows as ``versions``."""
    kept = F.min_by(F.struct("patient_id", "exported_at", "resource"), "place").alias("kept")
    rows = rows.groupBy(*key).agg(kept, F.min("place").alias("place"), F.count("*").alias("versions"))
    return rows.select(*key, "place", "kept.*", "versions")


def update_resources(new_raw: DataFrame, work: str, batch: int) -> None:
    """Add new raw rows to the log, and record their entries without a type or an id."""
    named = named_entries(new_raw)
    unnamed = named.where("resource_type is null or resource_id is null").select("source_file", "entry_pos")
    inc.write_batch(unnamed, f"{work}/unnamed", batch)
    inc.write_batch(contents(named), f"{work}/contents", batch)


def latest_resources(spark: SparkSession, work: str) -> DataFrame:
    """One row per resource as of the last batch, with the number of its different contents."""
    held = first_of(inc.read_log(spark, f"{work}/contents", CONTENT_SCHEMA), [*KEY, "content"])
    return first_of(held, KEY).select(*KEY, "patient_id", "exported_at", "versions", "resource")


def table_name(resource_type: str) -> str:
    """Catalog name of a type's table, such as ``resource_patient``."""
    return "resource_" + re.sub(r"\W", lambda m: f"_{ord(m[0]):x}_", resource_type.lower(), flags=re.ASCII)


def publish_resources(spark: SparkSession, work: str) -> DataFrame:
    """Write the latest resources in one pass, a folder per type, and open them as tables; returns all of them."""
    version = f"{work}/tables/{uuid.uuid4().hex}"
    rows = latest_resources(spark, work)
    rows.withColumn("type", F.col("resource_type")).write.partitionBy("type").parquet(version)
    use_version(spark, work, version)
    return open_resources(spark, work)


def open_resources(spark: SparkSession, work: str) -> DataFrame:
    """Give this session's catalog a table for each type, as last published; returns all resources."""
    everything = spark.read.schema(RESULT).parquet(version_in_use(spark, work))
    # Names of folders are encoded once by Spark's writer and once more in file addresses.
    for folder in {unquote(f.rsplit("/", 1)[0]) for f in everything.inputFiles() if "/type=" in f}:
        swap_table(spark, table_name(unquote(folder.rsplit("/type=", 1)[1])), folder, RESULT)
    return everything.drop("type")
