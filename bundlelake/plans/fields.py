"""Which JSON fields each feed sends, to notice a changed export before model columns turn to NULL."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.functions.json import as_array, json_string, node
from bundlelake.sources.landing import folder_value
from bundlelake.sources.load import raw_docs

KINDS = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
FOUND_SCHEMA = "feed string, resource_type string, field string, json_type string, entries bigint, first_loaded timestamp, last_loaded timestamp"


def fields(value) -> set[tuple[str, str]]:
    """Path and JSON type of everything inside a value, e.g. ``name[].given[]``, ``string``."""
    found, todo = set(), [(None, value)]
    while todo:
        path, value = todo.pop()
        if path is not None:
            found.add((path, KINDS[type(value)]))
        if isinstance(value, dict):
            todo += [(k if path is None else f"{path}.{k}", v) for k, v in value.items()]
        elif isinstance(value, list):
            todo += [((path or "") + "[]", v) for v in value]
    return found


def count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries per feed, resource type, field and JSON type, counted within each batch."""
    for batch in batches:
        counts = {}
        for feed, kind, loaded, resource in zip(*(c.to_pylist() for c in batch.columns)):
            for field in fields(json.loads(resource)):
                n, first, last = counts.get((feed, kind, *field), (0, loaded, loaded))
                counts[feed, kind, *field] = n + 1, min(first, loaded), max(last, loaded)
        columns = list(zip(*(k + v for k, v in counts.items()))) or [[]] * 7
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 4 + [pa.int64()] * 3)], [f.split()[0] for f in FOUND_SCHEMA.split(", ")])


def feed_field_profile(raw: DataFrame) -> DataFrame:
    """Per feed, resource type, field and JSON type: entries that hold such a value, and when they were first and last loaded.

    All levels of a resource count.  Repeated raw rows count each."""
    docs = raw_docs(raw).select(folder_value(F.col("source_file"), "feed").alias("feed"), F.unix_micros("loaded_at").alias("loaded"), F.explode(as_array("doc", "$.entry")).alias("entry"))
    resources = docs.select("feed", F.upper(json_string("entry", "$.resource.resourceType")).alias("resource_type"), "loaded", F.to_json(node("entry", "$.resource")).alias("resource"))
    found = resources.where("resource is not null").mapInArrow(count_fields, FOUND_SCHEMA.replace("timestamp", "bigint"))
    return found.groupBy("feed", "resource_type", "field", "json_type").agg(
        F.sum("entries").alias("entries"),
        F.timestamp_micros(F.min("first_loaded")).alias("first_loaded"),
        F.timestamp_micros(F.max("last_loaded")).alias("last_loaded"),
    )
