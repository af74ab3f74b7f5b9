"""Captured endpoint lists: JSON arrays of ``{"type", "host", "port"}``.

Used to find the account part of the warehouse hosts of one endpoint type,
by removing a known domain suffix from each host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundlelake.functions.json import as_array, json_string


def strict_json(text) -> F.Column:
    """The parsed VARIANT when ``text`` is exactly one JSON value (no trailing
    content), else NULL."""
    digest = F.md5(text)
    v = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    whole = (F.try_variant_get(v, "$[1]", "string") == digest) & F.try_variant_get(v, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(v, "$[0]", "variant"))


def deployment_hosts(snapshots: DataFrame, kind: str = "DEPLOYMENT_REGIONLESS", suffix: str = ".warehouse.example.test") -> DataFrame:
    """(snapshot_id, element_pos, account) for every element whose ``type``
    equals ``kind`` exactly; ``account`` is the host with every occurrence of
    ``suffix`` removed (NULL when the host is not a string).  NULL,
    unparseable and non-array payloads give no rows; repeated elements give
    repeated rows."""
    docs = snapshots.select("snapshot_id", strict_json(F.col("payload")).alias("doc"))
    elems = docs.select("snapshot_id", F.posexplode(as_array("doc")).alias("element_pos", "e"))
    return elems.where(json_string("e", "$.type") == F.lit(kind)).select(
        "snapshot_id",
        F.col("element_pos").cast("int").alias("element_pos"),
        F.replace(json_string("e", "$.host"), F.lit(suffix)).alias("account"),
    )


# DuckDB SQL stating what :func:`deployment_hosts` returns with the default
# kind and suffix over a table ``endpoint_snapshots``; used to test the job.
DEPLOYMENT_HOSTS_SQL = """
WITH arrays AS (
  SELECT snapshot_id, payload
  FROM endpoint_snapshots
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'ARRAY'
), elements AS (
  SELECT snapshot_id, i AS element_pos, json_extract(payload, '$[' || i || ']') AS e
  FROM arrays, range(CAST(json_array_length(payload) AS BIGINT)) AS t(i)
)
SELECT
  snapshot_id,
  CAST(element_pos AS INTEGER) AS element_pos,
  CASE WHEN json_type(e, '$.host') = 'VARCHAR'
       THEN replace(json_extract_string(e, '$.host'), '.warehouse.example.test', '') END AS account
FROM elements
WHERE json_type(e, '$.type') = 'VARCHAR'
  AND json_extract_string(e, '$.type') = 'DEPLOYMENT_REGIONLESS'
"""
